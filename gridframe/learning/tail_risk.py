"""Model rare shortages with peaks over threshold: fit a generalised Pareto distribution above each run's median shortage.

With theta = shape / scale, the likelihood depends on the excesses x only through the mean of ln(1 + theta x), which is
also the maximum-likelihood shape for a given theta (Grimshaw, 1993). This mean is smooth in t = ln(1 + theta max x).
Spark aggregates it at a few dozen Chebyshev nodes in one pass, and a grid search over t runs on the interpolating
polynomial. As a result, no task has to collect a run's values, and the search cannot get stuck in a local maximum.
"""

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import exceeds
from gridframe.operators.sequences import lower_medians
from gridframe.operators.unserved import IS_STUDY_YEAR
from gridframe.workspace import materialize, repartition_across_cores

MIN_SHAPE, MAX_SHAPE = -0.5, 1.0
MIN_TAIL_COUNT = 10
RETURN_YEARS = 100

_RUN_KEY = ["run_id"]
_SEARCH_POINTS = 2048
# Terms are summed in fixed point, as integer multiples of this step, so the fit does not depend on row order.
_TERM_STEP = 2.0**-50


def fit_shortage_tails(unserved_df: DataFrame) -> DataFrame:
    """Fit the tail of each run in ``unserved_lines`` and estimate ``century_mw``, the level exceeded one hour in 100 years.

    The threshold is the lower median of the run's hourly shortages. With fewer than ten exceedances, ``status`` is
    ``too_few`` and nothing is fitted. Every year folder with a standard name counts as one year, however short it is.
    """
    histogram_df = materialize(
        unserved_df.where(f"{IS_STUDY_YEAR} AND (row_idx = 0 OR {exceeds('nse_mw')})")
        .groupBy(*_RUN_KEY, *exprs("if(row_idx > 0, round(nse_mw, 6), NULL) AS mw"))
        .count()
    )
    shortages_df = histogram_df.where("mw IS NOT NULL")
    medians_df = materialize(lower_medians(shortages_df, _RUN_KEY, "mw"))
    excesses_df = (
        shortages_df.join(medians_df, _RUN_KEY)
        .where("mw > median")
        .selectExpr(*_RUN_KEY, "mw - median AS excess", "count")
    )
    log_exceedances_expr = f"ln(greatest(1D, {RETURN_YEARS} * tail_count / year_count))"
    quantile_expr = f"if(tail_shape = 0, {log_exceedances_expr}, expm1(tail_shape * {log_exceedances_expr}) / tail_shape)"
    return (
        histogram_df.where("mw IS NULL")
        .selectExpr(*_RUN_KEY, "count AS year_count")
        .join(medians_df, _RUN_KEY, "left")
        .join(fit_pareto(materialize(excesses_df)), _RUN_KEY, "left")
        .selectExpr(
            *_RUN_KEY,
            "year_count",
            "coalesce(group_size, 0) AS short_hours",
            "median AS threshold_mw",
            "coalesce(tail_count, 0) AS tail_count",
            "if(tail_shape IS NULL, 'too_few', 'fitted') AS status",
            "tail_shape",
            "scale_mw",
            f"median + scale_mw * {quantile_expr} AS century_mw",
        )
    )


def fit_pareto(excesses_df: DataFrame) -> DataFrame:
    """Return each run's ``tail_count`` and, given enough excesses, its maximum-likelihood ``tail_shape`` and ``scale_mw``.

    ``excesses_df`` holds each positive ``excess`` with its ``count``. At the optimal scale for any allowed shape, the
    mean of theta x / (1 + theta x) lies between -1 and 1/2, which bounds t between ``low`` and ``high``.
    """
    stats_df = excesses_df.groupBy(*_RUN_KEY).agg(
        *exprs(
            "sum(count) AS tail_count",
            "max(excess) AS deepest",
            "log1p(max(excess) / min(excess)) AS high",
        )
    )
    bounds_df = stats_df.where(f"tail_count >= {MIN_TAIL_COUNT}").selectExpr(
        *_RUN_KEY,
        "deepest",
        "-log1p(tail_count) AS low",
        "high",
        "int(16 + 4 * (high - low)) AS points",
    )
    group_cols = [*_RUN_KEY, "deepest", "low", "high"]
    term_expr = "if(t = 0, excess / deepest, log1p(expm1(t) * excess / deepest) / t)"
    curves_df = (
        repartition_across_cores(
            excesses_df.join(bounds_df, _RUN_KEY), *_RUN_KEY, "excess"
        )
        .selectExpr("*", "explode(sequence(0, points - 1)) AS point")
        .selectExpr(
            "*",
            "(high + low - (high - low) * cos(pi() * (point + 0.5D) / points)) / 2 AS t",
        )
        .selectExpr(
            "*", f"cast(bigint({term_expr} / {_TERM_STEP}D) AS decimal(18, 0)) AS steps"
        )
        .groupBy(*group_cols, "point")
        .agg(
            *exprs(f"double(sum(steps * count)) * {_TERM_STEP}D / sum(count) AS slope")
        )
        .groupBy(*group_cols)
        .agg(*exprs("sort_array(collect_list(struct(point, slope))).slope AS slopes"))
    )

    @pandas_udf("shape double, scale double")
    def find_best_fits(
        slopes: pd.Series, lows: pd.Series, highs: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_find_best_fit, slopes, lows, highs), columns=["shape", "scale"]
        )

    fits_df = curves_df.withColumn("fit", find_best_fits("slopes", "low", "high"))
    fits_df = fits_df.selectExpr(
        *_RUN_KEY, "fit.shape AS tail_shape", "fit.scale * deepest AS scale_mw"
    )
    return stats_df.select(*_RUN_KEY, "tail_count").join(fits_df, _RUN_KEY, "left")


def _find_best_fit(slopes: np.ndarray, low: float, high: float) -> tuple[float, float]:
    """Return the maximum-likelihood shape and scale, with the scale in units of the largest excess.

    ``slopes`` holds the mean of ln(1 + theta x), divided by t, at each Chebyshev node.
    """
    coefficients = chebyshev.chebinterpolate(lambda nodes: slopes, len(slopes) - 1)
    start, end = low, high
    for _ in range(2):
        t = np.linspace(start, end, _SEARCH_POINTS)
        t = t[t != 0]
        mean_log = t * chebyshev.chebval(
            (2 * t - low - high) / (high - low), coefficients
        )
        shapes = np.clip(mean_log, MIN_SHAPE, MAX_SHAPE)
        scales = shapes / np.expm1(t)
        best_index = np.nanargmax(-np.log(scales) - (1 + 1 / shapes) * mean_log)
        start = t[max(best_index - 1, 0)]
        end = t[min(best_index + 1, len(t) - 1)]
    return shapes[best_index], scales[best_index]
