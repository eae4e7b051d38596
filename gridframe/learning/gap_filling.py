"""Impute missing wind and solar values from neighbouring hours, and evaluate the error on held-out cells.

Linear interpolation misses the curvature of the profile. For a single missing hour, a linear model estimates that
curvature from more distant hours and from the same hour on adjacent days. For a wide gap, the interpolated value is
blended with the typical value for that hour using a learned weight.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from gridframe.functions.calendar import HOURS_PER_DAY
from gridframe.functions.expressions import exprs, over
from gridframe.functions.numeric import total
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.sequences import (
    aggregate_across_blocks,
    assign_overlapping_blocks,
    shift_sql,
)
from gridframe.sources.stored import StoredTable
from gridframe.workspace import materialize

_PROFILE_KEY = ["case_id", "series"]

# Minimum distance between the observed endpoints of a wide gap. Training simulates such gaps around observed cells.
_WIDE_GAP_ROWS = 8

# ``edge`` marks sunrise and sunset, where exactly one neighbour is zero; ``smooth`` marks hours between positive values.
_CURVATURE_FEATURES = {
    "near_bend": "if(smooth, middle_1 - middle_2, 0)",
    "far_bend": "if(smooth, middle_1 - middle_3, 0)",
    "edge_level": "if(edge, middle_1, 0)",
    "edge_bend": "if(edge, coalesce((bend_before + bend_after) / 2, bend_before, bend_after), 0)",
}


@dataclass(frozen=True)
class ImputationModel:
    """The curvature feature weights, and the weight given to the hour's typical value when filling a wide gap."""

    bend_weights: dict[str, float]
    daily_share: float


def fill_gaps(
    profiles: DataFrame, out_dir: str, hide_every: int = 17, block_rows: int = 4096
) -> DataFrame:
    """Impute the null cells of ``profiles``, plus every ``hide_every``-th row as a test set held out from training.

    The test errors of the model and of a linear interpolation baseline are written to the ``fill_error`` table.
    """
    profiles = materialize(profiles.select(*_PROFILE_KEY, "row_idx", "cell_value"))
    features = materialize(_build_neighbor_features(profiles, hide_every, block_rows))
    imputed = _impute_gaps(
        features, _fit_imputation_model(features.filter("visible IS NOT NULL"))
    )
    test_metrics = imputed.filter("cell_value IS NOT NULL").selectExpr(
        "count(*) AS test_cells",
        "sqrt(avg(pow(filled_cf - cell_value, 2))) AS rmse",
        "sqrt(avg(pow(coalesce(straight, 0) - cell_value, 2))) AS interpolation_rmse",
    )
    StoredTable(profiles.sparkSession, f"{out_dir}/fill_error").publish(test_metrics)
    return imputed.selectExpr(
        *_PROFILE_KEY,
        "row_idx",
        "if(cell_value IS NULL, 'gap', 'test') AS data_role",
        "cell_value AS actual_cf",
        "filled_cf",
    )


def _build_neighbor_features(
    profiles: DataFrame, hide_every: int, block_rows: int
) -> DataFrame:
    """Build each cell's features from its observed neighbours only, so observed cells can serve as training examples.

    Gap endpoints are resolved across blocks for gaps of any width, so ``block_rows`` does not affect the estimates.
    """
    block_window = over([*_PROFILE_KEY, "block"], "row_idx")
    is_masked = f"cell_value IS NULL OR row_idx % {hide_every} = 0"

    def value_at(offset: int) -> str:
        return shift_sql("visible", offset, block_window)

    def neighbour_mean(distance: int, centre: int = 0) -> str:
        return f"({value_at(centre - distance)} + {value_at(centre + distance)}) / 2"

    blocks = assign_overlapping_blocks(
        profiles, HOURS_PER_DAY + 1, block_rows
    ).selectExpr(
        "*",
        f"if({is_masked}, NULL, {_clip_capacity_factor('cell_value')}) AS visible",
        f"if({is_masked}, NULL, struct(row_idx AS row, visible AS value)) AS seen",
    )
    return (
        blocks.join(
            hint_merge_join(
                aggregate_across_blocks(
                    blocks.filter("is_own"), _PROFILE_KEY, "seen", "seen"
                )
            ),
            [*_PROFILE_KEY, "block"],
        )
        .selectExpr(
            "*",
            f"coalesce(lag(seen) IGNORE NULLS {block_window}, earlier) AS seen_before",
            f"coalesce(lead(seen) IGNORE NULLS {block_window}, later) AS seen_after",
            f"{neighbour_mean(2)} AS middle_2",
            f"{neighbour_mean(3)} AS middle_3",
            f"{neighbour_mean(_WIDE_GAP_ROWS // 2)} AS wide_middle",
            f"{value_at(-HOURS_PER_DAY)} AS day_before",
            f"{value_at(HOURS_PER_DAY)} AS day_after",
            f"{value_at(-HOURS_PER_DAY)} - {neighbour_mean(1, -HOURS_PER_DAY)} AS bend_before",
            f"{value_at(HOURS_PER_DAY)} - {neighbour_mean(1, HOURS_PER_DAY)} AS bend_after",
        )
        .filter("is_own")
        .selectExpr(
            "*",
            "seen_before.row AS row_before",
            "seen_before.value AS before",
            "seen_after.row AS row_after",
            "seen_after.value AS after",
        )
        .selectExpr(
            "*",
            "row_after - row_before AS width",
            "if(width = 2, (before + after) / 2, NULL) AS middle_1",
            "width = 2 AND before > 0 AND after > 0 AS smooth",
            "width = 2 AND (before > 0) <> (after > 0) AS edge",
        )
        .selectExpr(
            *_PROFILE_KEY,
            "row_idx",
            "cell_value",
            "visible",
            "width",
            "wide_middle",
            "coalesce(before + (after - before) * (row_idx - row_before) / width, before, after) AS straight",
            "least(row_idx - row_before, row_after - row_idx) AS reach",
            "coalesce((day_before + day_after) / 2, day_before, day_after) AS daily",
            *(
                f"coalesce({feature_expr}, 0) AS {name}"
                for name, feature_expr in _CURVATURE_FEATURES.items()
            ),
        )
    )


def _fit_imputation_model(
    training_df: DataFrame, ridge: float = 1e-3
) -> ImputationModel:
    """Fit ridge regression in a single aggregation, collecting only about two dozen sums to the driver."""
    cross_product_exprs = [
        total(f"{a} * {b}")
        for a, b in product(
            _CURVATURE_FEATURES, [*_CURVATURE_FEATURES, "(visible - straight)"]
        )
    ]
    daily_deviation = "(daily - wide_middle)"
    *cross_products, sum_xy, sum_xx = training_df.selectExpr(
        *cross_product_exprs,
        total(f"{daily_deviation} * (visible - wide_middle)"),
        total(f"{daily_deviation} * {daily_deviation}"),
    ).first()
    normal_equations = np.reshape(cross_products, (len(_CURVATURE_FEATURES), -1))
    weights = np.linalg.solve(
        normal_equations[:, :-1] + ridge * np.eye(len(_CURVATURE_FEATURES)),
        normal_equations[:, -1],
    )
    return ImputationModel(
        dict(zip(_CURVATURE_FEATURES, weights.round(9).tolist())),
        round(sum_xy / (sum_xx + ridge), 9),
    )


def _impute_gaps(features: DataFrame, model: ImputationModel) -> DataFrame:
    hour_of_day_key = [*_PROFILE_KEY, "hour_of_day"]
    hourly_features = features.selectExpr(
        "*", f"row_idx % {HOURS_PER_DAY} AS hour_of_day"
    )
    is_wide = f"coalesce(width, 2 * reach, {_WIDE_GAP_ROWS}) >= {_WIDE_GAP_ROWS}"
    hourly_means = (
        hourly_features.join(
            hourly_features.filter(f"visible IS NULL AND {is_wide}"),
            hour_of_day_key,
            "left_semi",
        )
        .groupBy(*hour_of_day_key)
        .agg(*exprs("avg(visible) AS hourly_mean"))
    )
    curvature_correction = " + ".join(
        f"{weight}D * {name}" for name, weight in model.bend_weights.items()
    )
    daily_correction = (
        f"{model.daily_share}D * (coalesce(daily, hourly_mean, straight) - straight)"
    )
    estimate = f"coalesce(straight + if({is_wide}, {daily_correction}, {curvature_correction}), hourly_mean, 0)"
    gaps = hourly_features.filter("visible IS NULL").join(
        hourly_means, hour_of_day_key, "left"
    )
    return gaps.selectExpr("*", f"{_clip_capacity_factor(estimate)} AS filled_cf")


def _clip_capacity_factor(value: str) -> str:
    return f"greatest(0D, least(1D, {value}))"
