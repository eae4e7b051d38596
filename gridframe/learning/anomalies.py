"""Detect spikes and stuck values in hourly demand and availability series."""

from pyspark.sql import DataFrame

from gridframe.functions.calendar import HOURS_PER_DAY
from gridframe.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.keys import SERIES_KEY
from gridframe.operators.bundles import regrouped
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.sequences import (
    aggregate_across_blocks,
    assign_overlapping_blocks,
    shift_sql,
)
from gridframe.sources.layout import DEMAND_PREFIX, TIME_INDEX_HEADER
from gridframe.workspace import materialize

# A score of 1 is a spike of SPIKE_FACTOR times the series' roughness, or a flat run with probability 1 / STUCK_ODDS.
SPIKE_FACTOR = 6
STUCK_ODDS = 1e6

# Once availability has at least MIN_RECURRING_FLAT_RUNS runs at 0 or 1, allow FLAT_RUN_FACTOR times their typical length.
MIN_RECURRING_FLAT_RUNS = 3
FLAT_RUN_FACTOR = 3

_BLOCK_KEY = [*SERIES_KEY, "block"]
_CONTEXT_COLUMNS = [
    "row_idx",
    "cell_value",
    "opens",
    "step",
    "expected_value",
    "equal_hours",
]
_SCORED_SERIES_FILTER = f"""if(sheet = 'demand', startswith(series, {sql_literal(DEMAND_PREFIX)}), series <> {sql_literal(TIME_INDEX_HEADER)})
              AND sheet IN ('demand', 'variability', 'budget') AND cell_value IS NOT NULL"""


def score_anomalies(cells: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Score each non-null cell against the baseline of its series. A score above 1 is flagged as an ``anomaly``.

    ``spike_score`` is the cell's deviation from its neighbours relative to the series' typical hourly step.
    ``stuck_score`` measures how unlikely the cell's run of equal values is, given how often the series repeats a value.
    Both baselines are robust to outliers, so anomalies do not mask themselves. A constant series is never flagged as
    stuck, and availability may stay at zero or one for a day, or for a few times its typical run length.
    """
    with_run_lengths = materialize(
        _with_run_lengths(
            _compute_cell_context(cells.filter(_SCORED_SERIES_FILTER), block_rows)
        )
    )
    context = _with_stuck_hours(
        regrouped(with_run_lengths, SERIES_KEY, *_CONTEXT_COLUMNS)
    )
    return context.join(
        hint_merge_join(compute_series_baselines(context)), SERIES_KEY
    ).selectExpr(
        *SERIES_KEY,
        "row_idx",
        "cell_value",
        "expected_value",
        "stuck_hours",
        f"abs(cell_value - expected_value) / ({SPIKE_FACTOR} * roughness) AS spike_score",
        f"(stuck_hours - 1) * ln(1 / repeat_chance) / ln({STUCK_ODDS}) AS stuck_score",
        "greatest(spike_score, stuck_score) AS anomaly_score",
        """CASE WHEN anomaly_score > 1 THEN if(spike_score > stuck_score, 'spike', 'stuck')
                WHEN cell_value < 0 OR cell_value > 1 AND sheet <> 'demand' THEN 'out_of_range' END AS anomaly""",
    )


def compute_series_baselines(context: DataFrame) -> DataFrame:
    """Compute each series' typical hourly step and the probability that a value repeats in the next hour.

    The typical step is an upper percentile, since a series that is flat at night still ramps every morning. The repeat
    probability is derived from the geometric mean run length, which is insensitive to a few long runs. Long runs are
    normal in a series that is constant or changes once a month, so they are not flagged as stuck.
    """
    typical_step = "percentile_approx(if(step > 0, step, NULL), 0.8, 500)"
    min_roughness = "0.01D * if(sheet = 'demand', exp(avg(log1p(abs(cell_value)))), 1)"
    return context.groupBy(*SERIES_KEY).agg(
        *exprs(
            f"greatest({typical_step}, {min_roughness}) AS roughness",
            "-expm1(-(1 + sum(if(opens, ln(stuck_hours), 0))) / count_if(opens)) AS repeat_chance",
        )
    )


def _compute_cell_context(cells: DataFrame, block_rows: int) -> DataFrame:
    """Compute each cell's ``expected_value`` and ``step``, and any boundaries of its equal-value run within its block.

    The expected value is a centred five-point rolling median, which tracks ramps and tolerates up to two spikes. It is
    computed without sorting, by clamping the cell between the middle two of its four neighbours' values. Only sustained
    changes count towards the step, so the rise and fall of a spike are excluded.
    """
    block_window = over(_BLOCK_KEY, "row_idx")
    neighbour_offsets = {"before_2": -2, "before": -1, "after": 1, "after_2": 2}
    return (
        assign_overlapping_blocks(
            cells.selectExpr(*SERIES_KEY, "row_idx", "cell_value"), 2, block_rows
        )
        .transform(regrouped, _BLOCK_KEY, "row_idx", "cell_value")
        .selectExpr(
            "*",
            *(
                f"{shift_sql('cell_value', offset, block_window)} AS {name}"
                for name, offset in neighbour_offsets.items()
            ),
        )
        .selectExpr("*", "is_own AND NOT before <=> cell_value AS opens")
        .selectExpr(
            "*", "if(is_own AND NOT after <=> cell_value, row_idx, NULL) AS closing"
        )
        .selectExpr(
            "*",
            f"max(if(opens, row_idx, NULL)) {over(_BLOCK_KEY, 'row_idx', FRAME_THROUGH_CURRENT_ROW)} AS first_row",
            f"coalesce(closing, lead(closing) IGNORE NULLS {block_window}) AS last_row",
        )
        .filter("is_own")
        .selectExpr(
            "*",
            "greatest(least(before, after), least(before_2, after_2)) AS inner_a",
            "least(greatest(before, after), greatest(before_2, after_2)) AS inner_b",
        )
        .selectExpr(
            *_BLOCK_KEY,
            "row_idx",
            "cell_value",
            "opens",
            "first_row",
            "last_row",
            "least(abs(cell_value - before), abs(after - before), abs(cell_value - before_2)) AS step",
            "greatest(least(inner_a, inner_b), least(cell_value, greatest(inner_a, inner_b))) AS expected_value",
        )
    )


def _with_run_lengths(context: DataFrame) -> DataFrame:
    """Add ``equal_hours``, the full length of each cell's run of equal values, which may span multiple blocks."""
    return context.join(
        hint_merge_join(
            aggregate_across_blocks(context, SERIES_KEY, "first_row", "last_row")
        ),
        _BLOCK_KEY,
    ).selectExpr(
        "* EXCEPT (first_row, last_row, earlier, later)",
        "coalesce(last_row, later) - coalesce(first_row, earlier) + 1 AS equal_hours",
    )


def _with_stuck_hours(context: DataFrame) -> DataFrame:
    """Add ``stuck_hours``: ``equal_hours``, or 1 for expected flat runs such as nights, no wind or full availability."""
    is_at_bound = "sheet <> 'demand' AND cell_value IN (0, 1)"
    typical_length_expr = f"if(count(*) >= {MIN_RECURRING_FLAT_RUNS}, exp(avg(ln(equal_hours))), NULL) AS usual_rest"
    flat_run_stats = (
        context.filter(f"opens AND {is_at_bound}")
        .groupBy(*SERIES_KEY)
        .agg(*exprs(typical_length_expr))
    )
    is_expected_run = f"{is_at_bound} AND equal_hours <= greatest({HOURS_PER_DAY}, {FLAT_RUN_FACTOR} * usual_rest)"
    return context.join(hint_merge_join(flat_run_stats), SERIES_KEY, "left").selectExpr(
        "*", f"if({is_expected_run}, 1, equal_hours) stuck_hours"
    )
