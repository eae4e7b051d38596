"""Hourly reconciliation of the files in a result folder."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, sql_literal, over
from gridframe.functions.numeric import TOLERANCE, snap_to_zero, total
from gridframe.keys import RESULT_FOLDER_KEY
from gridframe.sources.layout import UNSERVED_MARKER

# Supply may exceed demand by this many MW in an hour before that counts as oversupply.
OVERSUPPLY_MW = 1

_FOLDER_YEAR_KEY = [*RESULT_FOLDER_KEY, "weather_year"]


def validate_result_lines(values: DataFrame) -> DataFrame:
    """Aggregate each line of ``result_values`` and add a rejection ``reason``: ``bad_time``, ``repeated`` or null.

    A valid timestamp is on the hour and in the folder's year. Among lines with the same variable and timestamp, the
    first is valid and the rest are flagged as duplicates.
    """
    is_valid_ts = "minute(ts) = 0 AND extract(SECOND FROM ts) = 0 AND year(ts) = coalesce(weather_year, year(ts))"
    dedup_window = over(
        [*RESULT_FOLDER_KEY, "variable", "ts", "if(timed, 0, row_idx)"], "row_idx"
    )
    return (
        values.groupBy(*_FOLDER_YEAR_KEY, "variable", "row_idx", "ts")
        .agg(
            *exprs(
                "count_if(mw IS NULL) AS empty_cells",
                f"count_if(mw < -{TOLERANCE} AND variable <> 'flow') AS negative_cells",
                f"{total('mw')} AS total_mw",
                f"{total('mw', f'contains(component, {sql_literal(UNSERVED_MARKER)})')} AS marked_mw",
            )
        )
        .selectExpr("*", f"coalesce({is_valid_ts}, false) AS timed")
        .selectExpr(
            "*",
            f"if(timed, if(row_number() {dedup_window} > 1, 'repeated', NULL), 'bad_time') AS reason",
        )
    )


def reconcile_folders(lines: DataFrame) -> DataFrame:
    """Report each folder's data quality counts and energy balance from ``validate_result_lines``.

    The balance covers only complete hours: those with demand, thermal output and every other variable of the folder,
    and no empty cells. Consumption in excess of recorded production is the implied must-run output, which no file
    contains. Hours are first aggregated by their set of variables, so the folder's variable count is not needed up front.
    """
    sign_sql = "if(variable IN ('demand', 'charge'), 1, if(variable IN ('thermal', 'renewable', 'discharge'), -1, 0))"
    is_valid = "reason IS NULL"
    metrics = {
        "bad_time_lines": "count_if(reason = 'bad_time')",
        "repeated_lines": "count_if(reason = 'repeated')",
        "kept_lines": f"count_if({is_valid})",
        "empty_cells": f"sum(if({is_valid}, empty_cells, 0))",
        "negative_cells": f"sum(if({is_valid}, negative_cells, 0))",
        "nse_mwh": total("marked_mw", f"{is_valid} AND variable = 'thermal'"),
    }
    sum_exprs = [f"sum({name}) AS {name}" for name in metrics]
    has_balance_inputs = "empty_cells = 0 AND array_contains(variables, 'demand') AND array_contains(variables, 'thermal')"
    return (
        lines.groupBy(*_FOLDER_YEAR_KEY, "ts")
        .agg(
            *exprs(
                f"sort_array(collect_set(variable) FILTER (WHERE {is_valid})) AS variables",
                f"{total(f'{sign_sql} * total_mw', is_valid)} AS gap_mw",
                *(f"{agg_sql} AS {name}" for name, agg_sql in metrics.items()),
            )
        )
        .groupBy(*_FOLDER_YEAR_KEY, "variables")
        .agg(
            *exprs(
                "count_if(kept_lines > 0) AS hours",
                f"{total('gap_mw', has_balance_inputs)} AS gap_mwh",
                f"count_if({has_balance_inputs} AND gap_mw < -{OVERSUPPLY_MW + TOLERANCE}D) AS oversupplied",
                *sum_exprs,
            )
        )
        .groupBy(*_FOLDER_YEAR_KEY)
        .agg(
            *exprs(
                "sum(hours) AS hour_count",
                "size(array_distinct(flatten(collect_list(variables)))) AS width",
                "max(struct(size(variables) AS width, gap_mwh, oversupplied)) AS fullest",
                *sum_exprs,
            )
        )
        .selectExpr(
            *_FOLDER_YEAR_KEY,
            "bad_time_lines",
            "repeated_lines",
            "hour_count",
            "hour_count * width - kept_lines AS missing_lines",
            "empty_cells",
            "negative_cells",
            f"if(fullest.width = width, {snap_to_zero('fullest.gap_mwh')}, 0D) AS implied_must_run_mwh",
            "if(fullest.width = width, fullest.oversupplied, 0) AS oversupplied_hours",
            f"{snap_to_zero('nse_mwh')} AS nse_mwh",
        )
    )
