"""Checks for missing attributes that pass conversion but silently distort study results.

For example, a unit without a heat rate has no cost and therefore ranks after unserved demand in the merit order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridframe.functions.expressions import sql_literal, is_in
from gridframe.keys import CASE_KEY
from gridframe.operators.joins import union_by_name
from gridframe.operators.network import deduplicate_line_rows
from gridframe.operators.rows import keep_first_per_key
from gridframe.sources import layout

_LINE_LIMIT_COLUMNS = ("line_max_flow_mw", "profile_forward", "profile_reverse")


def find_missing_unit_attributes(resources: DataFrame, cases: DataFrame) -> DataFrame:
    """Find null numeric fields required by a unit's file. The thermal header determines the required heat rate fields."""
    required_when = {
        field.column: is_in(
            "kind",
            (file.part for file in layout.CASE_FILES if field.header in file.needed),
        )
        for field in layout.FIELDS["resource_rows"]
        if field.type == "double"
    }
    required_when[layout.PLAIN_HEAT_RATE.lower()] = "kind = 'thermal' AND plain"
    required_when |= {
        header.lower(): "kind = 'thermal' AND plain IS NOT TRUE"
        for header in layout.PIECEWISE_HEAT_RATE
    }
    heat_rate_flags = cases.selectExpr(
        "case_id",
        f"array_contains(thermal_header, {sql_literal(layout.PLAIN_HEAT_RATE)}) AS plain",
    )
    return _find_required_nulls(
        resources.join(heat_rate_flags, CASE_KEY, "left"),
        "kind",
        "resource",
        required_when,
    )


def find_missing_network_attributes(
    network_rows: DataFrame,
    zones: DataFrame,
    expansion_rows: DataFrame,
    flow_group_rows: DataFrame,
) -> DataFrame:
    """Find missing line, expansion and interface limits, and missing zone and interface names."""
    line_key = ["case_id", "line_no"]
    lines = deduplicate_line_rows(network_rows).withColumnRenamed(
        "network_lines", "line_no"
    )
    expansions = keep_first_per_key(expansion_rows, line_key, "row_idx").join(
        lines, line_key, "left_semi"
    )
    flow_groups = keep_first_per_key(
        flow_group_rows.filter("flow_group IS NOT NULL"),
        ["case_id", "flow_group"],
        "row_idx",
    )
    return union_by_name(
        _find_required_nulls(
            lines,
            "'line'",
            "string(line_no)",
            dict.fromkeys(_LINE_LIMIT_COLUMNS, "true"),
        ),
        _find_required_nulls(
            expansions, "'expansion'", "string(line_no)", {"new_trans_capacity": "true"}
        ),
        _find_required_nulls(
            zones.selectExpr("*", "zone_no AS row_idx"),
            "'zone'",
            "string(zone_no)",
            {"zone_name": "true"},
        ),
        _find_required_nulls(
            flow_group_rows, "'interface'", "flow_group", {"flow_group": "true"}
        ),
        _find_required_nulls(
            flow_groups, "'interface'", "flow_group", {"limit_mw": "true"}
        ),
    )


def _find_required_nulls(
    df: DataFrame, kind_expr: str, subject_expr: str, required_when: Mapping[str, str]
) -> DataFrame:
    """Return one row per missing value. ``required_when`` maps each column to the SQL condition that requires it."""
    null_checks = ", ".join(
        f"if(({condition}) AND {column} IS NULL, {sql_literal(column)}, NULL)"
        for column, condition in required_when.items()
    )
    return df.selectExpr(
        "case_id",
        f"{kind_expr} AS kind",
        "bigint(row_idx) AS row_idx",
        f"explode(array({null_checks})) AS attribute",
        f"{subject_expr} AS subject",
    ).filter("attribute IS NOT NULL")
