"""The transmission network: zones, lines, interchange limits and interfaces."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import positive_part
from gridframe.operators.rows import keep_first_per_key, keep_leading_rows

# The system base for per-unit values, and the nominal voltage of every bus in kV.
BASE_POWER_MW = 100
BASE_VOLTAGE = 230

FLOW_SIGN = "CASE direction WHEN 'forward' THEN 1 WHEN 'reverse' THEN -1 END"

_LINE_NUMBER_KEY = ["case_id", "line_no"]
_INTERFACE_KEY = ["case_id", "flow_group"]


def grid_zones(network_rows: DataFrame) -> DataFrame:
    """Return one bus per zone. Zones are numbered by row position, and zone 1 is the slack bus."""
    return keep_leading_rows(network_rows, "network_zones").selectExpr(
        "case_id",
        "int(row_idx) AS zone_no",
        "zone_name",
        "if(row_idx = 1, 'REF', 'PQ') AS bus_type",
        f"double({BASE_VOLTAGE}) AS base_voltage",
    )


def attach_zone(
    df: DataFrame,
    zones: DataFrame,
    key_col: str = "zone_no",
    output_col: str = "zone_name",
) -> DataFrame:
    """Look up the zone number in ``key_col`` and add the zone's name as ``output_col``, null for an unknown zone."""
    zone_names = zones.selectExpr(
        "case_id", f"zone_no AS {key_col}", f"zone_name AS {output_col}"
    )
    return df.join(zone_names, ["case_id", key_col], "left")


def deduplicate_line_rows(network_rows: DataFrame) -> DataFrame:
    """Keep the first row for each line number."""
    line_rows = keep_leading_rows(network_rows, "network_lines").filter(
        "network_lines IS NOT NULL"
    )
    return keep_first_per_key(line_rows, ["case_id", "network_lines"], "row_idx")


def build_lines(network_rows: DataFrame) -> DataFrame:
    """Return one row per line number, taken from its first occurrence. Parallel lines are not merged."""
    return deduplicate_line_rows(network_rows).selectExpr(
        "case_id",
        "network_lines AS line_no",
        "string(network_lines) AS line_name",
        "start_zone AS from_zone",
        "end_zone AS to_zone",
        "line_max_flow_mw AS existing_mw",
        "profile_forward",
        "profile_reverse",
    )


def expanded_lines(lines: DataFrame, expansion_rows: DataFrame) -> DataFrame:
    """Compute each line's rating as its existing capacity plus the new capacity from its first expansion row."""
    expansions = expansion_rows.groupBy(*_LINE_NUMBER_KEY).agg(
        *exprs("min_by(new_trans_capacity, row_idx) AS built_mw")
    )
    return lines.join(expansions, _LINE_NUMBER_KEY, "left").selectExpr(
        "* EXCEPT (built_mw)",
        "coalesce(built_mw, 0D) AS new_mw",
        "existing_mw + new_mw AS rating_mw",
        f"rating_mw / {BASE_POWER_MW} AS rating_pu",
    )


def named_lines(rated_lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rated lines with the zone names of both endpoints."""
    with_from_name = attach_zone(rated_lines, zones, "from_zone", "from_name")
    return attach_zone(with_from_name, zones, "to_zone", "to_name").selectExpr(
        "case_id",
        "line_name",
        "from_zone",
        "to_zone",
        "from_name",
        "to_name",
        "existing_mw",
        "new_mw",
        "rating_mw",
        "rating_pu",
    )


def interchange_limits(rated_lines: DataFrame) -> DataFrame:
    """Compute each line's flow limit in both directions: its rating times the usable fraction."""
    return rated_lines.selectExpr(
        "case_id",
        "line_name",
        "from_zone",
        "to_zone",
        "rating_mw",
        "rating_mw * profile_forward AS forward_mw",
        "rating_mw * profile_reverse AS reverse_mw",
        f"forward_mw / {BASE_POWER_MW} AS forward_pu",
        f"reverse_mw / {BASE_POWER_MW} AS reverse_pu",
    )


def usable_lines(limits: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the lines that can carry power between two distinct known zones. Null and negative limits become 0."""
    usable = limits.filter(
        "from_zone <> to_zone AND (forward_mw > 0 OR reverse_mw > 0)"
    )
    for endpoint_col in ("from_zone", "to_zone"):
        usable = usable.join(
            zones.selectExpr("case_id", f"zone_no AS {endpoint_col}"),
            ["case_id", endpoint_col],
            "left_semi",
        )
    return usable.selectExpr(
        "case_id",
        "line_name",
        "from_zone",
        "to_zone",
        f"{positive_part('forward_mw')} AS forward_mw",
        f"{positive_part('reverse_mw')} AS reverse_mw",
    )


def build_interfaces(flow_group_rows: DataFrame) -> DataFrame:
    """Return one row per flow group, with flow bounded between 0 and the limit on the group's first row."""
    return (
        flow_group_rows.filter("flow_group IS NOT NULL")
        .groupBy(*_INTERFACE_KEY)
        .agg(*exprs("0D AS min_mw", "min_by(limit_mw, row_idx) AS max_mw"))
    )


def interface_members(flow_group_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of each flow group with the group's limits. A duplicated line keeps its last direction."""
    return (
        flow_group_rows.filter("flow_group IS NOT NULL AND line_no IS NOT NULL")
        .groupBy(*_INTERFACE_KEY, "line_no")
        .agg(*exprs(f"max_by({FLOW_SIGN}, row_idx) AS flow_sign"))
        .join(build_interfaces(flow_group_rows), _INTERFACE_KEY)
        .join(
            lines.selectExpr(*_LINE_NUMBER_KEY, "true AS listed"),
            _LINE_NUMBER_KEY,
            "left",
        )
        .selectExpr(
            *_INTERFACE_KEY,
            "string(line_no) AS line_name",
            "flow_sign",
            "min_mw",
            "max_mw",
            "listed IS NOT NULL AS line_known",
        )
    )
