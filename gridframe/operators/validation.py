"""Validation rules that block a conversion. Violations are returned as rows, so one bad case never fails the others."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, sql_literal, is_in
from gridframe.keys import CASE_KEY, SERIES_KEY, UNIT_KEY, ZONE_KEY
from gridframe.operators.fleet import IS_SUPPORTED, unserved_unit_names
from gridframe.operators.joins import union_by_name
from gridframe.operators.network import FLOW_SIGN
from gridframe.operators.rows import keep_leading_rows
from gridframe.operators.timeseries import DEMAND_SERIES
from gridframe.sources.layout import REGULATION_HEADER, SECOND_FUEL_SEGMENT, VOLL_HEADER

# The codes that a grid model accepts.
PRIME_MOVERS = ("BA", "CC", "CT", "GT", "HY", "IC", "OT", "PS", "PVe", "ST", "WS", "WT")
STORAGE_TECHNOLOGIES = ("BATTERY", "LONG_DURATION", "PUMPED_HYDRO")


def file_findings(
    missing_files: DataFrame, missing_columns: DataFrame, invalid_numbers: DataFrame
) -> DataFrame:
    """Union missing files, missing columns and unparseable numbers into one DataFrame of findings."""

    def to_findings(
        df: DataFrame, rule_name: str, column_name_sql: str, row_idx_sql: str
    ) -> DataFrame:
        return df.selectExpr(
            "case_id",
            f"'{rule_name}' AS rule_name",
            "file_path",
            f"{column_name_sql} AS column_name",
            f"{row_idx_sql} AS row_idx",
        )

    return union_by_name(
        to_findings(missing_files, "missing_file", "''", "0L"),
        to_findings(missing_columns, "missing_column", "column_name", "0L"),
        to_findings(
            invalid_numbers.filter("needed"), "bad_number", "column_name", "row_idx"
        ).distinct(),
    )


def fleet_findings(
    resource_rows: DataFrame, resources: DataFrame, zones: DataFrame, cases: DataFrame
) -> DataFrame:
    """Find missing and duplicate names in ``resource_rows``, and invalid or unsupported ``resources``."""
    multi_segment_flags = cases.selectExpr(
        "case_id",
        f"array_contains(thermal_header, {sql_literal(SECOND_FUEL_SEGMENT)}) AS curved",
    )
    unit_names = resource_rows.selectExpr(*UNIT_KEY).unionByName(
        unserved_unit_names(zones)
    )
    return union_by_name(
        _find_violations(resource_rows, ragged_gap=("resource IS NULL", "kind")),
        _find_duplicate_names(unit_names, "resource"),
        _find_violations(
            _flag_known_zones(resources, zones, "zone_no").join(
                multi_segment_flags, CASE_KEY, "left"
            ),
            missing_capacity=(
                "capacity_mw IS NULL OR kind = 'storage' AND energy_mwh IS NULL",
                "resource",
            ),
            unknown_zone=("zone_no_known IS NULL", "resource"),
            unsupported_must_run=(f"NOT {IS_SUPPORTED}", "resource"),
            multi_segment_fuel=("kind = 'thermal' AND curved", "kind"),
        ),
    ).distinct()


def mapping_findings(
    resources: DataFrame,
    mappings: DataFrame,
    prices: DataFrame,
    prime_movers: Collection[str] = PRIME_MOVERS,
    technologies: Collection[str] = STORAGE_TECHNOLOGIES,
) -> DataFrame:
    """Find units whose prime mover, fuel type, storage technology or fuel price cannot be resolved, using one join."""
    sheets_sql = """CASE kind WHEN 'thermal' THEN array('mover', 'fuel', 'fuels')
                          WHEN 'vre' THEN array('mover')
                          WHEN 'storage' THEN array('mover', 'storage') END"""
    lookup_keys = resources.selectExpr(
        *UNIT_KEY, "fuel", f"explode({sheets_sql}) AS sheet"
    ).selectExpr("*", "if(sheet IN ('fuel', 'fuels'), fuel, resource) AS map_key")
    lookup_table = union_by_name(
        mappings.filter("sheet <> 'fuels'").selectExpr(
            "case_id", "sheet", "map_key", "map_value"
        ),
        prices.selectExpr(
            "case_id",
            "'fuels' AS sheet",
            "fuel AS map_key",
            "string(price) AS map_value",
        ),
    )
    is_unknown_code = (
        f"sheet = 'mover' AND NOT {is_in('map_value', prime_movers)}"
        f" OR sheet = 'storage' AND NOT {is_in('map_value', technologies)}"
    )
    return (
        lookup_keys.join(lookup_table, ["case_id", "sheet", "map_key"], "left")
        .filter(f"map_value IS NULL OR {is_unknown_code}")
        .selectExpr(
            *UNIT_KEY,
            """CASE WHEN map_value IS NOT NULL THEN 'unknown_code'
                    WHEN sheet = 'fuels' THEN 'missing_fuel_price'
                    ELSE 'missing_mapping' END AS rule_name""",
            "sheet",
            "coalesce(map_value, map_key) AS detail",
        )
    )


def network_findings(
    network_rows: DataFrame,
    zones: DataFrame,
    lines: DataFrame,
    expansion_rows: DataFrame,
    flow_group_rows: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Find missing entries, duplicate names and invalid references in zones, lines, expansion rows and flow groups."""
    line_key = ["case_id", "line_no"]
    network_entries = union_by_name(
        keep_leading_rows(network_rows, "network_zones").selectExpr(
            "case_id",
            "'zones' AS list",
            "network_zones IS NULL AS blank",
            "concat('zone ', zone_name) AS name",
        ),
        keep_leading_rows(network_rows, "network_lines").selectExpr(
            "case_id",
            "'lines' AS list",
            "network_lines IS NULL AS blank",
            "concat('line ', network_lines) AS name",
        ),
    )
    flagged_lines = (
        _flag_known_zones(
            _flag_known_zones(lines, zones, "from_zone"), zones, "to_zone"
        )
        .join(
            expansion_rows.selectExpr(*line_key, "true AS expanded").distinct(),
            line_key,
            "left",
        )
        .join(cases.selectExpr("case_id", "has_expansion"), CASE_KEY, "left")
    )
    return union_by_name(
        _find_violations(network_entries, ragged_gap=("blank", "list")),
        _find_duplicate_names(network_entries, "name"),
        _find_violations(
            flagged_lines,
            unknown_zone=(
                "from_zone_known IS NULL OR to_zone_known IS NULL",
                "line_name",
            ),
            missing_expansion=("has_expansion AND expanded IS NULL", "line_name"),
        ),
        _find_violations(
            flow_group_rows.join(
                lines.selectExpr(*line_key, "line_name"), line_key, "left"
            ),
            unknown_line=("line_name IS NULL", "string(row_idx)"),
            bad_direction=(f"({FLOW_SIGN}) IS NULL", "string(row_idx)"),
        ),
    ).distinct()


def series_findings(
    cells: DataFrame,
    zones: DataFrame,
    resources: DataFrame,
    reserve_rows: DataFrame,
    calendar: DataFrame,
    parameters: DataFrame,
) -> DataFrame:
    """Find required hourly series and parameters that are missing, too short or null for the case's weather years."""
    expected_lengths = (
        calendar.groupBy("case_id")
        .agg(*exprs("max(end_row) AS last_row"))
        .join(zones, CASE_KEY, "left_semi")
    )
    demand_zones = union_by_name(
        zones.selectExpr(*ZONE_KEY),
        reserve_rows.filter("sheet = 'zones' AND zone_no IS NOT NULL").selectExpr(
            *ZONE_KEY
        ),
    )
    sheets_sql = (
        "if(kind = 'hydro', array('variability', 'budget'), array('variability'))"
    )
    required_series = union_by_name(
        demand_zones.distinct().selectExpr(
            "case_id", "'demand' AS sheet", f"{DEMAND_SERIES} AS series"
        ),
        resources.filter("kind IN ('vre', 'must_run', 'hydro')").selectExpr(
            "case_id", f"explode({sheets_sql}) AS sheet", "resource AS series"
        ),
    ).join(expected_lengths, CASE_KEY)
    required_mask_sql = """CASE WHEN word < 0 OR word * 64 >= last_row THEN 0L
                     ELSE shiftrightunsigned(-1L, int(greatest(0, (word + 1) * 64 - last_row))) END"""
    series_checks = (
        required_series.join(
            _row_bitmaps(cells.filter("sheet <> 'fuels'")), SERIES_KEY, "left"
        )
        .selectExpr("*", f"{required_mask_sql} AS wanted")
        .groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "if(count(word) = 0, 'missing_series', 'short_series') AS lack",
                "max(last_row) - coalesce(sum(bit_count(present & wanted)), 0) AS lacking",
                "if(sheet = 'demand', 'null_demand', 'null_factor') AS gap",
                "sum(bit_count(empty & wanted)) AS blank",
            )
        )
        .selectExpr(
            *SERIES_KEY, "stack(2, lack, lacking, gap, blank) AS (rule_name, bad_cells)"
        )
    )
    parameter_checks = parameters.join(
        expected_lengths, CASE_KEY, "left_semi"
    ).selectExpr(
        "case_id",
        "'missing_parameter' AS rule_name",
        f"""stack(2, 'demand', {sql_literal(VOLL_HEADER)}, bigint(voll IS NULL),
                     'requirement', {sql_literal(REGULATION_HEADER)}, bigint(reg_fraction IS NULL))
            AS (sheet, series, bad_cells)""",
    )
    findings = union_by_name(series_checks, parameter_checks).filter("bad_cells > 0")
    return findings.selectExpr("case_id", "rule_name", "sheet", "series", "bad_cells")


def combine_findings(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union findings into a common schema: ``case_id``, ``check_name``, ``rule_name`` and a JSON ``detail`` column."""

    def to_common_schema(name: str, findings: DataFrame) -> DataFrame:
        detail_cols = ", ".join(
            column
            for column in findings.columns
            if column not in ("case_id", "rule_name")
        )
        return findings.selectExpr(
            "case_id",
            f"{sql_literal(name)} AS check_name",
            "rule_name",
            f"to_json(struct({detail_cols})) AS detail",
        )

    return union_by_name(
        *(to_common_schema(name, findings) for name, findings in checks.items())
    )


def summarize_case_status(cases: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each case's ``finding_count`` and ``status``: ``converted`` if it has weather years and no findings."""
    return cases.join(findings.groupBy("case_id").count(), CASE_KEY, "left").selectExpr(
        "case_id",
        "if(count IS NULL AND first_year <= last_year, 'converted', 'rejected') AS status",
        "coalesce(count, 0) AS finding_count",
    )


def _row_bitmaps(cells: DataFrame) -> DataFrame:
    """Build bitmaps of each series' ``present`` and ``empty`` rows, 64 per ``word``, to avoid shuffling cells."""
    return (
        cells.selectExpr(
            "*",
            "shiftright(row_idx - 1, 6) AS word",
            "shiftleft(1L, int((row_idx - 1) & 63)) AS bit",
        )
        .groupBy(*SERIES_KEY, "word")
        .agg(
            *exprs(
                "bit_or(bit) AS present",
                "bit_or(if(cell_value IS NULL, bit, 0)) AS empty",
            )
        )
    )


def _find_violations(df: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Evaluate all ``rules`` in one pass over ``df``. Each is a (violation condition, subject) pair of SQL strings."""
    rule_structs = ", ".join(
        f"struct('{rule}' AS rule_name, {subject} AS subject, {condition} AS broken)"
        for rule, (condition, subject) in rules.items()
    )
    return (
        df.selectExpr("case_id", f"inline(array({rule_structs}))")
        .filter("broken")
        .drop("broken")
    )


def _find_duplicate_names(df: DataFrame, name_col: str) -> DataFrame:
    return _find_violations(
        df.groupBy("case_id", name_col).count(),
        duplicate_name=(f"count > 1 AND {name_col} IS NOT NULL", name_col),
    )


def _flag_known_zones(df: DataFrame, zones: DataFrame, zone_col: str) -> DataFrame:
    known_zones = zones.selectExpr(
        "case_id", f"zone_no AS {zone_col}", f"true AS {zone_col}_known"
    )
    return df.join(known_zones, ["case_id", zone_col], "left")
