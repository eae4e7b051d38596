"""Per-case lookup tables: code mappings, mean fuel prices and scalar parameters."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, sql_literal
from gridframe.keys import CASE_KEY
from gridframe.sources.layout import VOLL_HEADER


def code_mappings(mapping_rows: DataFrame) -> DataFrame:
    """Deduplicate mappings by case, sheet and key, keeping the last row even if its value is null."""
    return (
        mapping_rows.filter("map_key IS NOT NULL")
        .groupBy("case_id", "sheet", "map_key")
        .agg(
            *exprs(
                "max_by(map_value, row_idx) AS map_value",
                "count(*) - 1 AS overridden_rows",
            )
        )
    )


def attach_mapping(
    df: DataFrame, mappings: DataFrame, sheet: str, key_col: str, output_col: str
) -> DataFrame:
    """Look up ``key_col`` in the mappings of ``sheet`` and add the result as ``output_col``, null if unmatched."""
    lookup = mappings.filter(f"sheet = {sql_literal(sheet)}").selectExpr(
        "case_id", f"map_key AS {key_col}", f"map_value AS {output_col}"
    )
    return df.join(lookup, ["case_id", key_col], "left")


def fuel_prices(series_cells: DataFrame) -> DataFrame:
    """Compute each fuel's mean price over the whole file, null if any hourly price is missing.

    The first column is an index and the first data row holds no prices; both are skipped by position.
    """
    return (
        series_cells.filter("sheet = 'fuels' AND col_idx > 1 AND row_idx > 1")
        .withColumnRenamed("series", "fuel")
        .groupBy("case_id", "fuel")
        .agg(
            *exprs(
                "if(count(cell_value) = count(*), avg(cell_value), NULL) AS price",
                "count(*) AS cell_count",
                "count(*) - count(cell_value) AS null_count",
            )
        )
    )


def attach_fuel_price(units: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``fuel_price``, the mean price of each unit's fuel."""
    return units.join(
        prices.selectExpr("case_id", "fuel", "price AS fuel_price"),
        ["case_id", "fuel"],
        "left",
    )


def attach_voll(cases: DataFrame, series_cells: DataFrame) -> DataFrame:
    """Add ``voll`` (value of lost load), the price of unserved demand, from the first row of the demand file."""
    voll_cells = series_cells.filter(
        f"sheet = 'demand' AND series = {sql_literal(VOLL_HEADER)} AND row_idx = 1"
    )
    return cases.join(
        voll_cells.selectExpr("case_id", "cell_value AS voll"), CASE_KEY, "left"
    )


def attach_regulation_fraction(cases: DataFrame, reserve_rows: DataFrame) -> DataFrame:
    """Add ``reg_fraction``, the share of demand to hold as regulation reserve.

    The source column is a fraction, although its header says percent.
    """
    requirements = reserve_rows.filter("sheet = 'requirement' AND row_idx = 1")
    return cases.join(
        requirements.selectExpr("case_id", "reg_req_percent_demand AS reg_fraction"),
        CASE_KEY,
        "left",
    )
