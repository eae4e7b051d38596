"""Non-served energy in result folders, and the reliability metrics derived from it."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from gridframe.functions.csv_text import as_number, as_timestamp
from gridframe.functions.expressions import exprs, sql_literal
from gridframe.functions.numeric import exceeds
from gridframe.functions.paths import parse_folder_year
from gridframe.keys import RESULT_FOLDER_KEY
from gridframe.operators.sequences import group_consecutive_hours
from gridframe.sources.csv_lines import explode_lines, ensure_block_offsets
from gridframe.sources.layout import RESULT_FILES, UNSERVED_MARKER

IS_STUDY_YEAR = "folder RLIKE " + sql_literal(r"^results_?[0-9]{4}\z")

_FOLDER_YEAR_KEY = [*RESULT_FOLDER_KEY, "weather_year"]


def unserved_lines(result_files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute unmet demand for each line of every thermal file by summing the columns whose header contains ``VoLL``.

    Row 0 represents the header, so a file with no data still produces a row. Lines are reduced map-side and duplicate
    files are removed afterwards, so no raw text is shuffled.
    """
    unserved_cells_sql = f"filter(cells, (cell, i) -> row_idx > 0 AND i > 0 AND contains(get(header, i), {sql_literal(UNSERVED_MARKER)}))"
    thermal_files = ensure_block_offsets(
        result_files.where(f"file_name = {sql_literal(RESULT_FILES['thermal'])}")
    ).selectExpr(
        *RESULT_FOLDER_KEY,
        f"{parse_folder_year('folder')} AS weather_year",
        "csv_text",
        "lines_before",
        *passthrough_cols,
    )
    return (
        explode_lines(thermal_files)
        .selectExpr(
            "*",
            f"coalesce(transform({unserved_cells_sql}, cell -> {as_number('cell')}), array()) AS amounts",
        )
        .selectExpr(
            *RESULT_FOLDER_KEY,
            "row_idx",
            "weather_year",
            f"{as_timestamp('get(cells, 0)')} AS ts",
            "aggregate(amounts, 0D, (so_far, mw) -> so_far + coalesce(mw, 0)) AS nse_mw",
            f"size(filter(amounts, mw -> {exceeds('mw')})) AS short_columns",
            *passthrough_cols,
        )
        .dropDuplicates([*RESULT_FOLDER_KEY, "row_idx"])
    )


def folder_totals(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Sum the non-served energy from ``unserved_lines`` per result folder."""
    return lines.groupBy(*_FOLDER_YEAR_KEY, *passthrough_cols).agg(
        *exprs("sum(nse_mw) AS nse_mwh")
    )


def format_report_lines(totals: DataFrame) -> DataFrame:
    """Add a ``line`` column with each folder's total as text, labeled by year or, if there is none, by folder name."""
    fixed_point_sql = "format_number(nse_mwh, '0.0###############')"
    return totals.selectExpr(
        "*",
        f"concat('nse for ', coalesce(string(weather_year), folder), ' is ', {fixed_point_sql}) AS line",
    )


def run_totals(totals: DataFrame) -> DataFrame:
    """Aggregate non-served energy per run from ``folder_totals`` output, which must include ``written_at``."""
    return totals.groupBy("run_id").agg(
        *exprs(
            "count(*) AS folder_count",
            f"count_if({exceeds('nse_mwh')}) AS short_folders",
            "sum(nse_mwh) AS nse_mwh",
            "max(nse_mwh) AS max_folder_mwh",
            "max(written_at) AS last_written_at",
        )
    )


def adequacy_metrics(lines: DataFrame) -> DataFrame:
    """Compute each run's expected unserved energy, loss-of-load hours and days, and worst year.

    Each folder matching ``IS_STUDY_YEAR`` counts as one equally likely year; reruns and scratch copies are excluded.
    """
    has_shortfall = exceeds("nse_mw")
    return (
        lines.where(IS_STUDY_YEAR)
        .selectExpr("*", f"if({has_shortfall}, date(ts), NULL) AS short_date")
        .groupBy(*_FOLDER_YEAR_KEY)
        .agg(
            *exprs(
                "sum(nse_mw) AS mwh",
                f"count_if({has_shortfall}) AS hours",
                "count(DISTINCT short_date) AS days",
            )
        )
        .groupBy("run_id")
        .agg(
            *exprs(
                "count(*) AS year_count",
                "avg(mwh) AS eue_mwh",
                "avg(hours) AS lolh",
                "avg(days) AS lole_days",
                "count_if(hours > 0) AS short_years",
                "max_by(weather_year, struct(round(mwh, 4), -weather_year)) AS worst_year",
                "max(round(mwh, 4)) AS worst_mwh",
            )
        )
    )


def shortage_events(lines: DataFrame) -> DataFrame:
    """Group each folder's consecutive shortage hours into events, keeping the first line of a duplicate timestamp."""
    shortage_hours = (
        lines.where("row_idx > 0 AND ts IS NOT NULL")
        .groupBy(*_FOLDER_YEAR_KEY, "ts")
        .agg(*exprs("min_by(nse_mw, row_idx) AS mw"))
        .where(exceeds("mw"))
    )
    return group_consecutive_hours(
        shortage_hours, _FOLDER_YEAR_KEY, "sum(mw) AS energy_mwh", "max(mw) AS peak_mw"
    ).selectExpr(
        *RESULT_FOLDER_KEY,
        "start_ts",
        "weather_year",
        "stretch_no AS event_no",
        "end_ts",
        "hour_count",
        "energy_mwh",
        "peak_mw",
    )


def bootstrap_confidence_interval(
    totals: DataFrame, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each run's expected unserved energy.

    The UDF receives only a run's yearly totals, whose count is bounded by the four-digit folder names. Sampling is
    seeded per run, so task retries produce the same bounds. The standard error of a resampled mean has a closed form
    and needs no sampling.
    """

    @pandas_udf("low_mwh double, high_mwh double")
    def compute_interval(run_ids: pd.Series, yearly_totals: pd.Series) -> pd.DataFrame:
        bounds = []
        for run_id, sample in zip(run_ids, yearly_totals):
            rng = np.random.default_rng([seed, run_id % 2**64])
            means = sum(rng.choice(sample, resamples) for _ in sample) / len(sample)
            bounds.append(np.quantile(means, [0.05, 0.95], method="inverted_cdf"))
        return pd.DataFrame(bounds, columns=["low_mwh", "high_mwh"])

    return (
        totals.where(IS_STUDY_YEAR)
        .groupBy("run_id")
        .agg(
            *exprs(
                "count(*) AS year_count",
                "avg(nse_mwh) AS eue_mwh",
                "stddev_pop(nse_mwh) / sqrt(count(*)) AS std_error_mwh",
                "sort_array(collect_list(nse_mwh)) AS yearly",
            )
        )
        .withColumn("bounds", compute_interval("run_id", "yearly"))
        .selectExpr("run_id", "year_count", "eue_mwh", "bounds.*", "std_error_mwh")
    )
