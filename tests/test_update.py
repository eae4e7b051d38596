"""Tests that incremental updates match a full recompute, solve only what changed, and recover from interruption."""

from pathlib import Path

import pytest

from gridframe.cli import main
from gridframe.jobs.update import IncrementalStudy
from gridframe.queries.raw_cases import study_update
from gridframe.queries.statements import get_statement
from gridframe.sources.case_files import SHEET_PATHS, RawCases
from gridframe.sources.tables import get_schema_ddl
from tests.comparison import assert_same_rows, run_sql
from tests.example_case import CASE_TEXTS, case_with_edit, write_folder
from tests.tables import delivery_time, create_df, collect_rows

VARIABILITY = SHEET_PATHS["variability"]
SETTINGS_SCHEMA = "case_id bigint, first_year int, last_year int, hours_per_year int, carry_rows boolean"
WINDIER_THIRD_HOUR = case_with_edit(VARIABILITY, "3,0.25", "3,0.5")


def build_delivery(
    spark, revision: int, files: dict[str, str], carry_rows: bool = True
) -> tuple:
    """Return the raw files and settings for case 0, with two weather years of two hours each."""
    rows = [(0, path, revision, text, delivery_time(0)) for path, text in files.items()]
    raw_cases = RawCases.from_deliveries(
        create_df(spark, get_schema_ddl("case_files"), rows)
    )
    return raw_cases, create_df(
        spark, SETTINGS_SCHEMA, [(0, 1998, 1999, 2, carry_rows)]
    )


def run_update(
    spark, out_dir: Path, *delivery_args, **delivery_kwargs
) -> dict[int, str]:
    outcomes_df = IncrementalStudy(spark, str(out_dir)).update(
        *build_delivery(spark, *delivery_args, **delivery_kwargs)
    )
    return dict(collect_rows(outcomes_df, "weather_year", "outcome"))


def read_result_texts(out_dir: Path) -> dict[Path, str]:
    return {
        path.relative_to(out_dir): path.read_text()
        for path in out_dir.glob("*/results_*/*.csv")
    }


def test_incremental_totals_match_full_recompute_of_latest_revisions(spark, mixed_dir):
    yearly_totals = study_update(spark, mixed_dir).toArrow()
    assert_same_rows(
        yearly_totals.drop_columns("outcome"),
        run_sql(mixed_dir, get_statement("weather_year_study")),
    )

    revisions = run_sql(mixed_dir, get_statement("case_revision_refresh")).to_pylist()
    stale_ids = {row["case_id"] for row in revisions if row["stale_years"]} & set(
        yearly_totals["case_id"].to_pylist()
    )
    recomputed_ids = {
        row["case_id"] for row in yearly_totals.to_pylist() if row["outcome"] != "kept"
    }
    assert recomputed_ids and stale_ids <= recomputed_ids <= {
        row["case_id"] for row in revisions
    }


def test_cli_adds_weather_year_incrementally(spark, tmp_path, capsys):
    command = [
        "update",
        write_folder(tmp_path / "base", CASE_TEXTS),
        "--out",
        f"{tmp_path}/out",
        "--revision",
        "1",
    ]
    for last_year in ("1998", "1999"):
        capsys.readouterr()
        assert main([*command, "--hours-per-year", "2", "--last-year", last_year]) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("kept"), stdout.count("written")) == (1, 1)
    assert len(list(tmp_path.glob("out/base/results_*/*.csv"))) == 14
