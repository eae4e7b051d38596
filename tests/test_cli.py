"""End-to-end CLI tests, from a case directory on disk to its report."""

import pytest

from gridframe.cli import main
from gridframe.jobs.audit import AuditResult
from gridframe.sources.stored import StoredTable
from tests import example_case
from tests.tables import collect_rows, collect_series

FOUR_HOUR_ARGS = ["--hours-per-year", "4"]
BASE_CASE_ARGS = [*FOUR_HOUR_ARGS, "--case", "base"]


@pytest.fixture
def case_dir(spark, tmp_path):
    return example_case.write_folder(
        tmp_path / "cases" / "base", example_case.CASE_TEXTS
    )


def test_study_resumes_without_overwriting_and_reports_results(
    case_dir, tmp_path, capsys
):
    out_dir = tmp_path / "out"
    study_args = [
        "study",
        case_dir,
        "--out",
        str(out_dir),
        *FOUR_HOUR_ARGS,
        "--same-rows",
    ]
    assert main(study_args) == 0
    original_flows = (out_dir / "base/results_1998/flows.csv").read_text()

    extended_args = [*study_args, "--last-year", "1999", "--dispatch", "coupled"]
    assert main(extended_args) == 2
    assert (
        "exists already" in capsys.readouterr().err
        and not (out_dir / "base/results_1999").exists()
    )
    assert main([*extended_args, "--resume"]) == 0
    assert (out_dir / "base/results_1998/flows.csv").read_text() == original_flows

    capsys.readouterr()
    assert main(["report", "--results", str(out_dir)]) == 0
    # The north zone imports 10 MW in the third hour, and the battery discharges 10 * 0.9 * 0.8 MWh in the second.
    assert (
        capsys.readouterr().out
        == "base: nse for 1998 is 110.0\nbase: nse for 1999 is 92.8\n"
    )
    assert main(["report", "--results", str(out_dir), "--years", "1999"]) == 0
    assert capsys.readouterr().out == "base: nse for 1999 is 92.8\n"
    assert main(["inventory", "--results", str(out_dir)]) == 0


def test_study_writes_long_format_parquet_table(spark, case_dir, tmp_path, capsys):
    assert (
        main(
            [
                "study",
                case_dir,
                "--out",
                f"{tmp_path}/out",
                *FOUR_HOUR_ARGS,
                "--parquet",
                "--hourly-budget",
            ]
        )
        == 0
    )
    assert (
        "|base|1998|4|720.0|520.0|160.0|40.0|140.0|"
        in capsys.readouterr().out.replace(" ", "")
    )
    values_df = StoredTable(spark, f"{tmp_path}/out/result_values").read()
    assert collect_series(values_df.filter("variable = 'thermal'"), "component", "mw")[
        "VoLL_1"
    ] == [0, 0, 130, 0]


def test_validate_reports_issue_and_fails(case_dir, tmp_path, capsys):
    example_case.write_folder(
        tmp_path / "cases" / "biomass",
        example_case.case_with_rename("Customer_PV_s", "biomass_s"),
    )
    assert (
        main(
            [
                "validate",
                f"{tmp_path}/cases/*",
                "--out",
                f"{tmp_path}/out",
                *FOUR_HOUR_ARGS,
            ]
        )
        == 1
    )
    assert any(
        "biomass " in line and "unsupported_must_run" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_validate_rejects_directory_without_case_files(case_dir, tmp_path, capsys):
    assert main(["validate", f"{tmp_path}/cases", "--out", f"{tmp_path}/out"]) == 2
    assert "No case files" in capsys.readouterr().err


def test_audit_checks_external_results_against_case(case_dir, tmp_path, capsys):
    results_dir = example_case.write_folder(
        tmp_path / "solver", example_case.RESULT_TEXTS
    )
    assert (
        main(
            [
                "audit",
                case_dir,
                "--results",
                results_dir,
                "--out",
                f"{tmp_path}/out",
                *BASE_CASE_ARGS,
            ]
        )
        == 1
    )
    assert "|base|1998|0|0|1|1|1|1|2|2|false|" in capsys.readouterr().out.replace(
        " ", ""
    )

    (tmp_path / "solver" / "results_2000").mkdir()
    assert main(["inventory", "--results", results_dir]) == 1
    listing = capsys.readouterr().out.replace(" ", "")
    assert (
        "|1998|5|curtailment.csv,demand.csv|" in listing
        and "|results_2000||2000|0|" in listing
    )


def test_audit_fails_on_missing_years_unknown_cases_and_invalid_timestamps(
    spark, case_dir, tmp_path, capsys
):
    def run_audit(name, files, options):
        results_dir = example_case.write_folder(tmp_path / name, files)
        return main(
            [
                "audit",
                case_dir,
                "--results",
                results_dir,
                "--out",
                f"{tmp_path}/{name}_out",
                *options,
            ]
        )

    assert run_audit("nothing", {"notes.txt": ""}, FOUR_HOUR_ARGS) == 1
    assert "|base|1998|unsolved|" in capsys.readouterr().out.replace(" ", "")

    assert run_audit("ownerless", example_case.RESULT_TEXTS, FOUR_HOUR_ARGS) == 2
    assert "none of the given cases" in capsys.readouterr().err

    assert (
        run_audit(
            "untimed",
            {"base/results1998/flows.csv": "DateTime,1\nnoon,5\n"},
            FOUR_HOUR_ARGS,
        )
        == 1
    )
    invalid_ts_df = StoredTable(spark, f"{tmp_path}/untimed_out/untimed_lines").read()
    assert collect_rows(invalid_ts_df, "weather_year", "file_name", "row_idx") == [
        (1998, "flows.csv", 1)
    ]
    assert not AuditResult(
        invalid_ts_df.selectExpr("true AS passed"),
        invalid_ts_df.limit(0),
        invalid_ts_df,
    ).passed()


def test_query_writes_parquet(spark, sample_dir, tmp_path):
    assert (
        main(
            ["query", "grid_zones", "--data", sample_dir, "--out", f"{tmp_path}/zones"]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/zones").filter("bus_type = 'REF'").count() > 0
    )
