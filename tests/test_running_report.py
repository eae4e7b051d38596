"""Tests for the incremental report as result files are created, appended to, overwritten and deleted."""

import os

import pytest

from gridframe.cli import main
from gridframe.sources.layout import RESULT_FILES
from tests.example_case import write_folder
from tests.tables import hour

THERMAL = RESULT_FILES["thermal"]
REPORT_COLUMNS = ["run_name", "weather_year", "nse_mwh", "status"]


def build_thermal_csv(*unserved_mw: int) -> str:
    return "DateTime,gas,VoLL_1\n" + "".join(
        f"{hour(hour_idx)},50,{mw}\n" for hour_idx, mw in enumerate(unserved_mw)
    )


def test_cli_reports_all_folders_when_run_numbers_collide(spark, tmp_path, capsys):
    files = {
        f"{run}/results_1998/{THERMAL}": build_thermal_csv(mw)
        for run, mw in [("case_1", 2), ("run_1", 3)]
    }
    root = write_folder(
        tmp_path / "results",
        files | {f"run_1/results_1999/{THERMAL}": build_thermal_csv(8)},
    )
    assert (
        main(
            [
                "report",
                "--results",
                root,
                "--state",
                str(tmp_path / "state"),
                "--years",
                "1998",
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "case_1: nse for 1998 is 2.0\nrun_1: nse for 1998 is 3.0\n"
    )
