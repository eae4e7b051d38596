"""Tests for writing result folders: exact round trips, overwrite protection, and resuming an interrupted study."""

import random
from pathlib import Path

import pytest

from gridframe.jobs.results import load_results, report_unserved_energy
from gridframe.operators.unserved import unserved_lines
from gridframe.sources.filesystem import Folder, qualify_path
from gridframe.sources.layout import RESULT_FILES
from gridframe.sources.stored import StoredTable
from gridframe.workspace import materialize
from tests.example_case import write_folder
from tests.tables import create_df, hour, collect_rows

VALUES_SCHEMA = "case_id bigint, weather_year int, variable string, ts timestamp_ntz, slot int, name string, mw double"
FOLDERS_SCHEMA = "case_id bigint, weather_year int"
FILES_SCHEMA = "run_id bigint, folder string, file_name string, csv_text string"


def read_file_texts(root: Path) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_file_fingerprints(root: Path) -> dict[str, tuple[int, int]]:
    return {
        str(path.relative_to(root)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in root.rglob("*.csv")
    }


def test_write_rejects_path_outside_root(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out of"):
        Folder(qualify_path(spark, tmp_path / "root")).write("../flows.csv", [])


def test_load_records_malformed_lines_and_is_idempotent(spark, tmp_path):
    csv_text = "DateTime,1\n1998-01-01 00:00:00,5\nnoon,6\n1998-01-01 02:00:00\n"
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(1, "results_1998", "flows.csv", csv_text)] * 2
        + [(1, "copy", "demand.csv", "z\n1\n")],
    )
    assert collect_rows(load_results(files_df, str(tmp_path))) == collect_rows(
        load_results(files_df, str(tmp_path))
    )
    values_df = StoredTable(spark, f"{tmp_path}/result_values").read()
    assert values_df.filter("variable = 'flow' AND weather_year = 1998").count() == 3
    malformed_df = StoredTable(spark, f"{tmp_path}/suspect_lines").read()
    assert collect_rows(malformed_df, "row_idx", "unreadable_time", "cell_count") == [
        (2, True, 2),
        (3, False, 1),
    ]


def test_report_writes_one_line_per_folder(spark, tmp_path):
    thermal_file = RESULT_FILES["thermal"]
    file_rows = [
        (1, "results_1998", thermal_file, "t,VoLL_1\nx,12000000.5\n"),
        (1, "copy", thermal_file, ""),
        (1, "results_1999", "flows.csv", "t,VoLL_1\nx,1\n"),
    ]
    report_unserved_energy(
        create_df(spark, FILES_SCHEMA, file_rows), f"{tmp_path}/report"
    )
    assert collect_rows(spark.read.text(f"{tmp_path}/report")) == [
        ("nse for 1998 is 12000000.5",),
        ("nse for copy is 0.0",),
    ]
