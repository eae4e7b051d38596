"""Tests for CSV parsing, including parity with Python's csv module and files read across many input splits."""

import csv
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gridframe.functions.csv_text import (
    as_int,
    as_number,
    as_timestamp,
    quote_cell,
    split_cells,
)
from gridframe.sources.case_files import (
    RawCases,
    build_case_settings,
    parse_checked_cells,
    file_account,
    parse_list_table,
)
from gridframe.sources.csv_lines import explode_lines, scan_texts
from tests import example_case
from tests.tables import create_df, collect_rows, settings

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def evaluate(spark, expression: str, texts) -> dict:
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .selectExpr("text", expression)
        .collect()
    )


def test_split_cells_matches_python_csv_reader(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," ', repeat=length)
    ]
    lines.append('"' + 'long, ""cell""' * 20_000)
    csv.field_size_limit(1 << 20)
    assert evaluate(spark, split_cells("text"), lines) == {
        line: next(csv.reader([line])) for line in lines
    }


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8", exclude_characters="\n")
            | st.sampled_from('",')
        ),
        min_size=30,
    )
)
def test_quoted_names_round_trip(spark, names):
    line_expr = f"concat({quote_cell('text')}, ',x')"
    assert evaluate(spark, split_cells(line_expr), names) == {
        name: [name, "x"] for name in names
    }


def test_number_parsing(spark):
    valid = {"1": 1, " -2.50 ": -2.5, "+.5": 0.5, "5.": 5, "1E-7": 1e-7, "2e+3": 2000}
    invalid = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
    ]
    invalid += ["1,5", "1 0", "\t1", "1\r", "١"]
    assert evaluate(
        spark, as_number("text"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_int_parsing(spark):
    expected = {
        "2": 2,
        "2.0": 2,
        "2e1": 20,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
        "1e999": None,
    }
    assert evaluate(spark, as_int("text"), expected) == expected


def test_timestamp_parsing_is_timezone_naive(spark):
    valid = {
        "1998-04-05T02:00:00": datetime(1998, 4, 5, 2),
        "1998-01-01 00:00:00.5": datetime(1998, 1, 1, 0, 0, 0, 500000),
    }
    invalid = [
        "1998-01-01",
        "1998-1-1 00:00:00",
        "1998-02-30 00:00:00",
        "1998-01-01 24:00:00",
        "1998-01-01T00:00:00Z",
    ]
    assert evaluate(
        spark, as_timestamp("text"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_empty_file_yields_null_header_row(spark):
    files_df = create_df(
        spark,
        "file int, csv_text string",
        [(1, ""), (2, BYTE_ORDER_MARK + "\r\n"), (3, "\na\r\n\r\n,\nb")],
    )
    assert collect_rows(
        explode_lines(files_df), "file", "row_idx", "header", "cells"
    ) == [
        (1, 0, None, None),
        (2, 0, None, None),
        (3, 0, ["a"], ["a"]),
        (3, 1, ["a"], ["", ""]),
        (3, 2, ["a"], ["b"]),
    ]


@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_row_index_is_preserved_across_splits_and_blocks(spark, tmp_path, block_bytes):
    body = "".join(
        f"{row_idx},x\r\n" + "\n" * (row_idx % 3) for row_idx in range(1, 5001)
    )
    example_case.write_folder(
        tmp_path,
        {
            "a b+c.csv": BYTE_ORDER_MARK + "n,name\n" + body,
            "d.csv": "\n" * 9000 + "m\n1",
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        texts_df = scan_texts(spark, [str(tmp_path)], "*.csv", block_bytes)
        lines_df = explode_lines(
            texts_df.selectExpr("*", "substring_index(path, '/', -1) AS name")
        )
        assert collect_rows(lines_df.filter("row_idx = 0"), "name") == [
            ("a b+c.csv",),
            ("d.csv",),
        ]
        assert collect_rows(
            lines_df.filter("row_idx > 0"), "name", "row_idx", "header", "cells"
        ) == [
            *(
                ("a b+c.csv", row_idx, ["n", "name"], [str(row_idx), "x"])
                for row_idx in range(1, 5001)
            ),
            ("d.csv", 1, ["m"], ["1"]),
        ]


def test_from_folders_ignores_unexpected_files_and_uses_capacity_folder(
    spark, tmp_path
):
    files = {
        **example_case.CASE_TEXTS,
        "backup/oprsv_zones.csv": "Zone\n7\n",
        "rerun/capacity.csv": "EndCap,Resource\n5,x\n",
    }
    for name in ("case_12", "dry year"):
        example_case.write_folder(tmp_path / name, files)
    raw_cases = RawCases.from_folders(spark, [f"{tmp_path}/*"], capacity_folder="rerun")
    assert collect_rows(raw_cases.cases, "case_name", "case_id = 12") == [
        ("case_12", True),
        ("dry year", False),
    ]
    assert (
        collect_rows(
            parse_list_table(raw_cases.lines, "capacity_rows"),
            "resource",
            "endcap",
            "endenergycap",
        )
        == [("x", 5, None)] * 2
    )


def test_empty_file_on_disk_is_reported_as_present_with_zero_rows(spark, tmp_path):
    expansion_path = "results/network_expansion.csv"
    for name, files in {
        "case_1": {expansion_path: ""},
        "case_2": {expansion_path: "\r\n"},
        "case_3": {"notes": "x"},
    }.items():
        example_case.write_folder(tmp_path / "group" / name, files)
    raw_cases = RawCases.from_folders(
        spark, [f"{tmp_path}/g*/case_{{1,2}}", f"{tmp_path}/group/case_3"]
    )
    assert collect_rows(build_case_settings(raw_cases), "case_id", "has_expansion") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    file_stats_df = file_account(
        raw_cases, parse_checked_cells(raw_cases.lines)
    ).filter(f"file_path = '{expansion_path}'")
    assert collect_rows(file_stats_df, "case_id", "column_count", "row_count") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, None, None),
    ]


def test_from_folders_rejects_duplicate_folder_names(spark, tmp_path):
    folders = [
        example_case.write_folder(tmp_path / parent / "base", example_case.CASE_TEXTS)
        for parent in "ab"
    ]
    with pytest.raises(ValueError, match="Two case folders share a name"):
        RawCases.from_folders(spark, folders)
