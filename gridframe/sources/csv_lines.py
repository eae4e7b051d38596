"""Parse CSV files into tables of numbered lines and cells.

A *lines* table has the file's key columns, its ``header`` array, ``row_idx`` and the ``cells`` array. Data lines are
numbered from 1. Row 0 is the header line and exists even for an empty file, whose ``header`` is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.csv_text import split_cells, split_lines
from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over,
)
from gridframe.functions.paths import decode_uri_path
from gridframe.operators.joins import hint_merge_join

_BLOCK_BYTES = 1 << 20


def ensure_block_offsets(texts: DataFrame) -> DataFrame:
    """Add ``lines_before`` to ``texts`` if it is missing, treating each whole file as a single block."""
    return (
        texts
        if "lines_before" in texts.columns
        else texts.selectExpr("*", "0L AS lines_before")
    )


def explode_lines(texts: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per line without a shuffle. Accepts whole files or ``scan_texts`` blocks."""
    return (
        ensure_block_offsets(texts)
        .selectExpr("* EXCEPT (csv_text)", f"{split_lines('csv_text')} AS lines")
        .selectExpr("*", f"{split_cells('get(lines, 0)')} AS header")
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)")
        .filter("lines_before = 0 OR position > 0")
        .selectExpr(
            "* EXCEPT (lines_before, position, line)",
            "greatest(lines_before - 1, 0) + coalesce(position, 0) AS row_idx",
            f"{split_cells('line')} AS cells",
        )
    )


def scan_texts(
    spark: SparkSession,
    folders: Sequence[str],
    name_glob: str,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Recursively read the files in ``folders`` that match ``name_glob``, keyed by ``path``. Empty files are skipped.

    Each file is returned as blocks of ``csv_text`` that start with the file's header, and ``lines_before`` is the
    block's line offset within the file. Lines are numbered within each input split and then offset by the line counts
    of the preceding splits, so no task has to hold a whole file.
    """
    file_key = ["location"]
    split_key = ["location", "split_start"]
    running_window = over(split_key, "arrival", FRAME_THROUGH_CURRENT_ROW)
    lines = (
        spark.read.text(
            list(folders),
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=name_glob,
        )
        .filter(r"value NOT IN ('', '\r')")
        .selectExpr(
            "_metadata.file_path AS location",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS arrival",
            r"concat(value, '\n') AS line",
        )
    )
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(*exprs("count(*) AS line_count", "min_by(line, arrival) AS first_line"))
        .selectExpr(
            *split_key,
            f"coalesce(sum(line_count) {over(file_key, 'split_start', FRAME_BEFORE_CURRENT_ROW)}, 0) AS in_earlier_splits",
            f"first(first_line) {over(file_key, 'split_start', FRAME_THROUGH_CURRENT_ROW)} AS header_line",
        )
    )
    blocks = (
        lines.selectExpr(
            "*",
            f"count(*) {running_window} AS place",
            f"sum(octet_length(line)) {running_window} AS size",
        )
        .selectExpr("*", f"size div {block_bytes} AS block")
        .groupBy(*split_key, "block")
        .agg(*exprs("sort_array(collect_list(struct(place, line))) AS own"))
    )
    return blocks.join(hint_merge_join(split_offsets), split_key).selectExpr(
        f"{decode_uri_path('location')} AS path",
        "in_earlier_splits + own[0].place - 1 AS lines_before",
        "concat(if(lines_before > 0, header_line, ''), array_join(own.line, '')) AS csv_text",
    )


def explode_cells(lines: DataFrame) -> DataFrame:
    """Return one row per data line and header column, adding ``col_idx`` (1-based), ``heading`` and ``cell``.

    Short lines are padded with nulls, and cells beyond the header width are dropped.
    """
    return (
        lines.filter("row_idx > 0")
        .selectExpr("*", "posexplode(arrays_zip(header, cells)) AS (position, pair)")
        .filter("pair.header IS NOT NULL")
        .selectExpr(
            "* EXCEPT (position, pair)",
            "position + 1 AS col_idx",
            "pair.header AS heading",
            "pair.cells AS cell",
        )
    )
