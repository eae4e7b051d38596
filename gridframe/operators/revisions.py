"""Change detection between two revisions of a case file, using Merkle trees.

A tree has one row per node. Block 0 is the root, with the file's ``header``, its ``line_count`` and a ``digest`` over
all blocks. Every other block covers a fixed range of data lines from ``first_row``, and has a ``digest`` over the
header and its ``line_digests``. A comparison descends only where digests differ. Lines are hashed as parsed cells,
padded or truncated to the header width, so line endings, quoting and extra cells do not affect the digests.
"""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, sql_literal, is_in
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY
from gridframe.operators.joins import union_by_name
from gridframe.sources.case_files import FILE_KEY, SHEET_PATHS

NODE_KEY = [*FILE_KEY, "block"]
REVISION_KEY = [*FILE_KEY, "new_revision"]

_IS_HOURLY_FILE = is_in(
    "file_path", (SHEET_PATHS[sheet] for sheet in ("demand", "variability", "budget"))
)


def block_index_sql(row_idx: str, block_rows: int) -> str:
    """Return the SQL expression for a line's block index. Block 0 contains only the header (row 0)."""
    return f"({row_idx} + {block_rows - 1}) div {block_rows}"


def hash_blocks(lines: DataFrame, block_rows: int) -> DataFrame:
    """Group each file's ``lines`` into blocks and hash them. Block 0 is still a leaf containing only the header."""
    padded_cells_sql = (
        "slice(concat(cells, array_repeat('', size(header))), 1, size(header))"
    )
    hashed_lines = lines.selectExpr(
        *FILE_KEY,
        "revision",
        "row_idx",
        f"{block_index_sql('row_idx', block_rows)} AS block",
        "if(row_idx = 0, header, NULL) AS own_header",
        "xxhash64(header) AS header_digest",
        f"xxhash64(if(size(cells) = size(header), cells, {padded_cells_sql})) AS line_digest",
    )
    return (
        hashed_lines.groupBy(*NODE_KEY, "revision", "header_digest")
        .agg(
            *exprs(
                "min(row_idx) AS first_row",
                "first(own_header, true) AS header",
                "sort_array(collect_list(struct(row_idx, line_digest)) FILTER (WHERE row_idx > 0)) AS lines",
            )
        )
        .selectExpr(
            "* EXCEPT (header_digest, lines)",
            "lines.line_digest AS line_digests",
            "xxhash64(block, header_digest, lines.line_digest) AS digest",
        )
    )


def compute_merkle_roots(blocks: DataFrame) -> DataFrame:
    """Compute each file's root node from the output of ``hash_blocks``."""
    return blocks.groupBy(*FILE_KEY, "revision").agg(
        *exprs(
            "0L AS block",
            "first(header, true) AS header",
            "sum(size(line_digests)) AS line_count",
            "bit_xor(digest) AS digest",
        )
    )


def compare_roots(old_roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Compare each new root with the old one, if any. Return both revisions and line counts, and a ``differs`` flag."""
    previous = old_roots.selectExpr(
        *FILE_KEY, "struct(revision, header, line_count, digest) AS old"
    )
    return new_roots.join(previous, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "old.revision AS old_revision",
        "revision AS new_revision",
        "NOT old.header <=> header AS header_changed",
        "coalesce(old.line_count, 0) AS old_lines",
        "line_count AS new_lines",
        "NOT old.digest <=> digest AS differs",
    )


def find_changed_blocks(
    files: DataFrame, old_blocks: DataFrame, new_blocks: DataFrame
) -> DataFrame:
    """Return the new version of each changed block in files whose roots differ, with its ``touched`` row indices.

    A block deleted in the new revision is returned with a null digest. A header change marks every line as touched.
    """
    changed_files = files.filter("differs").selectExpr(*REVISION_KEY, "header_changed")

    def prepare_join_side(blocks: DataFrame, alias: str) -> DataFrame:
        struct_sql = f"struct(first_row, digest, line_digests) AS {alias}"
        return (
            blocks.filter("block > 0")
            .selectExpr(*NODE_KEY, struct_sql)
            .join(changed_files, FILE_KEY)
        )

    diff_mask_sql = "zip_with(nvl(old.line_digests, array()), nvl(new.line_digests, array()), (a, b) -> NOT a <=> b)"
    touched_sql = f"transform({diff_mask_sql}, (differs, i) -> if(differs OR header_changed, first_row + i, NULL))"
    return (
        prepare_join_side(old_blocks, "old")
        .join(
            prepare_join_side(new_blocks, "new"),
            [*changed_files.columns, "block"],
            "full",
        )
        .filter("NOT old.digest <=> new.digest")
        .selectExpr("*", "coalesce(new.first_row, old.first_row) AS first_row")
        .selectExpr(
            *REVISION_KEY,
            "block",
            "first_row",
            "new.digest",
            "new.line_digests",
            f"array_compact({touched_sql}) touched",
        )
    )


def stale_years(blocks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the weather years that each revision invalidates, from the output of ``find_changed_blocks``.

    An hourly line affects the years whose row range contains it. All years are affected by the first demand line (which
    also holds the value of lost load), by fuel prices (because their mean is used) and by any line of a list file.
    """
    affects_voll = (
        f"file_path = {sql_literal(SHEET_PATHS['demand'])} AND touched[0] = 1"
    )
    is_stale = f"NOT {_IS_HOURLY_FILE} OR {affects_voll} OR exists(touched, row -> row BETWEEN start_row AND end_row)"
    return (
        blocks.join(calendar, CASE_KEY)
        .filter(is_stale)
        .selectExpr(*CASE_YEAR_KEY, "file_path", "new_revision")
        .distinct()
    )


def build_change_report(
    files: DataFrame, blocks: DataFrame, stale: DataFrame
) -> DataFrame:
    """Count the added, removed, changed and unchanged lines and the stale years of each file from ``compare_roots``."""
    block_stats = blocks.selectExpr(
        *FILE_KEY, "size(touched) AS rows", "touched[0] AS first_row"
    )
    file_stats = (
        union_by_name(block_stats, stale.selectExpr(*FILE_KEY, "weather_year"))
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "sum(rows) AS rows",
                "min(first_row) AS first_touched_row",
                "int(count(weather_year)) AS years",
            )
        )
    )
    return files.join(file_stats, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "old_revision",
        "new_revision",
        "header_changed",
        "greatest(new_lines - old_lines, 0) AS added_rows",
        "greatest(old_lines - new_lines, 0) AS removed_rows",
        "coalesce(rows, 0) - added_rows - removed_rows AS changed_rows",
        "least(old_lines, new_lines) - changed_rows AS kept_rows",
        "first_touched_row",
        "coalesce(years, 0) AS stale_years",
    )
