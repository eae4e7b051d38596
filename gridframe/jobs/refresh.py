"""Incrementally refresh the typed case tables, writing only the blocks of lines that a revision changes."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.expressions import exprs
from gridframe.keys import CASE_KEY
from gridframe.operators import revisions, validation
from gridframe.operators.joins import union_by_name
from gridframe.operators.revisions import NODE_KEY, REVISION_KEY, block_index_sql
from gridframe.operators.rows import keep_first_per_key
from gridframe.operators.timeseries import weather_year_calendar
from gridframe.sources import case_files
from gridframe.sources.case_files import FILE_KEY, RawCases
from gridframe.sources.csv_lines import explode_lines, ensure_block_offsets
from gridframe.sources.layout import FIELDS
from gridframe.sources.stored import MergedTable
from gridframe.sources.tables import SCHEMAS, Tables, get_schema_ddl
from gridframe.workspace import (
    materialize,
    materialize_all,
    splittable_writer,
    repartition_across_cores,
)

# One week of hourly rows. Part of the storage format, since hash trees with different block sizes are not comparable.
BLOCK_ROWS = 168

_UNPARSABLE_CELLS_SCHEMA = (
    "case_id bigint, row_idx bigint, column_name string, needed boolean"
)


class CaseStore:
    """Typed case tables stored under ``path``, with a Merkle tree of each file's current revision.

    Each refresh appends the rows of changed blocks under a new ``batch`` ID. Rows are visible only while the tree
    references their batch for their block. The tree is committed last, so an interrupted refresh has no visible effect
    and is safe to retry. Superseded rows remain on disk until the cases are loaded into a new store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._tree = MergedTable(
            spark,
            f"{path}/hash_tree",
            NODE_KEY,
            lambda df: keep_first_per_key(df, NODE_KEY, "revision DESC"),
        )
        self._cases = MergedTable(
            spark, f"{path}/cases", CASE_KEY, lambda df: df.distinct()
        )
        self._stale = MergedTable(
            spark, f"{path}/stale_years", REVISION_KEY, lambda df: df.distinct()
        )

    def refresh(self, raw: RawCases, settings: DataFrame) -> DataFrame:
        """Apply the files in ``raw`` that are new or have a higher revision, and return their change report.

        ``settings`` provides the case calendars. Files absent from ``raw`` are left unchanged.
        See ``build_change_report`` for the report format.
        """
        tree = self._tree.read() if self._tree.exists() else _empty_hash_tree(raw)
        old_roots = materialize(tree.filter("block = 0"))
        incoming = ensure_block_offsets(raw.texts).join(
            old_roots.selectExpr(*FILE_KEY, "revision AS stored"), FILE_KEY, "left"
        )
        texts = materialize(
            repartition_across_cores(
                incoming.filter("stored IS NULL OR revision > stored"),
                *FILE_KEY,
                "lines_before",
            ),
            "wide",
        )
        block_hashes = materialize(
            revisions.hash_blocks(explode_lines(texts), BLOCK_ROWS)
        )
        new_roots = revisions.compute_merkle_roots(block_hashes)
        file_diffs = materialize(revisions.compare_roots(old_roots, new_roots))
        changed_blocks = materialize(
            revisions.find_changed_blocks(file_diffs, tree, block_hashes)
        )

        # Skip newly added cases, which have no solved years to invalidate.
        stale_years = revisions.stale_years(
            changed_blocks.join(old_roots, CASE_KEY, "left_semi"),
            weather_year_calendar(settings),
        )
        stale_years, report = materialize_all(
            stale_years,
            revisions.build_change_report(file_diffs, changed_blocks, stale_years),
        )
        if (
            not self._cases.exists()
            or not raw.cases.join(self._cases.read(), CASE_KEY, "left_anti").isEmpty()
        ):
            self._cases.merge(raw.cases)
        if not self._tree.exists() or not file_diffs.isEmpty():
            batch_id = secrets.randbits(63)
            self._append(texts, changed_blocks, batch_id)
            self._stale.merge(stale_years)
            leaves = changed_blocks.drop("touched").withColumnRenamed(
                "new_revision", "revision"
            )
            self._tree.merge(
                union_by_name(new_roots, leaves).selectExpr(
                    "*", f"{batch_id}L AS batch"
                )
            )
        return report

    def tables(
        self, settings: DataFrame | None = None, cases: DataFrame | None = None
    ) -> Tables:
        """Return the current input tables, optionally filtered to ``cases``. They match the output of a full ingest.

        ``study_cases`` takes its calendar from ``settings`` if given.
        """

        def load_table(table: str) -> DataFrame:
            if table == "study_cases":
                return case_files.case_settings_from_headers(
                    _read_for_cases(self._cases, cases), self._roots(cases), settings
                )
            return self._current(table, get_schema_ddl(table), cases).select(
                *SCHEMAS[table]
            )

        return Tables(load_table)

    def file_findings(self, cases: DataFrame | None = None) -> DataFrame:
        """Return the current revisions' missing files, missing columns and invalid numbers without rereading raw text."""
        headers = case_files.build_header_lines(self._roots(cases))
        return validation.file_findings(
            case_files.find_missing_files(
                case_files.list_expected_files(
                    _read_for_cases(self._cases, cases), headers
                )
            ),
            case_files.find_missing_columns(headers),
            self._current("unreadable_numbers", _UNPARSABLE_CELLS_SCHEMA, cases),
        )

    def digests(self) -> DataFrame:
        """Return one ``digest`` per case, computed over the content of all its current files."""
        return (
            self._roots()
            .groupBy(*CASE_KEY)
            .agg(*exprs("bit_xor(xxhash64(file_path, digest)) AS digest"))
        )

    def stale_years(self) -> DataFrame:
        """Return the weather years affected by any applied revision, each with the file and its ``new_revision``."""
        recorded = self._stale.read()
        applied = recorded.join(
            self._roots().select(*FILE_KEY, "revision"), FILE_KEY
        ).filter("new_revision <= revision")
        return applied.select(*recorded.columns)

    def _roots(self, cases: DataFrame | None = None) -> DataFrame:
        return _read_for_cases(self._tree, cases).filter("block = 0")

    def _current(self, table: str, schema: str, cases: DataFrame | None) -> DataFrame:
        """Return the visible rows of ``table``: those whose batch matches the hash tree entry for their block."""
        df = self._spark.read.schema(
            f"{schema}, file_path string, batch bigint"
        ).parquet(f"{self._path}/{table}")
        with_block_index = df.selectExpr(
            "*", f"{block_index_sql('row_idx', BLOCK_ROWS)} AS block"
        )
        return with_block_index.join(
            _read_for_cases(self._tree, cases), [*NODE_KEY, "batch"], "left_semi"
        )

    def _append(
        self, texts: DataFrame, changed_blocks: DataFrame, batch_id: int
    ) -> None:
        """Parse and append the lines of the changed blocks. Other lines are filtered out before being split into cells."""
        blocks_by_file = changed_blocks.groupBy(*FILE_KEY).agg(
            *exprs("collect_list(block) AS blocks")
        )
        lines = explode_lines(materialize(texts.join(blocks_by_file, FILE_KEY), "wide"))
        lines = lines.filter(
            f"array_contains(blocks, {block_index_sql('row_idx', BLOCK_ROWS)})"
        )

        def write_batch(table: str, df: DataFrame) -> DataFrame:
            batch_path = f"{self._path}/{table}/batch={batch_id}"
            splittable_writer(df).parquet(batch_path)
            return self._spark.read.schema(df.schema).parquet(batch_path)

        for table in FIELDS:
            write_batch(table, case_files.parse_list_table(lines, table, "file_path"))
        cells = write_batch(
            "series_cells",
            case_files.parse_checked_cells(lines, "file_path").drop("ragged"),
        )
        write_batch("unreadable_numbers", case_files.unreadable_numbers(lines, cells))


def _read_for_cases(table: MergedTable, cases: DataFrame | None) -> DataFrame:
    return (
        table.read()
        if cases is None
        else table.read().join(cases, CASE_KEY, "left_semi")
    )


def _empty_hash_tree(raw: RawCases) -> DataFrame:
    block_hashes = revisions.hash_blocks(raw.lines, BLOCK_ROWS)
    return union_by_name(
        revisions.compute_merkle_roots(block_hashes), block_hashes
    ).limit(0)
