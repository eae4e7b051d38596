"""Parquet tables with atomic overwrite and merge.

Spark's overwrite mode deletes existing data first, so a job that fails midway loses the table. Here every write goes to
a new directory under ``data/`` and becomes visible only once a commit file under ``commits/`` references it. Nothing is
ever deleted; ``superseded`` lists the directories eligible for cleanup. If two writers conflict, the later one fails.
"""

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridframe.functions.expressions import exprs
from gridframe.sources.filesystem import Folder, qualify_path
from gridframe.workspace import (
    run_concurrently,
    estimated_bytes,
    range_partition_for_write,
    get_parallelism,
    portioned,
    splittable_writer,
)

# Target input size per case bucket. Each bucket is further partitioned by sheet or year.
CASE_BUCKET_BYTES = 1 << 30

# Target CSV size per task, roughly one million cells.
TASK_TEXT_BYTES = 4 << 20
_MIN_TEXT_BYTES = 1 << 20


class _CommitLog:
    """Commit log that tracks a table's data directories (``parts``) and the number of writes each contains."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._folder = Folder(self.path)
        self._known = {"number": 0, "parts": {}}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit()["number"] > 0

    def superseded(self) -> list[str]:
        """Return the data directories that the latest commit does not reference."""
        data_dirs = {
            f"data/{entry.base_name}" for entry in self._folder.entries("data")
        }
        return [
            f"{self.path}/{data_dir}"
            for data_dir in sorted(data_dirs - self._last_commit()["parts"].keys())
        ]

    def _last_commit(self) -> dict:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._known["number"], 1
        while step:
            found = self._folder.exists(_commit_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._known["number"]:
            self._known = json.loads(self._folder.read(_commit_path(version)))
        return self._known

    def _commit(
        self,
        previous_commit: dict,
        schema: StructType,
        parts: dict[str, int],
        case_buckets: int = 0,
    ) -> None:
        version = previous_commit["number"] + 1
        commit = {
            "number": version,
            "schema": schema.jsonValue(),
            "parts": parts,
            "case_buckets": case_buckets,
        }
        self._folder.create("commits")
        try:
            self._folder.write_new(
                self.spark, _commit_path(version), json.dumps(commit).encode()
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job has changed {self.path} in the meantime."
            ) from error
        self._known = commit

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        data_dir = f"data/{uuid.uuid4().hex}"
        splittable_writer(df).partitionBy(*partition_by).parquet(
            f"{self.path}/{data_dir}"
        )
        return data_dir

    def _scan(self, commit: dict, data_dirs: Sequence[str] = ()) -> DataFrame:
        if not commit["number"]:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        schema = StructType.fromJson(commit["schema"])
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs or commit["parts"]]
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


class StoredTable(_CommitLog):
    """A table that is fully overwritten on every write."""

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), case_buckets: int = 0
    ) -> DataFrame:
        """Overwrite the table with ``df``, partitioned by ``partition_by``, and return the stored table.

        If ``case_buckets`` is set, also partition into that many buckets so single-case reads can prune partitions.
        """
        previous_commit = self._last_commit()
        if case_buckets:
            df = _with_case_bucket(df, case_buckets)
            partition_by = ["case_bucket", *partition_by]
        self._commit(
            previous_commit, df.schema, {self._write(df, partition_by): 1}, case_buckets
        )
        return self.read()

    def read(self, case_id: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered to one case."""
        commit = self._last_commit()
        condition = "true" if case_id is None else f"case_id = {case_id}"
        if case_id is not None and commit.get("case_buckets"):
            condition += f" AND case_bucket = {case_id % commit['case_buckets']}"
        return self._scan(commit).filter(condition).drop("case_bucket")


class MergedTable(_CommitLog):
    """A merge-on-read table. Each merge adds one data directory, with files range-partitioned by ``sort_by``.

    ``resolve`` reduces old and new rows to the current state. Whenever ``fan_in`` directories hold the same number of
    merges they are compacted into one, so directory count and write amplification are logarithmic in the merge count.

    Set ``resolves_by_range`` if ``resolve`` only compares rows with equal ``sort_by`` values. Rows are then
    repartitioned before they are resolved, so no task builds a hash table over its entire scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        resolves_by_range: bool = False,
    ):
        super().__init__(spark, path)
        self._sort_by = sort_by
        self._resolve = resolve
        self._fan_in = fan_in
        self._resolves_by_range = resolves_by_range

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the materialized ``keys``.

        Row groups outside the min/max bounds of ``keys`` are skipped.
        """
        df = self._scan(self._last_commit())
        if keys is not None:
            bounds = keys.selectExpr(
                *(f"struct(min({column}), max({column}))" for column in keys.columns)
            ).first()
            for column, (min_value, max_value) in zip(keys.columns, bounds):
                df = df.filter(df[column].between(min_value, max_value))
        if self._resolves_by_range:
            df = portioned(df, *self._sort_by)
        if keys is not None:
            # A semi join would be pushed below the repartition and cause a second shuffle.
            df = df.join(keys.distinct(), keys.columns).selectExpr(*df.columns)
        return self._resolve(df)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge ``batch_df`` into the table. This is idempotent if ``resolve`` removes duplicates."""
        previous_commit, merge_count = self._last_commit(), 1
        parts = dict(previous_commit["parts"])
        while (
            len(
                tier_dirs := [
                    data_dir
                    for data_dir, count in parts.items()
                    if count == merge_count
                ]
            )
            >= self._fan_in - 1
        ):
            batch_df = self._resolved(batch_df).unionByName(
                self._scan(previous_commit, tier_dirs)
            )
            merge_count += sum(map(parts.pop, tier_dirs))
        resolved_df = self._resolved(batch_df).sortWithinPartitions(*self._sort_by)
        self._commit(
            previous_commit,
            resolved_df.schema,
            {**parts, self._write(resolved_df): merge_count},
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        """Return the resolved rows, range-partitioned by ``sort_by``."""
        if self._resolves_by_range:
            return self._resolve(range_partition_for_write(df, *self._sort_by))
        return self._resolve(df).repartitionByRange(*self._sort_by)


def publish_all(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    case_buckets: int = 0,
) -> dict[str, DataFrame]:
    """Publish ``tables`` concurrently to ``<out_dir>/<name>`` and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession

    def publish_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{out_dir}/{name}")
        return table.publish(
            tables[name], (partition_by or {}).get(name, ()), case_buckets
        )

    return dict(zip(tables, run_concurrently(spark, publish_table, tables)))


def cluster_for_write(
    df: DataFrame, case_buckets: int, *partition_by: str
) -> DataFrame:
    """Cluster rows by output partition and sort them by case. Large partitions are split across tasks.

    Spark would split by compressed size, leaving each task millions of hourly rows to sort. Data with a ``ts`` column
    is therefore range-partitioned. The number of ranges scales with the input, and a large case may span several.
    """
    partition_cols = ["case_bucket", *partition_by]
    df = _with_case_bucket(df, case_buckets)
    clustered_df = (
        range_partition_for_write(df, *partition_cols, "case_id", "ts")
        if "ts" in df.columns
        else df.hint("rebalance", *partition_cols)
    )
    return clustered_df.sortWithinPartitions(*partition_cols, "case_id").drop(
        "case_bucket"
    )


def repartition_by_text_size(
    files_df: DataFrame, partition_exprs: Sequence[str], file_key: Sequence[str]
) -> DataFrame:
    """Repartition to about ``TASK_TEXT_BYTES`` of ``csv_text`` per task, since each writer sorts all its parsed cells.

    Output partitions, identified by ``partition_exprs``, are assigned consecutive byte ranges and the total is split
    evenly across tasks, so each partition is written by few tasks. Collects one size per partition to the driver.
    """
    partition_hash = f"xxhash64({', '.join(partition_exprs)})"
    sizes_df = files_df.selectExpr(
        f"{partition_hash} AS folder", "coalesce(octet_length(csv_text), 0) + 1 AS size"
    )
    range_entries, total_bytes = [], 0
    for hash_value, size in sorted(sizes_df.groupBy("folder").sum("size").collect()):
        range_entries.append(f"{hash_value}L, array({total_bytes}L, {size}L)")
        total_bytes += size
    if not range_entries:
        return files_df
    bytes_per_task = min(
        TASK_TEXT_BYTES,
        max(
            _MIN_TEXT_BYTES,
            math.ceil(total_bytes / get_parallelism(files_df.sparkSession)),
        ),
    )
    range_expr = f"map({', '.join(range_entries)})[{partition_hash}]"
    task_id_expr = f"int(({range_expr}[0] + pmod(xxhash64({', '.join(file_key)}), {range_expr}[1])) div {bytes_per_task})"
    return files_df.repartitionById(
        math.ceil(total_bytes / bytes_per_task), *exprs(task_id_expr)
    )


def estimate_case_buckets(source_df: DataFrame) -> int:
    """Estimate the number of case buckets for tables derived from the files that ``source_df`` scans."""
    return max(1, math.ceil(estimated_bytes(source_df) / CASE_BUCKET_BYTES))


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _with_case_bucket(df: DataFrame, case_buckets: int) -> DataFrame:
    return df.selectExpr("*", f"pmod(case_id, {case_buckets}) AS case_bucket")
