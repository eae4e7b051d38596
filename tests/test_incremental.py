"""Tests that merges and streaming monitors match batch results in any delivery order and recover from failures."""

import dataclasses
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException

from gridframe.functions.expressions import exprs
from gridframe.jobs.merges import CapacityTable, ScheduleTable
from gridframe.sources.deliveries import split_into_batches
from gridframe.sources.layout import CAPACITY_PATH
from gridframe.sources.stored import MergedTable, StoredTable
from gridframe.sources.tables import read_table, get_schema_ddl
from gridframe.streaming.inbox import process_available, read_inbox
from gridframe.streaming.ledger import LedgerMonitor
from gridframe.streaming.monitors import DAILY_ENERGY, SHORTAGE_EPISODES, FlowAlerts
from tests.plans import plan_of
from tests.tables import delivery_time, create_df, hour, collect_rows, settings


def feed(spark, *values, component="VoLL_1", quantity="output"):
    """Build a schedule feed DataFrame from (hour, MW, attempt) tuples."""
    rows = [
        (
            1,
            1998,
            hour(hour_idx),
            component,
            quantity,
            mw,
            attempt,
            delivery_time(attempt),
        )
        for hour_idx, mw, attempt in values
    ]
    return create_df(spark, get_schema_ddl("schedule_feed"), rows)


def deliver(monitor, df, tmp_path):
    df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    process_available(
        monitor, read_inbox(df.sparkSession, f"{tmp_path}/inbox", "schedule_feed")
    )


def test_split_into_batches_preserves_row_count(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "case_files")
    batch_sizes = [batch_df.count() for batch_df in split_into_batches(files_df, 4)]
    assert (
        len(batch_sizes) == 4
        and min(batch_sizes) > 0
        and sum(batch_sizes) == files_df.count()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="lost executor"):
        table.publish(
            spark.range(0, 5, 1, 1).selectExpr(
                "if(id = 4, raise_error('lost executor'), id) AS id"
            )
        )
    assert collect_rows(table.read()) == [(0,), (1,)]
    assert len(table.superseded()) == 1


def test_conflicting_commit_is_rejected(spark, tmp_path, monkeypatch):
    slow_writer = StoredTable(spark, str(tmp_path))
    fast_writer = StoredTable(spark, str(tmp_path))
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        fast_writer.publish(spark.range(1))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        slow_writer.publish(spark.range(5))
    assert collect_rows(slow_writer.read()) == [(0,)]


def test_only_one_concurrent_commit_succeeds(spark, tmp_path):
    writers = [StoredTable(spark, str(tmp_path)) for _ in range(8)]
    barrier = Barrier(8)
    schema = spark.range(0).schema

    def commit(writer, version):
        barrier.wait()
        writer._commit({"number": version}, schema, {}, 1)

    with ThreadPoolExecutor(8) as pool:
        for version in range(20):
            errors = [
                future.exception()
                for future in [
                    pool.submit(commit, writer, version) for writer in writers
                ]
            ]
            assert Counter(map(type, errors)) == {type(None): 1, RuntimeError: 7}


def test_merge_writes_only_the_corrected_row(spark, tmp_path):
    table = ScheduleTable(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.merge(feed(spark, *((hour_idx, 1.0, 1) for hour_idx in range(8760))))
    files_before = set(table.read().inputFiles())
    table.merge(feed(spark, (4000, 5.0, 2)))
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == 8
        and files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert collect_rows(table.read(), "count(*)", "sum(mw)") == [(8760, 8764)]


def test_compaction_rewrites_only_folders_in_same_tier(spark, tmp_path):
    folders = []
    for merge_count in range(1, 10):
        table = MergedTable(
            spark, str(tmp_path), ["id"], lambda df: df.distinct(), fan_in=3
        )
        table.merge(spark.range(merge_count - 1, merge_count + 1))
        folders.append({file.rpartition("/")[0] for file in table.read().inputFiles()})
        assert collect_rows(table.read()) == [(i,) for i in range(merge_count + 1)]
    assert (
        list(map(len, folders)) == [1, 2, 1, 2, 3, 2, 3, 4, 1]
        and folders[2] < folders[7]
    )


def test_commit_metadata_size_is_constant_and_files_are_range_partitioned(
    spark, tmp_path
):
    for num_files in (1, 20):
        table = MergedTable(spark, f"{tmp_path}/{num_files}", ["id"], lambda df: df)
        conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": num_files,
        }
        with settings(spark, conf):
            table.merge(spark.range(100 * num_files).repartition(3))
    assert (
        len(
            {
                commit_file.stat().st_size
                for commit_file in tmp_path.glob("*/commits/*.json")
            }
        )
        == 1
    )
    by_file = table.read().selectExpr("id", "input_file_name() AS file").groupBy("file")
    assert (
        collect_rows(
            by_file.agg(*exprs("max(id) - min(id) + 1 - count(*) AS gaps")), "gaps"
        )
        == [(0,)] * 20
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        filtered_df = table.read(spark.range(150, 160, 9))
        assert "GreaterThanOrEqual(id,150), LessThanOrEqual(id,159)" in plan_of(
            filtered_df
        )
    assert collect_rows(filtered_df) == [(150,), (159,)]


def test_merge_keeps_latest_attempt_even_if_value_is_missing(spark, tmp_path):
    table = ScheduleTable(spark, str(tmp_path))
    corrections_df = feed(spark, (0, float("nan"), 2), (1, 7.0, 3))
    for batch_df in (
        corrections_df,
        feed(spark, (0, 1.0, 1), (1, 2.0, 1), (2, 3.0, 1), (2, 3.0, 1)),
        corrections_df,
    ):
        table.merge(batch_df)
    assert collect_rows(table.read(), "hour(ts)", "mw", "attempt") == [
        (0, None, 2),
        (1, 7, 3),
        (2, 3, 1),
    ]


def test_empty_revision_supersedes_older_revisions(spark, tmp_path):
    def create_files_df(*revisions):
        rows = [
            (
                case_id,
                CAPACITY_PATH,
                revision,
                "Resource,EndCap\n" + body,
                delivery_time(0),
            )
            for case_id, revision, body in revisions
        ]
        return create_df(spark, get_schema_ddl("case_files"), rows)

    table = CapacityTable(spark, str(tmp_path))
    initial_df = create_files_df(
        (1, 1, "a,1\nb,2\n"), (2, 1, "c,3\nd,4\n"), (3, 1, "e,5\ne,5\n")
    )
    for batch_df in (
        initial_df,
        create_files_df((1, 3, ""), (2, 2, "d,9\n")),
        initial_df,
    ):
        table.merge(batch_df)
    assert collect_rows(table.read(), "case_id", "row_idx", "resource", "endcap") == [
        (2, 1, "d", 9),
        (3, 1, "e", 5),
        (3, 2, "e", 5),
    ]


def test_late_data_merges_episodes_and_corrections_split_or_remove_them(
    spark, tmp_path
):
    def deliver_and_read_episodes(*values):
        monitor = LedgerMonitor(spark, SHORTAGE_EPISODES, str(tmp_path))
        deliver(monitor, feed(spark, *values), tmp_path)
        return collect_rows(
            monitor.read(), "hour(start_ts)", "hour_count", "energy_mwh"
        )

    assert deliver_and_read_episodes((0, 1.0, 1), (2, 4.0, 1)) == [(0, 1, 1), (2, 1, 4)]
    assert deliver_and_read_episodes((1, 2.0, 2)) == [(0, 3, 7)]
    assert deliver_and_read_episodes((1, 0.0, 3), (1, 9.0, 1)) == [(0, 1, 1), (2, 1, 4)]
    assert deliver_and_read_episodes((0, None, 2), (2, 1e-9, 2)) == []


def test_failure_between_ledger_and_summary_writes_recovers_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    monitor = LedgerMonitor(spark, DAILY_ENERGY, str(tmp_path))
    deliver(monitor, feed(spark, (0, 1.0, 1), (1, 2.0, 1)), tmp_path)
    original_merge = MergedTable.merge

    def fail_on_summary_merge(table, df):
        if table.path.endswith("summary"):
            raise RuntimeError("stopped")
        original_merge(table, df)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "merge", fail_on_summary_merge)
        deliver(monitor, feed(spark, (1, 5.0, 2), (2, 10.0, 1)), tmp_path)
    assert collect_rows(monitor.read(), "energy_mwh") == [(3,)]

    deliver(monitor, feed(spark, (0, 1.0, 1)), tmp_path)
    assert collect_rows(
        monitor.read(), "value_count", "corrected_count", "energy_mwh"
    ) == [(3, 1, 16)]


def test_only_days_affected_by_batch_are_reaggregated(spark, tmp_path):
    input_row_counts = []

    def recording_summarize(current_df):
        input_row_counts.append(current_df.count())
        return DAILY_ENERGY.summarize(current_df)

    monitor = LedgerMonitor(
        spark,
        dataclasses.replace(DAILY_ENERGY, summarize=recording_summarize),
        str(tmp_path),
    )
    deliver(
        monitor, feed(spark, *((hour_idx, 1.0, 1) for hour_idx in range(72))), tmp_path
    )
    deliver(monitor, feed(spark, (30, 5.0, 2)), tmp_path)
    assert input_row_counts == [72, 24]
    assert collect_rows(monitor.read(), "day(energy_date)", "energy_mwh") == [
        (1, 24),
        (2, 28),
        (3, 24),
    ]


def test_flow_alerts_are_deduplicated_across_restarts(spark, tmp_path):
    limits_df = create_df(
        spark,
        "case_id bigint, line_name string, forward_mw double, reverse_mw double",
        [(1, "4", 10.0, None)],
    )
    for values in (
        [(0, 12.0, 1), (1, -99.0, 1), (2, 10.0, 1)],
        [(0, 12.0, 1), (0, 11.0, 2), (3, float("nan"), 1)],
    ):
        alerts = FlowAlerts(limits_df, str(tmp_path))
        deliver(alerts, feed(spark, *values, component="4", quantity="flow"), tmp_path)
    assert collect_rows(alerts.read(), "attempt", "excess_mw") == [(1, 2), (2, 1)]
