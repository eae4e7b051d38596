"""Grid topology: islands (connected components) and transfer capability between zone 1 and every other zone."""

import heapq
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import snap_to_zero
from gridframe.functions.power_flow import Grid
from gridframe.keys import CASE_KEY, ZONE_KEY
from gridframe.workspace import materialize, materialize_all, repartition_across_cores

SLACK_ZONE = 1
LINE_NUMERIC_COLUMNS = ["from_zone", "to_zone", "forward_mw", "reverse_mw"]

_ISLAND_KEY = ["case_id", "island_no"]
_PARTITION_KEY = ["case_id", "share"]


def sort_lines(lines: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort a case's lines by endpoints and limits, so that results do not depend on line names.

    Returns the sorted table and its numeric columns as a flat, row-major array.
    """
    lines = lines.sort_by(
        [(name, "ascending") for name in (*LINE_NUMERIC_COLUMNS, "line_name")]
    )
    return (
        lines,
        np.column_stack(
            [lines[name].to_numpy() for name in LINE_NUMERIC_COLUMNS]
        ).ravel(),
    )


def grid_islands(
    zones: DataFrame, lines: DataFrame, zones_per_task: int = 65536
) -> DataFrame:
    """Label each zone with its island's lowest zone number, the island's size and the hop count from that zone.

    Each task propagates labels within one partition of a case's zones. Smaller labels are then passed along
    cross-partition lines and the affected partitions are recomputed until convergence, so a network never has to fit
    into a single task.
    """
    partition_sql = f"zone_no div {zones_per_task} AS share"
    both_directions_sql = (
        "stack(2, from_zone, to_zone, to_zone, from_zone) AS (zone_no, neighbour)"
    )
    links = materialize(
        lines.selectExpr("case_id", both_directions_sql)
        .distinct()
        .selectExpr("*", partition_sql)
    )
    is_local_link = f"neighbour div {zones_per_task} = share"

    def propagate_within_partitions(
        offers: DataFrame, partition_links: DataFrame
    ) -> DataFrame:
        by_partition = offers.selectExpr(
            *ZONE_KEY, "island_no", "hops", partition_sql
        ).groupBy(*_PARTITION_KEY)
        schema = "case_id bigint, zone_no int, island_no int, hops int"
        return by_partition.cogroup(
            partition_links.filter(is_local_link).groupBy(*_PARTITION_KEY)
        ).applyInArrow(_propagate_labels, schema)

    def find_label_updates(labels: DataFrame) -> DataFrame:
        messages = labels.join(links.filter(f"NOT {is_local_link}"), ZONE_KEY)
        messages = messages.selectExpr(
            "case_id",
            "neighbour AS zone_no",
            "struct(island_no, hops + 1 AS hops) AS heard",
        )
        return (
            messages.join(labels, ZONE_KEY)
            .filter("heard < struct(island_no, hops)")
            .selectExpr(*ZONE_KEY, "heard.*", partition_sql)
        )

    labels = materialize(
        propagate_within_partitions(
            zones.selectExpr(*ZONE_KEY, "zone_no AS island_no", "0 AS hops"), links
        )
    )
    while not (updates := materialize(find_label_updates(labels))).isEmpty():
        keyed_labels = labels.selectExpr("*", partition_sql)
        candidates = keyed_labels.join(
            updates, _PARTITION_KEY, "left_semi"
        ).unionByName(updates)
        recomputed = propagate_within_partitions(
            candidates, links.join(updates, _PARTITION_KEY, "left_semi")
        )
        labels = materialize(
            recomputed.unionByName(
                keyed_labels.join(updates, _PARTITION_KEY, "left_anti").drop("share")
            )
        )
    sizes = labels.groupBy(*_ISLAND_KEY).agg(*exprs("int(count(*)) AS island_size"))
    return labels.join(sizes, _ISLAND_KEY).selectExpr(
        *ZONE_KEY,
        "island_no",
        "island_size",
        "hops",
        f"island_no = {SLACK_ZONE} AS has_reference",
    )


def transfer_capability(
    zones: DataFrame, lines: DataFrame, zones_per_task: int = 64
) -> DataFrame:
    """Compute each zone's maximum import from and export to zone 1, over all paths of an otherwise unloaded grid.

    Each value is a separate max-flow problem, so the zones of a large network are distributed across many tasks.
    """

    def compute_transfer_limits(targets: pa.Table, case_lines: pa.Table) -> pa.Table:
        grid = Grid(sort_lines(case_lines)[1])
        zone_numbers = targets["zone_no"].to_pylist()

        def max_flow(source: int, sink: int) -> float:
            return grid.serve({sink: math.inf}, [(source, math.inf)])[0][0]

        imports = [max_flow(SLACK_ZONE, zone) for zone in zone_numbers]
        exports = [max_flow(zone, SLACK_ZONE) for zone in zone_numbers]
        return (
            targets.select(ZONE_KEY)
            .append_column("inward", [imports])
            .append_column("outward", [exports])
        )

    targets = zones.filter(f"zone_no <> {SLACK_ZONE}").selectExpr(
        *ZONE_KEY, f"zone_no div {zones_per_task} AS share"
    )
    targets, lines = materialize_all(targets, lines)
    replicated_lines = lines.join(
        targets.select(*_PARTITION_KEY).distinct().toDF(*_PARTITION_KEY), CASE_KEY
    )
    return (
        repartition_across_cores(targets, *_PARTITION_KEY)
        .groupBy(*_PARTITION_KEY)
        .cogroup(
            repartition_across_cores(replicated_lines, *_PARTITION_KEY).groupBy(
                *_PARTITION_KEY
            )
        )
        .applyInArrow(
            compute_transfer_limits,
            "case_id bigint, zone_no int, inward double, outward double",
        )
        .selectExpr(
            *ZONE_KEY,
            f"{snap_to_zero('inward')} AS import_mw",
            f"{snap_to_zero('outward')} AS export_mw",
        )
    )


def _propagate_labels(offers: pa.Table, links: pa.Table) -> pa.Table:
    """Find each zone's smallest (island, hops) in a partition, running Dijkstra from the candidates in ``offers``."""
    neighbours, labels = defaultdict(list), {}
    for zone, neighbour in zip(
        links["zone_no"].to_pylist(), links["neighbour"].to_pylist()
    ):
        neighbours[zone].append(neighbour)
    queue = sorted(
        zip(*(offers[name].to_pylist() for name in ("island_no", "hops", "zone_no")))
    )
    while queue:
        island, hops, zone = heapq.heappop(queue)
        if zone not in labels:
            labels[zone] = (zone, island, hops)
            for neighbour in neighbours[zone]:
                heapq.heappush(queue, (island, hops + 1, neighbour))
    columns = np.array(list(labels.values()), np.int32).T
    return pa.table(
        [offers["case_id"][: len(labels)], *columns],
        names=[*ZONE_KEY, "island_no", "hops"],
    )
