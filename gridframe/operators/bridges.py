"""Find bridges (lines whose outage splits the grid) and the energy shortfall of the zones they would disconnect.

One depth-first search (DFS) per case finds all bridges and biconnected components (Hopcroft and Tarjan, 1973). The
zones that a bridge disconnects form a DFS subtree, so one bottom-up sum of the hourly margins covers all bridges.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gridframe.functions.calendar import week_index
from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import TOLERANCE
from gridframe.keys import CASE_KEY, CASE_WEEK_KEY, LINE_KEY, ZONE_KEY
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.timeseries import calendar_weeks
from gridframe.workspace import materialize, repartition_across_cores

_BRIDGE_SEARCH_SCHEMA = pa.schema(
    {
        "case_id": pa.int64(),
        "is_bridge": pa.bool_(),
        **dict.fromkeys(
            ["line_no", "island_no", "block_no", "block_size", "cut_zones"], pa.int32()
        ),
        **dict.fromkeys(["zone_no", "pocket", "outer_pocket"], pa.int32()),
    }
)
_POCKET_KEY = ["case_id", "pocket"]


def critical_lines(
    lines: DataFrame, margins: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each usable line with its island, its block (biconnected component) and the impact of its outage.

    Two lines share a block if they lie on a common cycle; a block is identified by its lowest line number. A line on no
    cycle has ``is_bridge`` set, and its outage disconnects ``cut_zones`` zones from the island's lowest-numbered zone.
    ``cut_nse_mwh`` is the non-served energy of those zones over all weather years, assuming that they pool their
    ``margins`` without transmission limits and have no storage.
    """
    topology = materialize(find_bridges(lines))
    shortfalls = _pocket_shortfalls(topology, margins, calendar).selectExpr(
        "*", "true AS is_bridge"
    )
    return topology.join(shortfalls, [*_POCKET_KEY, "is_bridge"], "left").selectExpr(
        *LINE_KEY,
        "island_no",
        "is_bridge",
        "block_no",
        "block_size",
        "cut_zones",
        "coalesce(mwh, 0D) AS cut_nse_mwh",
    )


def find_bridges(lines: DataFrame) -> DataFrame:
    """Return each line with its block and, for DFS tree edges, the child zone as ``zone_no``.

    Bridges divide an island into *pockets* (2-edge-connected components), numbered in DFS order. ``pocket`` is the
    child zone's pocket and ``outer_pocket`` the parent zone's. The pocket of the island's lowest-numbered zone is null.
    """
    edges = repartition_across_cores(
        lines.selectExpr(
            "case_id", "int(line_name) AS line_no", "from_zone", "to_zone"
        ),
        *CASE_KEY,
    )
    topology = edges.groupBy(*CASE_KEY).applyInArrow(
        _find_case_bridges, from_arrow_schema(_BRIDGE_SEARCH_SCHEMA)
    )
    return topology.selectExpr("*", "string(line_no) AS line_name")


def _find_case_bridges(lines: pa.Table) -> pa.Table:
    rows = {
        row["line_no"]: {**row, "is_bridge": False, "cut_zones": 0}
        for row in lines.to_pylist()
    }
    dfs_tree = _build_dfs_tree(rows)
    preorder = {zone: index for index, zone in enumerate(dfs_tree)}

    # Every non-tree line is a back edge: it connects a zone to one of its ancestors and closes a cycle.
    descendant_end = {}
    low_link = dict(preorder)
    subtree_sizes = Counter(dfs_tree.keys())
    for line_no, row in rows.items():
        ancestor, descendant_end[line_no] = sorted(
            [row["from_zone"], row["to_zone"]], key=preorder.get
        )
        if dfs_tree[descendant_end[line_no]][1] != line_no:
            low_link[descendant_end[line_no]] = min(
                low_link[descendant_end[line_no]], preorder[ancestor]
            )
    for zone, (parent, _) in reversed(dfs_tree.items()):
        if parent is not None:
            low_link[parent], subtree_sizes[parent] = (
                min(low_link[parent], low_link[zone]),
                subtree_sizes[parent] + subtree_sizes[zone],
            )

    islands, blocks, pockets = {}, {}, {}
    for zone, (parent, line_no) in dfs_tree.items():
        islands[zone] = islands.get(parent, zone)
        if parent is not None:
            is_bridge = low_link[zone] > preorder[parent]
            blocks[zone] = (
                zone if low_link[zone] >= preorder[parent] else blocks[parent]
            )
            pockets[zone] = preorder[zone] if is_bridge else pockets.get(parent)
            rows[line_no] |= {
                "zone_no": zone,
                "pocket": pockets[zone],
                "outer_pocket": pockets.get(parent),
            }
            rows[line_no] |= {
                "is_bridge": is_bridge,
                "cut_zones": is_bridge * subtree_sizes[zone],
            }

    lines_by_block = defaultdict(list)
    for line_no in sorted(rows):
        lines_by_block[blocks[descendant_end[line_no]]].append(line_no)
    for zone, line_nos in lines_by_block.items():
        for line_no in line_nos:
            rows[line_no] |= {
                "island_no": islands[zone],
                "block_no": line_nos[0],
                "block_size": len(line_nos),
            }
    return pa.Table.from_pylist(list(rows.values()), _BRIDGE_SEARCH_SCHEMA)


def _build_dfs_tree(lines: dict[int, dict]) -> dict[int, tuple[int | None, int | None]]:
    """Map each zone to ``(parent zone, line number)``, in DFS preorder from each island's lowest-numbered zone."""
    adjacency, dfs_tree = defaultdict(list), {}
    for line_no, line in lines.items():
        adjacency[line["from_zone"]].append(
            (line["to_zone"], line["from_zone"], line_no)
        )
        adjacency[line["to_zone"]].append((line["from_zone"], line["to_zone"], line_no))
    stack = [(zone, None, None) for zone in sorted(adjacency, reverse=True)]
    while stack:
        zone, parent, line_no = stack.pop()
        if zone not in dfs_tree:
            dfs_tree[zone] = (parent, line_no)
            stack += adjacency[zone]
    return dfs_tree


def _pocket_shortfalls(
    topology: DataFrame, margins: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the shortfall ``mwh`` of each pocket pooled with its descendants, one case and week at a time."""
    zone_pockets = topology.where("pocket IS NOT NULL").selectExpr(*ZONE_KEY, "pocket")
    hours = margins.join(hint_merge_join(zone_pockets), ZONE_KEY).selectExpr(
        "*", f"{week_index('ts')} AS week"
    )
    bridges = (
        topology.where("is_bridge")
        .selectExpr(*_POCKET_KEY, "outer_pocket")
        .join(calendar_weeks(calendar), CASE_KEY)
    )
    return (
        repartition_across_cores(
            hours.selectExpr(*CASE_WEEK_KEY, "ts", "pocket", "margin_mw"),
            *CASE_WEEK_KEY,
        )
        .groupBy(*CASE_WEEK_KEY)
        .cogroup(
            repartition_across_cores(
                bridges.toDF(*bridges.columns), *CASE_WEEK_KEY
            ).groupBy(*CASE_WEEK_KEY)
        )
        .applyInArrow(_week_shortfalls, "case_id bigint, pocket int, mwh double")
        .groupBy(*_POCKET_KEY)
        .agg(*exprs("sum(mwh) AS mwh"))
    )


def _week_shortfalls(hours: pa.Table, bridges: pa.Table) -> pa.Table:
    bridges = bridges.sort_by("pocket")
    pockets = bridges["pocket"].to_numpy()
    timestamps, hour_idx = np.unique(hours["ts"].to_numpy(), return_inverse=True)
    margins = np.zeros((len(pockets), len(timestamps)))
    np.add.at(
        margins,
        (np.searchsorted(pockets, hours["pocket"].to_numpy()), hour_idx),
        hours["margin_mw"].to_numpy(),
    )
    for child_idx, parent_pocket in reversed(
        list(enumerate(bridges["outer_pocket"].to_pylist()))
    ):
        if parent_pocket is not None:
            margins[np.searchsorted(pockets, parent_pocket)] += margins[child_idx]
    return bridges.select(_POCKET_KEY).append_column(
        "mwh", [np.where(margins < -TOLERANCE, -margins, 0).sum(axis=1)]
    )
