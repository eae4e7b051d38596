"""Near-duplicate embedding detection using an exact similarity join based on the pigeonhole principle.

Two unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. A rotation preserves that
distance and spreads it across all coordinates. When the coordinates are split into blocks, the pair must be within the
block's proportional share of that bound in at least one block. Each block is range-joined with a sweep inside grid
cells, and each candidate pair is verified by exact cosine similarity in the first block that finds it. There are no
false negatives.

The range join shuffles only ids and the block's coordinates, quantised to 16 bits. Full vectors are joined back for
candidates only. Identical vectors are deduplicated first, and skewed cells are split into tiles. Pairs are never
materialised as rows: each task emits a vector's degree and one vector that it is connected to.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, size, struct

from gridframe.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    groups,
    column_to_numpy,
    is_run_start,
    offsets_to_segment_ids,
)
from gridframe.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    classes,
    summarize_edges,
    find_local_roots,
)
from gridframe.llm.frames import (
    fingerprint128,
    salted_left_join,
    slice_batches,
    checkpoint_to_parquet,
    estimate_task_count,
)
from gridframe.llm.vectors import is_finite, to_matrix

_FIXED_POINT_SCALE = 2.0**22
_COARSE_STEP = 2.0**8
_MAX_CELL_WIDTH_RADII = 4
_REDUCTION_PER_SPLIT = 1.5
_ROWS_PER_BATCH = 128
_PACKETS_PER_TILE = 8
_CELL_KEY = ["family", "block", "cell"]
_TILE_PAIR_KEY = [*_CELL_KEY, "high", "low"]
_PACKET_SCHEMA = (
    "family long, dimensions int, block int, cell long, seats long, records binary"
)
_CANDIDATE_SCHEMA = "family long, block int, cell long, high int, low int, tile int, bundle long, node long, moved long"


def cluster_duplicate_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    block_dimensions: int = 8,
    tile_rows: int = 16384,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning one row per ``vec_id``.

    The output holds the number of matches (``n_links``), the smallest id in the connected component (``component_id``)
    and whether the row has that id (``kept``). Two vectors match if they have the same ``label`` and the cosine
    similarity of their ``embedding``, in double precision, is at least ``threshold``. ``block_dimensions`` and
    ``tile_rows`` affect performance only.

    A vector has no matches if its label is null or it is null, empty, all zeros or contains non-finite values. Vectors
    of different lengths never match. Rows sharing a ``vec_id`` are deduplicated to the smallest valid (label, vector),
    and rows with a null ``vec_id`` are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and up to 1")
    is_valid = f"label IS NOT NULL AND {is_finite('embedding')} AND exists(embedding, x -> x <> 0)"
    members_df = checkpoint_to_parquet(
        vectors_df.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"if({is_valid}, struct(label, embedding), NULL) AS point",
        )
        .dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("point").alias("point"))
    )
    distinct_points_df = checkpoint_to_parquet(
        members_df.dropna(subset="point")
        .groupBy("point")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    nodes_df = distinct_points_df.selectExpr("node", "copies", "point.*")
    packets_df = checkpoint_to_parquet(
        _build_cell_packets(nodes_df, threshold, block_dimensions, tile_rows)
    )
    candidates_df = checkpoint_to_parquet(
        _range_join(
            _explode_tile_pairs(packets_df, tile_rows), threshold, block_dimensions
        )
    )
    summaries_df = _verify_candidates(
        candidates_df.join(nodes_df.drop("label").hint("merge"), "node"),
        threshold,
        block_dimensions,
    )
    components_df = checkpoint_to_parquet(
        classes(
            distinct_points_df.select(
                fingerprint128("point").alias("key"), "node", "copies"
            ),
            summaries_df,
        )
    )
    keyed_df = members_df.dropna(subset="point").select(
        "vec_id", fingerprint128("point").alias("key")
    )
    return (
        salted_left_join(keyed_df, components_df, "key", "copies", col("vec_id"))
        .unionByName(
            members_df.filter("point IS NULL").select("vec_id"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


class _Subspaces:
    """Rotation matrix and coordinate blocks for vectors of a given length.

    Coordinates are fixed-point integers, so all tasks agree exactly on which blocks find a pair. Each block's radius is
    padded by more than the maximum distance error from rounding.
    """

    def __init__(self, dimensions: int, threshold: float, block_dimensions: int):
        gaussian = np.random.default_rng(dimensions).standard_normal(
            (dimensions, dimensions)
        )
        self._rotation = np.rint(np.linalg.qr(gaussian).Q * _FIXED_POINT_SCALE)
        self.blocks = np.array_split(
            np.arange(dimensions), -(-dimensions // block_dimensions)
        )
        block_fractions = np.array([len(block) / dimensions for block in self.blocks])
        self.radii = np.ceil(
            np.sqrt(block_fractions)
            * (np.sqrt(2 - 2 * threshold) * _FIXED_POINT_SCALE + 4 * dimensions)
        )

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, returning fixed-point coordinates."""
        unit_vectors = np.rint(
            vectors
            / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            * _FIXED_POINT_SCALE
        )
        return np.rint(unit_vectors @ self._rotation / _FIXED_POINT_SCALE)

    def record(self, block: int) -> np.dtype:
        """Return the structured dtype of the range join records for this block."""
        num_axes = len(self.blocks[block])
        return np.dtype(
            [
                ("node", "<i8"),
                ("moved", "u1" if num_axes <= 8 else "<i8"),
                ("place", "<i2", (num_axes,)),
            ]
        )

    def cells(
        self, coordinates: np.ndarray, split_counts: np.ndarray, block: int
    ) -> list[np.ndarray]:
        """Assign rows to a block's grid cells, returning row indices, cell ids and bit masks of the shifted axes.

        A row's ``split_counts`` splits are applied to the axes round-robin. The first split adds an axis to the grid,
        and later ones halve its cell width, down to the radius. Each row is assigned to its own cell and replicated to
        the lower neighbours within the radius. Two nearby rows are compared in the cell with the lower of their indices
        on every axis, which is the only shared cell where their masks do not overlap.
        """
        radius = self.radii[block]
        axes = self.blocks[block]
        rows = np.arange(len(split_counts))
        cells = np.ones(len(rows), np.uint64)
        shift_masks = np.zeros(len(rows), np.int64)
        squared_distances = np.zeros(len(rows))
        for axis_index, axis in enumerate(axes[: split_counts.max()]):
            widths = radius * np.maximum(
                _MAX_CELL_WIDTH_RADII
                / 2.0 ** ((split_counts[rows] - axis_index - 1) // len(axes)),
                1,
            )
            grid_indices, cell_offsets = np.divmod(coordinates[rows, axis], widths)
            replicated = np.flatnonzero(
                (split_counts[rows] > axis_index)
                & (squared_distances + cell_offsets**2 < radius**2)
            )
            grid_indices = (
                np.concatenate([grid_indices, grid_indices[replicated] - 1])
                .astype(np.int64)
                .view(np.uint64)
            )
            rows = np.concatenate([rows, rows[replicated]])
            cells = np.concatenate([cells, cells[replicated]])
            cells = np.where(
                split_counts[rows] > axis_index,
                combine_hashes(cells, grid_indices),
                cells,
            )
            shift_masks = np.concatenate(
                [shift_masks, shift_masks[replicated] | 1 << axis_index]
            )
            squared_distances = np.concatenate(
                [squared_distances, (squared_distances + cell_offsets**2)[replicated]]
            )
        return [rows, cells.view(np.int64), shift_masks]


def _make_subspace_cache(
    threshold: float, block_dimensions: int
) -> Callable[[int], _Subspaces]:
    return lru_cache(4)(
        lambda dimensions: _Subspaces(dimensions, threshold, block_dimensions)
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines exactly while keeping squares in floating-point range."""
    values = to_matrix(vectors)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _build_cell_packets(
    nodes_df: DataFrame, threshold: float, block_dimensions: int, tile_rows: int
) -> DataFrame:
    """Pack the ``records`` assigned to each grid cell, several per row. Labels with more vectors get a finer grid."""
    nodes_df = nodes_df.withColumn(
        "kin", struct("label", size("embedding").alias("dimensions"))
    )
    split_count = greatest(
        ceil(log(_REDUCTION_PER_SPLIT, count("*") / tile_rows)), lit(1)
    )
    group_stats_df = nodes_df.groupBy("kin").agg(
        F.min("node").alias("family"),
        split_count.alias("cuts"),
        count("*").alias("size"),
    )
    packet_rows = max(tile_rows // _PACKETS_PER_TILE, 1)

    def pack_batch(
        batch: pa.RecordBatch, subspaces: _Subspaces
    ) -> Iterator[pa.RecordBatch]:
        coordinates = subspaces.coordinates(_rescale_vectors(batch["embedding"]))
        group_ids = column_to_numpy(batch["family"])
        for block, axes in enumerate(subspaces.blocks):
            assignments = subspaces.cells(
                coordinates, column_to_numpy(batch["cuts"]), block
            )
            rows, cells, shift_masks = np.array(assignments)[
                :, np.lexsort([assignments[1], group_ids[assignments[0]]])
            ]
            records = np.empty(len(rows), subspaces.record(block))
            records["node"], records["moved"] = (
                column_to_numpy(batch["node"])[rows],
                shift_masks,
            )
            records["place"] = np.rint(coordinates[:, axes] / _COARSE_STEP)[rows]
            starts = np.flatnonzero(
                is_run_start(
                    group_ids[rows], cells, np.arange(len(rows)) // packet_rows
                )
            )
            offsets = np.append(starts, len(rows))
            yield pa.record_batch(
                {
                    name: batch[name].take(rows[starts])
                    for name in ("family", "dimensions")
                }
                | {
                    "block": np.full(len(starts), block, np.int32),
                    "cell": cells[starts],
                    "seats": np.diff(offsets),
                }
                | {"records": to_binary_array(records, offsets)}
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_subspaces = _make_subspace_cache(threshold, block_dimensions)
        for batch in slice_batches(batches, "embedding"):
            for group in groups([batch.sort_by("dimensions")], "dimensions"):
                yield from pack_batch(
                    group, get_subspaces(group["dimensions"][0].as_py())
                )

    joined_df = salted_left_join(
        nodes_df, checkpoint_to_parquet(group_stats_df), "kin", "size", col("node")
    )
    return joined_df.select(
        "node", "embedding", "kin.dimensions", "family", "cuts"
    ).mapInArrow(pack_partition, _PACKET_SCHEMA)


def _explode_tile_pairs(packets_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each packet to every tile pair (``high``, ``low``) in its cell that includes its own ``tile``."""
    cell_sizes_df = checkpoint_to_parquet(
        packets_df.groupBy(*_CELL_KEY)
        .agg(F.sum("seats").alias("seats"))
        .filter("seats > 1")
    )
    return (
        packets_df.join(
            cell_sizes_df.selectExpr(
                *_CELL_KEY, f"int(ceil(seats / {tile_rows})) AS tiles"
            ),
            _CELL_KEY,
        )
        .selectExpr(
            "*",
            "int(pmod(xxhash64(records), tiles)) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (seats, tiles, partner)",
            "greatest(tile, partner) AS high",
            "least(tile, partner) low",
        )
    )


def _range_join(
    packets_df: DataFrame, threshold: float, block_dimensions: int
) -> DataFrame:
    """Return the vectors with a candidate match in each tile pair, grouped with their candidates in a small ``bundle``."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_subspaces = _make_subspace_cache(threshold, block_dimensions)
        for tile_pair in groups(batches, *_TILE_PAIR_KEY):
            subspaces = get_subspaces(tile_pair["dimensions"][0].as_py())
            block = tile_pair["block"][0].as_py()
            data, offsets = flatten_bytes(tile_pair["records"])
            records = data.view(subspaces.record(block))
            packet_ids = offsets_to_segment_ids(offsets // records.itemsize)
            in_high_tile, in_low_tile = (
                (
                    column_to_numpy(tile_pair["tile"])
                    == column_to_numpy(tile_pair[side])
                )[packet_ids]
                for side in ("high", "low")
            )
            roots = _sweep_components(
                records,
                in_high_tile,
                in_low_tile,
                subspaces.radii[block] / _COARSE_STEP,
            )
            sizes = np.bincount(roots)
            matched, bundle_ids = np.flatnonzero(sizes[roots] > 1), np.cumsum(
                sizes * (sizes > 1)
            ) // (2 * _ROWS_PER_BATCH)
            yield pa.record_batch(
                {
                    name: tile_pair[name].take(packet_ids[matched])
                    for name in (*_TILE_PAIR_KEY, "tile")
                }
                | {
                    "bundle": bundle_ids[roots[matched]],
                    "node": records["node"][matched],
                }
                | {"moved": records["moved"][matched].astype(np.int64)}
            )

    partitioned_df = packets_df.repartition(
        estimate_task_count(packets_df.sparkSession), *_TILE_PAIR_KEY
    )
    return partitioned_df.sortWithinPartitions(*_TILE_PAIR_KEY, "records").mapInArrow(
        sweep_partition, _CANDIDATE_SCHEMA
    )


def _sweep_components(
    records: np.ndarray,
    in_high_tile: np.ndarray,
    in_low_tile: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Return the smallest index in each record's component, connecting high- and low-tile records within ``radius``.

    Both sides are sorted along the last axis, which the grid splits last, so each chunk of one side is compared only
    with the window of the other that is in range. The radius is padded to allow for coordinate rounding.
    """
    points = records["place"].astype(np.float64)
    shift_masks = records["moved"]
    padded_radius = radius + np.sqrt(points.shape[1])
    sweep_keys = points[:, -1]
    order = np.argsort(sweep_keys)
    left_indices = order[in_high_tile[order]]
    right_indices = order[in_low_tile[order]]
    # Append two columns so that a single matrix product gives (padded_radius**2 - distance**2) / 2.
    half_squared_norms = (points * points).sum(axis=1) / 2
    ones = np.ones(len(points))
    left_matrix = np.column_stack(
        [points, padded_radius**2 / 2 - half_squared_norms, ones]
    )
    right_matrix = np.column_stack([points, ones, -half_squared_norms])[right_indices]
    right_keys = sweep_keys[right_indices]
    roots = np.arange(len(records))
    for start in range(0, len(left_indices), _ROWS_PER_BATCH):
        chunk = left_indices[start : start + _ROWS_PER_BATCH]
        lower_bound = sweep_keys[chunk[0]] - (
            1 if in_high_tile.all() and in_low_tile.all() else padded_radius + 1
        )
        window_start, window_end = np.searchsorted(
            right_keys, [lower_bound, sweep_keys[chunk[-1]] + padded_radius + 1]
        )
        columns, rows = np.divmod(
            np.flatnonzero(
                right_matrix[window_start:window_end] @ left_matrix[chunk].T >= 0
            ),
            len(chunk),
        )
        left = chunk[rows]
        right = right_indices[window_start + columns]
        should_merge = (roots[left] != roots[right]) & (
            shift_masks[left] & shift_masks[right] == 0
        )
        if should_merge.any():
            roots = find_local_roots(
                len(roots), roots[left[should_merge]], roots[right[should_merge]]
            )[roots]
    return roots


def _verify_candidates(
    candidates_df: DataFrame, threshold: float, block_dimensions: int
) -> DataFrame:
    """Verify each bundle's candidates by exact cosine similarity and return the edge summaries."""
    bundle_key = [*_TILE_PAIR_KEY, "bundle"]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_subspaces = _make_subspace_cache(threshold, block_dimensions)
        for bundle in groups(batches, *bundle_key):
            vectors = _rescale_vectors(bundle["embedding"])
            for edges in _iter_owned_edges(
                bundle, vectors, get_subspaces(vectors.shape[1]), threshold
            ):
                yield summarize_edges(
                    column_to_numpy(bundle["node"]),
                    column_to_numpy(bundle["copies"]),
                    *edges,
                )

    partitioned_df = candidates_df.repartition(
        estimate_task_count(candidates_df.sparkSession), *bundle_key
    )
    return partitioned_df.sortWithinPartitions(*bundle_key, "tile", "node").mapInArrow(
        verify_partition, EDGE_SUMMARY_SCHEMA
    )


def _iter_owned_edges(
    bundle: pa.RecordBatch, vectors: np.ndarray, subspaces: _Subspaces, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edges owned by this bundle's tile pair: first within range in its block, and assigned to its cell."""
    block = bundle["block"][0].as_py()
    shift_masks = column_to_numpy(bundle["moved"])
    squared_norms = (vectors * vectors).sum(axis=1)
    high_indices, low_indices = (
        np.flatnonzero(column_to_numpy(bundle["tile"]) == column_to_numpy(bundle[side]))
        for side in ("high", "low")
    )
    coordinates = subspaces.coordinates(vectors)
    projections = [
        np.ascontiguousarray(coordinates[:, axes])
        for axes in subspaces.blocks[: block + 1]
    ]
    for start in range(0, len(high_indices), _ROWS_PER_BATCH):
        left = high_indices[start : start + _ROWS_PER_BATCH]
        right = low_indices[low_indices < left[-1]]
        is_candidate = _within(
            projections[block][left], projections[block][right], subspaces.radii[block]
        )
        right = right[is_candidate.any(axis=0)]
        is_candidate = is_candidate[:, is_candidate.any(axis=0)]
        is_candidate &= (left[:, None] > right) & (
            shift_masks[left, None] & shift_masks[right] == 0
        )
        for projection, radius in zip(projections[:block], subspaces.radii):
            if is_candidate.any():
                is_candidate &= ~_within(projection[left], projection[right], radius)
        if is_candidate.any():
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            )
            rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
            yield left[rows], right[columns]


def _within(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Return a boolean matrix marking the pairs of rows within Euclidean distance ``radius`` of each other."""
    margins = left @ right.T
    margins -= (right * right).sum(axis=1) / 2
    return margins >= ((left * left).sum(axis=1, keepdims=True) - radius**2) / 2
