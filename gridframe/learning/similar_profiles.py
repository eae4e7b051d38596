"""Find highly correlated pairs of wind and solar profiles within a case.

Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) generates candidate pairs, so unrelated profiles are
rarely compared, and each candidate's correlation is then computed exactly. For that step, profiles are partitioned into
tiles with a bounded number of profiles and rows, which keeps every task small however wide or long a case is.

A pair's correlation uses the rows that both profiles have, but signatures are valid only for the rows they were
computed on: the case's *usual* rows, which most of its profiles have. Where the two sets of rows differ, the tiles are
compared by brute force. This applies to any ``patchy`` profile, which is missing usual rows or whose variance is
dominated by a few spikes that the other profile may be missing, and to pairs of ``longer`` profiles, which have extra rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from gridframe.functions.expressions import exprs, over
from gridframe.keys import CASE_KEY
from gridframe.operators.bundles import regrouped
from gridframe.workspace import materialize

# The probability of a collision in at least one band is 99.96% at a correlation of 0.95, and 0.6% for unrelated profiles.
BANDS = 24
BITS_PER_BAND = 12

# A profile gets a signature only if it is missing at most _MAX_MISSING_FRACTION of the usual rows, and no subset of
# that size accounts for more than _MAX_VARIANCE_LOSS of its variance.
_MAX_MISSING_FRACTION = 0.01
_MAX_VARIANCE_LOSS = 0.15

_PROFILE_KEY = ["case_id", "series"]
_CHUNK_KEY = ["case_id", "chunk"]
_TILE_PAIR_KEY = ["case_id", "tile_a", "tile_b"]
_BRUTE_FORCE_CONDITION = "'patchy' IN (tile_a.sort, tile_b.sort) OR tile_a.sort = 'longer' AND tile_b.sort = 'longer'"


def find_correlated_pairs(
    profiles_df: DataFrame,
    threshold: float = 0.95,
    min_hours: int = 24,
    tile_profiles: int = 128,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return the pairs with at least ``min_hours`` shared rows and a Pearson correlation of at least ``threshold``.

    There are no false positives. A few pairs may be missed, and recall drops for thresholds well below the default.
    """

    def filter_correlated_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums += (
                batch["sums"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), 6, -1)
                .sum(axis=0)
            )
        correlations = _pearson_from_sums(*sums)
        match_indices = np.flatnonzero(
            (sums[0] >= min_hours) & (correlations >= threshold)
        )
        pairs = {
            "case_id": pa.repeat(batch["case_id"][0], len(match_indices)),
            "pair": batch["pairs"][0].values.take(match_indices),
        }
        yield pa.record_batch(
            {
                **pairs,
                "hours": sums[0, match_indices],
                "correlation": correlations[match_indices],
            }
        )

    cells_df = profiles_df.where("cell_value IS NOT NULL")
    cells_df = cells_df.selectExpr(
        *_PROFILE_KEY, "row_idx", "cell_value", f"row_idx div {tile_rows} AS chunk"
    )
    cells_df = regrouped(cells_df, _CHUNK_KEY, "row_idx", "cell_value")
    chunks_df = materialize(
        cells_df.join(_compute_row_coverage(cells_df).hint("merge"), _CHUNK_KEY)
        .selectExpr(
            "* EXCEPT (rare_rows)", "NOT array_contains(rare_rows, row_idx) AS is_usual"
        )
        .groupBy(*_PROFILE_KEY, "usual_count", "chunk")
        .agg(*exprs("collect_list(struct(row_idx, cell_value, is_usual)) AS cells"))
    )
    signatures_df = materialize(
        _compute_lsh_signatures(chunks_df, min_hours, tile_profiles)
    )
    candidates_df = _find_lsh_candidates(signatures_df).unionByName(
        _build_brute_force_pairs(signatures_df)
    )
    return (
        _compute_pair_sums(
            candidates_df, chunks_df.join(signatures_df.drop("keys"), _PROFILE_KEY)
        )
        .groupBy(*_TILE_PAIR_KEY)
        .applyInArrow(
            filter_correlated_pairs,
            "case_id bigint, pair struct<a: string, b: string>, hours double, correlation double",
        )
        .selectExpr(
            "case_id",
            "least(pair.a, pair.b) AS resource_a",
            "greatest(pair.a, pair.b) AS resource_b",
            "bigint(hours) AS shared_hours",
            "correlation",
        )
    )


def _compute_row_coverage(cells_df: DataFrame) -> DataFrame:
    """Return each chunk's ``rare_rows`` and the case's ``usual_count``, the number of rows that are not rare.

    A row is rare if it has at most half as many values as the most populated row of its case.
    """
    return (
        cells_df.groupBy(*_CHUNK_KEY, "row_idx")
        .count()
        .selectExpr(
            *_CHUNK_KEY,
            "row_idx",
            f"2 * count > max(count) {over(CASE_KEY)} AS is_usual",
        )
        .selectExpr("*", f"count_if(is_usual) {over(CASE_KEY)} AS usual_count")
        .groupBy(*_CHUNK_KEY, "usual_count")
        .agg(*exprs("collect_list(row_idx) FILTER (WHERE NOT is_usual) AS rare_rows"))
    )


def _compute_lsh_signatures(
    chunks_df: DataFrame, min_hours: int, tile_profiles: int
) -> DataFrame:
    """Return one row per non-constant profile with its ``median``, band ``keys`` and ``tile`` within its category."""

    @pandas_udf("median double, keys array<int>")
    def summarize_profiles(
        row_indices: pd.Series,
        values: pd.Series,
        usual_masks: pd.Series,
        usual_counts: pd.Series,
    ) -> pd.DataFrame:
        profiles = zip(row_indices, values, usual_masks, usual_counts)
        band_keys = [
            _compute_band_keys(indices[mask], profile[mask], count)
            for indices, profile, mask, count in profiles
        ]
        return pd.DataFrame(
            {
                "median": values.map(np.median),
                "keys": pd.Series(band_keys, dtype=object),
            }
        )

    tile_index_expr = (
        f"(row_number() {over(['case_id', 'sort'], 'series')} - 1) div {tile_profiles}"
    )
    return (
        chunks_df.groupBy(*_PROFILE_KEY, "usual_count")
        .agg(*exprs("sort_array(flatten(collect_list(cells))) AS cells"))
        .where(
            f"size(cells) >= {min_hours} AND array_min(cells.cell_value) < array_max(cells.cell_value)"
        )
        .withColumn(
            "described",
            summarize_profiles(
                "cells.row_idx", "cells.cell_value", "cells.is_usual", "usual_count"
            ),
        )
        .selectExpr(
            *_PROFILE_KEY, "described.*", "array_min(cells.is_usual) AS only_usual"
        )
        .selectExpr(
            "*",
            "CASE WHEN keys IS NULL THEN 'patchy' WHEN only_usual THEN 'usual' ELSE 'longer' END AS sort",
        )
        .selectExpr(
            *_PROFILE_KEY,
            "median",
            "keys",
            f"struct(sort, {tile_index_expr} AS place) AS tile",
        )
    )


def _compute_band_keys(
    row_indices: np.ndarray,
    values: np.ndarray,
    usual_count: int,
    batch_size: int = 4096,
) -> np.ndarray | None:
    """Return a profile's LSH band keys, or None if it is ``patchy``.

    Each bit is the sign of the centred values' projection onto a hyperplane normal, whose components are derived by
    hashing the row indices.
    """
    max_missing = int(_MAX_MISSING_FRACTION * usual_count)
    if len(row_indices) < usual_count - max_missing:
        return None
    centred = values - values.mean()
    squared_deviations = np.sort(centred**2)[::-1]
    if (
        squared_deviations[:max_missing].sum()
        > _MAX_VARIANCE_LOSS * squared_deviations.sum()
    ):
        return None
    bit_count = BANDS * BITS_PER_BAND
    word_indices = np.arange(-(-bit_count // 64))
    projections = np.zeros(bit_count)
    for start in range(0, len(row_indices), batch_size):
        batch_slice = slice(start, start + batch_size)
        hashes = pd.util.hash_array(
            (row_indices[batch_slice, None] * len(word_indices) + word_indices).ravel()
        )
        projections += (
            centred[batch_slice]
            @ np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64 * len(word_indices))[
                :, :bit_count
            ]
        )
    return (projections > 0).reshape(BANDS, BITS_PER_BAND) @ (
        1 << np.arange(BITS_PER_BAND)
    )


def _find_lsh_candidates(signatures_df: DataFrame) -> DataFrame:
    """Return the ``pairs`` that collide in a band, per tile pair. Adding the tile to the join key splits skewed buckets."""
    bucket_key = ["case_id", "band", "key"]
    bands_df = signatures_df.selectExpr("*", "posexplode(keys) AS (band, key)")
    left_df = bands_df.selectExpr(*bucket_key, "tile AS tile_a", "series AS a")
    right_df = bands_df.selectExpr(*bucket_key, "tile AS tile_b", "series AS b").join(
        left_df.drop("a").distinct(), bucket_key
    )
    return (
        left_df.join(
            right_df.where(f"NOT ({_BRUTE_FORCE_CONDITION})"), [*bucket_key, "tile_a"]
        )
        .where("tile_a < tile_b OR tile_a = tile_b AND a < b")
        .groupBy(*_TILE_PAIR_KEY)
        .agg(*exprs("sort_array(collect_set(struct(a, b))) AS pairs"))
    )


def _build_brute_force_pairs(signatures_df: DataFrame) -> DataFrame:
    """Return all profile ``pairs`` for each tile pair that cannot be compared by LSH signature."""
    tile_members_df = signatures_df.groupBy("case_id", "tile").agg(
        *exprs("sort_array(collect_list(series)) AS names")
    )
    all_pairs_expr = "flatten(transform(names_a, a -> transform(names_b, b -> named_struct('a', a, 'b', b))))"
    return (
        tile_members_df.toDF("case_id", "tile_a", "names_a")
        .join(tile_members_df.toDF("case_id", "tile_b", "names_b"), CASE_KEY)
        .where(f"tile_a <= tile_b AND ({_BRUTE_FORCE_CONDITION})")
        .selectExpr(
            *_TILE_PAIR_KEY,
            f"filter({all_pairs_expr}, pair -> tile_a < tile_b OR pair.a < pair.b) AS pairs",
        )
        .where("size(pairs) > 0")
    )


def _compute_pair_sums(candidates_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Compute each pair's partial ``sums`` over shared rows (count, values and products), per tile pair and chunk."""
    tiles_df = chunks_df.groupBy("case_id", "tile", "chunk").agg(
        *exprs("collect_list(struct(series, median, cells)) AS content")
    )
    candidates_df = candidates_df.join(
        chunks_df.selectExpr("case_id", "tile AS tile_a", "chunk").distinct(),
        ["case_id", "tile_a"],
    )
    for side in "ab":
        content_df = tiles_df.selectExpr(
            "case_id", f"tile AS tile_{side}", "chunk", f"content AS content_{side}"
        )
        candidates_df = candidates_df.join(
            content_df, ["case_id", f"tile_{side}", "chunk"]
        )
    return candidates_df.mapInArrow(
        _multiply_tiles,
        candidates_df.selectExpr(
            *_TILE_PAIR_KEY, "pairs", "array(double(NULL)) AS sums"
        ).schema,
    )


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = []
        for pairs, tile_a, tile_b in zip(
            batch["pairs"], batch["content_a"], batch["content_b"]
        ):
            row_indices = np.unique(
                np.concatenate(
                    [
                        _get_cell_field(tile.values, "row_idx")
                        for tile in (tile_a, tile_b)
                    ]
                )
            )
            a, mask_a, i = _tile_to_matrix(
                tile_a.values, row_indices, pairs.values.field("a")
            )
            b, mask_b, j = _tile_to_matrix(
                tile_b.values, row_indices, pairs.values.field("b")
            )
            operands = (
                (mask_a, mask_b),
                (a, mask_b),
                (mask_a, b),
                (a * a, mask_b),
                (mask_a, b * b),
                (a, b),
            )
            sums.append(
                np.concatenate([(left @ right.T)[i, j] for left, right in operands])
            )
        yield batch.select([*_TILE_PAIR_KEY, "pairs"]).append_column(
            "sums", pa.array(sums, pa.list_(pa.float64()))
        )


def _pearson_from_sums(
    count: np.ndarray, sum_a: np.ndarray, sum_b: np.ndarray, *product_sums: np.ndarray
) -> np.ndarray:
    """Compute the Pearson correlation from the output of ``_compute_pair_sums``; NaN where either side is constant."""
    ss_a, ss_b, ss_ab = product_sums - np.array(
        [sum_a * sum_a, sum_b * sum_b, sum_a * sum_b]
    ) / np.maximum(count, 1)
    norms = np.sqrt(
        np.where(
            [ss_a, ss_b] > 1e-12 * np.array(product_sums[:2]), [ss_a, ss_b], np.nan
        )
    )
    return np.minimum(1, ss_ab / norms[0] / norms[1])


def _tile_to_matrix(
    tile: pa.StructArray, row_indices: np.ndarray, series_names: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the median-centred value matrix for ``series_names``, its presence mask, and each name's matrix row.

    Profiles with no cells in this tile map to an all-zero row.
    """
    matrix_rows = tile.field("cells").value_parent_indices().to_numpy()
    matrix_cols = np.searchsorted(row_indices, _get_cell_field(tile, "row_idx"))
    values, mask = np.zeros((2, len(tile) + 1, len(row_indices)))
    values[matrix_rows, matrix_cols] = (
        _get_cell_field(tile, "cell_value")
        - tile.field("median").to_numpy()[matrix_rows]
    )
    mask[matrix_rows, matrix_cols] = 1
    row_by_name = {
        name: index for index, name in enumerate(tile.field("series").to_pylist())
    }
    used_rows, inverse = np.unique(
        [row_by_name.get(name, len(tile)) for name in series_names.to_pylist()],
        return_inverse=True,
    )
    return values[used_rows], mask[used_rows], inverse


def _get_cell_field(tile: pa.StructArray, field: str) -> np.ndarray:
    return tile.field("cells").flatten().field(field).to_numpy()
