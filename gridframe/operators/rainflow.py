"""Four-point rainflow counting of storage cycles by depth.

A cycle that closes within a segment of the state-of-charge path also closes in the full path. Blocks of hours are
therefore counted independently, and only their residues (the remaining turning points) are concatenated and recounted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridframe.functions.calendar import hour_to_timestamp, whole_hours_between
from gridframe.functions.expressions import exprs
from gridframe.keys import UNIT_YEAR_KEY
from gridframe.workspace import materialize

DEPTH_BANDS = 10

# Levels are quantized to millionths of a MWh so that equal ranges compare exactly equal.
_STEPS_PER_MWH = 1e6
# Rounding tolerance, in bands: a depth within this distance above a band's upper edge stays in that band.
_BAND_TOLERANCE = 1e-4


def cycle_depths(levels: DataFrame, block_hours: int = 1024) -> DataFrame:
    """Count ``half_cycles`` and sum their ranges per storage unit, weather year and ``depth_band``.

    ``levels`` has hourly ``soc_mwh`` and ``energy_mwh``; units without a level or positive energy capacity are excluded.
    Each path starts at 0 and skips missing hours. Bands 1 to 10 are tenths of the energy capacity, and band 11 holds
    ranges that exceed it. A closed cycle counts as two half cycles, and each open range counts as one.
    """
    count_cycles_udf = arrow_udf(
        _count_cycles, "closed array<double>, residue array<double>"
    )
    storage_key = [*UNIT_YEAR_KEY, "energy_mwh"]
    block_sql = f"{whole_hours_between(hour_to_timestamp('1970'), 'ts')} div {block_hours} AS block"
    blocks = materialize(
        levels.filter("soc_mwh IS NOT NULL AND energy_mwh > 0")
        .selectExpr(
            *storage_key,
            "ts",
            block_sql,
            f"rint(round(soc_mwh, 6) * {_STEPS_PER_MWH}D) AS level",
        )
        .groupBy(*storage_key, "block")
        .agg(*exprs("sort_array(collect_list(struct(ts, level))).level AS path"))
        .select(*storage_key, "block", count_cycles_udf("path").alias("counted"))
    )
    residues_sql = (
        "flatten(sort_array(collect_list(struct(block, counted.residue))).residue)"
    )
    residue_paths = blocks.groupBy(*storage_key).agg(
        *exprs(f"array_prepend({residues_sql}, 0D) AS path")
    )
    open_ranges_sql = "transform(counted.residue, (level, i) -> abs(level - get(counted.residue, i - 1)))"
    closed_halves_sql = "counted.closed, counted.closed"
    half_cycles = blocks.selectExpr(
        *storage_key, f"explode(concat({closed_halves_sql})) AS swing"
    ).unionByName(
        residue_paths.withColumn("counted", count_cycles_udf("path")).selectExpr(
            *storage_key,
            f"explode(concat({closed_halves_sql}, array_compact({open_ranges_sql}))) AS swing",
        )
    )
    band_sql = f"ceil({DEPTH_BANDS} * (swing / {_STEPS_PER_MWH}D / energy_mwh) - {_BAND_TOLERANCE}D)"
    return (
        half_cycles.selectExpr(
            "*", f"int(greatest(1, least({band_sql}, {DEPTH_BANDS + 1}))) AS depth_band"
        )
        .groupBy(*UNIT_YEAR_KEY, "depth_band")
        .agg(
            *exprs(
                "count(*) AS half_cycles",
                f"sum(swing) / {_STEPS_PER_MWH}D AS swing_mwh",
            )
        )
    )


def _count_cycles(paths: pa.Array) -> pa.Array:
    """Return each path's ``closed`` cycle ranges and ``residue``. Each iteration is vectorized over all paths."""
    levels, path_ids = _find_turning_points(
        paths.flatten().to_numpy(), paths.value_parent_indices().to_numpy()
    )
    closed_ranges = [levels[:0]]
    closed_path_ids = [path_ids[:0]]
    while len(starts := _find_closed_cycles(levels, path_ids)):
        closed_ranges.append(np.abs(levels[starts + 1] - levels[starts]))
        closed_path_ids.append(path_ids[starts])
        levels, path_ids = (
            np.delete(values, np.append(starts, starts + 1))
            for values in (levels, path_ids)
        )
    cycles = _group_by_path(
        np.concatenate(closed_ranges), np.concatenate(closed_path_ids), len(paths)
    )
    return pa.StructArray.from_arrays(
        [cycles, _group_by_path(levels, path_ids, len(paths))], ["closed", "residue"]
    )


def _find_turning_points(
    levels: np.ndarray, path_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints and local extrema of each path, after removing consecutive duplicates."""
    is_change = (np.diff(levels, prepend=np.nan) != 0) | (
        np.diff(path_ids, prepend=-1) != 0
    )
    levels = levels[is_change]
    path_ids = path_ids[is_change]
    is_rising = np.diff(levels) > 0
    is_turning_point = np.ones(len(levels), bool)
    is_turning_point[1:-1] = (is_rising[:-1] != is_rising[1:]) | (
        path_ids[:-2] != path_ids[2:]
    )
    return levels[is_turning_point], path_ids[is_turning_point]


def _find_closed_cycles(levels: np.ndarray, path_ids: np.ndarray) -> np.ndarray:
    """Return the start indices of ranges no greater than either neighbour, taking every other adjacent match."""
    ranges = np.abs(np.diff(levels))
    starts = 1 + np.flatnonzero(
        (ranges[1:-1] <= np.minimum(ranges[:-2], ranges[2:]))
        & (path_ids[:-3] == path_ids[3:])
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-1) > 1, starts, 0)
    )
    return starts[(starts - run_starts) % 2 == 0]


def _group_by_path(
    values: np.ndarray, path_ids: np.ndarray, num_paths: int
) -> pa.ListArray:
    offsets = np.append(0, np.bincount(path_ids, minlength=num_paths).cumsum())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values[np.argsort(path_ids, kind="stable")]
    )
