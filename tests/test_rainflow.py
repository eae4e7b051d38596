"""Test rainflow counting against a hand-computed example and a stack-based reference at various block sizes."""

import math
import random
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pytest

from gridframe.operators.rainflow import cycle_depths
from gridframe.queries.schedules import storage_cycle_depths
from tests.small_cases import ABSENT, CaseBuilder
from tests.tables import create_df, hour, collect_rows

LEVELS_SCHEMA = "case_id bigint, weather_year int, resource string, ts timestamp_ntz, soc_mwh double, energy_mwh double"


def half_cycles(levels: list[int]) -> list[int]:
    stack, half_cycles = [], []
    for level, _ in groupby(levels):
        if len(stack) > 1 and (stack[-1] > stack[-2]) == (level > stack[-1]):
            stack.pop()
        stack.append(level)
        while len(stack) > 3:
            prev_range, inner_range, next_range = (
                abs(b - a) for a, b in pairwise(stack[-4:])
            )
            if inner_range > min(prev_range, next_range):
                break
            half_cycles += [inner_range, inner_range]
            del stack[-3:-1]
    return half_cycles + [abs(b - a) for a, b in pairwise(stack)]


@pytest.mark.parametrize("block_hours", [1, 2, 7, 100, 10**6])
def test_cycle_depths_match_reference_for_any_block_size(spark, block_hours):
    rng = random.Random(9)
    diverging = [(-1) ** step * step for step in range(60)]
    profiles = [
        [0, 0],
        [3],
        [0, 4] * 50,
        diverging,
        diverging[::-1],
        diverging[::-1] + diverging,
    ]
    profiles += [
        list(accumulate(rng.choices(range(-4, 5), k=rng.randint(1, 400))))
        for _ in range(40)
    ]
    levels = [
        (n, 1998, "a", hour(h), mwh / 10, 2.0)
        for n, profile in enumerate(profiles)
        for h, mwh in enumerate(profile)
    ]
    expected = defaultdict(list)
    for case_id, profile in enumerate(profiles):
        for swing in half_cycles([0, *profile]):
            expected[case_id, min(math.ceil(swing / 2), 11)].append(swing)
    depths = cycle_depths(create_df(spark, LEVELS_SCHEMA, levels), block_hours)
    assert collect_rows(
        depths, "case_id", "depth_band", "half_cycles", "swing_mwh"
    ) == sorted(
        (*key, len(swings), sum(swings) / 10) for key, swings in expected.items()
    )


def test_counts_small_cycle_nested_in_full_cycle(spark, tmp_path):
    cases = CaseBuilder().case(1, hours=7)
    for name, mwh, efficiency in [
        ("store", 100, 1),
        ("unbuilt", 0, 1),
        ("broken", 100, 0),
    ]:
        cases.unit(name, "storage", 200, mwh=mwh, eff_up=1, eff_down=efficiency)
        # The state of charge is 0, 60, 40, 100, 100, -10, with one missing hour in between.
        cases.feed(name, [60, 0, ABSENT, 60, 0, 0], "charge").feed(
            name, [0, 20, ABSENT, 0, 0, 110], "discharge"
        )
    depths = storage_cycle_depths(spark, cases.write(tmp_path))
    assert [row[2:] for row in collect_rows(depths)] == [
        ("store", 2, 2, 40),
        ("store", 10, 1, 100),
        ("store", 11, 1, 110),
    ]
