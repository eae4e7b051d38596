"""Test splitting large groups into ordered blocks, and check their running totals against a plain Python loop."""

from collections import Counter

import pytest

from gridframe.llm.frames import checkpoint_to_parquet
from gridframe.llm.running import assign_ordered_blocks, add_running_totals
from tests.llm.corpus import table
from tests.tables import collect_rows

KEY_DISTRIBUTIONS = {
    "far apart": [i << 40 for i in range(600)],
    "all equal": [7] * 600,
    "mostly null": [None] * 500 + list(range(100)),
}


@pytest.mark.parametrize("spacing", KEY_DISTRIBUTIONS)
def test_large_group_splits_into_balanced_ordered_blocks(spark, spacing):
    groups = {0: KEY_DISTRIBUTIONS[spacing], 1: [None, 3, 3], 2: [5]}
    df = checkpoint_to_parquet(
        table(
            spark,
            "key long, at long",
            [(key, value) for key, values in groups.items() for value in values[::-1]],
        )
    )
    blocks_df = assign_ordered_blocks(df, "key", ["at"], block_rows=100)
    numbered_rows = collect_rows(
        add_running_totals(blocks_df, "key", ["at"], "sum", place="1"),
        "key",
        "place",
        "at",
        "block",
    )
    expected = [
        (key, row_number, value)
        for key, values in groups.items()
        for row_number, value in enumerate(values, 1)
    ]
    assert [row[:3] for row in numbered_rows] == expected
    block_sizes = Counter(block for key, _, _, block in numbered_rows if key == 0)
    assert len(block_sizes) == 6 and max(block_sizes.values()) <= 150
