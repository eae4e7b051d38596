"""Request/response join between the keys in blocks of text and a key-sharded table, without a row per key.

Each block sends one request packet per shard, holding the deduplicated records for that shard. The shard returns one
value per record, in the same order, and a second pass cogroups each block with its responses. Text is never sent to the
shards and positions stay in the block, so each key costs a few bytes and even a hot key reaches its shard only once per
block. Blocks are assigned by hash and requests are sorted by key, so a retried task produces the same requests.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.llm.arrays import to_binary_array, flatten_bytes, is_run_start
from gridframe.llm.frames import estimate_task_count

_PACKET_SCHEMA = "shard int, block int, records binary"
_GROUPS_PER_TASK = 64
_ROW_BYTES = 64
_MAX_BLOCK_SHRINK_FACTOR = 16


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned into ``count`` blocks, identified by the ``block`` column. Both passes reuse one shuffle."""

    grouped: GroupedData
    count: int

    @classmethod
    def deal(cls, df: DataFrame, keys: Iterable[str], block_count: int) -> "Blocks":
        """Hash-partition ``df`` into blocks by ``keys``."""
        block_id = pmod(xxhash64(*keys), lit(block_count)).cast("int")
        return cls(
            group_round_robin(df.withColumn("block", block_id), "block", block_count),
            block_count,
        )

    def ask(
        self, request_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Build the request packets for all blocks. ``request_fn`` returns a block's sorted shard ids and records."""

        def build_requests(block: pa.Table) -> pa.Table:
            shard_ids, records = request_fn(block)
            starts = np.flatnonzero(is_run_start(shard_ids))
            return pa.table(
                {
                    "shard": shard_ids[starts].astype(np.int32),
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "records": to_binary_array(
                        records, np.append(starts, len(records))
                    ),
                }
            )

        return self.grouped.applyInArrow(build_requests, _PACKET_SCHEMA)

    def meet(
        self,
        responses_df: DataFrame,
        value_dtype: np.dtype,
        finalize_fn: Callable[[pa.Table, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``finalize_fn`` to each block and its response values, in request order, to build the output columns."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_responses(block: pa.Table, packets: pa.Table) -> pa.Table:
            values, _ = flatten_bytes(packets.sort_by("shard")["records"])
            return pa.table(
                finalize_fn(block, values.view(value_dtype)), schema=arrow_schema
            )

        return self.grouped.cogroup(
            group_round_robin(responses_df, "block", self.count)
        ).applyInArrow(apply_responses, schema)


def estimate_block_count(texts_df: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks of at most about ``block_bytes`` the ``text`` column needs, or 0 for empty input.

    Blocks are made smaller to increase parallelism, but only up to a limit, as each (block, shard) pair adds a packet.
    """
    total_bytes = (
        texts_df.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
        ).first()[0]
        or 0
    )
    return min(
        estimate_task_count(texts_df.sparkSession, total_bytes, block_bytes),
        -(-total_bytes * _MAX_BLOCK_SHRINK_FACTOR // block_bytes),
    )


def group_round_robin(df: DataFrame, key_col: str, group_count: int) -> GroupedData:
    """Group by a ``key_col`` in ``range(group_count)``. Tasks get groups round-robin and load them one at a time."""
    return df.repartitionById(
        min(
            group_count,
            estimate_task_count(df.sparkSession, group_count, _GROUPS_PER_TASK),
        ),
        key_col,
    ).groupBy(key_col)


def process_shards(
    requests_df: DataFrame,
    shard_count: int,
    record_dtype: np.dtype,
    response_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Build responses from the requests alone. ``response_fn`` maps all records in a shard to one value per record."""

    def process_shard(packets: pa.Table) -> pa.Table:
        return _build_responses(packets, record_dtype, response_fn)

    return group_round_robin(requests_df, "shard", shard_count).applyInArrow(
        process_shard, _PACKET_SCHEMA
    )


def process_shards_with_table(
    grouped_requests: GroupedData,
    grouped_table: GroupedData,
    record_dtype: np.dtype,
    response_fn: Callable[[np.ndarray, pa.Table], np.ndarray],
) -> DataFrame:
    """Build responses from a cogrouped lookup table. ``response_fn`` receives each group's records and table rows."""

    def process_shard(packets: pa.Table, table_rows: pa.Table) -> pa.Table:
        return _build_responses(
            packets, record_dtype, lambda records: response_fn(records, table_rows)
        )

    return grouped_requests.cogroup(grouped_table).applyInArrow(
        process_shard, _PACKET_SCHEMA
    )


def fingerprint_shards(fingerprints: np.ndarray, shard_count: int) -> np.ndarray:
    """Map each 64-bit fingerprint to a shard id using its upper 32 bits. The mapping preserves sort order."""
    return (fingerprints >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)


def _build_responses(
    packets: pa.Table,
    record_dtype: np.dtype,
    response_fn: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Return the packets with each request record replaced by its response value."""
    data, offsets = flatten_bytes(packets["records"])
    values = to_binary_array(
        response_fn(data.view(record_dtype)), offsets // np.dtype(record_dtype).itemsize
    )
    return pa.table(
        {"shard": packets["shard"], "block": packets["block"], "records": values}
    )
