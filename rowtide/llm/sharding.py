"""Sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts differ by at most one between shards, assigning
a key takes a single lookup, and adding or removing a shard remaps few keys among the other shards.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**23
"""Limits the broadcast size. Supports 80,000 shards at 100 slots each, which keeps shards balanced within 1%."""


def build_lookup_table(
    shards: Sequence[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError(f"give between 1 and {size} different shards")

    def generate_permutation(shard: int):
        # The size is prime, so any step visits every slot.
        offset = xxhash.xxh64_intdigest(str(shard), 1)
        step = xxhash.xxh64_intdigest(str(shard), 2) % (size - 1) + 1
        return (slot % size for slot in itertools.count(offset % size, step))

    table: list[int | None] = [None] * size
    round_robin = itertools.cycle(
        [(shard, generate_permutation(shard)) for shard in sorted(shards)]
    )
    for shard, permutation in itertools.islice(round_robin, size):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = DEFAULT_TABLE_SIZE,
    column: str = "shard",
) -> DataFrame:
    """Add a shard column without a shuffle. ``shards`` is either a shard count or the active shard ids.

    Rows with equal keys, including null keys, go to the same shard. Keys are hashed as strings, so widening an integer
    column does not change assignments. An input column named ``column`` is replaced; all others are preserved.
    """
    table = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    arrow_table = pa.table(
        {"slot": range(table_size), column: pa.array(table, pa.int32())}
    )
    lookup_df = df.sparkSession.createDataFrame(arrow_table)
    slot = F.pmod(
        F.xxhash64(*(df[key].cast("string") for key in keys)), F.lit(table_size)
    )
    replaced_cols = [df[name] for name in df.columns if name.lower() == column.lower()]
    return df.join(F.broadcast(lookup_df), slot == lookup_df["slot"]).drop(
        lookup_df["slot"], *replaced_cols
    )


def write_shards(sharded_df: DataFrame, path: str, *, column: str = "shard") -> None:
    """Write Parquet partitioned by shard to a new path. Oversized shards are split across multiple tasks."""
    sharded_df.hint("rebalance", column).write.partitionBy(column).parquet(
        path, compression="zstd"
    )
