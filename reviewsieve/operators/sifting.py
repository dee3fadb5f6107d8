"""Split a large, wide DataFrame by a table of keys, using a Bloom filter to avoid shuffling most unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reviewsieve.operators.versions import join_on_key
from reviewsieve.sources.storage import ScratchSpace, estimated_bytes

# Below this size, shuffling the input is faster than building a Bloom filter.
SIFT_ABOVE_BYTES = 16 * 1024**2
# Maximum number of 64-bit cells in the Bloom filter, regardless of the number of keys.
FILTER_CELLS = 1 << 19

_BITS_PER_KEY = 3


def split_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    scratch: ScratchSpace,
    *extra_conditions: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``left_semi`` and ``left_anti`` results of ``join_on_key``. Both inputs should be cheap to rescan.

    Rows rejected by a broadcast Bloom filter of the keys cannot match and are not shuffled. Only the remaining
    rows are joined. A saturated filter produces more false positives but does not change the result.
    """

    def join_with_keys(df: DataFrame, how: str) -> DataFrame:
        return join_on_key(df, keys_df, key, how, *extra_conditions)

    if estimated_bytes(rows) <= SIFT_ABOVE_BYTES:
        return join_with_keys(rows, "left_semi"), join_with_keys(rows, "left_anti")

    # Cast before hashing, because equal numbers of different types have different hashes.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    cell_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(FILTER_CELLS))
    bitmask = lit(0)
    for index in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    bloom_filter_df = scratch.save(
        keys_df.groupBy(cell_index.alias("_cell")).agg(bit_or(bitmask).alias("_bits"))
    )

    probed_df = rows.join(
        broadcast(bloom_filter_df), cell_index == col("_cell"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop("_cell", "_bits")
        for condition in (might_match, ~might_match)
    )
    return join_with_keys(candidates_df, "left_semi"), unmatched_df.union(
        join_with_keys(candidates_df, "left_anti")
    )
