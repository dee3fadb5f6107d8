"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Rows are first hashed into blocks. The number of rows each block sends to each shard is sampled from the distribution
of those counts under a uniformly random permutation. Each block is then permuted and split by its counts, and each
shard is permuted again (Gustedt, "Efficient sampling of random permutations", 2008). Rows are processed only by
built-in Spark functions.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from reviewsieve.llm.frames import (
    block_count,
    literal_table,
    with_count_up_to,
    with_running_total,
)

# The matrix is sampled on the driver and broadcast, so its size is capped. Above the cap, several shards share a
# matrix column, whose permuted rows are assigned to them round-robin.
MOST_MATRIX_CELLS = 1 << 20
_DEVIATIONS = 10
# Skew threshold, as a multiple of the mean block size. Only a hot id exceeds it, not random variation.
_CROWDED = 4
_COPIES_AT_ONCE = 1024


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a consecutive index within it. Shard sizes differ by at most one.

    The result depends only on the rows and the seed, not on input partitioning, so it is deterministic across reruns
    and task retries. Every row gets a unique position, even if it contains nulls, and duplicate rows are assigned
    independently. Rows with a hot id, including null, are spread across all blocks. Existing ``shard`` and ``slot``
    columns are replaced. Empty input gives empty output.
    """
    if not 1 <= num_shards <= MOST_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MOST_MATRIX_CELLS}")
    spark, row_count = docs.sparkSession, docs.count()
    num_blocks = block_count(row_count, rows_per_block)
    num_columns = min(num_shards, MOST_MATRIX_CELLS // num_blocks)
    num_cells = block_count(row_count // num_columns, rows_per_block, fewest=64)
    num_partitions = block_count(row_count, rows_per_block, fewest=1)

    rows = docs.drop("shard", "slot").select(
        _hash_block_id(num_blocks, seed, id_column), struct("*").alias("row")
    )
    block_sizes = _count_rows_per_block(rows)
    if skewed_blocks := [
        block
        for block, size in block_sizes.items()
        if size > _CROWDED * (row_count // num_blocks + 16)
    ]:
        is_skewed = col("block").isin(skewed_blocks)
        rows = rows.filter(~is_skewed).union(
            _distribute_to_blocks(
                rows.filter(is_skewed), num_blocks, seed, num_partitions
            )
        )
        block_sizes = _count_rows_per_block(rows)

    shard_sizes = [
        row_count // num_shards + (shard < row_count % num_shards)
        for shard in range(num_shards)
    ]
    column_sizes = [
        sum(shard_sizes[column::num_columns]) for column in range(num_columns)
    ]
    counts = communication_matrix(
        list(block_sizes.values()), column_sizes, random.Random(seed)
    )
    records = [
        {"block": block, "ends": list(accumulate(block_counts))}
        for block, block_counts in zip(block_sizes, counts)
    ]
    matrix = literal_table(spark, records, "block long, ends array<long>")

    def assign_shards(positions: DataFrame) -> DataFrame:
        """Assign each block position a target shard and a random sort key within that shard."""
        assigned = with_count_up_to(
            positions.join(broadcast(matrix), "block"),
            "shard",
            "ends",
            "seat",
            num_columns,
        )
        sort_key = xxhash64(lit(seed), lit("shard order"), "block", "seat")
        return assigned.withColumns(
            {"lot": sort_key, "cell": pmod(sort_key, lit(num_cells))}
        )

    # Positions depend only on block sizes, so each shard's cell sizes can be computed without scanning the data.
    # Set the partition count explicitly, or the few matrix rows would be coalesced into a single task.
    block_positions = matrix.select(
        "block", element_at("ends", -1).alias("size")
    ).repartition(num_partitions, "block")
    block_positions = block_positions.select(
        "block", explode(sequence(lit(0), col("size") - 1)).alias("seat")
    )

    permuted = _permute_within_blocks(rows, seed)
    sharded = with_running_total(
        assign_shards(permuted),
        "slot",
        lit(1),
        ["shard"],
        "cell",
        ["lot", "block", "seat"],
        counted=assign_shards(block_positions),
    )
    if num_columns < num_shards:
        shards_in_column = f"(({num_shards - 1} - shard) div {num_columns} + 1)"
        round_robin = {
            "shard": f"int(shard + {num_columns} * (slot % {shards_in_column}))",
            "slot": f"slot div {shards_in_column}",
        }
        sharded = sharded.withColumns(
            {name: F.expr(expr) for name, expr in round_robin.items()}
        )
    return sharded.select("row.*", "shard", "slot")


def shard_by_key(
    docs: DataFrame, num_shards: int, key: str, seed: int = 0
) -> DataFrame:
    """Shard wide rows by permuting only their unique, non-null ``key``, so that full rows are shuffled just once."""
    rows = docs.drop("shard", "slot").select(
        col(key).alias("key"), struct("*").alias("row")
    )
    assignments = shuffle_into_shards(rows.select("key"), num_shards, seed, "key")
    return rows.join(assignments, "key").select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, sort_column: str = "slot") -> None:
    """Write Parquet partitioned by shard, with each shard sorted by ``sort_column`` when read in filename order."""
    sorted_df = sharded.repartitionByRange("shard", sort_column).sortWithinPartitions(
        "shard", sort_column
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    block_sizes: Sequence[int], shard_sizes: Sequence[int], rng: random.Random
) -> list[list[int]]:
    """Sample a block-by-shard matrix of row counts with exactly the given row and column totals."""
    capacities, matrix = list(shard_sizes), []
    for unassigned in block_sizes:
        remaining_capacity, counts = sum(capacities), []
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            counts.append(
                draw_hypergeometric(capacity, remaining_capacity, unassigned, rng)
            )
            capacities[shard] -= counts[-1]
            unassigned -= counts[-1]
        matrix.append(counts)
    return matrix


def draw_hypergeometric(
    successes: int, failures: int, draws: int, rng: random.Random
) -> int:
    """Sample the number of successes in ``draws`` draws without replacement, for any population size.

    The PMF is computed from ratios of consecutive terms, omitting tails that are negligible in double precision.
    """
    mean = draws * successes / max(successes + failures, 1)
    half_width = _DEVIATIONS * (math.sqrt(mean) + 3)
    lower = max(draws - failures, int(mean - half_width), 0)
    upper = min(successes, draws, int(mean + half_width))
    counts = np.arange(lower, upper, dtype=float)
    ratios = (
        (successes - counts)
        * (draws - counts)
        / ((counts + 1) * (failures - draws + counts + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _hash_block_id(num_blocks: int, seed: int, *values: Column | str) -> Column:
    return pmod(xxhash64(lit(seed), *values), lit(num_blocks)).alias("block")


def _count_rows_per_block(rows: DataFrame) -> dict[int, int]:
    return dict(sorted(rows.groupBy("block").count().collect()))


def _distribute_to_blocks(
    rows: DataFrame, num_blocks: int, seed: int, num_partitions: int
) -> DataFrame:
    """Hash rows into blocks on all columns. Duplicates are counted, then re-expanded with a copy index as salt."""
    row_counts = rows.groupBy("row").agg(count("*").alias("copies"))
    batch_start = explode(
        sequence(lit(0), col("copies") - 1, lit(_COPIES_AT_ONCE))
    ).alias("first")
    batches = row_counts.select(
        "*", xxhash64(col("row").cast("string")).alias("content"), batch_start
    )
    copy_index = explode(
        sequence("first", least(col("first") + _COPIES_AT_ONCE, "copies") - 1)
    ).alias("copy")
    numbered = batches.repartition(num_partitions, "content", "first").select(
        "row", "content", copy_index
    )
    return numbered.select(_hash_block_id(num_blocks, seed, "content", "copy"), "row")


def _permute_within_blocks(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``seat``, each row's random position in its block. Rows are numbered first to distinguish duplicates."""
    window = Window.partitionBy("block")
    numbered = rows.withColumn(
        "number", row_number().over(window.orderBy(xxhash64(col("row").cast("string"))))
    )
    sort_key = xxhash64(lit(seed), lit("block order"), "block", "number")
    position = row_number().over(window.orderBy(sort_key, "number")).cast("long") - 1
    return numbered.select("block", "row", position.alias("seat"))
