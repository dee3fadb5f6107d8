from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from statistics import fmean, pvariance

import pyarrow.parquet as pq
import pytest

from reviewsieve.llm import queries, sharding
from reviewsieve.llm.sharding import (
    communication_matrix,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, get_executed_plan, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def assert_balanced_contiguous_shards(
    assignments: list[tuple], num_shards: int
) -> None:
    sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shard_assignments_covers_all_documents_without_python_udfs(
    spark, larger_sample_dir
):
    result_df = queries.shard_assignments(spark, larger_sample_dir)
    rows = collect_rows(result_df)
    input_rows = read_table(larger_sample_dir, "documents")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text, *_ in input_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_contiguous_shards([row[4:6] for row in rows], 16)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize(
    "rows, shards", [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS, 20), ([], 4)]
)
def test_preserves_columns_and_assigns_unique_slots_for_edge_case_rows(
    spark, rows, shards
):
    docs = documents(spark, rows)
    sharded_df = shuffle_into_shards(docs, shards)
    assert sharded_df.columns == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    actual = collect_rows(
        sharded_df.select("doc_id", "text", "source", "shard", "slot")
    )
    assert_same_rows([row[:3] for row in actual], rows)
    assert_balanced_contiguous_shards([row[3:] for row in actual], shards)


def test_shuffle_is_uniform_and_depends_only_on_rows_and_seed(spark):
    def collect_assignments(num_partitions: int, seed: int) -> list[tuple]:
        ids_df = (
            spark.range(8000)
            .selectExpr("id div 2 as doc_id")
            .repartition(num_partitions)
        )
        return sorted(collect_rows(shuffle_into_shards(ids_df, 4, seed)))

    baseline = collect_assignments(1, seed=1)
    assert baseline == collect_assignments(7, seed=1) != collect_assignments(1, seed=2)
    cell_counts = Counter(
        (doc_id // 1000, shard, slot // 500) for doc_id, shard, slot in baseline
    )
    assert sum((count - 125) ** 2 / 125 for count in cell_counts.values()) < 100
    colocated_duplicates = sum(
        a[1] == b[1] for a, b in zip(baseline[::2], baseline[1::2])
    )
    assert 880 < colocated_duplicates < 1120


def test_skewed_null_ids_and_duplicate_rows_are_distributed_across_blocks(
    spark, monkeypatch
):
    rows = [
        [(None, f"text {n}"), (7, "again"), (n, "plain")][n % 3] for n in range(9000)
    ]
    max_block_sizes = []

    def record_max_block_size(block_sizes, *args):
        max_block_sizes.append(max(block_sizes))
        return communication_matrix(block_sizes, *args)

    def collect_assignments(num_partitions: int) -> list[tuple]:
        sharded_df = shuffle_into_shards(
            documents(spark, rows).repartition(num_partitions), 4, rows_per_block=2000
        )
        return sorted(
            collect_rows(sharded_df.select("shard", "slot", "doc_id", "text"))
        )

    monkeypatch.setattr(sharding, "communication_matrix", record_max_block_size)
    actual = collect_assignments(2)
    assert actual == collect_assignments(5) and max(max_block_sizes) < 80
    assert_balanced_contiguous_shards([row[:2] for row in actual], 4)
    assert Counter(row[2:] for row in actual) == Counter(rows)
    assert all(
        670 < count < 830
        for count in Counter(row[0] for row in actual if row[3] == "again").values()
    )


def test_slot_assignment_partition_count_scales_with_row_count(spark):
    plan = get_executed_plan(
        shuffle_into_shards(spark.range(1000).toDF("doc_id"), 2, rows_per_block=100)
    )
    assert ", 10), REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_block_count_is_preserved_when_shards_exceed_matrix_limit(spark, monkeypatch):
    shapes = []

    def record_matrix_shape(block_sizes, shard_sizes, rng):
        shapes.append((len(block_sizes), len(shard_sizes)))
        return communication_matrix(block_sizes, shard_sizes, rng)

    monkeypatch.setattr(sharding, "MOST_MATRIX_CELLS", 1024)
    monkeypatch.setattr(sharding, "communication_matrix", record_matrix_shape)
    sharded_df = shuffle_into_shards(spark.range(5000).toDF("doc_id"), 333)
    assert_balanced_contiguous_shards(
        collect_rows(sharded_df.select("shard", "slot")), 333
    )
    assert shapes == [(256, 4)]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(101).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate((51, 50)):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_communication_matrix_has_exact_marginals_and_hypergeometric_distribution():
    rng = random.Random(0)
    matrices = [communication_matrix([3, 0, 5, 2], [4, 3, 3], rng) for _ in range(6000)]
    assert all(
        list(map(sum, m)) == [3, 0, 5, 2] and list(map(sum, zip(*m))) == [4, 3, 3]
        for m in matrices
    )
    for count, frequency in Counter(matrix[2][1] for matrix in matrices).items():
        assert frequency / 6000 == pytest.approx(
            math.comb(3, count) * math.comb(7, 5 - count) / math.comb(10, 5), abs=0.02
        )


def test_hypergeometric_mean_and_variance_for_large_populations():
    rng = random.Random(0)
    draws = [draw_hypergeometric(10**10, 3 * 10**10, 10_000, rng) for _ in range(2000)]
    assert fmean(draws) == pytest.approx(2500, abs=4) and pvariance(
        draws
    ) == pytest.approx(1875, rel=0.12)
