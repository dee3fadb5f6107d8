"""Tests for merge and compaction cost: key-range file layout, the key index and small-file compaction."""

from __future__ import annotations

import json
import random
import shutil
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewsieve.operators import sifting
from reviewsieve.operators.matching import MergeRule
from reviewsieve.plans import maintenance, merge
from reviewsieve.plans.merge import locate_keys, merge_batch
from reviewsieve.sources import changes, partitions, storage
from reviewsieve.sources.table import CuratedTable
from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    is_shuffled,
    get_executed_plan,
)

DAYS = [at("2024-03-01T09:00"), at("2024-03-02T09:00")]
STORED_ROWS = [
    (review_id % 50, review_id, "stored", 5.0, DAYS[review_id // 1000])
    for review_id in range(2000)
]


def read_table_data(table):
    return table.read().drop("partition_date")


def read_keys_by_file(partition_dir: Path) -> list[list[tuple]]:
    arrow_tables = (
        pq.read_table(path, columns=["restaurant_id", "review_id"])
        for path in partition_dir.glob("*.parquet")
    )
    return sorted(
        list(zip(*arrow_table.to_pydict().values())) for arrow_table in arrow_tables
    )


def assert_key_ranges(table) -> None:
    for partition_dir in Path(table.path).glob("partition_date=*"):
        assert all(
            lower < upper
            for lower, upper in pairwise(
                key for keys in read_keys_by_file(partition_dir) for key in keys
            )
        )


def read_index_parts(table) -> list[str]:
    version_files = Path(table.output, "key_index", "versions").glob("[0-9]*")
    return json.loads(max(version_files, key=lambda path: int(path.name)).read_text())[
        "parts"
    ]


def count_entries_found_and_read(table, keys_df) -> tuple[int, int]:
    with storage.session_defaults(table.spark, {"spark.sql.adaptive.enabled": "false"}):
        with table.key_index.places(keys_df) as locations_df:
            num_matched = len(locations_df.collect())
            scan = (
                locations_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
    return num_matched, scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "whole_days_up_to", [0, partitions.WHOLE_DAYS_UP_TO], ids=["by range", "by day"]
)
def test_merge_rewrites_only_files_of_updated_restaurants(
    spark, tmp_path, monkeypatch, whole_days_up_to
):
    monkeypatch.setattr(partitions, "WHOLE_DAYS_UP_TO", whole_days_up_to)
    table = CuratedTable.create(
        create_df(spark, STORED_ROWS).repartition(5), str(tmp_path), rows_per_file=50
    )
    assert_key_ranges(table)
    mtimes_before = get_data_file_mtimes(table.path)
    updates = [
        (*row[:2], "edited", *row[3:]) for row in STORED_ROWS if row[0] in (7, 31)
    ]
    merge_batch(table, create_df(spark, updates))
    assert_same_rows(
        read_table_data(table),
        updates + [row for row in STORED_ROWS if row[0] not in (7, 31)],
    )
    replaced_file_keys = [
        keys
        for partition_dir in tmp_path.glob("replaced/*/curated/*")
        for keys in read_keys_by_file(partition_dir)
    ]
    assert len(mtimes_before) >= 40 and 4 <= len(replaced_file_keys) <= 8
    assert all(
        {7, 31} & {restaurant_id for restaurant_id, _ in keys}
        for keys in replaced_file_keys
    )


@pytest.mark.parametrize(
    "cells", [1, sifting.FILTER_CELLS], ids=["full filter", "sparse filter"]
)
@pytest.mark.parametrize(
    "small_table_bytes", [0, merge.SMALL_TABLE_BYTES], ids=["by file", "whole"]
)
def test_merge_prefilters_rows_by_batch_keys_before_join(
    spark, tmp_path, monkeypatch, cells, small_table_bytes
):
    monkeypatch.setattr(sifting, "SIFT_ABOVE_BYTES", 0)
    monkeypatch.setattr(sifting, "FILTER_CELLS", cells)
    monkeypatch.setattr(merge, "SMALL_TABLE_BYTES", small_table_bytes)
    join_input_counts = []
    original_join = sifting.join_on_key
    monkeypatch.setattr(
        sifting,
        "join_on_key",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )

    duplicate_row = (7, 7, "stored", 5.0, DAYS[0])
    null_key_rows = [(None, 7, "stored", 5.0, None), (7, None, "stored", 5.0, None)]
    table = CuratedTable.create(
        create_df(spark, [*STORED_ROWS, duplicate_row, *null_key_rows]), str(tmp_path)
    )
    upserts = [
        (8, 8, "edited", 1.0, DAYS[1]),
        (None, 7, "edited", 1.0, DAYS[0]),
        (9, 5000, "new", 1.0, DAYS[0]),
    ]
    batch_rows = [
        *upserts,
        duplicate_row,
        (1, 1001, "stale", 1.0, DAYS[0]),
        *STORED_ROWS[100:300],
    ]
    merge_batch(table, create_df(spark, batch_rows), MergeRule.LATEST)
    assert_same_rows(
        read_table_data(table),
        [*STORED_ROWS[:8], *STORED_ROWS[9:], null_key_rows[1], *upserts],
    )
    assert max(join_input_counts) > 1000 if cells == 1 else max(join_input_counts) < 250


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "WHOLE_DAYS_UP_TO", 0)
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L", "7L", "md5(string(id))", "5D", "timestamp_seconds(0)"
    )
    table = CuratedTable.create(
        skewed_df.toDF(*create_df(spark, []).columns), str(tmp_path)
    )
    assert len(get_data_file_mtimes(table.path)) > 1 and table.read().count() == 4000


def test_lookup_avoids_index_shuffle_and_insert_skips_existing_files(spark, tmp_path):
    table = CuratedTable.create(
        create_df(spark, [*STORED_ROWS, (7, None, "no id", 5.0, None)]), str(tmp_path)
    )
    table.index_keys()
    keys_df = create_df(
        spark,
        [(7, None), (7, 7), (7, 1007), (8, 7)],
        "restaurant_id long, review_id long",
    )
    with storage.session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with table.key_index.places(keys_df) as locations_df:
            assert_same_rows(locations_df.select("review_id"), [(None,), (7,), (1007,)])
            lookup_plan = get_executed_plan(locations_df)
    assert "SortMergeJoin" in lookup_plan and not is_shuffled(
        lookup_plan, "Bucketed: true"
    )

    # Corrupt the existing data files so that any attempt to read them fails.
    for file in Path(table.path).rglob("*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    inserts_df = create_df(spark, [(7, 5000, "new", 5.0, DAYS[0])])
    merge_batch(table, inserts_df)
    assert_same_rows(
        locate_keys(table, inserts_df),
        [(7, 5000, 1, date(2024, 3, 1), date(2024, 3, 1))],
    )


def test_lookup_prunes_index_pages_by_key(spark, tmp_path):
    df = spark.range(960_000).selectExpr(
        "id % 1000", "id", "''", "5D", "timestamp_seconds(0)"
    )
    table = CuratedTable.create(df.toDF(*create_df(spark, []).columns), str(tmp_path))
    table.index_keys()

    def measure_lookup(*keys: tuple) -> tuple[int, int]:
        return count_entries_found_and_read(
            table, create_df(spark, keys, "restaurant_id long, review_id long")
        )

    num_matched, num_scanned = measure_lookup(
        (3, 3), (3, 4), (990, 959_990), (None, None)
    )
    assert num_matched == 2 and 0 < num_scanned < 960_000 * 0.4
    assert measure_lookup(
        *((restaurant_id, 10**6) for restaurant_id in range(1000))
    ) == (0, 0)
    assert (
        measure_lookup(
            *((restaurant_id, restaurant_id) for restaurant_id in range(1000))
        )[0]
        == 1000
    )
    assert measure_lookup()[0] == 0


def test_string_key_lookup_prunes_pages_and_finds_edge_case_ids(spark, tmp_path):
    # The last two special-cased IDs are deliberate edge cases: invalid UTF-8 and a very long string.
    restaurant_id_expr = "CASE id WHEN 0 THEN '😋' WHEN 1 THEN string(X'FF') WHEN 2 THEN repeat('d', 999) ELSE 'd' || id % 1000 END"
    df = spark.range(480_000).selectExpr(
        restaurant_id_expr, "string(id)", "''", "5D", "timestamp_seconds(0)"
    )
    table = CuratedTable.create(df.toDF(*create_df(spark, []).columns), str(tmp_path))
    table.index_keys()

    def measure_lookup(*ids: int) -> tuple[int, int]:
        keys_df = create_df(spark, zip(ids), "id long").selectExpr(
            restaurant_id_expr, "string(id)"
        )
        return count_entries_found_and_read(table, keys_df.toDF(*table.roles.key))

    num_matched, num_scanned = measure_lookup(500, 1500)
    assert num_matched == 2 and 0 < num_scanned < 480_000 * 0.4
    assert [measure_lookup(500, edge_case_id)[0] for edge_case_id in range(3)] == [
        2,
        2,
        2,
    ]


def test_merge_builds_index_when_table_is_much_larger_than_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "SMALL_TABLE_BYTES", 0)
    table = CuratedTable.create(
        create_df(spark, STORED_ROWS), str(tmp_path), rows_per_file=50
    )
    merge_batch(table, create_df(spark, STORED_ROWS))
    assert not table.key_index.exists()
    updated_row = (0, 0, "edited", 5.0, DAYS[1])
    merge_batch(table, create_df(spark, [updated_row]))
    assert len(read_index_parts(table)) == 2
    assert_same_rows(read_table_data(table), [updated_row, *STORED_ROWS[1:]])


def test_index_handles_failed_job_and_table_relocation_and_drops_stale_entries(
    spark, tmp_path, monkeypatch
):
    table = CuratedTable.create(create_df(spark, STORED_ROWS), str(tmp_path / "first"))
    table.index_keys()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes.Transaction, "_move_in", lambda _: 1 / 0)
        table.append(
            create_df(spark, [(99, 1, "half stored", 5.0, None), *STORED_ROWS])
        )

    shutil.copytree(tmp_path / "first", tmp_path / "second")
    moved_table = CuratedTable(
        spark, str(tmp_path / "second"), create_df(spark, []).schema
    )
    updated_row = (99, 1, "edited", 5.0, None)
    maintenance.purge_outdated(moved_table, date(2030, 1, 1))
    assert_same_rows(
        locate_keys(moved_table, create_df(spark, [STORED_ROWS[0], updated_row])),
        [(0, 0, 0, None, None), (99, 1, 1, None, None)],
    )

    mostly_stale_parts = set(read_index_parts(moved_table))
    merge_batch(moved_table, create_df(spark, [updated_row]))
    assert_same_rows(read_table_data(moved_table), [updated_row])
    assert len(mostly_stale_parts) == 2 and mostly_stale_parts.isdisjoint(
        read_index_parts(moved_table)
    )


@pytest.mark.parametrize(
    "small_bytes, share",
    [(2**62, 0), (0, 0), (0, 10**6)],
    ids=["whole", "key scan", "index"],
)
def test_merge_result_is_identical_across_lookup_strategies(
    spark, tmp_path, monkeypatch, small_bytes, share
):
    monkeypatch.setattr(merge, "SMALL_TABLE_BYTES", small_bytes)
    monkeypatch.setattr(merge, "INDEX_BELOW_SHARE", share)
    rng = random.Random(1)

    def generate_rows(count: int) -> list[tuple]:
        keys = [
            (7, None) if n % 3 == 0 else (rng.choice([None, 1, 2]), rng.randrange(200))
            for n in range(count)
        ]
        return [
            (*key, rng.choice("ab"), 5.0, rng.choice([None, *DAYS])) for key in keys
        ]

    stored_rows = generate_rows(1500)
    batch_rows = generate_rows(150)
    table = CuratedTable.create(
        create_df(spark, stored_rows), str(tmp_path), rows_per_file=100
    )
    with storage.session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        merge_batch(table, create_df(spark, batch_rows), MergeRule.LATEST)
    rows_by_match = bf.group_rows(
        stored_rows,
        lambda row: any(row[:2] == batch_row[:2] for batch_row in batch_rows),
    )
    assert_same_rows(
        read_table_data(table),
        rows_by_match[False] + bf.get_latest_versions(rows_by_match[True] + batch_rows),
    )
    assert table.key_index.exists() == bool(share)


def test_compaction_merges_small_files_in_key_order_and_skips_large_files(
    spark, tmp_path
):
    initial_rows = STORED_ROWS[:400]
    appended_rows = STORED_ROWS[400:700]
    table = CuratedTable.create(
        create_df(spark, initial_rows), str(tmp_path), rows_per_file=200
    )
    initial_mtimes = get_data_file_mtimes(table.path)
    for offset in range(5):
        table.append(create_df(spark, appended_rows[offset::5]))
    assert maintenance.compact(table) == {"2024-03-01"}
    compacted_mtimes = get_data_file_mtimes(table.path)
    assert (
        len(initial_mtimes) == 2
        and len(compacted_mtimes) == 4
        and initial_mtimes.items() < compacted_mtimes.items()
    )
    assert_same_rows(read_table_data(table), initial_rows + appended_rows)
    compacted_file_keys = [
        keys
        for keys in read_keys_by_file(Path(table.path, "partition_date=2024-03-01"))
        if keys[0][1] >= 400
    ]
    assert compacted_file_keys[0] + compacted_file_keys[1] == sorted(
        row[:2] for row in appended_rows
    )
    assert (
        maintenance.compact(table) == set()
        and get_data_file_mtimes(table.path) == compacted_mtimes
    )


def test_recluster_sorts_only_partitions_with_key_overlap_and_reduces_rewrites(
    spark, tmp_path
):
    unclustered_rows = STORED_ROWS[:1000]
    clustered_rows = STORED_ROWS[1000:]
    table = CuratedTable.create(
        create_df(spark, clustered_rows), str(tmp_path), rows_per_file=200
    )
    initial_mtimes = get_data_file_mtimes(table.path)
    for offset in range(0, 1000, 200):
        table.append(create_df(spark, unclustered_rows[offset : offset + 200]))
    assert_same_rows(
        maintenance.key_overlap(table),
        [(DAYS[0].date(), 1000, 5, 5), (DAYS[1].date(), 1000, 5, 1)],
    )
    assert (
        maintenance.compact(table)
        == set()
        == maintenance.recluster(table, most_overlap=5)
    )

    table.index_keys()
    assert maintenance.recluster(table) == {"2024-03-01"}
    assert_key_ranges(table)
    reclustered_mtimes = get_data_file_mtimes(table.path)
    assert (
        initial_mtimes.items() < reclustered_mtimes.items()
        and maintenance.recluster(table, most_overlap=1) == set()
    )

    updates = [
        (*row[:2], "edited", *row[3:]) for row in unclustered_rows if row[0] == 7
    ]
    merge_batch(table, create_df(spark, updates))
    assert_same_rows(
        read_table_data(table),
        updates + [row for row in unclustered_rows if row[0] != 7] + clustered_rows,
    )
    assert len(reclustered_mtimes.keys() - get_data_file_mtimes(table.path).keys()) == 1


def test_skewed_key_spanning_files_is_not_counted_as_overlap(spark, tmp_path):
    rows = [
        (None, None, "no key", 5.0, None),
        *[(7, 7, "again", 5.0, None)] * 98,
        (8, 1, "last", 5.0, None),
    ]
    table = CuratedTable.create(create_df(spark, rows), str(tmp_path), rows_per_file=10)
    assert_same_rows(maintenance.key_overlap(table), [(None, 100, 10, 1)])


@pytest.mark.parametrize("indexed", [False, True])
def test_takedown_rewrites_only_affected_files_and_preserves_later_updates(
    spark, tmp_path, indexed
):
    updated_row = (1, 1, "edited", 5.0, DAYS[1])
    undated_row = (1, 1, "undated", 5.0, None)
    null_id_row = (7, None, "?", 5.0, None)
    rows = [*STORED_ROWS, updated_row, undated_row, null_id_row, null_id_row]
    table = CuratedTable.create(
        create_df(spark, rows), str(tmp_path), rows_per_file=100
    )
    if indexed:
        table.index_keys()
    mtimes_before = get_data_file_mtimes(table.path)
    request_rows = [
        (1, 1, DAYS[1]),
        (1, 1, DAYS[0]),
        (2, 2, DAYS[0]),
        (3, 3, DAYS[0]),
        (3, 3, None),
        (7, None, None),
    ]
    requests_df = create_df(
        spark,
        [*request_rows, (99, 1, None)],
        "restaurant_id long, review_id long, published_before timestamp",
    )
    maintenance.apply_takedowns(table, requests_df)
    mtimes_after = get_data_file_mtimes(table.path)
    deleted_rows = [
        STORED_ROWS[1],
        undated_row,
        STORED_ROWS[3],
        null_id_row,
        null_id_row,
    ]
    assert_same_rows(
        read_table_data(table), [row for row in rows if row not in deleted_rows]
    )
    assert len(mtimes_before.keys() - mtimes_after.keys()) == 2

    maintenance.apply_takedowns(table, requests_df)
    assert get_data_file_mtimes(table.path) == mtimes_after
    maintenance.apply_takedowns(table, create_df(spark, [updated_row]), "on_request")
    expected = [(*row, "taken_down") for row in deleted_rows] + [
        (*updated_row, "on_request")
    ]
    assert_same_rows(table.read_discards().drop("partition_date"), expected)
