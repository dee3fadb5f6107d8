"""Test curated table merges, maintenance and crash recovery."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from reviewsieve.feed import ModerationPolicy, ColumnRoles
from reviewsieve.operators.matching import MergeRule
from reviewsieve.plans import maintenance
from reviewsieve.plans.merge import merge_batch, merge_within_day_range
from reviewsieve.sources import changes, storage
from reviewsieve.sources import table as table_module
from reviewsieve.sources.table import CuratedTable, UnfinishedRewriteError
from tests.helpers import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    jobs_started,
    get_executed_plan,
    collect_rows,
    word_list,
)

MARCH_1 = at("2024-03-01T09:00")
LATER_MARCH_1 = at("2024-03-01T10:00")
MARCH_9 = at("2024-03-09T09:00")
UNAFFECTED_ROW = (9, 9, "bystander", 5.0, at("2024-05-05"))
UNAFFECTED_PARTITION = "partition_date=2024-05-05"


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def make_table(spark, tmp_path):
    return lambda *rows, **options: CuratedTable.create(
        create_df(spark, rows), str(tmp_path), **options
    )


def read_table_data(table):
    return table.read().drop("partition_date")


def get_partition_file_mtimes(table, partition: str = "") -> dict[str, int]:
    return get_data_file_mtimes(Path(table.path, partition))


def test_first_merge_creates_table_with_one_row_per_key(spark, tmp_path):
    batch_df = create_df(
        spark,
        [
            (1, 1, "a", 5.0, MARCH_1),
            (1, 1, "b", 5.0, LATER_MARCH_1),
            (2, 1, "c", None, None),
        ],
    )
    table = CuratedTable(spark, str(tmp_path), batch_df.schema)
    merge_batch(table, batch_df)
    assert_same_rows(
        table.read(),
        [
            (1, 1, "b", 5.0, LATER_MARCH_1, date(2024, 3, 1)),
            (2, 1, "c", None, None, None),
        ],
    )


def test_cross_partition_update_removes_old_rows_and_skips_unaffected_partitions(
    spark, make_table
):
    table = make_table(
        (1, 1, "old", 5.0, MARCH_1), (1, 1, "undated copy", 5.0, None), UNAFFECTED_ROW
    )
    mtimes_before = get_partition_file_mtimes(table, UNAFFECTED_PARTITION)
    moved_row = (1, 1, "new", 6.0, MARCH_9)
    merge_batch(table, create_df(spark, [moved_row]))
    assert_same_rows(read_table_data(table), [moved_row, UNAFFECTED_ROW])
    assert get_partition_file_mtimes(table, UNAFFECTED_PARTITION) == mtimes_before


def test_insert_rewrites_no_files_and_update_rewrites_only_matching_file(
    spark, make_table
):
    rows = [(1, review_id, "old", 5.0, MARCH_1) for review_id in range(4)]
    table = make_table(rows[0])
    initial_mtimes = get_partition_file_mtimes(table)
    table.append(create_df(spark, rows[1:3]))
    mtimes_before = get_partition_file_mtimes(table)
    merge_batch(table, create_df(spark, rows[3:]))
    assert mtimes_before.items() < get_partition_file_mtimes(table).items()

    updated_row = (1, 1, "edited", 5.0, LATER_MARCH_1)
    merge_batch(table, create_df(spark, [updated_row]))
    assert_same_rows(read_table_data(table), [rows[0], updated_row, *rows[2:]])
    assert (
        initial_mtimes.items() < get_partition_file_mtimes(table).items()
        and len(mtimes_before.keys() - get_partition_file_mtimes(table).keys()) == 1
    )
    assert len(get_data_file_mtimes(Path(table.output, "replaced"))) == 1


def test_file_path_filter_is_pushed_down_to_file_listing(spark, make_table):
    stored_df = make_table(
        (1, 1, "a", 5.0, MARCH_1), UNAFFECTED_ROW
    ).read_with_positions()
    plan = get_executed_plan(
        stored_df.filter(changes.in_files(changes.collect_file_paths(stored_df)[:1]))
    )
    assert re.search(r"DataFilters: \[.*file_path", plan)


def test_merge_handles_skewed_key_without_broadcast(spark, make_table):
    table = make_table(
        *[(7, None, f"copy {i}", 5.0, MARCH_1) for i in range(3000)], UNAFFECTED_ROW
    )
    table.append(create_df(spark, [(7, None, "undated", 5.0, None)] * 3000))
    with storage.session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        merge_batch(
            table,
            create_df(spark, [(7, None, "a late, older edit", 5.0, at("2020-01-01"))]),
            MergeRule.LATEST,
        )
    assert_same_rows(
        read_table_data(table), [(7, None, "copy 999", 5.0, MARCH_1), UNAFFECTED_ROW]
    )
    assert storage.list_names(spark, table.path) == [
        "partition_date=2024-03-01",
        UNAFFECTED_PARTITION,
    ]


def test_catalog_table_reflects_merges_and_purges(spark, make_table):
    table = make_table(
        (1, 1, "old", 5.0, MARCH_1),
        (2, 2, "outdated", 5.0, at("2020-01-01")),
        (3, 3, "a", 5.0, None),
    )
    table.name = storage.unique_name("curated")
    table.register()
    assert spark.table(table.name).count() == 3
    merge_batch(
        table, create_df(spark, [(1, 1, "moved", 5.0, MARCH_9), (3, 3, "b", 5.0, None)])
    )
    maintenance.purge_outdated(table, date(2024, 7, 1))
    catalog_df = spark.table(table.name).select("text", "partition_date")
    assert_same_rows(catalog_df, [("moved", date(2024, 3, 9)), ("b", None)])
    assert (
        len(collect_rows(spark.sql(f"SHOW PARTITIONS {table.name}"))) == 2
        and table.read_discards().count() == 1
    )


@pytest.mark.parametrize(
    "rule, survivors",
    [
        (MergeRule.INCOMING, ["incoming older", "a tie"]),
        (MergeRule.NEWEST, ["stored", "a tie"]),
        (MergeRule.LATEST, ["stored", "stored"]),
    ],
)
def test_merge_rule_resolves_conflicts_between_stored_and_incoming_rows(
    spark, make_table, rule, survivors
):
    table = make_table(
        (1, 1, "stored", 5.0, LATER_MARCH_1), (1, 2, "stored", 5.0, MARCH_1)
    )
    merge_batch(
        table,
        create_df(
            spark,
            [(1, 1, "incoming older", 5.0, MARCH_1), (1, 2, "a tie", 5.0, MARCH_1)],
        ),
        rule,
    )
    assert_same_rows(table.read().select("review_id", "text"), zip((1, 2), survivors))


def test_merge_key_matching_is_null_safe(spark, make_table):
    table = make_table(
        (1, None, "null", 5.0, MARCH_1), (1, -1, "minus one", 5.0, MARCH_1)
    )
    merge_batch(table, create_df(spark, [(1, None, "edited", 5.0, MARCH_9)]))
    assert_same_rows(
        table.read().select("review_id", "text"), [(None, "edited"), (-1, "minus one")]
    )


def test_merge_key_can_include_rating_and_timestamp(spark, make_table):
    roles = ColumnRoles(key=("restaurant_id", "review_id", "rating", "published_at"))
    table = make_table((1, 1, "a", 5.0, MARCH_1), roles=roles)
    batch = [(1, 1, "b", 5.0, MARCH_1), (1, 1, "c", 6.0, MARCH_1)]
    merge_batch(table, create_df(spark, batch), MergeRule.NEWEST)
    assert_same_rows(read_table_data(table), batch)


@pytest.mark.parametrize("rule", MergeRule)
def test_replayed_or_empty_batch_rewrites_no_files(spark, make_table, rule):
    table = make_table((1, 1, "old", 5.0, MARCH_1), UNAFFECTED_ROW)
    batch_df = create_df(
        spark, [(1, 1, "new", float("nan"), MARCH_9), (None, None, None, None, None)]
    )
    merge_batch(table, batch_df, rule)
    mtimes_before = get_partition_file_mtimes(table)
    merge_batch(table, batch_df, rule)
    merge_batch(table, batch_df.limit(0), rule)
    merge_within_day_range(table, batch_df.limit(0))
    assert get_partition_file_mtimes(table) == mtimes_before


@pytest.mark.parametrize(
    "seconds, year", [(1719195889000, 56449), (-62135596800, 1), (-(10**11), -1199)]
)
def test_extreme_timestamps_are_partitioned_by_date(spark, make_table, seconds, year):
    table = make_table((1, 1, "old", 5.0, MARCH_1))
    extreme_df = create_df(spark, [(1, 1, "far", 5.0, None)]).withColumn(
        "published_at", timestamp_seconds(lit(seconds))
    )
    merge_batch(table, extreme_df)
    assert_same_rows(
        table.read().select(unix_seconds("published_at"), F.year("partition_date")),
        [(seconds, year)],
    )
    merge_within_day_range(table, read_table_data(table))
    merge_batch(table, create_df(spark, [(1, 1, "back", 5.0, MARCH_1)]))
    assert_same_rows(read_table_data(table), [(1, 1, "back", 5.0, MARCH_1)])


def test_range_merge_ignores_partitions_outside_batch_date_range(spark, make_table):
    out_of_range_row = (1, 1, "outside", 5.0, MARCH_1)
    incoming_row = (1, 1, "new", 5.0, MARCH_9)
    table = make_table(
        out_of_range_row,
        (1, 1, "inside", 5.0, MARCH_9),
        (1, 1, "inside too", 5.0, MARCH_9),
    )
    merge_within_day_range(table, create_df(spark, [incoming_row]))
    assert_same_rows(
        read_table_data(table), [out_of_range_row, incoming_row, incoming_row]
    )


@pytest.fixture
def crash_while_copying(monkeypatch):
    """Simulate a worst-case crash: after the old files are removed but before the new ones are moved in."""

    def crash_once(_):
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(changes.Transaction, "_move_in", crash_once)


@pytest.mark.parametrize("next_job", [merge_batch, CuratedTable.append])
def test_interrupted_merge_recovers_without_data_loss(
    spark, make_table, crash_while_copying, next_job
):
    unmatched_row = (2, 2, "not in the batch", 5.0, MARCH_1)
    moved_row = (1, 1, "new", 6.0, MARCH_9)
    table = make_table((1, 1, "old", 5.0, MARCH_1), unmatched_row)
    with pytest.raises(SimulatedCrash):
        merge_batch(table, create_df(spark, [moved_row]))
    with pytest.raises(UnfinishedRewriteError):
        table.read()
    new_row = (3, 3, "on a half-copied day", 5.0, MARCH_1)
    next_job(table, create_df(spark, [new_row]))
    assert_same_rows(read_table_data(table), [moved_row, unmatched_row, new_row])
    assert not any(
        name.endswith(".parquet")
        for name in get_data_file_mtimes(Path(table.output, "pending"))
    )


def test_interrupted_purge_discards_each_row_exactly_once(make_table, monkeypatch):
    def crash_after_first_move(spark, targets):
        monkeypatch.undo()
        storage.move(spark, *min(targets.items()))
        raise SimulatedCrash

    monkeypatch.setattr(storage, "move_all", crash_after_first_move)
    expired_row = (1, 1, "old", 5.0, at("2021-06-30T23:59:59"))
    oldest_row = (1, 1, "older", 5.0, at("2019-01-01"))
    retained_rows = [
        (1, 2, "on the limit", 5.0, at("2021-07-01")),
        (1, 3, "undated", 5.0, None),
        UNAFFECTED_ROW,
    ]
    table = make_table(expired_row, expired_row, oldest_row, *retained_rows)
    mtimes_before = get_partition_file_mtimes(table, UNAFFECTED_PARTITION)
    with pytest.raises(SimulatedCrash):
        maintenance.purge_outdated(table, date(2024, 7, 1))
    maintenance.purge_outdated(table, date(2024, 7, 1))
    assert_same_rows(read_table_data(table), retained_rows)
    expected_discards = [
        (*row, row[4].date(), "outdated")
        for row in (expired_row, expired_row, oldest_row)
    ]
    assert_same_rows(table.read_discards(), expected_discards)
    assert get_partition_file_mtimes(table, UNAFFECTED_PARTITION) == mtimes_before


def test_purge_removes_partition_directories_without_spark_jobs(spark, make_table):
    table = make_table(
        UNAFFECTED_ROW,
        *[(1, day, "old", 5.0, at(f"2020-01-{day}")) for day in range(10, 30)],
    )
    with jobs_started(spark) as jobs:
        maintenance.purge_outdated(table, date(2024, 7, 1))
    assert jobs == [] and storage.list_names(spark, table.path) == [
        UNAFFECTED_PARTITION
    ]


def test_remoderation_masks_in_place_and_keeps_original_text_in_discards(
    spark, make_table
):
    # "yuck" is a placeholder banned word.
    table = make_table(
        (1, 1, "yuck, said the two chefs", 5.0, MARCH_1),
        (1, 2, "yuck", 5.0, MARCH_9),
        UNAFFECTED_ROW,
    )
    mtimes_before = get_partition_file_mtimes(table, UNAFFECTED_PARTITION)
    maintenance.remoderate(table, word_list(spark, "yuck"))
    assert_same_rows(
        read_table_data(table),
        [(1, 1, "****, said the two chefs", 5.0, MARCH_1), UNAFFECTED_ROW],
    )
    assert_same_rows(
        table.read_discards().select("text", "discard_reason"), [("yuck", "offensive")]
    )
    assert get_partition_file_mtimes(table, UNAFFECTED_PARTITION) == mtimes_before


def test_stored_text_length_stays_in_sync_with_text(spark, make_table):
    table = make_table(
        (1, 1, "a.b is a made-up insult, in a text of some length", 5.0, MARCH_1)
    )
    table.append(
        create_df(spark, [(1, 2, "😋", 5.0, MARCH_9), (1, 3, "replaced", 5.0, None)])
    )
    merge_batch(table, create_df(spark, [(1, 3, "abc", 5.0, None)]))
    maintenance.remoderate(
        table, word_list(spark, "a.b"), ModerationPolicy(mask="[removed]")
    )
    assert_same_rows(
        table.read(with_length=True).select("review_id", "text_length"),
        [(1, 55), (2, 1), (3, 3)],
    )


def test_repair_deduplicates_keys_without_rewriting_unaffected_partitions(make_table):
    duplicate_row = (1, 1, "twin", 5.0, MARCH_1)
    older_row = (*UNAFFECTED_ROW[:2], "older", 5.0, MARCH_9)
    table = make_table(
        duplicate_row, duplicate_row, duplicate_row, older_row, UNAFFECTED_ROW
    )
    mtimes_before = get_partition_file_mtimes(table, UNAFFECTED_PARTITION)
    maintenance.repair_duplicate_keys(table)
    assert_same_rows(read_table_data(table), [duplicate_row, UNAFFECTED_ROW])
    assert_same_rows(
        table.read_discards().select(*table.columns),
        [duplicate_row, duplicate_row, older_row],
    )
    assert get_partition_file_mtimes(table, UNAFFECTED_PARTITION) == mtimes_before
    repaired_mtimes = get_partition_file_mtimes(table)
    maintenance.repair_duplicate_keys(table)
    assert get_partition_file_mtimes(table) == repaired_mtimes


def test_compaction_is_idempotent_and_preserves_all_rows(spark, make_table):
    rows = [(1, 1, "x" * 1000, 5.0, MARCH_1)] * 50 + [(1, 2, "undated", None, None)]
    table = make_table(UNAFFECTED_ROW)
    for _ in range(6):
        table.append(create_df(spark, rows))
    assert maintenance.compact(table, bytes_per_file=120_000) == {"2024-03-01", None}
    assert_same_rows(read_table_data(table), rows * 6 + [UNAFFECTED_ROW])
    file_counts = {row.partition_date: row.files for row in table.files().collect()}
    assert file_counts[None] == 1 and file_counts[date(2024, 3, 1)] == 3
    compacted_mtimes = get_partition_file_mtimes(table)
    assert maintenance.compact(table, bytes_per_file=120_000) == set()
    assert get_partition_file_mtimes(table) == compacted_mtimes


def test_large_partition_gets_target_file_count_even_above_core_count(
    spark, make_table
):
    rows = (
        [(1, 1, "same", 5.0, MARCH_1)] * 2000
        + [(1, 2, "undated", None, None)] * 500
        + [UNAFFECTED_ROW] * 100
    )
    table = make_table(*rows)
    target_file_counts = {"2024-03-01": 20, None: 5, "2024-05-05": 1}
    with table.change() as transaction:
        table.rewrite_days(transaction, target_file_counts)
    file_counts = {row.partition_date: row.files for row in table.files().collect()}
    assert file_counts == {date(2024, 3, 1): 20, None: 5, date(2024, 5, 5): 1}
    assert_same_rows(read_table_data(table), rows)


def test_compaction_leaves_table_unchanged_if_rewritten_data_differs(
    spark, make_table, monkeypatch
):
    table = make_table(UNAFFECTED_ROW)
    table.append(create_df(spark, [UNAFFECTED_ROW]))
    mtimes_before = get_partition_file_mtimes(table)
    real_repartition = table_module.dealt_into_files
    monkeypatch.setattr(
        table_module,
        "dealt_into_files",
        lambda *args: real_repartition(*args).replace(5.0, 5.5),
    )
    with pytest.raises(RuntimeError, match="differs"):
        maintenance.compact(table)
    assert (
        get_partition_file_mtimes(table) == mtimes_before
        and get_data_file_mtimes(Path(table.output, "pending")) == {}
    )
