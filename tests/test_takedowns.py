"""Test that taken-down reviews stay out of the table and summaries, regardless of how they are redelivered."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from reviewsieve.feed import REVIEW_ROLES
from reviewsieve.plans.catch_up import catch_up
from reviewsieve.plans.curate import curate, open_table, build_strict_curation
from reviewsieve.plans.maintenance import apply_takedowns
from reviewsieve.plans.merge import merge_batch, merge_within_day_range
from reviewsieve.plans.running_summary import RunningSummary
from reviewsieve.settings import Schedule
from reviewsieve.sources import changes
from reviewsieve.sources.table import CuratedTable
from tests import brute_force as bf
from tests.helpers import assert_same_rows, at, create_df
from tests.test_jobs import TODAY, land, review
from tests.test_operations import read_snapshots

REQUEST_DDL = "restaurant_id int, review_id int, published_before timestamp"
EARLY, LATE = at("2024-06-01"), at("2024-06-02")


@pytest.mark.parametrize("merge", [merge_batch, merge_within_day_range])
def test_merge_accepts_only_later_edits_even_after_interrupted_takedown(
    spark, tmp_path, monkeypatch, merge
):
    stored_rows = [
        (1, review_id, "first", 5.0, EARLY) for review_id in (1, 2, 3, 4, None)
    ]
    table = CuratedTable.create(create_df(spark, stored_rows), str(tmp_path))
    requests = [(1, 1, None), (1, 2, LATE), (1, 3, LATE), (1, None, LATE), (2, 1, None)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes.Transaction, "_move_in", lambda _: 1 / 0)
        apply_takedowns(table, create_df(spark, requests, REQUEST_DDL))

    accepted_rows = [(1, 2, "edited", 5.0, LATE), (2, 2, "new", 5.0, LATE)]
    blocked_rows = [
        (1, 1, "edited", 5.0, LATE),
        (1, 3, "undated", 5.0, None),
        (2, 1, "never stored", 5.0, LATE),
    ]
    merge(table, create_df(spark, stored_rows + accepted_rows + blocked_rows))
    assert_same_rows(
        table.read().drop("partition_date"), [stored_rows[3], *accepted_rows]
    )

    apply_takedowns(table, create_df(spark, requests, REQUEST_DDL))
    assert spark.read.parquet(str(tmp_path / "takedowns")).count() == len(requests)


def create_table_with_takedown(spark, settings) -> CuratedTable:
    table = open_table(spark, settings)
    land(settings, "2024-06-30/a.jsonl", review(1, "unwanted"), review(2, "welcome"))
    apply_takedowns(
        table,
        spark.read.json(f"{settings.input_path}/2024-06-30").filter(
            "text = 'unwanted'"
        ),
    )
    return table


def test_strict_mode_routes_taken_down_records_to_discards(spark, settings):
    strict_settings = settings.overridden(strict=True)
    table = create_table_with_takedown(spark, strict_settings)
    for day in ("2024-06-30", "2024-07-01"):
        land(strict_settings, f"{day}/again.jsonl", review(1, "unwanted"))
        curate(spark, strict_settings)
    assert_same_rows(table.read().select("text"), [("welcome",)])
    assert_same_rows(
        build_strict_curation(table, strict_settings).discards().select("record.text"),
        [("unwanted",)] * 3,
    )


def test_catch_up_excludes_taken_down_review_from_every_snapshot(spark, settings):
    table = create_table_with_takedown(spark, settings)
    catch_up(spark, replace(settings, schedule=Schedule(date(2024, 6, 30))))
    assert_same_rows(table.read().select("text"), [("welcome",)])
    assert [row[2] for row in read_snapshots(settings)] == [1, 1]


def test_incremental_refresh_with_random_takedowns_matches_full_recompute(
    spark, tmp_path
):
    rng, all_rows, all_requests = random.Random(3), [], []
    timestamps = [None, *(EARLY + timedelta(days=days) for days in range(4))]
    summary = RunningSummary(
        spark, str(tmp_path), create_df(spark, []).schema, fold_every=2
    )

    def generate_keys(count: int) -> list[tuple]:
        return [
            (rng.choice([None, *range(30)]), rng.choice([None, 1, 2]))
            for _ in range(count)
        ]

    def is_retained(row: tuple) -> bool:
        return all(
            row[4] and cutoff and row[4] >= cutoff
            for *key, cutoff in all_requests
            if tuple(key) == row[:2]
        )

    for _ in range(3):
        batch = [
            (
                *key,
                rng.choice([None, "ab"]),
                rng.choice([None, 7.5]),
                rng.choice(timestamps),
            )
            for key in generate_keys(90)
        ]
        requests = [(*key, rng.choice(timestamps)) for key in generate_keys(40)]
        all_rows += batch
        all_requests += requests
        refreshed_df = summary.refresh(
            create_df(spark, batch), TODAY, create_df(spark, requests, REQUEST_DDL)
        )
        assert_same_rows(
            refreshed_df,
            bf.summarize(
                bf.get_latest_versions(list(filter(is_retained, all_rows))), today=TODAY
            ),
        )


def test_running_summary_rejects_takedowns_when_key_includes_timestamp(spark, tmp_path):
    empty_df = create_df(spark, [])
    roles = replace(REVIEW_ROLES, key=(*REVIEW_ROLES.key, REVIEW_ROLES.time))
    with pytest.raises(ValueError, match="part of the key"):
        RunningSummary(spark, str(tmp_path), empty_df.schema, roles=roles).refresh(
            empty_df, TODAY, empty_df
        )
