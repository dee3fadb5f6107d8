"""Tests for separate discard storage, concurrent feeds and backfills. "yuck" is a placeholder banned word."""

from __future__ import annotations

import json
import random
import threading
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewsieve.operators.matching import MergeRule
from reviewsieve.plans import catch_up as catching_up
from reviewsieve.plans import feeds, maintenance
from reviewsieve.plans.catch_up import catch_up
from reviewsieve.plans.curate import curate, open_table, build_strict_curation
from reviewsieve.settings import FeedSettings, Schedule
from reviewsieve.sources import changes, storage
from reviewsieve.sources.table import UnfinishedRewriteError
from reviewsieve.streaming.tracking import curate_new_files
from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    mount_on_separate_filesystem,
    collect_rows,
    write_lines,
)
from tests.test_jobs import TODAY, land, read_outcomes, review, read_stored_texts


def dump_parquet_contents(folder: str) -> str:
    return "".join(
        str(pq.read_table(path).to_pylist())
        for path in Path(folder).rglob("[!.]*.parquet")
    )


@pytest.fixture
def apart(spark, settings, tmp_path) -> FeedSettings:
    return settings.overridden(
        discard_path=mount_on_separate_filesystem(spark, tmp_path / "discards")
    )


def test_crash_between_store_commits_does_not_lose_or_duplicate_lines(
    spark, apart, tmp_path, monkeypatch
):
    strict_settings = apart.overridden(strict=True)
    offensive_line = review(2, "yuck")
    land(
        strict_settings, "2024-06-01/a.jsonl", review(1, "first"), "yuck, a broken line"
    )
    table = curate(spark, strict_settings)
    land(
        strict_settings,
        "2024-06-02/a.jsonl",
        review(1, "yuck is one in six words", "2024-06-02T00:00:00Z"),
        offensive_line,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes.Transaction, "_complete_elsewhere", lambda *_: 1 / 0)
        curate(spark, strict_settings)
    with pytest.raises(UnfinishedRewriteError):
        build_strict_curation(table, strict_settings).discards()

    (tmp_path / "discards").rename(tmp_path / "out of reach")
    with pytest.raises(FileNotFoundError, match="unfinished change"):
        table.recover()
    (tmp_path / "out of reach").rename(tmp_path / "discards")

    curate(spark, strict_settings)
    expected = [
        ("first", "superseded"),
        ("yuck, a broken line", "malformed"),
        (offensive_line, "offensive"),
    ]
    assert_same_rows(
        read_outcomes(spark, strict_settings),
        [*expected, ("**** is one in six words", "kept")],
    )
    assert "yuck" not in dump_parquet_contents(strict_settings.output_path)


def test_lenient_streaming_and_purge_keep_unmasked_and_discarded_rows_out_of_output(
    spark, apart
):
    land(
        apart,
        "a.jsonl",
        review(1, "yuck, said the two chefs"),
        review(2, "yuck"),
        review(3, "old", "2019-01-01"),
    )
    table = curate_new_files(spark, apart)
    maintenance.purge_outdated(table, TODAY)
    assert read_stored_texts(spark, apart) == ["****, said the two chefs"]
    assert collect_rows(table.read_discards().select("text", "discard_reason")) == [
        ("old", "outdated")
    ]
    assert "yuck" not in dump_parquet_contents(apart.output_path)


def test_rejects_discard_path_inside_output_path(spark, settings):
    with pytest.raises(ValueError, match="apart"):
        open_table(
            spark, settings.overridden(discard_path=f"{settings.output_path}/discards")
        )
    open_table(
        spark, settings.overridden(discard_path=f"{settings.output_path}_discards")
    )


def write_config(folder: Path, name: str, **config: str) -> None:
    paths = {
        key: str(folder.parent / name / key)
        for key in ("output_path", "output_aggregation_path")
    }
    write_lines(
        folder / f"{name}.json",
        json.dumps({"config": {"processing_date": str(TODAY), **paths, **config}}),
    )


def test_feeds_run_concurrently_in_separate_pools_with_isolated_failures(
    spark, tmp_path
):
    start_barrier = threading.Barrier(3, timeout=60)

    def run_job(spark, settings: FeedSettings) -> str:
        start_barrier.wait()
        if settings.name == "b":
            raise RuntimeError("made to fail")
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    for name in "abc":
        write_config(tmp_path / "settings", name)
    write_config(tmp_path / "settings", "d", misspelt="key")
    outcomes = feeds.run_concurrently(
        spark, feeds.load_feeds(spark, str(tmp_path / "settings")), run_job
    )
    assert [(outcome.feed, outcome.result) for outcome in outcomes] == [
        ("a", "a"),
        ("b", None),
        ("c", "c"),
        ("d", None),
    ]
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None
    with pytest.raises(ExceptionGroup, match="failed: b, d"):
        feeds.collect_results(outcomes)


def test_retry_reruns_only_failed_feed(spark, settings, tmp_path):
    def run_attempt() -> list[tuple]:
        report = feeds.run_unfinished_feeds(spark, str(tmp_path / "settings"))
        return collect_rows(
            report.select("feed", "status", "rows_stored", "summary_rows")
        )

    land(settings, "a.jsonl", review(1, "fine"))
    for name, word_list_path in (
        ("late", str(tmp_path / "late.txt")),
        ("sound", settings.word_list_path),
    ):
        write_config(
            tmp_path / "settings",
            name,
            input_path=settings.input_path,
            inappropriate_words_path=word_list_path,
        )
    assert run_attempt() == [("late", "failed", 0, 0), ("sound", "succeeded", 1, 1)]
    (status_file,) = get_data_file_mtimes(tmp_path / "late")
    assert (
        "late.txt" in json.loads((tmp_path / "late" / status_file).read_text())["error"]
    )

    mtimes_before_retry = get_data_file_mtimes(tmp_path / "sound")
    write_lines(tmp_path / "late.txt", "yuck")
    assert run_attempt() == [("late", "succeeded", 1, 1), ("sound", "skipped", 1, 1)]
    assert get_data_file_mtimes(tmp_path / "sound") == mtimes_before_retry


def read_snapshots(settings: FeedSettings) -> list[tuple]:
    part_files = Path(settings.summary_path).glob("*/part-*")
    records = [
        (path.parent.name[:10], json.loads(line))
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    return [
        (day, *list(record.values())[:4], *record["reviewAge"].values())
        for day, record in records
    ]


@pytest.mark.parametrize("days, rule", [(1, None), (7, None), (7, MergeRule.LATEST)])
def test_catch_up_resumed_after_crash_matches_per_date_runs(
    spark, settings, monkeypatch, days, rule
):
    rng = random.Random(days)
    start = date(2024, 6, 2)
    uploads = {}
    for day in rng.sample(
        [start + timedelta(days=offset) for offset in range(-9, 18)], 18
    ):
        timestamps = [
            f"{rng.choice([2021, 2021, 2024])}-06-{rng.randint(1, 20):02d}T10:00:00Z"
            for _ in range(5)
        ]
        uploads[day] = [
            review(rng.randrange(12), "x" * rng.randint(1, 9), ts, rng.randint(1, 10))
            for ts in timestamps
        ]
        land(
            settings, f"{day}/a.jsonl", *uploads[day], review(rng.randrange(12), "yuck")
        )
    scheduled_settings = replace(
        settings,
        schedule=Schedule(start, start + timedelta(days=15), days),
        merge_rule=rule,
    )

    table, expected, run_dates = [], [], scheduled_settings.schedule.due_by(TODAY)
    for run_date in run_dates:
        lines = [
            line
            for day, lines in uploads.items()
            if 0 <= (run_date - day).days < days
            for line in lines
        ]
        batch = bf.get_latest_versions(
            [row for line in lines for row in bf.parse_line_leniently(line)]
        )
        table = (
            bf.get_latest_versions(table + batch)
            if rule
            else list({row[:2]: row for row in table + batch}.values())
        )
        expected += [
            (str(run_date), *metrics) for metrics in bf.summarize(table, today=run_date)
        ]

    assert (
        catch_up(spark, replace(scheduled_settings, as_of=start + timedelta(days=3)))
        == run_dates[: 3 // days + 1]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            *(catching_up, "run_feed") if rule else (storage, "write_document"),
            lambda *_: 1 / 0,
        )
        catch_up(spark, scheduled_settings)
    assert (
        catch_up(spark, scheduled_settings) == run_dates[3 // days + 1 :]
        and catch_up(spark, scheduled_settings) == []
    )
    assert_same_rows(read_snapshots(settings), expected)
    assert_same_rows(open_table(spark, settings).read().drop("partition_date"), table)
