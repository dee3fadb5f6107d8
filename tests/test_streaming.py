"""Test streaming jobs with restarts, failures and late data. "yuck" is a placeholder banned word."""

from __future__ import annotations

import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from reviewsieve.operators.moderation import moderate
from reviewsieve.queries.tables import TABLES
from reviewsieve.settings import FeedSettings
from reviewsieve.sources.word_lists import WordList
from reviewsieve.streaming import routing, tracking
from reviewsieve.streaming.files import read_parquet_stream
from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    get_executed_plan,
    collect_rows,
    word_list,
    write_lines,
)

UPLOADED_AT = at("2024-06-10T08:00")


class LandingZone:
    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.landing = str(base_dir / "landing")
        self.output = str(base_dir / "output")
        os.mkdir(self.landing)

    def land(self, *rows: tuple, files: int = 4) -> None:
        uploads_df = create_df(
            self.spark, [(*row, UPLOADED_AT) for row in rows], TABLES["reviews"]
        )
        uploads_df.coalesce(files).write.mode("append").parquet(self.landing)

    def uploads(self):
        return read_parquet_stream(self.spark, self.landing, TABLES["reviews"])

    def reviews(self):
        return self.uploads().drop("uploaded_at")


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_failed_batch_is_written_exactly_once_after_word_list_change(inbox, tmp_path):
    word_list_path = tmp_path / "words.txt"
    inbox.land((1, 1, "yuck", 5.0, None))
    routing.moderate_stream(
        inbox.uploads(), write_lines(word_list_path, "soup"), inbox.output
    )
    inbox.land(*[(1, review_id, "yuck", 5.0, None) for review_id in range(2, 10)])
    failing_expr = when(col("review_id") == 9, raise_error("executor lost")).otherwise(
        col("rating")
    )
    failing_df = inbox.uploads().withColumn("rating", failing_expr)
    with pytest.raises(StreamingQueryException):
        routing.moderate_stream(failing_df, str(word_list_path), inbox.output)

    routed_df = routing.moderate_stream(
        inbox.uploads(), write_lines(word_list_path, "yuck"), inbox.output
    )
    assert_same_rows(
        routed_df.select("review_id", "route"),
        [(1, "processed")] + [(n, "discarded") for n in range(2, 10)],
    )
    assert Path(
        inbox.output, "rows", "route=processed", "upload_date=2024-06-10"
    ).is_dir()


def test_latest_version_is_emitted_for_each_batch_containing_its_key(inbox):
    newer_row = (1, None, "newer", 5.0, at("2024-06-02"))
    other_row = (2, 2, "other", None, None)
    for batch in (
        [newer_row, other_row],
        [(1, None, "years late", 5.0, at("2019-01-01"))],
        [],
    ):
        if batch:
            inbox.land(*batch)
        emitted_df = tracking.track_latest_versions(inbox.reviews(), inbox.output)
    assert_same_rows(
        emitted_df, [(*newer_row, 1, 0), (*other_row, 1, 0), (*newer_row, 2, 1)]
    )


@pytest.mark.parametrize(
    "job", [tracking.track_latest_versions, routing.drop_redeliveries]
)
def test_state_is_restored_from_changelog_after_executor_state_loss(spark, inbox, job):
    first = (1, 1, "first", 5.0, at("2024-06-02"))
    stale = (1, 1, "stale", 5.0, at("2024-06-01"))
    for batch in ([first], [first, stale]):
        inbox.land(*batch)
        result_df = job(inbox.reviews(), inbox.output)
        getattr(
            spark._jvm, "org.apache.spark.sql.execution.streaming.state.StateStore"
        ).stop()
    assert any(Path(inbox.output, "checkpoint", "state").rglob("2.changelog"))
    assert_same_rows(
        result_df,
        (
            [first, stale]
            if job is routing.drop_redeliveries
            else [(*first, 1, 0), (*first, 3, 1)]
        ),
    )


def test_file_with_old_mtime_is_still_read(inbox):
    inbox.land((1, 1, "a", 0.0, None), (1, 1, "a", 0.0, None))
    routing.drop_redeliveries(inbox.reviews(), inbox.output)
    processed_files = set(os.listdir(inbox.landing))
    inbox.land((1, 1, "a", -0.0, None), (1, 1, "a ", 0.0, None))
    for name in set(os.listdir(inbox.landing)) - processed_files:
        os.utime(Path(inbox.landing, name), (10**9, 10**9))
    assert_same_rows(
        routing.drop_redeliveries(inbox.reviews(), inbox.output).select("text"),
        [("a",), ("a ",)],
    )


def test_alert_counts_distinct_reviews_across_batches(spark, inbox):
    for review_id, hour in [(1, "01"), (1, "02"), (2, "05")]:
        inbox.land((7, review_id, "yuck", 1.0, at(f"2024-06-02T{hour}:00")))
        alerts = collect_rows(
            tracking.track_abuse_bursts(
                inbox.uploads(), word_list(spark, "yuck"), inbox.output
            )
        )
        assert bool(alerts) == (review_id == 2)
    window_starts = [
        "2024-06-01T06:00",
        "2024-06-01T12:00",
        "2024-06-01T18:00",
        "2024-06-02T00:00",
    ]
    assert_same_rows(
        alerts, [(7, at(start), 2, at("2024-06-02T05:00")) for start in window_starts]
    )


def test_summary_updates_review_ages_without_new_data(inbox, tmp_path):
    word_list_path = write_lines(tmp_path / "words.txt", "yuck")
    inbox.land((1, 1, "fine", 5.0, at("2024-06-01")))
    for as_of, expected_age in [(date(2024, 6, 2), 1), (date(2024, 6, 5), 4)]:
        summary_df = tracking.track_summary(
            inbox.reviews(), word_list_path, inbox.output, as_of
        )
        assert collect_rows(summary_df.select("review_count", "oldest_age")) == [
            (1, expected_age)
        ]


EDGE_CASE_WORD_LISTS = {
    "padded": ["yuck", " " * 101],
    "long terms": ["yuck", "ab" * 250, *("z" * length for length in range(30, 400))],
    "too large to inline": ["yuck", *(f"{i:064d}" for i in range(32_000))],
}


@pytest.mark.parametrize("name", EDGE_CASE_WORD_LISTS)
def test_streaming_moderation_matches_batch_for_edge_case_word_lists(
    spark, inbox, tmp_path, name
):
    path = write_lines(tmp_path / "words.txt", *EDGE_CASE_WORD_LISTS[name])
    texts = [
        "yuck",
        "yuck, said the two chefs",
        "AB" * 250 + "a",
        "z" * 777,
        f"{7:064d}",
        "fine",
        None,
    ]
    inbox.land(
        *[
            (1, review_id, text, 5.0, at("2024-06-02"))
            for review_id, text in enumerate(texts)
        ]
    )
    terms = bf.normalize_terms(EDGE_CASE_WORD_LISTS[name])
    accepted_rows = [
        (bf.masked(text, terms),) for text in texts if not bf.is_rejected(text, terms)
    ]

    routed_df = routing.moderate_stream(inbox.uploads(), path, inbox.output)
    assert_same_rows(
        routed_df.filter("route = 'processed'").select("text"), accepted_rows
    )
    alerts_df = tracking.track_abuse_bursts(
        inbox.uploads(), WordList.read(spark, path), str(tmp_path / "alerts"), 1
    )
    assert_same_rows(
        alerts_df.select("abusive_reviews"),
        [(len(texts) - len(accepted_rows) - 1,)] * 4,
    )
    uses_join = "Join" in get_executed_plan(
        moderate(create_df(spark, [(1, 1, "a", 1.0, None)]), WordList.read(spark, path))
    )
    assert uses_join == (name == "too large to inline")


def test_word_list_is_reloaded_for_each_micro_batch_in_backlog(
    spark, inbox, monkeypatch
):
    for review_id in range(3):
        inbox.land((1, review_id, "yuck", 5.0, None), files=1)
    word_lists = [
        word_list(spark, "soup"),
        word_list(spark, "yuck"),
        word_list(spark, "soup"),
    ]
    monkeypatch.setattr(WordList, "read", lambda *_: word_lists.pop())
    uploads_df = read_parquet_stream(
        spark, inbox.landing, TABLES["reviews"], bytes_per_batch=1
    )
    routed_df = routing.moderate_stream(uploads_df, inbox.landing, inbox.output)
    assert_same_rows(
        routed_df.select("review_id", "outcome"),
        [(0, "kept"), (1, "offensive"), (2, "kept")],
    )


def test_batch_does_not_rewrite_alerts_or_sightings_of_unaffected_windows(spark, inbox):
    def process_batch(*rows: tuple):
        inbox.land(*rows)
        return tracking.track_abuse_bursts(
            inbox.uploads(), word_list(spark, "yuck"), inbox.output
        )

    def get_output_mtimes() -> dict[str, int]:
        return get_data_file_mtimes(
            Path(inbox.output, "alerts")
        ) | get_data_file_mtimes(Path(inbox.output, "sightings"))

    process_batch(
        *[(7, review_id, "yuck", 1.0, at("2024-01-31T23:00")) for review_id in (1, 2)]
    )
    mtimes_before = get_output_mtimes()
    alerts_df = process_batch(
        (7, 3, "yuck", 1.0, at("2024-02-01T13:00")),
        (8, 1, "yuck", 1.0, at("2024-06-01")),
    )
    assert mtimes_before.items() < get_output_mtimes().items()
    assert_same_rows(alerts_df.select("abusive_reviews"), [(2,), (2,), (2,), (3,)])
    assert spark.read.parquet(f"{inbox.output}/alerts").count() == 5


def test_ingested_rows_are_recovered_after_failed_merge_without_rereading_files(
    spark, tmp_path, monkeypatch
):
    def write_review(name: str, review_id: int, text: str) -> None:
        write_lines(
            tmp_path / "landing" / name,
            json.dumps({"restaurantId": 1, "reviewId": review_id, "text": text}),
        )

    settings = FeedSettings(
        input_path=str(tmp_path / "landing"),
        word_list_path=write_lines(tmp_path / "words.txt", "yuck"),
        output_path=str(tmp_path / "output"),
    )
    write_review("a.jsonl", 1, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tracking, "curate_lines", lambda *_: 1 / 0)
        tracking.curate_new_files(spark, settings)
    write_review("a.jsonl", 1, "would win if the file were read again")
    write_review("2024-06-02/b.jsonl", 2, "second")
    write_review("2024-06-02/c.jsonl", 1, "a lesser version, which comes later")
    assert_same_rows(
        tracking.curate_new_files(spark, settings).read().select("text"),
        [("first",), ("second",)],
    )
