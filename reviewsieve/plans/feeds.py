"""Run all feeds in a settings folder concurrently, so that one feed cannot block or fail another.

Each feed submits its Spark jobs from its own thread to its own scheduler pool. Under ``spark.scheduler.mode=FAIR``
the pools share the executors, so a large feed does not starve a small one.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reviewsieve.feed import TEXT_LENGTH
from reviewsieve.functions.columns import total, union_all
from reviewsieve.plans.curate import open_table
from reviewsieve.plans.ingest import row_counts, run_feed
from reviewsieve.settings import (
    FeedSettings,
    file_stem,
    load_settings,
    require_distinct_outputs,
    list_settings_files,
)
from reviewsieve.sources import storage
from reviewsieve.sources.exports import snapshot_path

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
MAX_CONCURRENT_FEEDS = 16

_OUTPUT_STAT_NAMES = ("rows_stored", "text_characters", "summary_rows")
_log = logging.getLogger(__name__)

Job = Callable[[SparkSession, FeedSettings], Any]


@dataclass(frozen=True)
class FeedOutcome:
    """A job's ``result`` or ``error`` for one feed. ``settings`` is None if the settings file could not be loaded."""

    feed: str
    settings: FeedSettings | None
    result: Any = None
    error: Exception | None = None


def load_feeds(
    spark: SparkSession, settings_folder: str, **overrides: Any
) -> list[FeedOutcome]:
    """Load one feed per settings file. An invalid file fails only its feed; raises if two feeds share an output."""

    def load_feed(path: str) -> FeedOutcome:
        try:
            settings = load_settings(spark, path, **overrides)
        except Exception as error:
            return _mark_failed(FeedOutcome(file_stem(path), None), error)
        return FeedOutcome(settings.name, settings)

    feeds = [load_feed(path) for path in list_settings_files(spark, settings_folder)]
    require_distinct_outputs(spark, [feed.settings for feed in feeds if feed.settings])
    return feeds


def run_concurrently(
    spark: SparkSession, feeds: Sequence[FeedOutcome], job: Job
) -> list[FeedOutcome]:
    """Run ``job`` for all loaded feeds concurrently. Each runs to completion even if others fail."""

    def run_job(feed: FeedOutcome) -> FeedOutcome:
        if feed.settings is None:
            return feed
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", feed.feed)
        spark.sparkContext.setJobDescription(f"feed {feed.feed}")
        try:
            return replace(feed, result=job(spark, feed.settings))
        except Exception as error:
            return _mark_failed(feed, error)

    with ThreadPoolExecutor(MAX_CONCURRENT_FEEDS) as thread_pool:
        # Wrapping copies the caller's local properties. Each feed needs its own copy to set its scheduler pool.
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(run_job), feed)
            for feed in feeds
        ]
    return [future.result() for future in futures]


def collect_results(outcomes: Sequence[FeedOutcome]) -> list[Any]:
    """Return the results of all feeds, or raise an ``ExceptionGroup`` with the error of each failed feed."""
    if failed := [outcome for outcome in outcomes if outcome.error]:
        names = ", ".join(outcome.feed for outcome in failed)
        raise ExceptionGroup(
            f"these feeds failed: {names}", [outcome.error for outcome in failed]
        )
    return [outcome.result for outcome in outcomes]


def run_feeds(spark: SparkSession, settings_folder: str, **overrides: Any) -> DataFrame:
    """Run every feed in a folder and report its row counts. Failures are raised after all feeds have finished."""

    def run_and_count(spark: SparkSession, settings: FeedSettings) -> DataFrame:
        return row_counts(spark, settings, run_feed(spark, settings))

    return union_all(
        collect_results(
            run_concurrently(
                spark, load_feeds(spark, settings_folder, **overrides), run_and_count
            )
        )
    )


def run_unless_finished(spark: SparkSession, settings: FeedSettings) -> str:
    """Run a feed and record the outcome under ``<output>/runs``, unless it already succeeded for the processing date."""
    folder = storage.join(settings.output_path, "runs", settings.as_of.isoformat())
    attempts = [
        storage.read_text_file(spark, storage.join(folder, name))
        for name in storage.list_names(spark, folder)
    ]
    if any(json.loads(attempt)["status"] == SUCCEEDED for attempt in attempts):
        return SKIPPED

    status_path = storage.join(folder, str(storage.next_sequence_number(spark, folder)))
    try:
        run_feed(spark, settings)
    except Exception as error:
        storage.write_document(
            spark,
            status_path,
            json.dumps({"status": FAILED, "error": _format_error(error)}),
        )
        raise
    storage.write_document(spark, status_path, json.dumps({"status": SUCCEEDED}))
    return SUCCEEDED


def run_unfinished_feeds(
    spark: SparkSession, settings_folder: str, **overrides: Any
) -> DataFrame:
    """Run feeds that have not succeeded for the processing date, and report on all feeds without raising failures.

    Each ``feed`` has its ``status``, any ``error``, and statistics read from its current outputs: ``rows_stored``,
    their ``text_characters`` and the snapshot's ``summary_rows``. The statistics are null if the outputs are unreadable.
    """
    feeds = load_feeds(spark, settings_folder, **overrides)
    outcomes = run_concurrently(spark, feeds, run_unless_finished)

    def build_report_row(outcome: FeedOutcome, stats_outcome: FeedOutcome) -> DataFrame:
        error = outcome.error and _format_error(outcome.error)
        status_fields = {
            "feed": outcome.feed,
            "status": outcome.result or FAILED,
            "error": error,
        }
        counts = dict.fromkeys(_OUTPUT_STAT_NAMES) | (stats_outcome.result or {})
        return spark.range(1, numPartitions=1).select(
            *(
                lit(value).cast("string").alias(name)
                for name, value in status_fields.items()
            ),
            *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        )

    return union_all(
        map(
            build_report_row,
            outcomes,
            run_concurrently(spark, feeds, _get_output_stats),
        )
    )


def _get_output_stats(spark: SparkSession, settings: FeedSettings) -> dict[str, int]:
    table_stats = (
        open_table(spark, settings)
        .read(with_length=True)
        .agg(F.count("*"), total(TEXT_LENGTH))
        .first()
    )
    path = snapshot_path(settings.summary_path, settings.as_of)
    summary_count = spark.read.text(path).count() if storage.exists(spark, path) else 0
    return dict(zip(_OUTPUT_STAT_NAMES, (*table_stats, summary_count)))


def _mark_failed(feed: FeedOutcome, error: Exception) -> FeedOutcome:
    _log.error("the feed %s failed: %s", feed.feed, _format_error(error))
    return replace(feed, error=error)


def _format_error(error: Exception) -> str:
    """Format the error's type and message, stripping any JVM stack trace."""
    return f"{type(error).__name__}: {error}".partition("\n\tat ")[0].strip()
