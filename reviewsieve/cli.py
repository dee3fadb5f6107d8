"""Command-line interface: ``python -m reviewsieve [job] [options]``. Also runs under ``spark-submit``."""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from reviewsieve.operators.restaurant_reports import preview
from reviewsieve.plans import feeds, maintenance
from reviewsieve.plans.catch_up import catch_up
from reviewsieve.plans.curate import curate, open_table, build_strict_curation
from reviewsieve.plans.ingest import row_counts, run_feed, summarise_feed
from reviewsieve.session import command_line_session
from reviewsieve.settings import FeedSettings, load_settings
from reviewsieve.sources import storage
from reviewsieve.sources.exports import export_records
from reviewsieve.sources.word_lists import WordList
from reviewsieve.streaming.tracking import curate_new_files


def _run_pipeline(spark: SparkSession, settings: FeedSettings) -> None:
    """curate the input, then summarise the table"""
    run_feed(spark, settings)


def _run_with_counts(spark: SparkSession, settings: FeedSettings) -> None:
    """the same, then print how many rows each step let through"""
    row_counts(spark, settings, run_feed(spark, settings)).show(truncate=False)


def _run_if_incomplete(spark: SparkSession, settings: FeedSettings) -> None:
    """run and record the outcome, unless the processing day has succeeded already"""
    print(f"{settings.name}: {feeds.run_unless_finished(spark, settings)}")


def _backfill(spark: SparkSession, settings: FeedSettings) -> None:
    """make up for the scheduled runs that are due by the processing day"""
    print(f"{settings.name}: caught up on {len(catch_up(spark, settings))} runs")


def _curate(spark: SparkSession, settings: FeedSettings) -> None:
    """merge the input into the curated table"""
    curate(spark, settings)


def _ingest_new_files(spark: SparkSession, settings: FeedSettings) -> None:
    """merge only the files that have landed since the last call"""
    curate_new_files(spark, settings)


def _replay_discards(spark: SparkSession, settings: FeedSettings) -> None:
    """judge a strict feed's discarded lines again, after its schema or word list has changed"""
    build_strict_curation(open_table(spark, settings), settings).replay()


def _summarise(spark: SparkSession, settings: FeedSettings) -> None:
    """write the processing day's snapshot from the table"""
    summarise_feed(spark, settings)


def _preview(spark: SparkSession, settings: FeedSettings) -> None:
    """print the table's first hundred rows in key order"""
    preview(open_table(spark, settings).read(), 100, settings.roles).show(
        100, truncate=False
    )


def _export(spark: SparkSession, settings: FeedSettings) -> None:
    """write the table as JSON Lines to a new folder under <output>/exports"""
    export_dir = storage.run_folder(storage.join(settings.output_path, "exports"))
    export_records(open_table(spark, settings).read(), export_dir)


def _purge_expired(spark: SparkSession, settings: FeedSettings) -> None:
    """move reviews beyond the age limit to the discards"""
    maintenance.purge_outdated(
        open_table(spark, settings), settings.as_of, settings.max_age_years
    )


def _remoderate(spark: SparkSession, settings: FeedSettings) -> None:
    """apply the current word list to the stored reviews"""
    maintenance.remoderate(
        open_table(spark, settings),
        WordList.read(spark, settings.word_list_path),
        settings.policy,
    )


def _deduplicate(spark: SparkSession, settings: FeedSettings) -> None:
    """keep one row per key and move the others to the discards"""
    maintenance.repair_duplicate_keys(open_table(spark, settings))


def _compact(spark: SparkSession, settings: FeedSettings) -> None:
    """merge the table's small files"""
    maintenance.compact(open_table(spark, settings))


def _recluster(spark: SparkSession, settings: FeedSettings) -> None:
    """sort the days whose files overlap into key ranges again"""
    maintenance.recluster(open_table(spark, settings))


def _build_key_index(spark: SparkSession, settings: FeedSettings) -> None:
    """index the table's keys now, rather than in the first merge that needs it"""
    open_table(spark, settings).index_keys()


JOBS: dict[str, feeds.Job] = {
    "run": _run_pipeline,
    "run-and-count": _run_with_counts,
    "run-unfinished": _run_if_incomplete,
    "catch-up": _backfill,
    "curate": _curate,
    "arrivals": _ingest_new_files,
    "replay": _replay_discards,
    "summarise": _summarise,
    "preview": _preview,
    "export": _export,
    "purge": _purge_expired,
    "remoderate": _remoderate,
    "repair": _deduplicate,
    "compact": _compact,
    "recluster": _recluster,
    "index": _build_key_index,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewsieve",
        description="Moderate, de-duplicate and summarise a feed of reviews.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:<16}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        nargs="?",
        default="run",
        choices=JOBS,
        metavar="job",
        help="what to do (default: run)",
    )
    parser.add_argument(
        "--config_path", help="a settings file, or a folder with one for each feed"
    )
    parser.add_argument(
        "--input",
        dest="input_path",
        help="a JSON Lines file, a folder of them, or a landing area",
    )
    parser.add_argument(
        "--inappropriate_words",
        dest="word_list_path",
        help="the word list, one term per line",
    )
    parser.add_argument(
        "--output",
        dest="output_path",
        help="the folder for the curated table and its side outputs",
    )
    parser.add_argument(
        "--discards",
        dest="discard_path",
        help="a separate folder for all that holds unmasked text",
    )
    parser.add_argument(
        "--aggregations",
        dest="summary_path",
        help="the folder for the dated summary snapshots",
    )
    parser.add_argument(
        "--strict",
        action="store_const",
        const=True,
        help="enforce both schemas and keep every discarded line",
    )
    parser.add_argument(
        "--as_of",
        type=date.fromisoformat,
        help="the processing day (default: today in UTC)",
    )
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="repeat the job with this pause until stopped",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job.

    Feeds in a config directory run concurrently. A failed feed is logged, and fails the command unless ``--every``
    is set.
    """
    overrides = vars(_build_parser().parse_args(argv))
    job = JOBS[overrides.pop("job")]
    config_path = overrides.pop("config_path")
    interval = overrides.pop("every")
    spark = spark or command_line_session()
    while True:
        outcomes = []
        if config_path is None:
            job(spark, FeedSettings().overridden(**overrides))
        elif storage.is_folder(spark, config_path):
            outcomes = feeds.run_concurrently(
                spark, feeds.load_feeds(spark, config_path, **overrides), job
            )
        else:
            job(spark, load_settings(spark, config_path, **overrides))
        if interval is None:
            feeds.collect_results(outcomes)
            return
        time.sleep(interval)
