"""End-to-end ingestion for a feed: curate, then summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from reviewsieve.functions.columns import total, union_all
from reviewsieve.plans.archive import curate_and_archive
from reviewsieve.plans.curate import curate, open_table, passed
from reviewsieve.plans.strict import staged_path
from reviewsieve.plans.summarise import (
    conforming_records,
    publish_daily_summary,
    summary_records,
)
from reviewsieve.settings import FeedSettings
from reviewsieve.sources.exports import write_snapshot
from reviewsieve.sources.schema import RecordSchema


def run_feed(spark: SparkSession, settings: FeedSettings) -> DataFrame:
    """Curate the feed's input into its table and summarise that table. Returns the snapshot read from storage."""
    if settings.archive_path:
        curate_and_archive(spark, settings)
    else:
        curate(spark, settings)
    return summarise_feed(spark, settings)


def summarise_feed(spark: SparkSession, settings: FeedSettings) -> DataFrame:
    """Write the processing date's snapshot from the stored table, and publish it if a summary table is configured."""
    table = open_table(spark, settings)
    as_of = settings.as_of
    max_age_years = settings.max_age_years
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path} to summarise")
    if settings.strict:
        records = conforming_records(
            table,
            RecordSchema.load(spark, settings.summary_schema),
            as_of,
            max_age_years,
        )
    else:
        records = summary_records(table, as_of, max_age_years)
    snapshot = write_snapshot(records, settings.summary_path, as_of)
    if settings.summary_table:
        publish_daily_summary(
            snapshot, settings.summary_table, settings.output_path, as_of
        )
    return snapshot


def row_counts(
    spark: SparkSession, settings: FeedSettings, snapshot: DataFrame
) -> DataFrame:
    """Return the last run's counts of rows read, accepted by moderation, stored and summarised.

    The counts are computed from the run's written output, so task retries cannot distort them.
    """
    table = open_table(spark, settings)
    staged = spark.read.parquet(staged_path(table.discard_root))
    counts = [
        staged.agg(
            count("*").alias("rows_read"), count_if(passed()).alias("rows_passed")
        ),
        table.read().agg(count("*").alias("rows_stored")),
        snapshot.agg(
            total("reviewCount").alias("rows_summarised"),
            count("*").alias("summary_rows"),
        ),
    ]
    all_counts = union_all(counts, allow_missing=True)
    return all_counts.agg(
        lit(settings.name).alias("feed"),
        *(F.max(n).alias(n) for n in all_counts.columns),
    )
