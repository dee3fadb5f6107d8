"""Queries for the restaurant summary and the reports built on it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewsieve.feed import UPLOADED_AT
from reviewsieve.functions.columns import union_all
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators import restaurant_reports
from reviewsieve.operators.moderation import mask_and_filter
from reviewsieve.operators.summary import (
    METRIC_COLUMNS,
    from_records,
    summarise,
    summarise_windows,
    filter_by_age,
)
from reviewsieve.operators.versions import latest_per_key
from reviewsieve.plans.running_summary import RunningSummary
from reviewsieve.plans.summarise import (
    backfill,
    conforming_records,
    export_summary,
    publish_daily_summary,
)
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    PROCESSING_DAY,
    SUMMARY_SCHEMA,
    banned_words,
    load,
    load_uploaded_reviews,
    with_column_names,
)
from reviewsieve.sources import storage
from reviewsieve.sources.catalog import PROCESSING_DATE


def summarise_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise only the uploads, after applying moderation, deduplication and the three-year age limit."""
    # Filtering by age first is safe: a key's latest accepted row is recent if and only if any of its accepted rows is.
    recent = filter_by_age(load_uploaded_reviews(spark, data_dir), PROCESSING_DAY)
    return summarise(
        latest_per_key(mask_and_filter(recent, banned_words(spark, data_dir))),
        PROCESSING_DAY,
    )


def summarise_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-restaurant metrics from the curated table as a daily JSON Lines snapshot and read it back."""
    workspace = ReplayWorkspace(spark, data_dir)
    snapshot = export_summary(
        workspace.curated_feed_table(), workspace.path("summaries"), PROCESSING_DAY
    )
    return with_column_names(from_records(snapshot))


def publish_strict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rows that conform to the summary schema to a table and read them back."""
    workspace = ReplayWorkspace(spark, data_dir)
    records = conforming_records(
        workspace.curated_feed_table(), SUMMARY_SCHEMA, PROCESSING_DAY
    )
    published = publish_daily_summary(
        records,
        storage.unique_name("restaurant_summary"),
        workspace.output,
        PROCESSING_DAY,
    )
    return _flatten_summary(published).withColumn(
        "average_age", col("average_age").cast("int")
    )


def summary_history_table(
    spark: SparkSession, data_dir: str, rerun: date = date(2024, 6, 28)
) -> DataFrame:
    """Backfill a week of daily summaries into a table partitioned by processing date, then rerun one day."""
    table = ReplayWorkspace(spark, data_dir).curated_feed_table()
    table_name = storage.unique_name("restaurant_summary")
    backfill(
        table,
        table_name,
        [PROCESSING_DAY - timedelta(days=days_ago) for days_ago in range(7)],
    )
    return _flatten_summary(backfill(table, table_name, [rerun]))


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous day's summary of stored reviews by applying the uploads and removing the expired day."""
    workspace = ReplayWorkspace(spark, data_dir)
    stored = workspace.table("stored_reviews")
    summary = RunningSummary(spark, workspace.output, stored.schema)
    summary.refresh(stored, PROCESSING_DAY - timedelta(days=1))
    return summary.refresh(workspace.table("reviews"), PROCESSING_DAY)


def summary_weekly_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three weekly snapshots of the running summary, each refreshed with the uploads since the previous one."""
    workspace = ReplayWorkspace(spark, data_dir)
    upload_date = utc_day(UPLOADED_AT)
    stored = workspace.table("stored_reviews")
    pending = workspace.table("reviews")
    summary = RunningSummary(spark, workspace.output, stored.schema)
    snapshots = []
    summary.refresh(stored, PROCESSING_DAY - timedelta(weeks=3))
    for as_of in (
        PROCESSING_DAY - timedelta(weeks=weeks_ago) for weeks_ago in (2, 1, 0)
    ):
        refreshed = summary.refresh(pending.filter(upload_date <= as_of), as_of)
        snapshots.append(refreshed.select(lit(as_of).alias(PROCESSING_DATE), "*"))
        pending = pending.filter(upload_date > as_of)
    return union_all(snapshots)


def summary_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's review count and rating on the processing date with a week earlier."""
    week_before = PROCESSING_DAY - timedelta(days=7)
    return restaurant_reports.summary_changes(
        load(spark, data_dir, "reviews"), week_before, PROCESSING_DAY
    )


def monthly_restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's monthly review count, rating and length, with a rolling twelve-month rating."""
    return restaurant_reports.monthly_metrics(load(spark, data_dir, "stored_reviews"))


def top_rated_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-rated restaurants with at least ten current reviews."""
    return restaurant_reports.top_rated(
        load(spark, data_dir, "stored_reviews"), PROCESSING_DAY
    )


def retention_window_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary for retention windows of one, two and three years."""
    windows = [(PROCESSING_DAY, years) for years in (1, 2, 3)]
    return summarise_windows(load(spark, data_dir, "stored_reviews"), windows).drop(
        PROCESSING_DATE
    )


def management_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics across all restaurants by quarter, by year and overall."""
    return restaurant_reports.overview(
        load(spark, data_dir, "stored_reviews"), PROCESSING_DAY
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each restaurant's median and tail review length and median review age, which averages do not show."""
    return restaurant_reports.length_quantiles(
        load(spark, data_dir, "stored_reviews"), PROCESSING_DAY
    )


def _flatten_summary(published: DataFrame) -> DataFrame:
    return with_column_names(from_records(published)).select(
        PROCESSING_DATE, "restaurant_id", *METRIC_COLUMNS
    )
