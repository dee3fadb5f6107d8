"""Data quality queries for the source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from reviewsieve.feed import RAW_REVIEW_ROLES
from reviewsieve.functions.columns import union_all
from reviewsieve.operators import feed_reports
from reviewsieve.operators.moderation_reports import upload_funnel
from reviewsieve.operators.restaurant_reports import summary_violations
from reviewsieve.operators.summary import to_records, summarise, filter_by_age
from reviewsieve.operators.validation import validate_lines, is_valid
from reviewsieve.operators.versions import latest_per_key
from reviewsieve.plans.quarantine import quarantine_invalid, quarantine_outdated
from reviewsieve.plans.sketches import estimate_distinct, store_daily_sketches
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    FEED_KEY_TO_COLUMN,
    PROCESSING_DAY,
    REVIEW_SCHEMA,
    SUMMARY_SCHEMA,
    banned_words,
    load,
    load_uploaded_reviews,
    with_column_names,
    with_feed_names,
)


def validate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw line against the review schema and list all of its violations."""
    validated_df = validate_lines(load(spark, data_dir, "review_lines"), REVIEW_SCHEMA)
    return validated_df.select(
        "line_id",
        is_valid().alias("is_valid"),
        array_join("violations", ",").alias("violations"),
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of schema violations and the most common violation per uploaded file."""
    return feed_reports.summarise_file_quality(
        load(spark, data_dir, "review_lines"), REVIEW_SCHEMA
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the feed and when each first appeared."""
    return feed_reports.detect_schema_drift(
        load(spark, data_dir, "review_lines"), REVIEW_SCHEMA
    )


def validate_typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed reviews by upload date and violation across the valid and quarantined outputs."""
    replay = ReplayWorkspace(spark, data_dir)
    output_dfs = quarantine_invalid(
        replay.table("reviews"),
        REVIEW_SCHEMA.renamed(FEED_KEY_TO_COLUMN),
        replay.output,
    )
    return feed_reports.count_violations_by_day(union_all(output_dfs))


def summary_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants whose lenient summary would violate the summary schema, with each failing field."""
    # Filtering by age before deduplicating is safe: a key's latest row is recent if and only if any of its rows is.
    latest_df = latest_per_key(
        filter_by_age(load_uploaded_reviews(spark, data_dir), PROCESSING_DAY)
    )
    summary_df = with_feed_names(to_records(summarise(latest_df, PROCESSING_DAY)))
    return with_column_names(
        summary_violations(summary_df, SUMMARY_SCHEMA, RAW_REVIEW_ROLES.entity)
    )


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the review key is unique in the uploads and in the curated table."""
    return union_all(
        feed_reports.audit_key_uniqueness(load(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("reviews", "stored_reviews")
    )


def discard_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded review's age and status, read back from the current and quarantined outputs."""
    replay = ReplayWorkspace(spark, data_dir)
    output_dfs = quarantine_outdated(
        replay.table("reviews"), replay.output, PROCESSING_DAY
    )
    return union_all(output_dfs).select(
        "restaurant_id", "review_id", "published_at", "age_days", "status"
    )


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each curation step and the rows that reach the summary, per upload date."""
    return upload_funnel(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir), PROCESSING_DAY
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated, duplicate and out-of-order records per upload date."""
    return feed_reports.count_redeliveries(load(spark, data_dir, "reviews"))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review arrival lag and the number of distinct publication dates per upload date."""
    return feed_reports.compute_arrival_lag(load(spark, data_dir, "reviews"))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review and restaurant counts per upload date and week from stored daily sketches."""
    replay = ReplayWorkspace(spark, data_dir)
    estimates_df = estimate_distinct(
        store_daily_sketches(replay.table("reviews"), replay.output), span_days=7
    )
    return estimates_df.withColumnsRenamed(
        {"span_keys": "week_keys", "span_entities": "week_restaurants"}
    )


def heavy_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restaurants that account for at least 1% of uploaded reviews."""
    return feed_reports.find_heavy_hitters(load(spark, data_dir, "reviews"))
