"""Maintenance and export queries for the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewsieve.feed import PARTITION_DATE, REVIEW_ROLES
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.moderation import OFFENSIVE, mask_and_filter, moderate
from reviewsieve.operators.restaurant_reports import preview
from reviewsieve.operators.takedowns import PUBLISHED_BEFORE
from reviewsieve.operators.versions import join_on_key, latest_per_key
from reviewsieve.plans import maintenance
from reviewsieve.plans.merge import merge_batch
from reviewsieve.plans.running_summary import RunningSummary
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    PROCESSING_DAY,
    REVIEW_SCHEMA,
    banned_words,
    load,
    load_uploaded_reviews,
    with_column_names,
    with_feed_names,
)
from reviewsieve.sources.exports import export_records, read_export


def preview_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 stored reviews in key order."""
    return preview(load(spark, data_dir, "stored_reviews")).withColumn(
        PARTITION_DATE, utc_day("published_at")
    )


def export_curated_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews as JSON Lines partitioned by publication date and read them back."""
    workspace = ReplayWorkspace(spark, data_dir)
    stored = workspace.table("stored_reviews").withColumn(
        PARTITION_DATE, utc_day("published_at")
    )
    export_records(with_feed_names(stored), workspace.output)
    return with_column_names(read_export(spark, workspace.output, REVIEW_SCHEMA.struct))


def purge_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move reviews older than three years to the discarded output and return the curated table."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    maintenance.purge_outdated(table, PROCESSING_DAY)
    return table.read()


def remoderate_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current word list to the stored reviews and return the curated table."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    maintenance.remoderate(table, banned_words(spark, data_dir))
    return table.read()


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move duplicates left by earlier merges to the discarded output and return the curated table."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    maintenance.repair_duplicate_keys(table)
    return table.read()


def take_down_abusive_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take down reviews superseded by an abusive edit and return the curated table."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    maintenance.apply_takedowns(
        table, _build_takedown_requests(spark, data_dir), "edited_into_abuse"
    )
    return table.read()


def reload_after_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply takedowns, then merge all accepted uploads into the curated table. Taken-down versions stay excluded."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    maintenance.apply_takedowns(
        table, _build_takedown_requests(spark, data_dir), "edited_into_abuse"
    )
    accepted = mask_and_filter(
        load_uploaded_reviews(spark, data_dir), banned_words(spark, data_dir)
    )
    merge_batch(table, accepted, MergeRule.LATEST)
    return table.read()


def summary_after_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the running summary with the accepted uploads and the takedowns for abusive edits."""
    workspace = ReplayWorkspace(spark, data_dir)
    stored = workspace.table("stored_reviews")
    summary = RunningSummary(spark, workspace.output, stored.schema)
    summary.refresh(stored, PROCESSING_DAY)
    accepted = mask_and_filter(
        load_uploaded_reviews(spark, data_dir), banned_words(spark, data_dir)
    )
    return summary.refresh(
        accepted, PROCESSING_DAY, _build_takedown_requests(spark, data_dir)
    )


def recluster_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new reviews, recluster by key, and return each partition's row count and file key-range overlap."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    key_cols = REVIEW_ROLES.key
    existing_keys = table.read().select(*key_cols).distinct()
    table.append(
        join_on_key(
            latest_per_key(load_uploaded_reviews(spark, data_dir)),
            existing_keys,
            key_cols,
            "left_anti",
        )
    )
    maintenance.recluster(table, most_overlap=1)
    return maintenance.key_overlap(table).drop("files")


def _build_takedown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a takedown request for the earlier versions of each review whose latest version is abusive."""
    latest = latest_per_key(load_uploaded_reviews(spark, data_dir)).filter(
        col(REVIEW_ROLES.time).isNotNull()
    )
    abusive = moderate(latest, banned_words(spark, data_dir)).filter(
        col("verdict") == OFFENSIVE
    )
    return abusive.select(
        *REVIEW_ROLES.key, col(REVIEW_ROLES.time).alias(PUBLISHED_BEFORE)
    )
