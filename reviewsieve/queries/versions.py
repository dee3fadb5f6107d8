"""Queries for review versioning and for merging uploads into the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsieve.feed import REVIEW_ROLES, UPLOADED_AT, ColumnRoles
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators.matching import (
    MergeRule,
    classify_changes,
    find_affected_partitions,
)
from reviewsieve.operators.versions import latest_per_key, version_history
from reviewsieve.plans.maintenance import compact
from reviewsieve.plans.merge import locate_keys, merge_batch, merge_within_day_range
from reviewsieve.queries.curation import MID_JUNE
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import load, load_uploaded_reviews
from reviewsieve.settings import FeedSettings

WIDE_KEY_SETTINGS = {
    "config": {
        "params": {
            "unique_ids": ["restaurant_id", "review_id", "rating", "published_at"]
        }
    }
}


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each uploaded review, with its row count before deduplication."""
    return latest_per_key(
        load_uploaded_reviews(spark, data_dir), REVIEW_ROLES, count_as="row_count"
    )


def dedupe_by_wide_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads on a key that also includes rating and publication time, so changes to either are kept."""
    roles = ColumnRoles(key=FeedSettings.from_document(WIDE_KEY_SETTINGS).roles.key)
    return latest_per_key(
        load_uploaded_reviews(spark, data_dir), roles, count_as="row_count"
    )


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review with its validity period."""
    return version_history(load(spark, data_dir, "reviews"))


def classify_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, classifying each uploaded review as new, updated, unchanged or stale."""
    return classify_changes(
        load_uploaded_reviews(spark, data_dir), load(spark, data_dir, "stored_reviews")
    )


def affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table partitions that merging the uploads would change, with their resulting sizes."""
    return find_affected_partitions(
        load_uploaded_reviews(spark, data_dir), load(spark, data_dir, "stored_reviews")
    )


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the curated table. A late-arriving older version never overwrites a newer one."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    merge_batch(table, load_uploaded_reviews(spark, data_dir), MergeRule.NEWEST)
    return table.read()


def upsert_in_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the curated table, scanning only partitions within the batch's date range."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    merge_within_day_range(table, load_uploaded_reviews(spark, data_dir))
    return table.read()


def upsert_through_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into an indexed table, compacting between them and keeping the latest version per key."""
    table = ReplayWorkspace(spark, data_dir).curated_table()
    uploads = load(spark, data_dir, "reviews")
    in_first_batch = utc_day(UPLOADED_AT) <= MID_JUNE
    table.index_keys()
    merge_batch(table, uploads.filter(in_first_batch), MergeRule.LATEST)
    compact(table)
    merge_batch(table, uploads.filter(~in_first_batch), MergeRule.LATEST)
    return table.read()


def locate_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the curated table partitions that contain each uploaded key, using only the key index."""
    return locate_keys(
        ReplayWorkspace(spark, data_dir).curated_table(),
        load_uploaded_reviews(spark, data_dir),
    )
