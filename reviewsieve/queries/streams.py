"""Queries that replay the uploads as a stream. Data lands in several batches, and the job stops after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, lit, when

from reviewsieve.feed import UPLOAD_DATE, UPLOADED_AT
from reviewsieve.functions.columns import empty_dataframe, total
from reviewsieve.operators.moderation import KEPT
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    PROCESSING_DAY,
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
    banned_words,
    load_word_list_history,
)
from reviewsieve.streaming import routing, tracking
from reviewsieve.streaming.files import read_line_stream


def stream_moderate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upload exactly once with its moderation outcome, from the processed or discarded output."""
    workspace = ReplayWorkspace(spark, data_dir)
    word_list_path = workspace.word_list_file()
    for _ in workspace.deliver_reviews():
        routed = routing.moderate_stream(
            workspace.review_stream(), word_list_path, workspace.output
        )
    return routed.select(*REVIEW_COLUMNS, UPLOADED_AT, "outcome")


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by upload date and violations across the accepted and quarantine outputs."""
    workspace = ReplayWorkspace(spark, data_dir)
    for _ in workspace.hold_by_date().land_in_steps():
        lines = read_line_stream(spark, workspace.landing, workspace.output)
        routed = routing.validate_stream(lines, REVIEW_SCHEMA, workspace.output)
    violations = array_join("violations", ",").alias("violations")
    return routed.groupBy(UPLOAD_DATE, violations).agg(count("*").alias("line_count"))


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row emitted for each review, which is its latest version no matter how late it arrived."""
    workspace = ReplayWorkspace(spark, data_dir)
    for _ in workspace.deliver_reviews():
        emitted = tracking.track_latest_versions(
            workspace.review_stream().drop(UPLOADED_AT), workspace.output
        )
    return tracking.get_latest_emitted_rows(emitted)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate review versions, dropping the producer's redeliveries but keeping edits."""
    workspace = ReplayWorkspace(spark, data_dir)
    for _ in workspace.deliver_reviews():
        deduplicated = routing.drop_redeliveries(
            workspace.review_stream().drop(UPLOADED_AT), workspace.output
        )
    return deduplicated


def stream_restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the summary incrementally per batch. Each edit replaces the contribution of its previous version."""
    workspace = ReplayWorkspace(spark, data_dir)
    word_list_path = workspace.word_list_file()
    for _ in workspace.deliver_reviews():
        reviews = workspace.review_stream().drop(UPLOADED_AT)
        summary = tracking.track_summary(
            reviews, word_list_path, workspace.output, PROCESSING_DAY
        )
    return summary


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, rows with missing fields and reviews more than a week late, by arrival hour."""
    workspace = ReplayWorkspace(spark, data_dir)
    for _ in workspace.deliver_reviews():
        hourly_metrics = tracking.track_hourly_arrivals(
            workspace.review_stream(), workspace.output
        )
    return hourly_metrics


def stream_abuse_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants with at least two abusive reviews, per 24-hour window."""
    workspace = ReplayWorkspace(spark, data_dir)
    word_list = banned_words(spark, data_dir)
    for _ in workspace.deliver_reviews():
        alerts = tracking.track_abuse_bursts(
            workspace.review_stream(), word_list, workspace.output
        )
    return alerts


def stream_word_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report moderation metrics per word list version, replacing the stream's list file as each takes effect."""
    workspace = ReplayWorkspace(spark, data_dir)
    versions = load_word_list_history(spark, data_dir).versions
    effective_version = sum(
        ((col(UPLOADED_AT) >= version.start).cast("int") for version in versions),
        lit(0),
    )
    workspace.upload_word_list(
        empty_dataframe(spark, workspace.table("banned_words").schema)
    )
    for batch_id in workspace.deliver_reviews_by(effective_version, len(versions) + 1):
        if batch_id:
            workspace.upload_word_list(
                versions[batch_id - 1].word_list.entries(),
                versions[batch_id - 1].start_micros,
            )
        routed = routing.moderate_stream(
            workspace.review_stream(), workspace.word_list_path, workspace.output
        )

    is_accepted = col("outcome") == KEPT
    return routed.groupBy("list_version").agg(
        count("*").alias("row_count"),
        count_if(~is_accepted).alias("rejected_rows"),
        count_if(is_accepted & (col("hit_characters") > 0)).alias("masked_rows"),
        total(when(is_accepted, col("hit_characters"))).alias("masked_characters"),
    )
