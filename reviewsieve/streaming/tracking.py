"""Streaming jobs that incrementally maintain the curated table, latest versions, summary, counts and alerts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    unix_micros,
    when,
    window,
)

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    MAX_AGE_YEARS,
    REVIEW_ROLES,
    SOURCE_FILE,
    UPLOADED_AT,
    ModerationPolicy,
    ColumnRoles,
)
from reviewsieve.functions.columns import any_null, empty_dataframe
from reviewsieve.functions.dates import utc_day, utc_hour
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.moderation import OFFENSIVE, mask_and_filter, moderate
from reviewsieve.operators.versions import version_struct
from reviewsieve.plans.archive import move_to_archive, find_skipped_files
from reviewsieve.plans.curate import curate_lines, open_table
from reviewsieve.plans.running_summary import RunningSummary
from reviewsieve.settings import FeedSettings
from reviewsieve.sources import storage
from reviewsieve.sources.changes import Transaction
from reviewsieve.sources.partitions import (
    collect_partition_days,
    partition_filter,
    write_by_day,
)
from reviewsieve.sources.table import CuratedTable
from reviewsieve.sources.word_lists import WordList
from reviewsieve.streaming.files import (
    BYTES_PER_BATCH,
    read_line_stream,
    process_batches_at_least_once,
    process_batches_exactly_once,
    get_hidden_file_mirror,
)
from reviewsieve.streaming.state import BATCH_ID_COLUMN, RunningAggregate

_MICROS_PER_HOUR = 3_600_000_000


def curate_new_files(
    spark: SparkSession, settings: FeedSettings, bytes_per_batch: int = BYTES_PER_BATCH
) -> CuratedTable:
    """Curate the files that have landed since the last run, in lenient or strict mode. Old files are not reread.

    The table serves as the state, and the word list is reloaded for each batch. If ``archive_path`` is set, a file is
    archived once all its lines are stored, and its name can then be reused. The default merge rule keeps the latest
    version, so neither the table nor the discards depend on batch boundaries or on the order in which files
    arrive.
    """
    settings = replace(
        settings,
        merge_rule=settings.merge_rule or MergeRule.LATEST,
        outdated_first=True,
    )
    table = open_table(spark, settings)
    started_at = datetime.now().timestamp()

    def curate_batch(lines_df: DataFrame) -> None:
        curate_lines(lines_df, table, settings)
        if settings.archive_path:
            uris = [
                row[0]
                for row in lines_df.select(col(SOURCE_FILE)["uri"]).distinct().collect()
            ]
            move_to_archive(spark, uris, settings, storage.unique_name("again"))

    def process_available_files() -> None:
        """Process all pending files. The stream stages raw lines, so its directories go under the discard root."""
        discard_root = table.discard_root
        process_batches_at_least_once(
            read_line_stream(
                spark,
                settings.input_path,
                discard_root,
                settings.file_pattern,
                bytes_per_batch,
            ),
            discard_root,
            curate_batch,
        )

    process_available_files()
    if settings.archive_path:
        empty_file_uris, reused_uris = find_skipped_files(spark, settings, started_at)
        move_to_archive(spark, empty_file_uris, settings, storage.unique_name("again"))
        if get_hidden_file_mirror(spark, table.discard_root).add(
            [unquote(uri) for uri in reused_uris]
        ):
            process_available_files()
    return table


def track_latest_versions(
    reviews: DataFrame, output: str, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Emit the latest row and ``row_count`` for each key in each batch. Returns all rows emitted so far."""
    latest_df = reviews.groupBy(*roles.key).agg(
        F.max(version_struct(reviews.columns, roles)).alias("latest"),
        count("*").alias("row_count"),
    )
    emitted_df = RunningAggregate(latest_df, output).advance().emit_changes()
    return emitted_df.select(
        *roles.key, "latest.*", "row_count", BATCH_ID_COLUMN
    ).select(*reviews.columns, "row_count", BATCH_ID_COLUMN)


def get_latest_emitted_rows(
    emitted_df: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Return the most recently emitted row for each key in the output of ``track_latest_versions``."""
    value_cols = [
        name for name in emitted_df.columns if name not in (*roles.key, BATCH_ID_COLUMN)
    ]
    latest_df = emitted_df.groupBy(*roles.key).agg(
        max_by(struct(*value_cols), BATCH_ID_COLUMN).alias("last")
    )
    return latest_df.select(*roles.key, "last.*")


def track_summary(
    reviews: DataFrame,
    word_list_path: str,
    output: str,
    as_of: date,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Moderate new reviews and merge them into the running summary. An edit replaces the review's earlier version."""
    spark = reviews.sparkSession
    summary = RunningSummary(
        spark, storage.join(output, "summary"), reviews.schema, years, roles
    )

    def refresh_summary(batch_df: DataFrame) -> None:
        summary.refresh(
            mask_and_filter(
                batch_df, WordList.read(spark, word_list_path), policy, roles.text
            ),
            as_of,
        )

    process_batches_at_least_once(reviews, output, refresh_summary)
    if summary.as_of() != as_of:
        summary.refresh(empty_dataframe(spark, reviews.schema), as_of)
    return summary.read()


def track_hourly_arrivals(
    uploads_df: DataFrame,
    output: str,
    late_hours: int = 168,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Update ``<output>/hourly`` with total, incomplete and late row counts and text characters per arrival hour."""
    is_incomplete = any_null(
        [name for name in uploads_df.columns if name != UPLOADED_AT]
    )
    is_late = (
        unix_micros(roles.time)
        < unix_micros(UPLOADED_AT) - late_hours * _MICROS_PER_HOUR
    )
    hourly_df = uploads_df.groupBy(utc_hour(UPLOADED_AT).alias("hour_start")).agg(
        count("*").alias("row_count"),
        count(when(is_incomplete, 1)).alias("incomplete_rows"),
        count(when(is_late, 1)).alias("late_rows"),
        F.sum(coalesce(length(roles.text), lit(0))).alias("text_characters"),
    )
    current_df = RunningAggregate(hourly_df, output).advance().current()
    return storage.write_and_read(
        current_df, storage.join(output, "hourly"), "overwrite"
    )


def track_abuse_bursts(
    reviews: DataFrame,
    word_list: WordList,
    output: str,
    min_reviews: int = 2,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Track the sliding windows in which an entity received at least ``min_reviews`` distinct abusive reviews.

    State is stored in ``<output>/sightings``: one small row per abusive review and publication time, partitioned by
    month, which avoids skew even when most abuse targets one entity. Each batch recomputes only the windows containing
    its new abusive reviews, reads only the months those windows span, and appends their alerts to ``<output>/alerts``.
    Neither alert metric ever decreases, so the maximum of each is its current value.
    """
    spark = reviews.sparkSession
    entity_col = roles.entity
    time_col = roles.time
    state_cols = list(dict.fromkeys([entity_col, *roles.key, time_col]))

    def truncate_to_month(timestamp_col: str) -> Column:
        return trunc(utc_day(timestamp_col), "month")

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window", window(time_col, window_duration, slide_duration)
        )

    def compute_alerts(windowed_df: DataFrame) -> DataFrame:
        window_counts_df = windowed_df.groupBy(
            entity_col, col("window.start").alias("window_start")
        ).agg(
            count_distinct(*roles.key).alias("abusive_reviews"),
            F.max(time_col).alias("last_published_at"),
        )
        return window_counts_df.filter(col("abusive_reviews") >= min_reviews)

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        moderated_df = moderate(
            batch_df.filter(~any_null(state_cols)), word_list, policy, roles.text
        )
        abusive_df = (
            moderated_df.filter(col("verdict") == OFFENSIVE)
            .select(*state_cols)
            .distinct()
        )
        with storage.ScratchSpace(spark) as scratch:
            abusive_df = scratch.save(
                abusive_df.withColumn("month", truncate_to_month(time_col))
            )
            affected_windows_df = (
                assign_windows(abusive_df).select(entity_col, "window").distinct()
            )
            window_months = sequence(
                truncate_to_month("window.start"),
                truncate_to_month("window.end"),
                expr("INTERVAL 1 MONTH"),
            )
            affected_months = collect_partition_days(
                affected_windows_df.select(explode(window_months).alias("month")),
                "month",
            )
            stored_df = storage.read_folder(
                spark, storage.join(output, "sightings"), abusive_df.schema
            )
            stored_df = stored_df.filter(partition_filter("month", affected_months))
            write_by_day(
                abusive_df.join(stored_df, state_cols, "left_anti"),
                transaction.path("sightings"),
                "month",
            )
            windowed_df = assign_windows(stored_df.union(abusive_df)).join(
                affected_windows_df, [entity_col, "window"], "left_semi"
            )
            compute_alerts(windowed_df).write.parquet(transaction.path("alerts"))

    process_batches_exactly_once(reviews, output, process_batch)
    schema = compute_alerts(
        assign_windows(empty_dataframe(spark, reviews.schema))
    ).schema
    alerts_df = storage.read_folder(spark, storage.join(output, "alerts"), schema)
    return alerts_df.groupBy(*schema.names[:2]).agg(
        *(F.max(name).alias(name) for name in schema.names[2:])
    )
