"""Queries that read the raw landing area."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from reviewsieve.feed import RAW_REVIEW_ROLES, UPLOAD_DATE
from reviewsieve.functions.columns import valid_rating_or_null
from reviewsieve.operators.feed_reports import summarise_files
from reviewsieve.plans.curate import stage_records
from reviewsieve.queries.curation import MID_JUNE
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import REVIEW_COLUMNS, REVIEW_SCHEMA, with_column_names
from reviewsieve.sources import jsonl, storage
from reviewsieve.sources.catalog import register_raw_table


def read_feed_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw files with the declared schema. Malformed fields become null instead of raising."""
    workspace = ReplayWorkspace(spark, data_dir)
    return with_column_names(
        stage_records(
            jsonl.read_feed(spark, workspace.land_lines(), REVIEW_SCHEMA),
            workspace.output,
        )
    )


def read_feed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ``.jsonl`` file in a landing folder. Unrelated and partially uploaded files are not opened."""
    lines = jsonl.FeedFiles.at(
        spark, ReplayWorkspace(spark, data_dir).land_original_files()
    ).lines()
    records = jsonl.parse_lines(
        lines, REVIEW_SCHEMA, jsonl.file_name().alias("file_name")
    )
    return summarise_files(records, REVIEW_SCHEMA.columns, RAW_REVIEW_ROLES)


def read_lookback_window(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 28), days: int = 7
) -> DataFrame:
    """Read records from the last ``days`` upload dates. Files outside those date folders are not listed or opened."""
    folders = jsonl.list_lookback_folders(
        spark, ReplayWorkspace(spark, data_dir).hold_by_date().land(), as_of, days
    )
    return with_column_names(
        jsonl.read_upload_folders(spark, folders, REVIEW_SCHEMA)
    ).select(UPLOAD_DATE, *REVIEW_COLUMNS)


def raw_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from a catalog table over the raw files, registered before half of the uploads land."""
    uploads = ReplayWorkspace(spark, data_dir).hold_by_date()
    table_name = storage.unique_name("raw_reviews")
    for cutoff_date in (MID_JUNE, date.max):
        register_raw_table(spark, table_name, uploads.land(cutoff_date), REVIEW_SCHEMA)
    return (
        spark.table(table_name)
        .groupBy(UPLOAD_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("restaurantId").alias("restaurant_count"),
            count(valid_rating_or_null("rating")).alias("rated_rows"),
            avg(valid_rating_or_null("rating")).alias("average_rating"),
        )
    )
