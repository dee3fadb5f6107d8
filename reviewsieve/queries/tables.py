"""Schemas and loaders for the tables in a data folder, and their column name mapping to the raw feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewsieve.sources import storage
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.word_lists import WordList, WordListHistory

# Date of the last upload in the tables. Queries compute ages and age limits relative to it.
PROCESSING_DAY = date(2024, 7, 1)

_REVIEW_DDL = "restaurant_id long, review_id long, text string, rating double, published_at timestamp"
TABLES = {
    "reviews": f"{_REVIEW_DDL}, uploaded_at timestamp",
    "stored_reviews": _REVIEW_DDL,
    "review_lines": "line_id long, upload_date date, file_name string, line string",
    "dish_lines": "line_id long, upload_date date, line string",
    "judged_reviews": "judged_id long, text string, offensive boolean",
    "banned_words": "term string",
    "word_list_versions": "valid_from timestamp, term string",
}

REVIEW_COLUMNS = ("restaurant_id", "review_id", "text", "rating", "published_at")
FEED_KEY_TO_COLUMN = {
    "restaurantId": "restaurant_id",
    "reviewId": "review_id",
    "publishedAt": "published_at",
}

REVIEW_SCHEMA = RecordSchema.bundled("review")
SUMMARY_SCHEMA = RecordSchema.bundled("restaurant_summary")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        storage.join(data_dir, f"{table_name}.parquet")
    )


def load_uploaded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``reviews`` table without the upload timestamp column."""
    return load(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)


def banned_words(spark: SparkSession, data_dir: str) -> WordList:
    return WordList(load(spark, data_dir, "banned_words"))


def load_word_list_history(spark: SparkSession, data_dir: str) -> WordListHistory:
    return WordListHistory(load(spark, data_dir, "word_list_versions"))


def with_column_names(df: DataFrame) -> DataFrame:
    """Rename the feed's camel-case keys to the tables' column names."""
    return df.withColumnsRenamed(FEED_KEY_TO_COLUMN)


def with_feed_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {column: key for key, column in FEED_KEY_TO_COLUMN.items()}
    )
