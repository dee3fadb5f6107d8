"""Write restaurant summaries to dated snapshots and to a table partitioned by processing date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reviewsieve.feed import MAX_AGE_YEARS
from reviewsieve.operators.summary import to_records, summarise, summarise_windows
from reviewsieve.operators.validation import conform_to_schema, is_valid
from reviewsieve.sources import storage
from reviewsieve.sources.catalog import PROCESSING_DATE, publish_summaries
from reviewsieve.sources.exports import write_snapshot
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.table import CuratedTable


def summary_records(
    table: CuratedTable, as_of: date, max_age_years: int = MAX_AGE_YEARS
) -> DataFrame:
    """Return the table's summary in its output format, pruning the text column and partitions past the age limit."""
    return to_records(
        summarise(table.read(with_length=True), as_of, max_age_years, table.roles)
    )


def export_summary(
    table: CuratedTable,
    output_dir: str,
    as_of: date,
    max_age_years: int = MAX_AGE_YEARS,
) -> DataFrame:
    """Write the snapshot for ``as_of``, overwriting any existing one for that date, and read it back."""
    return write_snapshot(
        summary_records(table, as_of, max_age_years), output_dir, as_of
    )


def conforming_records(
    table: CuratedTable,
    schema: RecordSchema,
    as_of: date,
    max_age_years: int = MAX_AGE_YEARS,
) -> DataFrame:
    """Return the summary records that pass validation after their averages are rounded as ``schema`` requires.

    All records are written to ``<output>/checked_summaries`` under the processing date. Invalid records go to
    a separate partition with their ``violations``.
    """
    validated_df = _validate_summary(table, schema, as_of, max_age_years)
    validated_df.write.mode("overwrite").partitionBy("conforms").parquet(
        _validated_summary_path(table, as_of)
    )
    stored_df = storage.read_folder(
        table.spark, _validated_summary_path(table, as_of), validated_df.schema
    )
    return stored_df.filter("conforms").drop("violations", "conforms")


def read_validated_records(
    table: CuratedTable, schema: RecordSchema, as_of: date
) -> DataFrame:
    """Read the records that ``conforming_records`` wrote for ``as_of``, including ``violations`` and ``conforms``."""
    read_schema = _validate_summary(table, schema, as_of, MAX_AGE_YEARS).schema
    return storage.read_folder(
        table.spark, _validated_summary_path(table, as_of), read_schema
    )


def publish_daily_summary(
    summary_df: DataFrame, table_name: str, output_dir: str, as_of: date
) -> DataFrame:
    """Overwrite the ``as_of`` partition of ``table_name`` with ``summary_df`` and return the full table."""
    return publish_summaries(
        summary_df.withColumn(PROCESSING_DATE, lit(as_of)),
        table_name,
        output_dir,
        [as_of],
    )


def backfill(
    table: CuratedTable,
    table_name: str,
    dates: Sequence[date],
    max_age_years: int = MAX_AGE_YEARS,
) -> DataFrame:
    """Publish summaries for multiple processing dates, each with its own window, in a single table scan."""
    windows = [(as_of, max_age_years) for as_of in dates]
    summary_df = summarise_windows(
        table.read(with_length=True), windows, table.roles
    ).drop("max_years")
    return publish_summaries(to_records(summary_df), table_name, table.output, dates)


def _validate_summary(
    table: CuratedTable, schema: RecordSchema, as_of: date, max_age_years: int
) -> DataFrame:
    return conform_to_schema(
        summary_records(table, as_of, max_age_years), schema
    ).withColumn("conforms", is_valid())


def _validated_summary_path(table: CuratedTable, as_of: date) -> str:
    return storage.join(table.output, "checked_summaries", f"{PROCESSING_DATE}={as_of}")
