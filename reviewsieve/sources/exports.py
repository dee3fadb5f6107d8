"""JSON Lines outputs: dated summary snapshots and curated reviews in the source feed's format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline
from pyspark.sql.types import StructType

from reviewsieve.feed import PARTITION_DATE
from reviewsieve.functions.columns import empty_dataframe
from reviewsieve.sources import storage
from reviewsieve.sources.partitions import write_by_day

# Write null fields and microsecond timestamps so that records round-trip without loss.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def snapshot_path(folder: str, as_of: date) -> str:
    return storage.join(folder, f"{as_of.isoformat()}_review_agg.jsonl")


def write_snapshot(df: DataFrame, folder: str, as_of: date) -> DataFrame:
    """Overwrite the snapshot for a processing date and read it back.

    The snapshot is a directory of part files written in parallel; any JSON Lines reader can read them sequentially.
    """
    df.write.mode("overwrite").options(**LOSSLESS_JSON_OPTIONS).json(
        snapshot_path(folder, as_of)
    )
    return read_snapshot(df.sparkSession, folder, as_of, df.schema)


def read_snapshot(
    spark: SparkSession, folder: str, as_of: date, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **LOSSLESS_JSON_OPTIONS)
        .json(snapshot_path(folder, as_of))
    )


def export_records(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new directory as JSON Lines, partitioned by ``partition_date``."""
    write_by_day(
        df, folder, PARTITION_DATE, file_format="json", **LOSSLESS_JSON_OPTIONS
    )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export, returning each parsed record with its ``partition_date`` and raw ``line``."""
    line_schema = StructType().add("line", "string").add(PARTITION_DATE, "date")
    with storage.limit_listing_parallelism(spark):
        has_partitions = storage.matches_any(
            spark, storage.join(folder, f"{PARTITION_DATE}=*")
        )
        lines_df = (
            spark.read.schema(line_schema).text(folder)
            if has_partitions
            else empty_dataframe(spark, line_schema)
        )
    record = from_json("line", schema, {"mode": "FAILFAST", **LOSSLESS_JSON_OPTIONS})
    return lines_df.select(inline(array(record)), PARTITION_DATE, "line")
