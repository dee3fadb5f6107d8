"""Daily HyperLogLog sketches of the uploads, used to estimate distinct counts over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from reviewsieve.feed import REVIEW_ROLES, UPLOADED_AT, ColumnRoles
from reviewsieve.functions.columns import row_hash
from reviewsieve.functions.dates import utc_day
from reviewsieve.sources import storage
from reviewsieve.sources.partitions import write_by_day

# 2**14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def store_daily_sketches(
    uploads_df: DataFrame, output: str, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Write sketches for each upload day in ``uploads_df`` to ``<output>/sketches``, and return all stored sketches.

    Existing partitions for those days are overwritten, so pass complete days.
    """
    spark = uploads_df.sparkSession
    folder = storage.join(output, "sketches")
    sketches_df = uploads_df.groupBy(utc_day(UPLOADED_AT).alias("upload_day")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(row_hash(*roles.key), _SKETCH_LG_CONFIG_K).alias("keys"),
        hll_sketch_agg(roles.entity, _SKETCH_LG_CONFIG_K).alias("entities"),
    )
    storage.make_folder(spark, folder)
    write_by_day(
        sketches_df, folder, "upload_day", "overwrite", partitionOverwriteMode="dynamic"
    )
    with storage.limit_listing_parallelism(spark):
        return spark.read.schema(sketches_df.schema).parquet(folder)


def estimate_distinct(sketches_df: DataFrame, span_days: int = 7) -> DataFrame:
    """For each sketched day, estimate its distinct keys, and distinct keys and entities over the trailing window."""
    windowed_df = sketches_df.withColumn(
        "days_later", explode(sequence(lit(0), lit(span_days - 1)))
    )
    is_window_end = col("days_later") == 0
    return (
        windowed_df.groupBy(date_add("upload_day", "days_later").alias("upload_day"))
        .agg(
            F.max(when(is_window_end, col("row_count"))).alias("row_count"),
            F.max(when(is_window_end, hll_sketch_estimate("keys"))).alias("day_keys"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("span_keys"),
            hll_sketch_estimate(hll_union_agg("entities")).alias("span_entities"),
        )
        .filter(col("row_count").isNotNull())
    )
