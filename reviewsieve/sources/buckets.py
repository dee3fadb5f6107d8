"""Parquet datasets bucketed by review key, so a batch can be joined without shuffling the stored data.

Spark only supports bucketing for catalog tables, so the directories are registered as an external table while in
use. No files are moved or deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructType

from reviewsieve.functions.json_values import sql_text
from reviewsieve.sources import storage

# The join key columns packed into a struct. Struct comparison treats null fields as equal, so a plain equi-join
# matches them, whereas a null-safe join compares derived expressions and cannot use bucketing.
KEY = "_key"
# A block ID shared by all rows in a small row group. Its low cardinality keeps IN lists short, and predicate
# pushdown lets Parquet skip every row group whose ID is not in the list.
KEY_BLOCK = "_shelf"

_ROWS_PER_KEY_BLOCK = 1 << 14
_NUM_KEY_BLOCKS = 1 << 16
_MAX_BUCKETS = 100_000


def bucket_count(spark: SparkSession, size_bytes: int, bytes_per_bucket: int) -> int:
    """Return the number of buckets for ``size_bytes``: at least one per core, capped at Spark's limit."""
    return min(
        max(spark.sparkContext.defaultParallelism, size_bytes // bytes_per_bucket),
        _MAX_BUCKETS,
    )


def write_bucketed(
    df: DataFrame,
    folder: str,
    buckets: int,
    mode: str = "errorifexists",
    shelved: bool = False,
) -> None:
    """Write one file per ``KEY`` bucket, with data skipping on ``KEY``, or on ``KEY_BLOCK`` if ``shelved`` is set."""
    df, options = df.repartition(buckets, KEY), {"path": _location(df, folder)}
    if shelved:
        row_group = expr(f"monotonically_increasing_id() div {_ROWS_PER_KEY_BLOCK}")
        df = df.withColumn(
            KEY_BLOCK, pmod(F.hash(lit(folder), row_group), lit(_NUM_KEY_BLOCKS))
        )
        options["parquet.block.row.count.limit"] = str(_ROWS_PER_KEY_BLOCK)
    writer = df.write.bucketBy(buckets, KEY).options(**options)
    with _temp_table_name(df.sparkSession) as table_name:
        (writer if shelved else writer.sortBy(KEY)).saveAsTable(
            table_name, "parquet", mode
        )


@contextmanager
def rows_for_keys(
    keys: DataFrame, folders: Sequence[str], schema: StructType, buckets: int
) -> Iterator[DataFrame]:
    """Yield the rows in the bucketed ``folders`` that match ``keys``. Only valid inside the ``with`` block.

    Only the keys, which should be distinct, are shuffled or broadcast. Each task scans one bucket in place.
    """
    spark = keys.sparkSession
    locations = [sql_text(_location(keys, folder)) for folder in folders]
    partitions = " ".join(
        f"PARTITION (_part = {i}) LOCATION {location}"
        for i, location in enumerate(locations)
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, _part INT) USING parquet PARTITIONED BY (_part) "
            f"CLUSTERED BY ({KEY}) INTO {buckets} BUCKETS LOCATION {locations[0]}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partitions}")
        yield spark.table(table_name).drop("_part").join(
            keys.select(KEY).repartition(buckets, KEY), KEY, "left_semi"
        )


def _location(df: DataFrame, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    return storage.qualify_path(df.sparkSession, folder)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = storage.unique_name("buckets")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
