"""Write Parquet or JSON partitioned by day, and overwrite selected partitions without touching the others."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewsieve.functions.columns import empty_dataframe
from reviewsieve.sources import storage

# Days are ISO strings because a feed can contain years outside Python's date range. None is the null partition.
Day = str | None

_UNDATED_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_CONCURRENT_WRITES = 8
_SAMPLES_PER_FILE = 64
# In a write of up to this many bytes on storage, every day partition is small enough for a single task.
WHOLE_DAYS_UP_TO = 16 * 1024**2


def collect_partition_days(rows: DataFrame, day_col: Column | str) -> set[Day]:
    """Collect the distinct days in ``rows``: one value per partition folder, regardless of the row count."""
    days_df = rows.select(day_col).distinct().toDF("day")
    return {row[0] for row in days_df.select(col("day").cast("string")).collect()}


def partition_filter(column: str, days: Collection[Day]) -> Column:
    """Build a filter on the partition column that Spark can use for partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    date_filter = (
        expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)
    )
    return date_filter | col(column).isNull() if None in days else date_filter


def write_by_day(
    rows: DataFrame,
    folder: str,
    column: str,
    mode: str = "errorifexists",
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write a few evenly sized files per day. Rebalancing coalesces small partitions and splits skewed ones."""
    with full_write_parallelism(rows.sparkSession):
        writer = (
            rows.hint("rebalance", column).write.format(file_format).options(**options)
        )
        writer.mode(mode).partitionBy(column).save(folder)


def write_by_day_and_key(
    rows: DataFrame, folder: str, column: str, key: Sequence[str], rows_per_file: int
) -> None:
    """Write day partitions clustered by key, so that updating adjacent keys rewrites few files.

    Large writes are range-partitioned by day and key. The source partition ID is added as a salt, so a hot key that
    dominates a day is not written by a single task.
    """
    if storage.estimated_bytes(rows) <= WHOLE_DAYS_UP_TO:
        repartitioned_df = rows.hint("rebalance", column)
    else:
        salted_df = rows.withColumn("_origin", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(column, *key, "_origin").drop(
            "_origin"
        )
    with full_write_parallelism(rows.sparkSession):
        writer = repartitioned_df.sortWithinPartitions(column, *key).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy(column).parquet(folder)


def overwrite_days(
    rows: DataFrame, folder: str, column: str, days: Collection[Day]
) -> None:
    """Overwrite the partitions for ``days`` with ``rows``, leaving the others untouched. Days without rows are emptied.

    ``rows`` must be read from materialized files, not from ``folder`` itself.
    """
    non_empty_days = collect_partition_days(rows, column)
    if non_empty_days:
        write_by_day(
            rows, folder, column, "overwrite", partitionOverwriteMode="dynamic"
        )
    _clear_partitions(
        rows.sparkSession,
        rows.drop(column).schema,
        folder,
        column,
        set(days) - non_empty_days,
    )


def dealt_into_files(
    rows: DataFrame, column: str, key: Sequence[str], files_per_day: Mapping[Day, int]
) -> DataFrame:
    """Repartition ``rows`` so that each output file's rows, a key range within a day, are in a single task.

    A hash of the row position breaks ties between equal keys. A day's files are assigned to consecutive tasks, because
    hash partitioning could send two to the same task and merge them into one file.
    """
    multi_file_days = {
        day or "": num_files
        for day, num_files in files_per_day.items()
        if num_files > 1
    }
    sort_key = struct(
        *key, xxhash64("_metadata.file_path", "_metadata.row_index").alias("_lot")
    )
    keyed_df = rows.withColumns(
        {"_day": coalesce(col(column).cast("string"), lit("")), "_place": sort_key}
    )
    file_index = lit(0)
    if multi_file_days:
        # Safe to broadcast: the number of bounds is limited by the number of files the caller requested.
        keyed_df = keyed_df.join(
            broadcast(_bounds(keyed_df, multi_file_days)), "_day", "left"
        )
        file_index = size(
            F.filter(coalesce("_bounds", array()), lambda bound: bound <= col("_place"))
        )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, sum(multi_file_days.values())
    )
    assigned_df = keyed_df.withColumn(
        "_task",
        pmod(xxhash64(column) % num_tasks + file_index, lit(num_tasks)).cast("int"),
    )
    return (
        assigned_df.repartitionById(num_tasks, "_task")
        .select(*rows.columns)
        .sortWithinPartitions(column, *key)
    )


def _bounds(keyed_df: DataFrame, files_per_day: Mapping[str, int]) -> DataFrame:
    """Sample each given day to estimate its range boundaries: the starting sort key of every file after the first."""
    map_entries = ", ".join(
        f"'{day}', {num_files}" for day, num_files in files_per_day.items()
    )
    num_files = expr(f"try_element_at(map({map_entries}), _day)")
    sort_keys_df = keyed_df.filter(num_files.isNotNull()).select("_day", "_place")
    with_counts_df = sort_keys_df.join(
        broadcast(sort_keys_df.groupBy("_day").count()), "_day"
    )
    sample_df = with_counts_df.filter(
        pmod("_place._lot", "count") < num_files * _SAMPLES_PER_FILE
    )
    daily_samples_df = sample_df.groupBy("_day").agg(
        sort_array(collect_list("_place")).alias("sample")
    )
    offsets = transform(
        sequence(lit(1), num_files - 1),
        lambda i: (size("sample") / num_files * i).cast("int"),
    )
    return daily_samples_df.select(
        "_day",
        transform(offsets, lambda offset: get("sample", offset)).alias("_bounds"),
    )


def _clear_partitions(
    spark: SparkSession, schema: StructType, folder: str, column: str, days: set[Day]
) -> None:
    """Empty each partition individually, since dynamic partition overwrite skips partitions with no incoming rows."""
    empty_df = empty_dataframe(spark, schema)

    def clear_partition(day: Day) -> None:
        empty_df.write.mode("overwrite").parquet(
            storage.join(folder, f"{column}={day or _UNDATED_FOLDER}")
        )

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        list(pool.map(clear_partition, days))


def full_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop AQE from coalescing a small write over many days into one task, since opening files is its bottleneck."""
    return storage.session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )
