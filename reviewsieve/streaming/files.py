"""File sources and exactly-once file sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, current_timestamp, lit, unix_millis
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from reviewsieve.feed import UPLOAD_DATE
from reviewsieve.sources import changes, hidden_files, jsonl, storage

# A backlog is split into batches of this size to limit how much is reprocessed after a failure.
BYTES_PER_BATCH = 256 * 1024**3

# By default Spark ignores files more than a week older than the newest one, which would skip restored uploads.
_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Reviews can be edited at any time, so state never expires. RocksDB keeps it on executor disks instead of the heap,
# and with changelog checkpointing each commit uploads only that batch's changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_ARRIVALS = "arrivals"
_APPLIED = "applied"
_DELIVERY = "delivery"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream parsed uploads from the Parquet files anywhere under ``input_dir``."""
    return (
        _create_stream_reader(spark, bytes_per_batch).schema(schema).parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    file_glob: str = jsonl.FEED_FILE_GLOB,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream each raw ``line`` under ``landing_dir``, with its ``source_file`` and ``upload_date``.

    Spark's file source ignores names that begin with ``_`` or ``.``. Any such files present at call time are read
    through a mirror under ``output``, the output directory of the consuming job.
    """
    mirror = get_hidden_file_mirror(spark, output)
    mirror.add(jsonl.list_hidden_files(spark, [landing_dir], file_glob, nested=True))
    hidden_lines_df = (
        _create_stream_reader(spark, bytes_per_batch)
        .schema(hidden_files.LINE_SCHEMA)
        .parquet(mirror.path)
    )
    reader = (
        _create_stream_reader(spark, bytes_per_batch)
        .schema("line string")
        .options(pathGlobFilter=file_glob, lineSep="\n")
    )
    lines_df = (
        reader.text(landing_dir)
        .select("line", jsonl.source_file())
        .union(hidden_lines_df)
    )
    return lines_df.withColumn(UPLOAD_DATE, jsonl.folder_date())


def get_hidden_file_mirror(
    spark: SparkSession, output: str
) -> hidden_files.HiddenFileMirror:
    """Return the mirror that ``read_line_stream`` uses as a second source. Added files are read on the next run."""
    return hidden_files.HiddenFileMirror(spark, storage.join(output, "hidden_files"))


def checkpoint_path(output: str) -> str:
    return storage.join(output, "checkpoint")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str
) -> None:
    """Run a streaming query over all unprocessed files, then stop it."""
    # The number of state partitions is fixed on a query's first run, and the default of 200 is too many in local mode.
    sc = spark.sparkContext
    local_config = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    query_config = ROCKSDB_STATE_STORE_CONFIG | (
        local_config if sc.master.startswith("local") else {}
    )
    # The query copies the session config at start, but its file sources read the live session config for each batch.
    with storage.limit_listing_parallelism(spark), storage.balanced_file_splits(spark):
        with storage.session_defaults(spark, query_config):
            query = (
                writer.option("checkpointLocation", checkpoint_path(output))
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_rows(
    stream_df: DataFrame, output: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Append a stream's new rows to ``<output>/rows`` and return all rows committed there.

    Always read that directory from its root: the sink's metadata log is what excludes files from failed batches.
    """
    spark = stream_df.sparkSession
    path = storage.join(output, "rows")
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_cols),
        output,
    )
    return (
        spark.read.schema(stream_df.schema.toNullable())
        .parquet(path)
        .select(*stream_df.columns)
    )


def process_batches_at_least_once(
    stream_df: DataFrame, output: str, process_batch: Callable[[DataFrame], object]
) -> None:
    """Call ``process_batch`` on each new batch of a stream, oldest first.

    A batch is marked as applied only after ``process_batch`` returns. Until then it is retried on every run, so
    ``process_batch`` must be idempotent.
    """
    for batch_name, batch_df in _iter_pending_batches(stream_df, output):
        process_batch(batch_df)
        storage.write_document(
            stream_df.sparkSession,
            storage.join(output, _ARRIVALS, _APPLIED, batch_name),
        )


def process_batches_exactly_once(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, changes.Transaction], object],
) -> None:
    """Like ``process_batches_at_least_once``, but writes and marker commit atomically, so no batch is applied twice."""
    spark = stream_df.sparkSession
    changes.recover(spark, output)
    for batch_name, batch_df in _iter_pending_batches(stream_df, output):
        with changes.Transaction(spark, output) as transaction:
            process_batch(batch_df, transaction)
            storage.write_document(
                spark, transaction.path(_ARRIVALS, _APPLIED, batch_name)
            )


def _iter_pending_batches(
    stream_df: DataFrame, output: str
) -> Iterator[tuple[str, DataFrame]]:
    """Stage the stream with one partition per batch, and yield the batches that have not been applied.

    A partition's name includes the batch timestamp, which Spark logs and reuses on retry. It is prefixed with the
    number of batches already applied, so setting the clock back cannot cause a collision with an applied batch.
    """
    spark = stream_df.sparkSession
    staging_dir = storage.join(output, _ARRIVALS)
    applied_batches = set(
        storage.list_names(spark, storage.join(staging_dir, _APPLIED))
    )
    batch_name = concat(
        lit(f"{len(applied_batches):09d}_at_"),
        unix_millis(current_timestamp()).cast("string"),
    )
    staged_df = append_rows(
        stream_df.withColumn(_DELIVERY, batch_name), staging_dir, [_DELIVERY]
    )
    staged_batches = {
        dir_name.removeprefix(f"{_DELIVERY}=")
        for dir_name in storage.list_names(spark, storage.join(staging_dir, "rows"))
    }
    for batch_name in sorted(staged_batches - applied_batches):
        yield batch_name, staged_df.filter(col(_DELIVERY) == batch_name).drop(_DELIVERY)


def _create_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=str(bytes_per_batch), **_SOURCE_OPTIONS
    )
