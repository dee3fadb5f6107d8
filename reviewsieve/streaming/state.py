"""Publish the results of a streaming aggregation that has no watermark.

File sinks only accept finalized rows, and without a watermark no row is ever final. The aggregation therefore only
updates its state store, and Spark's state data source reads the results from there, in parallel and without Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from reviewsieve.functions.columns import empty_dataframe
from reviewsieve.sources import storage
from reviewsieve.streaming.files import run_available_now, checkpoint_path

BATCH_ID_COLUMN = "batch_id"


class RunningAggregate:
    """A streaming ``groupBy(...).agg(...)`` whose aggregates are each a plain ``count``, ``sum``, ``min`` or ``max``.

    For these functions the stored state is the result itself. They are also partially aggregated before the shuffle,
    so a hot key does not overload one state partition.
    """

    def __init__(self, aggregation_df: DataFrame, output: str) -> None:
        self._aggregation = aggregation_df
        self._spark = aggregation_df.sparkSession
        self._output = output

    def advance(self) -> RunningAggregate:
        """Update the state with the files that have arrived since the last run."""
        run_available_now(
            self._spark,
            self._aggregation.writeStream.outputMode("update").format("noop"),
            self._output,
        )
        return self

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch, one row per group."""
        if not self._committed_batches():
            return empty_dataframe(self._spark, self._aggregation.schema)
        return self._results(self._spark.read.format("statestore"))

    def emit_changes(self) -> DataFrame:
        """Write the groups updated by each new batch to ``<output>/changes``, and return the rows of all batches."""
        changes_dir = storage.join(self._output, "changes")
        markers_dir = storage.join(self._output, "emitted")
        num_committed = self._committed_batches()
        for batch_id in range(
            storage.next_sequence_number(self._spark, markers_dir), num_committed
        ):
            change_feed_reader = self._spark.read.format("statestore").options(
                readChangeFeed=True,
                changeStartBatchId=batch_id,
                changeEndBatchId=batch_id,
            )
            self._results(change_feed_reader).write.mode("overwrite").parquet(
                storage.join(changes_dir, f"{BATCH_ID_COLUMN}={batch_id}")
            )
            storage.write_document(
                self._spark, storage.join(markers_dir, str(batch_id))
            )
        schema = StructType(
            [*self._aggregation.schema, StructField(BATCH_ID_COLUMN, LongType())]
        )
        return self._spark.read.schema(schema).parquet(
            *([changes_dir] if num_committed else [])
        )

    def _results(self, reader: DataFrameReader) -> DataFrame:
        """Load the state, casting to rename by position: values are named by function, so two counts would collide."""
        state_df = reader.load(checkpoint_path(self._output))
        schema = self._aggregation.schema.toNullable()
        num_keys = len(state_df.schema["key"].dataType)
        renamed_df = state_df.select(
            col("key").cast(schema[:num_keys]), col("value").cast(schema[num_keys:])
        )
        return renamed_df.toDF("key", "value").select("key.*", "value.*")

    def _committed_batches(self) -> int:
        return storage.next_sequence_number(
            self._spark, storage.join(checkpoint_path(self._output), "commits")
        )
