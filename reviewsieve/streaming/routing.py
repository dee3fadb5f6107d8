"""Streaming jobs that evaluate each row independently and route it to one of two outputs.

Both outputs are written in a single commit, so every row ends up in exactly one of them, even if the job crashes
and the word list changes before the restart.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, to_json, unix_micros, when
from pyspark.sql.types import DoubleType, TimestampType

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    UPLOAD_DATE,
    UPLOADED_AT,
    ModerationPolicy,
)
from reviewsieve.functions.columns import text_digest
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators.moderation import is_accepted, moderate
from reviewsieve.operators.validation import validate_lines, is_valid
from reviewsieve.sources import storage
from reviewsieve.sources.changes import Transaction
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.word_lists import WordList, read_version_stamp
from reviewsieve.streaming.files import append_rows, process_batches_exactly_once

ROUTE_COLUMN = "route"


def moderate_stream(
    uploads_df: DataFrame,
    word_list_path: str,
    output: str,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    text_col: str = "text",
) -> DataFrame:
    """Append new uploads, by upload date, to ``route=processed`` masked or to ``route=discarded`` as they came.

    The word list, of any size, is read afresh for every batch, and rows that were judged before are not judged again.
    Each row carries its ``outcome``, its ``hit_characters`` and the ``list_version`` that judged it. Returns all rows.
    """
    spark = uploads_df.sparkSession
    partition_cols = [ROUTE_COLUMN, UPLOAD_DATE]

    def route_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        moderated_df = moderate(
            batch_df, WordList.read(spark, word_list_path), policy, text_col
        )
        moderated_df.withColumn(
            text_col, when(is_accepted(), col("masked_text")).otherwise(col(text_col))
        ).select(
            *uploads_df.columns,
            col("verdict").alias("outcome"),
            "hit_characters",
            read_version_stamp(spark, word_list_path).alias("list_version"),
            when(is_accepted(), "processed").otherwise("discarded").alias(ROUTE_COLUMN),
            utc_day(UPLOADED_AT).alias(UPLOAD_DATE),
        ).write.partitionBy(
            *partition_cols
        ).parquet(
            transaction.path("rows")
        )

    process_batches_exactly_once(uploads_df, output, route_batch)
    moderation_ddl = f"outcome string, hit_characters int, list_version timestamp, {ROUTE_COLUMN} string, {UPLOAD_DATE} date"
    return storage.read_folder(
        spark,
        storage.join(output, "rows"),
        f"{uploads_df.schema.toDDL()}, {moderation_ddl}",
    )


def validate_stream(
    lines_df: DataFrame, schema: RecordSchema, output: str
) -> DataFrame:
    """Append new lines to ``route=accepted`` (as typed records) or ``route=quarantine``, partitioned by upload date.

    Quarantined rows keep the original ``line`` along with its ``violations``.
    """
    routed_df = validate_lines(lines_df, schema).select(
        "record.*",
        when(~is_valid(), col("line")).alias("line"),
        "violations",
        when(is_valid(), "accepted").otherwise("quarantine").alias(ROUTE_COLUMN),
        UPLOAD_DATE,
    )
    return append_rows(routed_df, output, [ROUTE_COLUMN, UPLOAD_DATE])


def drop_redeliveries(versions: DataFrame, output: str) -> DataFrame:
    """Deduplicate a stream, appending each distinct row once no matter how late its duplicates arrive.

    The state stores a 32-byte digest instead of the full row. Spark's streaming deduplication has no map-side
    combine, so duplicates are first dropped within each Arrow batch; otherwise every copy of a heavily duplicated
    row would be shuffled to one task. Only the digests are sent to Python for this step.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(digests: pa.Array) -> pa.Array:
        indices = pa.array(range(len(digests)), pa.int32())
        return pc.equal(pc.index_in(digests, digests), indices)

    # Adding zero normalizes -0.0 to 0.0. Timestamps become microseconds because JSON truncates them to milliseconds.
    normalizers = {
        DoubleType(): lambda name: col(name) + 0.0,
        TimestampType(): unix_micros,
    }
    normalized_cols = [
        normalizers.get(f.dataType, col)(f.name).alias(f.name) for f in versions.schema
    ]
    hashed_df = versions.withColumn(
        "_digest", text_digest(to_json(struct(*normalized_cols)))
    )
    locally_deduped_df = hashed_df.filter(
        is_first_occurrence.asNondeterministic()("_digest")
    )
    return append_rows(
        locally_deduped_df.dropDuplicates(["_digest"]).drop("_digest"), output
    )
