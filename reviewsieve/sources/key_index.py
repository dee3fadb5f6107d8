"""An index that maps each review key to the table partitions and data files containing it.

Data files are immutable, so an entry is valid while its file is in the table and harmless afterwards. A transaction
therefore only appends the keys of its new files, and does so in the same commit, so the index never lags the table.
Once the appended data exceeds the size the index was built from, it is due for a rebuild that drops stale entries.

Each bucket is sorted by key, and a lookup pushes its batch's ID ranges down to the scan. A batch for a few restaurants,
or one whose IDs are all above the stored ones, therefore reads only a few pages of the index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from reviewsieve.feed import PARTITION_DATE
from reviewsieve.functions.columns import all_of, any_of
from reviewsieve.sources import storage
from reviewsieve.sources.buckets import KEY, bucket_count, rows_for_keys, write_bucketed
from reviewsieve.sources.changes import FILE_ID, Transaction, file_id, with_position

_FOLDER = "key_index"
_TABLE_BYTES_PER_BUCKET = 4 * 1024**3
_MAX_PARTS = 64
_MAX_INLINE_IDS = 64
_MAX_ID_BYTES = 256


class _IndexVersion(NamedTuple):
    """Index manifest: the bucket count, the part folders, and the bytes of data that may be added before a rebuild."""

    buckets: int
    parts: list[str]
    room: int


class KeyIndex:
    """The index at ``<output>/key_index``: one folder of bucketed entries per part, plus numbered ``versions``."""

    def __init__(self, spark: SparkSession, output: str, key: StructType) -> None:
        self._spark = spark
        self._folder = storage.join(output, _FOLDER)
        self._key = struct(*key.names).alias(KEY)
        self._ids = [
            field.name
            for field in key
            if isinstance(field.dataType, IntegralType | StringType)
        ]
        self._schema = (
            StructType().add(KEY, key).add(PARTITION_DATE, "date").add(FILE_ID, "long")
        )

    def exists(self) -> bool:
        return self._next_number() > 0

    def needs_building(self) -> bool:
        version = self._version()
        return version is None or version.room < 0 or len(version.parts) > _MAX_PARTS

    def build(self, txn: Transaction, table_df: DataFrame) -> None:
        """Rebuild the index from ``table_df``, a scan of all the table's files."""
        table_bytes = storage.estimated_bytes(table_df)
        num_buckets = bucket_count(self._spark, table_bytes, _TABLE_BYTES_PER_BUCKET)
        self._write_part(txn, table_df, _IndexVersion(num_buckets, [], table_bytes))

    def add(self, txn: Transaction, added_df: DataFrame) -> None:
        """Index ``added_df``, a scan of the files that the transaction adds to the table."""
        version = self._version()
        self._write_part(
            txn,
            added_df,
            version._replace(room=version.room - storage.estimated_bytes(added_df)),
        )

    @contextmanager
    def places(self, keys_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the partition date and ``FILE_ID`` of every current or former file containing a key in ``keys_df``.

        The keys must be distinct. The result is only valid inside the ``with`` block.
        """
        version = self._version()
        part_paths = [storage.join(self._folder, part) for part in version.parts]
        with rows_for_keys(
            keys_df.select(self._key), part_paths, self._schema, version.buckets
        ) as entries_df:
            yield entries_df.filter(self._near(keys_df)).select(
                f"{KEY}.*", PARTITION_DATE, FILE_ID
            )

    def _near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate that every key in ``keys_df`` satisfies.

        It checks the range of each ID column, and the exact values of the first one if its cardinality is low.
        """
        if not self._ids:
            return lit(True)
        id_ranges = keys_df.agg(*map(_id_range, self._ids)).first()
        conditions = [lit(True)]
        id_cols = [col(KEY)[name] for name in self._ids]
        for id_col, id_range in zip(id_cols, id_ranges):
            if id_range:
                conditions.append(
                    id_col.between(id_range.lowest, id_range.highest)
                    | (id_col.isNull() & lit(id_range.nulls > 0))
                )
        distinct_ids = (
            keys_df.select(self._ids[0]).distinct().take(_MAX_INLINE_IDS + 1)
            if id_ranges[0]
            else []
        )
        if 0 < len(distinct_ids) <= _MAX_INLINE_IDS:
            # Use equality checks because a long IN list is pushed down to Parquet as only a min/max range.
            conditions.append(
                any_of(id_cols[0].eqNullSafe(value) for (value,) in distinct_ids)
            )
        return all_of(conditions)

    def _write_part(
        self, txn: Transaction, df: DataFrame, version: _IndexVersion
    ) -> None:
        part_name = storage.unique_name("part")
        entries_df = (
            with_position(df).select(self._key, PARTITION_DATE, file_id()).distinct()
        )
        write_bucketed(entries_df, txn.path(_FOLDER, part_name), version.buckets)
        manifest_json = json.dumps(
            version._replace(parts=[*version.parts, part_name])._asdict()
        )
        storage.write_document(
            self._spark,
            txn.path(_FOLDER, "versions", str(self._next_number())),
            manifest_json,
        )

    def _next_number(self) -> int:
        return storage.next_sequence_number(
            self._spark, storage.join(self._folder, "versions")
        )

    def _version(self) -> _IndexVersion | None:
        number = self._next_number() - 1
        manifest_path = storage.join(self._folder, "versions", str(number))
        return (
            _IndexVersion(
                **json.loads(storage.read_text_file(self._spark, manifest_path))
            )
            if number >= 0
            else None
        )


def _id_range(name: str) -> Column:
    """Aggregate the min, max and null count of an ID column.

    The result is null if any value is too long to inline in a query plan, or is invalid UTF-8 and would not round-trip.
    """
    id_string = col(name).cast("string")
    is_unsafe = ~is_valid_utf8(id_string) | (octet_length(id_string) > _MAX_ID_BYTES)
    null_count = count_if(isnull(name)).alias("nulls")
    return when(
        count_if(is_unsafe) == 0,
        struct(F.min(name).alias("lowest"), F.max(name).alias("highest"), null_count),
    )
