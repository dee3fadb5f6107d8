"""The curated table: plain Parquet, partitioned by publication date and clustered by key."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, regexp_extract
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from reviewsieve.feed import (
    DISCARD_REASON,
    PARTITION_DATE,
    REVIEW_ROLES,
    TEXT_LENGTH,
    ColumnRoles,
)
from reviewsieve.functions.columns import empty_dataframe
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators.takedowns import CUTOFF, split_by_takedown
from reviewsieve.operators.versions import join_on_key
from reviewsieve.sources import catalog, changes, storage
from reviewsieve.sources.changes import Transaction
from reviewsieve.sources.key_index import KeyIndex
from reviewsieve.sources.partitions import (
    Day,
    dealt_into_files,
    partition_filter,
    write_by_day_and_key,
)

# Updates are copy-on-write and rewrite a whole file. Smaller files make merges cheaper but file listing slower.
ROWS_PER_FILE = 1_000_000

_CURATED = "curated"
_DISCARDED = "discarded"
_PURGED = "purged"
_TAKEDOWNS = "takedowns"


class UnfinishedRewriteError(RuntimeError):
    """Raised when a job was interrupted while renaming files, so the table may contain a mix of old and new files."""


class CuratedTable:
    """The table at ``<output>/curated``, with its discarded rows at ``<discard_root>/discarded``.

    Plain Parquet is not transactional, so every write goes through a ``Transaction``, which the next job completes if
    this one crashes. Only one writer at a time is supported. Writes keep the catalog entry in sync if the table has a
    ``name``, and the ``key_index`` in sync if one has been built.

    Anything that may contain raw lines or unmasked text is written under ``discard_root``. It defaults to ``output``
    and may be on a different file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        roles: ColumnRoles = REVIEW_ROLES,
        name: str | None = None,
        discard_root: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        if discard_root and storage.overlap(spark, output, discard_root):
            raise ValueError(
                f"the discards in {discard_root} would not lie apart from {output}"
            )
        if reserved_cols := {PARTITION_DATE, TEXT_LENGTH, DISCARD_REASON} & set(
            schema.fieldNames()
        ):
            raise ValueError(
                f"the table keeps these column names for itself: {', '.join(sorted(reserved_cols))}"
            )
        self.spark = spark
        self.output = output
        self.discard_root = discard_root or output
        self.rows_per_file = rows_per_file
        self.roles = roles
        self.name = name
        self.columns = schema.fieldNames()
        self.path = storage.join(output, _CURATED)
        self._schema = StructType([*schema, StructField(PARTITION_DATE, DateType())])

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        output: str,
        roles: ColumnRoles = REVIEW_ROLES,
        **options: str | int,
    ) -> CuratedTable:
        """Create a table from ``rows``, without validating or deduplicating them."""
        table = cls(rows.sparkSession, output, rows.schema, roles, **options)
        table._write(rows, table.path)
        return table

    @cached_property
    def key_schema(self) -> StructType:
        return StructType([self._schema[name] for name in self.roles.key])

    @cached_property
    def key_index(self) -> KeyIndex:
        return KeyIndex(self.spark, self.output, self.key_schema)

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def with_day(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` and add each row's ``partition_date``."""
        return rows.select(
            *self.columns, utc_day(self.roles.time).alias(PARTITION_DATE)
        )

    def read(self, with_length: bool = False) -> DataFrame:
        """Read all rows with their ``partition_date``. Filtering on that column enables partition pruning.

        With ``with_length``, include the precomputed ``text_length`` column. This lets the summary skip the text
        column, which accounts for nearly all of the table's size.
        """
        schema = (
            StructType([*self._schema, StructField(TEXT_LENGTH, IntegerType())])
            if with_length
            else self._schema
        )
        self.require_complete()
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        with storage.limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema).parquet(self.path)

    def require_complete(self) -> None:
        if changes.list_interrupted_transactions(self.spark, self.output):
            raise UnfinishedRewriteError(
                f"{self.path} is half rewritten; run the job again or call recover()"
            )

    def read_with_positions(self) -> DataFrame:
        """Read all rows with the file path and row position that a transaction needs to locate them."""
        table_df = (
            self.read()
            if self.exists()
            else self.spark.read.schema(self._schema).parquet()
        )
        return changes.with_position(table_df)

    def read_discards(self) -> DataFrame:
        """Read the rows removed by table maintenance, each with its ``discard_reason``."""

        def read_subfolder(schema: StructType, folder: str) -> DataFrame:
            path = storage.join(self.discard_root, _DISCARDED, folder)
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return (
                reader.parquet(path)
                if storage.exists(self.spark, path)
                else empty_dataframe(self.spark, schema)
            )

        self.require_complete()
        purged_df = self.with_day(
            read_subfolder(self._schema[:-1], _PURGED)
        ).withColumn(DISCARD_REASON, lit("outdated"))
        return read_subfolder(
            StructType([*self._schema, StructField(DISCARD_REASON, StringType())]),
            "rows",
        ).union(purged_df)

    def files(self) -> DataFrame:
        """Return the number of data ``files`` and total ``bytes`` per partition, using only the file listing."""
        return (
            self.listing()
            .groupBy(PARTITION_DATE)
            .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def register(self) -> None:
        """Register the table in the catalog as an external table, if it has a name, and sync its partitions."""
        if self.name and self.exists():
            catalog.register_partitioned_table(
                self.spark, self.name, self.path, self._schema[:-1], PARTITION_DATE
            )

    def index_keys(self) -> None:
        """Build or rebuild the ``key_index``. Once it exists, merges use it and every transaction updates it."""
        with Transaction(self.spark, self.output) as txn:
            self.key_index.build(
                txn, storage.read_folder(self.spark, self.path, self._schema)
            )

    def recover(self) -> None:
        """Complete any transaction that an earlier job left unfinished."""
        with self.change():
            pass

    def change(self) -> Transaction:
        """Create a transaction. Every job that writes must start one before reading the table."""
        return Transaction(self.spark, self.output).then(self.register)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys or takedowns."""
        with self.change() as txn:
            self.add(txn, rows)

    def add(self, txn: Transaction, rows: DataFrame) -> None:
        """Stage ``rows`` as new data files in the transaction."""
        self._write(rows, txn.path(_CURATED))
        self._index_new_files(txn)

    def discard(self, txn: Transaction, rows: DataFrame) -> None:
        """Archive the rows that the transaction removes, with their ``discard_reason``."""
        staging_path = txn.path(_DISCARDED, "rows", root=self.discard_root)
        rows.select(*self._schema.names, DISCARD_REASON).write.parquet(staging_path)

    def keep_out(self, txn: Transaction, cutoffs_df: DataFrame) -> None:
        """Stage takedown cutoffs in the transaction, skipping keys that already have an equal or later cutoff."""
        existing_df = self._limits().withColumnRenamed(CUTOFF, "_known")
        new_cutoffs_df = join_on_key(
            cutoffs_df,
            existing_df,
            self.roles.key,
            "left_anti",
            col(CUTOFF) <= col("_known"),
        )
        new_cutoffs_df.write.parquet(txn.path(_TAKEDOWNS))

    def split_taken_down(self, versions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split versions into those allowed and those blocked by an earlier takedown. Assumes few versions per key."""
        if not storage.exists(self.spark, storage.join(self.output, _TAKEDOWNS)):
            return versions_df, versions_df.limit(0)
        return split_by_takedown(versions_df, self._limits(), self.roles)

    def rewrite_days(
        self,
        txn: Transaction,
        files_per_day: Mapping[Day, int],
        files: Collection[str] | None = None,
    ) -> DataFrame:
        """Rewrite the given partitions, or only the listed ``files`` in them, and return a scan of the new files."""
        day_filter = partition_filter(PARTITION_DATE, files_per_day)
        staging_path = txn.path(_CURATED)
        files = (
            changes.collect_file_paths(self.listing().filter(day_filter))
            if files is None
            else files
        )
        txn.retire(files)
        source_df = (
            self.read(with_length=True)
            .filter(day_filter)
            .withColumn(changes.FILE, col("_metadata.file_path"))
        )
        source_df = source_df.filter(changes.in_files(files)).drop(changes.FILE)
        repartitioned_df = dealt_into_files(
            source_df, PARTITION_DATE, self.roles.key, files_per_day
        )
        repartitioned_df.write.partitionBy(PARTITION_DATE).parquet(staging_path)
        self._index_new_files(txn)
        return storage.read_folder(self.spark, staging_path, self._schema)

    def discard_days_before(self, first_day: date) -> None:
        """Archive all partitions before ``first_day`` by moving them to the discard folder.

        If ``discard_root`` is the output, each partition folder is renamed without reading any rows. Otherwise the
        rows are copied to ``discard_root``.
        """
        if self.discard_root != self.output:
            is_expired = col(PARTITION_DATE) < first_day
            with self.change() as txn:
                if files := changes.collect_file_paths(
                    self.listing().filter(is_expired)
                ):
                    txn.retire(files)
                    self.discard(
                        txn,
                        self.read()
                        .filter(is_expired)
                        .withColumn(DISCARD_REASON, lit("outdated")),
                    )
            return

        cutoff_ymd = first_day.timetuple()[:3]
        with self.change():
            archive_path = storage.run_folder(
                storage.join(self.output, _DISCARDED, _PURGED)
            )
            targets = {}
            for name in storage.list_names(self.spark, self.path):
                date_match = re.fullmatch(
                    rf"{PARTITION_DATE}=([-+]?\d+)-(\d\d)-(\d\d)", name
                )
                if date_match and tuple(map(int, date_match.groups())) < cutoff_ymd:
                    targets[storage.join(self.path, name)] = storage.join(
                        archive_path, name
                    )
            storage.move_all(self.spark, targets)

    def listing(self) -> DataFrame:
        """List each data file with its ``length`` and ``partition_date``, without opening it."""
        with storage.limit_listing_parallelism(self.spark):
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files_df = reader.load([self.path] if self.exists() else [])
        day_col = (
            regexp_extract("path", f"/{PARTITION_DATE}=([^/]+)/[^/]+$", 1)
            .try_cast("date")
            .alias(PARTITION_DATE)
        )
        return files_df.select(
            col("_metadata.file_path").alias(changes.FILE), "length", day_col
        )

    def _limits(self) -> DataFrame:
        schema = StructType([*self.key_schema]).add(CUTOFF, "timestamp")
        return storage.read_folder(
            self.spark, storage.join(self.output, _TAKEDOWNS), schema
        )

    def _index_new_files(self, txn: Transaction) -> None:
        if self.key_index.exists() and storage.list_names(
            self.spark, txn.path(_CURATED)
        ):
            self.key_index.add(
                txn, storage.read_folder(self.spark, txn.path(_CURATED), self._schema)
            )

    def _write(self, rows: DataFrame, folder: str) -> None:
        output_df = self.with_day(rows).withColumn(TEXT_LENGTH, length(self.roles.text))
        write_by_day_and_key(
            output_df, folder, PARTITION_DATE, self.roles.key, self.rows_per_file
        )
