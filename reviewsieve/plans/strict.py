"""Strict curation: every raw line is stored exactly once, either in the table or in the discards with a reason.

A run commits its merge, its discards and its list of processed files in one transaction. Later runs skip those files,
so overlapping look-back windows, reruns and replayed batches never lose or duplicate a line. Raw lines are written
only under the table's ``discard_root``, including during staging.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reviewsieve.feed import (
    WORD_RATIO_POLICY,
    DISCARD_REASON,
    MAX_AGE_YEARS,
    PARTITION_DATE,
    SOURCE_FILE,
    SOURCE_FILE_TYPE,
    TEXT_LENGTH,
    UPLOAD_DATE,
    ModerationPolicy,
)
from reviewsieve.functions.columns import (
    null_safe_not_equal,
    empty_dataframe,
    union_all,
)
from reviewsieve.functions.dates import utc_day, years_before
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.moderation import KEPT
from reviewsieve.operators.routing import (
    LINE_ID,
    OUTDATED,
    SUPERSEDED,
    get_latest_lines,
    get_discarded_lines,
    classify_lines,
)
from reviewsieve.plans.merge import stage_merge
from reviewsieve.sources import storage
from reviewsieve.sources.changes import (
    FILE,
    POSITION,
    Transaction,
    in_files,
    with_position,
)
from reviewsieve.sources.partitions import write_by_day
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.table import CuratedTable
from reviewsieve.sources.word_lists import WordList

_DISCARDS = "discarded_lines"
_READ_FILES = "read_files"


@dataclass(frozen=True)
class StrictCuration:
    """A strict curation job, defined by its rules and target table.

    An outdated line is classified as ``superseded`` if the same batch has a newer line for its key. With
    ``outdated_first`` it is classified as ``outdated``, so discard reasons do not depend on batch boundaries.
    """

    table: CuratedTable
    schema: RecordSchema
    word_list: WordList
    as_of: date
    policy: ModerationPolicy = WORD_RATIO_POLICY
    max_age_years: int = MAX_AGE_YEARS
    rule: MergeRule = MergeRule.LATEST
    outdated_first: bool = False

    def curate(
        self, lines_df: DataFrame, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge lines that pass validation, moderation and the age limit, and return all classified lines.

        ``lines_df`` requires ``line`` and ``upload_date``. Lines whose ``source_file`` was processed by an earlier run
        are skipped; pass the source file listing as ``files_df`` to avoid opening those files. A ``line_id`` is
        generated if the column is missing.
        """
        spark = self.table.spark
        with storage.balanced_file_splits(spark), storage.ScratchSpace(
            spark
        ) as scratch, self.table.change() as txn:
            if SOURCE_FILE in lines_df.columns:
                lines_df = self._unread(
                    lines_df,
                    (
                        lines_df.select(SOURCE_FILE).distinct()
                        if files_df is None
                        else files_df
                    ),
                )
            if LINE_ID not in lines_df.columns:
                lines_df = lines_df.withColumn(LINE_ID, monotonically_increasing_id())
            classified_df = storage.write_and_read(
                self._screened(lines_df),
                staged_path(self.table.discard_root),
                "overwrite",
            )
            self._add(txn, scratch, classified_df)
            if SOURCE_FILE in lines_df.columns:
                classified_df.select(SOURCE_FILE).distinct().write.parquet(
                    txn.path(_READ_FILES)
                )
        return classified_df

    def replay(self) -> None:
        """Reprocess lines that failed validation or moderation, after a change to the schema or word list.

        Lines that now pass are removed from the discards and merged like new ones. Replaying is idempotent.
        """
        with storage.ScratchSpace(
            self.table.spark
        ) as scratch, self.table.change() as txn:
            discards_df = with_position(self.discards())
            failed_df = discards_df.filter(col("record").isNull())
            previous_result = struct(DISCARD_REASON, "violations").alias("_earlier")
            reclassified_df = self._screened(
                failed_df.select(
                    "line", UPLOAD_DATE, SOURCE_FILE, FILE, POSITION, previous_result
                )
            )
            reclassified_df = reclassified_df.filter(
                null_safe_not_equal(struct(DISCARD_REASON, "violations"), "_earlier")
            )
            changed_df, metrics = scratch.save_and_measure(
                reclassified_df.drop("_earlier").withColumn(
                    LINE_ID, monotonically_increasing_id()
                ),
                lines=count("*"),
            )
            if metrics["lines"]:
                unchanged_df = txn.take_out(
                    discards_df, changed_df, self.table.discard_root
                ).drop(FILE, POSITION)
                self._add(txn, scratch, changed_df.drop(FILE, POSITION), unchanged_df)

    def discards(self) -> DataFrame:
        """Return all discarded lines, unmodified, with their ``discard_reason``, ``violations`` and source.

        Lines that passed the checks but are superseded or outdated also include their masked ``record``. Table rows
        replaced by a later line have a ``record`` but no raw line or source.
        """
        self.table.require_complete()
        folder = storage.join(self.table.discard_root, _DISCARDS)
        return storage.read_folder(self.table.spark, folder, self._discard_schema())

    def accounts(self) -> DataFrame:
        """Return ``row_count`` and ``stored_characters`` per ``outcome`` and ``publication_day``, from stored data.

        ``bucket`` is ``processed`` or ``discarded``. A line without a record has a null day and is measured by its raw
        length.
        """
        roles, record = self.table.roles, col("record")
        processed_df = self.table.read(with_length=True).select(
            lit("processed"), lit(KEPT), PARTITION_DATE, TEXT_LENGTH
        )
        char_count = length(coalesce(record[roles.text], "line"))
        discarded_df = self.discards().select(
            lit("discarded"), DISCARD_REASON, utc_day(record[roles.time]), char_count
        )
        group_cols = ["bucket", "outcome", "publication_day"]
        grouped = (
            processed_df.union(discarded_df)
            .toDF(*group_cols, "characters")
            .groupBy(*group_cols)
        )
        return grouped.agg(
            count("*").alias("row_count"),
            F.sum("characters").alias("stored_characters"),
        )

    def _screened(self, lines_df: DataFrame) -> DataFrame:
        return classify_lines(
            lines_df, self.schema, self.word_list, self.policy, self.table.roles
        )

    def _add(
        self,
        txn: Transaction,
        scratch: storage.ScratchSpace,
        classified_df: DataFrame,
        *unchanged_dfs: DataFrame,
    ) -> None:
        roles = self.table.roles
        cutoff_date = years_before(self.as_of, self.max_age_years)
        latest_df = scratch.save(
            get_latest_lines(classified_df, self.as_of, self.max_age_years, roles)
        )
        merge_discards = stage_merge(
            txn, scratch, self.table, latest_df.filter(~col("is_outdated")), self.rule
        )

        remaining_df = latest_df.join(
            merge_discards.refused.select(LINE_ID), LINE_ID, "left_anti"
        )
        record = struct(*self.schema.columns).alias("record")
        superseded_df = merge_discards.displaced.select(
            record, lit(SUPERSEDED).alias(DISCARD_REASON)
        )
        discards_df = union_all(
            [get_discarded_lines(classified_df, remaining_df), superseded_df],
            allow_missing=True,
        )
        if self.outdated_first:
            is_outdated = utc_day(col("record")[roles.time]) < cutoff_date
            discards_df = discards_df.withColumn(
                DISCARD_REASON,
                when(is_outdated, OUTDATED).otherwise(col(DISCARD_REASON)),
            )
        schema = self._discard_schema()
        all_discards_df = union_all(
            [empty_dataframe(self.table.spark, schema), discards_df, *unchanged_dfs],
            allow_missing=True,
        )
        write_by_day(
            all_discards_df.select(*schema.names),
            txn.path(_DISCARDS, root=self.table.discard_root),
            UPLOAD_DATE,
        )

    def _unread(self, lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
        """Return the lines from files that have not been processed yet.

        The filter is on file paths, so Spark applies it to the file listing. The paths collected for a batch are
        bounded by the size of that listing.
        """
        spark = self.table.spark
        folder = storage.join(self.table.output, _READ_FILES)
        if not storage.exists(spark, folder):
            return lines_df
        processed_files_df = spark.read.schema(
            f"{SOURCE_FILE} {SOURCE_FILE_TYPE}"
        ).parquet(folder)
        new_files_df = files_df.join(
            processed_files_df, SOURCE_FILE, "left_anti"
        ).select(col(SOURCE_FILE)["uri"])
        return lines_df.filter(
            in_files([row[0] for row in new_files_df.collect()], f"{SOURCE_FILE}.uri")
        )

    def _discard_schema(self) -> StructType:
        return (
            StructType.fromDDL(
                f"line string, {DISCARD_REASON} string, violations array<string>, {LINE_ID} long, "
                f"{SOURCE_FILE} {SOURCE_FILE_TYPE}"
            )
            .add("record", self.schema.struct)
            .add(UPLOAD_DATE, "date")
        )


def staged_path(root: str) -> str:
    """Return the staging path where a job stores its last batch in columnar form, with the classification results."""
    return storage.join(root, "staged")
