"""Maintenance jobs for the curated table. Each job rewrites only the affected files and archives removed rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StringType

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    DISCARD_REASON,
    MAX_AGE_YEARS,
    PARTITION_DATE,
    ModerationPolicy,
)
from reviewsieve.functions.columns import row_hash, total
from reviewsieve.functions.dates import years_before
from reviewsieve.operators.moderation import is_accepted, moderate
from reviewsieve.operators.takedowns import is_taken_down, get_takedown_cutoffs
from reviewsieve.operators.versions import join_on_key, salted_join, version_struct
from reviewsieve.plans.merge import find_rows_by_keys, find_stored_versions
from reviewsieve.sources.changes import (
    FILE,
    POSITION,
    Transaction,
    collect_file_paths,
    in_files,
    with_position,
)
from reviewsieve.sources.partitions import Day, collect_partition_days, partition_filter
from reviewsieve.sources.storage import ScratchSpace
from reviewsieve.sources.table import CuratedTable
from reviewsieve.sources.word_lists import WordList

# Target file size before compression; review text compresses to about a third of this.
BYTES_PER_FILE = 384 * 1024**2


def purge_outdated(
    table: CuratedTable, as_of: date, years: int = MAX_AGE_YEARS
) -> None:
    """Move partitions past the retention period to the discards without running a Spark job. Undated rows are kept."""
    table.discard_days_before(years_before(as_of, years))


def remoderate(
    table: CuratedTable,
    word_list: WordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
) -> None:
    """Apply a word list to the stored rows: mask new matches and move newly rejected rows to the discards."""
    with ScratchSpace(table.spark) as scratch, table.change() as txn:
        stored_df = table.read_with_positions()
        text_col = table.roles.text
        moderated_df = moderate(stored_df, word_list, policy, text_col)
        edits_df = moderated_df.filter(
            (F.size("hits") > 0) | ~is_accepted()
        ).withColumns(
            {
                text_col: when(is_accepted(), col("masked_text")).otherwise(
                    col(text_col)
                ),
                DISCARD_REASON: when(~is_accepted(), col("verdict")),
            }
        )
        _stage_edits(
            txn,
            scratch,
            table,
            stored_df,
            edits_df.select(*stored_df.columns, DISCARD_REASON),
        )


def repair_duplicate_keys(table: CuratedTable) -> None:
    """Deduplicate across all partitions, keeping the latest row per key and moving the rest to the discards."""
    with ScratchSpace(table.spark) as scratch, table.change() as txn:
        stored_df = table.read_with_positions()
        key = list(table.roles.key)
        duplicate_keys_df = (
            stored_df.groupBy(*key)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > 1)
        )
        duplicates_df = find_rows_by_keys(
            stored_df, scratch.save(duplicate_keys_df.select(*key)), key, scratch
        )
        if duplicates_df is not None:
            latest_position = F.max(
                struct(version_struct(table.columns, table.roles), POSITION)
            )[POSITION].alias(POSITION)
            superseded_df = duplicates_df.join(
                duplicates_df.groupBy(*key).agg(latest_position).select(POSITION),
                POSITION,
                "left_anti",
            )
            _stage_edits(
                txn,
                scratch,
                table,
                stored_df,
                superseded_df.withColumn(DISCARD_REASON, lit("duplicate_key")),
            )


def apply_takedowns(
    table: CuratedTable, requests_df: DataFrame, reason: str = "taken_down"
) -> None:
    """Move the stored rows covered by ``requests_df`` to the discards, using the same key lookup as a merge.

    The requests are persisted so that later merges reject any version they cover. Otherwise, the next look-back
    window or duplicate upload would reinsert the reviews. Reapplying the same requests changes no rows.
    """
    with ScratchSpace(table.spark) as scratch, table.change() as txn:
        stored_df = table.read_with_positions()
        cutoffs_df = scratch.save(get_takedown_cutoffs(requests_df, table.key_schema))
        table.keep_out(txn, cutoffs_df)
        matched_df = (
            find_stored_versions(table, stored_df, cutoffs_df, scratch)
            if table.exists()
            else None
        )
        if matched_df is not None:
            taken_down_df = salted_join(
                matched_df, cutoffs_df, table.roles.key, FILE
            ).filter(is_taken_down(table.roles))
            discarded_df = taken_down_df.select(
                *stored_df.columns, lit(reason).alias(DISCARD_REASON)
            )
            _stage_edits(txn, scratch, table, stored_df, discarded_df)


def key_overlap(table: CuratedTable) -> DataFrame:
    """Return each partition's ``row_count``, ``files`` and key range ``overlap``.

    ``overlap`` is the maximum number of files whose key ranges span the same key, which is how many files an edit to
    a few adjacent keys may rewrite. It grows from 1 because every load adds its own files. Ranges that only share a
    boundary, such as the files of a single hot key, do not count as overlapping.
    """
    key_struct = struct(*table.roles.key)
    per_file = table.read_with_positions().groupBy(PARTITION_DATE, FILE)
    per_file = per_file.agg(
        F.min(key_struct).alias("lowest"),
        F.max(key_struct).alias("highest"),
        count("*").alias("size"),
    )
    boundaries_df = per_file.selectExpr(
        PARTITION_DATE,
        "stack(2, lowest, 1, size, highest, -1, 0L) AS (key, opened, size)",
    )
    open_range_count = F.sum("opened").over(
        Window.partitionBy(PARTITION_DATE).orderBy("key")
    )
    return (
        boundaries_df.withColumn("spanning", open_range_count)
        .groupBy(PARTITION_DATE)
        .agg(
            F.sum("size").alias("row_count"),
            count_if(col("opened") > 0).alias("files"),
            greatest(F.max("spanning"), lit(1)).alias("overlap"),
        )
    )


def recluster(
    table: CuratedTable, most_overlap: int = 3, bytes_per_file: int = BYTES_PER_FILE
) -> set[Day]:
    """Recluster by key the partitions whose ``key_overlap`` exceeds ``most_overlap``, and return their dates.

    Unlike ``compact``, this also rewrites full files. Only the key columns of other partitions are read. The rewritten
    data is verified in the same way as in ``compact``.
    """
    with table.change() as txn:
        days = collect_partition_days(
            key_overlap(table).filter(col("overlap") > max(most_overlap, 1)),
            PARTITION_DATE,
        )
        stats_by_day = _collect_file_stats(
            table.read_with_positions().filter(partition_filter(PARTITION_DATE, days)),
            table,
        )
        _stage_compaction(txn, table, stats_by_day, bytes_per_file)
    return days


def compact(table: CuratedTable, bytes_per_file: int = BYTES_PER_FILE) -> set[Day]:
    """Compact each partition's small files into as few as possible, by key range, and return the affected dates.

    A file is small if it is below half of both ``bytes_per_file`` and the table's rows per file. Other files are left
    unchanged, and those that are large according to the listing are never opened. Row counts and checksums of the
    rewritten data are verified against the original files before any of them is replaced.
    """
    with table.change() as txn:
        candidates_df = table.listing().filter(col("length") < bytes_per_file / 8)
        candidates_df = candidates_df.withColumn(
            "files", count("*").over(Window.partitionBy(PARTITION_DATE))
        ).filter("files > 1")
        small_files_by_day = {}
        file_limits = (table.rows_per_file, bytes_per_file)
        for day, file_stats in _collect_file_stats(
            table.read_with_positions().filter(
                in_files(collect_file_paths(candidates_df))
            ),
            table,
        ).items():
            small_files = {
                path: stats
                for path, stats in file_stats.items()
                if stats.fullness(*file_limits) < 0.5
            }
            if small_files and math.ceil(
                _sum_stats(small_files).fullness(*file_limits)
            ) < len(small_files):
                small_files_by_day[day] = small_files
        _stage_compaction(txn, table, small_files_by_day, bytes_per_file)
    return set(small_files_by_day)


def compact_and_report(
    table: CuratedTable, bytes_per_file: int = BYTES_PER_FILE
) -> DataFrame:
    """Run ``compact`` and return each partition's row, key and character counts, with file counts before and after."""

    def get_file_counts(alias: str) -> DataFrame:
        return table.files().select(
            PARTITION_DATE, col("files").cast("int").alias(alias)
        )

    roles = table.roles
    table.recover()
    before_df = ScratchSpace(table.spark).save(get_file_counts("files_before"))
    compact(table, bytes_per_file)
    after_df = get_file_counts("files_after")
    partition_stats_df = (
        table.read()
        .groupBy(PARTITION_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*roles.key)).alias("key_count"),
            total(length(roles.text)).alias("text_characters"),
        )
    )
    return join_on_key(
        join_on_key(partition_stats_df, before_df, [PARTITION_DATE]),
        after_df,
        [PARTITION_DATE],
    )


class _ContentStats(NamedTuple):
    rows: int
    size: int
    checksum: int

    def fullness(self, rows_per_file: int, bytes_per_file: int) -> float:
        return max(self.rows / rows_per_file, self.size / bytes_per_file)


def _stage_compaction(
    txn: Transaction,
    table: CuratedTable,
    stats_by_day: dict[Day, dict[str, _ContentStats]],
    bytes_per_file: int,
) -> None:
    """Stage a rewrite of the given files into as few as possible per partition. Raise if the rewritten data differs."""
    if not stats_by_day:
        return
    expected_stats = {
        day: _sum_stats(file_stats) for day, file_stats in stats_by_day.items()
    }
    target_file_counts = {
        day: math.ceil(stats.fullness(table.rows_per_file, bytes_per_file))
        for day, stats in expected_stats.items()
    }
    rewritten_df = table.rewrite_days(
        txn,
        target_file_counts,
        [path for file_stats in stats_by_day.values() for path in file_stats],
    )
    if {
        day: _sum_stats(file_stats)
        for day, file_stats in _collect_file_stats(
            with_position(rewritten_df), table
        ).items()
    } != expected_stats:
        raise RuntimeError(
            f"the compacted copy of {table.path} differs from the table, which stays as it was"
        )


def _collect_file_stats(
    df: DataFrame, table: CuratedTable
) -> dict[Day, dict[str, _ContentStats]]:
    """Collect row count, size and checksum per partition and file. Totals are independent of row order and layout."""
    columns = table.columns
    stats_by_day = defaultdict(dict)
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols),
        lit(8 * len(columns)),
    )
    per_file = df.groupBy(col(PARTITION_DATE).cast("string"), FILE)
    checksum = F.sum(row_hash(*columns).cast("decimal(38,0)"))
    for day, path, *stats in per_file.agg(
        count("*"), F.sum(row_bytes), checksum
    ).collect():
        stats_by_day[day][path] = _ContentStats(*map(int, stats))
    return stats_by_day


def _sum_stats(file_stats: dict[str, _ContentStats]) -> _ContentStats:
    return _ContentStats(*map(sum, zip(*file_stats.values())))


def _stage_edits(
    txn: Transaction,
    scratch: ScratchSpace,
    table: CuratedTable,
    stored_df: DataFrame,
    edits_df: DataFrame,
) -> None:
    """Replace the stored row at each edit's position, or move it to the discards if the edit has a discard reason."""
    edits_df, metrics = scratch.save_and_measure(
        edits_df, all=count("*"), discarded=count(DISCARD_REASON)
    )
    is_discarded = col(DISCARD_REASON).isNotNull()
    if metrics["all"]:
        table.add(
            txn,
            txn.take_out(stored_df, edits_df).unionByName(
                edits_df.filter(~is_discarded).drop(DISCARD_REASON)
            ),
        )
    if metrics["discarded"]:
        table.discard(txn, edits_df.filter(is_discarded))
