"""Upsert a batch into the curated table. New reviews are appended, and only files with removed rows are rewritten."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from reviewsieve.feed import PARTITION_DATE
from reviewsieve.functions.columns import null_safe_not_equal
from reviewsieve.operators.matching import MergeRule, get_date_range, resolve_version
from reviewsieve.operators.sifting import split_by_keys
from reviewsieve.operators.versions import join_on_key, latest_per_key, version_struct
from reviewsieve.sources.changes import (
    FILE,
    FILE_ID,
    POSITION,
    Transaction,
    file_id,
    has_file_id,
    in_files,
)
from reviewsieve.sources.storage import (
    ScratchSpace,
    estimated_bytes,
    balanced_file_splits,
)
from reviewsieve.sources.table import CuratedTable

# Below this table size, a full scan is faster than file pruning.
SMALL_TABLE_BYTES = 64 * 1024**2
# Scanning all keys of a table costs about as much as merging a batch that is this fraction of the table's size.
INDEX_BELOW_SHARE = 1 / 8


class MergeDiscards(NamedTuple):
    """Rows discarded by a merge.

    ``refused`` holds incoming rows rejected because of a stored row or a takedown. ``displaced`` holds the stored
    rows that were superseded.
    """

    refused: DataFrame
    displaced: DataFrame


def merge_batch(
    table: CuratedTable, batch: DataFrame, rule: MergeRule = MergeRule.INCOMING
) -> None:
    """Upsert ``batch`` so that each of its keys has exactly one row across all partitions of the table.

    The batch is deduplicated to the latest version per key, which is skipped if it was taken down. Rows with other
    keys are unaffected. The table is created if needed. Merging the same batch again, or an empty one, rewrites nothing.
    """
    latest_df = latest_per_key(batch.select(*table.columns), table.roles)
    with balanced_file_splits(table.spark), ScratchSpace(
        table.spark
    ) as scratch, table.change() as txn:
        stage_merge(
            txn,
            scratch,
            table,
            scratch.save(latest_df) if table.exists() else latest_df,
            rule,
        )


def stage_merge(
    txn: Transaction,
    scratch: ScratchSpace,
    table: CuratedTable,
    incoming_df: DataFrame,
    rule: MergeRule,
) -> MergeDiscards:
    """Stage a merge in an open transaction. ``incoming_df`` must be materialized and have one row per key.

    Rows are read only from files that contain a batch key. If the table is much larger than the batch, a key index
    locates those files, so the table's keys are not shuffled and an insert-only batch opens no data files.
    """
    roles, key = table.roles, list(table.roles.key)
    stored_df, (incoming_df, taken_down_df) = (
        table.read_with_positions(),
        table.split_taken_down(incoming_df),
    )
    matched_df = (
        find_stored_versions(table, stored_df, incoming_df, scratch)
        if table.exists()
        else None
    )
    if matched_df is None:
        table.add(txn, incoming_df)
        return MergeDiscards(taken_down_df, incoming_df.select(*table.columns).limit(0))

    # Compute one decision per key and file: the key's row count in that file, and which row to retain, if any.
    version = version_struct(table.columns, roles)
    latest_in_file = col("_best")
    retained_position = col("_stays")
    file_versions_df = matched_df.groupBy(*key, FILE).agg(
        F.max(struct(version.alias("stored"), POSITION)).alias("_best"),
        count("*").alias("_rows"),
    )
    file_versions_df = file_versions_df.withColumn(
        "_leads", latest_in_file == F.max(latest_in_file).over(Window.partitionBy(*key))
    )
    joined_df = join_on_key(
        file_versions_df.select("*", "_best.*"),
        incoming_df.select(*key, version.alias("incoming")),
        key,
    )
    is_retained = col("_leads") & ~null_safe_not_equal(
        resolve_version(rule, roles), "stored"
    )
    needs_rewrite = retained_position.isNull() | (col("_rows") > 1)
    decisions_df, metrics = scratch.save_and_measure(
        joined_df.select(
            *key, FILE, "_rows", when(is_retained, col(POSITION)).alias("_stays")
        ),
        losing=collect_set(when(needs_rewrite, col(FILE))),
    )

    txn.retire(metrics["losing"])
    rewrite_df = stored_df.filter(in_files(metrics["losing"])).select("*", file_id())
    rewrite_keys_df = decisions_df.filter(needs_rewrite).select(
        *key, file_id(), retained_position
    )
    retained_keys_df = decisions_df.filter(retained_position.isNotNull())
    superseded_df, remaining_df = split_by_keys(
        rewrite_df,
        rewrite_keys_df,
        [*key, FILE_ID],
        scratch,
        null_safe_not_equal(POSITION, retained_position),
    )
    rejected_df, accepted_df = split_by_keys(
        incoming_df, retained_keys_df.select(*key), key, scratch
    )
    table.add(
        txn,
        remaining_df.select(*table.columns).union(accepted_df.select(*table.columns)),
    )
    return MergeDiscards(
        rejected_df.union(taken_down_df), superseded_df.select(*table.columns)
    )


def merge_within_day_range(table: CuratedTable, batch: DataFrame) -> None:
    """Upsert ``batch``, reading only the partitions between its first and last publication date.

    Every matching stored row is updated with the batch's values, and unmatched batch rows are inserted. This partition
    pruning suits feeds whose reviews never change date. In other feeds, a review is duplicated if its existing row is
    outside the range or undated.
    """
    roles, key = table.roles, list(table.roles.key)
    with ScratchSpace(table.spark) as scratch, table.change() as txn:
        accepted_df, _ = table.split_taken_down(
            latest_per_key(batch.select(*table.columns), roles)
        )
        incoming_df = scratch.save(accepted_df)
        bounds = (
            get_date_range(incoming_df, roles)
            .select(unix_date("first_day"), unix_date("last_day"))
            .first()
        )
        first_day, last_day = (
            date_from_unix_date(lit(day).cast("int")) for day in bounds
        )
        stored_df = table.read_with_positions().filter(
            col(PARTITION_DATE).between(first_day, last_day)
        )
        matched_df = find_rows_by_keys(stored_df, incoming_df, key, scratch)
        if matched_df is None:
            table.add(txn, incoming_df)
            return

        # Count per key and file to avoid skew: a hot key's duplicates stay out of the join and are spread across tasks.
        counts_df = (
            matched_df.groupBy(*key, FILE)
            .agg(count("*").cast("int").alias("_copies"))
            .drop(FILE)
        )
        copies = explode(array_repeat(lit(0), coalesce("_copies", lit(1))))
        upserts_df = (
            join_on_key(incoming_df, counts_df, key, "left")
            .select(*table.columns, copies)
            .select(*table.columns)
        )
        table.add(
            txn,
            txn.take_out(stored_df, matched_df)
            .select(*table.columns)
            .union(upserts_df),
        )


def find_rows_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, key: list[str], scratch: ScratchSpace
) -> DataFrame | None:
    """Return a materialized copy of the rows matching ``keys_df``, or None if there are none.

    ``stored_df`` must have the ``with_position`` columns. Stored keys are deduplicated per file before the key lookup,
    and full rows are then joined on both key and file. This spreads a hot key over as many tasks as it has files.
    """
    matched_df = _read_rows_at_locations(
        stored_df, _scan_key_locations(stored_df, keys_df, key), scratch
    )
    return None if matched_df is None else scratch.save(matched_df)


def locate_keys(table: CuratedTable, batch: DataFrame) -> DataFrame:
    """Return each key of ``batch`` with its partition count (``stored_days``), ``first_day`` and ``last_day``.

    Uses the file listing and the key index, which is built if needed. Undated rows count as one partition.
    """
    key = list(table.roles.key)
    scratch = ScratchSpace(table.spark)
    keys_df = scratch.save(batch.select(*key).distinct())
    table.require_complete()
    if not table.key_index.exists():
        table.index_keys()
    with table.key_index.places(keys_df) as locations_df:
        key_stats_df = (
            locations_df.join(table.listing().select(file_id()), FILE_ID, "left_semi")
            .groupBy(*key)
            .agg(
                count_distinct(struct(PARTITION_DATE)).alias("stored_days"),
                F.min(PARTITION_DATE).alias("first_day"),
                F.max(PARTITION_DATE).alias("last_day"),
            )
        )
        return scratch.save(
            join_on_key(keys_df, key_stats_df, key, "left").fillna(0, "stored_days")
        )


def find_stored_versions(
    table: CuratedTable,
    stored_df: DataFrame,
    incoming_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Return the stored rows whose key is in ``incoming_df``, or None if the result is already known to be empty."""
    key = list(table.roles.key)
    index = table.key_index
    if not index.exists():
        table_bytes = estimated_bytes(stored_df.select(*table.columns))
        if table_bytes < SMALL_TABLE_BYTES:
            return split_by_keys(stored_df, incoming_df.select(*key), key, scratch)[0]
        if table_bytes * INDEX_BELOW_SHARE < estimated_bytes(incoming_df):
            return _read_rows_at_locations(
                stored_df, _scan_key_locations(stored_df, incoming_df, key), scratch
            )
    if index.needs_building():
        table.index_keys()
    with index.places(incoming_df) as locations_df:
        return _read_rows_at_locations(
            stored_df, locations_df.select(*key, FILE_ID), scratch
        )


def _scan_key_locations(
    stored_df: DataFrame, keys_df: DataFrame, key: list[str]
) -> DataFrame:
    return join_on_key(
        stored_df.select(*key, file_id()).distinct(),
        keys_df.select(*key),
        key,
        "left_semi",
    )


def _read_rows_at_locations(
    stored_df: DataFrame, locations_df: DataFrame, scratch: ScratchSpace
) -> DataFrame | None:
    """Return the stored rows matching the (key, file ID) pairs in ``locations_df``, or None if it is empty."""
    locations_df, metrics = scratch.save_and_measure(
        locations_df, files=collect_set(FILE_ID)
    )
    if not metrics["files"]:
        return None
    pruned_df = stored_df.filter(has_file_id(metrics["files"])).select("*", file_id())
    return split_by_keys(pruned_df, locations_df, locations_df.columns, scratch)[
        0
    ].drop(FILE_ID)
