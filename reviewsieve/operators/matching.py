"""Match a batch against stored reviews to determine the effect of a merge on each key and daily partition."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from reviewsieve.feed import PARTITION_DATE, REVIEW_ROLES, ColumnRoles
from reviewsieve.functions.columns import null_safe_not_equal, total, union_all
from reviewsieve.functions.dates import utc_day
from reviewsieve.operators.versions import join_on_key, version_struct


class MergeRule(Enum):
    """Conflict resolution rule for a key that exists in both the stored data and the batch."""

    INCOMING = "incoming"
    """Keep the incoming row, even if it is older."""

    NEWEST = "newest"
    """Keep the incoming row, unless a stored row was published strictly later."""

    LATEST = "latest"
    """Keep the latest version from either side, so that the result does not depend on batch order."""


def join_with_stored(
    batch: DataFrame, stored: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Return one row per key in ``batch``, with its latest ``incoming`` and ``stored`` versions as structs.

    ``stored`` is null for a new key, and ``stored_rows`` counts the key's stored rows. Both sides are aggregated by key
    before the join. If the batch's keys are small enough to broadcast, Spark pushes the semi join below the aggregate.
    """
    key = list(roles.key)
    version = version_struct(batch.columns, roles)
    latest_stored = stored.groupBy(*key).agg(
        F.max(version).alias("stored"), count("*").alias("stored_rows")
    )
    matched = join_on_key(
        latest_stored, batch.select(*key).distinct(), key, "left_semi"
    )
    return (
        union_all(
            [batch.select(*key, version.alias("incoming")), matched], allow_missing=True
        )
        .groupBy(*key)
        .agg(
            F.max("incoming").alias("incoming"),
            F.max("stored").alias("stored"),
            total("stored_rows").alias("stored_rows"),
        )
    )


def resolve_version(rule: MergeRule, roles: ColumnRoles = REVIEW_ROLES) -> Column:
    """Return the version that ``rule`` selects for each row of ``join_with_stored`` output."""
    if rule is MergeRule.INCOMING:
        return col("incoming")
    if rule is MergeRule.NEWEST:
        return when(_stored_is_newer(roles), col("stored")).otherwise(col("incoming"))
    return greatest("incoming", "stored")


def classify_changes(
    batch: DataFrame, stored: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Classify each key in ``batch`` as ``insert``, ``update``, ``unchanged`` or ``stale``."""
    incoming_at = col("incoming")[roles.time]
    stored_at = col("stored")[roles.time]
    is_stored = col("stored_rows") > 0
    change_kind = (
        when(~is_stored, "insert")
        .when(_stored_is_newer(roles), "stale")
        .when(null_safe_not_equal("incoming", "stored"), "update")
        .otherwise("unchanged")
    )
    return join_with_stored(batch, stored, roles).select(
        *roles.key,
        change_kind.alias("change_kind"),
        incoming_at.alias("incoming_at"),
        stored_at.alias("stored_at"),
        (
            is_stored & null_safe_not_equal(utc_day(incoming_at), utc_day(stored_at))
        ).alias("moves_day"),
    )


def get_date_range(batch: DataFrame, roles: ColumnRoles = REVIEW_ROLES) -> DataFrame:
    """Return one row with the batch's ``first_day`` and ``last_day`` of publication, both null if it has no dates."""
    return batch.agg(
        utc_day(F.min(roles.time)).alias("first_day"),
        utc_day(F.max(roles.time)).alias("last_day"),
    )


def find_affected_partitions(
    batch: DataFrame, stored: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Return the daily partitions that would gain or lose rows if the batch replaced all stored rows for its keys.

    Only keys and timestamps are read, so this is a cheap way to size a merge before running it.
    """
    key, day = list(roles.key), col(PARTITION_DATE)
    incoming = batch.groupBy(*key).agg(F.max(roles.time).alias(roles.time))
    stored_counts = stored.groupBy(*key, utc_day(roles.time).alias(PARTITION_DATE)).agg(
        count("*").alias("held")
    )
    flagged_counts = join_on_key(
        stored_counts, incoming.select(*key, lit(True).alias("in_batch")), key, "left"
    )
    row_changes = flagged_counts.select(
        day, "held", when(col("in_batch"), col("held")).alias("replaced")
    ).unionByName(
        incoming.select(
            utc_day(roles.time).alias(PARTITION_DATE), lit(1).alias("incoming")
        ),
        allowMissingColumns=True,
    )
    partition_stats = row_changes.groupBy(day).agg(
        total("held").alias("rows_before"),
        total("replaced").alias("rows_replaced"),
        total("incoming").alias("rows_incoming"),
    )
    date_range = (
        get_date_range(incoming, roles).select(struct("first_day", "last_day")).scalar()
    )
    return partition_stats.filter(
        (col("rows_replaced") > 0) | (col("rows_incoming") > 0)
    ).select(
        "*",
        (col("rows_before") - col("rows_replaced") + col("rows_incoming")).alias(
            "rows_after"
        ),
        coalesce(
            day.between(date_range["first_day"], date_range["last_day"]), lit(False)
        ).alias("in_batch_range"),
    )


def _stored_is_newer(roles: ColumnRoles) -> Column:
    if roles.time in roles.key:
        return lit(False)
    stored_at = col("stored")[roles.time]
    incoming_at = col("incoming")[roles.time]
    return coalesce(stored_at > incoming_at, stored_at.isNotNull())
