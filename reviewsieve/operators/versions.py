"""Deduplicate reviews to their latest version and build their version history.

Versions are ordered by publication time, then text in code point order, then rating; null is lowest and NaN
highest. This is a total order, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reviewsieve.feed import REVIEW_ROLES, UPLOADED_AT, ColumnRoles
from reviewsieve.functions.columns import all_of, any_null, null_safe_not_equal
from reviewsieve.functions.dates import period_number
from reviewsieve.sources.storage import ScratchSpace

_SLICE_SECONDS = 60
_NUM_SALTS = 256


def version_struct(columns: list[str], roles: ColumnRoles = REVIEW_ROLES) -> Column:
    """Return a row's non-key values as a struct that sorts in version order."""
    return struct(*roles.version_columns(columns))


def latest_per_key(
    df: DataFrame, roles: ColumnRoles = REVIEW_ROLES, count_as: str | None = None
) -> DataFrame:
    """Return the latest row for each key, with the key's input row count in ``count_as`` if given.

    This uses an aggregation, so each task shuffles one row per key regardless of the number of duplicates.
    """
    count_cols = [count_as] if count_as else []
    value_cols = roles.version_columns(df.columns)
    latest = df.groupBy(*roles.key).agg(
        F.max(version_struct(df.columns, roles)).alias("_latest"),
        *(count("*").alias(name) for name in count_cols),
    )
    return latest.select(
        *(col("_latest")[n].alias(n) if n in value_cols else n for n in df.columns),
        *count_cols,
    )


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *also: Column,
) -> DataFrame:
    """Join on the ``key`` columns with null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_other_{name}" for name in key}
    condition = all_of(
        [
            *(
                col(name).eqNullSafe(col(alias))
                for name, alias in right_aliases.items()
            ),
            *also,
        ]
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Apply ``join_on_key`` with salting to handle key skew in ``skewed_df``, which is read twice.

    The salt is a hash of ``salt_by``. Each ``lookup_df`` row is replicated only for the salts that occur for its key.
    """
    salted = skewed_df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_NUM_SALTS)))
    replicated = join_on_key(salted.select(*key, "_salt").distinct(), lookup_df, key)
    return join_on_key(salted, replicated, [*key, "_salt"], how).drop("_salt")


def version_history(
    uploads: DataFrame, roles: ColumnRoles = REVIEW_ROLES, crowded_above: int = 50_000
) -> DataFrame:
    """Return every review version that has a non-null key and time, along with its validity interval.

    A version is a distinct publication time for a key. Adds ``version_no``, ``valid_to``, ``text_changed``,
    ``rating_changed`` and ``first_uploaded_at``.

    Partitioning the window by key alone would put a heavily edited review into a single task. A hot key, with more
    than ``crowded_above`` rows, is therefore split into one-minute slices that are numbered separately and joined
    with boundary values from the preceding and following slices. Any other key is a single slice.
    """
    key, time_col = list(roles.key), roles.time
    valid_rows = uploads.filter(~any_null([*key, time_col]))
    skew_flags = valid_rows.groupBy(*key).agg(
        (count("*") > crowded_above).alias("is_crowded")
    )
    hot_keys = ScratchSpace(uploads.sparkSession).save(skew_flags.filter("is_crowded"))
    slice_number = when(
        col("is_crowded"), period_number(time_col, _SLICE_SECONDS)
    ).otherwise(0)

    def slice_versions(df: DataFrame) -> DataFrame:
        return (
            _deduplicate_versions(df, roles)
            .join(hot_keys, key, "left")
            .withColumn("slice", slice_number)
        )

    boundaries = _get_slice_boundaries(
        slice_versions(valid_rows.join(hot_keys, key, "left_semi")), roles
    )

    slice_window = Window.partitionBy(*key, "slice").orderBy(time_col)
    previous = coalesce(lag("content").over(slice_window), "content_before", "content")
    return (
        slice_versions(valid_rows)
        .join(boundaries, [*key, "slice"], "left")
        .select(
            *key,
            "content.*",
            time_col,
            (coalesce("versions_before", lit(0)) + row_number().over(slice_window))
            .cast("int")
            .alias("version_no"),
            coalesce(lead(time_col).over(slice_window), "time_after").alias("valid_to"),
            null_safe_not_equal(previous[roles.text], col("content")[roles.text]).alias(
                "text_changed"
            ),
            null_safe_not_equal(
                previous[roles.rating], col("content")[roles.rating]
            ).alias("rating_changed"),
            "first_uploaded_at",
        )
    )


def _deduplicate_versions(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    return df.groupBy(*roles.key, roles.time).agg(
        F.max(struct(roles.text, roles.rating)).alias("content"),
        F.min(UPLOADED_AT).alias("first_uploaded_at"),
    )


def _get_slice_boundaries(versions: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each slice's count of earlier versions, the last earlier content, and the next slice's start time."""
    slices = versions.groupBy(*roles.key, "slice").agg(
        count("*").alias("size"),
        F.min(roles.time).alias("opens"),
        max_by("content", roles.time).alias("last"),
    )
    key_window = Window.partitionBy(*roles.key).orderBy("slice")
    return slices.select(
        *roles.key,
        "slice",
        (F.sum("size").over(key_window) - col("size")).alias("versions_before"),
        lag("last").over(key_window).alias("content_before"),
        lead("opens").over(key_window).alias("time_after"),
    )
