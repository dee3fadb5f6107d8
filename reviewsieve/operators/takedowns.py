"""Apply takedown requests to review versions.

Each request contains the key columns. If ``published_before`` is set, only earlier and undated versions are taken down,
so later edits remain visible. Otherwise the request applies to all versions, including future ones.
If a key has multiple requests, the latest cutoff applies. Key matching is null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros
from pyspark.sql.types import StructType

from reviewsieve.feed import ColumnRoles
from reviewsieve.operators.versions import join_on_key

PUBLISHED_BEFORE = "published_before"
CUTOFF = "_limit"

# Sentinel in epoch microseconds (about 146,000 years): later than any publication, but within Parquet's range.
_NO_CUTOFF = 2**62


def get_takedown_cutoffs(requests_df: DataFrame, key_schema: StructType) -> DataFrame:
    """Return one row per requested key, cast to ``key_schema``, with its exclusive takedown ``CUTOFF``."""
    far_future = timestamp_micros(lit(_NO_CUTOFF))
    cutoff = (
        coalesce(PUBLISHED_BEFORE, far_future)
        if PUBLISHED_BEFORE in requests_df.columns
        else far_future
    )
    key_columns = (
        col(field.name).cast(field.dataType).alias(field.name) for field in key_schema
    )
    return requests_df.groupBy(*key_columns).agg(F.max(cutoff).alias(CUTOFF))


def is_taken_down(roles: ColumnRoles) -> Column:
    """Return a predicate for taken-down versions. Each version must be joined to its key's ``CUTOFF``."""
    return coalesce(col(roles.time) < col(CUTOFF), lit(True))


def split_by_takedown(
    versions_df: DataFrame, cutoffs_df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame]:
    """Split versions into retained and taken-down DataFrames. Assumes few versions per key."""
    retained_df, taken_down_df = (
        join_on_key(versions_df, cutoffs_df, roles.key, how, is_taken_down(roles))
        for how in ("anti", "semi")
    )
    return retained_df, taken_down_df
