"""Review aggregates by entity and day that support exact retraction of a review.

Summing doubles loses small terms next to a large one, and a NaN cannot be subtracted back out. Each rating is therefore
stored as a fixed-point integer relative to a power of sixteen, its ``scale``, and each scale is aggregated separately.
All ratings in [1, 16) share one scale. NaN and the infinities are their own scales, so they are simply counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, length, struct

from reviewsieve.feed import ColumnRoles
from reviewsieve.functions.dates import utc_day

_ADDITIVE_COLUMNS = ("reviews", "ratings", "units", "texts", "length_sum")
# Number of representable doubles between consecutive powers of two.
_FIXED_POINT_SCALE = f"{2**52}D"
_IS_FINITE = "abs(rating) < double('inf')"


def share_of(roles: ColumnRoles) -> Column:
    """Return a review's contribution to the summary: a struct of its entity, day, rating and text length."""
    return struct(
        col(roles.entity).alias("entity"),
        utc_day(roles.time).alias("day"),
        col(roles.rating).cast("double").alias("rating"),
        length(roles.text).alias("length"),
    )


def build_deltas(df: DataFrame, added_col: str, retracted_col: str) -> DataFrame:
    """Return signed deltas that add ``added_col`` and retract ``retracted_col``. A null contribution has a null day."""
    contributions = df.selectExpr(
        f"stack(2, 1L, {added_col}, -1L, {retracted_col}) AS (sign, share)"
    ).select("sign", "share.*")
    power = "pow(16, greatest(floor(log2(abs(rating)) / 4), -255))"
    scale = f"CASE WHEN rating IS NULL OR rating = 0 THEN 1 WHEN {_IS_FINITE} THEN {power} ELSE rating END"
    units = f"CASE WHEN rating IS NULL THEN 0 WHEN {_IS_FINITE} THEN bigint(rating / scale * {_FIXED_POINT_SCALE}) ELSE 1 END"
    return contributions.selectExpr("*", f"{scale} AS scale").selectExpr(
        "entity",
        "day",
        "scale",
        "sign AS reviews",
        "if(rating IS NULL, 0, sign) AS ratings",
        f"CAST(sign * {units} AS decimal(38, 0)) AS units",
        "if(length IS NULL, 0, sign) AS texts",
        "sign * coalesce(length, 0) AS length_sum",
    )


def build_histograms(deltas: DataFrame) -> DataFrame:
    """Sum deltas into one row per ``entity`` that still has reviews, with its ``days`` histogram and totals."""
    daily_totals = deltas.groupBy("entity", "day", "scale").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )
    return (
        daily_totals.filter("reviews > 0")
        .groupBy("entity")
        .agg(
            collect_list(struct("day", "scale", *_ADDITIVE_COLUMNS)).alias("days"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS if name != "units"),
            expr(f"sum(double(units) / {_FIXED_POINT_SCALE} * scale)").alias(
                "rating_sum"
            ),
            expr("sum(unix_date(day) * reviews)").alias("day_sum"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def explode_histograms(histograms: DataFrame) -> DataFrame:
    """Expand histograms to one row per entity, day and scale. The inverse of ``build_histograms``."""
    return histograms.select("entity", inline("days"))
