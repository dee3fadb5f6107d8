"""The restaurant summary: review count, mean rating, mean length and review ages within an age limit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from reviewsieve.feed import (
    MAX_AGE_YEARS,
    PARTITION_DATE,
    REVIEW_ROLES,
    TEXT_LENGTH,
    ColumnRoles,
)
from reviewsieve.functions.dates import age_days, utc_day, years_before

METRIC_COLUMNS = (
    "review_count",
    "average_rating",
    "average_length",
    "oldest_age",
    "newest_age",
    "average_age",
)
# The merge function for each partial aggregate column.
PARTIAL_AGGREGATES = {
    **dict.fromkeys(
        ("reviews", "ratings", "rating_sum", "texts", "length_sum", "day_sum"), F.sum
    ),
    "first_day": F.min,
    "last_day": F.max,
}


def publication_day(df: DataFrame, roles: ColumnRoles = REVIEW_ROLES) -> Column:
    """Return the publication date, using the partition column if present to enable partition pruning."""
    return col(PARTITION_DATE) if PARTITION_DATE in df.columns else utc_day(roles.time)


def review_length(df: DataFrame, roles: ColumnRoles = REVIEW_ROLES) -> Column:
    """Return the review length, using the precomputed column if present to avoid reading the text."""
    return col(TEXT_LENGTH) if TEXT_LENGTH in df.columns else F.length(roles.text)


def filter_by_age(
    df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Keep rows published at most ``years`` calendar years before ``as_of``, including future but not undated rows."""
    cutoff_date = years_before(as_of, years)
    if PARTITION_DATE in df.columns:
        return df.filter(col(PARTITION_DATE) >= cutoff_date)
    # Compare against a timestamp literal so that the predicate is pushed down to the file scan.
    return df.filter(
        col(roles.time) >= lit(f"{cutoff_date}T00:00:00Z").cast("timestamp")
    )


def with_age_status(
    df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Add ``age_days`` and a ``status`` of ``current``, ``outdated`` or ``undated``."""
    day = publication_day(df, roles)
    return df.withColumns(
        {"age_days": age_days(day, as_of), "status": age_status(day, as_of, years)}
    )


def age_status(day: Column, as_of: date, years: int = MAX_AGE_YEARS) -> Column:
    return (
        when(day.isNull(), "undated")
        .when(day < years_before(as_of, years), "outdated")
        .otherwise("current")
    )


def summarise(
    df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Compute metrics for each entity with a review within the age limit. Null entity IDs form their own group.

    Averages ignore nulls and are not rounded. Ages are in calendar days and negative for future reviews.
    """
    age = age_days(publication_day(df, roles), as_of)
    return (
        filter_by_age(df, as_of, years, roles)
        .groupBy(roles.entity)
        .agg(
            count("*").alias("review_count"),
            avg(roles.rating).alias("average_rating"),
            avg(review_length(df, roles)).alias("average_length"),
            F.max(age).alias("oldest_age"),
            F.min(age).alias("newest_age"),
            avg(age).alias("average_age"),
        )
    )


def partial_aggregates(day: Column, rating: Column, length: Column) -> list[Column]:
    """Return partial aggregates that ``aggregate_metrics_from_partials`` can merge across any set of groups."""
    return [
        count("*").alias("reviews"),
        count(rating).alias("ratings"),
        F.sum(rating).alias("rating_sum"),
        count(length).alias("texts"),
        F.sum(length).alias("length_sum"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.sum(unix_date(day)).alias("day_sum"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that merge the ``partial_aggregates`` of multiple groups."""
    return [merge_fn(name).alias(name) for name, merge_fn in PARTIAL_AGGREGATES.items()]


def aggregate_metrics_from_partials(as_of: date | Column) -> list[Column]:
    """Return expressions that merge ``partial_aggregates`` into the final summary metrics."""
    return metrics_from_totals(
        as_of, {name: merge_fn(name) for name, merge_fn in PARTIAL_AGGREGATES.items()}
    )


def metrics_from_totals(
    as_of: date | Column, totals: Mapping[str, Column] | DataFrame
) -> list[Column]:
    """Derive the summary metrics from an entity's fully merged ``partial_aggregates``."""
    review_count = totals["reviews"]
    return [
        review_count.alias("review_count"),
        try_divide(totals["rating_sum"], totals["ratings"]).alias("average_rating"),
        try_divide(totals["length_sum"], totals["texts"]).alias("average_length"),
        age_days(totals["first_day"], as_of).alias("oldest_age"),
        age_days(totals["last_day"], as_of).alias("newest_age"),
        try_divide(
            review_count * unix_date(lit(as_of)) - totals["day_sum"], review_count
        ).alias("average_age"),
    ]


def summarise_windows(
    df: DataFrame,
    windows: Sequence[tuple[date, int]],
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Compute the ``summarise`` metrics for multiple ``(processing_date, max_years)`` windows in a single pass.

    The window start dates define a few date buckets. Reviews are pre-aggregated by entity and bucket, and only
    the partial aggregates are replicated for each window that contains them.
    """
    start_dates = {window: years_before(*window) for window in windows}
    day = publication_day(df, roles)
    date_bucket = coalesce(
        *(
            when(day >= start, lit(start))
            for start in sorted(set(start_dates.values()), reverse=True)
        )
    )
    partials_df = (
        filter_by_age(df, *min(start_dates, key=start_dates.get), roles)
        .groupBy(roles.entity, date_bucket.alias("band"))
        .agg(*partial_aggregates(day, col(roles.rating), review_length(df, roles)))
    )
    window_structs = [
        struct(
            lit(as_of).alias("processing_date"),
            lit(years).alias("max_years"),
            lit(start).alias("opens"),
        )
        for (as_of, years), start in start_dates.items()
    ]
    return (
        partials_df.select("*", inline(array(*window_structs)))
        .filter(col("band") >= col("opens"))
        .groupBy("processing_date", "max_years", roles.entity)
        .agg(*aggregate_metrics_from_partials(col("processing_date")))
    )


def to_records(summary_df: DataFrame) -> DataFrame:
    """Convert a summary to the published schema, with camel-case field names and the ages nested in ``reviewAge``."""
    ages = struct(
        col("oldest_age").alias("oldest"),
        col("newest_age").alias("newest"),
        col("average_age").alias("average"),
    )
    return summary_df.select(
        *(name for name in summary_df.columns if name not in METRIC_COLUMNS),
        col("review_count").alias("reviewCount"),
        col("average_rating").alias("averageRating"),
        col("average_length").alias("averageReviewLength"),
        ages.alias("reviewAge"),
    )


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert published records back to the flat summary schema. This is the inverse of ``to_records``."""
    published_columns = (
        "reviewCount",
        "averageRating",
        "averageReviewLength",
        "reviewAge",
    )
    field_paths = (
        *published_columns[:3],
        "reviewAge.oldest",
        "reviewAge.newest",
        "reviewAge.average",
    )
    return records_df.select(
        *(name for name in records_df.columns if name not in published_columns),
        *(col(path).alias(metric) for path, metric in zip(field_paths, METRIC_COLUMNS)),
    )
