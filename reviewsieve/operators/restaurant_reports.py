"""Restaurant reports that complement the daily summary: trends, rankings and rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    month,
    percentile_approx,
    quarter,
    substring_index,
    trunc,
    try_divide,
    when,
)

from reviewsieve.feed import MAX_AGE_YEARS, REVIEW_ROLES, UPLOADED_AT, ColumnRoles
from reviewsieve.functions.columns import valid_rating_or_null
from reviewsieve.functions.dates import age_days, utc_day, years_before
from reviewsieve.operators.summary import (
    aggregate_metrics_from_partials,
    publication_day,
    review_length,
    partial_aggregates,
    filter_by_age,
)
from reviewsieve.operators.validation import conform_to_schema
from reviewsieve.operators.versions import latest_per_key, version_struct
from reviewsieve.sources.schema import RecordSchema


def top_n_rows(df: DataFrame, order_by: list[str | Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in sort order, numbered as ``row_no``. Each task emits only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("row_no")
    return df.orderBy(*order_by).limit(limit).select(row_number, "*")


def preview(
    df: DataFrame, limit: int = 100, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Return the first ``limit`` rows ordered by key, then version, with nulls first."""
    return top_n_rows(df, [*roles.key, *roles.version_columns(df.columns)], limit)


def top_rated(
    df: DataFrame,
    as_of: date,
    limit: int = 100,
    min_reviews: int = 10,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Return the top-rated entities that have at least ``min_reviews`` current reviews with valid ratings.

    Averages are compared at six decimal places so that floating-point summation order cannot affect the ranking.
    """
    # Filtering by age before deduplication is safe: a key's latest row is recent if and only if any of its rows is.
    latest_df = latest_per_key(
        filter_by_age(df.filter(col(roles.entity) > 0), as_of, years, roles), roles
    )
    metrics_df = (
        latest_df.filter(valid_rating_or_null(roles.rating).isNotNull())
        .groupBy(roles.entity)
        .agg(
            count("*").alias("review_count"),
            avg(roles.rating).alias("average_rating"),
            age_days(utc_day(F.max(roles.time)), as_of).alias("newest_age"),
        )
        .filter(col("review_count") >= min_reviews)
    )
    return top_n_rows(
        metrics_df,
        [F.round("average_rating", 6).desc(), desc("review_count"), roles.entity],
        limit,
    )


def monthly_metrics(
    df: DataFrame, rolling_months: int = 12, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Compute count, average rating and length, and rolling count and rating per entity and publication month.

    The rolling window runs over monthly aggregates, so its size does not depend on an entity's review volume.
    """
    day = publication_day(df, roles)
    rating = valid_rating_or_null(roles.rating)
    monthly_df = (
        df.filter(col(roles.time).isNotNull())
        .groupBy(roles.entity, trunc(day, "month").alias("month_start"))
        .agg(
            count("*").alias("review_count"),
            count(rating).alias("ratings"),
            F.sum(rating).alias("rating_sum"),
            avg(review_length(df, roles)).alias("average_length"),
        )
    )
    month_number = F.year("month_start") * 12 + month("month_start")
    rolling_window = (
        Window.partitionBy(roles.entity)
        .orderBy(month_number)
        .rangeBetween(1 - rolling_months, 0)
    )
    return monthly_df.select(
        roles.entity,
        "month_start",
        "review_count",
        try_divide("rating_sum", "ratings").alias("average_rating"),
        "average_length",
        F.sum("review_count").over(rolling_window).alias("rolling_count"),
        try_divide(
            F.sum("rating_sum").over(rolling_window),
            F.sum("ratings").over(rolling_window),
        ).alias("rolling_rating"),
    )


def overview(
    df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Roll up metrics across all entities by quarter (``2023-Q4``), by year (``2023``) and overall (``all``).

    Reviews are pre-aggregated by quarter and entity; only the partial aggregates are exploded for each level.
    """
    day = publication_day(df, roles)
    quarterly_df = (
        filter_by_age(df, as_of, years, roles)
        .groupBy(F.year(day).alias("year"), quarter(day).alias("quarter"), roles.entity)
        .agg(
            *partial_aggregates(
                day, valid_rating_or_null(roles.rating), review_length(df, roles)
            )
        )
    )
    year = col("year").cast("string")
    periods = array(
        concat(year, lit("-Q"), col("quarter").cast("string")), year, lit("all")
    )
    return (
        quarterly_df.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            count_distinct(roles.entity).alias("restaurant_count"),
            *aggregate_metrics_from_partials(as_of),
        )
    )


def length_quantiles(
    df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    accuracy: int = 1000,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Estimate p50, p90 and p99 review length and median age per entity, with rank error at most ``1 / accuracy``."""
    length_percentiles = percentile_approx(
        review_length(df, roles), [0.5, 0.9, 0.99], accuracy
    )
    return (
        filter_by_age(df, as_of, years, roles)
        .groupBy(roles.entity)
        .agg(
            count("*").alias("review_count"),
            *(
                length_percentiles[index].alias(f"length_p{percent}")
                for index, percent in enumerate((50, 90, 99))
            ),
            percentile_approx(
                age_days(publication_day(df, roles), as_of), 0.5, accuracy
            ).alias("age_p50"),
        )
    )


def summary_changes(
    uploads_df: DataFrame,
    before: date,
    after: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Compare each entity's review count and rating on two processing dates, and count added and removed keys.

    The latest versions for both dates are computed in a single aggregation over the uploads.
    """
    version = version_struct([roles.time, roles.text, roles.rating], roles)
    upload_day = utc_day(UPLOADED_AT)

    def get_latest_version(as_of: date) -> Column:
        is_recent = utc_day(roles.time) >= years_before(as_of, years)
        return F.max(when((upload_day <= as_of) & is_recent, version))

    snapshots_df = uploads_df.groupBy(*roles.key).agg(
        get_latest_version(before).alias("before"),
        get_latest_version(after).alias("after"),
    )
    present_before = col("before").isNotNull()
    present_after = col("after").isNotNull()
    return (
        snapshots_df.filter(present_before | present_after)
        .groupBy(roles.entity)
        .agg(
            count("before").alias("count_before"),
            count("after").alias("count_after"),
            avg(valid_rating_or_null(f"before.{roles.rating}")).alias("rating_before"),
            avg(valid_rating_or_null(f"after.{roles.rating}")).alias("rating_after"),
            count_if(present_after & ~present_before).alias("keys_entered"),
            count_if(present_before & ~present_after).alias("keys_left"),
        )
    )


def compare_curations(
    lenient_df: DataFrame, strict_df: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Compare counts, ratings and unmatched keys per entity between two curated datasets with one row per key."""
    tagged_dfs = [
        df.select(
            *roles.key,
            lit(True).alias(f"in_{side}"),
            col(roles.rating).alias(f"{side}_rating"),
        )
        for side, df in (("lenient", lenient_df), ("strict", strict_df))
    ]
    combined_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    per_key_df = combined_df.groupBy(*roles.key).agg(
        *(
            F.max(name).alias(name)
            for name in combined_df.columns
            if name not in roles.key
        )
    )
    return per_key_df.groupBy(roles.entity).agg(
        count("in_lenient").alias("lenient_count"),
        count("in_strict").alias("strict_count"),
        avg("lenient_rating").alias("lenient_rating"),
        avg("strict_rating").alias("strict_rating"),
        count_if(isnull("in_strict")).alias("lenient_only_keys"),
        count_if(isnull("in_lenient")).alias("strict_only_keys"),
    )


def summary_violations(
    records_df: DataFrame, schema: RecordSchema, entity: str
) -> DataFrame:
    """Return one row per summary record and ``field_name`` that violates ``schema`` even after rounding."""
    violations_df = conform_to_schema(records_df, schema).select(
        entity, "reviewCount", explode("violations").alias("violation")
    )
    return violations_df.select(
        entity,
        substring_index("violation", ":", 1).alias("field_name"),
        col("reviewCount").alias("review_count"),
    )
