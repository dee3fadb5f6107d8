"""Data quality reports on the producer's feed: files, key uniqueness, redeliveries and arrival lag."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    schema_of_variant,
    struct,
    when,
)

from reviewsieve.feed import REVIEW_ROLES, UPLOAD_DATE, UPLOADED_AT, ColumnRoles
from reviewsieve.functions.columns import (
    any_null,
    any_of,
    text_digest,
    ratio_at_least,
    total,
    union_all,
)
from reviewsieve.functions.dates import utc_day
from reviewsieve.functions.json_values import json_type, with_json_fields
from reviewsieve.operators.validation import MALFORMED, validate_lines
from reviewsieve.operators.versions import join_on_key, salted_join
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.storage import ScratchSpace

UPLOAD_DAY = "upload_day"


def summarise_files(
    records: DataFrame, columns: Sequence[str], roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Report, per ``file_name``, the rows read, the rows with no nulls in ``columns``, and the date range."""
    return records.groupBy("file_name").agg(
        count("*").alias("rows_read"),
        count_if(~any_null(columns)).alias("complete_rows"),
        utc_day(F.min(roles.time)).alias("first_day"),
        utc_day(F.max(roles.time)).alias("last_day"),
    )


def summarise_file_quality(lines: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report, per uploaded file, how many lines fail schema validation and the most common violation."""
    file_key = (UPLOAD_DATE, "file_name")
    violation = col("violation")
    violation_counts = _count_violations(
        validate_lines(lines.select(*file_key, "line"), schema), file_key
    )
    line_count = F.sum("rows_led")
    frequency_order = when(violation.isNotNull(), struct(-col("row_count"), violation))
    return violation_counts.groupBy(*file_key).agg(
        line_count.alias("line_count"),
        total(when(violation == MALFORMED, col("rows_led"))).alias("malformed_lines"),
        total(when(violation != MALFORMED, col("rows_led"))).alias("invalid_lines"),
        (total(when(violation.isNull(), col("rows_led"))) / line_count).alias(
            "valid_share"
        ),
        min_by(violation, frequency_order).alias("top_violation"),
    )


def count_violations_by_day(validated: DataFrame) -> DataFrame:
    """Count validated rows per upload day and violated rule (or ``valid``), with their share of the day's rows."""
    counts = _count_violations(
        validated.withColumn(UPLOAD_DAY, utc_day(UPLOADED_AT)), [UPLOAD_DAY]
    )
    return counts.select(
        UPLOAD_DAY,
        coalesce("violation", lit("valid")).alias("rule_name"),
        "row_count",
        (
            col("row_count") / F.sum("rows_led").over(Window.partitionBy(UPLOAD_DAY))
        ).alias("row_share"),
    )


def _count_violations(validated: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count rows per group and violation (null if valid). ``rows_led`` counts a row only under its first violation."""
    exploded = validated.select(
        *group_columns, posexplode_outer("violations").alias("rank", "violation")
    )
    return exploded.groupBy(*group_columns, "violation").agg(
        count("*").alias("row_count"),
        count_if(coalesce("rank", lit(0)) == 0).alias("rows_led"),
    )


def detect_schema_drift(lines: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report each top-level field and JSON type in well-formed lines, when it was seen, and whether it is declared."""
    fields = with_json_fields(lines.select(UPLOAD_DATE, "line"), "line").select(
        UPLOAD_DATE, explode("json_fields").alias("field_name", "value")
    )
    is_declared = any_of(
        (col("field_name") == field.name)
        & (col("json_type") == field.json_type.replace("integer", "number"))
        for field in schema.fields
    )
    return (
        fields.withColumn("variant_type", schema_of_variant("value"))
        .groupBy("field_name", json_type(col("variant_type")).alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            F.min(UPLOAD_DATE).alias("first_upload"),
            F.max(UPLOAD_DATE).alias("last_upload"),
        )
        .withColumn("declared", is_declared)
    )


def audit_key_uniqueness(df: DataFrame, roles: ColumnRoles = REVIEW_ROLES) -> DataFrame:
    """Return a one-row summary of key uniqueness and duplicate counts. A null date counts as a separate day."""
    day = utc_day(roles.time)
    rows_per_key = col("copies")
    is_multi_day = (F.min(day) != F.max(day)) | count(day).between(1, count("*") - 1)
    key_stats = df.groupBy(*roles.key).agg(
        count("*").alias("copies"), is_multi_day.alias("several_days")
    )
    return key_stats.agg(
        total(rows_per_key).alias("row_count"),
        count("*").alias("key_count"),
        count_if(rows_per_key > 1).alias("repeated_keys"),
        coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
        total(when(any_null(roles.key), rows_per_key)).alias("null_key_rows"),
        count_if("several_days").alias("multi_day_keys"),
        (total(rows_per_key) == count("*")).alias("is_unique"),
    )


def count_redeliveries(
    uploads: DataFrame, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Count new keys, new versions, duplicate rows and out-of-order versions per upload day.

    A version is out of order if a later-published version of its key was first seen strictly earlier. Texts are
    compared by digest and never shuffled. To limit skew from keys sent with every upload, each key is aggregated by
    day first, so its cross-day window partition holds only one row per day.
    """
    key, time_column = list(roles.key), roles.time
    versions = uploads.groupBy(
        *key, time_column, roles.rating, text_digest(roles.text)
    ).agg(F.min(UPLOADED_AT).alias("seen"))
    first_seen = ScratchSpace(uploads.sparkSession).save(
        versions.select(*key, "seen", time_column)
    )

    def max_preceding_time(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    day = utc_day("seen").alias(UPLOAD_DAY)
    cross_day_window = Window.partitionBy(*key).orderBy(UPLOAD_DAY)
    intraday_window = Window.partitionBy(*key, UPLOAD_DAY).orderBy("seen")
    daily_stats = first_seen.groupBy(*key, day).agg(
        count("*").alias("versions"), F.max(time_column).alias("newest")
    )
    daily_stats = daily_stats.withColumns(
        {
            "opens_key": row_number().over(cross_day_window) == 1,
            "earlier_days": max_preceding_time(cross_day_window),
        }
    )
    arrivals = first_seen.groupBy(*key, "seen").agg(
        F.min(time_column).alias("oldest"), F.max(time_column).alias("newest")
    )
    prior_days_max = daily_stats.filter(col("earlier_days").isNotNull()).select(
        *key, UPLOAD_DAY, "earlier_days"
    )
    arrivals = join_on_key(
        arrivals.select("*", day), prior_days_max, [*key, UPLOAD_DAY], "left"
    )
    arrivals = arrivals.withColumn(
        "newest_before", greatest("earlier_days", max_preceding_time(intraday_window))
    )
    late_arrivals = arrivals.filter(col("oldest") < col("newest_before")).select(
        *key, "seen", "newest_before"
    )
    late_versions = salted_join(
        first_seen, late_arrivals, [*key, "seen"], time_column
    ).filter(col(time_column) < col("newest_before"))

    metric_dfs = [
        uploads.select(utc_day(UPLOADED_AT).alias(UPLOAD_DAY), lit(1).alias("rows")),
        daily_stats.select(
            UPLOAD_DAY, col("opens_key").cast("int").alias("keys"), "versions"
        ),
        late_versions.select(day, lit(1).alias("late")),
    ]
    return (
        union_all(metric_dfs, allow_missing=True)
        .groupBy(UPLOAD_DAY)
        .agg(
            total("rows").alias("row_count"),
            total("keys").alias("new_keys"),
            total("versions").alias("new_versions"),
            (total("rows") - total("versions")).alias("repeated_rows"),
            total("late").alias("out_of_order_versions"),
        )
    )


def compute_arrival_lag(
    uploads: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Report, per upload day, the publication days covered and exact percentiles of the arrival lag in days.

    Percentiles come from a histogram with one row per (upload day, publication day), which avoids sorting raw rows.
    """
    histogram = (
        uploads.filter(col(roles.time).isNotNull())
        .groupBy(
            utc_day(UPLOADED_AT).alias(UPLOAD_DAY), utc_day(roles.time).alias("day")
        )
        .agg(count("*").alias("rows"))
        .withColumn("lag", datediff(UPLOAD_DAY, "day"))
    )
    day_window = Window.partitionBy(UPLOAD_DAY)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("rows").over(day_window.orderBy("lag")),
            "in_all": F.sum("rows").over(day_window),
        }
    )

    def lag_percentile(percentile: int) -> Column:
        reaches_percentile = ratio_at_least(
            col("so_far"), col("in_all"), Fraction(percentile, 100)
        )
        return F.min(when(reaches_percentile, col("lag"))).alias(f"lag_p{percentile}")

    return cumulative.groupBy(UPLOAD_DAY).agg(
        F.sum("rows").alias("dated_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("days_touched"),
        total(when(col("lag") < 0, col("rows"))).alias("future_rows"),
        *map(lag_percentile, percentiles),
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.01, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Return the entities that account for at least ``min_share`` of the rows with a non-null entity.

    Counting one narrow column with map-side combining is as cheap as a sketch would be, so the counts are exact.
    """
    counts = (
        df.filter(col(roles.entity).isNotNull())
        .groupBy(roles.entity)
        .agg(count("*").alias("estimated_rows"))
    )
    total_rows = df.agg(count(roles.entity)).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        ratio_at_least(col("estimated_rows"), col("total_rows"), min_share)
    )
