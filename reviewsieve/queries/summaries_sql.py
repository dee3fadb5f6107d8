"""Expected results of the summary queries, in DuckDB SQL."""

from reviewsieve.queries.fragments_sql import (
    KEY,
    LATEST_FIRST,
    OLDEST_DAY,
    REVIEW,
    TODAY,
    USABLE_RATING,
    accepted_sql,
    day,
    metrics_sql,
    latest_per_key_sql,
    summary_sql,
)

SUMMARISE_UPLOADS = summary_sql(latest_per_key_sql(accepted_sql("reviews")))

SUMMARISE_RESTAURANTS = summary_sql("stored_reviews")

PUBLISH_STRICT_SUMMARY = f"""
    WITH rounded AS (
        SELECT * REPLACE (CAST(round(average_length) AS BIGINT) AS average_length,
            CAST(round(average_age) AS INT) AS average_age)
        FROM ({SUMMARISE_RESTAURANTS}))
    SELECT {TODAY} AS processing_date, * FROM rounded
    WHERE restaurant_id > 0 AND average_rating BETWEEN 1 AND 10 AND average_length >= 1
        AND least(oldest_age, newest_age, average_age) >= 0"""

SUMMARY_HISTORY_TABLE = f"""
    SELECT processing_date, restaurant_id, {metrics_sql("processing_date")}
    FROM (SELECT {TODAY} - CAST(back AS INT) AS processing_date FROM range(7) AS days(back))
    JOIN stored_reviews ON {day()} >= processing_date - INTERVAL 3 YEAR
    GROUP BY processing_date, restaurant_id"""

SUMMARY_INCREMENTAL_REFRESH = summary_sql(
    latest_per_key_sql(f"(FROM stored_reviews UNION ALL SELECT {REVIEW} FROM reviews)")
)

SUMMARY_CHANGE_REPORT = f"""
    WITH counted AS (
        SELECT false AS is_after, * FROM {latest_per_key_sql(f"reviews WHERE {day('uploaded_at')} <= DATE '2024-06-24'")}
        WHERE {day()} >= DATE '2021-06-24'
        UNION ALL
        SELECT true, * FROM {latest_per_key_sql(f"reviews WHERE {day('uploaded_at')} <= {TODAY}")} WHERE {day()} >= {OLDEST_DAY}),
    marked AS (SELECT *, count(*) OVER (PARTITION BY {KEY}) = 1 AS one_day_only FROM counted)
    SELECT restaurant_id, count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
        avg({USABLE_RATING}) FILTER (NOT is_after) AS rating_before,
        avg({USABLE_RATING}) FILTER (is_after) AS rating_after,
        count(*) FILTER (one_day_only AND is_after) AS keys_entered,
        count(*) FILTER (one_day_only AND NOT is_after) AS keys_left
    FROM marked GROUP BY restaurant_id"""

MONTHLY_RESTAURANT_METRICS = f"""
    WITH dated AS (
        SELECT restaurant_id, CAST(date_trunc('month', {day()}) AS DATE) AS month, {USABLE_RATING} AS rating, text
        FROM stored_reviews WHERE published_at IS NOT NULL)
    SELECT m.restaurant_id, m.month AS month_start, count(*) FILTER (r.month = m.month) AS review_count,
        avg(rating) FILTER (r.month = m.month) AS average_rating,
        avg(length(text)) FILTER (r.month = m.month) AS average_length,
        count(*) AS rolling_count, avg(rating) AS rolling_rating
    FROM (SELECT DISTINCT restaurant_id, month FROM dated) m
    JOIN dated r ON r.restaurant_id IS NOT DISTINCT FROM m.restaurant_id
        AND date_diff('month', r.month, m.month) BETWEEN 0 AND 11
    GROUP BY m.restaurant_id, m.month"""

TOP_RATED_RESTAURANTS = f"""
    WITH rated AS (SELECT * FROM {latest_per_key_sql("stored_reviews")} WHERE restaurant_id > 0 AND rating BETWEEN 1 AND 10)
    SELECT CAST(row_number() OVER (ORDER BY round(average_rating, 6) DESC, review_count DESC, restaurant_id) AS INT)
        AS row_no, restaurant_id, review_count, average_rating, newest_age
    FROM ({summary_sql("rated")}) WHERE review_count >= 10 QUALIFY row_no <= 100"""

RETENTION_WINDOW_COMPARE = f"""
    SELECT max_years, restaurant_id, {metrics_sql()}
    FROM unnest([1, 2, 3]) AS limits(max_years) JOIN stored_reviews ON {day()} >= {TODAY} - to_years(max_years)
    GROUP BY max_years, restaurant_id"""

MANAGEMENT_OVERVIEW = f"""
    WITH periods AS (
        SELECT *,
            unnest([year({day()}) || '-Q' || quarter({day()}), CAST(year({day()}) AS VARCHAR), 'all']) AS period_name
        FROM stored_reviews WHERE {day()} >= {OLDEST_DAY})
    SELECT period_name, count(DISTINCT restaurant_id) AS restaurant_count, {metrics_sql(rating=USABLE_RATING)}
    FROM periods GROUP BY period_name"""

_ARRIVED_BY_EACH_WEEK = f"""
    SELECT * FROM (VALUES ({TODAY} - 14), ({TODAY} - 7), ({TODAY})) weeks(processing_date)
    JOIN (FROM stored_reviews UNION ALL BY NAME FROM reviews) ON coalesce({day("uploaded_at")} <= processing_date, true)
    QUALIFY row_number() OVER (PARTITION BY processing_date, {KEY} ORDER BY {LATEST_FIRST}) = 1"""

SUMMARY_WEEKLY_REFRESHES = f"""
    SELECT processing_date, restaurant_id, {metrics_sql("processing_date")} FROM ({_ARRIVED_BY_EACH_WEEK})
    WHERE {day()} >= processing_date - INTERVAL 3 YEAR GROUP BY processing_date, restaurant_id"""
