"""Expected results of the data quality queries over parsed reviews, in DuckDB SQL."""

from reviewsieve.queries.fragments_sql import (
    KEY,
    OLDEST_DAY,
    REVIEW,
    TODAY,
    day,
    moderated_sql,
    latest_per_key_sql,
    key_join_condition,
    summary_sql,
)

_UPLOAD_DAY = f"{day('uploaded_at')} AS upload_day"

VALIDATE_TYPED_REVIEWS = f"""
    WITH checked AS (
        SELECT {_UPLOAD_DAY}, count(*) OVER (PARTITION BY {day("uploaded_at")}) AS day_rows, list_filter([
            CASE WHEN restaurant_id IS NULL THEN 'restaurant_id:missing'
                WHEN restaurant_id <= 0 THEN 'restaurant_id:value' END,
            CASE WHEN review_id IS NULL THEN 'review_id:missing' WHEN review_id <= 0 THEN 'review_id:value' END,
            CASE WHEN text IS NULL THEN 'text:missing' WHEN text = '' THEN 'text:value' END,
            CASE WHEN rating IS NULL THEN 'rating:missing' WHEN rating NOT BETWEEN 1 AND 10 THEN 'rating:value' END,
            CASE WHEN published_at IS NULL THEN 'published_at:missing' END
        ], lambda rule: rule IS NOT NULL) AS broken
        FROM reviews),
    listed AS (SELECT upload_day, day_rows, unnest(if(len(broken) = 0, ['valid'], broken)) AS rule_name FROM checked)
    SELECT upload_day, rule_name, count(*) AS row_count, count(*) / day_rows AS row_share
    FROM listed GROUP BY upload_day, rule_name, day_rows"""

SUMMARY_CONTRACT_VIOLATIONS = f"""
    WITH checks AS (
        SELECT restaurant_id, review_count,
            unnest(['restaurantId', 'averageRating', 'averageReviewLength',
                'oldest', 'newest', 'average']) AS field_name,
            unnest([restaurant_id > 0, average_rating BETWEEN 1 AND 10, round(average_length) >= 1,
                oldest_age >= 0, newest_age >= 0, average_age > -0.5]) AS holds
        FROM ({summary_sql(latest_per_key_sql("reviews"))}))
    SELECT restaurant_id, field_name, review_count FROM checks WHERE holds IS NOT TRUE"""

KEY_UNIQUENESS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count, count(*) AS key_count,
        count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_rows_per_key,
        CAST(coalesce(sum(copies) FILTER (restaurant_id IS NULL OR review_id IS NULL), 0) AS BIGINT) AS null_key_rows,
        count(*) FILTER (days > 1) AS multi_day_keys, row_count = key_count AS is_unique
    FROM (SELECT {KEY}, count(*) AS copies, count(DISTINCT [{day()}]) AS days FROM {table} GROUP BY {KEY})"""
    for table in ("reviews", "stored_reviews")
)

DISCARD_OUTDATED = f"""
    SELECT {KEY}, published_at, CAST({TODAY} - {day()} AS INT) AS age_days,
        CASE WHEN published_at IS NULL THEN 'undated' WHEN {day()} < {OLDEST_DAY} THEN 'outdated' ELSE 'current' END
            AS status
    FROM reviews"""

RUN_FUNNEL = f"""
    WITH fates AS (
        SELECT {_UPLOAD_DAY}, CASE
            WHEN coalesce(text, '') = '' THEN 'no_text'
            WHEN rejected THEN 'offensive'
            WHEN row_number() OVER (PARTITION BY {KEY}, rejected ORDER BY published_at DESC NULLS LAST, uploaded_at) > 1
                THEN 'superseded'
            WHEN published_at IS NULL THEN 'undated'
            WHEN {day()} < {OLDEST_DAY} THEN 'outdated'
            ELSE 'counted' END AS fate
        FROM {moderated_sql("reviews")})
    SELECT upload_day, count(*) AS received,
        count(*) FILTER (fate = 'no_text') AS no_text, count(*) FILTER (fate = 'offensive') AS offensive,
        count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'undated') AS undated,
        count(*) FILTER (fate = 'outdated') AS outdated, count(*) FILTER (fate = 'counted') AS counted
    FROM fates GROUP BY upload_day"""

REDELIVERY_REPORT = f"""
    WITH versions AS (SELECT {REVIEW}, min(uploaded_at) AS seen FROM reviews GROUP BY {REVIEW}),
    keys AS (SELECT min(uploaded_at) AS seen FROM reviews GROUP BY {KEY}),
    late AS (
        SELECT seen FROM versions v WHERE EXISTS (
            SELECT 1 FROM versions w
            WHERE {key_join_condition("v", "w")} AND w.seen < v.seen AND w.published_at > v.published_at)),
    days AS (SELECT {_UPLOAD_DAY}, count(*) AS row_count FROM reviews GROUP BY upload_day)
    SELECT upload_day, row_count,
        (SELECT count(*) FROM keys WHERE {day("seen")} = upload_day) AS new_keys,
        (SELECT count(*) FROM versions WHERE {day("seen")} = upload_day) AS new_versions,
        row_count - (SELECT count(*) FROM versions WHERE {day("seen")} = upload_day) AS repeated_rows,
        (SELECT count(*) FROM late WHERE {day("seen")} = upload_day) AS out_of_order_versions
    FROM days"""

ARRIVAL_LAG_REPORT = f"""
    WITH lags AS (
        SELECT {_UPLOAD_DAY}, {day()} AS published, CAST(upload_day - published AS INT) AS lag
        FROM reviews WHERE published_at IS NOT NULL)
    SELECT upload_day, count(*) AS dated_rows, min(published) AS first_day, max(published) AS last_day,
        count(DISTINCT published) AS days_touched, count(*) FILTER (lag < 0) AS future_rows,
        list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS lag_p50,
        list_sort(list(lag))[(count(*) * 90 + 99) // 100] AS lag_p90,
        list_sort(list(lag))[(count(*) * 99 + 99) // 100] AS lag_p99
    FROM lags GROUP BY upload_day"""

HEAVY_RESTAURANTS = """
    SELECT restaurant_id, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
    QUALIFY estimated_rows * 100 >= total_rows"""
