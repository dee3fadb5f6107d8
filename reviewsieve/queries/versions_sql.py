"""Expected results of the versioning and merge queries, expressed in DuckDB SQL."""

from reviewsieve.queries.fragments_sql import (
    KEY,
    LATEST_FIRST,
    REVIEW,
    curated_sql,
    day,
    latest_per_key_sql,
    key_join_condition,
)

_BATCH_AND_STORED = f"""
    batch AS (SELECT {REVIEW} FROM {latest_per_key_sql("reviews")}),
    stored AS (SELECT *, true AS is_stored FROM {latest_per_key_sql("stored_reviews")})"""
_STORED_IS_NEWER = "s.published_at > b.published_at OR (b.published_at IS NULL AND s.published_at IS NOT NULL)"

LATEST_REVIEW_VERSIONS = f"""
    SELECT {REVIEW}, count(*) OVER (PARTITION BY {KEY}) AS row_count FROM reviews
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1"""

DEDUPE_BY_WIDE_KEY = f"""
    SELECT {KEY}, max(text) AS text, rating, published_at, count(*) AS row_count
    FROM reviews GROUP BY {KEY}, rating, published_at"""

REVIEW_VERSION_HISTORY = f"""
    WITH versions AS (
        SELECT {REVIEW}, min(uploaded_at) OVER (PARTITION BY {KEY}, published_at) AS first_uploaded_at
        FROM reviews WHERE restaurant_id IS NOT NULL AND review_id IS NOT NULL AND published_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY}, published_at ORDER BY {LATEST_FIRST}) = 1)
    SELECT {REVIEW}, CAST(row_number() OVER history AS INT) AS version_no, lead(published_at) OVER history AS valid_to,
        row_number() OVER history > 1 AND text IS DISTINCT FROM lag(text) OVER history AS text_changed,
        row_number() OVER history > 1 AND rating IS DISTINCT FROM lag(rating) OVER history AS rating_changed,
        first_uploaded_at
    FROM versions WINDOW history AS (PARTITION BY {KEY} ORDER BY published_at)"""

CLASSIFY_BATCH_CHANGES = f"""
    WITH {_BATCH_AND_STORED}
    SELECT b.restaurant_id, b.review_id,
        CASE WHEN is_stored IS NULL THEN 'insert'
            WHEN {_STORED_IS_NEWER} THEN 'stale'
            WHEN b.published_at IS NOT DISTINCT FROM s.published_at AND b.text IS NOT DISTINCT FROM s.text
                AND b.rating IS NOT DISTINCT FROM s.rating THEN 'unchanged'
            ELSE 'update' END AS change_kind,
        b.published_at AS incoming_at, s.published_at AS stored_at,
        is_stored IS NOT NULL AND {day("b.published_at")} IS DISTINCT FROM {day("s.published_at")} AS moves_day
    FROM batch b LEFT JOIN stored s ON {key_join_condition("b", "s")}"""

AFFECTED_PARTITIONS = f"""
    WITH {_BATCH_AND_STORED},
    movements AS (
        SELECT {day()} AS partition_date, 1 AS held,
            CAST(EXISTS (SELECT 1 FROM batch b WHERE {key_join_condition("b", "s")}) AS INT) AS replaced, 0 AS incoming
        FROM stored_reviews s
        UNION ALL SELECT {day()}, 0, 0, 1 FROM batch)
    SELECT partition_date, CAST(sum(held) AS BIGINT) AS rows_before, CAST(sum(replaced) AS BIGINT) AS rows_replaced,
        CAST(sum(incoming) AS BIGINT) AS rows_incoming, rows_before - rows_replaced + rows_incoming AS rows_after,
        coalesce(partition_date BETWEEN (SELECT min({day()}) FROM batch) AND (SELECT max({day()}) FROM batch), false)
            AS in_batch_range
    FROM movements GROUP BY partition_date HAVING rows_replaced + rows_incoming > 0"""

UPSERT_NEWEST_WINS = f"""
    WITH {_BATCH_AND_STORED},
    merged AS (
        SELECT s.* FROM stored_reviews s ANTI JOIN batch b ON {key_join_condition("b", "s")}
        UNION ALL
        SELECT s.* EXCLUDE (is_stored) FROM stored s JOIN batch b ON {key_join_condition("b", "s")} WHERE {_STORED_IS_NEWER}
        UNION ALL
        SELECT b.* FROM batch b LEFT JOIN stored s ON {key_join_condition("b", "s")} WHERE ({_STORED_IS_NEWER}) IS NOT TRUE)
    {curated_sql("merged")}"""

UPSERT_IN_DAY_RANGE = f"""
    WITH {_BATCH_AND_STORED},
    placed AS (
        SELECT *, coalesce({day()} BETWEEN (SELECT min({day()}) FROM batch) AND (SELECT max({day()}) FROM batch), false)
            AS in_range
        FROM stored_reviews),
    merged AS (
        SELECT {REVIEW} FROM placed s WHERE NOT (in_range AND EXISTS (SELECT 1 FROM batch b WHERE {key_join_condition("b", "s")}))
        UNION ALL SELECT b.* FROM batch b LEFT JOIN (FROM placed WHERE in_range) s ON {key_join_condition("b", "s")})
    {curated_sql("merged")}"""

UPSERT_THROUGH_KEY_INDEX = f"""
    WITH rivals AS (
        SELECT s.* FROM stored_reviews s SEMI JOIN reviews b ON {key_join_condition("b", "s")}
        UNION ALL SELECT {REVIEW} FROM reviews),
    merged AS (
        SELECT s.* FROM stored_reviews s ANTI JOIN reviews b ON {key_join_condition("b", "s")}
        UNION ALL SELECT * FROM {latest_per_key_sql("rivals")})
    {curated_sql("merged")}"""

LOCATE_STORED_REVIEWS = f"""
    WITH held AS (SELECT DISTINCT {KEY}, {day()} AS day, true AS is_stored FROM stored_reviews)
    SELECT b.restaurant_id, b.review_id, count(is_stored) AS stored_days, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT DISTINCT {KEY} FROM reviews) b LEFT JOIN held s ON {key_join_condition("b", "s")}
    GROUP BY b.restaurant_id, b.review_id"""
