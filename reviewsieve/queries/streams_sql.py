"""Expected final results of the streaming queries, as batch queries in DuckDB SQL."""

from reviewsieve.queries.fragments_sql import (
    KEY,
    REVIEW,
    EFFECTIVE_VERSION,
    moderated_sql,
)
from reviewsieve.queries.summaries_sql import SUMMARISE_UPLOADS
from reviewsieve.queries.versions_sql import LATEST_REVIEW_VERSIONS

_HOUR = 3600 * 1_000_000

STREAM_MODERATE = f"""
    SELECT {KEY}, if(rejected, text, masked) AS text, rating, published_at, uploaded_at,
        CASE WHEN coalesce(source.text, '') = '' THEN 'no_text' WHEN rejected THEN 'offensive' ELSE 'kept' END
            AS outcome
    FROM {moderated_sql("reviews")} AS source"""

STREAM_LATEST_VERSIONS = LATEST_REVIEW_VERSIONS

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT {REVIEW} FROM reviews"

STREAM_RESTAURANT_SUMMARY = SUMMARISE_UPLOADS

STREAM_HOURLY_ARRIVALS = f"""
    SELECT to_timestamp(floor(epoch_us(uploaded_at) / {_HOUR}) * 3600) AS hour_start, count(*) AS row_count,
        count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in REVIEW.split(", "))}) AS incomplete_rows,
        count(*) FILTER (epoch_us(uploaded_at) - epoch_us(published_at) > {168 * _HOUR}) AS late_rows,
        CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS text_characters
    FROM reviews GROUP BY hour_start"""

STREAM_ABUSE_BURSTS = f"""
    SELECT restaurant_id, to_timestamp((floor(epoch_us(published_at) / {6 * _HOUR}) - back) * 6 * 3600) AS window_start,
        count(DISTINCT review_id) AS abusive_reviews, max(published_at) AS last_published_at
    FROM {moderated_sql("reviews")}, range(4) AS windows(back)
    WHERE rejected AND text <> '' AND restaurant_id IS NOT NULL AND review_id IS NOT NULL AND published_at IS NOT NULL
    GROUP BY restaurant_id, window_start HAVING abusive_reviews >= 2"""

STREAM_WORD_LIST_REFRESH = f"""
    SELECT list_version, count(*) AS row_count, count(*) FILTER (rejected) AS rejected_rows,
        count(*) FILTER (NOT rejected AND hit_count > 0) AS masked_rows,
        CAST(coalesce(sum(hit_characters) FILTER (NOT rejected), 0) AS BIGINT) AS masked_characters
    FROM {moderated_sql(f"(SELECT *, {EFFECTIVE_VERSION} AS list_version FROM reviews)", versioned=True)}
    GROUP BY list_version"""
