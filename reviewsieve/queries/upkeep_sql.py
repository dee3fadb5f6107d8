"""Expected results of the table maintenance queries, in DuckDB SQL."""

from reviewsieve.queries.fragments_sql import (
    KEY,
    OLDEST_DAY,
    accepted_sql,
    curated_sql,
    day,
    moderated_sql,
    latest_per_key_sql,
    key_join_condition,
    summary_sql,
)

_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in f"{KEY}, published_at, text, rating".split(", ")
)

PREVIEW_CURATED = f"""
    SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INT) AS row_no, * FROM ({curated_sql("stored_reviews")})
    QUALIFY row_no <= 100"""

PURGE_OUTDATED = curated_sql(
    f"stored_reviews WHERE published_at IS NULL OR {day()} >= {OLDEST_DAY}"
)

REMODERATE_STORED = curated_sql(accepted_sql("stored_reviews"))

REPAIR_DUPLICATE_KEYS = curated_sql(latest_per_key_sql("stored_reviews"))

_ABUSIVE_EDITS = f"""(
    SELECT restaurant_id, review_id, published_at AS published_before
    FROM {moderated_sql(latest_per_key_sql("reviews"))} WHERE rejected AND text <> '' AND published_at IS NOT NULL)"""

_STANDS = f"""NOT EXISTS (
    FROM edit WHERE {key_join_condition("shown", "edit")} AND coalesce(shown.published_at < edit.published_before, true))"""

TAKE_DOWN_ABUSIVE_EDITS = f"WITH edit AS {_ABUSIVE_EDITS} {curated_sql('stored_reviews shown')} WHERE {_STANDS}"

_WITH_STANDING = f"""
    WITH edit AS {_ABUSIVE_EDITS},
    kept AS (FROM stored_reviews shown WHERE {_STANDS}),
    admitted AS (FROM {accepted_sql("reviews")} shown WHERE {_STANDS})"""

RELOAD_AFTER_TAKEDOWNS = f"""{_WITH_STANDING},
    rivals AS (FROM kept SEMI JOIN admitted ON {key_join_condition("kept", "admitted")} UNION ALL FROM admitted),
    merged AS (FROM kept ANTI JOIN admitted ON {key_join_condition("kept", "admitted")} UNION ALL FROM {latest_per_key_sql("rivals")})
    {curated_sql("merged")}"""

SUMMARY_AFTER_TAKEDOWNS = f"{_WITH_STANDING} {summary_sql(latest_per_key_sql('(FROM kept UNION ALL FROM admitted)'))}"

RECLUSTER_CURATED_TABLE = f"""
    SELECT {day()} AS partition_date, count(*) AS row_count, CAST(1 AS BIGINT) AS overlap
    FROM (
        SELECT published_at FROM stored_reviews
        UNION ALL
        SELECT published_at FROM {latest_per_key_sql("reviews")} sent ANTI JOIN stored_reviews known ON {key_join_condition("sent", "known")})
    GROUP BY partition_date"""
