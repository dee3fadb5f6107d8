"""DuckDB SQL reference implementations of the moderation queries."""

from reviewsieve.queries.fragments_sql import (
    BANNED_TERMS,
    KEY,
    NEWEST_VERSION,
    REVIEW,
    USABLE_RATING,
    EFFECTIVE_VERSION,
    VERSION_TERMS,
    accepted_sql,
    moderated_sql,
    latest_per_key_sql,
    key_join_condition,
)

_UNDER_NEWEST = f"(SELECT *, {NEWEST_VERSION} AS list_version FROM reviews)"
_UNDER_LIST_IN_FORCE = f"(SELECT *, {EFFECTIVE_VERSION} AS list_version FROM reviews)"

MODERATE_REVIEWS = f"""
    SELECT {KEY}, masked AS text, rating, published_at, hit_count, hit_characters,
        hit_characters / length(masked) AS hit_share
    FROM {moderated_sql("reviews")} WHERE NOT rejected"""

MODERATE_BY_WORD_SHARE = f"""
    SELECT {KEY}, starred AS text, rating, published_at, word_count, offending_words
    FROM {moderated_sql("reviews")} WHERE offending_words * 5 < word_count"""

MODERATE_LARGE_WORD_LIST = f"""
    SELECT {KEY}, masked AS text, rating, published_at, hit_count
    FROM {moderated_sql(_UNDER_NEWEST, versioned=True)} WHERE NOT rejected"""

MODERATE_BY_JOINED_LIST = f"""
    SELECT {KEY}, masked AS text, rating, published_at, hit_count
    FROM {moderated_sql("reviews", listed=f"(SELECT DISTINCT term FROM {VERSION_TERMS})")} WHERE NOT rejected"""

MODERATE_BY_LIST_IN_FORCE = f"""
    SELECT {KEY}, uploaded_at, list_version, rejected, CASE WHEN NOT rejected THEN masked END AS masked_text
    FROM {moderated_sql(_UNDER_LIST_IN_FORCE, versioned=True)}"""

FIND_TERM_HITS = f"""
    WITH numbered AS (SELECT row_number() OVER () AS n, * FROM {moderated_sql("reviews")}),
    found AS (
        SELECT n, {KEY}, published_at, generate_subscripts(hits, 1) AS hit_no, unnest(hits) AS hit,
            unnest(gaps[:len(hits)]) AS gap
        FROM numbered WHERE hit_count > 0)
    SELECT {KEY}, published_at, CAST(hit_no AS INT) AS hit_no,
        CAST(sum(length(gap || hit)) OVER (PARTITION BY n ORDER BY hit_no) - length(hit) + 1 AS INT) AS start_position,
        hit, lower(hit) AS term
    FROM found"""

TERM_USAGE = f"""
    WITH numbered AS (SELECT row_number() OVER () AS n, * FROM {moderated_sql("reviews")}),
    found AS (SELECT n, restaurant_id, rejected, lower(unnest(hits)) AS term FROM numbered),
    counted AS (
        SELECT term, count(n) AS hit_count, count(DISTINCT n) AS review_rows,
            count(DISTINCT n) FILTER (rejected) AS rejected_rows, count(DISTINCT restaurant_id) AS restaurant_count
        FROM {BANNED_TERMS} LEFT JOIN found USING (term) GROUP BY term)
    SELECT *, CAST(rank() OVER (ORDER BY hit_count DESC) AS INT) AS usage_rank FROM counted"""

WORD_LIST_CHANGE_IMPACT = f"""
    WITH versions AS (
        SELECT valid_from, lag(valid_from) OVER (ORDER BY valid_from) AS previous
        FROM (SELECT DISTINCT valid_from FROM word_list_versions)),
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, text FROM reviews),
    lists AS (SELECT valid_from AS list_version FROM versions UNION SELECT previous FROM versions),
    verdicts AS (SELECT n, list_version, rejected, masked FROM {moderated_sql("numbered, lists", versioned=True)}),
    terms AS {VERSION_TERMS}
    SELECT v.valid_from,
        (SELECT count(*) FROM (SELECT term FROM terms t WHERE t.valid_from = v.valid_from
            EXCEPT SELECT term FROM terms t WHERE t.valid_from = v.previous)) AS terms_added,
        (SELECT count(*) FROM (SELECT term FROM terms t WHERE t.valid_from = v.previous
            EXCEPT SELECT term FROM terms t WHERE t.valid_from = v.valid_from)) AS terms_removed,
        count(*) FILTER (after.rejected) AS rejected_rows,
        count(*) FILTER (after.rejected AND NOT before.rejected) AS newly_rejected,
        count(*) FILTER (before.rejected AND NOT after.rejected) AS newly_accepted,
        count(*) FILTER (NOT before.rejected AND NOT after.rejected AND before.masked <> after.masked) AS remasked
    FROM versions v
    LEFT JOIN verdicts after ON after.list_version = v.valid_from
    LEFT JOIN verdicts before ON before.list_version IS NOT DISTINCT FROM v.previous AND before.n = after.n
    GROUP BY v.valid_from, v.previous"""

REINSTATE_DISCARDED = f"""
    WITH discards AS (
        SELECT {REVIEW}, {NEWEST_VERSION} AS list_version
        FROM {moderated_sql(_UNDER_LIST_IN_FORCE, versioned=True)} WHERE rejected)
    SELECT * FROM {latest_per_key_sql(accepted_sql("discards", versioned=True))}"""

THRESHOLD_SWEEP = f"""
    SELECT CAST(percent AS INT) AS limit_percent, count(text) AS judged_rows,
        count(*) FILTER (hit_characters * 100 >= percent * length(text)) AS by_characters,
        count(*) FILTER (offending_words * 100 >= percent * word_count) AS by_words,
        count(*) FILTER (hit_characters * 100 >= percent * length(text)
            AND offending_words * 100 >= percent * word_count) AS by_both
    FROM range(5, 55, 5) AS limits(percent) LEFT JOIN {moderated_sql("reviews")} ON word_count > 0
    GROUP BY percent"""

EMBEDDED_TERM_WORDS = rf"""
    WITH numbered AS (SELECT row_number() OVER () AS n, text, {USABLE_RATING} AS rating FROM reviews),
    uses AS (SELECT n, rating, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM numbered),
    per_row AS (SELECT word, n, rating, count(*) AS uses FROM uses GROUP BY word, n, rating),
    words AS (
        SELECT word, CAST(sum(uses) AS BIGINT) AS occurrences, count(*) AS review_rows, avg(rating) AS average_rating
        FROM per_row GROUP BY word)
    SELECT word, term, occurrences, review_rows, average_rating
    FROM words JOIN {BANNED_TERMS} ON contains(word, term)
    WHERE word NOT IN {BANNED_TERMS}
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(term) DESC, term) = 1"""

OFFENCE_RATE_BY_RESTAURANT = f"""
    SELECT restaurant_id, count(*) AS review_count, count(*) FILTER (rejected) AS rejected_reviews,
        count(*) FILTER (NOT rejected AND hit_count > 0) AS masked_reviews,
        rejected_reviews / review_count AS rejected_share,
        avg({USABLE_RATING}) AS rating_all, avg({USABLE_RATING}) FILTER (NOT rejected) AS rating_kept
    FROM {moderated_sql(latest_per_key_sql("reviews WHERE text <> ''"))} GROUP BY restaurant_id"""

WORD_LIST_ACCURACY = f"""
    WITH flags AS (
        SELECT percent, offensive, hit_count > 0 AND hit_characters * 100 >= percent * length(text) AS flagged
        FROM unnest([0, 5, 10, 20, 30]) AS limits(percent)
        LEFT JOIN {moderated_sql("judged_reviews")} ON offensive IS NOT NULL AND text <> '')
    SELECT percent AS limit_percent,
        count(*) FILTER (flagged AND offensive) AS true_positives,
        count(*) FILTER (flagged AND NOT offensive) AS false_positives,
        count(*) FILTER (NOT flagged AND offensive) AS false_negatives,
        count(*) FILTER (NOT flagged AND NOT offensive) AS true_negatives,
        true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
        true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
    FROM flags GROUP BY percent"""

REJECTED_UPDATES = f"""
    WITH verdicts AS (SELECT {KEY}, published_at, rejected FROM {moderated_sql("reviews")}),
    shown AS (SELECT {KEY}, max(published_at) AS shown_at FROM verdicts WHERE NOT rejected GROUP BY {KEY})
    SELECT shown.*, max(published_at) AS rejected_at, count(DISTINCT published_at) AS rejected_versions
    FROM shown JOIN verdicts ON {key_join_condition("shown", "verdicts")} AND rejected AND published_at > shown_at
    GROUP BY ALL"""
