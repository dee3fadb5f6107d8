"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour easily verified correctness over performance."""

from __future__ import annotations

TODAY = "DATE '2024-07-01'"
OLDEST_DAY = "DATE '2021-07-01'"

KEY = "restaurant_id, review_id"
REVIEW = f"{KEY}, text, rating, published_at"
LATEST_FIRST = (
    "published_at DESC NULLS LAST, text DESC NULLS LAST, rating DESC NULLS LAST"
)
USABLE_RATING = "CASE WHEN rating BETWEEN 1 AND 10 THEN rating END"

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_WORD = r"'[^ \t\n\v\f\r]+'"


def day(timestamp_column: str = "published_at") -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_column})) AS DATE)"


def key_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in KEY.split(", ")
    )


def latest_per_key_sql(source: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1)"


def curated_sql(source: str) -> str:
    return f"SELECT {REVIEW}, {day()} AS partition_date FROM {source}"


def metrics_sql(as_of: str = TODAY, rating: str = "rating") -> str:
    age = f"{as_of} - {day()}"
    return f"""count(*) AS review_count, avg({rating}) AS average_rating, avg(length(text)) AS average_length,
        CAST(max({age}) AS INT) AS oldest_age, CAST(min({age}) AS INT) AS newest_age, avg({age}) AS average_age"""


def summary_sql(source: str) -> str:
    return f"SELECT restaurant_id, {metrics_sql()} FROM {source} WHERE {day()} >= {OLDEST_DAY} GROUP BY restaurant_id"


def trim_sql(column: str = "term") -> str:
    return f"trim({column}, {_WHITE_SPACE})"


BANNED_TERMS = f"(SELECT DISTINCT lower({trim_sql()}) AS term FROM banned_words WHERE {trim_sql()} <> '')"
VERSION_TERMS = f"(SELECT DISTINCT valid_from, lower({trim_sql()}) AS term FROM word_list_versions WHERE {trim_sql()} <> '')"
NEWEST_VERSION = "(SELECT max(valid_from) FROM word_list_versions)"
EFFECTIVE_VERSION = (
    "(SELECT max(valid_from) FROM word_list_versions WHERE valid_from <= uploaded_at)"
)


def moderated_sql(
    source: str, versioned: bool = False, listed: str = BANNED_TERMS
) -> str:
    """Build a subquery that adds term matches, masked text and a rejection flag to ``source``.

    Uses the ``listed`` terms, or each row's ``list_version`` if ``versioned`` is set. Every text is checked for
    every term, then searched with a regex alternation of the terms it contains, longest first.
    """
    terms = (
        VERSION_TERMS if versioned else f"(SELECT 0 AS valid_from, term FROM {listed})"
    )
    return f"""(
        WITH source AS (SELECT *{"" if versioned else ", 0 AS list_version"} FROM {source}),
        patterns AS (
            SELECT list_version, text, list(term) AS terms,
                '(?i)(?:' || string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC) || ')' AS pattern
            FROM (SELECT DISTINCT list_version, text, lower(text) AS lowered FROM source)
            JOIN {terms} ON valid_from = list_version AND contains(lowered, term)
            GROUP BY list_version, text),
        searched AS (
            SELECT source.*, pattern, terms,
                coalesce(regexp_extract_all(text, pattern), []) AS hits,
                regexp_split_to_array(text, pattern) AS gaps,
                regexp_extract_all(text, {_WORD}) AS words
            FROM source LEFT JOIN patterns USING (list_version, text))
        SELECT *,
            CAST(len(hits) AS INT) AS hit_count,
            CAST(coalesce(list_sum([length(hit) FOR hit IN hits]), 0) AS INT) AS hit_characters,
            coalesce(text = '' OR hit_characters * 5 >= length(text), true) AS rejected,
            CASE WHEN pattern IS NULL THEN text ELSE array_to_string(
                list_transform(gaps, lambda gap, i: gap || repeat('*', coalesce(length(hits[i]), 0))), '')
            END AS masked,
            CASE WHEN pattern IS NULL THEN text ELSE regexp_replace(text, pattern, '****', 'g') END AS starred,
            CAST(len(words) AS INT) AS word_count,
            CAST(len(list_filter(words, lambda word:
                list_bool_or([contains(lower(word), term) FOR term IN terms]))) AS INT) AS offending_words
        FROM searched)"""


def accepted_sql(source: str, versioned: bool = False) -> str:
    return f"(SELECT {KEY}, masked AS text, rating, published_at FROM {moderated_sql(source, versioned)} WHERE NOT rejected)"
