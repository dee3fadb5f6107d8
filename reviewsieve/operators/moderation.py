"""Mask listed terms in reviews and reject reviews that reach the offensive-content threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from reviewsieve.feed import CHARACTER_RATIO_POLICY, ModerationPolicy
from reviewsieve.functions.columns import (
    all_of,
    ratio_at_least,
    with_columns_evaluated_once,
)
from reviewsieve.functions.letters import fold_case, has_word, word_count
from reviewsieve.sources.word_lists import PointInTimeWordList, WordList

KEPT = "kept"
NO_TEXT = "no_text"
OFFENSIVE = "offensive"

_HITS_PER_BLOCK = 128
_PREFIX_CHARACTERS = 72


def moderate(
    df: DataFrame,
    word_list: WordList | PointInTimeWordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    text: str = "text",
) -> DataFrame:
    """Add moderation results to every row without dropping rows or modifying ``text``.

    The added columns are ``hits`` (as written in the text), ``hit_characters``, ``masked_text`` and ``verdict``:
    ``'no_text'`` if there is no text to moderate, ``'offensive'`` at or above the policy threshold, else ``'kept'``.
    A word-ratio policy also adds ``word_count`` and ``offending_words``.

    Each text is searched once; only texts with multiple hits may be searched again.
    """
    input_columns = df.columns
    text_col = col(text)
    hits = col("hits")
    df, matcher = word_list.matcher(df, text)
    df = with_columns_evaluated_once(df, hits=coalesce(matcher.hits(text_col), array()))
    has_hit = size(hits) > 0
    hit_characters = F.length(array_join(hits, ""))
    metrics = [hits, hit_characters.alias("hit_characters")]

    if policy.share_of == "words":
        df = with_columns_evaluated_once(
            df, offending_words=matcher.offending_words(text_col, hits)
        )
        metrics += [word_count(text_col).alias("word_count"), col("offending_words")]
        # Counting words is expensive, so short-circuit on a prefix: the full word count can only lower the ratio.
        denominators = [
            word_count(text_col.substr(1, _PREFIX_CHARACTERS)),
            word_count(text_col),
        ]
        has_text, numerator = has_word(text_col), col("offending_words")
    else:
        has_text, numerator, denominators = (
            text_col != "",
            hit_characters,
            [F.length(text_col)],
        )

    verdict = (
        when(text_col.isNull() | ~has_text, NO_TEXT)
        .when(
            all_of(
                [
                    has_hit,
                    *(
                        ratio_at_least(numerator, denominator, policy.limit)
                        for denominator in denominators
                    ),
                ]
            ),
            OFFENSIVE,
        )
        .otherwise(KEPT)
    )
    masked_text = matcher.masked(text_col, hits, policy.mask)
    return df.select(
        *input_columns,
        *metrics,
        masked_text.alias("masked_text"),
        verdict.alias("verdict"),
    )


def is_accepted() -> Column:
    """Return a predicate for rows accepted by ``moderate``."""
    return col("verdict") == KEPT


def filter_accepted(moderated_df: DataFrame, text: str = "text") -> DataFrame:
    """Return the rows accepted by ``moderate``, with ``text`` masked and the moderation columns retained."""
    return moderated_df.filter(is_accepted()).withColumn(text, col("masked_text"))


def mask_and_filter(
    df: DataFrame,
    word_list: WordList | PointInTimeWordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    text: str = "text",
) -> DataFrame:
    """Return the accepted rows with ``text`` masked, keeping only the input columns."""
    return filter_accepted(moderate(df, word_list, policy, text), text).select(
        *df.columns
    )


def find_term_matches(
    df: DataFrame, word_list: WordList, text: str = "text"
) -> DataFrame:
    """Return one row per hit, replacing ``text`` with ``hit_no``, ``start_position``, ``hit`` and ``term``.

    Hit numbers and positions are 1-based; positions are in code points.
    """
    passthrough_columns = [name for name in df.columns if name != text]
    text_col = col(text)
    df, matcher = word_list.matcher(df, text)
    df = with_columns_evaluated_once(df, hits=matcher.hits(text_col)).filter(
        size("hits") > 0
    )
    df = with_columns_evaluated_once(df, gaps=matcher.gaps(text_col))

    # A hit's end position is the cumulative sum of gap and hit lengths. Computing the sum in blocks
    # keeps it cheap even for a text with thousands of hits.
    segment_lengths = transform(
        "hits", lambda hit, index: F.length(get("gaps", index)) + F.length(hit)
    )
    block_starts = explode(
        sequence(lit(0), size("hits") - 1, lit(_HITS_PER_BLOCK))
    ).alias("first")
    blocks_df = with_columns_evaluated_once(df, steps=segment_lengths).select(
        *passthrough_columns, "hits", "steps", block_starts
    )

    def prefix_sum(count: Column) -> Column:
        return aggregate(
            F.slice("steps", 1, count), lit(0), lambda acc, length: acc + length
        )

    block_start = col("first")
    blocks_df = blocks_df.select(
        *passthrough_columns,
        "first",
        prefix_sum(block_start).alias("before"),
        *(
            F.slice(name, block_start + 1, _HITS_PER_BLOCK).alias(name)
            for name in ("hits", "steps")
        ),
    )
    matches_df = blocks_df.select("*", posexplode("hits").alias("at", "hit")).select(
        *passthrough_columns,
        (block_start + col("at") + 1).alias("hit_no"),
        (col("before") + prefix_sum(col("at") + 1) - F.length("hit") + 1).alias(
            "start_position"
        ),
        "hit",
    )
    return (
        matches_df.withColumn("folded", fold_case("hit"))
        .join(word_list.terms(), "folded", "left")
        .drop("folded")
    )
