"""Suggest new terms for the moderation word list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sqrt,
    when,
)

from reviewsieve.feed import ModerationPolicy
from reviewsieve.functions.columns import with_columns_evaluated_once
from reviewsieve.functions.letters import lower_case
from reviewsieve.operators.moderation import OFFENSIVE, moderate
from reviewsieve.operators.versions import salted_join
from reviewsieve.sources.storage import ScratchSpace
from reviewsieve.sources.word_lists import WordList

# Every match is masked with a private-use character so that all listed terms map to the same token.
_LISTED_TERM_PLACEHOLDER = "\ue000"
_TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}{_LISTED_TERM_PLACEHOLDER}]+|[.,!?]"
_COUNT_COLUMNS = (
    "uses",
    "review_uses",
    "rejected_uses",
    "judged_uses",
    "offensive_uses",
)

# Pseudo-count used to smooth each rate towards its prior.
_PRIOR_WEIGHT = 2


def suggest_terms(
    reviews: DataFrame,
    labelled_reviews: DataFrame,
    word_list: WordList,
    min_score: float = 0.3,
    min_uses: int = 2,
    limit: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Return unlisted words used like listed terms, each with a ``score`` from 0 to 1 and supporting statistics.

    Occurring in abusive reviews is a weak signal on its own, since the harmless words around an insult do too. The
    score is the geometric mean of two rates that are both high only for insults:

    * ``slot_share``: how often the word's contexts (its previous and next token) are filled by a listed term
      elsewhere;
    * ``abuse_share``: how often moderators label a text containing the word as offensive. With few labels, it is
      smoothed towards the share of the word's occurrences that are in rejected reviews.
    """
    labelled_texts = labelled_reviews.filter(col("offensive").isNotNull()).select(
        text_column, "offensive"
    )
    texts = reviews.select(text_column).unionByName(
        labelled_texts, allowMissingColumns=True
    )
    trigrams = ScratchSpace(reviews.sparkSession, "suggestions").save(
        _count_word_contexts(texts, word_list, limit, text_column)
    )

    listed_uses = F.sum(when(col("word") == _LISTED_TERM_PLACEHOLDER, col("uses")))
    context_rates = (
        trigrams.groupBy("before", "after")
        .agg((listed_uses / (F.sum("uses") + _PRIOR_WEIGHT)).alias("listed_share"))
        .filter(col("listed_share").isNotNull())
    )
    word_stats = (
        salted_join(
            trigrams.filter(col("word").rlike(r"\p{L}")),
            context_rates,
            ["before", "after"],
            "word",
            "left",
        )
        .withColumn("in_slots", col("uses") * col("listed_share"))
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "in_slots")))
    )
    rejected_share = _smoothed_rate(col("rejected_uses"), col("review_uses"), lit(0.5))
    scored = word_stats.withColumns(
        {
            "slot_share": col("in_slots") / col("uses"),
            "abuse_share": _smoothed_rate(
                col("offensive_uses"), col("judged_uses"), rejected_share
            ),
        }
    ).withColumn("score", sqrt(col("slot_share") * col("abuse_share")))
    suggestions = scored.filter((col("score") >= min_score) & (col("uses") >= min_uses))
    return suggestions.select(
        "word", "score", "slot_share", "abuse_share", *_COUNT_COLUMNS[1:]
    )


def _count_word_contexts(
    texts: DataFrame, word_list: WordList, limit: float, text_column: str
) -> DataFrame:
    """Count each (before, word, after) trigram, overall and by text source and verdict."""
    moderated = moderate(
        texts,
        word_list,
        ModerationPolicy(limit=limit, mask=_LISTED_TERM_PLACEHOLDER),
        text_column,
    )
    tokens = regexp_extract_all(lower_case("masked_text"), lit(_TOKEN), 0)
    tokenised = with_columns_evaluated_once(
        moderated.select("offensive", "verdict", "masked_text"), tokens=tokens
    )
    exploded = tokenised.select(
        "offensive", "verdict", "tokens", posexplode("tokens").alias("at", "token")
    )

    def token_at(offset: int) -> Column:
        token = coalesce(get("tokens", col("at") + offset), lit(""))
        return when(
            token.contains(_LISTED_TERM_PLACEHOLDER), _LISTED_TERM_PLACEHOLDER
        ).otherwise(token)

    is_review = col("offensive").isNull()
    return exploded.groupBy(
        token_at(-1).alias("before"),
        token_at(0).alias("word"),
        token_at(1).alias("after"),
    ).agg(
        F.count("*").alias("uses"),
        count_if(is_review).alias("review_uses"),
        count_if(is_review & (col("verdict") == OFFENSIVE)).alias("rejected_uses"),
        F.count("offensive").alias("judged_uses"),
        count_if("offensive").alias("offensive_uses"),
    )


def _smoothed_rate(count: Column, total: Column, prior: Column) -> Column:
    return (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)
