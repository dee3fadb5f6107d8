"""Queries for review moderation and word list maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reviewsieve.feed import WORD_RATIO_POLICY, UPLOADED_AT
from reviewsieve.operators import moderation_reports
from reviewsieve.operators.moderation import (
    filter_accepted,
    is_accepted,
    moderate,
    find_term_matches,
)
from reviewsieve.operators.spellings import find_obfuscated_spellings
from reviewsieve.plans.quarantine import reinstate_rejections, store_rejections
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    REVIEW_COLUMNS,
    banned_words,
    load,
    load_uploaded_reviews,
    load_word_list_history,
)
from reviewsieve.sources.word_lists import WordList


def moderate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask banned words and keep the reviews in which they make up less than 20% of the characters."""
    word_list = WordList.read(spark, ReplayWorkspace(spark, data_dir).word_list_file())
    return filter_accepted(
        moderate(load_uploaded_reviews(spark, data_dir), word_list)
    ).select(
        *REVIEW_COLUMNS,
        size("hits").alias("hit_count"),
        "hit_characters",
        (col("hit_characters") / length("text")).alias("hit_share"),
    )


def moderate_by_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews in which less than 20% of the words contain a banned term, masking each match with ``****``."""
    moderated_df = moderate(
        load_uploaded_reviews(spark, data_dir),
        banned_words(spark, data_dir),
        WORD_RATIO_POLICY,
    )
    return filter_accepted(moderated_df).select(
        *REVIEW_COLUMNS, "word_count", "offending_words"
    )


def moderate_large_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted, masked reviews using the latest word list, which has thousands of terms."""
    moderated_df = moderate(
        load_uploaded_reviews(spark, data_dir),
        load_word_list_history(spark, data_dir).newest(),
    )
    return filter_accepted(moderated_df).select(
        *REVIEW_COLUMNS, size("hits").alias("hit_count")
    )


def moderate_by_joined_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted reviews using all historical terms. The list stays distributed, as very large lists require."""
    combined_word_list = WordList(
        load(spark, data_dir, "word_list_versions").select("term"),
        max_inline_characters=0,
    )
    moderated_df = moderate(load_uploaded_reviews(spark, data_dir), combined_word_list)
    return filter_accepted(moderated_df).select(
        *REVIEW_COLUMNS, size("hits").alias("hit_count")
    )


def moderate_by_list_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate each review against the word list version in effect at its upload time."""
    history = load_word_list_history(spark, data_dir)
    uploaded_at = col(UPLOADED_AT)
    return moderate(
        load(spark, data_dir, "reviews"), history.in_force_at(uploaded_at)
    ).select(
        "restaurant_id",
        "review_id",
        uploaded_at,
        history.version_at(uploaded_at).alias("list_version"),
        (~is_accepted()).alias("rejected"),
        when(is_accepted(), col("masked_text")).alias("masked_text"),
    )


def find_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every banned word match and its position for moderators to review."""
    return find_term_matches(
        load_uploaded_reviews(spark, data_dir).drop("rating"),
        banned_words(spark, data_dir),
    )


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banned words by match count, including those with no matches."""
    return moderation_reports.term_usage(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )


def word_list_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that each word list version newly rejects, newly accepts or masks differently."""
    return moderation_reports.list_change_impact(
        load(spark, data_dir, "reviews"), load_word_list_history(spark, data_dir)
    )


def reinstate_discarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined reviews that were rejected by the word list at upload time but pass the latest version."""
    replay = ReplayWorkspace(spark, data_dir)
    history = load_word_list_history(spark, data_dir)
    return reinstate_rejections(
        store_rejections(replay.table("reviews"), history, replay.output),
        history.newest(),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews rejected at each threshold from 5% to 50%, by character ratio and by word ratio."""
    return moderation_reports.threshold_sweep(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )


def embedded_term_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find longer words, such as dish names, that are masked because they contain a banned term as a substring."""
    return moderation_reports.find_embedded_terms(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )


def offence_rate_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masked and rejected reviews per restaurant, and compare its rating with and without rejected reviews."""
    return moderation_reports.offence_rates(
        load_uploaded_reviews(spark, data_dir), banned_words(spark, data_dir)
    )


def word_list_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word list's precision and recall against moderator labels at several thresholds."""
    return moderation_reports.list_accuracy(
        load(spark, data_dir, "judged_reviews"), banned_words(spark, data_dir)
    )


def rejected_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews whose newest version was rejected, so that an older version stays on show."""
    return moderation_reports.find_rejected_updates(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 clean, 20 masked and 20 rejected reviews per upload date for manual audit."""
    return moderation_reports.audit_sample(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )


def disguised_term_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find obfuscated spellings: words in reviews linked to a banned word by a chain of single-character edits."""
    return find_obfuscated_spellings(
        load(spark, data_dir, "reviews"), banned_words(spark, data_dir)
    )
