"""Moderation reports for maintaining the word list and tuning the rejection threshold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    inline,
    length,
    lit,
    regexp_extract_all,
    row_number,
    some,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    WORD_RATIO_POLICY,
    MAX_AGE_YEARS,
    REVIEW_ROLES,
    UPLOADED_AT,
    ModerationPolicy,
    ColumnRoles,
)
from reviewsieve.functions.columns import (
    null_safe_not_equal,
    explode_occurrences,
    empty_dataframe,
    row_hash,
    ratio_at_least,
    total,
    union_all,
    valid_rating_or_null,
    with_columns_evaluated_once,
)
from reviewsieve.functions.dates import utc_day
from reviewsieve.functions.letters import fold_case, has_word, lower_case
from reviewsieve.operators.feed_reports import UPLOAD_DAY
from reviewsieve.operators.moderation import (
    KEPT,
    NO_TEXT,
    OFFENSIVE,
    is_accepted,
    moderate,
)
from reviewsieve.operators.summary import age_status
from reviewsieve.operators.versions import join_on_key, salted_join, latest_per_key
from reviewsieve.sources.word_lists import ListVersion, WordList, WordListHistory

_IMPACT_SCHEMA = (
    "valid_from timestamp, terms_added long, terms_removed long, "
    "rejected_rows long, newly_rejected long, newly_accepted long, remasked long"
)


def upload_funnel(
    uploads_df: DataFrame,
    word_list: WordList,
    as_of: date,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Count the rows dropped at each stage and the rows included in the summary, per upload day.

    Deduplication keeps the latest accepted row per key, breaking ties by earliest upload. Rows are pre-aggregated
    by key and upload day, so each window partition has at most one row per day.
    """
    verdict = col("verdict")
    sort_key = struct(
        col(roles.time).alias("published"),
        (-unix_micros(UPLOADED_AT)).alias("earliness"),
    )
    daily_df = (
        moderate(uploads_df, word_list, policy, roles.text)
        .groupBy(*roles.key, utc_day(UPLOADED_AT).alias(UPLOAD_DAY))
        .agg(
            *(
                count_if(verdict == name).alias(name)
                for name in (NO_TEXT, OFFENSIVE, KEPT)
            ),
            F.max(when(is_accepted(), sort_key)).alias("best"),
        )
    )
    is_latest = col("best") == F.max("best").over(Window.partitionBy(*roles.key))
    status_df = daily_df.withColumn(
        "fate", when(is_latest, age_status(utc_day("best.published"), as_of, years))
    )
    return status_df.groupBy(UPLOAD_DAY).agg(
        F.sum(col(NO_TEXT) + col(OFFENSIVE) + col(KEPT)).alias("received"),
        F.sum(NO_TEXT).alias("no_text"),
        F.sum(OFFENSIVE).alias("offensive"),
        (F.sum(KEPT) - count("fate")).alias("superseded"),
        count_if(col("fate") == "undated").alias("undated"),
        count_if(col("fate") == "outdated").alias("outdated"),
        count_if(col("fate") == "current").alias("counted"),
    )


def term_usage(
    df: DataFrame,
    word_list: WordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Return the hit, row and entity counts and the usage rank of each listed term. Unused terms have zero counts."""
    matched_df = moderate(df, word_list, policy, roles.text).filter(F.size("hits") > 0)
    occurrences_df = explode_occurrences(
        matched_df.withColumn("rejected", ~is_accepted()),
        transform("hits", fold_case),
        "folded",
    )
    once_per_row = col("once_per_row")
    counts_df = occurrences_df.groupBy("folded").agg(
        count_if(~once_per_row).alias("hit_count"),
        count_if(once_per_row).alias("review_rows"),
        count_if(once_per_row & col("rejected")).alias("rejected_rows"),
        count_distinct(roles.entity).alias("restaurant_count"),
    )
    usage_df = (
        word_list.terms().join(counts_df, "folded", "left").drop("folded").fillna(0)
    )
    # The unpartitioned window stays small: one row per distinct hit count, fewer than sqrt(2 * total hits).
    histogram_df = usage_df.groupBy("hit_count").agg(count("*").alias("terms"))
    higher_ranked_count = F.sum("terms").over(Window.orderBy(desc("hit_count"))) - col(
        "terms"
    )
    ranks_df = histogram_df.select(
        "hit_count", (higher_ranked_count + 1).cast("int").alias("usage_rank")
    )
    return usage_df.join(ranks_df, "hit_count").select(*usage_df.columns, "usage_rank")


def list_change_impact(
    df: DataFrame,
    history: WordListHistory,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    text: str = "text",
) -> DataFrame:
    """Compare each word list version's terms and verdicts on all rows with those of the previous version.

    The first version is compared with an empty list. The input is scanned once, and only texts that match a term
    from any version are moderated against each version.
    """
    text_col = col(text)
    df, any_version_matcher = history.ever_listed().matcher(df.select(text), text)
    has_text = has_word(text_col) if policy.share_of == "words" else text_col != ""
    outcomes_df = with_columns_evaluated_once(
        df, suspect=when(any_version_matcher.has_hit(text_col), text_col)
    ).select(
        "suspect",
        coalesce(~has_text, lit(True)).alias("blank"),
        struct(lit(False).alias("offensive"), col("suspect").alias("shown")).alias(
            "under0"
        ),
    )

    version_metrics = []
    for index, version in enumerate(history.versions, start=1):
        outcome = struct(
            (col("verdict") == OFFENSIVE).alias("offensive"),
            col("masked_text").alias("shown"),
        )
        moderated_df = moderate(outcomes_df, version.word_list, policy, "suspect")
        outcomes_df = with_columns_evaluated_once(
            moderated_df, **{f"under{index}": outcome}
        ).select(*outcomes_df.columns, f"under{index}")
        previous = col(f"under{index - 1}")
        current = col(f"under{index}")
        accepted_by_both = ~previous["offensive"] & ~current["offensive"]
        version_metrics.append(
            struct(
                version.start.alias("valid_from"),
                count_if(col("blank") | current["offensive"]).alias("rejected_rows"),
                count_if(current["offensive"] & ~previous["offensive"]).alias(
                    "newly_rejected"
                ),
                count_if(previous["offensive"] & ~current["offensive"]).alias(
                    "newly_accepted"
                ),
                count_if(
                    accepted_by_both
                    & null_safe_not_equal(previous["shown"], current["shown"])
                ).alias("remasked"),
            )
        )
    if not version_metrics:
        return empty_dataframe(df.sparkSession, StructType.fromDDL(_IMPACT_SCHEMA))
    metrics_df = outcomes_df.agg(array(*version_metrics).alias("effects")).select(
        inline("effects")
    )
    impact_df = metrics_df.join(
        _count_term_changes(history), "valid_from", "left"
    ).fillna(0)
    return impact_df.select(*StructType.fromDDL(_IMPACT_SCHEMA).fieldNames())


def _count_term_changes(history: WordListHistory) -> DataFrame:
    """Count the terms added and removed in each version relative to the previous one."""

    def tag_entries(source: ListVersion, version: ListVersion) -> DataFrame:
        is_same_version = lit(source is version).alias("is_own")
        return source.word_list.entries().select(
            version.start.alias("valid_from"), "line", is_same_version
        )

    current_dfs = [tag_entries(version, version) for version in history.versions]
    previous_dfs = [
        tag_entries(previous, version)
        for previous, version in pairwise(history.versions)
    ]
    grouped_terms = union_all(current_dfs + previous_dfs).groupBy(
        "valid_from", lower_case("line")
    )
    changes_df = grouped_terms.agg(
        every("is_own").alias("added"), (~some("is_own")).alias("removed")
    )
    return changes_df.groupBy("valid_from").agg(
        count_if("added").alias("terms_added"),
        count_if("removed").alias("terms_removed"),
    )


def threshold_sweep(
    df: DataFrame,
    word_list: WordList,
    percents: Sequence[int] = range(5, 55, 5),
    text: str = "text",
) -> DataFrame:
    """Count the texts reaching each threshold by character ratio, word ratio and both, ignoring texts without words."""
    moderated_df = moderate(
        df.select(text).filter(has_word(col(text))), word_list, WORD_RATIO_POLICY, text
    )
    # Thresholds are integer percentages, so flooring the ratios to integer percentages does not affect the result.
    has_hit = col("hit_characters") > 0
    histogram_df = moderated_df.groupBy(
        when(has_hit, _integer_percent("hit_characters", length(text)))
        .otherwise(0)
        .alias("characters"),
        when(has_hit, _integer_percent("offending_words", col("word_count")))
        .otherwise(0)
        .alias("words"),
    ).count()

    def build_threshold_metrics(percent: int) -> Column:
        by_characters = col("characters") >= percent
        by_words = col("words") >= percent
        return struct(
            lit(percent).alias("limit_percent"),
            total("count").alias("judged_rows"),
            total(when(by_characters, col("count"))).alias("by_characters"),
            total(when(by_words, col("count"))).alias("by_words"),
            total(when(by_characters & by_words, col("count"))).alias("by_both"),
        )

    return histogram_df.agg(
        array(*map(build_threshold_metrics, percents)).alias("limits")
    ).select(inline("limits"))


def _integer_percent(numerator: str, denominator: Column) -> Column:
    return call_function(
        "div", col(numerator).cast("long") * 100, denominator.cast("long")
    )


def list_accuracy(
    ground_truth_df: DataFrame,
    word_list: WordList,
    percents: Sequence[int] = (0, 5, 10, 20, 30),
    text: str = "text",
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold against the moderators' ``offensive`` labels."""
    is_offensive = col("offensive")
    labelled_df = ground_truth_df.filter(is_offensive.isNotNull() & (col(text) != ""))
    moderated_df = moderate(labelled_df, word_list, text=text).withColumn(
        "length", length(text)
    )

    def build_threshold_metrics(percent: int) -> Column:
        hit_characters = col("hit_characters")
        is_flagged = (hit_characters > 0) & ratio_at_least(
            hit_characters, col("length"), Fraction(percent, 100)
        )
        true_positives = count_if(is_flagged & is_offensive)
        return struct(
            lit(percent).alias("limit_percent"),
            true_positives.alias("true_positives"),
            count_if(is_flagged & ~is_offensive).alias("false_positives"),
            count_if(~is_flagged & is_offensive).alias("false_negatives"),
            count_if(~is_flagged & ~is_offensive).alias("true_negatives"),
            try_divide(true_positives, count_if(is_flagged)).alias("flag_precision"),
            try_divide(true_positives, count_if(is_offensive)).alias("flag_recall"),
        )

    return moderated_df.agg(
        array(*map(build_threshold_metrics, percents)).alias("limits")
    ).select(inline("limits"))


def find_embedded_terms(
    df: DataFrame, word_list: WordList, roles: ColumnRoles = REVIEW_ROLES
) -> DataFrame:
    """Find words masked because a listed term is a proper substring, along with the longest such term.

    A word is a sequence of letters. A high ``average_rating`` suggests a false positive, such as a dish name.
    """
    text_col = col(roles.text)
    once_per_row = col("once_per_row")
    df, matcher = word_list.matcher(df.select(roles.text, roles.rating), roles.text)
    matched_words = matcher.with_hits(regexp_extract_all(text_col, lit(r"\p{L}+"), 0))
    occurrences_df = explode_occurrences(
        df.filter(matcher.has_hit(text_col)),
        transform(matched_words, lower_case),
        "word",
    )
    words_df = occurrences_df.groupBy("word").agg(
        count_if(~once_per_row).alias("occurrences"),
        count_if(once_per_row).alias("review_rows"),
        avg(when(once_per_row, valid_rating_or_null(roles.rating))).alias(
            "average_rating"
        ),
    )
    metric_columns = ("occurrences", "review_rows", "average_rating")
    return (
        word_list.candidates(words_df, "word", form="term")
        .filter(contains("word", "term"))
        .groupBy("word", *metric_columns)
        .agg(F.min(struct(-length("term"), "term"))["term"].alias("term"))
        .filter(col("term") != col("word"))
        .select("word", "term", *metric_columns)
    )


def offence_rates(
    df: DataFrame,
    word_list: WordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Count each entity's rejected and masked current reviews, and average its rating with and without rejections."""
    reviews_df = df.filter(col(roles.text) != "").select(*roles.columns)
    rating = valid_rating_or_null(roles.rating)
    return (
        moderate(latest_per_key(reviews_df, roles), word_list, policy, roles.text)
        .groupBy(roles.entity)
        .agg(
            count("*").alias("review_count"),
            count_if(~is_accepted()).alias("rejected_reviews"),
            count_if(is_accepted() & (F.size("hits") > 0)).alias("masked_reviews"),
            (count_if(~is_accepted()) / count("*")).alias("rejected_share"),
            avg(rating).alias("rating_all"),
            avg(when(is_accepted(), rating)).alias("rating_kept"),
        )
    )


def find_rejected_updates(
    df: DataFrame,
    word_list: WordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Find reviews whose latest version was rejected, leaving an older version visible."""
    key = list(roles.key)
    published_at = col(roles.time)
    moderated_df = moderate(
        df.filter(published_at.isNotNull()), word_list, policy, roles.text
    )
    # All join inputs reuse this shuffle, so the texts are searched only once.
    versions_df = moderated_df.groupBy(*key, roles.time).agg(
        F.max(is_accepted()).alias("shown")
    )
    latest_accepted_df = (
        versions_df.filter("shown")
        .groupBy(*key)
        .agg(F.max(published_at).alias("shown_at"))
    )
    return (
        salted_join(
            versions_df.filter(~col("shown")), latest_accepted_df, key, roles.time
        )
        .filter(published_at > col("shown_at"))
        .groupBy(*key, "shown_at")
        .agg(
            F.max(published_at).alias("rejected_at"),
            count("*").alias("rejected_versions"),
        )
    )


def audit_sample(
    uploads_df: DataFrame,
    word_list: WordList,
    size: int = 20,
    seed: int = 0,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Sample up to ``size`` distinct, unmasked reviews per upload day and outcome (``clean``, ``masked``, ``rejected``).

    Selecting the smallest seeded hashes makes the sample uniform and deterministic. Each task emits only its
    local top N, so no stratum is shuffled to a single partition in full.
    """
    stratum_columns = [UPLOAD_DAY, "outcome"]
    review_columns = [*roles.key, roles.text]
    outcome = (
        when(~is_accepted(), "rejected")
        .when(F.size("hits") > 0, "masked")
        .otherwise("clean")
    )
    population_df = (
        moderate(
            uploads_df.filter(col(roles.text) != ""), word_list, policy, roles.text
        )
        .select(
            utc_day(UPLOADED_AT).alias(UPLOAD_DAY),
            outcome.alias("outcome"),
            *review_columns,
        )
        .distinct()
    )
    stratum_sizes_df = population_df.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*stratum_columns).orderBy(
        row_hash(UPLOAD_DAY, *review_columns, seed=seed), *review_columns
    )
    sample_df = population_df.withColumn(
        "sample_no", row_number().over(sample_window)
    ).filter(col("sample_no") <= size)
    return join_on_key(sample_df, stratum_sizes_df, stratum_columns).select(
        *stratum_columns, "sample_no", "stratum_size", *review_columns
    )
