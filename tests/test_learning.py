"""Tests for the accuracy of the ML jobs on held-out data."""

from __future__ import annotations

import math
import re

import pytest

from reviewsieve.learning import text_models
from reviewsieve.queries import learned
from tests import brute_force as bf
from tests.helpers import create_df, read_table, collect_rows


def root_mean_square(errors) -> float:
    return math.sqrt(bf.mean(error**2 for error in errors))


def is_valid_rating(rating) -> bool:
    return rating is not None and 1 <= rating <= 10


def test_predicted_ratings_outperform_mean_baseline_on_holdout(
    spark, larger_sample_dir
):
    reviews = bf.get_latest_versions(
        [
            row
            for row in read_table(larger_sample_dir, "reviews")
            if None not in row[:2] and row[2]
        ]
    )
    ratings_by_key = {row[:2]: row[3] for row in reviews}
    train_ratings = {
        key: rating
        for key, rating in ratings_by_key.items()
        if is_valid_rating(rating) and key[1] % 5
    }
    predictions = collect_rows(
        learned.predict_missing_ratings(spark, larger_sample_dir)
    )

    assert sorted(row[:2] for row in predictions) == sorted(
        ratings_by_key.keys() - train_ratings.keys()
    )
    assert all(
        1 <= row[3] <= 10
        and (row[2] == "holdout") == is_valid_rating(ratings_by_key[row[:2]])
        for row in predictions
    )
    holdout_pairs = [
        (ratings_by_key[row[:2]], row[3]) for row in predictions if row[2] == "holdout"
    ]
    train_mean = bf.mean(train_ratings.values())
    rmse = root_mean_square(y - y_pred for y, y_pred in holdout_pairs)
    baseline_rmse = root_mean_square(y - train_mean for y, _ in holdout_pairs)
    assert rmse <= 0.85 * baseline_rmse


def test_offence_classifier_meets_auc_threshold_on_holdout(spark, larger_sample_dir):
    labels_by_id = {
        row[0]: row[2] for row in read_table(larger_sample_dir, "judged_reviews")
    }
    predictions = collect_rows(learned.classify_offensive(spark, larger_sample_dir))

    unseen_ids = [
        judged_id
        for judged_id, label in labels_by_id.items()
        if label is None or judged_id % 5 == 0
    ]
    assert sorted(row[0] for row in predictions) == sorted(unseen_ids)
    positive_scores, negative_scores = (
        [row[2] for row in predictions if labels_by_id[row[0]] is label]
        for label in (True, False)
    )
    auc = bf.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.8


def test_suggests_later_banned_terms_or_obfuscated_variants(spark, larger_sample_dir):
    banned_terms = bf.normalize_terms(
        [row[0] for row in read_table(larger_sample_dir, "banned_words")]
    )
    later_terms = (
        bf.normalize_terms(
            [row[1] for row in read_table(larger_sample_dir, "word_list_versions")]
        )
        - banned_terms
    )
    words = re.findall(
        r"\w+",
        " ".join(
            row[2] or "" for row in read_table(larger_sample_dir, "reviews")
        ).lower(),
    )
    common_later_terms = {
        word for word in later_terms & set(words) if words.count(word) >= 5
    }
    suggestions = {
        row[0]
        for row in collect_rows(learned.suggest_banned_words(spark, larger_sample_dir))
    }

    def is_offensive(word: str) -> bool:
        fuzzy_matches = (
            sum(map(str.__ne__, word, term)) <= 3
            for term in banned_terms
            if len(term) <= len(word) and len(term) > 4
        )
        return (
            any(term in word for term in later_terms)
            or bool(re.search(r"\d", word))
            or any(fuzzy_matches)
        )

    assert not any(term in word for word in suggestions for term in banned_terms)
    assert len(suggestions & common_later_terms) >= 0.8 * len(common_later_terms) > 0
    assert bf.mean(map(is_offensive, suggestions)) >= 0.8


@pytest.mark.parametrize(
    "query",
    [
        learned.predict_missing_ratings,
        learned.classify_offensive,
        learned.suggest_banned_words,
    ],
)
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_edge_case_and_empty_tables_produce_no_nulls_or_nans(
    spark, request, query, tables
):
    values = [
        value
        for row in collect_rows(query(spark, request.getfixturevalue(tables)))
        for value in row
    ]
    assert None not in values and not any(
        math.isnan(value) for value in values if isinstance(value, float)
    )


def test_models_handle_empty_training_set_mixed_case_and_null_text(spark, tmp_path):
    texts_df = create_df(spark, [(None,), ("",), ("Fine",)], "text string")
    text_models.train_rating_model(create_df(spark, []), str(tmp_path / "rating"))
    assert {
        row[1]
        for row in collect_rows(
            text_models.predict_ratings(texts_df, str(tmp_path / "rating"))
        )
    } == {5.5}

    # "yuck" is a placeholder offensive term.
    train_df = create_df(
        spark, [("yuck", True), ("fine", False)] * 5, "text string, offensive boolean"
    )
    text_models.train_offence_model(train_df, str(tmp_path / "offence"))
    texts_df = texts_df.union(create_df(spark, [("fINE",), ("YUCK",)], "text string"))
    scores = dict(
        collect_rows(text_models.score_offence(texts_df, str(tmp_path / "offence")))
    )
    assert (
        scores[None] == scores[""]
        and scores["Fine"] == scores["fINE"] < 0.5 < scores["YUCK"]
    )
