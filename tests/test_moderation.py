"""Tests for text masking and review rejection. All offensive terms are placeholders."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewsieve.feed import WORD_RATIO_POLICY, ModerationPolicy
from reviewsieve.functions.grams import build_ngram_index, extract_ngrams
from reviewsieve.operators.moderation import (
    mask_and_filter,
    moderate,
    find_term_matches,
)
from reviewsieve.operators.moderation_reports import audit_sample
from reviewsieve.queries.tables import TABLES
from reviewsieve.sources.word_lists import WordList, WordListHistory
from tests import brute_force as bf
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    word_list,
    write_lines,
)

TERMS = ("grot", "yuck", "", "grotty", "a.b", "  yuck ")

# (text, masked text, character-ratio verdict, word-ratio verdict)
CASES = [
    ("Lovely soup", "Lovely soup", "kept", "kept"),
    (
        "The GROTTY lobby let a fine dinner down",
        "The ****** lobby let a fine dinner down",
        "kept",
        "kept",
    ),
    ("yuck, said the chef.", "****, said the chef.", "offensive", "offensive"),
    ("yuck, said the chefs.", "****, said the chefs.", "kept", "offensive"),
    (
        "yuck but the dumplings compensated",
        "**** but the dumplings compensated",
        "kept",
        "offensive",
    ),
    (
        "A cosy grotto with a long wine list",
        "A cosy ****to with a long wine list",
        "kept",
        "kept",
    ),
    (
        "grot, grotty" + " and so on" * 5,
        "****, ******" + " and so on" * 5,
        "kept",
        "kept",
    ),
    (
        "Try the a.b platter, not the axb one",
        "Try the *** platter, not the axb one",
        "kept",
        "kept",
    ),
    (" \t", " \t", "kept", "no_text"),
    ("", "", "no_text", "no_text"),
    (None, None, "no_text", "no_text"),
]


def create_texts_df(spark, *texts):
    return create_df(spark, [(text,) for text in texts], "text string")


def moderate_texts(
    spark, texts, banned_words, policy=ModerationPolicy(), columns=("masked_text",)
):
    return moderate(create_texts_df(spark, *texts), banned_words, policy).select(
        "text", *columns
    )


def test_character_ratio_policy_masks_and_verdicts(spark):
    moderated_df = moderate_texts(
        spark,
        [case[0] for case in CASES],
        word_list(spark, *TERMS),
        columns=("masked_text", "verdict"),
    )
    assert_same_rows(moderated_df, [case[:3] for case in CASES])


def test_word_ratio_policy_verdicts(spark):
    moderated_df = moderate_texts(
        spark,
        [case[0] for case in CASES],
        word_list(spark, *TERMS),
        WORD_RATIO_POLICY,
        ["verdict"],
    )
    assert_same_rows(moderated_df, [(case[0], case[3]) for case in CASES])


@pytest.mark.parametrize("mask", ["****", "$1\\"])
def test_fixed_mask_replaces_each_match_literally(spark, mask):
    moderated_df = moderate_texts(
        spark,
        ["grottyyuck!", "yuckyuck"],
        word_list(spark, *TERMS),
        ModerationPolicy(mask=mask),
    )
    assert_same_rows(
        moderated_df, [("grottyyuck!", f"{mask}{mask}!"), ("yuckyuck", mask * 2)]
    )


def test_threshold_is_unaffected_by_floating_point_error(spark):
    boundary_texts = ["a.b" + "-" * 7, "a.b" + "-" * 8]
    moderated_df = moderate_texts(
        spark,
        boundary_texts,
        word_list(spark, *TERMS),
        ModerationPolicy(limit=0.1 + 0.2),
        ["verdict"],
    )
    assert_same_rows(moderated_df, zip(boundary_texts, ["offensive", "kept"]))


def test_empty_word_list_masks_nothing(spark):
    accepted_df = mask_and_filter(
        create_texts_df(spark, "yuck", ""), word_list(spark, "", " ")
    )
    assert collect_rows(accepted_df) == [("yuck",)]


@pytest.mark.parametrize("max_inline_characters", [100, 0], ids=["inline", "joined"])
def test_matching_uses_per_character_case_folding(spark, max_inline_characters):
    banned_words = word_list(
        spark, "λόγος", "ß", "skit", "𐐨x", max_inline_characters=max_inline_characters
    )
    expected = [
        ("ΛΌΓΟΣ λόγοσ", "***** *****"),
        ("ẞ ß ss", "* * ss"),
        ("ſKİT", "****"),
        ("𐐀X", "**"),
    ]
    assert_same_rows(
        moderate_texts(spark, [text for text, _ in expected], banned_words), expected
    )


@pytest.mark.parametrize(
    "policy", [ModerationPolicy(), WORD_RATIO_POLICY], ids=["characters", "words"]
)
def test_joined_and_inline_word_lists_give_same_results(spark, policy):
    df = create_texts_df(spark, *odd_tables.TEXTS * 2)
    inline_list, joined_list = (
        word_list(spark, *odd_tables.TERMS, max_inline_characters=size)
        for size in (1000, 3)
    )
    assert_same_rows(
        moderate(df, joined_list, policy),
        collect_rows(moderate(df, inline_list, policy)),
    )
    assert_same_rows(
        find_term_matches(df, joined_list),
        collect_rows(find_term_matches(df, inline_list)),
    )


def test_matches_very_long_term(spark):
    term = "ab" * 2000
    assert_same_rows(
        moderate_texts(spark, [f"x{term}y"], word_list(spark, term, "y")),
        [(f"x{term}y", "x" + "*" * 4001)],
    )


def test_finds_all_matches_in_long_text(spark):
    text = "fine yuck, Grotty " * 20_000
    match_stats_df = find_term_matches(
        create_texts_df(spark, text), word_list(spark, *TERMS)
    ).agg(F.max("hit_no"), F.max("start_position"))
    assert collect_rows(match_stats_df) == [(40_000, len(text) - 6)]


def test_word_list_file_is_reloaded_on_each_read(spark, tmp_path):
    for terms, expected in [
        (["soup"], "Lovely ****"),
        (["﻿love\r", "Y"], "****l* soup"),
    ]:
        banned_words = WordList.read(spark, write_lines(tmp_path / "words.txt", *terms))
        assert_same_rows(
            moderate_texts(spark, ["Lovely soup"], banned_words),
            [("Lovely soup", expected)],
        )


def test_uses_word_list_version_effective_at_row_timestamp(spark):
    version_rows = [(at("2024-01-01"), "soup"), (at("2024-02-01"), "love")]
    history = WordListHistory(
        create_df(spark, version_rows, TABLES["word_list_versions"])
    )
    timestamps = [at("2023-12-31T23:59:59.999999"), at("2024-01-01"), at("2024-02-01")]
    df = create_df(
        spark,
        [(timestamp, "love soup") for timestamp in timestamps],
        "seen timestamp, text string",
    )
    moderated_df = moderate(df, history.in_force_at(col("seen"))).select(
        "seen", "masked_text"
    )
    assert_same_rows(
        moderated_df, zip(timestamps, ["love soup", "love ****", "**** soup"])
    )


def test_audit_sample_ignores_row_order_and_duplicates(spark):
    rows = [
        (1, review_id, f"text {review_id}", 5.0, None, at("2024-06-01"))
        for review_id in range(400)
    ]
    banned_words = word_list(spark, *TERMS)
    sample = collect_rows(
        audit_sample(create_df(spark, rows, TABLES["reviews"]), banned_words)
    )
    assert_same_rows(
        audit_sample(
            create_df(spark, rows[::-1] + rows[:5] * 100, TABLES["reviews"]),
            banned_words,
        ),
        sample,
    )
    assert 100 < bf.mean(row[5] for row in sample) < 300


_ALPHABET = "abAB*.\\[$ éÉ😋"


@settings(max_examples=15, deadline=None, database=None)
@given(
    terms=st.lists(st.text(_ALPHABET, max_size=4), max_size=8),
    values=st.lists(st.text(_ALPHABET + "\n", max_size=30), min_size=20, max_size=40),
)
def test_masking_matches_brute_force_reference(spark, terms, values):
    normalized_terms = bf.normalize_terms(terms)
    moderated_df = moderate_texts(
        spark,
        values,
        word_list(spark, *terms),
        columns=("masked_text", col("verdict") != "kept"),
    )
    assert_same_rows(
        moderated_df,
        [
            (
                text,
                bf.masked(text, normalized_terms),
                bf.is_rejected(text, normalized_terms),
            )
            for text in values
        ],
    )


def test_joined_list_with_mixed_term_lengths_matches_brute_force_using_one_ngram_per_position(
    spark,
):
    rng = random.Random(1)
    terms = {
        "common" + "".join(rng.choices("abé😋 ", k=length)) + "z"
        for length in range(60)
        for _ in range(5)
    }
    texts = [
        "".join(
            term[: rng.choice([99, -1])].upper()
            for term in rng.sample(sorted(terms), 3)
        )
        for _ in range(100)
    ]
    df = create_df(spark, zip(texts), "text string")
    joined_list = word_list(spark, *terms, max_inline_characters=0)
    assert_same_rows(
        moderate(df, joined_list).select("masked_text"),
        [(bf.masked(text, terms),) for text in texts],
    )
    assert len(joined_list.term_lengths) == 60
    assert df.filter(
        F.size(extract_ngrams(col("text"), joined_list.term_lengths)) > F.length("text")
    ).isEmpty()
    assert (
        build_ngram_index(joined_list.terms().select("folded"))
        .filter("gram = 'common'")
        .isEmpty()
    )


@pytest.mark.parametrize("phrases", [[], ["so bad", "y\tso"]], ids=["words", "phrases"])
def test_joined_list_extracts_ngrams_once_per_distinct_word_and_from_full_text_only_for_phrases(
    spark, monkeypatch, phrases
):
    terms = ["grot", "grotty", "a.b", *phrases]
    input_counts = []
    original_candidates = WordList.candidates
    monkeypatch.setattr(
        WordList,
        "candidates",
        lambda *args: input_counts.append(args[1].count())
        or original_candidates(*args),
    )
    words = ["GROTTY", "grotto,", "(a.b)", "so", "bad", "fine\xa0grot"]
    texts = [
        f"{a}\t{b} {c}\n{d}"
        for a in words
        for b in words
        for c in words
        for d in words[:2]
    ]
    moderated_df = moderate_texts(
        spark, texts * 2, word_list(spark, *terms, max_inline_characters=0)
    )
    assert_same_rows(
        moderated_df, [(text, bf.masked(text, terms)) for text in texts * 2]
    )
    assert input_counts == [len(words), *[len(texts)] * bool(phrases)]
