from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql.functions import expr

from reviewsieve.llm import queries
from reviewsieve.llm.token_counts import (
    apply_edits,
    attach_edits,
    count_tokens,
    read_vocabulary,
)
from tests.helpers import assert_same_rows, create_df, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_DDL = "array<struct<start: long, length: long, replacement: string>>"
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "'s",
    "'",
    "l",
    "42",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x1c",
    "é",
    "中",
    "😋",
    "?!",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def tokens(vocabulary):
    """Return a reference token counter that encodes the full text without chunking."""
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.value,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(20, "\n\n \t" * 4000 + "word  \x1c   x")], []]
)
def test_edge_case_token_counts_match_full_encoding(spark, vocabulary, tokens, rows):
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], tokens(row[1])) for row in rows],
    )


def test_tokenizer_handles_very_long_whitespace_run(spark, vocabulary):
    assert (
        count_tokens(documents(spark, [(1, " " * 1_200_000 + "x")]), vocabulary)
        .first()
        .n_tokens
        == 1_200_000
    )


def test_token_counts_are_correct_after_two_batches_of_random_edits(
    spark, vocabulary, tokens
):
    rng, rows, expected = random.Random(0), [], []

    def generate_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    for doc_id in range(1500):
        original = text = generate_random_text(60)
        edits = []
        for _ in range(rng.randint(0, 8)):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 2, 9, 999])
            replacement = generate_random_text(rng.choice([1, 3, 50]))
            edits.append({"start": start, "length": length, "replacement": replacement})
            text = text[:start] + replacement + text[start + length :]
        rows.append((doc_id, original, edits[:3], edits[3:]))
        expected.append((doc_id, text, tokens(text), len(text)))

    counts_df = count_tokens(
        create_df(
            spark,
            rows,
            f"doc_id long, text string, early {EDITS_DDL}, late {EDITS_DDL}",
        ),
        vocabulary,
        4,
    )
    edited_df = apply_edits(
        apply_edits(counts_df, vocabulary, "early", 4), vocabulary, "late", 4
    )
    assert_same_rows(
        edited_df.selectExpr("doc_id", "text", "n_tokens", "token_tree.chars[1]"),
        expected,
    )


def test_attached_edits_reencode_only_nearby_text(spark, vocabulary, tokens):
    long_text = generate_text(1, 20_000)
    edits = [
        (1, 10, 5, "new"),
        (1, 90_000, None, "!"),
        (1, None, 5, "x"),
        (3, -4, 1, "was null"),
        (4, 99, 2, None),
    ]
    edits_df = create_df(
        spark, edits, "doc_id long, start long, length long, replacement string"
    )
    counts_df = count_tokens(
        documents(spark, [(1, long_text), (2, None), (3, None), (4, "end")]), vocabulary
    )
    edited_df = apply_edits(attach_edits(counts_df, edits_df), vocabulary)
    assert "_edited" in edited_df.columns
    rows = sorted(
        collect_rows(edited_df.select("doc_id", "text", "n_tokens", "reencoded_chars"))
    )
    expected_texts = [
        long_text[:10] + "new" + long_text[15:90_000] + "!" + long_text[90_000:],
        None,
        "was null",
        "end",
    ]
    assert [row[1:3] for row in rows] == [
        (text, tokens(text)) for text in expected_texts
    ]
    assert 0 < rows[0][3] < 1200 and rows[1][3] == 0


def test_edit_in_text_without_spaces_reencodes_only_nearby_text(
    spark, vocabulary, tokens
):
    text = "今天天气很好，我们去公园。" * 8000
    input_df = create_df(
        spark,
        [(text, [{"start": 50_000, "length": 1, "replacement": "雨"}])],
        f"text string, edits {EDITS_DDL}",
    )
    edited_row = apply_edits(count_tokens(input_df, vocabulary), vocabulary).first()
    assert (
        edited_row.n_tokens == tokens(f"{text[:50_000]}雨{text[50_001:]}")
        and edited_row.reencoded_chars < 600
    )


@pytest.mark.parametrize(
    "rows", [[(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], []]
)
def test_null_ids_duplicate_edits_and_ties_resolve_deterministically(
    spark, vocabulary, rows
):
    edits = [
        (None, 4, 1, "z"),
        (1, 0, 2, ""),
        (1, 0, 2, ""),
        (2, 2, 0, "x"),
        (2, 2, 0, "y"),
        (2, 2, 1, "B"),
    ]
    edits_df = create_df(
        spark, edits, "doc_id long, start long, length long, replacement string"
    )
    edited_df = apply_edits(
        attach_edits(count_tokens(documents(spark, rows), vocabulary), edits_df),
        vocabulary,
    )
    expected = {None: "a b z", 1: "b c", 2: "a xyB c"}
    assert_same_rows(
        edited_df.select("doc_id", "text"),
        [(doc_id, expected[doc_id]) for doc_id, _ in rows],
    )


def test_edited_token_counts_matches_full_encoding_before_and_after_edits(
    spark, sample_dir, tokens
):
    edits = expr("array(named_struct('start', 5, 'length', 3, 'replacement', ' new'))")
    report_df = queries.edited_token_counts(
        queries.load(spark, sample_dir, "documents"), edits
    ).drop("reencoded_chars")
    texts = [
        (doc_id, text, f"{text[:5]} new{text[8:]}")
        for doc_id, text, *_ in read_table(sample_dir, "documents")
    ]
    assert_same_rows(
        report_df,
        [
            (doc_id, tokens(text), tokens(edited), len(edited))
            for doc_id, text, edited in texts
        ],
    )
