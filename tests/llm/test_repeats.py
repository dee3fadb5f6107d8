from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewsieve.llm import queries
from reviewsieve.llm.repeats import _deduplicate_text_chunks, remove_repeats
from reviewsieve.llm.suffix_buckets import MinimizerBucketer, find_repeat_offsets
from tests.helpers import assert_same_rows, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def compute_expected_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Compute the expected repeat removal output by brute force, counting every substring of ``length`` bytes."""
    texts = [memoryview((row[1] or "").encode()) for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        num_spans = sum(is_repeat for is_repeat, _ in groupby(repeat_mask.tolist()))
        expected.append(
            (
                row[0],
                len(text),
                num_spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return expected


def run_repeat_removal(spark, rows: list[tuple], length: int, **options) -> list[tuple]:
    result_df = remove_repeats(documents(spark, rows), length, **options)
    return collect_rows(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )


def count_repeated_words(rows: list[tuple], length: int) -> list[int]:
    tokenized_texts = [re.findall(r"[^\W_]+", (row[1] or "").lower()) for row in rows]
    doc_ngrams = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(length)
            }
        )
        for ngrams in doc_ngrams
    ]


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    rows = read_table(sample_dir, "documents")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            num_spans,
            hashlib.sha256(retained).hexdigest(),
            num_words,
            bool(num_spans or num_words),
        )
        for (doc_id, size, num_spans, retained), num_words in zip(
            compute_expected_repeats(rows, 400), count_repeated_words(rows, 51)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_counts_repeated_words_in_passage_below_byte_threshold(spark):
    passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    snippets = [
        passage,
        passage.upper().replace(" ", ", "),
        short_passage,
        short_passage,
    ]
    rows = [
        (n, f"{generate_text(n, 80)} {snippet} {generate_text(n + 10, 80)}")
        for n, snippet in enumerate(snippets, 20)
    ] + EDGE_CASE_ROWS[:6]
    result_df = remove_repeats(documents(spark, rows), 400, passage_words=51)
    expected = [(row[0], 0, 51 * (row[0] in (20, 21))) for row in rows]
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans)", "n_repeated_words"), expected
    )


def test_long_single_character_run_produces_few_chunks():
    assert (
        len(_deduplicate_text_chunks(MinimizerBucketer(400, 133), b"-" * 1_000_000))
        == 2
    )


def test_edge_case_rows_and_borderline_repeats_match_brute_force(spark):
    def generate_letters(seed: int, count: int) -> str:
        return "".join(random.Random(seed).choices("abcdefgh", k=count))

    rows = EDGE_CASE_ROWS + [
        (20, "A" + generate_letters(1, 400) + "A" + generate_letters(2, 399) + "A"),
        (21, "B" + generate_letters(1, 400) + "B" + generate_letters(2, 399) + "B"),
        (22, generate_letters(3, 450) + "|" + generate_letters(3, 450)),
        (23, "y" * 400),
        (24, "z" * 401),
        (25, generate_letters(4, 7) * 58 + "ab"),
        (26, "é" + generate_letters(5, 399) + "é"),
        (27, "ũ" + generate_letters(5, 399) + "è"),
        (28, generate_letters(6, 200)),
        (29, generate_letters(6, 200)),
        (30, generate_text(1, 40_000)[29_000:34_000]),
    ]
    assert_same_rows(
        run_repeat_removal(spark, rows, 400), compute_expected_repeats(rows, 400)
    )


@pytest.mark.parametrize("most_pieces", [2, 1024])
def test_skewed_buckets_match_brute_force(spark, most_pieces):
    rng = random.Random(1)
    passage = "".join(rng.choices("ab", k=150))

    def generate_mutated_text() -> str:
        start = rng.randrange(60)
        snippet = [
            letter if rng.random() > 0.02 else "c"
            for letter in passage[start : rng.randrange(start, 150)]
        ]
        return "".join(
            rng.choices("ab", k=rng.randrange(30))
            + snippet
            + rng.choices("abé", k=rng.randrange(30))
        )

    rows = [(doc_id, generate_mutated_text()) for doc_id in range(300)]
    assert_same_rows(
        run_repeat_removal(spark, rows, 40, most_pieces=most_pieces),
        compute_expected_repeats(rows, 40),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, [], 400) == []


@given(
    st.lists(st.text("a\0", min_size=1, max_size=60), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_find_repeat_offsets_matches_brute_force(texts, length):
    ends = np.cumsum([len(text) for text in texts])
    joined = "".join(texts)
    starts = [
        i
        for text, end in zip(texts, ends)
        for i in range(end - len(text), end - length + 1)
    ]
    counts = Counter(joined[i : i + length] for i in starts)
    actual = find_repeat_offsets(np.frombuffer(joined.encode(), np.uint8), ends, length)
    assert actual.tolist() == [i for i in starts if counts[joined[i : i + length]] > 1]
