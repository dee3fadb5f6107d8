from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, groupby

import pytest

from reviewsieve.llm import queries
from reviewsieve.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import assert_same_rows, create_df, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def create_benchmark_df(spark, items: list[tuple]):
    return create_df(spark, items, "item_id long, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def compute_expected_contamination(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Find overlap spans by brute force, comparing every benchmark n-gram with every document n-gram."""
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            ngram_size, covered = min(13, len(item_words)), set()
            for doc_start in range(len(words) - ngram_size + 1):
                for item_start in range(len(item_words) - ngram_size + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            words[doc_start : doc_start + ngram_size],
                            item_words[item_start:],
                        )
                    )
                    if mismatches <= 2 * ngram_size // 13:
                        covered.update(range(doc_start, doc_start + ngram_size))
            for _, run in groupby(
                enumerate(sorted(covered)), lambda pair: pair[1] - pair[0]
            ):
                positions = [position for _, position in run]
                expected.append((doc_id, item_id, positions[0], positions[-1] + 1))
    return expected


@pytest.mark.parametrize("filter_bits", [8, 27])
def test_matches_any_two_word_substitutions_but_not_three(spark, filter_bits):
    exact = generate_text(1, 13)
    long = generate_text(2, 30)
    short = generate_text(3, 9)
    tiny = generate_text(4, 7)
    items = [
        (1, exact),
        (2, long),
        (3, short),
        (4, tiny),
        (5, None),
        (6, ""),
        (7, long),
    ]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(exact.split())
        )
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    texts += [
        f"{generate_text(5, 4)} “{long.upper().replace('SS', 'ß').replace(' ', ',\n')}”! {generate_text(6, 20)} {long}"
    ]
    texts += [
        short,
        f"{short} {tiny}",
        short.replace(short.split()[-1], "other"),
        " ".join(long.split()[9:22]),
    ]
    texts += [" ".join(long.split()[:7]), " ".join(long.split()[7:14]), None]
    rows = list(enumerate(texts))
    expected = compute_expected_contamination(rows, items)
    assert [row[0] for row in expected if row[1] == 1] == list(range(78))
    assert_same_rows(
        find_overlaps(
            documents(spark, rows),
            create_benchmark_df(spark, items),
            filter_bits=filter_bits,
        ),
        expected,
    )


def test_matches_short_items_and_unsegmented_cjk_text(spark):
    question = "中国最长的河流是哪一条？它流经多少个省份"
    items = [(size, generate_text(size, size)) for size in range(1, 13)] + [
        (20, question)
    ]
    texts = [
        f"{generate_text(50, 9)} {' '.join('other' if i in positions else word for i, word in enumerate(item.split()))}"
        for size, item in items[:12]
        for positions in [(), *combinations(range(size), 1), (0, size - 1)]
    ]
    texts += [
        f"老师问道{question}，学生回答",
        f"abc{question.replace('流经', '穿过')}",
        question[:12],
    ]
    rows = list(enumerate(texts))
    expected = compute_expected_contamination(list(enumerate(texts)), items)
    assert Counter(row[1] for row in expected) == {
        **{n: 1 if n < 7 else n + 1 for n in range(1, 13)},
        20: 2,
    }
    docs = documents(spark, rows)
    overlaps = find_overlaps(docs, create_benchmark_df(spark, items))
    assert_same_rows(overlaps, expected)
    assert (
        drop_contaminated(docs, overlaps, telling_words=5).count()
        == len(rows) - len(expected) + 4
    )


def test_matches_shared_prompt_without_cross_join(spark):
    prompt = generate_text(1, 15)
    items = [(n, f"{prompt} {generate_text(n + 10, 10)}") for n in range(200)] + [
        (n, generate_text(2, 8)) for n in range(200, 240)
    ]
    rows = [
        (n, f"{generate_text(n + 500, 3)} {prompt} {generate_text(n + 900, 10)}")
        for n in range(20)
    ]
    rows += [
        (20, items[77][1].replace(prompt.split()[4], "other")),
        (21, f"{generate_text(2, 7)} other"),
        (22, generate_text(1, 10)),
    ]
    actual = collect_rows(
        find_overlaps(documents(spark, rows), create_benchmark_df(spark, items))
    )
    expected = compute_expected_contamination(rows, items)

    def expand_spans(overlaps: list[tuple]) -> set[tuple]:
        return {
            (doc_id, item_id, i)
            for doc_id, item_id, start, stop in overlaps
            for i in range(start, stop)
        }

    assert expand_spans(actual) == expand_spans(expected) and (
        20,
        77,
        24,
    ) in expand_spans(actual)
    assert {position[::2] for position in expand_spans(actual)} == {
        position[::2] for position in expand_spans(expected)
    }
    assert 2 * len(rows) < len(expected) / 50
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("most_sharers", [0, 32])
def test_report_includes_all_items_sharing_a_prompt_and_full_overlap_length(
    spark, most_sharers
):
    prompt = generate_text(1, 20)
    items = [(n, f"{prompt} {generate_text(n + 10, 10)}") for n in range(40)]
    docs = documents(spark, [(1, items[39][1]), (2, prompt), (3, generate_text(1, 10))])
    report = build_contamination_report(
        docs,
        find_overlaps(
            docs, create_benchmark_df(spark, items), most_sharers=most_sharers
        ),
    )
    assert_same_rows(
        report,
        [
            (1, True, list(range(40)), 30),
            (2, True, list(range(40)), 20),
            (3, False, [], 0),
        ],
    )


def test_edge_cases_are_reported_and_filtered_with_columns_preserved(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    overlaps = find_overlaps(
        docs,
        create_benchmark_df(
            spark, [(1, generate_text(1, 40_000)[-200:]), (2, generate_text(4, 20))]
        ),
    )
    report = collect_rows(
        build_contamination_report(docs, overlaps).select("doc_id", "contaminated")
    )
    assert_same_rows(report, [(row[0], row[0] in (7, None)) for row in EDGE_CASE_ROWS])
    clean_df = drop_contaminated(docs, overlaps)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text", "source"),
        [row for row in EDGE_CASE_ROWS if row[0] not in (7, None)],
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, generate_text(1, 20))]), (EDGE_CASE_ROWS[:6], [])]
)
def test_empty_input_returns_no_overlaps(spark, rows, items):
    assert (
        collect_rows(
            find_overlaps(documents(spark, rows), create_benchmark_df(spark, items))
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#######",))


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, larger_sample_dir
):
    items = [
        " ".join(tokenize(text))
        for _, text in read_table(larger_sample_dir, "benchmark")
    ]
    texts = {
        doc_id: " ".join(tokenize(text))
        for doc_id, text, *_ in read_table(larger_sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(flag for _, flag in expected)
    report = queries.benchmark_contamination(spark, larger_sample_dir)
    assert_same_rows(report.select("doc_id", "contaminated"), expected)


def test_query_matches_brute_force_with_word_substitutions(spark, tmp_path):
    rng = random.Random(1)
    items = [(size, generate_text(size, size)) for size in (3, 7, 12, 13, 25)]
    quotes = [
        [
            word if rng.random() > 0.15 else "other"
            for word in rng.choice(items)[1].split()
        ]
        for _ in range(200)
    ]
    rows = [
        (
            n,
            f"{generate_text(n + 100, 5)} {' '.join(quote)} {generate_text(n + 400, 5)}",
        )
        for n, quote in enumerate(quotes)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_benchmark_df(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    max_overlap = Counter()
    for doc_id, _, start, stop in compute_expected_contamination(rows, items):
        max_overlap[doc_id] = max(max_overlap[doc_id], stop - start)
    report = queries.benchmark_contamination(spark, str(tmp_path)).drop("item_ids")
    assert_same_rows(
        report,
        [
            (n, max_overlap[n] >= queries.MIN_CONTAMINATION_WORDS, max_overlap[n])
            for n, _ in rows
        ],
    )
