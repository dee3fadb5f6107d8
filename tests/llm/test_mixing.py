from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from reviewsieve.llm import mixing, queries
from reviewsieve.llm.mixing import plan_mix, assign_schedules_round_robin, with_position
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_table,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii


def create_schedules_df(spark, **weights: list[float]):
    return create_df(spark, weights.items(), "source string, schedule array<double>")


def compute_expected_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    """Return per-source word counts and 5:2:1 weighted targets, redistributing any excess over three epochs."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(lower_ascii(text).split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_source_mix_meets_targets_within_half_a_document_and_is_deterministic(
    spark, larger_sample_dir
):
    rows = [
        (doc_id, text, source)
        for doc_id, text, _, source, _ in read_table(larger_sample_dir, "documents")
    ]
    (sizes, targets), actual = compute_expected_targets(rows), sorted(
        collect_rows(queries.source_mix(spark, larger_sample_dir))
    )
    expected = [
        (n, len(lower_ascii(text).split()), sizes[source], targets[source])
        for n, text, source in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for name, target in targets.items():
        source_rows = [
            row for row, (*_, source) in zip(actual, sorted(rows)) if source == name
        ]
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2
        )
    assert all(
        sampled_words in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_words, *_ in actual
    )
    assert actual == sorted(collect_rows(queries.source_mix(spark, larger_sample_dir)))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS + [(40, "", "no words")], []])
def test_mix_caps_targets_and_preserves_columns_for_edge_case_rows(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(
        docs, assign_schedules_round_robin(docs.select("source"), queries.CURRICULUM)
    )
    planned = collect_rows(
        mix.documents.select("doc_id", "source", "source_size", "target", "copies")
    )
    sizes, targets = compute_expected_targets(rows) if rows else ({}, {})
    assert_same_rows(
        [row[:4] for row in planned],
        [(n, s, sizes[s], float(targets[s])) for n, _, s in rows],
    )
    arranged_df = mix.arrange(docs)
    assert arranged_df.columns == docs.columns
    assert_same_rows(
        arranged_df.select("doc_id", "source"),
        [row[:2] for row in planned for _ in range(row[4])],
    )


def test_sampling_follows_source_schedules(spark):
    sources = ["fading", "rising", "flat", "paused", "unlisted"]
    docs = documents(spark, [(n, "one two three", sources[n % 5]) for n in range(3000)])
    mix = plan_mix(
        docs,
        create_schedules_df(
            spark, fading=[2, 0], rising=[0, 2], flat=[1], paused=[3, 0, 0, 3]
        ),
    )
    draws = sorted(
        collect_rows(mix.draws.select("position", "time", "source", "size", "doc_id"))
    )
    assert [row[0] for row in draws] == list(
        accumulate((row[3] for row in draws[:-1]), initial=0)
    )
    assert [row[1] for row in draws] == sorted(row[1] for row in draws)
    assert [row[0] for row in collect_rows(mix.arrange(docs).select("doc_id"))] == [
        row[4] for row in draws
    ]
    assert_same_rows(
        with_position(mix.arrange(docs)).select("position", "doc_id"),
        enumerate(row[4] for row in draws),
    )

    times_by_source = defaultdict(list)
    for _, time, source, *_ in draws:
        times_by_source[source].append(time)
    assert {
        source: len(times) for source, times in times_by_source.items()
    } == dict.fromkeys(sources[:4], 750)
    expected_fractions = {"fading": 0.64, "rising": 0.16, "flat": 0.4, "paused": 0.5}
    for source, fraction in expected_fractions.items():
        assert sum(time < 0.4 for time in times_by_source[source]) == pytest.approx(
            750 * fraction, abs=1
        )


def assert_arranged_in_planned_order(spark, rows: list[tuple]) -> str:
    """Assert that rows arranged across many ranges follow the planned draw order, and return the executed plan."""
    docs = documents(spark, rows)
    mix = plan_mix(
        docs,
        create_df(
            spark,
            [("a", [9.0, 1.0]), (None, [0.0, 2.0])],
            "source string, schedule array<double>",
        ),
    )
    planned = sorted(collect_rows(mix.draws.select("position", "key", "doc_id")))
    arranged_df = mix.arrange(docs, words_per_range=200)
    assert [row[0] for row in collect_rows(arranged_df)] == [
        doc_id for *_, doc_id in planned
    ]
    return get_executed_plan(arranged_df.select("*"))


def test_arrange_shuffles_text_once_when_duplicates_span_two_ranges(spark):
    rows = [(n, "word " * (n % 5), "a" if n % 3 == 0 else None) for n in range(900)]
    rows = [row for row in rows if row[2]] * 2 + [row for row in rows if not row[2]]
    plan = assert_arranged_in_planned_order(spark, rows)
    assert "max_by" not in plan and plan.partition("Union")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    "copies, room",
    [(600, 2**30), (0, 0)],
    ids=["a much repeated row", "too many stretches"],
)
def test_arrange_fallback_preserves_order_without_range_lookup(
    spark, monkeypatch, copies, room
):
    monkeypatch.setattr(mixing, "_MOST_BROADCAST_BYTES", room)
    rows = [(n, "word " * (n % 5), "a" if n % 3 == 0 else None) for n in range(900)] + [
        (-1, "again", "a")
    ] * copies
    assert "max_by" in assert_arranged_in_planned_order(spark, rows)


def test_positions_follow_file_order_when_spark_reads_largest_file_first(
    spark, tmp_path
):
    spark.range(300, numPartitions=3).filter("id % 100 < id / 4").write.parquet(
        str(tmp_path / "sorted")
    )
    positioned_df = with_position(spark.read.parquet(str(tmp_path / "sorted")))
    assert_same_rows(
        positioned_df.select("position", "id"),
        enumerate(n for n in range(300) if n % 100 < n / 4),
    )


def test_draws_and_times_match_numerical_integration(spark):
    weights = {"a": [7.0, 5.0, 3.0], "b": [1.0, 3.0, 1.0], "c": [0.0, 0.5, 3.0]}
    docs = documents(
        spark, [(n, "word " * (1 + n * 7 % 23), "abbccc"[n % 6]) for n in range(300)]
    )
    mix = plan_mix(docs, create_schedules_df(spark, **weights))
    time_grid = np.linspace(0, 1, 200_001)
    expected = {}
    planned = sorted(
        collect_rows(
            mix.documents.select("source", "offset", "doc_id", "size", "target")
        )
    )
    for source, schedule in weights.items():
        cumulative_weight = np.cumsum(np.interp(time_grid, [0, 0.5, 1], schedule))
        words_read = 0
        for epoch, (_, _, doc_id, size, target) in product(
            range(3), (row for row in planned if row[0] == source)
        ):
            if words_read + size / 2 < target:
                expected[doc_id, epoch] = np.interp(
                    (words_read + size / 2) / target,
                    cumulative_weight / cumulative_weight[-1],
                    time_grid,
                )
            words_read += size
    draws = collect_rows(mix.draws.select("doc_id", "epoch", "time"))
    assert {row[:2]: row[2] for row in draws} == pytest.approx(
        expected, abs=1e-4
    ) and len(draws) == len(expected)
