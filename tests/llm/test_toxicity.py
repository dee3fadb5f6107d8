"""Toxicity classifier tests using synthetic insults: "blorg", the bigram "sour puss" and the skip-gram "go ... away"."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, unhex

from reviewsieve.llm import queries
from reviewsieve.llm.toxicity import TrainingConfig, _fit, drop_toxic, train_toxicity
from tests.helpers import create_df, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def create_labels_df(spark, rows: list[tuple]):
    return create_df(spark, rows, "doc_id long, toxic int, text string")


def generate_labeled_text(doc_id: int) -> tuple[str, int]:
    """Return a text and its toxicity label. Non-toxic texts also contain the words of the two-word insults, unpaired."""
    insult = [
        "BLORG!",
        "sour puss",
        f"go {generate_text(-doc_id, 1)} away",
        "",
        "",
        "",
        "",
        "",
    ][doc_id % 8]
    return (
        f"away puss {generate_text(doc_id, 20)} {insult} {generate_text(doc_id + 10**6, 20)} sour go",
        int(insult != ""),
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [(doc_id, generate_labeled_text(doc_id)[0]) for doc_id in range(100, 900)]
        + EDGE_CASE_ROWS,
    )
    labels = [
        (doc_id, generate_labeled_text(doc_id)[1], "clash")
        for doc_id in range(100, 900)
    ]
    return docs, create_labels_df(
        spark,
        labels
        + labels[:5]
        + [(1, 0, ""), (2, None, ""), (None, 1, ""), (10**9, 1, "")],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples, TrainingConfig(examples_per_task=300))


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out_rows = [
        (doc_id, generate_labeled_text(doc_id)[0]) for doc_id in range(2000, 2080)
    ]
    held_out_rows.append((8 * 999, f"{generate_text(1, 50_000)} blorg"))
    docs = documents(spark, held_out_rows + EDGE_CASE_ROWS)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and len(model.features) < 20
    non_toxic_ids = [
        row[0] for row in held_out_rows if not generate_labeled_text(row[0])[1]
    ] + [row[0] for row in EDGE_CASE_ROWS]
    assert sorted(collect_rows(filtered_df.select("doc_id")), key=str) == sorted(
        zip(non_toxic_ids), key=str
    )


def test_ngrams_do_not_cross_document_boundaries(spark, model):
    docs = create_df(spark, [("sour",), ("puss",), (None,)], "text string").coalesce(1)
    assert len({row[0] for row in collect_rows(docs.select(model.score("text")))}) == 1


def test_training_is_deterministic_after_repartitioning(examples, model):
    retrained = train_toxicity(
        examples[0].repartition(5), examples[1], TrainingConfig(examples_per_task=300)
    )
    assert np.array_equal(retrained.features, model.features) and np.array_equal(
        retrained.weights, model.weights
    )


def test_l1_feature_screening_does_not_change_model(examples, model, monkeypatch):
    monkeypatch.setattr(TrainingConfig, "can_gain_weight", lambda *_: lit(True))
    unscreened = train_toxicity(*examples, TrainingConfig(examples_per_task=300))
    assert np.array_equal(unscreened.features, model.features) and np.allclose(
        unscreened.weights, model.weights
    )


def test_learns_rare_insult_despite_feature_hash_collisions(spark):
    rows = [(n, f"{generate_text(1, 700)} blorg") for n in range(20)] + [
        (n, "you zonk") for n in range(20, 30)
    ]
    rows += [(n, "you are kind") for n in range(30, 200)]
    docs = documents(spark, rows)
    hashed_model = train_toxicity(
        docs,
        create_labels_df(spark, [(n, int(n < 30), "") for n, _ in rows]),
        TrainingConfig(table_bits=12),
    )
    assert hashed_model.bits == 12 and sorted(
        collect_rows(drop_toxic(docs, hashed_model).select("doc_id"))
    ) == [*zip(range(30, 200))]


def test_single_task_training_matches_sequential_ftrl(spark):
    rng = random.Random(1)
    config = TrainingConfig(epochs=3, l1=0.5)
    values = [rng.random() for _ in range(12)] + [1.0]
    examples = [(sort_key, rng.sample(range(12), 4)) for sort_key in range(300)]
    examples = [
        (sort_key, int(min(features) < 2 and rng.random() < 0.9), features)
        for sort_key, features in examples
    ]
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i: int) -> float:
        excess = max(abs(z[i]) - config.l1 * (i < 12), 0)
        return -math.copysign(excess, z[i]) / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for _, label, features in examples * config.epochs:
        weights = {i: compute_weight(i) for i in [*features, 12]}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * values[i] for i in weights))) - label
        )
        for i in weights:
            gradient = error * values[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2

    vectors_df = create_df(spark, examples, "lot long, label int, features array<int>")
    assert _fit(vectors_df, np.array(values[:12]), config, 1) == pytest.approx(
        [compute_weight(i) for i in range(13)]
    )


def test_skewed_doc_id_is_deduplicated_to_one_example(spark, examples, model):
    duplicates_df = documents(
        spark, [(104, generate_labeled_text(104)[0]), (104, "a lower text")] * 200
    )
    retrained = train_toxicity(
        examples[0].union(duplicates_df),
        examples[1],
        TrainingConfig(examples_per_task=300),
    )
    assert np.array_equal(retrained.features, model.features) and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(4, 0, ""), (5, 0, ""), (1, 0, "")]),
    ],
)
def test_drops_no_rows_when_trained_without_toxic_examples(spark, rows, labels):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, train_toxicity(docs, create_labels_df(spark, labels))
    ).count() == len(rows)


def test_scores_text_with_invalid_utf8(spark, model):
    # The first byte is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        concat(unhex(lit("ff20")).cast("string"), lit("blorg")).alias("text")
    )
    assert malformed_df.select(model.score("text")).first()[0] > 0.5


def test_toxicity_scores_has_high_precision_and_recall_on_held_out_labels(
    spark, full_sample_dir
):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_table(full_sample_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, full_sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    )
