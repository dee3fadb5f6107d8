"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad click prediction", 2013: learning rates are per coordinate, and L1
regularisation keeps most weights at exactly 0, so the model is small enough to broadcast. A single insult makes a
text toxic regardless of its length, so each feature counts once per text and there is no length normalisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from reviewsieve.llm.frames import Workspace, eager_shuffle_cleanup
from reviewsieve.llm.words import (
    GOLDEN_GAMMA,
    HashedWords,
    sanitise_utf8,
    sorted_distinct,
    hash_words_in_batches,
)

# Unigrams, bigrams and 1-skip bigrams, as offsets from the first word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes of these byte lengths are features too, so that the model generalises across inflections.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_FILTER_SHIFT = np.uint64(64 - 22)
_CONFIDENCE = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``most_examples`` caps the number of labelled rows, which are sampled by id hash.

    Each feature gets its own coordinate as long as there are at most ``2 ** table_bits`` features. Otherwise all are
    hashed into a table of that size, which bounds the data collected or broadcast without dropping any feature.
    ``alpha``, ``beta``, ``l1`` and ``l2`` are the FTRL hyperparameters.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.01
    epochs: int = 6
    most_examples: int = 50_000
    table_bits: int = 22
    examples_per_task: int = 5_000

    def weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights from the adjusted gradient sum ``z`` and the squared gradient sum ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def can_gain_weight(self, toxic_count: Column, num_tasks: int) -> Column:
        """Check whether a feature's accumulated gradient could exceed ``l1``. If not, its weight always stays 0.

        A feature's value is highest when it occurs only in toxic texts, and each gradient is bounded by that value.
        """
        max_epoch_gradient = toxic_count * toxic_count / (toxic_count + _CONFIDENCE**2)
        return (
            max_epoch_gradient * (1 + (self.epochs - 1) / max(num_tasks, 1)) > self.l1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted feature hashes, their non-zero weights, the bias, and the hash width in bits."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored as having no features."""

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = _FeatureTable(self.features, self.bits)
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for row_slice, words in hash_words_in_batches(texts):
                    text_indices, feature_indices = table.present(words)
                    logits[row_slice] += np.bincount(
                        text_indices,
                        self.weights[feature_indices],
                        row_slice.stop - row_slice.start,
                    )
                yield pa.array(_sigmoid(logits))

        return score_texts(sanitise_utf8(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score(text_column) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels``, using only text features.

    Null labels are skipped, and duplicate labels for an id resolve to the highest. Documents are deduplicated by id,
    keeping the greatest text in code point order. If there are no labelled texts, every score is near 0. Other
    columns are ignored. Training is deterministic.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        sample = workspace.save(
            _sample_labelled_ids(
                docs, labels, config.most_examples, id_column, label_column
            )
        )
        examples, metrics = workspace.save_and_measure(
            _build_examples(docs, sample, id_column, text_column),
            rows=count("*"),
            toxic=count_if(col("label") == 1),
        )
        base_rate = (metrics["toxic"] + 0.01) / (metrics["rows"] + 1)
        num_tasks = -(-metrics["rows"] // config.examples_per_task)
        for bits in (64, config.table_bits):
            features, toxic_counts = _select_candidate_features(
                examples, bits, config, num_tasks
            )
            if len(features) <= 1 << config.table_bits:
                break
        values = _compute_feature_values(
            examples, features, bits, toxic_counts, base_rate
        )
        # Most features in a text have value 0. Dropping them keeps the input to each epoch small.
        features, values = features[values > 0], values[values > 0]
        vectors = examples.select(
            "lot", "label", _feature_indices(features, bits).alias("features")
        )
        weights = _fit(vectors, values, config, num_tasks)

    weights, bias = weights[:-1] * values, (
        weights[-1] if metrics["rows"] else np.log(base_rate)
    )
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], float(bias), bits
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def _hash_features(
    words: HashedWords, bits: int
) -> Iterator[tuple[np.ndarray, tuple[int, ...]]]:
    """For each feature type, yield its hashes at every position, masked to the top ``bits``, and its word offsets."""
    high_bits_mask = np.uint64((1 << 64) - (1 << 64 - bits))
    yield from (
        (words.grams(offsets) & high_bits_mask, offsets) for offsets in NGRAM_OFFSETS
    )
    yield from ((words.stems(length) & high_bits_mask, (0,)) for length in STEM_LENGTHS)


def _sample_labelled_ids(
    docs: DataFrame, labels: DataFrame, max_ids: int, id_column: str, label_column: str
) -> DataFrame:
    """Sample up to ``max_ids`` document ids, each with its ``label`` and a ``repeated`` flag for duplicate ids."""
    label = (col(label_column).cast("int") > 0).cast("int")
    valid_labels = labels.select(
        col(id_column).alias("id"), label.alias("label")
    ).dropna()
    doc_ids = docs.groupBy(col(id_column).alias("id")).agg(
        (count("*") > 1).alias("repeated")
    )
    labelled_ids = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(doc_ids, "id")
    )
    return labelled_ids.orderBy(xxhash64("id"), "id").limit(max_ids)


def _build_examples(
    docs: DataFrame, sample: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Build one example per sampled id. Only texts of duplicate ids are shuffled, one per id and task."""
    texts = docs.select(
        col(id_column).alias("id"), sanitise_utf8(text_column).alias("text")
    )
    unique_docs = texts.join(broadcast(sample.filter(~col("repeated"))), "id").select(
        "id", "label", "text"
    )
    deduped_docs = (
        texts.join(broadcast(sample.filter("repeated")), "id")
        .groupBy("id", "label")
        .agg(F.max("text"))
    )
    return unique_docs.union(deduped_docs).select(
        xxhash64("id", "text").alias("lot"), "label", "text"
    )


def _select_candidate_features(
    examples: DataFrame, bits: int, config: TrainingConfig, num_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that could pass the L1 threshold and their document frequencies in toxic texts.

    Collects at most one feature more than the table holds, so that the caller can detect overflow.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in hash_words_in_batches(batch["text"]):
                occurrences = []
                for hashes, offsets in _hash_features(words, bits):
                    positions = words.within_one_text(np.arange(len(hashes)), offsets)
                    occurrences.append(
                        (hashes[positions], words.text_of(positions).view(np.uint64))
                    )
                all_hashes, text_indices = map(np.concatenate, zip(*occurrences))
                deduped_hashes = all_hashes[
                    np.unique(
                        all_hashes + text_indices * GOLDEN_GAMMA, return_index=True
                    )[1]
                ]
                features, doc_freqs = np.unique(deduped_hashes, return_counts=True)
                yield pa.record_batch(
                    {"feature": features.view(np.int64), "texts": doc_freqs}
                )

    partial_counts = (
        examples.filter(col("label") == 1)
        .select("text")
        .mapInArrow(count_features, "feature long, texts long")
    )
    total_counts = partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))
    candidates = total_counts.filter(config.can_gain_weight(col("texts"), num_tasks))
    candidates = candidates.limit((1 << config.table_bits) + 1).toArrow()
    features = candidates["feature"].to_numpy().view(np.uint64)
    sort_order = np.argsort(features)
    return features[sort_order], candidates["texts"].to_numpy()[sort_order]


def _feature_indices(features: np.ndarray, bits: int) -> Column:
    @arrow_udf("array<int>")
    def lookup_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _FeatureTable(features, bits)
        for texts in batches:
            chunks = []
            for _, words in hash_words_in_batches(texts):
                text_indices, feature_indices = table.present(words)
                offsets = np.searchsorted(text_indices, np.arange(len(words.bounds)))
                chunks.append(
                    pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32))
                )
            yield pa.concat_arrays(chunks)

    return lookup_indices("text")


def _compute_feature_values(
    examples: DataFrame,
    features: np.ndarray,
    bits: int,
    toxic_counts: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Compute each feature's value, 0 to 1: how far the Wilson lower bound of its toxic rate exceeds the base rate.

    Without this scaling, the hundreds of common words in a text would outweigh the few informative ones.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _FeatureTable(features, bits)
        counts = np.zeros(len(features), dtype=np.int64)
        for batch in batches:
            for _, words in hash_words_in_batches(batch["text"]):
                counts += np.bincount(table.present(words)[1], minlength=len(features))
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_features, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.ones(len(features))
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    toxic_rate = toxic_counts / doc_freqs
    z2_over_n = _CONFIDENCE**2 / doc_freqs
    lower_bound = (
        toxic_rate
        + z2_over_n / 2
        - np.sqrt(z2_over_n * toxic_rate * (1 - toxic_rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _fit(
    vectors: DataFrame, values: np.ndarray, config: TrainingConfig, num_tasks: int
) -> np.ndarray:
    """Fit the weights, with the bias last. Each epoch trains on the shards in parallel and averages their updates.

    Examples are sharded once and cached. A shard lost to an executor failure is recomputed from the saved examples.
    """
    values = np.append(values, 1.0)
    l1 = np.append(np.full(len(values) - 1, config.l1), 0.0)
    state = np.zeros((2, len(values)))

    def run_epoch(examples: pa.Table) -> pa.Table:
        z, n = state.copy()
        examples = examples.sort_by("lot")
        for label, feature_indices in zip(
            examples["label"].to_pylist(), examples["features"]
        ):
            active = np.append(feature_indices.values.to_numpy(), len(values) - 1)
            weights = config.weights(z[active], n[active], l1[active])
            x = values[active]
            prev_n = n[active]
            gradient = (_sigmoid(weights @ x) - label) * x
            n[active] = prev_n + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(n[active]) - np.sqrt(prev_n)) / config.alpha * weights
            )
        changed = np.flatnonzero(n != state[1])
        return pa.table(
            {
                "feature": changed,
                "z": (z - state[0])[changed],
                "n": (n - state[1])[changed],
            }
        )

    def deterministic_sum(name: str) -> Column:
        """Sum in sorted order, so that the result does not depend on task completion order."""
        return aggregate(
            sort_array(collect_list(name)), lit(0.0), lambda acc, x: acc + x
        ).alias(name)

    if not num_tasks:
        return config.weights(*state, l1)
    shards = (
        vectors.withColumn("task", pmod("lot", lit(num_tasks)))
        .repartition(num_tasks, "task")
        .persist()
    )
    try:
        for _ in range(config.epochs):
            deltas = shards.groupBy("task").applyInArrow(
                run_epoch, "feature long, z double, n double"
            )
            totals = (
                deltas.groupBy("feature")
                .agg(deterministic_sum("z"), deterministic_sum("n"))
                .toArrow()
            )
            state[:, totals["feature"].to_numpy()] += (
                np.stack([totals["z"].to_numpy(), totals["n"].to_numpy()]) / num_tasks
            )
    finally:
        shards.unpersist()
    return config.weights(*state, l1)


class _FeatureTable:
    """Binary search lookup of feature hashes, with a prefilter on the top bits that rejects nearly all misses."""

    def __init__(self, features: np.ndarray, bits: int) -> None:
        self._features, self._bits = features, bits
        self._possible = np.zeros(1 << (64 - int(_FILTER_SHIFT)), dtype=bool)
        self._possible[features >> _FILTER_SHIFT] = True

    def present(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) matches as two arrays, sorted by text index."""
        pairs = []
        for hashes, offsets in _hash_features(words, self._bits):
            positions = np.flatnonzero(
                self._possible[(hashes >> _FILTER_SHIFT).view(np.int64)]
            )
            positions = words.within_one_text(positions, offsets)
            feature_indices = np.minimum(
                np.searchsorted(self._features, hashes[positions]),
                len(self._features) - 1,
            )
            is_match = self._features[feature_indices] == hashes[positions]
            pairs.append(
                words.text_of(positions[is_match]) << 32 | feature_indices[is_match]
            )
        distinct_pairs = sorted_distinct(np.concatenate(pairs))
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF
