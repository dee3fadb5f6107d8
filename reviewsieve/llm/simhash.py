"""SimHash near-duplicate detection, with candidate pairs pruned by the pigeonring principle.

A fingerprint's ``m`` segments are treated as a ring. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``l`` segments differs in at most ``l * d / m`` bits (Qin and Xiao,
"Pigeonring", 2018). Short chains allow few combinations of differing segments, so they can be used as join keys:
8 segments, distance 3 and chains of 5 give 24 keys of 32 bits, versus 4 keys of 16 bits with the pigeonhole
principle. Pairs that share a key are then filtered on the longer chains, and finally on the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewsieve.llm.components import find_connected_components
from reviewsieve.llm.frames import (
    Workspace,
    filter_by_id,
    salted_join,
    with_group_totals,
)
from reviewsieve.llm.words import batch_slices, positions_in_runs

FINGERPRINT_BITS = 64
SEED = 42
# The planner estimates size from the file on disk, but ids take many times more memory when broadcast.
MAX_BROADCAST_IDS = 500_000
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for matching fingerprints within a Hamming ``distance``. The other fields only affect performance."""

    distance: int = 3
    segments: int = 8
    key_chain: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.distance < self.segments <= FINGERPRINT_BITS
            and 1 <= self.key_chain <= self.segments
        ):
            raise ValueError(
                "wanted: distance < segments <= 64 and 1 <= key_chain <= segments"
            )

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments

    def segment_masks(self) -> list[int]:
        bounds = [
            FINGERPRINT_BITS * index // self.segments
            for index in range(self.segments + 1)
        ]
        return [(1 << high) - (1 << low) for low, high in pairwise(bounds)]

    def key_masks(self) -> list[int]:
        """Return a bitmask of the matching segments for each chain and allowed combination of differing segments."""
        allowed = [
            differing
            for differing in combinations(
                range(self.key_chain), self.budget(self.key_chain)
            )
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(differing, 1)
            )
        ]
        ring_masks = self.segment_masks() * 2
        return sorted(
            {
                sum(
                    ring_masks[start + offset]
                    for offset in range(self.key_chain)
                    if offset not in differing
                )
                for start in range(self.segments)
                for differing in allowed
            }
        )

    def viable(self, xor_values: np.ndarray, start: int) -> np.ndarray:
        """Return indices of XORed pairs within budget on every chain from segment ``start``, except the full ring."""
        ring_masks = self.segment_masks() * 2
        indices = np.arange(len(xor_values))
        chain_mask = 0
        for length in range(1, self.segments):
            chain_mask |= ring_masks[start + length - 1]
            indices = indices[
                np.bitwise_count(xor_values[indices] & np.uint64(chain_mask))
                <= self.budget(length)
            ]
        return indices

    def linked(self, xor_values: np.ndarray) -> np.ndarray:
        """Return indices of XORed pairs that have a viable chain and are within the Hamming distance threshold."""
        candidates = np.unique(
            np.concatenate(
                [self.viable(xor_values, start) for start in range(self.segments)]
            )
        )
        return candidates[np.bitwise_count(xor_values[candidates]) <= self.distance]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, after ASCII lowercasing.

    Words are split on ASCII whitespace. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
        for start in range(0, num_shingles, _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH + width - 1]
            shingles = map(b" ".join, zip(*(batch[offset:] for offset in range(width))))
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
            )
            bit_counts += (
                np.unpackbits(hashes)
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            compute_simhash(content.as_py()) for content in contents
        )
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash_udf(coalesce(text, lit("")).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: HammingSearchConfig = HammingSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's smallest id) for each row.

    Texts without words all have fingerprint 0 and form one group. Ids are only used as labels, so duplicate rows are
    grouped like any other copies, and a null id joins its group but is ignored when choosing the label. Very long
    texts are not truncated. Empty input gives empty output. Other columns are ignored.
    """
    fingerprints = docs.select(
        col(id_column).alias("doc_id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(fingerprints, config)


def group_fingerprints(
    fingerprints: DataFrame,
    config: HammingSearchConfig = HammingSearchConfig(),
    tile_size: int = 512,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are deduplicated into one node. A join key shared by more than ``tile_size`` nodes is split
    into slices, and each pair of slices is searched separately, which bounds task size without missing any matches.
    Both sides of every join grow with the corpus, so neither is broadcast.
    """
    workspace = Workspace(fingerprints.sparkSession, "simhash")
    fingerprints = workspace.save(fingerprints.select("doc_id", "fingerprint"))
    nodes = workspace.save(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = find_connected_components(
        _build_edges(nodes.select("fingerprint"), config, tile_size), workspace
    )

    node_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    node_roots = workspace.save(
        node_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    labels = with_group_totals(
        node_roots, ["root"], ["fingerprint"], component_id=(F.min, "doc_id")
    )
    grouped = salted_join(
        fingerprints.hint("merge"),
        labels.select("fingerprint", "component_id"),
        ["fingerprint"],
        ["doc_id"],
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns and every row with that id."""
    ids = (
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .select("doc_id")
        .distinct()
    )
    ids, metrics = Workspace(docs.sparkSession, "representatives").save_and_measure(
        ids, ids=F.count("*")
    )
    ids = ids if metrics["ids"] <= MAX_BROADCAST_IDS else ids.hint("merge")
    return filter_by_id(docs, ids, id_column, "left_semi")


def _build_edges(
    nodes: DataFrame, config: HammingSearchConfig, tile_size: int
) -> DataFrame:
    """Build a sparse edge list that preserves connectivity, with a few edges per node instead of all matching pairs."""
    masks = np.array(config.key_masks(), dtype=np.uint64).view(np.int64).tolist()
    join_keys = array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
            for mask in masks
        )
    )
    keyed = nodes.select("fingerprint", explode(join_keys).alias("key"))
    shared_keys = keyed.groupBy("key").count().filter(col("count") > 1)
    # Force a sort-merge join: the planner sizes exploded rows by their source file and would broadcast all keys.
    members = salted_join(keyed.hint("merge"), shared_keys, ["key"], ["fingerprint"])
    members = members.withColumn("slices", ceil(col("count") / tile_size))

    own_slice = pmod(xxhash64("fingerprint"), "slices")
    other_slice = col("other")
    tiles = (
        members.select("*", explode(sequence(lit(0), col("slices") - 1)).alias("other"))
        .groupBy("key", least(own_slice, other_slice), greatest(own_slice, other_slice))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for row_slice in batch_slices(sizes, 1 << 16):
                fingerprints = batch["members"][row_slice].flatten().to_numpy()
                yield pa.record_batch(
                    _find_spanning_edges(fingerprints, sizes[row_slice], config),
                    names=["left", "right"],
                )

    return tiles.select("members").mapInArrow(find_edges, "left long, right long")


def _find_spanning_edges(
    fingerprints: np.ndarray, sizes: np.ndarray, config: HammingSearchConfig
) -> list[np.ndarray]:
    """Search concatenated tiles and return edges from each fingerprint to the smallest one in its component."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    remaining_in_tile = np.repeat(sizes, sizes) - positions_in_runs(sizes) - 1
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        indices = indices[remaining_in_tile[indices] >= offset]
        left = node_ids[indices]
        right = node_ids[indices + offset]
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        matches = config.linked((distinct[left] ^ distinct[right]).view(np.uint64))
        roots = _union_components(roots, left[matches], right[matches])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [distinct[non_roots], distinct[roots[non_roots]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
