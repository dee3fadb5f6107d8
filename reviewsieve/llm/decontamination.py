"""Detect benchmark passages in training documents, using spaced seeds to tolerate word substitutions.

A seed is a hash of the words at the ``#`` positions of a mask. The masks are chosen so that, wherever the
substitutions fall in an overlap, at least one mask placement avoids them all. Documents and benchmark items are joined
on seed, and the words around each hit are compared.

A prompt shared by many items would pair each of them with every document that contains it. For these frequent seeds,
the join key is instead a hash of the surrounding window, computed for every combination of positions that may be
substituted. Items with the same masked hash form an equivalence class, and classes with the same items form one item
group (the ``team`` column). A document is matched once per group, regardless of group size, and only the merged spans
are expanded to the individual items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from reviewsieve.functions.columns import with_columns_evaluated_once
from reviewsieve.llm.frames import (
    Workspace,
    filter_by_id,
    merge_spans,
    salted_join,
    with_group_totals,
)
from reviewsieve.llm.words import sanitise_utf8, hash_words_in_batches

_MAX_WINDOW_WORDS = 31


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of an item matched with at most ``substitutions`` mismatches.

    Shorter items, down to one word, must match over their full length, with the allowed substitutions scaled
    proportionally and rounded down. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")

    def __post_init__(self) -> None:
        if not all(
            mask[:1] == mask[-1:] == "#" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with # and fit in the window")
        if not self.substitutions < self.window <= _MAX_WINDOW_WORDS:
            raise ValueError(f"wanted: substitutions < window <= {_MAX_WINDOW_WORDS}")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets(self.window)
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {replaced} are replaced"
                )

    def offsets(self, length: int) -> list[tuple[int, ...]]:
        """Return the word offsets of each mask for overlaps of this length.

        A short item that allows ``k`` substitutions uses one evenly spaced mask with ``k + 1`` disjoint placements.
        """
        if length == self.window:
            return [
                tuple(offset for offset, char in enumerate(mask) if char == "#")
                for mask in self.masks
            ]
        step = length * self.substitutions // self.window + 1
        return [tuple(range(0, length - step + 1, step))]

    @property
    def lengths(self) -> range:
        return range(1, self.window + 1)

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before its seed."""
        return max(
            length - offsets[-1] - 1
            for length in self.lengths
            for offsets in self.offsets(length)
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    filter_bits: int = 27,
    most_sharers: int = 32,
) -> DataFrame:
    """Return each maximal overlap as ``doc_id``, ``item_id`` and a zero-based word range [``start``, ``stop``).

    Case, punctuation and whitespace are ignored, and scripts without spaces are tokenised by character. Words are
    compared by their 64-bit hashes. Null texts, empty texts and empty tables produce no overlaps, and long texts are
    never truncated. Rows with the same id are treated as one document. Other columns are ignored.

    Every item that overlaps a document is reported. Seeds that occur more than ``most_sharers`` times in the benchmark
    are matched once for all the items that contain them, which affects performance but not the result.

    Only seeds that pass a Bloom filter of the benchmark's seeds are shuffled. The filter has ``2 ** filter_bits`` bits
    regardless of benchmark size; a fuller filter has more false positives but gives the same result.
    """
    workspace = Workspace(docs.sparkSession, "decontamination")
    item_seeds = workspace.save(
        _extract_seeds(benchmark, item_column, text_column, rule, rule.lengths)
    )
    is_frequent = col("sharers") > most_sharers
    item_seeds, metrics = workspace.save_and_measure(
        with_group_totals(
            item_seeds, ["seed"], ["id", "place"], sharers=(F.sum, lit(1))
        ),
        lengths=collect_set(least("words", lit(rule.window))),
        common=count_if(is_frequent),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, filter_bits)
    )
    doc_seeds = workspace.save(
        _extract_seeds(
            docs, id_column, text_column, rule, metrics["lengths"], bloom_filter
        )
    )
    # Avoid broadcasting document seeds: they grow with the corpus and are many times larger in memory than on disk.
    doc_seeds = doc_seeds.hint("merge")

    rare_seeds = item_seeds.filter(~is_frequent).select(
        "seed", *(col(name).alias(f"item_{name}") for name in doc_seeds.columns[1:])
    )
    windows = _verify_windows(
        salted_join(doc_seeds, rare_seeds, ["seed"], ["id", "place"]), rule
    )
    if metrics["common"]:
        windows = windows.union(
            _find_frequent_seed_spans(
                doc_seeds,
                item_seeds.filter(is_frequent),
                metrics["lengths"],
                rule,
                workspace,
            )
        )
    return merge_spans(windows.withColumnRenamed("id", "doc_id"), ["doc_id", "item_id"])


def build_contamination_report(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    telling_words: int = 1,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and ``longest_overlap`` (in words) for each input row.

    All overlapping items are listed. A document is contaminated if it has an overlap of at least ``telling_words``
    words, the length from which a match is no longer considered coincidental.
    """
    overlap_stats = overlaps.groupBy(col("doc_id").alias("found_id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(col("stop") - col("start")).alias("longest_overlap"),
    )
    doc_ids = docs.select(col(id_column).alias("doc_id"))
    return doc_ids.join(
        overlap_stats, col("doc_id").eqNullSafe(col("found_id")), "left"
    ).select(
        "doc_id",
        coalesce(col("longest_overlap") >= telling_words, lit(False)).alias(
            "contaminated"
        ),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("longest_overlap", lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    telling_words: int = 1,
) -> DataFrame:
    """Drop documents with an overlap of at least ``telling_words`` words, preserving all columns."""
    long_overlaps = overlaps.filter(col("stop") - col("start") >= telling_words)
    contaminated_ids = Workspace(docs.sparkSession, "contaminated").save(
        long_overlaps.select("doc_id").distinct()
    )
    return filter_by_id(docs, contaminated_ids, id_column, "left_anti")


def _build_bloom_filter(item_seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit block.

    Blocks are aggregated on the executors, so the driver collects at most one row per block.
    """
    bits = expr("shiftleft(1L, int(seed & 63)) | shiftleft(1L, int((seed >> 6) & 63))")
    block_index = shiftrightunsigned("seed", 64 - (filter_bits - 6))
    nonzero_blocks = (
        item_seeds.groupBy(block_index.alias("cell"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(1 << (filter_bits - 6), dtype=np.int64)
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[
        (seeds >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    positions = np.flatnonzero(blocks)
    blocks = blocks[positions]
    seeds = seeds[positions]
    bit_mask = np.uint64(63)
    return positions[
        (
            (blocks >> (seeds & bit_mask))
            & (blocks >> (seeds >> np.uint64(6) & bit_mask))
            & np.uint64(1)
        ).astype(bool)
    ]


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    text_column: str,
    rule: OverlapRule,
    lengths: Iterable[int],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds for these overlap lengths, with each seed's text id, text word count, position and context.

    For documents, only seeds that pass ``bloom_filter`` are returned. For benchmark items no filter is given, and each
    item gets the seeds for its own length.
    """
    texts = df.select(
        col(id_column).alias("id"), sanitise_utf8(text_column).alias("text")
    )
    context_offsets = np.arange(-rule.reach, rule.window)
    lengths_by_mask = defaultdict(list)
    for length in lengths:
        for offsets in rule.offsets(length):
            lengths_by_mask[offsets].append(length)

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words in hash_words_in_batches(batch["text"]):
                word_counts = np.diff(words.bounds)
                for offsets, overlap_lengths in lengths_by_mask.items():
                    seeds = words.grams(offsets)
                    if bloom_filter is None:
                        positions = np.flatnonzero(
                            np.isin(
                                np.minimum(word_counts, rule.window), overlap_lengths
                            ).repeat(word_counts)
                        )
                    else:
                        positions = _probe_bloom_filter(seeds, bloom_filter.value)
                    positions = words.within_one_text(positions, offsets)
                    text_indices = words.text_of(positions)
                    context = words.hashes.take(
                        (positions[:, None] + context_offsets).ravel(), mode="clip"
                    ).view(np.int64)
                    yield pa.record_batch(
                        {
                            "seed": seeds[positions].view(np.int64),
                            "id": batch["id"][row_slice].take(text_indices),
                            "words": word_counts[text_indices],
                            "place": positions - words.bounds[text_indices],
                            "context": pa.ListArray.from_arrays(
                                np.arange(len(positions) + 1) * len(context_offsets),
                                context,
                            ),
                        }
                    )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        extract_partition_seeds,
        f"seed long, id {id_type}, words long, place long, context array<long>",
    )


def _verify_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit that are in bounds for both texts and within the substitution limit."""
    mismatch_bits = reduce(
        add,
        (
            when(
                get("context", i) != get("item_context", i), lit(1 << i).cast("long")
            ).otherwise(0)
            for i in range(rule.reach + rule.window)
        ),
    )
    shifts = explode(sequence(lit(0), lit(rule.reach))).alias("shift")
    length = least(col("item_words"), lit(rule.window))
    windows = with_columns_evaluated_once(hits, differences=mismatch_bits).select(
        "*", shifts, length.cast("int").alias("length")
    )

    start, item_start = (
        col(name) - rule.reach + col("shift") for name in ("place", "item_place")
    )
    in_bounds = (least(start, item_start) >= 0) & (start + length <= col("words"))
    in_bounds &= item_start + length <= col("item_words")
    mismatch_count = expr(
        "bit_count(shiftright(differences, shift) & (shiftleft(1L, length) - 1))"
    )
    overlapping = windows.filter(
        in_bounds & (mismatch_count * rule.window <= length * rule.substitutions)
    )
    return overlapping.select(
        "id", "item_id", start.alias("start"), (start + length).alias("stop")
    ).distinct()


def _find_frequent_seed_spans(
    doc_seeds: DataFrame,
    frequent_seeds: DataFrame,
    lengths: list[int],
    rule: OverlapRule,
    workspace: Workspace,
) -> DataFrame:
    """Return spans per document and item that cover what ``_verify_windows`` would find for ``frequent_seeds``."""
    item_lengths = array(least("words", lit(rule.window)))
    item_hashes = _hash_masked_windows(frequent_seeds, item_lengths, rule).select(
        "masked", col("id").alias("item_id")
    )
    item_hashes = workspace.save(item_hashes.distinct())
    group_id = xxhash64(count("*"), bit_xor(xxhash64("item_id"))).alias("team")
    hash_to_group = workspace.save(item_hashes.groupBy("masked").agg(group_id))
    representative_hashes = hash_to_group.groupBy("team").agg(
        F.min("masked").alias("masked")
    )
    group_items = salted_join(
        item_hashes, representative_hashes, ["masked"], ["item_id"]
    ).select("team", "item_id")

    hits = salted_join(
        doc_seeds, frequent_seeds.select("seed").distinct(), ["seed"], ["id", "place"]
    )
    matched = salted_join(
        _hash_masked_windows(hits, lit(lengths), rule),
        hash_to_group,
        ["masked"],
        ["id"],
    )
    spans = workspace.save(
        merge_spans(
            matched.select("id", "team", "start", "stop").distinct(), ["id", "team"]
        )
    )
    return salted_join(spans.hint("merge"), group_items, ["team"], ["id"]).select(
        "id", "item_id", "start", "stop"
    )


def _hash_masked_windows(
    seeds: DataFrame, lengths: Column, rule: OverlapRule
) -> DataFrame:
    """Hash each window of these lengths around the seeds, once per combination of positions that may be substituted."""
    with_lengths = seeds.select(
        "*", explode(lengths.cast("array<int>")).alias("length")
    )
    shifted = with_lengths.select(
        "*", explode(sequence(lit(0), lit(rule.reach))).alias("shift")
    )
    start = col("place") - rule.reach + col("shift")
    length = col("length")
    in_bounds = shifted.filter((start >= 0) & (start + length <= col("words")))
    window = F.slice("context", col("shift") + 1, length).alias("window")
    windows = in_bounds.select(
        "id", start.alias("start"), (start + length).alias("stop"), window
    ).distinct()

    def build_masks_sql(size: int) -> str:
        position_sets = combinations(
            range(size), size * rule.substitutions // rule.window
        )
        return f"array({', '.join(str(sum(1 << position for position in ignored)) for ignored in position_sets)})"

    mask = expr(
        f"explode(element_at(array({', '.join(map(build_masks_sql, rule.lengths))}), size(window)))"
    ).alias("mask")
    masked_hash = expr(
        "xxhash64(mask, filter(window, (word, place) -> getbit(mask, place) = 0))"
    ).alias("masked")
    return windows.select("*", mask).select("id", "start", "stop", masked_hash)
