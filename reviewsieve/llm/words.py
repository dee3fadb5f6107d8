"""Vectorised word splitting and 64-bit hashing for batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 19
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Half-open code point ranges. General, East Asian and full-width punctuation:
_PUNCTUATION_RANGES = [
    (0x2000, 0x2040),
    (0x3000, 0x3040),
    (0xFF00, 0xFF10),
    (0xFF1A, 0xFF21),
]
# Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs:
_UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x40000),
]
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``.

    ``openings`` holds the first eight bytes of each word.
    """

    hashes: np.ndarray
    openings: np.ndarray
    bounds: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def grams(self, offsets: tuple[int, ...]) -> np.ndarray:
        """Hash the n-gram defined by ``offsets`` at each word position. N-grams may cross text boundaries."""
        num_grams = max(len(self.hashes) - offsets[-1], 0)
        gram_hashes = np.full(
            num_grams, sum(1 << offset for offset in offsets), dtype=np.uint64
        )
        for offset in offsets:
            gram_hashes *= GOLDEN_GAMMA
            gram_hashes += self.hashes[offset : offset + num_grams]
        return gram_hashes

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word. ``length`` must be at most eight."""
        return mix64(
            (self.openings & _LOW_BYTE_MASKS[length]) * GOLDEN_GAMMA + np.uint64(length)
        )

    def within_one_text(
        self, positions: np.ndarray, offsets: tuple[int, ...]
    ) -> np.ndarray:
        return positions[
            positions + offsets[-1] < self.bounds[self.text_of(positions) + 1]
        ]


def sanitise_utf8(text: Column | str) -> Column:
    """Prepare text for Arrow: replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths (2, 3) give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. A plain sort is many times faster than the hash table in ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def batch_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``target_size``, to bound a task's working memory."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + target_size, side="right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def hash_words_in_batches(texts: pa.Array) -> Iterator[tuple[slice, HashedWords]]:
    for row_slice in batch_slices(pc.binary_length(texts).to_numpy()):
        yield row_slice, hash_words(texts[row_slice])


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase the texts, split them on whitespace and punctuation, and hash each word.

    In scripts written without spaces, each character is treated as a word.
    """
    padded_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    ends = np.cumsum(pc.binary_length(padded_texts).to_numpy(), dtype=np.int64)
    data = np.concatenate(
        [
            np.frombuffer(padded_texts.buffers()[2], np.uint8, ends[-1]),
            np.zeros(8, np.uint8),
        ]
    )

    starts, lengths = _find_word_spans(data)
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    if not len(starts):
        return HashedWords(np.empty(0, np.uint64), np.empty(0, np.uint64), bounds)

    # Read words in 8-byte chunks; a word's hash is the sum of its chunk hashes.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = positions_in_runs(chunk_counts) << 3
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = unaligned_view[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    first_indices = np.cumsum(chunk_counts) - chunk_counts
    return HashedWords(
        np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA), first_indices
        ),
        chunks[first_indices],
        bounds,
    )


def _find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte offset and length. Non-ASCII counts as letters, except U+0080-00BF and punctuation."""
    in_word = _IS_WORD_BYTE[data]
    latin1_starts = np.flatnonzero(data == 0xC2)
    in_word[np.concatenate([latin1_starts, latin1_starts + 1])] = False

    char_starts = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3, byte4 = (
        data[char_starts + offset].astype(np.int64) & 0x3F for offset in range(4)
    )
    code_points = (byte1 & 0x0F) << 12 | byte2 << 6 | byte3
    widths = 3 + (data[char_starts] >= 0xF0)
    code_points = np.where(widths == 4, code_points << 6 | byte4, code_points)
    is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
    is_boundary = is_unspaced | _in_ranges(code_points, _PUNCTUATION_RANGES)
    in_word[
        np.repeat(char_starts[is_boundary], widths[is_boundary])
        + positions_in_runs(widths[is_boundary])
    ] = False

    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    insert_at = np.searchsorted(starts, char_starts[is_unspaced])
    return np.insert(starts, insert_at, char_starts[is_unspaced]), np.insert(
        lengths, insert_at, widths[is_unspaced]
    )


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), code_points, side="right") % 2 == 1
