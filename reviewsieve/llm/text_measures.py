"""Exact word, symbol and repetition counts per text, computed in vectorised batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit

from reviewsieve.llm.words import GOLDEN_GAMMA, batch_slices, sorted_distinct

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
WINDOW_WORDS = 5

_IN_WORD = np.array([byte not in b" \t\n\x0b\x0c\r" for byte in range(256)])
_IS_SYMBOL = np.array([byte in b"#*$%&|<>" for byte in range(256)])


def compute_text_measures(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. Words are split on ASCII whitespace; null is treated as empty.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _measure_batch(texts[row_slice])
                    for row_slice in batch_slices(pc.binary_length(texts).to_numpy())
                ]
            )

    return measures_udf(concat(coalesce(text, lit("")), lit("\n")).cast("binary"))


def _measure_batch(texts: pa.Array) -> pa.StructArray:
    """Compute the counts for a batch. Each text must end in a newline so that no word or line spans two texts."""
    bounds = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    data = np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, bounds[-1])

    def count_per_text(offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(offsets, bounds))

    in_word = _IN_WORD[data]
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2]
    word_ends = np.concatenate([[0], np.cumsum(word_bounds[1::2] - word_bounds[::2])])
    n_words = count_per_text(starts)
    word_bytes = np.diff(word_ends[np.searchsorted(starts, bounds)])
    is_repeated = _repeated_window_mask(
        _factorise_byte_runs(data[in_word], word_ends),
        np.repeat(np.arange(len(texts)), n_words),
    )

    line_bounds = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    non_blank_lines = np.flatnonzero(np.diff(np.searchsorted(starts, line_bounds)))
    n_lines = count_per_text(line_bounds[non_blank_lines])
    line_keys = (
        np.repeat(np.arange(len(texts)), n_lines) << 32
        | _factorise_byte_runs(data, line_bounds)[non_blank_lines]
    )

    counts = [
        n_words,
        word_bytes - count_per_text(np.flatnonzero(data >> 6 == 0b10)),
        count_per_text(np.flatnonzero(_IS_SYMBOL[data])),
        n_lines,
        n_lines - np.bincount(sorted_distinct(line_keys) >> 32, minlength=len(texts)),
        count_per_text(starts[is_repeated]),
    ]
    return pa.StructArray.from_arrays(counts, MEASURES)


def _factorise_byte_runs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Dictionary-encode the byte runs between consecutive bounds, giving each distinct run its own integer code."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_window_mask(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in a window that repeats within the same text. Hashes only select candidates for exact comparison."""
    num_windows = max(len(word_ids) - WINDOW_WORDS + 1, 0)
    columns = [
        text_ids[:num_windows],
        *(word_ids[offset : offset + num_windows] for offset in range(WINDOW_WORDS)),
    ]
    hashes = np.zeros(num_windows, dtype=np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64)) * GOLDEN_GAMMA
    buckets = (hashes >> np.uint64(61 - num_windows.bit_length())).view(np.int64)
    candidates = np.flatnonzero(
        (np.bincount(buckets)[buckets] > 1)
        & (text_ids[:num_windows] == text_ids[WINDOW_WORDS - 1 :])
    )

    candidate_keys = np.stack([column[candidates] for column in columns])
    order = np.lexsort(candidate_keys)
    duplicates = np.flatnonzero(
        (candidate_keys[:, order[1:]] == candidate_keys[:, order[:-1]]).all(axis=0)
    )
    repeat_starts = candidates[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(word_ids), dtype=bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
