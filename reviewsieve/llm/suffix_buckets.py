"""Executor-side helpers for assigning suffixes to q-gram buckets and refining complete buckets in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reviewsieve.llm.words import GOLDEN_GAMMA, mix64

_SUFFIXES_PER_BATCH = 1 << 15
_POSITION_BITS = np.uint64(24)
_INITIAL_NGRAM_BYTES = 8
MAX_REPEAT_LENGTH = (1 << int(_POSITION_BITS)) - _SUFFIXES_PER_BATCH


class MinimizerBucketer:
    """Bucket each suffix by its minimizer: the q-gram with the smallest hash in its first ``length`` bytes.

    Suffixes with the same prefix get the same bucket. Adjacent suffixes usually share a minimizer, so they are
    grouped into one chunk of text. No two suffixes in a chunk can match, as the minimizer's offset differs in each.
    """

    def __init__(self, length: int, gram_size: int) -> None:
        self.length, self.gram = length, gram_size
        max_bytes = _SUFFIXES_PER_BATCH + length
        self._byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
        self._powers = np.cumprod(np.full(max_bytes, GOLDEN_GAMMA))
        self._inverse_powers = np.cumprod(
            np.full(max_bytes, pow(int(GOLDEN_GAMMA), -1, 1 << 64), dtype=np.uint64)
        )
        self._places = np.arange(max_bytes, dtype=np.uint64)

    def pieces(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunk starts, stops and buckets. Each suffix of at least ``length`` bytes belongs to exactly one chunk."""
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - self.length + 1, _SUFFIXES_PER_BATCH):
            hashes = self._gram_hashes(
                data[offset : offset + _SUFFIXES_PER_BATCH + self.length - 1]
            )
            packed_keys = (
                hashes >> _POSITION_BITS << _POSITION_BITS | self._places[: len(hashes)]
            )
            minimizers = _sliding_minimum(packed_keys, self.length - self.gram + 1)
            bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            positions = minimizers[bounds[:-1]] & np.uint64(
                (1 << int(_POSITION_BITS)) - 1
            )
            yield bounds[:-1] + offset, bounds[1:] + (offset + self.length - 1), hashes[
                positions
            ].view(np.int64)

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(
            self._byte_hashes.take(data) * self._powers[: len(data)], out=sums[1:]
        )
        return (sums[self.gram :] - sums[: -self.gram]) * self._inverse_powers[
            : len(sums) - self.gram
        ]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_repeat_offsets(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted start offsets of ``length``-byte substrings that occur more than once in concatenated texts.

    Uses bucket-pointer refinement (Schuermann and Stoye, 2007), stopped at depth ``length``. Suffixes are first
    bucketed by their leading bytes. Each bucket is then split by sorting on the bucket pointers of later suffixes,
    which reuses their refinement and doubles the depth with each sort. Suffixes in singleton buckets are dropped
    from later sorts. Matches never cross a text boundary, and the comparison uses raw bytes, not hashes.
    """
    remaining_bytes = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    depth = min(_INITIAL_NGRAM_BYTES, length)
    suffixes = np.flatnonzero(remaining_bytes >= depth)
    padded = np.concatenate([data, np.zeros(_INITIAL_NGRAM_BYTES, np.uint8)])
    keys = np.ndarray(len(data), "<u8", padded, strides=(1,))[suffixes] & np.uint64(
        (1 << 8 * depth) - 1
    )
    while True:
        pointers = _bucket_pointers(suffixes, keys, len(data))
        suffixes = np.flatnonzero(pointers)
        if depth == length:
            return suffixes
        offset = min(depth, length - depth)
        depth += offset
        suffixes = suffixes[remaining_bytes[suffixes] >= depth]
        suffixes = suffixes[pointers[suffixes + offset] > 0]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]


def _bucket_pointers(suffixes: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Return each position's one-based bucket rank, or 0 if it has no bucket or is in a singleton bucket."""
    pointers = np.zeros(size, dtype=np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    pointers[suffixes[order]] = np.cumsum(is_boundary[:-1]) * ~(
        is_boundary[:-1] & is_boundary[1:]
    )
    return pointers
