"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each text is split into segments at pre-token boundaries. A column stores the segment tree as two arrays, character
counts and token counts, where node ``i`` is the sum of nodes ``2i`` and ``2i + 1`` and node 1 covers the whole text.
Applying an edit descends the tree to find the affected segments, re-encodes them, and updates their ancestors.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reviewsieve.llm.words import sanitise_utf8
from reviewsieve.operators.versions import join_on_key
from reviewsieve.sources import storage

# Pre-tokenizer regex used by the byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"

# These are pre-token boundaries regardless of context: before a space or newline that follows a word, and between a
# letter or digit and a following punctuation mark or symbol.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=[^\s\x1c-\x1f])[ \n]|(?<=[\p{L}\p{N}])[\p{P}\p{S}\t\r]"
)
# The last whitespace character between words also starts a pre-token. Only Python treats U+001C-001F as whitespace.
_WHITESPACE_END_PATTERN = re.compile(
    r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)
_LONG_TEXT_THRESHOLD = 10_000


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read and broadcast the merge ranks of a ``tiktoken`` file, by default the 50k one in ``TOKENIZER_DIR``."""
    path = path or "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = map(str.split, storage.read_text_file(spark, path).splitlines())
    return spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Broadcast,
    segment_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by ``apply_edits``, replacing any columns with those names.

    Null text is treated as empty, and special tokens are encoded as ordinary text. Rows are counted independently,
    with long texts encoded segment by segment. Empty input produces an empty DataFrame.
    """

    @arrow_udf(TOKEN_TREE_TYPE)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = _make_token_counter(vocabulary.value)
        for texts in batches:
            trees = (
                _SegmentTree.of(
                    _measure_segments(text.as_py(), segment_chars, count_fn)
                )
                for text in texts
            )
            yield pa.array(map(vars, trees), _arrow_tree_type())

    return _with_token_count(
        docs.withColumn("token_tree", build_trees(sanitise_utf8(text_column)))
    )


def attach_edits(
    docs: DataFrame, edits: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add an ``edits`` array column, collected from rows of id, ``start``, ``length`` and ``replacement``.

    All offsets refer to the unedited text, so edits are sorted by start, length and replacement in descending order.
    When two edits overlap, the one that starts earlier is therefore applied to the result of the other. Identical
    edits are deduplicated. Rows with the same id, including a null id, get the same edits.
    """
    sorted_edits = sort_array(
        collect_set(struct("start", "length", "replacement")), asc=False
    )
    return join_on_key(
        docs.drop("edits"),
        edits.groupBy(id_column).agg(sorted_edits.alias("edits")),
        [id_column],
        "left",
    )


def apply_edits(
    docs: DataFrame,
    vocabulary: Broadcast,
    edits: Column | str = "edits",
    segment_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``edits`` is an array of ``start`` (0-based, in code points), ``length`` and ``replacement``, applied in order.
    Offsets are clamped to the text. A null length or replacement counts as empty; edits with a null start are skipped.
    Rows without edits are unchanged, even if their text is null, and their text is not sent to Python.
    """

    @arrow_udf(f"struct<text: string, tree: {TOKEN_TREE_TYPE}, reencoded: long>")
    def edit_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_fn = _make_token_counter(vocabulary.value)
        result_type = pa.struct(
            {"text": pa.string(), "tree": _arrow_tree_type(), "reencoded": pa.int64()}
        )
        for columns in batches:
            rows = ([value.as_py() for value in values] for values in zip(*columns))
            yield pa.array(
                (_edited(*values, segment_chars, count_fn) for values in rows),
                result_type,
            )

    has_edits = size(edits) > 0
    inputs = (
        when(has_edits, value)
        for value in (sanitise_utf8(text_column), col("token_tree"))
    )
    temp_column = storage.unique_name("edited")
    result = col(temp_column)
    updates = {
        text_column: when(has_edits, result["text"]).otherwise(col(text_column)),
        "token_tree": when(has_edits, result["tree"]).otherwise(col("token_tree")),
        "reencoded_chars": coalesce(result["reencoded"], lit(0)),
    }
    return _with_token_count(
        docs.withColumn(temp_column, edit_texts(*inputs, edits))
        .withColumns(updates)
        .drop(temp_column)
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", get("token_tree.tokens", 1).cast("long"))


def _make_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Build a token counter. It splits long texts, as huge whitespace runs can overflow the tokenizer's stack."""
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count_text_tokens(text: str) -> int:
        chunks = (
            _WHITESPACE_END_PATTERN.split(text)
            if len(text) > _LONG_TEXT_THRESHOLD
            else (text,)
        )
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_text_tokens


def _arrow_tree_type() -> pa.StructType:
    return pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})


def _measure_segments(
    text: str, segment_chars: int, count_fn: Callable[[str], int]
) -> list[tuple[int, int]]:
    """Return character and token counts per segment, splitting at the first safe boundary after ``segment_chars``."""
    segments, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + segment_chars)
        stop = boundary.start() if boundary else len(text)
        segments.append((stop - start, count_fn(text[start:stop])))
        start = stop
    return segments


def _edited(
    text: str | None,
    tree_data: dict | None,
    edits: list | None,
    segment_chars: int,
    count_fn: Callable[[str], int],
) -> dict | None:
    if not edits:
        return None
    tree = _SegmentTree(**tree_data)
    reencoded_chars = 0
    for edit in edits:
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        stop = min(start + max(edit["length"] or 0, 0), len(text))
        replacement = edit["replacement"] or ""
        # A boundary depends on the characters on both sides, so the region must include those adjacent to the edit.
        first_leaf, first_offset = tree.segment_at(max(start - 1, 0))
        last_leaf, last_offset = tree.segment_at(stop)
        region = (
            text[first_offset:start]
            + replacement
            + text[stop : last_offset + tree.chars[last_leaf]]
        )
        text = text[:start] + replacement + text[stop:]
        tree = tree.replaced(
            first_leaf,
            last_leaf,
            _measure_segments(region, segment_chars, count_fn),
            4 * segment_chars,
        )
        reencoded_chars += len(region)
    return {"text": text, "tree": vars(tree), "reencoded": reencoded_chars}


@dataclass
class _SegmentTree:
    """Array-backed segment tree. The second half of each array holds the leaves in text order; some may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, segments: list[tuple[int, int]]) -> _SegmentTree:
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(
                *[(0, 0)] * num_leaves,
                *segments,
                *[(0, 0)] * (num_leaves - len(segments)),
            ),
        )
        for node in range(num_leaves - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def segment_at(self, position: int) -> tuple[int, int]:
        """Return the leaf node and start offset of the segment at ``position``, or the last one if past the end."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def replaced(
        self, first: int, last: int, segments: list[tuple[int, int]], max_chars: int
    ) -> _SegmentTree:
        """Replace leaves ``first`` through ``last`` in place, or build a new tree if the last leaf would overflow."""
        num_slots = last - first
        remainder = (
            sum(chars for chars, _ in segments[num_slots:]),
            sum(tokens for _, tokens in segments[num_slots:]),
        )
        if len(segments) > num_slots + 1 and remainder[0] > max_chars:
            nodes = list(zip(self.chars, self.tokens))
            return _SegmentTree.of(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + segments
                    + nodes[last + 1 :]
                    if leaf[0]
                ]
            )
        for node, (chars, tokens) in enumerate(
            [*(segments + [(0, 0)] * num_slots)[:num_slots], remainder], first
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2
        return self
