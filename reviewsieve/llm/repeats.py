"""Exact substring deduplication using suffix bucketing and bucket refinement.

A corpus has one suffix per byte, too many to shuffle individually. Adjacent suffixes that share a q-gram bucket are
therefore grouped into chunks of a hundred or so, which are initially shuffled without their bytes:

1. A chunk that is alone in its bucket has no repeats, which rules out most of a corpus. A chunk duplicated within one
   text (e.g. at every byte of a long single-character run) is resolved locally and shuffled only once.
2. Identical chunks, identified by a 128-bit digest, are repeats in their entirety and are deduplicated.
3. Buckets that still contain distinct chunks are joined to their bytes and refined by bucket pointers within a task.
4. Oversized buckets are split recursively with longer q-grams. At the last level the q-gram covers the whole
   passage, so all chunks in a bucket are identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from reviewsieve.functions.columns import union_all, with_columns_evaluated_once
from reviewsieve.llm.frames import (
    Workspace,
    merge_spans,
    row_key,
    salted_join,
    with_group_totals,
)
from reviewsieve.llm.suffix_buckets import (
    MAX_REPEAT_LENGTH,
    MinimizerBucketer,
    find_repeat_offsets,
)
from reviewsieve.llm.words import batch_slices, sanitise_utf8, hash_words_in_batches

_BYTES_PER_SORT = 1 << 17
_WORD_HASH_BYTES = 4
_CHUNK_FIELDS = {
    "key": "binary",
    "copies": "long",
    "start": "int",
    "stop": "int",
    "bucket": "long",
    "digest": "binary",
}


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_pieces: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``,
    exclusive ``stop``) and the ``kept`` bytes. A span boundary may split a multi-byte character.

    All occurrences are removed, including overlapping ones and those within one text. A match never crosses a text
    boundary. Null text is treated as empty, and duplicate rows count as repeats of each other. Ids may be null or
    duplicated, and other columns are ignored. Very long texts are processed in batches. Empty input gives empty
    output. ``most_pieces`` caps the number of chunks in a bucket refined by one task and does not affect the result.

    A passage of short words can be shorter than ``length``. If ``passage_words`` is set, the search also runs at word
    level, ignoring case and punctuation, and ``n_repeated_words`` counts the words in repeated runs of that length.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("key"),
        coalesce(text_column, lit("")).cast("binary").alias("bytes"),
    )
    workspace = Workspace(docs.sparkSession, "repeats")
    metric_columns = []

    def find_spans(content: Column, min_length: int) -> DataFrame:
        if not 1 <= min_length <= MAX_REPEAT_LENGTH:
            raise ValueError(
                f"a repeat must take between 1 and {MAX_REPEAT_LENGTH} bytes"
            )
        strings = texts.select(
            "key", content.alias("bytes"), lit(1).cast("long").alias("copies")
        )
        gram_sizes = sorted(
            {max(min_length // 3, 1), min_length - min_length // 20, min_length}
        )
        return _find_repeated_spans(
            strings, min_length, gram_sizes, most_pieces, workspace
        )

    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    repeats = (
        find_spans(col("bytes"), length).groupBy("key").agg(sorted_spans.alias("spans"))
    )
    if passage_words:
        word_spans = find_spans(
            _encode_word_hashes(col("bytes").cast("string")),
            passage_words * _WORD_HASH_BYTES,
        )
        word_count = floor(col("stop") / _WORD_HASH_BYTES) - ceil(
            col("start") / _WORD_HASH_BYTES
        )
        repeats = repeats.join(
            word_spans.groupBy("key").agg(F.sum(word_count).alias("words")),
            "key",
            "full",
        )
        metric_columns.append(coalesce("words", lit(0)).alias("n_repeated_words"))

    annotated = with_columns_evaluated_once(
        texts.join(workspace.save(repeats), "key", "left"),
        removed=coalesce("spans", array()),
    )
    return annotated.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        col("removed").alias("spans"),
        _remove_spans(col("bytes"), col("removed")).alias("kept"),
        *metric_columns,
    )


def _encode_word_hashes(text: Column) -> Column:
    """Encode each word as a fixed-width hash so that word counts map to byte lengths."""

    @arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        arrays = []
        for _, words in hash_words_in_batches(texts):
            buffers = [
                (words.bounds * _WORD_HASH_BYTES).astype(np.int32),
                words.hashes.astype(f"u{_WORD_HASH_BYTES}"),
            ]
            arrays.append(
                pa.Array.from_buffers(
                    pa.binary(),
                    len(words.bounds) - 1,
                    [None, *map(pa.py_buffer, buffers)],
                )
            )
        return pa.concat_arrays(arrays)

    return encode_udf(sanitise_utf8(text))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["stop"])
    stops = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _find_repeated_spans(
    strings: DataFrame,
    length: int,
    gram_sizes: list[int],
    most_pieces: int,
    output_workspace: Workspace,
) -> DataFrame:
    """Find the maximal repeated spans per key in ``(key, bytes, copies)`` rows and save them to ``output_workspace``."""
    with Workspace(strings.sparkSession, "suffixes") as workspace:
        candidates, local_spans = _find_candidate_chunks(
            strings, length, gram_sizes[0], workspace
        )
        distinct_chunks = workspace.save(_deduplicate_chunks(candidates))
        is_oversized = (col("kinds") > most_pieces) & lit(len(gram_sizes) > 1)
        unresolved, metrics = workspace.save_and_measure(
            _with_chunk_bytes(distinct_chunks.filter(col("fewest") == 1), strings),
            crowded=count_if(is_oversized),
        )

        duplicates = distinct_chunks.filter(col("copies") > 1)
        span_dfs = [
            duplicates.select(
                "digest",
                lit(0).alias("start"),
                (col("stop") - col("start")).alias("stop"),
            ),
            _find_repeats_in_buckets(unresolved.filter(~is_oversized), length),
        ]
        if metrics["crowded"]:
            chunks = unresolved.filter(is_oversized).select(
                col("digest").alias("key"), "bytes", "copies"
            )
            spans = _find_repeated_spans(
                chunks, length, gram_sizes[1:], most_pieces, workspace
            )
            span_dfs.append(spans.withColumnRenamed("key", "digest"))

        relative_spans = union_all(span_dfs).toDF("digest", "from", "to")
        joined = salted_join(candidates, relative_spans, ["digest"], ["key", "start"])
        spans = joined.select(
            "key",
            (col("start") + col("from")).alias("start"),
            (col("start") + col("to")).alias("stop"),
        )
        return output_workspace.save(merge_spans(spans.union(local_spans), ["key"]))


def _find_candidate_chunks(
    strings: DataFrame, length: int, gram_size: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks in non-singleton buckets, and the spans that duplicate an earlier chunk of the same text."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketer = MinimizerBucketer(length, gram_size)
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for row_slice in batch_slices(pc.binary_length(batch["bytes"]).to_numpy()):
                text_chunks = [
                    _deduplicate_text_chunks(bucketer, text)
                    for text in batch["bytes"][row_slice].to_pylist()
                ]
                if any(text_chunks):
                    indices = np.repeat(
                        range(row_slice.start, row_slice.stop),
                        [len(chunks) for chunks in text_chunks],
                    )
                    sources = batch.select(["key", "copies"]).take(indices)
                    counts, *columns = zip(*chain.from_iterable(text_chunks))
                    copies = pc.multiply(sources["copies"], pa.array(counts))
                    yield pa.record_batch(
                        [sources["key"], copies, *map(pa.array, columns, types)],
                        names=list(_CHUNK_FIELDS),
                    )

    with Workspace(strings.sparkSession, "pieces") as temp_workspace:
        extracted = temp_workspace.save(
            strings.mapInArrow(
                extract_chunks, ", ".join(map(" ".join, _CHUNK_FIELDS.items()))
            )
        )
        local_spans = workspace.save(
            extracted.filter(col("bucket").isNull()).select("key", "start", "stop")
        )
        chunks = extracted.filter(col("bucket").isNotNull())
        shared_buckets = (
            chunks.groupBy("bucket")
            .agg(F.sum("copies").alias("crowd"))
            .filter(col("crowd") > 1)
        )
        return (
            workspace.save(
                salted_join(
                    chunks,
                    shared_buckets.select("bucket"),
                    ["bucket"],
                    ["key", "start"],
                )
            ),
            local_spans,
        )


def _deduplicate_text_chunks(bucketer: MinimizerBucketer, text: bytes) -> list[list]:
    """Return ``[count, start, stop, bucket, digest]`` per distinct chunk, then duplicate spans with a null bucket."""
    distinct, duplicate_spans = {}, []
    for starts, stops, buckets in bucketer.pieces(text):
        for start, stop, bucket in zip(
            starts.tolist(), stops.tolist(), buckets.tolist()
        ):
            chunk = text[start:stop]
            if chunk not in distinct:
                distinct[chunk] = [
                    1,
                    start,
                    stop,
                    bucket,
                    xxhash.xxh3_128_digest(chunk),
                ]
                continue
            distinct[chunk][0] += 1
            if duplicate_spans and start <= duplicate_spans[-1][2]:
                duplicate_spans[-1][2] = stop
            else:
                duplicate_spans.append([0, start, stop, None, None])
    return [*distinct.values(), *duplicate_spans]


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks and add each bucket's distinct chunk count (``kinds``) and minimum copy count (``fewest``)."""
    distinct = chunks.groupBy("bucket", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "stop")).alias("first"),
    )
    distinct = distinct.select("bucket", "digest", "copies", "first.*")
    return with_group_totals(
        distinct,
        ["bucket"],
        ["digest"],
        kinds=(F.sum, lit(1)),
        fewest=(F.min, "copies"),
    )


def _with_chunk_bytes(chunks: DataFrame, strings: DataFrame) -> DataFrame:
    chunk_list = collect_list(
        struct("bucket", "digest", "copies", "kinds", "start", "stop")
    ).alias("pieces")
    joined = strings.select("key", "bytes").join(
        chunks.groupBy("key").agg(chunk_list), "key"
    )

    def attach_bytes(chunk: Column) -> Column:
        return chunk.withField(
            "bytes",
            substring("bytes", chunk["start"] + 1, chunk["stop"] - chunk["start"]),
        )

    return joined.select(inline(transform("pieces", attach_bytes))).drop(
        "start", "stop"
    )


def _find_repeats_in_buckets(chunks: DataFrame, length: int) -> DataFrame:
    """Return the spans of each chunk that are repeated within its bucket."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["size"].to_numpy(), _BYTES_PER_SORT):
                members = batch["pieces"][row_slice].flatten()
                texts = members.field("bytes").to_pylist()
                ends = np.cumsum([len(text) for text in texts])
                starts = find_repeat_offsets(
                    np.frombuffer(b"".join(texts), np.uint8), ends, length
                )
                chunk_indices = np.searchsorted(ends, starts, side="right")
                # Add the chunk index so that a run of consecutive offsets cannot cross a chunk boundary.
                run_bounds = np.flatnonzero(
                    np.diff(starts + chunk_indices, prepend=-2, append=-2) != 1
                )
                first, last = run_bounds[:-1], run_bounds[1:] - 1
                chunk_offsets = np.concatenate([[0], ends])[chunk_indices[first]]
                yield pa.record_batch(
                    {
                        "digest": members.field("digest").take(chunk_indices[first]),
                        "start": (starts[first] - chunk_offsets).astype(np.int32),
                        "stop": (starts[last] + length - chunk_offsets).astype(
                            np.int32
                        ),
                    }
                )

    buckets = chunks.groupBy("bucket").agg(
        collect_list(struct("digest", "bytes")).alias("pieces"),
        F.sum(F.length("bytes")).alias("size"),
    )
    return buckets.drop("bucket").mapInArrow(
        find_spans, "digest binary, start int, stop int"
    )
