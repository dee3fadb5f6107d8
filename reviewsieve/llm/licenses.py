"""License notice detection with an exact set-similarity join, using only built-in functions.

Texts are split into overlapping blocks of words. A block matches a template if it contains the required fraction of the
template's distinct words. With words ordered by ascending corpus frequency, the prefix, length and positional filters
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) prune only pairs that cannot match.
"""

from __future__ import annotations

import json
import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from reviewsieve.functions.columns import total, with_columns_evaluated_once
from reviewsieve.llm.frames import Workspace, literal_table, row_key

# Templates are embedded in the query plan, so the total size of a template table is capped.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_TO_SPACED_LOWER_CASE = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. A ``phrase`` template matches only where all its words appear consecutively.

    A few common words can co-occur in a block by chance, so anything shorter than a sentence should be a phrase.
    """

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return [
            word
            for word in self.text.translate(
                str.maketrans(*_TO_SPACED_LOWER_CASE)
            ).split(" ")
            if word
        ]


# License names, SPDX identifiers and standard notice texts.
BASE_LICENSE_NAMES = {
    "under the MIT License": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}
_EXTRA_LICENSE_NAMES = {
    "GNU General Public License": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Mozilla Public License": "mpl",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "All rights reserved": "all-rights-reserved",
}
_SPDX_IDENTIFIERS = (
    "mit",
    "apache-2",
    "bsd",
    "isc",
    "gpl",
    "agpl",
    "lgpl",
    "mpl",
    "cc0",
    "unlicense",
)
_NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
    "the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
    "modify, publish, use, compile, sell, or distribute this software",
}
TEMPLATES = (
    *(
        LicenseTemplate(label, name, phrase=True)
        for name, label in (BASE_LICENSE_NAMES | _EXTRA_LICENSE_NAMES).items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}", phrase=True)
        for label in _SPDX_IDENTIFIERS
    ),
    *(LicenseTemplate(label, notice) for label, notice in _NOTICES.items()),
)


def load_templates(df: DataFrame) -> list[LicenseTemplate]:
    """Collect templates from a DataFrame of ``label``, ``text`` and ``phrase`` after validating its size.

    Rows missing a label or text are skipped, and a null ``phrase`` is treated as false.
    """
    valid_df = (
        df.select("label", "text", coalesce("phrase", lit(False)))
        .dropna()
        .filter("text != ''")
        .distinct()
    )
    if (
        valid_df.agg(total(length("text") + length("label"))).first()[0]
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    return [LicenseTemplate(*row) for row in sorted(valid_df.collect())]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    stride: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``findings`` (empty if nothing matches) for each input row.

    A finding holds the word offsets ``start`` and ``stop`` (zero-based, end-exclusive) of the matched phrase or block,
    its ``label``, whether the template is a ``phrase``, its ``containment``, and the zero-based ``template_no``.
    Blocks have ``2 * stride`` words and start every ``stride`` words, so any passage of ``stride`` words fits in one;
    longer templates are split into such passages. A-Z is lowercased, null is treated as empty, and long texts are
    scanned in full. Duplicate rows get the same findings, empty input gives empty output, and extra columns are
    ignored. ``templates`` are embedded in the query plan; nothing that grows with the corpus is broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted({word for template in templates for word in template.words})
    # Tokenize each text once. Out-of-vocabulary words cannot add to an overlap, so only their positions are kept.
    masked_words = transform(
        _tokenize(text_column),
        lambda word: when(word.isin(vocabulary), word).otherwise(""),
    )
    key = row_key(id_column, text_column)
    df = docs.select(
        col(id_column).alias("doc_id"), key.alias("key"), masked_words.alias("words")
    )
    tokenized = Workspace(docs.sparkSession, "licenses").save(
        df.select("doc_id", "key", size("words").cast("long").alias("n_words"), "words")
    )

    ranks = _rank_words_by_frequency(tokenized, vocabulary)
    index = _build_prefix_index(templates, ranks, threshold, stride)
    candidate_blocks = _find_candidate_blocks(
        col("words"), sorted({entry["word"] for entry in index}), stride
    )
    blocks = tokenized.select("key", inline(candidate_blocks))
    findings = _build_findings(_find_similar_blocks(blocks, index, ranks), stride)
    findings_by_doc = findings.groupBy("key").agg(
        sort_array(collect_set("finding")).alias("findings")
    )
    return tokenized.join(findings_by_doc, "key", "left").select(
        "doc_id", "n_words", coalesce("findings", array()).alias("findings")
    )


def _tokenize(text_column: str) -> Column:
    normalised = translate(coalesce(text_column, lit("")), *_TO_SPACED_LOWER_CASE)
    return array_remove(split(normalised, " "), "")


def _rank_words_by_frequency(df: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank the template words by corpus frequency, rarest first."""
    occurrences = df.select(explode(array_remove("words", "")).alias("word"))
    counts = dict(occurrences.groupBy("word").count().collect())
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word, 0))
        )
    }


def _build_prefix_index(
    templates: Sequence[LicenseTemplate],
    ranks: dict[str, int],
    threshold: float,
    stride: int,
) -> list[dict]:
    """Index each word in a template's prefix: its rarest words, of which a matching block must contain at least one."""
    index = []
    for template_no, template in enumerate(templates):
        words = template.words
        if template.phrase and len(words) > stride:
            raise ValueError(
                f"the phrase {template.text!r} has more than {stride} words"
            )
        last_start = max(len(words) - stride, 0)
        for start in sorted({*range(0, last_start, stride), last_start}):
            tokens = sorted(set(words[start : start + stride]), key=ranks.get)
            min_overlap = (
                len(tokens)
                if template.phrase
                else math.ceil(Fraction(str(threshold)) * len(tokens))
            )
            entry = {
                "template_no": template_no,
                "label": template.label,
                "phrase": words if template.phrase else None,
                "template": [ranks[word] for word in tokens],
                "needed": min_overlap,
            }
            for pos, word in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                index.append(
                    {**entry, "word": word, "token": ranks[word], "template_place": pos}
                )
    return index


def _find_candidate_blocks(
    words: Column, prefix_words: list[str], stride: int
) -> Column:
    """Return the blocks that contain a word from any template's prefix; the prefix filter prunes all others."""

    def enclosing_block_starts(start: Column) -> Column:
        return array(greatest(start - stride, lit(0)), start)

    def build_block(start: Column) -> Column:
        return struct(
            start.alias("start"), F.slice(words, start + 1, 2 * stride).alias("words")
        )

    starts = array_compact(
        transform(
            words, lambda word, pos: when(word.isin(prefix_words), pos - pos % stride)
        )
    )
    return transform(
        array_distinct(flatten(transform(starts, enclosing_block_starts))), build_block
    )


def _find_similar_blocks(
    blocks: DataFrame, index: list[dict], ranks: dict[str, int]
) -> DataFrame:
    """Return each (block, template) pair that meets the threshold once, with its ``containment``."""
    columns = "label string, phrase array<string>, template array<int>, needed int, token int, template_place int"
    index_df = literal_table(blocks.sparkSession, index, f"template_no int, {columns}")
    distinct_words = array_distinct(array_remove("words", ""))
    tokens = sort_array(
        transform(distinct_words, lambda word: _lookup_word_rank(word, ranks))
    )
    probes = with_columns_evaluated_once(blocks, tokens=tokens).select(
        "*", posexplode("tokens").alias("block_place", "token")
    )

    block_size = size("tokens")
    min_overlap = col("needed")
    length_filter = block_size >= min_overlap
    # Both sides must have enough words left from their first shared word onwards. This also bounds the block's prefix.
    positional_filter = (
        least(block_size - col("block_place"), size("template") - col("template_place"))
        >= min_overlap
    )
    candidates = probes.join(broadcast(index_df), "token").filter(
        length_filter & positional_filter
    )

    shared_tokens = col("common")
    verified = with_columns_evaluated_once(
        candidates, common=array_intersect("tokens", "template")
    )
    verified = verified.filter(
        (size(shared_tokens) >= min_overlap)
        & (array_min(shared_tokens) == col("token"))
    )
    return verified.withColumn("containment", size(shared_tokens) / size("template"))


def _lookup_word_rank(word: Column, ranks: dict[str, int]) -> Column:
    """Look up a word's rank. Spark scans maps linearly, so words are hashed into buckets of about one word each."""
    buckets = [{} for _ in range(len(ranks) + 1)]
    for vocab_word, rank in ranks.items():
        buckets[zlib.crc32(vocab_word.encode()) % len(buckets)][vocab_word] = rank
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return try_element_at(
        get(hash_table, (crc32(word.cast("binary")) % len(buckets)).cast("int")), word
    )


def _build_findings(matches: DataFrame, stride: int) -> DataFrame:
    """Build one finding per matched block or, for a phrase, one per occurrence starting in the block's first half."""
    is_phrase = col("phrase").isNotNull()
    first_half = sequence(lit(0), lit(stride - 1))
    offsets = F.filter(
        first_half,
        lambda pos: F.slice("words", pos + 1, size("phrase")) == col("phrase"),
    )
    exploded = matches.select(
        "*", explode(when(is_phrase, offsets).otherwise(array(lit(0)))).alias("offset")
    )
    start = (col("start") + col("offset")).cast("long")
    stop = start + size(coalesce("phrase", "words"))
    span_columns = [start.alias("start"), stop.alias("stop")]
    finding = struct(
        *span_columns, "label", is_phrase.alias("phrase"), "containment", "template_no"
    )
    return exploded.select("key", finding.alias("finding"))
