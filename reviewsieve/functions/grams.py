"""Matching very large term lists against texts using an equi-join on character n-grams.

A text can contain a term only if it contains all of the term's n-grams. Each term is therefore indexed by just one, the
n-gram shared with the fewest other terms. A text looks up each of its own n-grams once, regardless of how many distinct
term lengths there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

NGRAM_LENGTH = 6


def build_ngram_index(terms: DataFrame) -> DataFrame:
    """Pair each distinct ``term`` of a one-column DataFrame with its rarest ``gram``. Short terms are indexed whole."""
    term = col("term")
    ngrams = when(
        F.length(term) > NGRAM_LENGTH, _distinct_substrings(term, NGRAM_LENGTH)
    ).otherwise(array(term))
    ngrams_df = (
        terms.toDF("term").distinct().select(term, explode(ngrams).alias("gram"))
    )
    shared_counts_df = ngrams_df.groupBy("gram").count().filter("count > 1")
    # Break ties by hash so that similar terms do not all get the same join key.
    sort_key = struct(coalesce("count", lit(1)), xxhash64(term, "gram"), "gram")
    return (
        ngrams_df.join(shared_counts_df, "gram", "left")
        .groupBy(term)
        .agg(F.min(sort_key)["gram"].alias("gram"))
    )


def extract_ngrams(text: Column, term_lengths: Iterable[int]) -> Column:
    """Return the distinct n-grams of ``text`` needed to look up terms of the given lengths in the index."""
    sizes = sorted({min(length, NGRAM_LENGTH) for length in term_lengths})
    return concat(
        array().cast("array<string>"),
        *(_distinct_substrings(text, size) for size in sizes),
    )


def _distinct_substrings(text: Column, size: int) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1))
