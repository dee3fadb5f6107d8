"""Detect obfuscated spellings of listed terms by following single-character substitutions through the vocabulary."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    transform,
    translate,
)

from reviewsieve.functions.columns import union_all
from reviewsieve.sources import storage
from reviewsieve.sources.word_lists import WordList


def find_obfuscated_spellings(
    df: DataFrame, word_list: WordList, min_length: int = 5, text: str = "text"
) -> DataFrame:
    """Find unlisted words reachable from a listed term through single-character substitutions.

    Words are lowercased sequences of ASCII letters and digits, and every step of a path must be a word that occurs
    in the input. Each result includes its ``nearest_seed`` on the list, the distance from that seed (``link_count``)
    and the number of rows containing the word (``review_rows``).

    To avoid pairwise comparison, words are linked by shared wildcard patterns (a word with one character replaced
    by ``_``). A breadth-first search alternates between words and patterns until it finds no new words.
    """
    spark = df.sparkSession
    scratch = storage.ScratchSpace(df.sparkSession, "spellings")
    word_regex = f"[a-z0-9]{{{min_length},}}"
    seeds_df = (
        word_list.entries()
        .select(_ascii_lower("line").alias("word"))
        .filter(col("word").rlike(rf"\A{word_regex}\z"))
    )
    words_in_text = array_distinct(
        regexp_extract_all(_ascii_lower(text), lit(word_regex), 0)
    )
    # Substitutions preserve length, so only words with the same length as a seed are reachable.
    words_df = df.select(explode(words_in_text).alias("word")).filter(
        length("word").isin(word_list.term_lengths)
    )
    vocabulary_df = (
        words_df.withColumn("is_seed", lit(False))
        .unionByName(seeds_df.withColumn("is_seed", lit(True)))
        .groupBy("word")
        .agg(
            F.max("is_seed").alias("is_seed"),
            count_if(~col("is_seed")).alias("review_rows"),
        )
    )
    edges_df = scratch.save(_shared_wildcard_patterns(vocabulary_df))

    frontier_df = edges_df.filter("is_seed").select(
        "word", col("word").alias("nearest_seed")
    )
    previous_frontier_df, level_dfs = frontier_df, []
    while True:
        next_frontier_df = _expand_frontier(
            edges_df, frontier_df, previous_frontier_df
        ).withColumn("link_count", lit(len(level_dfs) + 1))
        level_df, metrics = scratch.save_and_measure(next_frontier_df, words=count("*"))
        if not metrics["words"]:
            break
        level_dfs.append(level_df)
        previous_frontier_df = frontier_df
        frontier_df = level_df
    return union_all(level_dfs or [level_df]).select(
        "word", "nearest_seed", "link_count", "review_rows"
    )


def _ascii_lower(text: str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_wildcard_patterns(words_df: DataFrame) -> DataFrame:
    patterns = transform(
        sequence(lit(1), length("word")), lambda pos: overlay("word", lit("_"), pos)
    )
    return words_df.withColumn("template", explode(patterns))


def _shared_wildcard_patterns(vocabulary_df: DataFrame) -> DataFrame:
    """Pair each word with the wildcard patterns it shares with another word. A pattern matches at most 36 words."""
    is_shared = count("*").over(Window.partitionBy("template")) > 1
    return (
        _with_wildcard_patterns(vocabulary_df)
        .withColumn("shared", is_shared)
        .filter("shared")
        .drop("shared")
    )


def _expand_frontier(
    edges_df: DataFrame, frontier_df: DataFrame, previous_frontier_df: DataFrame
) -> DataFrame:
    """Return the unvisited words one hop from the frontier, shuffling only the edges for the frontier's patterns.

    The graph is undirected, so only the last two levels can be revisited. They are unioned in and flagged as visited.
    """
    neighbours_df = edges_df.join(
        _with_wildcard_patterns(frontier_df).select("template", "nearest_seed"),
        "template",
    )
    visited_dfs = [
        level_df.select("word", lit(True).alias("known"))
        for level_df in (frontier_df, previous_frontier_df)
    ]
    return (
        union_all(
            [neighbours_df.select("word", "nearest_seed", "review_rows"), *visited_dfs],
            allow_missing=True,
        )
        .groupBy("word")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("nearest_seed", "review_rows", "known")
            )
        )
        .filter(col("known").isNull())
        .drop("known")
    )
