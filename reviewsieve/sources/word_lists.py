"""Moderation word lists and their version history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    explode,
    first,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from reviewsieve.functions.columns import (
    text_digest,
    total,
    with_columns_evaluated_once,
)
from reviewsieve.functions.grams import build_ngram_index, extract_ngrams
from reviewsieve.functions.letters import (
    fold_case,
    is_ascii,
    lower_case,
    trim_whitespace,
)
from reviewsieve.functions.terms import (
    MATCHES_NOTHING,
    TermMatcher,
    build_alternation_pattern,
    build_terms_pattern,
)
from reviewsieve.sources import storage

# Lists up to this many characters, after trimming and deduplication, are inlined in the plan as a single regex.
MAX_INLINE_CHARACTERS = 2_000_000
# All versions of a history are collected and inlined together if their combined size is within this limit.
MAX_HISTORY_CHARACTERS = 20_000_000
_TYPICAL_LINE_LENGTH = 100
_NUM_SALTS = 256

# Sidecar file that holds the start time of a list's version, in microseconds since the epoch.
VERSION_STAMP = "_version"


class WordList:
    """The terms used for moderation. Lines are trimmed; blank lines, duplicates, case and order are ignored.

    A typical list is inlined in the query plan, so moderation needs no shuffle. The size is checked first, and a
    list over the limit is joined to the texts instead, with the same results. Pass the trimmed lines as ``fetched``
    if they have already been collected.
    """

    def __init__(
        self,
        lines: DataFrame,
        max_inline_characters: int = MAX_INLINE_CHARACTERS,
        fetched: list[str] | None = None,
    ) -> None:
        self._lines = lines.toDF("line")
        self._max_inline_characters = max_inline_characters
        self._fetched = fetched

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> WordList:
        """Read the current list from a UTF-8 text file, or a directory of them, with one term per line."""
        if not storage.matches_any(spark, path):
            raise FileNotFoundError(f"there is no word list at {path}")
        return cls(spark.read.text(path))

    def entries(self) -> DataFrame:
        """Return each non-blank ``line``, trimmed but otherwise unchanged."""
        return self._lines.select(trim_whitespace("line").alias("line")).filter(
            col("line") != ""
        )

    def terms(self) -> DataFrame:
        """Return one row per distinct term: ``folded`` for comparison and lowercase ``term`` for display."""
        return (
            self.entries()
            .groupBy(fold_case("line").alias("folded"))
            .agg(F.min(lower_case("line")).alias("term"))
        )

    @cached_property
    def term_lengths(self) -> list[int]:
        """The distinct term lengths. Safe to collect: even a billion-character list has fewer than 45,000."""
        return sorted(
            row[0] for row in self.entries().select(length("line")).distinct().collect()
        )

    def candidates(
        self, df: DataFrame, text_col: str, form: str = "folded"
    ) -> DataFrame:
        """Join each row to every candidate ``term`` for ``text_col``: all matches, plus a few n-gram false positives.

        ``form`` names the column of ``terms()`` that has the same case normalization as the text.
        """
        ngrams_df = df.withColumn(
            "gram", explode(extract_ngrams(col(text_col), self.term_lengths))
        )
        # The planner estimates exploded rows from their source file's size and would broadcast them without the hint.
        return ngrams_df.join(
            build_ngram_index(self.terms().select(form)).hint("shuffle_hash"), "gram"
        ).drop("gram")

    def matcher(self, df: DataFrame, text_col: str) -> tuple[DataFrame, TermMatcher]:
        """Return the DataFrame to match on, possibly with an added helper column, and a matcher for ``text_col``."""
        if self._inline_patterns:
            general_pattern, ascii_pattern = map(lit, self._inline_patterns)
            return df, TermMatcher(
                general_pattern, ((is_ascii(text_col), ascii_pattern),)
            )
        return self._join_terms(df, text_col)

    @cached_property
    def _inline_patterns(self) -> tuple[str, str] | None:
        terms = self._fetched
        if terms is None:
            collected_rows = _collect_within_limit(
                self.entries(), self._max_inline_characters
            )
            terms = (
                None if collected_rows is None else [row.line for row in collected_rows]
            )
        if terms is None or sum(map(len, set(terms))) > self._max_inline_characters:
            return None
        return build_terms_pattern(terms), build_terms_pattern(terms, ascii_text=True)

    def _join_terms(
        self, df: DataFrame, text_col: str
    ) -> tuple[DataFrame, TermMatcher]:
        """Add a per-row regex built from only the few terms that occur in the row's text.

        A term without whitespace can only match within one word, so each distinct word is searched once across all
        texts. Only phrases are searched in full texts. Duplicate texts are salted by their other columns, so a very
        common text does not skew the join.
        """
        text_id_col = storage.unique_name("text")
        pattern_col = storage.unique_name("pattern")
        salt = pmod(xxhash64(struct("*").cast("string")), lit(_NUM_SALTS)).alias("salt")
        df = df.withColumn(
            text_id_col, struct(text_digest(text_col).alias("digest"), salt)
        )
        texts_df = df.select(text_id_col, col(text_col).alias("text"))
        single_words, phrases = self._single_words_and_phrases

        tokens_df = texts_df.select(
            text_id_col, explode(split("text", r"\s")).alias("key")
        )
        vocabulary_df = (
            tokens_df.select("key").distinct().withColumn("folded", fold_case("key"))
        )
        # Materialize the matching words so the planner sees how few there are and can avoid shuffling all tokens.
        matches_df = tokens_df.join(
            storage.ScratchSpace(df.sparkSession).save(
                single_words._terms_in(vocabulary_df)
            ),
            "key",
        )
        if phrases.term_lengths:
            join_key = col(text_id_col)["digest"].alias("key")
            distinct_texts_df = texts_df.groupBy(join_key).agg(
                fold_case(first("text")).alias("folded")
            )
            matches_df = matches_df.union(
                texts_df.select(join_key, text_id_col)
                .distinct()
                .join(phrases._terms_in(distinct_texts_df), "key")
            )
        terms_df = matches_df.select(text_id_col, explode("terms").alias("term"))
        patterns_df = terms_df.groupBy(text_id_col).agg(
            build_alternation_pattern(collect_set("term")).alias(pattern_col)
        )
        joined_df = df.join(patterns_df, text_id_col, "left").drop(text_id_col)
        return joined_df, TermMatcher(coalesce(pattern_col, lit(MATCHES_NOTHING)))

    @cached_property
    def _single_words_and_phrases(self) -> tuple[WordList, WordList]:
        is_phrase = col("line").rlike(r"\s")
        return WordList(self.entries().filter(~is_phrase)), WordList(
            self.entries().filter(is_phrase)
        )

    def _terms_in(self, texts_df: DataFrame) -> DataFrame:
        """Return the ``key`` and matched ``terms`` of each ``folded`` text that contains at least one term."""
        candidates_df = (
            self.candidates(texts_df, "folded")
            .groupBy("key")
            .agg(collect_list("term").alias("possible"))
        )
        matched_terms = F.filter("possible", lambda term: contains("folded", term))
        verified_df = with_columns_evaluated_once(
            texts_df.join(candidates_df.hint("merge"), "key"), terms=matched_terms
        )
        return verified_df.filter(size("terms") > 0).select("key", "terms")


def _collect_within_limit(
    entries_df: DataFrame, max_characters: int
) -> list[Row] | None:
    """Collect the entries, or return None if the distinct lines exceed ``max_characters`` in total. Usually one job."""
    max_lines = max_characters // _TYPICAL_LINE_LENGTH
    short_line_or_null = when(length("line") <= _TYPICAL_LINE_LENGTH, col("line"))
    head_rows = (
        entries_df.withColumn("line", short_line_or_null).limit(max_lines + 1).collect()
    )
    if len(head_rows) <= max_lines and all(row.line for row in head_rows):
        return head_rows
    distinct_df = entries_df.distinct()
    return (
        distinct_df.collect()
        if distinct_df.agg(total(length("line"))).first()[0] <= max_characters
        else None
    )


@dataclass(frozen=True)
class ListVersion:
    """A full snapshot of a word list, effective from ``start_micros`` (since the epoch) until the next version."""

    start_micros: int
    word_list: WordList

    @property
    def start(self) -> Column:
        return timestamp_micros(lit(self.start_micros))


class WordListHistory:
    """All versions of a word list, from a table with the columns ``valid_from`` and ``term``."""

    def __init__(self, uploads_df: DataFrame) -> None:
        self._uploads = uploads_df
        start_micros = unix_micros("valid_from")
        version_starts = sorted(
            row[0] for row in uploads_df.select(start_micros).distinct().collect()
        )
        entries_df = uploads_df.select(
            start_micros.alias("start"), trim_whitespace("term").alias("line")
        ).filter(col("line") != "")
        collected_rows = _collect_within_limit(entries_df, MAX_HISTORY_CHARACTERS)
        terms_by_start = {micros: [] for micros in version_starts}
        for micros, term in collected_rows or ():
            terms_by_start[micros].append(term)

        def build_word_list(micros: int) -> WordList:
            lines_df = uploads_df.filter(start_micros == micros).select("term")
            return (
                WordList(lines_df, 0)
                if collected_rows is None
                else WordList(lines_df, fetched=terms_by_start[micros])
            )

        self.versions = [
            ListVersion(micros, build_word_list(micros)) for micros in version_starts
        ]

    def newest(self) -> WordList:
        return self.versions[-1].word_list if self.versions else self.ever_listed()

    def ever_listed(self) -> WordList:
        return WordList(self._uploads.select("term").distinct())

    def version_at(self, timestamp: Column) -> Column:
        """Return the start time of the version in effect at ``timestamp``, or null before the first version."""
        version_starts = (
            when(timestamp >= version.start, version.start)
            for version in reversed(self.versions)
        )
        return coalesce(*version_starts, lit(None).cast("timestamp"))

    def in_force_at(self, timestamp: Column) -> PointInTimeWordList:
        return PointInTimeWordList(self, timestamp)


@dataclass(frozen=True)
class PointInTimeWordList:
    """A ``WordList`` substitute that matches each row against the version in effect at the row's ``instant``."""

    history: WordListHistory
    instant: Column

    def matcher(self, df: DataFrame, text_col: str) -> tuple[DataFrame, TermMatcher]:
        cases = []
        for version in reversed(self.history.versions):
            df, matcher = version.word_list.matcher(df, text_col)
            cases += matcher.only_if(self.instant >= version.start)
        return df, TermMatcher(lit(MATCHES_NOTHING), tuple(cases))


def read_version_stamp(spark: SparkSession, word_list_dir: str) -> Column:
    """Return the start time of the version currently in ``word_list_dir``, or null if it has no version stamp."""
    stamp_path = storage.join(word_list_dir, VERSION_STAMP)
    micros = (
        int(storage.read_text_file(spark, stamp_path))
        if storage.exists(spark, stamp_path)
        else None
    )
    return timestamp_micros(lit(micros).cast("long"))
