"""Finding and masking blocked terms in text with Spark's regular expression functions.

Terms are matched as case-insensitive literal substrings. Matches (hits) are leftmost-longest and never
overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from reviewsieve.functions.letters import fold_letter

MATCHES_NOTHING = r"\A(?!)"

_PREFILTER_LENGTH = 3
_MAX_BRANCH_DEPTH = 50

# Java does not treat the capital sharp s as a case variant of a standalone lowercase one, so match both explicitly.
_SHARP_S, _EITHER_SHARP_S = "ß", "[ßẞ]"


def build_terms_pattern(terms: Iterable[str], ascii_text: bool = False) -> str:
    """Build a Java regular expression that matches the longest of ``terms`` at any position.

    A plain alternation tries every term at every character. This pattern is structured as a trie, so its cost
    is nearly independent of the number of terms, and a lookahead on the first characters rejects most positions
    before the trie is entered. With ``ascii_text``, the pattern is correct only for ASCII input, but about
    twice as fast on it.
    """
    folded_terms = sorted({"".join(map(fold_letter, term)) for term in terms if term})
    if ascii_text:
        folded_terms = [term for term in folded_terms if term.isascii()]
    if not folded_terms:
        return MATCHES_NOTHING
    non_ascii_class, flags = ("", "i") if ascii_text else (r"\P{ASCII}", "iu")
    prefilter = "".join(
        f"[{_ascii_variants({term[position] for term in folded_terms})}{non_ascii_class}]"
        for position in range(min(_PREFILTER_LENGTH, *map(len, folded_terms)))
    )
    return f"(?={prefilter})(?{flags}:{_build_trie_pattern(folded_terms)})"


def build_alternation_pattern(folded_terms: Column) -> Column:
    """Build the equivalent of ``build_terms_pattern`` for a short array of terms that varies per row."""
    # A term sorts after its own prefixes, so descending order tries the longer one first.
    escaped_terms = transform(
        sort_array(folded_terms, asc=False),
        lambda term: regexp_replace(term, r"[\p{ASCII}&&\P{Alnum}]", r"\\$0"),
    )
    alternatives = replace(
        array_join(escaped_terms, "|"), lit(_SHARP_S), lit(_EITHER_SHARP_S)
    )
    return concat(lit("(?iu:"), alternatives, lit(")"))


def _build_trie_pattern(sorted_terms: list[str], depth: int = 0) -> str:
    """Build a trie-structured regex from sorted terms.

    A term that ends at a branch node becomes its last, empty alternative, so that longer terms are tried first.
    Only branch nodes add nesting, regardless of term length. At ``_MAX_BRANCH_DEPTH``, the remaining suffixes
    are emitted as a flat alternation.
    """
    prefix_len = len(commonprefix(sorted_terms))
    prefix = "".join(map(_escape_regex_char, sorted_terms[0][:prefix_len]))
    suffixes = [term[prefix_len:] for term in sorted_terms]
    if len(suffixes) == 1:
        return prefix
    if depth == _MAX_BRANCH_DEPTH:
        branches = [
            "".join(map(_escape_regex_char, suffix)) for suffix in reversed(suffixes)
        ]
    else:
        by_first_letter = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
        branches = [
            _build_trie_pattern(list(group), depth + 1) for _, group in by_first_letter
        ] + [""] * (suffixes[0] == "")
    return f"{prefix}(?:{'|'.join(branches)})"


def _escape_regex_char(letter: str) -> str:
    if letter == _SHARP_S:
        return _EITHER_SHARP_S
    return letter if letter.isalnum() else f"\\x{{{ord(letter):x}}}"


def _ascii_variants(folded_letters: set[str]) -> str:
    return "".join(
        _escape_regex_char(letter)
        for letter in map(chr, range(128))
        if fold_letter(letter) in folded_letters
    )


@dataclass(frozen=True)
class TermMatcher:
    """Builds expressions that match terms in a text column.

    ``cases`` holds (condition, pattern) pairs, and ``pattern`` is the default when no condition applies. The
    conditional wraps the regex call rather than its argument, so each pattern is compiled once instead of per row.
    """

    pattern: Column
    cases: tuple[tuple[Column, Column], ...] = ()

    def has_hit(self, text: Column) -> Column:
        return self._search(lambda pattern: regexp_instr(text, pattern) > 0)

    def hits(self, text: Column) -> Column:
        """Return the matches in order, preserving their original case."""
        return self._search(lambda pattern: regexp_extract_all(text, pattern, 0))

    def gaps(self, text: Column) -> Column:
        """Return the text before each match, followed by the text after the last one."""
        return self._search(
            lambda pattern: regexp_extract_all(
                text, concat(lit(r"(?s)(.*?)(?:"), pattern, lit(r"|\z)")), 1
            )
        )

    def with_hits(self, words: Column) -> Column:
        """Filter ``words`` to those that contain a term.

        A condition in ``cases`` may scan the whole text, so the pattern is selected once rather than per word.
        """
        return self._search(
            lambda pattern: F.filter(
                words, lambda word: regexp_instr(word, pattern) > 0
            )
        )

    def offending_words(self, text: Column, matches: Column) -> Column:
        """Count the words that contain a term, given the text's ``matches``."""
        per_word_count = size(self.with_hits(regexp_extract_all(text, lit(r"\S+"), 0)))
        single_pass_count = self._search(
            lambda pattern: regexp_count(text, concat(pattern, lit(r"\S*")))
        )
        spans_words = array_join(matches, "").rlike(r"\s")
        count_expr = (
            when(size(matches) == 0, 0)
            .when(spans_words, per_word_count)
            .when(size(matches) > 1, single_pass_count)
        )
        return count_expr.otherwise(size(matches))

    def masked(self, text: Column, matches: Column, mask: str | None = None) -> Column:
        """Replace each of the text's ``matches`` with ``mask``, or by default with one asterisk per character.

        If all matches are identical, a literal replace is enough. Otherwise one match may be a substring of
        another, so the text has to be searched again.
        """

        def build_mask(match: Column) -> Column:
            return repeat(lit("*"), length(match)) if mask is None else lit(mask)

        if mask is None:
            segments = zip_with(
                self.gaps(text),
                matches,
                lambda gap, match: concat_ws("", gap, build_mask(match)),
            )
            regex_masked = array_join(segments, "")
        else:
            replacement = lit(mask.replace("\\", "\\\\").replace("$", "\\$"))
            regex_masked = self._search(
                lambda pattern: regexp_replace(text, pattern, replacement)
            )
        first_match = get(matches, 0)
        all_identical = array_min(matches) == array_max(matches)
        return (
            when(first_match.isNull(), text)
            .when(all_identical, replace(text, first_match, build_mask(first_match)))
            .otherwise(regex_masked)
        )

    def only_if(self, condition: Column) -> tuple[tuple[Column, Column], ...]:
        """Convert this matcher to ``cases`` for another matcher, restricted to rows that satisfy ``condition``."""
        return (
            *((condition & case, pattern) for case, pattern in self.cases),
            (condition, self.pattern),
        )

    def _search(self, search_fn: Callable[[Column], Column]) -> Column:
        """Apply ``search_fn`` in one flat ``CASE``, so expression depth does not grow with the word list history."""
        case_expr = None
        for condition, pattern in self.cases:
            case_expr = (F if case_expr is None else case_expr).when(
                condition, search_fn(pattern)
            )
        return (
            search_fn(self.pattern)
            if case_expr is None
            else case_expr.otherwise(search_fn(self.pattern))
        )
