"""Case folding and whitespace handling for moderation.

Case is mapped one character at a time, so text length is preserved and character offsets stay valid.
Spark's ``lower`` gives no such guarantee: it expands some characters and is context-sensitive for others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    regexp_count,
    translate,
)

# Only ASCII whitespace separates words; a non-breaking space is part of its word. This matches Java's \s.
WHITE_SPACE = " \t\n\x0b\f\r"

# Unicode has no cased letters beyond its first two planes.
_CASED_CODE_POINTS = range(0x20000)


def lower_letter(letter: str) -> str:
    return letter.lower()[0]


def fold_letter(letter: str) -> str:
    """Case-fold ``letter`` to a single canonical character, as in Java's ``(?iu)`` matching."""
    upper = letter.upper()
    return lower_letter(upper if len(upper) == 1 else letter)


@cache
def _build_translation_table(mapping: Callable[[str], str]) -> tuple[str, str]:
    changed_letters = [
        letter for letter in map(chr, _CASED_CODE_POINTS) if mapping(letter) != letter
    ]
    return "".join(changed_letters), "".join(map(mapping, changed_letters))


def lower_case(text: Column | str) -> Column:
    return translate(text, *_build_translation_table(lower_letter))


def fold_case(text: Column | str) -> Column:
    """Case-fold ``text`` for case-insensitive comparison."""
    return translate(text, *_build_translation_table(fold_letter))


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_ascii(text: Column | str) -> Column:
    return octet_length(text) == length(text)


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+"))
