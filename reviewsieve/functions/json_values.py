"""Strict JSON typing built on Spark's variant type, for validation that the permissive JSON reader cannot do."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    is_valid_utf8,
    isnotnull,
    lit,
    right,
    timestamp_micros,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reviewsieve.functions.columns import any_of, with_columns_evaluated_once

# RFC 3339: a date, a time with seconds, an optional fraction, then Z or an offset.
_RFC_3339 = (
    r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)

# Dates immediately following a leap second, as days since the Unix epoch.
_JULY_LEAP_SECOND_YEARS = (
    1972,
    1981,
    1982,
    1983,
    1985,
    1992,
    1993,
    1994,
    1997,
    2012,
    2015,
)
_JANUARY_LEAP_SECOND_YEARS = (
    1973,
    1974,
    1975,
    1976,
    1977,
    1978,
    1979,
    1980,
    1988,
    1990,
    1991,
    1996,
    1999,
    2006,
    2009,
    2017,
)
LEAP_SECOND_DAYS = [
    (date(year, month, 1) - date(1970, 1, 1)).days
    for month, years in ((7, _JULY_LEAP_SECOND_YEARS), (1, _JANUARY_LEAP_SECOND_YEARS))
    for year in years
]

JSON_WHITESPACE = r"[ \t\r\n]*+"
STRING = r'"(?:(?>[^"\\\x00-\x1f]+)|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
KEY = rf"{STRING}{JSON_WHITESPACE}:{JSON_WHITESPACE}"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Valid text between two commas: any opening brackets, a scalar or empty container, then any closing brackets.
_OPENING = rf"(?:\[{JSON_WHITESPACE}(?!\])|\{{{JSON_WHITESPACE}{KEY})*+"
_ITEM = rf"{_OPENING}(?>{STRING}|{_NUMBER}|true|false|null|\[{JSON_WHITESPACE}\]|\{{{JSON_WHITESPACE}\}})[\]}} \t\r\n]*+"
_ITEMS = rf"\A{JSON_WHITESPACE}{_ITEM}(?:,{JSON_WHITESPACE}(?:{KEY})?+{_ITEM})*+\z"
_DELIMITERS_PER_CHUNK = 1024

# Literal formats for which Spark's JSON reader and casts give exactly the same value as a variant would.
_SIMPLE_VALUE_PATTERNS = {
    LongType(): r"(?:0|-?[1-9]\d{0,17}+)",
    DoubleType(): r"(?:0|-?[1-9]\d{0,14}+)(?:\.\d{1,15}+)?+",
    StringType(): STRING,
    TimestampType(): r'"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d{1,9}+)?+(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"',
}

# Prefixes of Spark's variant type names for each JSON type.
_VARIANT_TYPE_PREFIXES = {
    "string": ["STRING"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def sql_text(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_valid_json_sql(line: str) -> str:
    """Build SQL that checks whether the column holds exactly one JSON value. Allows any depth and duplicate keys.

    A regex validates everything except nesting. To check nesting, each comma is treated as closing and reopening its
    container: an object if a key follows, otherwise an array. The brackets must then be balanced.
    """
    punctuation = _strip_strings_and_chars_sql(line, r'[^"\[\]{},:]')
    brackets = f"replace(replace(replace({punctuation}, ',:', '}}{{'), ',', ']['), ':')"
    unclosed_brackets = (
        f"aggregate(split({brackets}, ''), '', (unclosed, bracket) -> CASE "
        "WHEN bracket NOT IN (']', '}') THEN bracket || unclosed "
        "WHEN left(unclosed, 1) || bracket IN ('[]', '{}') THEN substr(unclosed, 2) END)"
    )
    return f"({line} RLIKE {sql_text(_ITEMS)} AND {unclosed_brackets} <=> '')"


def split_top_level_sql(container: str) -> str:
    """Build SQL that splits a valid JSON array or object into the raw text of its elements or members.

    The text is split at every comma outside a string, and a running depth identifies the top-level splits. Nested
    fragments are rejoined. Delimiters are accumulated in chunks, so that a line with many thousands of fragments
    takes linear time.
    """
    body = f"regexp_extract({container}, {sql_text(rf'(?s)\A{JSON_WHITESPACE}.(.*)[\]}}]')})"
    fragments = f"regexp_extract_all({body}, {sql_text(rf'(?:{STRING}|[^",]++)++')}, 0)"
    open_count, close_count = (
        f"length({_strip_strings_and_chars_sql('piece', char_class)})"
        for char_class in (r'[^"\[{]', r'[^"\]}]')
    )
    has_capacity = f"octet_length(run.recent) < {_DELIMITERS_PER_CHUNK}"
    delimiters = (
        f"aggregate({fragments}, named_struct('depth', 0, 'earlier', '', 'recent', ''), (run, piece) -> named_struct("
        f"'depth', run.depth + {open_count} - {close_count}, "
        f"'earlier', if({has_capacity}, run.earlier, run.earlier || run.recent), "
        f"'recent', if({has_capacity}, run.recent, '') || if(run.depth = 0, char(0), ',')"
        "), run -> split(run.earlier || run.recent, ''))"
    )
    delimited_text = f"array_join(zip_with({delimiters}, {fragments}, (mark, piece) -> mark || piece), '')"
    return f"regexp_extract_all({delimited_text}, {sql_text(r'[^\x00\s](?:[^\x00]*[^\x00\s])?')}, 0)"


def _strip_strings_and_chars_sql(text: str, char_class: str) -> str:
    """Build SQL that removes string literals and characters matching ``char_class`` from JSON text."""
    return f"regexp_replace({text}, {sql_text(f'{STRING}|{char_class}++')}, '')"


def _empty_nested_values_sql(line: str) -> str:
    """Build SQL that empties the nested containers of a single valid JSON object; null for any other line."""
    emptied_member = (
        f"regexp_replace(member, {sql_text(rf'(?s)\A({KEY}[\[{{]).*(.)')}, '$1$2')"
    )
    members = f"array_join(transform({split_top_level_sql(line)}, member -> {emptied_member}), ',')"
    is_object = f"{line} RLIKE {sql_text(rf'\A{JSON_WHITESPACE}\{{')} AND {is_valid_json_sql(line)}"
    return f"CASE WHEN {is_object} THEN '{{' || {members} || '}}' END"


def plain_values(line: str, members: StructType, names: Sequence[str]) -> Column:
    """Parse a line that has exactly the fields in ``members``, all simple literals, into a struct with ``names``.

    A regex validates the syntax and types, so the permissive reader can parse the values, which is cheaper than
    casting variants. For any other line, valid or not, the struct or one of its fields is null.
    """

    def build_key_pattern(name: str) -> str:
        return "".join(
            f"\\x{{{ord(char):x}}}" for char in json.dumps(name, ensure_ascii=False)
        )

    alternatives = "|".join(
        f"{build_key_pattern(member.name)}{JSON_WHITESPACE}:{JSON_WHITESPACE}{_SIMPLE_VALUE_PATTERNS[member.dataType]}"
        for member in members
    )
    # The member count is fixed, so a duplicate key means that another key is missing and parses as null.
    pattern = rf"\A{JSON_WHITESPACE}\{{(?:{JSON_WHITESPACE}(?>{alternatives}){JSON_WHITESPACE}(?:,(?!{JSON_WHITESPACE}\}})|(?=\}}))){{{len(members)}}}\}}{JSON_WHITESPACE}\z"
    read_fields = [
        StructField(m.name, StringType()) if m.dataType == TimestampType() else m
        for m in members
    ]
    output_schema = StructType(
        [StructField(name, member.dataType) for name, member in zip(names, members)]
    )
    # Field names cannot contain a backtick, so none can collide with the corrupt record column.
    values = from_json(
        line, StructType(read_fields), {"columnNameOfCorruptRecord": "`"}
    ).try_cast(output_schema)
    return when(is_valid_utf8(line) & col(line).rlike(pattern), values)


def with_json_fields(lines: DataFrame, line: str) -> DataFrame:
    """Add ``json_fields``: a map from each top-level key of the line to its value as a variant.

    The map is null unless the line is exactly one JSON object with no duplicate top-level keys. Spark's parser
    ignores trailing content after the first value, so the line is wrapped in an array with its own hash as a
    sentinel, which must parse as the second element. The parser also rejects nested duplicate keys and very deep
    nesting, so a rejected line is retried with its nested values emptied.
    """
    sentinel = xxhash64(line)

    def parse_wrapped(text: Column | str) -> Column:
        return try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )

    parsed = when(
        isnotnull(line),
        coalesce(
            parse_wrapped(line),
            parse_wrapped(expr(_empty_nested_values_sql(f"`{line}`"))),
        ),
    )
    is_fully_parsed = try_variant_get("_sealed", "$[1]", "long") == sentinel
    fields = when(
        is_fully_parsed, try_variant_get("_sealed", "$[0]", "map<string,variant>")
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _sealed=parsed), json_fields=fields
    ).drop("_sealed")


def json_type(variant_type: Column) -> Column:
    """Map a type reported by ``schema_of_variant`` to its JSON type name."""
    return coalesce(
        *(
            when(has_json_type(variant_type, name), name)
            for name in _VARIANT_TYPE_PREFIXES
        )
    )


def has_json_type(variant_type: Column, type_name: str) -> Column:
    return any_of(
        variant_type.startswith(prefix) for prefix in _VARIANT_TYPE_PREFIXES[type_name]
    )


def cast_to_declared_type(
    value: Column, variant_type: Column, declared_type: str
) -> Column:
    """Cast a variant to the declared JSON Schema type; null on a type mismatch. ``5.0`` counts as an integer.

    Values with no corresponding column type are returned as JSON text.
    """
    if declared_type == "integer":
        is_integer = (
            (variant_type == "BIGINT")
            | (variant_type.startswith("DECIMAL") & variant_type.endswith(",0)"))
            | ((variant_type == "DOUBLE") & (value.try_cast("double") % 1 == 0))
        )
        return when(is_integer, value.try_cast("long"))
    return when(
        has_json_type(variant_type, declared_type),
        value.try_cast("double" if declared_type == "number" else "string"),
    )


def parse_rfc3339_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 date-time, returning null for any other format or an invalid date.

    A known leap second is clamped to the last microsecond of its day.
    """
    length = F.length(text)
    is_utc = right(text, lit(1)).isin("Z", "z")
    # Apply the offset manually because Spark supports up to 18 hours, while the standard allows 23:59.
    time_part = text.substr(lit(12), length - when(is_utc, 12).otherwise(17))
    is_leap_second = text.substr(18, 2) == "60"
    time_part = when(
        is_leap_second, concat(text.substr(12, 6), lit("59.999999"))
    ).otherwise(time_part)
    local_time = concat(text.substr(1, 10), lit("T"), time_part, lit("Z")).try_cast(
        "timestamp"
    )
    minutes = text.substr(-5, 2).try_cast("long") * 60 + text.substr(-2, 2).try_cast(
        "long"
    )
    offset = (
        when(is_utc, 0).when(text.substr(-6, 1) == "-", -minutes).otherwise(minutes)
    )
    micros = unix_micros(local_time) - offset * 60_000_000
    is_valid_second = ~is_leap_second | ((micros + 1) / 86_400_000_000).isin(
        LEAP_SECOND_DAYS
    )
    return when(text.rlike(_RFC_3339) & is_valid_second, timestamp_micros(micros))
