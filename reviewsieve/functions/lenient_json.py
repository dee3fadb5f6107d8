"""Lenient JSON line parser, built as a SQL expression so that files, streams, columns and views can share it.

Spark's typed JSON reader ignores trailing content after a record, drops a whole array if one element is malformed, and
reformats numbers read into string columns. It is used only as a fast path, for lines that a regex confirms are a single
flat object with correctly typed values. The few remaining lines are validated in full and then split, preserving the
raw text of every value.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from reviewsieve.functions.json_values import (
    JSON_WHITESPACE,
    KEY,
    LEAP_SECOND_DAYS,
    STRING,
    sql_text,
    split_top_level_sql,
    is_valid_json_sql,
)

_SIMPLE_NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,30})?"
_SIMPLE_VALUE_PATTERNS = {
    LongType(): r"-?(?:0|[1-9]\d{0,17})",
    DoubleType(): _SIMPLE_NUMBER,
    StringType(): STRING,
    TimestampType(): r'"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"',
}

# String representations of non-finite numbers, which have no JSON literal.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")

# ISO 8601 with or without separators: a calendar, week or ordinal date, then an optional time and offset.
_ISO_8601 = (
    r"(?i)\A(\d{4})(-?)(\d\d\2\d\d|W\d\d\2[1-7]|\d{3})(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)
_MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6


def parse_records_sql(line: str, schema: StructType) -> str:
    """Build SQL that parses the column ``line`` into an array of records.

    A blank line yields no records, and a top-level array yields one per element. Anything other than a complete JSON
    object becomes an all-null record. Duplicate keys use the last value, and values that cannot be cast become null.
    String columns accept any value, keeping non-strings as raw JSON text.
    """
    return (
        f"CASE WHEN {line} RLIKE {sql_text(_simple_object_pattern(schema))} THEN {_parse_simple_records_sql(line, schema)} "
        f"WHEN NOT {line} RLIKE '[^ \\t\\r]' THEN array() "
        f"ELSE transform({_split_records_sql(line)}, element -> {_parse_exact_record_sql('element', schema)}) END"
    )


def _simple_object_pattern(schema: StructType) -> str:
    keys = [re.escape(field.name) for field in schema]
    members = [
        f'"{key}"{JSON_WHITESPACE}:{JSON_WHITESPACE}(?:{_SIMPLE_VALUE_PATTERNS[field.dataType]}|null)'
        for key, field in zip(keys, schema)
    ]
    extra_member = rf'"(?!(?:{"|".join(keys)})")\w*+"{JSON_WHITESPACE}:{JSON_WHITESPACE}(?:{STRING}|{_SIMPLE_NUMBER}|true|false|null)'
    return rf'\A{JSON_WHITESPACE}\{{{JSON_WHITESPACE}(?:(?:{"|".join([*members, extra_member])}){JSON_WHITESPACE}(?:,{JSON_WHITESPACE}(?=")|(?=\}})))*+\}}{JSON_WHITESPACE}\z'


def _parse_simple_records_sql(line: str, schema: StructType) -> str:
    timestamp_cols = {
        field.name for field in schema if field.dataType == TimestampType()
    }
    read_schema = ", ".join(
        f"`{f.name}` {'string' if f.name in timestamp_cols else f.dataType.simpleString()}"
        for f in schema
    )
    casts = [
        f"try_cast(read.`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    return f"transform(array(from_json({line}, {sql_text(read_schema)})), read -> struct({', '.join(casts)}))"


def _split_records_sql(line: str) -> str:
    """Build SQL for the raw text of each record. A line that is not exactly one JSON value yields one empty string."""
    return (
        f"CASE WHEN NOT {is_valid_json_sql(line)} THEN array('') "
        f"WHEN {line} RLIKE {sql_text(rf'\A{JSON_WHITESPACE}\[')} THEN {split_top_level_sql(line)} "
        f"ELSE array({line}) END"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _decode_strings_sql(values: str) -> str:
    return f"from_json(concat('[', array_join({values}, ','), ']'), 'array<string>')"


def _parse_exact_record_sql(element: str, schema: StructType) -> str:
    members = f"if({element} RLIKE {sql_text(rf'\A{JSON_WHITESPACE}\{{')}, reverse({split_top_level_sql(element)}), array())"
    keys = _decode_strings_sql(
        f"transform(members, member -> regexp_substr(member, {sql_text(STRING)}))"
    )
    names = ", ".join(sql_text(field.name) for field in schema)
    last_matching_member = "get(members, int(array_position(keys, name)) - 1)"
    value = f"regexp_replace({last_matching_member}, {sql_text(rf'\A{KEY}')}, '')"
    raw_values = f"transform(array({names}), name -> coalesce({value}, 'null'))"
    decoded_strings = _decode_strings_sql(
        """transform(written, one -> if(startswith(one, '"'), one, 'null'))"""
    )
    fields = [
        f"{_cast_value_sql(f'written[{i}]', f'strings[{i}]', field.dataType)} AS `{field.name}`"
        for i, field in enumerate(schema)
    ]
    record = _let("strings", decoded_strings, f"struct({', '.join(fields)})")
    return _let(
        "members", members, _let("keys", keys, _let("written", raw_values, record))
    )


def _cast_value_sql(raw_value: str, decoded_string: str, column_type) -> str:
    """Build SQL that casts raw JSON text to ``column_type``. ``decoded_string`` is null for non-string values."""
    integer = f"try_cast(regexp_substr({raw_value}, {sql_text(r'\A-?\d+\z')}) AS long)"
    if column_type == LongType():
        return integer
    if column_type == DoubleType():
        non_finite = f"if({decoded_string} IN ({', '.join(map(sql_text, _NON_FINITE_LITERALS))}), {decoded_string}, NULL)"
        return f"try_cast(if({decoded_string} IS NULL, {raw_value}, {non_finite}) AS double)"
    if column_type == StringType():
        return f"coalesce({decoded_string}, nullif({raw_value}, 'null'))"
    epoch_seconds = f"if({integer} BETWEEN -{_MAX_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}, {integer}, NULL)"
    return f"coalesce(timestamp_seconds({epoch_seconds}), {_parse_iso_timestamp_sql(decoded_string)})"


def _parse_iso_timestamp_sql(text: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp.

    The offset is applied manually because Spark only supports up to 18 hours. A known leap second is clamped to the
    last microsecond of its day.
    """
    parts = f"split(regexp_replace({text}, {sql_text(_ISO_8601)}, '$1$3/$4/$5/$6/$7/$8/$9/$10'), '/')"
    padded = [f"lpad(part[{i}], 2, '0')" for i in range(8)]
    is_leap_second = "part[3] = '60'"
    seconds = f"if({is_leap_second}, '59.999999', concat({padded[3]}, '.', rpad(part[4], 6, '0')))"
    date_part = _let(
        "digits", "replace(part[0], '-')", _normalise_iso_date_sql("digits")
    )
    local_time = f"try_cast(concat({date_part}, 'T', {padded[1]}, ':', {padded[2]}, ':', {seconds}, 'Z') AS timestamp)"
    offset = f"if(part[5] = '-', -1, 1) * (int({padded[6]}) * 60 + int({padded[7]})) * 60000000L"
    is_valid_second = f"NOT {is_leap_second} OR (micros + 1) / 86400000000 IN ({', '.join(map(str, LEAP_SECOND_DAYS))})"
    timestamp = _let(
        "micros",
        f"unix_micros({local_time}) - {offset}",
        f"if({is_valid_second}, timestamp_micros(micros), NULL)",
    )
    return f"if({text} RLIKE {sql_text(_ISO_8601)}, {_let('part', parts, timestamp)}, NULL)"


def _normalise_iso_date_sql(digits: str) -> str:
    """Build SQL that normalises ``20240601``, ``2024W226`` or ``2024153`` to ``2024-06-01``.

    The result is null if the week or ordinal day is out of range for the year.
    """
    year = f"int(left({digits}, 4))"
    week = f"int(substr({digits}, 6, 2))"
    # ISO week 1 is the week that contains 4 January.
    jan_4 = f"make_date({year}, 1, 4)"
    week_date = f"date_add({jan_4}, 7 * ({week} - 1) + int(right({digits}, 1)) - 1 - weekday({jan_4}))"
    ordinal_date = f"date_add({jan_4}, int(substr({digits}, 5)) - 4)"
    return (
        f"CASE WHEN length({digits}) = 7 THEN if(year({ordinal_date}) = {year}, string({ordinal_date}), NULL) "
        f"WHEN {digits} ILIKE '%w%' THEN if(weekofyear({week_date}) = {week}, string({week_date}), NULL) "
        f"ELSE concat_ws('-', left({digits}, 4), substr({digits}, 5, 2), right({digits}, 2)) END"
    )
