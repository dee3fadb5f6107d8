"""Pure Python reference implementation of the raw line rules, written for clarity and independent of the library."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

REVIEW_FIELD_TYPES = {
    "restaurantId": int,
    "reviewId": int,
    "text": str,
    "rating": float,
    "publishedAt": datetime,
}
DISH_FIELD_TYPES = {
    "dishCode": str,
    "noteRef": str,
    "body": str,
    "stars": float,
    "postedAt": datetime,
}

TODAY = date(2024, 7, 1)
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")
ASCII_WHITESPACE = " \t\n\x0b\f\r"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class RawJsonNumber(str):
    """A JSON number kept as its original source text."""


class JsonObjectPairs(list):
    """A JSON object as key-value pairs, preserving order and duplicate keys."""


def parse(line: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
            object_pairs_hook=JsonObjectPairs,
        )
    except ValueError:
        return None


def parse_line_leniently(
    line: str, field_types: dict = REVIEW_FIELD_TYPES
) -> list[tuple]:
    if not line.strip(" \t\r"):
        return []
    value = parse(line)
    records = value if type(value) is list else [value]
    objects = [
        dict(record) if type(record) is JsonObjectPairs else {} for record in records
    ]
    return [
        tuple(
            _coerce_value(record.get(key), field_type)
            for key, field_type in field_types.items()
        )
        for record in objects
    ]


def _coerce_value(value, field_type):
    is_integer = (
        type(value) is RawJsonNumber
        and re.fullmatch(r"-?\d+", value)
        and -(2**63) <= int(value) < 2**63
    )
    if value is None:
        return None
    if field_type is str:
        return str(value) if isinstance(value, str) else as_written(value)
    if field_type is int:
        return int(value) if is_integer else None
    if field_type is float:
        return (
            float(value)
            if type(value) is RawJsonNumber or value in NON_FINITE_LITERALS
            else None
        )
    if is_integer:
        return (
            EPOCH + timedelta(seconds=int(value)) if abs(int(value)) < 10**11 else None
        )
    return (
        _parse_timestamp(value)
        if type(value) is str and re.match(r"\d{4}-\d\d-\d\d", value)
        else None
    )


def as_written(value) -> str:
    if type(value) is JsonObjectPairs:
        return (
            "{"
            + ", ".join(f'"{key}": {as_written(member)}' for key, member in value)
            + "}"
        )
    if type(value) is list:
        return "[" + ", ".join(map(as_written, value)) + "]"
    return str(value) if type(value) is RawJsonNumber else json.dumps(value)


def _parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text.upper())
    except ValueError:
        return None
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    ).astimezone(timezone.utc)


def parse_single_object(line: str) -> dict | None:
    value = parse(line)
    return (
        dict(value)
        if type(value) is JsonObjectPairs and len(dict(value)) == len(value)
        else None
    )


def json_type(value) -> str:
    return {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        JsonObjectPairs: "object",
    }.get(type(value), "null")


def find_violations(line: str) -> list[str]:
    record = parse_single_object(line)
    if record is None:
        return ["malformed"]
    violations = [
        f"{key}:{violation}"
        for key in REVIEW_FIELD_TYPES
        if (violation := _find_field_violation(key, record.get(key)))
    ]
    return violations + ["extra_key"] * bool(set(record) - set(REVIEW_FIELD_TYPES))


def _find_field_violation(key: str, value) -> str | None:
    field_type = REVIEW_FIELD_TYPES[key]
    if value is None:
        return "missing"
    if json_type(value) != ("number" if field_type in (int, float) else "string"):
        return "type"
    if field_type is int and (
        Decimal(value) != int(Decimal(value)) or not -(2**63) <= Decimal(value) < 2**63
    ):
        return "type"
    if field_type is datetime:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", value.upper()
        )
        is_valid = format_match and _parse_timestamp(value)
    else:
        is_valid = (
            value != ""
            if field_type is str
            else Decimal(value) > 0 if field_type is int else 1 <= float(value) <= 10
        )
    return None if is_valid else "value"


def normalize_terms(lines: list[str]) -> set[str]:
    return {line.strip(ASCII_WHITESPACE).lower() for line in lines} - {""}


def find_match_spans(text: str, terms: set[str]) -> list[tuple[int, int]]:
    terms = {term for term in terms if term in text.lower()}
    spans, start, lengths = [], 0, sorted({len(term) for term in terms}, reverse=True)
    while terms and start < len(text):
        match_lengths = (
            n
            for n in lengths
            if start + n <= len(text) and text[start : start + n].lower() in terms
        )
        length = next(match_lengths, 0)
        if length:
            spans.append((start, start + length))
        start += length or 1
    return spans


def masked(text: str, terms: set[str], mask: str | None = None) -> str:
    for start, end in reversed(find_match_spans(text, terms)):
        text = text[:start] + (mask or "*" * (end - start)) + text[end:]
    return text


def is_rejected(text: str | None, terms: set[str], threshold_percent: int = 20) -> bool:
    return not text or 100 * sum(
        end - start for start, end in find_match_spans(text, terms)
    ) >= threshold_percent * len(text)


def moderate_rows(
    rows: list[tuple], terms: set[str], threshold_percent: int = 20
) -> list[tuple]:
    return [
        (*row[:2], masked(row[2], terms), *row[3:])
        for row in rows
        if not is_rejected(row[2], terms, threshold_percent)
    ]


def version_rank(row: tuple) -> tuple:
    _, _, text, rating, published_at = row[:5]
    rating_rank = (
        (0, 0) if rating is None else (2, 0) if math.isnan(rating) else (1, rating)
    )
    return (
        published_at is not None,
        published_at or EPOCH,
        text is not None,
        text or "",
        rating_rank,
    )


def get_latest_versions(rows: list[tuple]) -> list[tuple]:
    return list({row[:2]: row for row in sorted(rows, key=version_rank)}.values())


def day_of(row: tuple) -> date | None:
    return row[4] and row[4].astimezone(timezone.utc).date()


def with_day(rows: list[tuple]) -> list[tuple]:
    return [(*row, day_of(row)) for row in rows]


def filter_recent(
    rows: list[tuple], years: int = 3, today: date = TODAY
) -> list[tuple]:
    return [
        row
        for row in rows
        if row[4] and day_of(row) >= today.replace(year=today.year - years)
    ]


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def mean(values) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) / len(non_null_values) if non_null_values else None


def summarize(rows: list[tuple], years: int = 3, today: date = TODAY) -> list[tuple]:
    summaries = []
    for entity, group in group_rows(
        filter_recent(rows, years, today), lambda row: row[0]
    ).items():
        ages = [(today - day_of(row)).days for row in group]
        lengths = [len(row[2]) for row in group if row[2] is not None]
        mean_rating = mean(row[3] for row in group)
        summaries.append(
            (
                entity,
                len(group),
                mean_rating,
                mean(lengths),
                max(ages),
                min(ages),
                mean(ages),
            )
        )
    return summaries


def strict_outcomes(
    lines: dict[int, str], terms: set[str]
) -> tuple[dict[int, str], list[tuple]]:
    """Return the outcomes keyed by line ID, and the rows whose outcome is ``kept``."""
    outcomes, accepted_rows = classify_lines_strictly(lines, terms)
    return outcomes, [
        row for line_id, row in accepted_rows.items() if outcomes[line_id] == "kept"
    ]


def classify_lines_strictly(
    lines: dict[int, str], terms: set[str]
) -> tuple[dict[int, str], dict[int, tuple]]:
    """Return the outcomes and the masked rows that pass validation and moderation, both keyed by line ID."""
    outcomes, accepted_rows = {}, {}
    for line_id, line in lines.items():
        if violations := find_violations(line):
            outcomes[line_id] = (
                "malformed" if violations == ["malformed"] else "invalid"
            )
            continue
        restaurant_id, review_id, text, rating, published_at = (
            parse_single_object(line)[key] for key in REVIEW_FIELD_TYPES
        )
        words = re.findall(f"[^{ASCII_WHITESPACE}]+", text)
        offensive_words = [
            word for word in words if any(term in word.lower() for term in terms)
        ]
        if 5 * len(offensive_words) >= len(words):
            outcomes[line_id] = "offensive" if words else "empty_text"
        else:
            outcomes[line_id] = "superseded"
            key = (int(Decimal(restaurant_id)), int(Decimal(review_id)))
            accepted_rows[line_id] = (
                *key,
                masked(text, terms, "****"),
                float(rating),
                _parse_timestamp(published_at),
            )
    ranked_line_ids = sorted(
        accepted_rows,
        key=lambda line_id: (version_rank(accepted_rows[line_id]), -line_id),
    )
    for line_id in {
        accepted_rows[line_id][:2]: line_id for line_id in ranked_line_ids
    }.values():
        outcomes[line_id] = (
            "kept" if filter_recent([accepted_rows[line_id]]) else "outdated"
        )
    return outcomes, accepted_rows
