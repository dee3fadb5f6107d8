"""Small synthetic test tables, including offensive terms and malformed lines, far dirtier than production data.

Values are sampled from short lists to produce duplicate keys, version ties and null-to-null comparisons.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_REVIEW_FIELDS = [
    ("restaurant_id", pa.int64()),
    ("review_id", pa.int64()),
    ("text", pa.string()),
    ("rating", pa.float64()),
    ("published_at", _TIMESTAMP_TYPE),
]
SCHEMAS = {
    "reviews": [*_REVIEW_FIELDS, ("uploaded_at", _TIMESTAMP_TYPE)],
    "stored_reviews": _REVIEW_FIELDS,
    "review_lines": [
        ("line_id", pa.int64()),
        ("upload_date", pa.date32()),
        ("file_name", pa.string()),
        ("line", pa.string()),
    ],
    "dish_lines": [
        ("line_id", pa.int64()),
        ("upload_date", pa.date32()),
        ("line", pa.string()),
    ],
    "judged_reviews": [
        ("judged_id", pa.int64()),
        ("text", pa.string()),
        ("offensive", pa.bool_()),
    ],
    "banned_words": [("term", pa.string())],
    "word_list_versions": [("valid_from", _TIMESTAMP_TYPE), ("term", pa.string())],
}

TERMS = ["grot", "GROTTY", " yuck\t", "yuck", "", " \r", "a.b", "[x]", "f*g"]
TERMS += ["öde", "фууу", "rotten", "ty", "🤮", "so bad"]

TEXTS = [
    None,
    "",
    " \t\n",
    " ",
    "Lovely soup",
    "lovely soup",
    "Lovely soup ",
    "yuck",
    "YUCKyuck!",
    "yuck, said the chef.",
    "yuck, said the chefs.",
    "yuck but the dumplings compensated",
    "yuck but the dumplings nearly compensated",
    "The GROTTY lobby let a fine dinner down",
    "A cosy grotto with a long wine list, and a second Grotto behind the first grotto",
    "grot here, grotty there, but the noodles were still worth the trip",
    "A grotten word in which two terms overlap, in a sentence long enough to pass",
    "Try the a.b platter, not the axb one, nor [x] or x",
    'Already **** once, f*g and fg and ffg, \\ "quoted" $1 and more',
    "ÖDE und Öde, ФУУУ фууу, but 👍🏽 for the crème brûlée and the rest of it",
    "🤮 aaaa",
    "🤮 aaa",
    "It was so bad\r\nthat we\x0bleft early, before the tasty part of the evening",
    "￿ sorts below an emoji",
    "😋 sorts above it",
    "gr0tty gr07ty 9r07ty 9r077y gr0tt3n r0tten r0tt3n rotted potted",
    "fine words " * 400 + "yuck",
]

PUBLISH_TIMESTAMPS = [
    None,
    at("1969-12-31T23:59:59.999999"),
    at("2021-06-24T00:00:00"),
    at("2021-06-27T12:00:00"),
    at("2021-06-30T23:59:59.999999"),
    at("2021-07-01T00:00:00"),
    at("2022-06-30T23:00:00"),
    at("2022-07-01T00:00:00"),
    at("2023-07-01T05:00:00"),
    at("2024-02-29T18:00:00"),
    at("2024-06-03T08:00:00"),
    at("2024-06-03T08:00:00.000001"),
    at("2024-06-03T08:00:59"),
    at("2024-06-03T08:01:00"),
    at("2024-06-03T23:59:59"),
    at("2024-06-04T00:00:00"),
    at("2024-07-02T00:00:00"),
]
UPLOAD_TIMESTAMPS = [
    at("2024-06-02T00:00:00"),
    at("2024-06-10T08:00:00"),
    at("2024-06-10T08:59:59.999999"),
    at("2024-06-10T09:00:00"),
    at("2024-06-15T12:00:00"),
    at("2024-06-24T23:59:59"),
    at("2024-06-25T00:00:00"),
    at("2024-07-01T23:00:00"),
    at("2024-07-02T01:00:00"),
]
RESTAURANT_IDS = [None, -1, 0, 1, 1, 1, 2, 3, 5, 8, 13, 2**40]
RATINGS = [None, float("nan"), float("inf"), 0.0, 1.0, 10.0, 10.5] + [
    step / 2 for step in range(2, 21)
] * 4

FILE_NAMES = [
    "a.jsonl",
    "b c+d%20.jsonl",
    "é.jsonl",
    "e.JSONL",
    "f.json",
    "g.jsonl.tmp",
]
UPLOAD_DATES = [
    date(2024, 5, 28),
    date(2024, 5, 29),
    date(2024, 6, 15),
    date(2024, 6, 21),
    date(2024, 6, 22),
]
UPLOAD_DATES += [date(2024, 6, 28), date(2024, 6, 29), date(2024, 7, 2)]

EDGE_CASE_LINES = ["", "   ", "\t", "{}", "[]", "null", "7", '"text"', "plain text"]
EDGE_CASE_LINES += ['{"restaurantId": 1, "text": "cut', "{'a': 1}"]
_VALID_LINE = '{"restaurantId": 3, "reviewId": 4, "text": "sound", "rating": 7.5, "publishedAt": "2024-06-01T10:00:00Z"}'
EDGE_CASE_LINES += [
    f"[{_VALID_LINE}, 5, {_VALID_LINE}]",
    f"[{_VALID_LINE}, null]",
    f"{_VALID_LINE} x",
    _VALID_LINE * 2,
    _VALID_LINE.replace("7.5", "NaN"),
]
EDGE_CASE_LINES += [
    _VALID_LINE.replace("}", suffix)
    for suffix in (', "rating": "x"}', ', "more": {"a": 1, "a": 2}}')
]
EDGE_CASE_LINES += [
    _VALID_LINE.replace("7.5", '"+INF"'),
    _VALID_LINE.replace('"2024-06-01T10:00:00Z"', "9" * 17),
]
EDGE_CASE_LINES += [
    _VALID_LINE.replace("00Z", suffix) for suffix in ("00.1234567891Z", "00+19:30")
]
EDGE_CASE_LINES += [
    _VALID_LINE.replace("}", f', "appVersion": {value}}}').replace("sound", "sounder")
    for value in ('"1.2"', 1.2)
]
EDGE_CASE_NUMBERS = [
    "null",
    '"5"',
    "5.0",
    "5.50",
    "1e1",
    "true",
    "[7, 8]",
    '{"a": 1}',
    '"NaN"',
    "-1",
]
EDGE_CASE_NUMBERS += [str(2**63), str(2**63 - 1)]
EDGE_CASE_TIMESTAMPS = [
    "null",
    "1719195889",
    "1.5",
    '"2024-06-03"',
    '"2024-06-03T08:00:00"',
    '"2024-06-03T08:00Z"',
    '"last week"',
]
EDGE_CASE_TIMESTAMPS += [
    '"2024-02-30T08:00:00Z"',
    '"2024-06-03T24:00:00Z"',
    '"2024"',
    '"12:30:00"',
    '"2024-06-03t08:00:00z"',
]
EDGE_CASE_TIMESTAMPS += [
    '"2024-06-03T23:30:00.123456789-05:00"',
    '"2021-07-01T05:29:59+05:30"',
    '"2024-06-03T08:00:00+0100"',
]


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_review(texts: list) -> tuple:
        if rng.random() < 0.3:
            key = (1, 1)
        else:
            key = (rng.choice(RESTAURANT_IDS), rng.choice([None, -1, *range(1, 25)]))
        return (
            *key,
            rng.choice(texts),
            rng.choice(RATINGS),
            rng.choice(PUBLISH_TIMESTAMPS),
        )

    def generate_line(
        field_names: tuple[str, ...], format_key=lambda value: value
    ) -> str:
        *key, text, rating, published_at = generate_review(TEXTS)
        rating = rating if rating is None or abs(rating) < 100 else 7.0
        values = [
            *map(format_key, key),
            text,
            rating,
            published_at and published_at.isoformat().replace("+00:00", "Z"),
        ]
        fields = [
            [name, json.dumps(value, ensure_ascii=rng.random() < 0.5)]
            for name, value in zip(field_names, values)
        ]
        fault_selector = rng.random()
        field_index = rng.randrange(5)
        if fault_selector < 0.05:
            return rng.choice(EDGE_CASE_LINES)
        if fault_selector < 0.08:
            return f"[{_format_json_object(fields)}, {_format_json_object(fields[1:])}]"
        if fault_selector < 0.25:
            fields[field_index][1] = rng.choice(
                EDGE_CASE_TIMESTAMPS if field_index == 4 else EDGE_CASE_NUMBERS
            )
        elif fault_selector < 0.28:
            fields[field_index][0] = fields[field_index][0].upper()
        elif fault_selector < 0.31:
            fields.append(["extra", rng.choice(EDGE_CASE_NUMBERS)])
        elif fault_selector < 0.34:
            return _format_json_object([*fields, [field_names[3], "3"]])
        rng.shuffle(fields)
        return (
            rng.choice(["", " "])
            + _format_json_object(fields)
            + rng.choice(["", " ", "\r"])
        )

    review_fields = ("restaurantId", "reviewId", "text", "rating", "publishedAt")
    dish_fields = ("dishCode", "noteRef", "body", "stars", "postedAt")
    reviews = [
        (*generate_review(TEXTS), rng.choice(UPLOAD_TIMESTAMPS)) for _ in range(500)
    ]
    stored_reviews = [generate_review(TEXTS[1:]) for _ in range(300)] + [
        row[:5] for row in reviews[:60] if row[2] is not None
    ]
    versions = [TERMS[:4], [" "], TERMS[1:9], TERMS[3:]]
    return {
        "reviews": reviews + reviews[:40],
        "stored_reviews": stored_reviews
        + stored_reviews[:20]
        + [(4, 1, "alone on its day", 5.0, at("2020-02-02"))],
        "review_lines": [
            (
                line_id,
                rng.choice(UPLOAD_DATES),
                rng.choice(FILE_NAMES),
                generate_line(review_fields),
            )
            for line_id in rng.sample(range(-50, 5000), 700)
        ],
        "dish_lines": [
            (
                line_id,
                rng.choice(UPLOAD_DATES),
                generate_line(
                    dish_fields, lambda v: v and rng.choice([f"d{v}", f"D{v}", v])
                ),
            )
            for line_id in range(200)
        ],
        "judged_reviews": [
            (n, rng.choice(TEXTS), rng.choice([True, False, None]))
            for n in range(-20, 150)
        ],
        "banned_words": [(term,) for term in TERMS],
        "word_list_versions": [
            (UPLOAD_TIMESTAMPS[1] + timedelta(days=5 * version), term)
            for version, terms in enumerate(versions)
            for term in terms
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(columns)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


def _format_json_object(fields: list[list[str]]) -> str:
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"
