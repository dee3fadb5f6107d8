"""Tests for schema documents, lenient parsing and strict validation. The malformed lines are synthetic test data."""

from __future__ import annotations

import bz2
import gzip
import json
import random
import zlib
from datetime import date

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, struct, to_json, when

from reviewsieve.functions.json_values import split_top_level_sql, is_valid_json_sql
from reviewsieve.operators import validation
from reviewsieve.operators.validation import validate_lines
from reviewsieve.queries.tables import REVIEW_SCHEMA
from reviewsieve.sources import hidden_files, jsonl
from reviewsieve.sources.catalog import register_raw_table, publish_summaries
from reviewsieve.sources.schema import RecordSchema, UnsupportedSchemaError
from reviewsieve.streaming.files import append_rows, read_line_stream
from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    mount_on_separate_filesystem,
    get_executed_plan,
    collect_rows,
    write_lines,
)

VALID_FIELDS = {
    "restaurantId": "1",
    "reviewId": "2",
    "text": '"ok"',
    "rating": "7.5",
    "publishedAt": '"2024-06-01T10:00:00Z"',
}
VALID_ROW = (1, 2, "ok", 7.5, at("2024-06-01T10:00:00"))


def line(**overrides: str | None) -> str:
    fields = {**VALID_FIELDS, **overrides}
    return (
        "{"
        + ", ".join(
            f'"{key}": {value}' for key, value in fields.items() if value is not None
        )
        + "}"
    )


def collect_violations(spark, lines, schema=REVIEW_SCHEMA):
    validated_df = validate_lines(
        create_df(spark, [(text,) for text in lines], "line string"), schema
    )
    return {
        text: ",".join(violations)
        for text, violations in collect_rows(validated_df.select("line", "violations"))
    }


def test_columns_are_the_required_fields_in_order():
    properties = {
        "a": {"type": "integer"},
        "b": {"type": "string", "format": "date-time"},
        "c": {"type": "array"},
    }
    schema = RecordSchema.from_document(
        {"required": ["b", "a"], "properties": properties}
    )
    assert schema.struct.simpleString() == "struct<b:timestamp,a:bigint>"


@pytest.mark.parametrize(
    "declaration", [{"type": "boolean"}, {"type": "array"}, {"type": "object"}, {}]
)
def test_unsupported_type_raises_error_with_field_name(spark, tmp_path, declaration):
    document = json.dumps({"required": ["tags"], "properties": {"tags": declaration}})
    schema = RecordSchema.load(spark, write_lines(tmp_path / "schema.json", document))
    with pytest.raises(UnsupportedSchemaError, match="'tags'"):
        jsonl.read_feed(spark, str(tmp_path), schema)


def test_lenient_parsing_nulls_only_invalid_fields(spark, tmp_path):
    expected_by_line = {
        line(restaurantId='"1"', reviewId="2.0"): [(None, None, *VALID_ROW[2:])],
        line(reviewId=str(2**40), text="5.50", extra="1"): [
            (1, 2**40, "5.50", *VALID_ROW[3:])
        ],
        line(rating="[7]", publishedAt='"12:30:00"'): [(*VALID_ROW[:3], None, None)],
        line(publishedAt='"2020-01-02T23:00:00-05:00"'): [
            (*VALID_ROW[:4], at("2020-01-03T04:00:00"))
        ],
        line(publishedAt='"2020-01-02"'): [(*VALID_ROW[:4], at("2020-01-02"))],
        line(publishedAt="60"): [(*VALID_ROW[:4], at("1970-01-01T00:01:00"))],
        f"[{line()}, {line(text=None)}]": [VALID_ROW, (1, 2, None, *VALID_ROW[3:])],
        line()[:-5]: [(None,) * 5],
        "  ": [],
    }
    expected = [row for rows in expected_by_line.values() for row in rows]
    assert_same_rows(
        jsonl.read_feed(
            spark,
            write_lines(tmp_path / "upload.txt", *expected_by_line),
            REVIEW_SCHEMA,
        ),
        expected,
    )


def make_rows_with_timestamp(timestamp: str | None) -> list[tuple]:
    return [(*VALID_ROW[:4], timestamp and at(timestamp))]


def make_nested_json(levels: int) -> str:
    return '[1, {"a": "]", "b": ' * levels + "null" + "}]" * levels


NULLS, INFINITY = (None,) * 5, float("inf")
PARSING_EDGE_CASES = {
    f"[{line()}, 5, {line()}]": [VALID_ROW, NULLS, VALID_ROW],
    f' [{line(text="1.50")},null, [{line()}], "]", {{}}] ': [
        (1, 2, "1.50", *VALID_ROW[3:]),
        *[NULLS] * 4,
    ],
    "[]": [],
    f"{line()} x": [NULLS],
    line() * 2: [NULLS],
    f"{line()},{line()}": [NULLS],
    f"[{line()}]]": [NULLS],
    line()[:-1] + ",}": [NULLS],
    line(rating="NaN"): [NULLS],
    line(reviewId="02"): [NULLS],
    line(text='"bad \\q escape"'): [NULLS],
    line(text='"raw\ttab"'): [NULLS],
    line()[:-1] + ', "rating": "x"}': [(*VALID_ROW[:3], None, VALID_ROW[4])],
    line()[:-1]
    + ', "rating": null, "text": "last"}': [(1, 2, "last", None, VALID_ROW[4])],
    line(text=None)[:-1]
    + ', "\\u0074ext": "\\u00e9\\n\\"{"}': [(1, 2, 'é\n"{', *VALID_ROW[3:])],
    line(text='{"text": [1.0,  "}"], "text": 2}', extra='{"rating": 1}'): [
        (1, 2, '{"text": [1.0,  "}"], "text": 2}', *VALID_ROW[3:])
    ],
    line(text="true", restaurantId=str(-(2**63)), reviewId=str(2**63)): [
        (-(2**63), None, "true", *VALID_ROW[3:])
    ],
    line(rating='"+INF"'): [(*VALID_ROW[:3], INFINITY, VALID_ROW[4])],
    line(rating='"-Infinity"'): [(*VALID_ROW[:3], -INFINITY, VALID_ROW[4])],
    line(rating='"inf"'): [(*VALID_ROW[:3], None, VALID_ROW[4])],
    line(rating="75e-1"): [VALID_ROW],
    line(publishedAt="99999999999999999"): make_rows_with_timestamp(None),
    line(publishedAt="-1"): make_rows_with_timestamp("1969-12-31T23:59:59"),
    line(publishedAt="60.0"): make_rows_with_timestamp(None),
    line(publishedAt='"2024-06-01T10:00:00.1234567891Z"'): make_rows_with_timestamp(
        "2024-06-01T10:00:00.123456"
    ),
    line(publishedAt='"2024-06-02T05:30:00+19:30"'): [VALID_ROW],
    line(publishedAt='"20240601t0800-02"'): [VALID_ROW],
    line(publishedAt='"2024-06-01T10:00:00,5"'): make_rows_with_timestamp(
        "2024-06-01T10:00:00.5"
    ),
    line(publishedAt='"2024-02-30T10:00:00Z"'): make_rows_with_timestamp(None),
    line(publishedAt='"2024-06-01 10:00:00"'): make_rows_with_timestamp(None),
    line(publishedAt='"2016-12-31T23:59:60Z"'): make_rows_with_timestamp(
        "2016-12-31T23:59:59.999999"
    ),
    line(publishedAt='"2017-12-31T23:59:60Z"'): make_rows_with_timestamp(None),
    line(text=json.dumps('"\\' * 200_000)): [(1, 2, '"\\' * 200_000, *VALID_ROW[3:])],
    "[" + ",".join([line()] * 2000) + "]": [VALID_ROW] * 2000,
    "[" * 5000 + "]" * 5000: [NULLS],
    line(extra=make_nested_json(100)): [VALID_ROW],
    f"[{line()}, {make_nested_json(1500)}, {line(text=make_nested_json(1500))}]": [
        VALID_ROW,
        NULLS,
        (1, 2, make_nested_json(1500), *VALID_ROW[3:]),
    ],
    line(extra=make_nested_json(100).replace("null}]", "null]}")): [NULLS],
    line(publishedAt='"2024-W22-6T10:00:00Z"'): [VALID_ROW],
    line(publishedAt='"2024153T10Z"'): [VALID_ROW],
    line(publishedAt='"2020W537"'): make_rows_with_timestamp("2021-01-03"),
    line(publishedAt='"2025-W01-1"'): make_rows_with_timestamp("2024-12-30"),
    line(publishedAt='"2024-366"'): make_rows_with_timestamp("2024-12-31"),
    line(publishedAt='"2024-W53-1"'): make_rows_with_timestamp(None),
    line(publishedAt='"2023-366"'): make_rows_with_timestamp(None),
    line(publishedAt='"0000-000"'): make_rows_with_timestamp(None),
}


def test_files_streams_columns_and_raw_table_parse_edge_cases_consistently(
    spark, tmp_path
):
    landing_path = str(tmp_path / "landing")
    path = write_lines(
        tmp_path / "landing" / "2024-06-01" / "a.jsonl", *PARSING_EDGE_CASES
    )
    lines_df = create_df(
        spark, enumerate(PARSING_EDGE_CASES), "number int, line string"
    )
    expected = [
        (*row, number)
        for number, rows in enumerate(PARSING_EDGE_CASES.values())
        for row in rows
    ]
    assert_same_rows(jsonl.parse_lines(lines_df, REVIEW_SCHEMA, "number"), expected)

    register_raw_table(spark, "awkward_reviews", landing_path, REVIEW_SCHEMA)
    output_path = str(tmp_path / "output")
    streamed_df = append_rows(
        jsonl.parse_lines(
            read_line_stream(spark, landing_path, output_path), REVIEW_SCHEMA
        ),
        output_path,
    )
    file_df = jsonl.read_feed(spark, path, REVIEW_SCHEMA)
    for records_df in (
        file_df,
        streamed_df,
        spark.table("awkward_reviews").drop("upload_date"),
    ):
        assert_same_rows(records_df, [row[:5] for row in expected])
    assert "Python" not in get_executed_plan(file_df)


def test_json_validation_and_splitting_match_reference_parser_on_fuzzed_input(spark):
    rng = random.Random(1)
    fragments = [*"[]{},: ", '"a":', r'"]\",{"', "1", "-0.5e3", "true", ""]

    def generate_value(depth: int):
        children = (
            [generate_value(depth - 1) for _ in range(rng.randrange(4))]
            if depth
            else []
        )
        return rng.choice(
            [
                children,
                children,
                dict(zip("a,}", children)),
                dict(zip("b[:", children)),
                1,
                'é",]',
                None,
            ]
        )

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text))
        return text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]

    texts = [
        json.dumps(
            generate_value(4), separators=rng.choice([(",", ":"), (" , ", " : ")])
        )
        for _ in range(1500)
    ]
    texts = {*texts, *map(mutate, texts), *map(mutate, texts)} - {"null", " null"}
    split_sql = f"if(left(ltrim(line), 1) IN ('[', '{{'), {split_top_level_sql('line')}, array())"
    result_df = create_df(spark, zip(texts), "line string").selectExpr(
        "line", f"if({is_valid_json_sql('line')}, {split_sql}, NULL)"
    )
    for text, raw_parts in collect_rows(result_df):
        parsed = bf.parse(text)
        assert (raw_parts is None) == (parsed is None), text
        if isinstance(parsed, list):
            opening, closing = "{}" if isinstance(parsed, bf.JsonObjectPairs) else "[]"
            assert [bf.parse(opening + part + closing) for part in raw_parts] == [
                [part] for part in parsed
            ]


def test_byte_range_reads_match_spark_text_reader(spark, tmp_path):
    # The byte order mark, invalid UTF-8 and missing trailing newline are intentional.
    content = (
        b"\xef\xbb\xbffirst\r\n\n\n"
        + "é😋".encode() * 9
        + b"\nabc\xff\nabc\nab\n\nlast"
    )
    for name in ("visible", "_hidden"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "_empty").touch()
    expected = collect_rows(
        jsonl.FeedFiles.at(spark, str(tmp_path / "visible"))
        .lines()
        .selectExpr("binary(line)")
    )
    for folder, range_bytes in [
        (tmp_path, 4),
        (tmp_path, 1000),
        (mount_on_separate_filesystem(spark, tmp_path), 1000),
    ]:
        lines_df = hidden_files.read_lines(
            spark, [f"{folder}/_hidden", f"{folder}/_empty"], range_bytes
        )
        assert_same_rows(lines_df.selectExpr("binary(line)"), expected)
        assert ("MapInArrow" in get_executed_plan(lines_df)) == (folder == tmp_path)


@pytest.mark.parametrize(
    "suffix, codec", [("gz", gzip), ("bz2", bz2), ("zst", zstandard), ("deflate", zlib)]
)
def test_reads_each_line_of_compressed_hidden_file_once(spark, tmp_path, suffix, codec):
    input_lines = [line(reviewId=str(review_id)) for review_id in range(200)] + [
        "",
        "é" * 3_000_000,
        "last",
    ]
    path = tmp_path / f"_upload.jsonl.{suffix}"
    path.write_bytes(codec.compress("\n".join(input_lines).encode("utf-8-sig")))
    for folder in (
        tmp_path,
        *([mount_on_separate_filesystem(spark, tmp_path)] if suffix == "gz" else []),
    ):
        lines_df = hidden_files.read_lines(
            spark, [f"{folder}/{path.name}"], path.stat().st_size // 3
        )
        assert_same_rows(lines_df.select("line"), [(text,) for text in input_lines])
        assert ("MapInArrow" in get_executed_plan(lines_df)) == (
            folder == tmp_path and suffix != "deflate"
        )


def test_discovers_hidden_files_at_same_depth_as_visible_files(
    spark, tmp_path, tmp_path_factory
):
    upload_dir = tmp_path / "2024-06-01"
    uploads = [
        "_a.jsonl",
        "eu/b.jsonl",
        "eu/_c.jsonl",
        "eu/hour=09/[x]/.d.jsonl",
        "_batch=1/_e.jsonl",
    ]
    for name in [
        *uploads,
        "_temporary/0/_f.jsonl",
        "eu/.staging/_g.jsonl",
        "eu/_h.jsonl.tmp",
    ]:
        write_lines(upload_dir / name, name)
    expected = [(name,) for name in uploads]
    assert_same_rows(
        jsonl.FeedFiles.landed(spark, [str(upload_dir)]).lines().select("line"),
        expected,
    )
    assert_same_rows(
        jsonl.FeedFiles.at(spark, str(upload_dir)).lines().select("line"), expected[:1]
    )
    output_path = str(tmp_path_factory.mktemp("output"))
    for _ in range(2):
        assert_same_rows(
            append_rows(
                read_line_stream(spark, str(tmp_path), output_path), output_path
            ).select("line"),
            expected,
        )


def test_reads_files_with_underscore_or_dot_prefix(spark, tmp_path, tmp_path_factory):
    names = ("a.jsonl", "_b c.jsonl", ".d.jsonl")
    for name in (*names, "_SUCCESS"):
        write_lines(tmp_path / "2024-06-01" / name, line())
    folder = str(tmp_path / "2024-06-01")
    for files in (
        jsonl.FeedFiles.at(spark, folder),
        jsonl.FeedFiles.landed(spark, [folder], "*"),
    ):
        for source_df in (files.lines(), files.listing()):
            actual_df = source_df.select(jsonl.file_name(), jsonl.folder_date())
            assert_same_rows(actual_df, [(name, date(2024, 6, 1)) for name in names])

    output_path = str(tmp_path_factory.mktemp("output"))
    for new_file in ("_e.jsonl", "_f.jsonl"):
        names += (new_file,)
        write_lines(tmp_path / "2024-06-01" / new_file, line())
        streamed_df = append_rows(
            read_line_stream(spark, str(tmp_path), output_path), output_path
        )
        assert_same_rows(
            streamed_df.select(jsonl.file_name(), "upload_date"),
            [(n, date(2024, 6, 1)) for n in names],
        )
        register_raw_table(spark, "half_hidden_reviews", str(tmp_path), REVIEW_SCHEMA)
        assert_same_rows(
            spark.table("half_hidden_reviews"),
            [(*VALID_ROW, date(2024, 6, 1))] * len(names),
        )


def test_rejects_table_name_registered_at_another_location(spark, tmp_path):
    summary_df = create_df(
        spark, [(1, date(2024, 7, 1))], "figure int, processing_date date"
    )
    for _ in range(2):
        publish_summaries(
            summary_df, "taken_name", str(tmp_path / "one folder"), [date(2024, 7, 1)]
        )
    with pytest.raises(ValueError, match="lies in"):
        publish_summaries(
            summary_df, "taken_name", str(tmp_path / "another"), [date(2024, 7, 1)]
        )
    assert not (tmp_path / "another").exists()


def test_reads_only_top_level_jsonl_files(spark, tmp_path):
    top_level_files = ("a.jsonl", "a[1].jsonl", "b.json", "c.JSONL", "d.jsonl.tmp")
    nested_files = ("sub/e.jsonl", "part=1/f.jsonl", "dir.jsonl/g.jsonl")
    for names in (top_level_files, nested_files):
        for name in names:
            write_lines(tmp_path / name, line(text=f'"{name}"'))
        texts_df = jsonl.read_feed(spark, str(tmp_path), REVIEW_SCHEMA).select("text")
        assert_same_rows(texts_df, [("a.jsonl",), ("a[1].jsonl",)])


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert jsonl.read_feed(spark, str(tmp_path), REVIEW_SCHEMA).count() == 0
    with pytest.raises(AnalysisException):
        jsonl.read_feed(spark, str(tmp_path / "missing"), REVIEW_SCHEMA)


def test_lookback_prunes_folders_outside_window(spark, tmp_path):
    for folder in (
        "2024-06-21",
        "2024-06-22",
        "upload_date=2024-06-28",
        "2024-06-29",
        "2024-06-99",
        "notes",
    ):
        write_lines(tmp_path / folder / "a.jsonl", line())
    folders = jsonl.list_lookback_folders(spark, str(tmp_path), date(2024, 6, 28), 7)
    records_df = jsonl.read_upload_folders(spark, folders, REVIEW_SCHEMA)
    assert len(records_df.inputFiles()) == 2
    assert_same_rows(
        records_df, [(*VALID_ROW, date(2024, 6, 22)), (*VALID_ROW, date(2024, 6, 28))]
    )


def test_raw_table_discovers_new_files_and_partitions(spark, tmp_path):
    for expected_count, name in enumerate(
        ["2024-06-01/a.jsonl", "2024-06-01/b.jsonl", "2024-06-02/c.jsonl"], start=1
    ):
        write_lines(tmp_path / name, line())
        write_lines(tmp_path / f"{name}.tmp", line())
        register_raw_table(spark, "landed_reviews", str(tmp_path), REVIEW_SCHEMA)
        assert spark.table("landed_reviews").count() == expected_count
    partition_df = spark.sql(
        "SELECT * FROM landed_reviews WHERE upload_date = '2024-06-02'"
    )
    assert_same_rows(partition_df, [(*VALID_ROW, date(2024, 6, 2))])


def test_line_is_malformed_unless_single_json_object(spark):
    valid_line = line()
    lines = [
        "",
        " ",
        "null",
        "7",
        f"[{valid_line}]",
        valid_line[:-1],
        f"{valid_line} x",
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"{valid_line}]",
    ]
    lines += [
        f"{valid_line},0]",
        valid_line[:-1] + ', "rating": 3}',
        valid_line.replace('"', "'"),
        line(rating="NaN"),
    ]
    assert collect_violations(spark, lines) == dict.fromkeys(lines, "malformed")


def test_each_field_has_at_most_one_violation(spark):
    expected = {
        f" \t{line()}\r": "",
        line(restaurantId="5.0", reviewId="1e2", text='" "', rating="10"): "",
        line(
            reviewId=str(2**63 - 1), publishedAt='"2024-02-29t23:59:59.123456789+23:59"'
        ): "",
        line(
            restaurantId="5.0000000000000000000001", reviewId=str(2**63)
        ): "restaurantId:type,reviewId:type",
        line(
            restaurantId="0", reviewId="null", text='""'
        ): "restaurantId:value,reviewId:missing,text:value",
        line(
            text="1", rating='"7"', publishedAt="0"
        ): "text:type,rating:type,publishedAt:type",
        line(
            rating="10.01", publishedAt='"2024-06-01"'
        ): "rating:value,publishedAt:value",
        line(
            rating="1e999", publishedAt='"2023-02-29T00:00:00Z"'
        ): "rating:value,publishedAt:value",
        line(publishedAt='"2024-06-01T10:00:00Z\\n"'): "publishedAt:value",
        line(publishedAt='"2016-12-31T23:59:60Z"'): "",
        line(publishedAt='"2016-12-31T18:59:60.5-05:00"'): "",
        line(publishedAt='"2016-12-30T23:59:60Z"'): "publishedAt:value",
        line(rating='{"a": 1, "a": [{"b": "}", "b": 2}]}'): "rating:type",
        line(extra='[{"a": 1, "a": 2}]'): "extra_key",
        line(extra='{"a": 1, "a": }'): "malformed",
        line(extra=make_nested_json(1500)): "extra_key",
        line(text=None, Text='"ok"', other="null"): "text:missing,extra_key",
    }
    assert collect_violations(spark, expected) == expected


def test_valid_line_parses_to_typed_record(spark):
    text = line(restaurantId="1.0", publishedAt='"2024-06-02T05:30:00+19:30"')
    validated_df = validate_lines(
        create_df(spark, [(text,), ("{}",)], "line string"), REVIEW_SCHEMA
    )
    assert_same_rows(validated_df.select("record.*"), [VALID_ROW, (None,) * 5])


def test_validation_rules_come_from_schema_document(spark):
    properties = {
        "code": {"type": "string", "maxLength": 2},
        "hot": {"type": "boolean"},
    }
    schema = RecordSchema.from_document(
        {"required": ["code"], "properties": properties}
    )
    expected = {
        '{"code": "ab", "more": 1}': "",
        '{"code": "abc", "hot": 1}': "code:value,hot:type",
    }
    assert collect_violations(spark, expected, schema) == expected


def test_only_irregular_lines_fall_back_to_variant_parsing(spark, monkeypatch):
    fast_path_lines = [
        line(),
        line(text=r'"a \"b\"\n\u00e9"', rating="10"),
        line(publishedAt='"2024-06-01T10:00:00.5-03:30"'),
    ]
    fallback_lines = [
        line(reviewId="2.0"),
        line(rating="11"),
        line(extra="1"),
        line(text=None),
        line() + "x",
        "",
    ]
    variant_inputs = []
    original_with_json_fields = validation.with_json_fields

    def spy_with_json_fields(df, column_name):
        variant_inputs.extend(collect_rows(df.select(column_name).dropna()))
        return original_with_json_fields(df, column_name)

    monkeypatch.setattr(validation, "with_json_fields", spy_with_json_fields)
    assert [
        text
        for text, violations in collect_violations(
            spark, fast_path_lines + fallback_lines
        ).items()
        if not violations
    ] == [*fast_path_lines, fallback_lines[0]]
    assert_same_rows(variant_inputs, [(text,) for text in fallback_lines])


def test_fast_path_matches_variant_parsing(spark, monkeypatch):
    numbers = [
        "0",
        "-0",
        "-0.0",
        "-0.5",
        "-1.25",
        "01",
        "1.",
        "5.0",
        "1e1",
        "7.123456789012345",
        "9" * 18,
        "9" * 19,
    ]
    texts = [
        '""',
        r'"\ud83d\ude00"',
        r'"\ud83d"',
        r'"\u0000"',
        r'"\x"',
        r'"\'"',
        '"\t"',
        "'a'",
        r'"\\"',
        '"é\u2028"',
    ]
    times = [
        "00:00:00Z",
        "24:00:00Z",
        "23:59:60Z",
        "10:00:00z",
        "10:00:00.123456789Z",
        "10:00:00",
        "10:61:00Z",
    ]
    times += [
        f"10:00:00{offset}"
        for offset in ("-00:00", "+17:59", "+18:00", "-23:59", "+05:60")
    ]
    days = ["2016-12-31", "0000-01-01", "1582-10-10", "2023-02-29", "9999-12-31"]
    lines = [
        line(**{key: value})
        for key in VALID_FIELDS
        for value in [*numbers, *texts, "null", "true", "[1]"]
    ]
    lines += [line(publishedAt=f'"{day}T{time}"') for day in days for time in times]
    lines += [
        line().replace("reviewId", key)
        for key in ("restaurantId", "reviewid", r"review\u0049d")
    ]
    lines += [
        line()[:pos] + char + line()[pos + drop_count :]
        for pos in range(100)
        for char in ' ,}"'
        for drop_count in (0, 1)
    ]
    input_df = create_df(spark, [(text,) for text in [*lines, None]], "line string")
    truncated_utf8_df = create_df(
        spark, [(line().encode().replace(b"ok", b"\xe2\x82"),)], "line binary"
    )
    input_df = input_df.union(truncated_utf8_df.selectExpr("string(line)"))
    properties = {
        field.name: {"type": field.json_type} for field in REVIEW_SCHEMA.fields
    }
    unconstrained_schema = RecordSchema.from_document(
        {"required": list(properties), "properties": properties}
    )

    def collect_validated_rows() -> list[tuple]:
        results = (
            validate_lines(input_df, schema)
            for schema in (REVIEW_SCHEMA, unconstrained_schema)
        )
        return [
            row
            for result in results
            for row in collect_rows(result.select(to_json(struct("*")).cast("binary")))
        ]

    fast_path_rows = collect_validated_rows()
    original_plain_values = validation.plain_values
    monkeypatch.setattr(
        validation,
        "plain_values",
        lambda *args: when(lit(False), original_plain_values(*args)),
    )
    assert_same_rows(fast_path_rows, collect_validated_rows())


@pytest.mark.parametrize("required, found", [([], ""), (["spicy"], "spicy:missing")])
def test_validates_schema_without_fast_path_fields(spark, required, found):
    schema = RecordSchema.from_document(
        {"required": required, "properties": {"spicy": {"type": "boolean"}}}
    )
    expected = {'{"spicy": true}': "", '{"spicy": 1}': "spicy:type", "{}": found}
    assert collect_violations(spark, expected, schema) == expected
