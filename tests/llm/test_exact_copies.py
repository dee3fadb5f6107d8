from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from reviewsieve.llm import exact_copies, queries, queries_sql
from reviewsieve.llm.exact_copies import drop_exact_duplicates, group_exact_duplicates
from reviewsieve.llm.frames import with_range
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii, generate_text


def compute_expected_duplicates(rows: list[tuple], select_id) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups[lower_ascii(text)].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


def test_query_matches_reference_sql(spark, larger_sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{larger_sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.EXACT_DUPLICATES))
    result = queries.exact_duplicates(spark, larger_sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(20, "É"), (21, "é"), (None, "one")], []]
)
def test_edge_cases_match_brute_force(spark, rows):
    docs = documents(spark, rows)
    expected = compute_expected_duplicates(rows, min)
    groups = group_exact_duplicates(docs)
    assert_same_rows(groups, expected)
    deduplicated_df = drop_exact_duplicates(docs, groups)
    keep_ids = {row[0] for row in expected if row[3]}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in rows if row[0] in keep_ids],
    )


def test_merges_groups_across_ranges_without_merging_adjacent_groups(spark):
    """All texts share a prefix longer than the leading bytes, and one hot key accounts for a third of the rows."""
    prefix = generate_text(0, 30)
    rows = [
        (n, prefix + ("Hot" if n % 3 == 0 else str(n % 7 if n % 2 else n)))
        for n in range(12_000)
    ]
    assert_same_rows(
        group_exact_duplicates(documents(spark, rows), "largest"),
        compute_expected_duplicates(rows, max),
    )


def test_ranges_stay_small_when_all_ids_are_null(spark, monkeypatch):
    rows = [(None, f"text {n // 2}") for n in range(20_000)]
    captured_dfs = []

    def with_range_spy(*args):
        captured_dfs.append(with_range(*args))
        return captured_dfs[0]

    monkeypatch.setattr(exact_copies, "with_range", with_range_spy)
    assert_same_rows(
        group_exact_duplicates(documents(spark, rows)),
        compute_expected_duplicates(rows, min),
    )
    assert (
        max(size for _, size in collect_rows(captured_dfs[0].groupBy("range").count()))
        < 200
    )
