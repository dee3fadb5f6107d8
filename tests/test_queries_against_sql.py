"""Check queries against their DuckDB SQL equivalents, where available, on sample data, edge cases and empty tables."""

from __future__ import annotations

import pytest

from reviewsieve.queries import (
    moderation,
    moderation_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    upkeep,
    upkeep_sql,
    versions,
    versions_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_MODULE = {
    moderation: moderation_sql,
    quality: quality_sql,
    streams: streams_sql,
    summaries: summaries_sql,
    upkeep: upkeep_sql,
    versions: versions_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_BY_MODULE.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize("query, sql", CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
