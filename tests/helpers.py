"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsieve.queries.tables import TABLES
from reviewsieve.sources.word_lists import WordList

REVIEW_DDL = TABLES["stored_reviews"]


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = REVIEW_DDL
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def word_list(spark: SparkSession, *terms: str, **options) -> WordList:
    return WordList(
        create_df(spark, [(term,) for term in terms], "term string"), **options
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_table(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir, f"{name}.parquet")))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left!r:.600} != {right!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under a directory, for detecting rewrites."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def mount_on_separate_filesystem(spark: SparkSession, directory: Path) -> str:
    """Mount a local directory on its own Hadoop ViewFs so that renames into or out of it fail. Return its URI."""
    mount_table = f"store{uuid.uuid4().hex}"
    directory.mkdir(exist_ok=True)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./bucket", directory.as_uri()
    )
    return f"viewfs://{mount_table}/bucket"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_shuffled(plan: str, node: str) -> bool:
    """Return whether the plan has an Exchange between the last occurrence of ``node`` and the root."""
    depth = math.inf
    for line in reversed(plan[: plan.rindex(node)].splitlines()):
        indent = len(re.match(r"[ :+-]*", line)[0])
        if indent < depth and "Exchange" in line:
            return True
        depth = min(depth, indent)
    return False


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-12
        )
    return left == right
