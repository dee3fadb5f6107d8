"""General-purpose Column and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    equal_null,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

MIN_RATING = 1
MAX_RATING = 10


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every filter that references it, which would
    repeat a regex match or a JSON parse several times. Generator output is not inlined.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def explode_occurrences(rows: DataFrame, items: Column, output_col: str) -> DataFrame:
    """Explode an array so that one aggregation can count both an item's occurrences and the rows containing it.

    Emits one row per element with ``once_per_row`` false, plus one row per distinct element with it true.
    """
    items_df = with_columns_evaluated_once(rows, _items=items)
    exploded = posexplode(concat("_items", array_distinct("_items"))).alias(
        "_position", output_col
    )
    return items_df.select(
        *rows.columns, size("_items").alias("_uses"), exploded
    ).select(
        *rows.columns,
        output_col,
        (col("_position") >= col("_uses")).alias("once_per_row"),
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(column_names: Sequence[str]) -> Column:
    return any_of(col(name).isNull() for name in column_names)


def null_safe_not_equal(left: Column | str, right: Column | str) -> Column:
    """Test for inequality, treating two nulls or two NaNs as equal."""
    return ~equal_null(left, right)


def row_hash(*column_names: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, distinguishes (null, 5) from (5, null)."""
    return xxhash64(
        lit(seed),
        *(expr for name in column_names for expr in (isnull(name), col(name))),
    )


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, to replace the full text in equality comparisons."""
    return unhex(sha2(text, 256))


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: float | Fraction
) -> Column:
    """Test ``numerator / denominator >= threshold`` in integers, so that a row exactly at the threshold passes."""
    fraction = Fraction(threshold).limit_denominator(10**9)
    return (
        numerator.cast("long") * fraction.denominator
        >= denominator.cast("long") * fraction.numerator
    )


def valid_rating_or_null(rating_col: str) -> Column:
    """Return the rating if it is in range, else null. Spark orders NaN above every number, so it is out of range."""
    return when(col(rating_col).between(MIN_RATING, MAX_RATING), col(rating_col))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 rather than null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
