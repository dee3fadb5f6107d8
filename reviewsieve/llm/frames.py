"""Skew-resistant DataFrame helpers that keep tasks small, even when one key holds a third of all rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    from_json,
    get,
    inline,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from reviewsieve.functions.columns import with_columns_evaluated_once
from reviewsieve.sources import storage

NUM_SALTS = 256
MIN_BLOCKS = 256
MAX_BLOCKS = 1 << 16
SAMPLES_PER_RANGE = 8

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORKSPACE_SCOPE: ContextVar[ExitStack | None] = ContextVar(
    "workspace_scope", default=None
)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete an action's shuffle files when it ends, not when its plan is garbage-collected."""
    return storage.session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class Workspace(storage.ScratchSpace):
    """Scratch tables in shared storage that truncate lineage, so losing an executor only reruns the current step."""

    def __init__(self, spark: SparkSession, label: str = "scratch") -> None:
        super().__init__(spark, label)
        if scope := _WORKSPACE_SCOPE.get():
            scope.enter_context(self)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and delete its upstream shuffle files, which will not be read again."""
        with eager_shuffle_cleanup(df.sparkSession):
            return super().save(df)


@contextmanager
def freeing_workspaces() -> Iterator[None]:
    """On exit, delete the workspaces created within this context. Their results must be written before then."""
    with ExitStack() as scope:
        scope.callback(_WORKSPACE_SCOPE.reset, _WORKSPACE_SCOPE.set(scope))
        yield


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def row_key(id_column: str, *content_columns: str) -> Column:
    """Return a 16-byte surrogate key for a document that distinguishes different texts with a duplicate or null id."""
    return unhex(
        md5(
            concat_ws(
                ":",
                col(id_column).cast("string"),
                xxhash64(*content_columns).cast("string"),
            )
        )
    )


def literal_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan, so that reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))
    )


def filter_by_id(
    docs: DataFrame,
    ids: DataFrame,
    id_column: str,
    how: str,
    crowded_above: int = 10_000,
) -> DataFrame:
    """Filter documents with a null-safe ``left_semi`` or ``left_anti`` join to a single-column DataFrame of ids.

    Ids with more than ``crowded_above`` rows are hot keys. The ``MAX_BLOCKS`` most frequent are broadcast, so their
    rows are filtered without a shuffle. Any other id has under ``1 / MAX_BLOCKS`` of all rows and uses a regular join.
    """

    def join_on_id(df: DataFrame, ids_df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            ids_df.toDF("id"), col("row_id").eqNullSafe(col("id")), join_type
        )

    keyed = docs.select(struct("*").alias("row"), col(id_column).alias("row_id"))
    hot_id_counts = keyed.groupBy("row_id").count().filter(col("count") > crowded_above)
    hot_ids = (
        hot_id_counts.orderBy(desc("count"), "row_id").limit(MAX_BLOCKS).drop("count")
    )
    hot_ids, metrics = Workspace(docs.sparkSession, "crowds").save_and_measure(
        hot_ids, ids=count("*")
    )
    if not metrics["ids"]:
        return join_on_id(keyed, ids, how).select("row.*")
    hot_rows = join_on_id(keyed, broadcast(join_on_id(hot_ids, ids, how)), "left_semi")
    return (
        join_on_id(join_on_id(keyed, broadcast(hot_ids), "left_anti"), ids, how)
        .union(hot_rows)
        .select("row.*")
    )


def block_count(row_count: int, rows_per_block: int, fewest: int = MIN_BLOCKS) -> int:
    return min(max(-(-row_count // rows_per_block), fewest), MAX_BLOCKS)


def _with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), lit(NUM_SALTS)).cast("int")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting the join key with a hash of ``salt_columns`` to spread it over many tasks.

    Each ``lookup`` row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = _with_salt(df, salt_columns)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggs: tuple[Callable, Column | str],
) -> DataFrame:
    """Add to each row the ``F.sum``, ``F.min`` or ``F.max`` of a value over all rows with the same key.

    Unlike a window over the key, this never shuffles all of a key's rows to one task. ``df`` is read twice. There may
    be as many aggregates as rows, so neither side is broadcast.
    """
    salted = _with_salt(df, salt_columns)
    partial = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    key_window = Window.partitionBy(*keys)
    totals = partial.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals.hint("merge"), [*keys, "_salt"]).drop("_salt")


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, ordered by ``block`` and then ``order_by``.

    Each task sorts one block; only a group's block totals are shuffled to a single task. Pass ``counted`` to compute
    those from a cheaper DataFrame with the same totals.
    """

    def prefix_sum(value: Column | str, window) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = (
        (df if counted is None else counted)
        .groupBy(*keys, block)
        .agg(F.sum(amount).alias("_total"))
    )
    offsets = totals.select(
        *keys,
        block,
        prefix_sum("_total", Window.partitionBy(*keys).orderBy(block)).alias("_offset"),
    )
    within_block = prefix_sum(
        amount, Window.partitionBy(*keys, block).orderBy(*order_by)
    )
    return (
        df.join(offsets, [*keys, block])
        .withColumn(name, col("_offset") + within_block)
        .drop("_offset")
    )


def with_count_up_to(
    df: DataFrame, name: str, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add the count of elements <= ``value``, by binary search of an ascending array of at most ``max_length``."""
    df = df.withColumn("_count", lit(0))
    for step in (1 << power for power in reversed(range(max_length.bit_length()))):
        can_advance = get(sorted_array, col("_count") + (step - 1)) <= col(value)
        df = df.withColumn(
            "_count", col("_count") + when(can_advance, step).otherwise(0)
        )
    return with_columns_evaluated_once(
        df.drop(sorted_array), **{name: col("_count")}
    ).drop("_count")


def with_range(
    df: DataFrame, key: str, sample_by: str, row_count: int, num_ranges: int
) -> DataFrame:
    """Add ``range``, assigning each row to one of about ``num_ranges`` evenly sized ranges, numbered in key order.

    Boundaries come from ``SAMPLES_PER_RANGE`` keys per range, sampled by a hash of ``sample_by``, so the result is
    deterministic and a duplicate row is sampled once. Each boundary is an existing key, so no range is empty.
    """
    sample_size = num_ranges * SAMPLES_PER_RANGE
    bucket = pmod(xxhash64(sample_by), lit(max(row_count, 1)))
    sample = (
        df.filter(bucket < sample_size)
        .select(bucket.alias("lot"), key)
        .distinct()
        .orderBy("lot", key)
        .limit(sample_size)
    )
    boundaries = F.filter(
        sort_array(collect_set(key)), lambda _, pos: (pos + 1) % SAMPLES_PER_RANGE == 0
    )
    df = df.withColumn("_splitters", sample.agg(boundaries).scalar())
    return with_count_up_to(df, "range", "_splitters", key, num_ranges)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent ``[start, stop)`` spans per key. Each key must cover at most one document."""
    span_window = Window.partitionBy(*keys).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", coalesce(col("start") > previous_max_stop, lit(True)).cast("int")
    )
    return (
        flagged.withColumn("_span", F.sum("_opens").over(span_window))
        .groupBy(*keys, "_span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("_span")
    )
