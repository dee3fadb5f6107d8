"""Sort-based exact deduplication, using only built-in functions.

Rows are range-partitioned on sampled boundaries, each range is sorted by Spark's external sorter, and every text is
compared in full with its neighbour. The sort key is the text's leading bytes, its SHA-256, its full content and its
id. This keeps boundary keys small regardless of text length, and spreads a heavily duplicated text over several ranges
instead of one task. Runs that span ranges are merged by comparing the texts on both sides of each boundary.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    rpad,
    sha2,
    substring,
    when,
    xxhash64,
)

from reviewsieve.functions.columns import (
    null_safe_not_equal,
    with_columns_evaluated_once,
)
from reviewsieve.llm.frames import (
    Workspace,
    block_count,
    filter_by_id,
    lower_ascii,
    with_range,
)

LEADING_BYTES = 32
_FEWEST_RANGES = 1024


def group_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_range: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if their normalised UTF-8 bytes match; null is treated as empty. Exactly one row per group is
    ``kept``, one with the smallest or largest id, even if that row is duplicated. Duplicate rows count towards
    ``group_size``. A null id is kept only if its group has no other id. Texts of any length are compared in full,
    empty input gives empty output, and extra columns are ignored.
    """
    id_agg = {"smallest": F.min, "largest": F.max}[keep]
    row_count = docs.count()
    texts = docs.select(
        col(id_column).alias("doc_id"), coalesce(text_column, lit("")).alias("text")
    )
    # Sampling by id alone would select either all or none of the rows with a null or very frequent id.
    texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
    rows = with_columns_evaluated_once(
        texts, content=normalise(col("text")).cast("binary")
    ).drop("text")
    rows = with_columns_evaluated_once(rows, text_sha256=sha2("content", 256))
    prefix = concat(
        rpad(F.hex(substring("content", 1, LEADING_BYTES)), 2 * LEADING_BYTES, "0"),
        "text_sha256",
    )
    rows = rows.withColumns(
        {"head": prefix, "key": concat_ws(":", prefix, col("doc_id").cast("string"))}
    )
    rows = with_range(
        rows,
        "key",
        "lot",
        row_count,
        block_count(row_count, rows_per_range, _FEWEST_RANGES),
    )

    runs = Workspace(docs.sparkSession, "exact_copies").save(
        _number_runs_by_range(rows, id_agg)
    )
    # Safe to broadcast: at most two runs per range touch a boundary, and the number of ranges is bounded.
    grouped = runs.join(
        broadcast(_merge_boundary_runs(runs, id_agg)), ["range", "run"], "left"
    )
    keep_id = coalesce("group_best", "run_best")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("doc_id").eqNullSafe(keep_id) & col("first_of_its_kind")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return all columns of the documents marked ``kept`` in ``groups``. Rows sharing an id are filtered together."""
    return filter_by_id(
        docs, groups.filter("kept").select("doc_id"), id_column, "left_semi"
    )


def _number_runs_by_range(rows: DataFrame, id_agg: Callable) -> DataFrame:
    """Number the runs of equal texts within each range. Only a range's first and last rows retain their text."""
    range_window = Window.partitionBy("range").orderBy("head", "content", "doc_id")
    is_run_start = null_safe_not_equal(lag("content").over(range_window), "content")
    flagged = rows.select(
        "range",
        "doc_id",
        "text_sha256",
        row_number().over(range_window).alias("place"),
        is_run_start.alias("opens_run"),
        (
            is_run_start
            | null_safe_not_equal(lag("doc_id").over(range_window), "doc_id")
        ).alias("first_of_its_kind"),
        when(lag("range").over(range_window).isNull(), col("content")).alias(
            "first_content"
        ),
        when(lead("range").over(range_window).isNull(), col("content")).alias(
            "last_content"
        ),
    )
    run_id = count_if("opens_run").over(Window.partitionBy("range").orderBy("place"))
    run_window = Window.partitionBy("range", "run")
    return (
        flagged.withColumn("run", run_id)
        .withColumns(
            {
                "run_size": count("*").over(run_window),
                "run_best": id_agg("doc_id").over(run_window),
            }
        )
        .drop("place", "opens_run")
    )


def _merge_boundary_runs(runs: DataFrame, id_agg: Callable) -> DataFrame:
    """For each run at a range boundary, return the size of its whole duplicate group and the id to keep."""
    firsts = runs.filter(col("first_content").isNotNull()).select(
        "range", "run", col("first_content").alias("text")
    )
    lasts = runs.filter(col("last_content").isNotNull())
    previous_texts = lasts.select(
        (col("range") + 1).alias("range"), col("last_content").alias("text")
    )
    continued = firsts.join(previous_texts, ["range", "text"]).select(
        "range", "run", lit(True).alias("continues")
    )

    boundary_runs = runs.filter(
        col("first_content").isNotNull() | col("last_content").isNotNull()
    )
    boundary_runs = (
        boundary_runs.select("range", "run", "run_size", "run_best")
        .distinct()
        .join(continued, ["range", "run"], "left")
    )
    group_id = count_if(col("continues").isNull()).over(Window.orderBy("range", "run"))
    group_window = Window.partitionBy("group")
    return boundary_runs.withColumn("group", group_id).select(
        "range",
        "run",
        F.sum("run_size").over(group_window).alias("group_size"),
        id_agg("run_best").over(group_window).alias("group_best"),
    )
