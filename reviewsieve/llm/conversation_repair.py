"""Minimum-cost repair of conversations with missing, blank, duplicate, truncated or misattributed turns.

The search uses only the first letter of each row's role and fault. Conversations are split into fixed-size segments
that are searched independently. Nearly all conversations fit in one segment and are sorted, diagnosed and searched
after a single shuffle. For longer ones, only the per-segment costs are collected in one task. Texts are joined back at
the end, and only for retained rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    right,
    row_number,
    rpad,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsieve.functions.columns import any_of, text_digest, union_all
from reviewsieve.llm import edit_lattice
from reviewsieve.llm.edit_lattice import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    REROLE,
    TRUNCATED,
    EditCosts,
    SegmentPath,
)
from reviewsieve.llm.frames import (
    Workspace,
    block_count,
    with_group_totals,
    with_range,
    with_running_total,
)

# At most this many of the longest conversations are split across tasks. Any other has under 1/_MOST_SPREAD of all rows.
_MOST_SPREAD = 1 << 16
_ROWS_PER_RANGE = 100_000
_ORDER = ("turn", "role", "beginning", "content")
_ORDERED_CHARACTERS = 32
_CLOSING_MARKS = ".!?"
_ROWS_AT_ONCE = 1024
_LEGAL_NEIGHBOURS = ("su", "ua", "au")
_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = 512
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty or an optional system turn followed by complete user/assistant exchanges.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result has one row
    per edit: ``conv_id``, an increasing ``step``, the ``edit`` (the first letter of Keep, Rerole, Delete or Insert),
    its ``cost``, the input row's ``turn``, ``old_role`` and ``fault``, and the resulting ``role`` and ``text`` (null
    for a deletion). Ties in cost go to the lexicographically smallest edit sequence.

    A row's fault is the first that applies: ``blank``, ``duplicate`` of an earlier row's role and text, or
    ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted. Roles are
    identified by their first letter. A null role or text is treated as a single space, and rows with a null
    ``conv_id`` form a conversation of their own. Null turns sort first; ties are broken by role, text prefix and
    digest. Texts and conversations may have any length, and empty input produces empty output. ``stretch_rows`` is the
    segment size and affects only ``step`` in the result.
    """
    normalised = _normalise_turns(turns)
    workspace = Workspace(turns.sparkSession, "repair")
    with Workspace(turns.sparkSession, "faults") as scratch:
        edits = workspace.save(
            _build_edits(
                _find_best_repair_paths(
                    _with_text_faults(normalised), costs, stretch_rows, scratch
                ),
                costs,
            )
        )

    is_retained = col("edit").isin(KEEP, REROLE)
    texts = normalised.groupBy("conversation", "content").agg(
        first("text").alias("text")
    )
    inserts_and_deletes = edits.where(~is_retained).withColumn(
        "text", when(col("edit") == INSERT, "")
    )
    repaired = union_all(
        [
            edits.where(is_retained).join(texts, ["conversation", "content"]),
            inserts_and_deletes,
        ]
    )
    return repaired.select(
        "conversation.conv_id",
        "step",
        "edit",
        "cost",
        "turn",
        "old_role",
        "fault",
        "role",
        "text",
    )


def build_repair_report(
    edits: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one summary row per conversation in ``edits`` or in the single-column DataFrame ``conv_ids``.

    Each row counts the missing turn numbers (``gaps``), the rows with each fault and the ``illegal`` role transitions,
    and totals the ``cost``. ``audit`` is the sequence of edit codes, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. Hashing is sequential, so each conversation is streamed through a single task, which
    buffers only its audit string.
    """
    input_columns = ["conv_id", "edit", "cost", "turn", "old_role", "fault", "line"]
    rows = edits.withColumn(
        "line", concat("role", lit(":"), "text").cast("binary")
    ).select(*input_columns, "step")
    if conv_ids is not None:
        rows = union_all(
            [rows, conv_ids.toDF("conv_id").distinct()], allow_missing=True
        )
    stats_schema = StructType.fromDDL(
        "".join(f"{name} long, " for name in _COUNTS)
        + "audit string, repaired_sha256 string"
    )
    schema = StructType([rows.schema["conv_id"], *stats_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in input_columns))
        )
        reports = (
            (conv_id, *_compute_repair_stats(group))
            for conv_id, group in groupby(records, key=lambda row: row[0])
        )
        for chunk in batched(reports, _ROWS_AT_ONCE):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(summarise_partition, schema)
    )


def _compute_repair_stats(rows: Iterable[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    hasher = hashlib.sha256()
    prev_turn = None
    prev_role_initial = None
    separator = b""
    for _, edit, cost, turn, old_role, fault, line in rows:
        if edit is None:
            continue
        audit.append(ord(edit))
        counts["cost"] += cost
        counts[fault] += 1
        if old_role is not None:
            counts["illegal"] += (
                prev_role_initial is not None
                and prev_role_initial + old_role[:1] not in _LEGAL_NEIGHBOURS
            )
            prev_role_initial = old_role[:1]
        if turn is not None:
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn = turn
        if line is not None:
            hasher.update(separator + line)
            separator = b"\n"
    return *(counts[name] for name in _COUNTS), audit.decode(), hasher.hexdigest()


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts, and add a digest of both as ``content``."""
    role = make_valid_utf8(coalesce("role", lit(" ")))
    text = coalesce("text", lit(" "))
    content_digest = text_digest(concat(octet_length(role), lit(":"), role, text))
    normalised = turns.select(struct("conv_id"), "turn", role, text, content_digest)
    return normalised.toDF("conversation", "turn", "role", "text", "content")


def _with_text_faults(turns: DataFrame) -> DataFrame:
    """Replace ``text`` with its prefix (``beginning``) and a ``flaw`` column that flags blank or truncated text."""
    text = col("text")
    last_char = right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    # Trimming scans the whole text, so check the last byte first, which is usually enough.
    fast_path = when(any_of(text.endswith(mark) for mark in _CLOSING_MARKS), None)
    text_fault = fast_path.when(last_char == "", BLANK).when(
        ~last_char.isin(*_CLOSING_MARKS), TRUNCATED
    )
    return turns.withColumns(
        {"beginning": left(text, lit(_ORDERED_CHARACTERS)), "flaw": text_fault}
    ).drop("text")


def _find_best_repair_paths(
    rows: DataFrame, costs: EditCosts, stretch_rows: int, workspace: Workspace
) -> DataFrame:
    """Return each segment with its ``rows`` and its path (``way``) in the conversation's minimum-cost repair."""
    sizes = rows.groupBy("conversation").count().where(col("count") >= stretch_rows)
    longest = (
        sizes.orderBy(desc("count"), "conversation").limit(_MOST_SPREAD).drop("count")
    )
    longest, metrics = workspace.save_and_measure(longest, conversations=count("*"))
    if not metrics["conversations"]:
        segments = _split_into_segments(_diagnose_turns(rows), stretch_rows)
        return _search_segment_paths(segments, costs, stretch_rows).withColumn(
            "way", col("ways")[0]
        )

    short_convs, long_convs = (
        rows.join(broadcast(longest), "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    diagnosed_parts = (
        _diagnose_turns(short_convs),
        _diagnose_turns_by_range(long_convs, workspace),
    )
    segments = union_all(
        _split_into_segments(part, stretch_rows) for part in diagnosed_parts
    )
    return _select_segment_paths(
        workspace.save(_search_segment_paths(segments, costs, stretch_rows))
    )


def _diagnose_turns(rows: DataFrame) -> DataFrame:
    """Add each row's zero-based position in its conversation (``place``) and its ``fault``."""
    turn_window = Window.partitionBy("conversation").orderBy(*_ORDER)
    numbered = rows.withColumn("place", row_number().over(turn_window).cast("long") - 1)
    return numbered.withColumn(
        "fault",
        _classify_fault(
            F.min("place").over(Window.partitionBy("conversation", "content"))
        ),
    )


def _diagnose_turns_by_range(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Range-partitioned version of ``_diagnose_turns`` for conversations that may be too large for one task."""
    sort_key = struct(
        "conversation", *_ORDER, monotonically_increasing_id().alias("row")
    )
    rows, metrics = workspace.save_and_measure(
        rows.select(sort_key.alias("key"), "flaw"), rows=count("*")
    )

    bucketed = with_range(
        rows,
        "key",
        "key.row",
        metrics["rows"],
        block_count(metrics["rows"], _ROWS_PER_RANGE),
    )
    bucketed = bucketed.withColumn("conversation", col("key.conversation"))
    numbered = with_running_total(
        bucketed, "place", lit(1), ["conversation"], "range", ["key"]
    )
    numbered = workspace.save(
        numbered.select(
            "conversation", "place", "key.turn", "key.role", "key.content", "flaw"
        )
    )

    with_first_position = with_group_totals(
        numbered, ["conversation", "content"], ["place"], first=(F.min, "place")
    )
    return with_first_position.withColumn("fault", _classify_fault(col("first")))


def _classify_fault(first_position: Column) -> Column:
    is_duplicate = (col("place") > first_position) & ~col("flaw").eqNullSafe(BLANK)
    return when(is_duplicate, DUPLICATE).otherwise(col("flaw"))


def _split_into_segments(diagnosed: DataFrame, stretch_rows: int) -> DataFrame:
    """Group each conversation into segments of up to ``stretch_rows`` rows.

    A row that fills a segment also creates the next, possibly empty, one. A segment therefore has fewer than
    ``stretch_rows`` rows if and only if it is the last in its conversation.
    """
    row_segment, next_row_segment = (
        expr(f"(place + {offset}) div {stretch_rows}") for offset in (0, 1)
    )
    rows = diagnosed.select(
        "*", explode(sequence(row_segment, next_row_segment)).alias("stretch")
    )
    row = when(
        col("stretch") == row_segment,
        struct("place", "turn", "role", "content", "fault"),
    )
    return rows.groupBy("conversation", "stretch").agg(
        sort_array(collect_list(row)).alias("rows")
    )


def _search_segment_paths(
    segments: DataFrame, costs: EditCosts, stretch_rows: int
) -> DataFrame:
    path_type = pa.struct(
        (name, pa.int64() if name == "cost" else pa.string())
        for name in SegmentPath._fields
    )

    @arrow_udf(
        "array<struct<audit: string, written: string, cost: long, entry: string, exit: string>>"
    )
    def find_candidate_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the search, since short conversations have few distinct role/fault patterns.
        cached_search = lru_cache(maxsize=4096)(edit_lattice.crossings)
        for patterns in batches:
            fields = (values.to_pylist() for values in patterns.flatten())
            yield pa.array(
                [cached_search(*pattern, costs) for pattern in zip(*fields)],
                pa.list_(path_type),
            )

    def concat_initials(name: str) -> Column:
        letters = transform(
            col("rows")[name], lambda value: rpad(coalesce(value, lit("")), 1, " ")
        )
        return array_join(letters, "").alias(name)

    is_first = (col("stretch") == 0).alias("first")
    is_last = (size("rows") < stretch_rows).alias("last")
    pattern = struct(
        concat_initials("role"), concat_initials("fault"), is_first, is_last
    )
    return segments.withColumns(
        {"ways": find_candidate_paths(pattern), "whole": is_first & is_last}
    )


def _select_segment_paths(segments: DataFrame) -> DataFrame:
    """Select each segment's path (``way``) from its candidates (``ways``) to minimise the conversation's total cost."""

    @arrow_udf("array<int>")
    def choose_path_indices(conversations: pa.Array) -> pa.Array:
        candidates = (
            [[tuple(path.values()) for path in paths.as_py()] for paths in conversation]
            for conversation in conversations
        )
        return pa.array(
            map(edit_lattice.choose_crossings, candidates), pa.list_(pa.int32())
        )

    multi_segment = segments.where(~col("whole"))
    path_costs = transform(
        "ways",
        lambda path: struct(
            *(path[name].alias(name) for name in ("entry", "exit", "cost"))
        ),
    )
    ordered_costs = sort_array(
        collect_list(struct("stretch", path_costs.alias("prices")))
    )["prices"]
    choices = multi_segment.groupBy("conversation").agg(ordered_costs.alias("prices"))
    choices = choices.select(
        "conversation",
        posexplode(choose_path_indices("prices")).alias("stretch", "choice"),
    )
    resolved = [
        segments.where("whole").withColumn("choice", lit(0)),
        multi_segment.join(choices, ["conversation", "stretch"]),
    ]
    return union_all(resolved).select(
        "conversation", "stretch", "rows", get("ways", "choice").alias("way")
    )


def _build_edits(best_paths: DataFrame, costs: EditCosts) -> DataFrame:
    audit = col("way.audit")

    def build_step(edit: Column, index: Column) -> Column:
        row_index = length(replace(left(audit, index), lit(INSERT)))
        return struct(
            (shiftleft("stretch", 32) + index).alias("step"),
            edit.alias("edit"),
            substring("way.written", index + 1, 1).alias("written"),
            when(edit != INSERT, get("rows", row_index)).alias("row"),
        )

    edit_codes = when(audit != "", split(audit, ""))
    steps = best_paths.select("conversation", inline(transform(edit_codes, build_step)))
    edit, row = col("edit"), col("row")
    edit_cost = (
        when(edit == REROLE, costs.rerole)
        .when(edit == DELETE, costs.delete)
        .when(edit == INSERT, costs.insert)
    )
    penalty = when((row["fault"] == TRUNCATED) & (edit != DELETE), costs.truncated)
    new_role = when(col("written") == "u", "user").otherwise("assistant")
    return steps.select(
        "conversation",
        "step",
        "edit",
        (edit_cost.otherwise(0) + penalty.otherwise(0)).cast("long").alias("cost"),
        "row.turn",
        row["role"].alias("old_role"),
        "row.fault",
        when(edit == KEEP, row["role"]).when(edit != DELETE, new_role).alias("role"),
        "row.content",
    )
