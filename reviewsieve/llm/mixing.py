"""Mix sources to target weights according to a curriculum.

Each source has a weight that changes over training time. The integral of that schedule is its share of the words, and
the cumulative integral gives the number of words due by any given time. Inverting it assigns a time to each sampled
document, and sorting by time gives the training order. No step collects a source, or all sources, into one partition.

A source is read in hash order, so each range partition of the training order covers one interval of its hashes. A
document can therefore look up its own partitions, and its text is shuffled once, directly to where it is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    max_by,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reviewsieve.functions.columns import total, union_all, with_columns_evaluated_once
from reviewsieve.llm.frames import (
    Workspace,
    block_count,
    row_key,
    salted_join,
    with_count_up_to,
    with_range,
    with_running_total,
)

WORD = r"[^\x20\x09-\x0D]+"
_ROWS_PER_BLOCK = 100_000
_WORDS_PER_RANGE = 1 << 21
# Broadcast size of the range bounds: bytes per interval, bytes per source epoch, and the overall limit.
_STRETCH_BYTES = 20
_EPOCH_BYTES = 128
_MOST_BROADCAST_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and training order of a data mix.

    ``documents`` has one row per input row: ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target`` in words, and ``copies``, the number of times the row is sampled. ``draws`` has one row per
    draw: ``key``, ``doc_id``, ``source``, ``size``, a zero-based ``epoch``, ``time`` from 0 to 1, and ``position``,
    the number of words before it in training order. Both also have ``offset``, which distinguishes duplicate rows.
    ``key`` and ``source`` are expressions over an input row. ``place`` is the row's sort key within its source,
    derived from ``key``.
    """

    documents: DataFrame
    draws: DataFrame
    key: Column
    source: Column
    place: Column

    def arrange(
        self, docs: DataFrame, words_per_range: int = _WORDS_PER_RANGE
    ) -> DataFrame:
        """Return the planned ``docs`` with their original columns, one row per draw, range-sorted into training order.

        Rows with the same id, text and source share one deterministically chosen representative. If the range bounds
        are too large to broadcast, or one duplicated row fills several intervals, texts are matched to draws with a
        separate shuffle join instead. The result is the same.
        """
        spark, (total_words,) = (
            docs.sparkSession,
            self.documents.agg(total(col("size") * col("copies"))).first(),
        )
        workspace = Workspace(spark, "order")
        num_ranges = block_count(
            total_words, words_per_range, spark.sparkContext.defaultParallelism
        )
        range_id = expr(f"int(position div {total_words // num_ranges + 1})").alias(
            "range"
        )
        draws = workspace.save(
            self.draws.select("key", _origin("source"), "epoch", "position", range_id)
        )
        bounds, metrics = workspace.save_and_measure(
            _compute_range_bounds(draws.withColumn("place", self.place)),
            size=total("bytes"),
            tangled=count_if("tangled"),
        )

        rows = docs.select(
            self.key.alias("key"), _origin(self.source), struct("*").alias("row")
        )
        positions = draws.select("range", "key", "position")
        content_hash = xxhash64(col("row").cast("string"))
        if metrics["size"] > _MOST_BROADCAST_BYTES or metrics["tangled"]:
            rows = rows.groupBy("key").agg(max_by("row", content_hash).alias("row"))
            sampled = rows.join(positions, "key").repartitionById(num_ranges, "range")
        else:
            routed = _with_ranges(
                rows.withColumn("place", self.place), bounds, num_ranges
            ).withColumn("content", content_hash)
            combined = union_all(
                [routed, positions], allow_missing=True
            ).repartitionById(num_ranges, "range")
            key_window = Window.partitionBy("range", "key").orderBy(
                desc_nulls_last("content")
            )
            sampled = combined.withColumn("row", first("row").over(key_window)).filter(
                col("position").isNotNull()
            )
        return sampled.sortWithinPartitions("position", "key").select("row.*")


def with_position(written: DataFrame) -> DataFrame:
    """Add ``position``: each row's zero-based index across the Parquet files it is read from, in file order.

    Spark reads files in no particular order, so use this to recover the training order of saved ``MixPlan.arrange``
    output. A DataFrame that is not backed by files is materialised first. An existing ``position`` column is replaced.
    """
    try:
        metadata = written.metadataColumn("_metadata")
    except AnalysisException:
        return with_position(Workspace(written.sparkSession, "positions").save(written))
    # Sort by path length, then path: part files are numbered, and a higher number never gives a shorter name.
    file_key = struct(length(metadata["file_path"]), metadata["file_path"]).alias(
        "file"
    )
    payload = struct(
        *(written[f"`{column}`"] for column in written.drop("position").columns)
    )
    rows = written.select(
        file_key, metadata["row_index"].alias("index"), payload.alias("row")
    )
    files = rows.groupBy("file").agg((F.max("index") + 1).alias("size"))
    offsets = files.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - col("size")).alias("offset"),
    )
    offsets = Workspace(written.sparkSession, "positions").save(offsets)
    return rows.join(offsets, "file").select(
        "row.*", (col("offset") + col("index")).alias("position")
    )


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def assign_schedules_round_robin(
    sources: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to a one-column DataFrame's distinct values, in code point order with null last."""
    names = sources.toDF("source").distinct()
    names = names.withColumn(
        "key", coalesce(F.hex(col("source").cast("string")), lit("null"))
    )
    names, metrics = Workspace(sources.sparkSession, "sources").save_and_measure(
        names, rows=count("*")
    )
    bucketed = with_range(
        names,
        "key",
        "key",
        metrics["rows"],
        block_count(metrics["rows"], _ROWS_PER_BLOCK, 1),
    )
    ranked = with_running_total(bucketed, "rank", lit(1), [], "range", ["key"])
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source",
        get(choices, (col("rank") % len(schedules)).cast("int")).alias("schedule"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix with a word budget of ``fraction`` times the corpus's word count.

    ``schedules`` has one row per ``source`` with its ``schedule``: non-negative weights, evenly spaced from the start
    of training to its end and linearly interpolated. Targets are proportional to the schedules' integrals, capped at
    ``max_epochs`` times a source's size; the excess is redistributed to the other sources by weight. Each epoch reads
    a source in the same seeded random order, and a whole document is sampled if its midpoint lies within the target.
    A source therefore misses its target by at most half a document, and the plan is deterministic.

    Null is treated as a regular source, and a source without a schedule is not sampled. A null text has zero words,
    and long texts are never split. Duplicate rows count as separate documents. Empty input gives an empty mix. Extra
    columns are ignored.
    """
    workspace = Workspace(docs.sparkSession, "mix")
    key = row_key(id_column, text_column, source_column)
    doc_sizes, metrics = workspace.save_and_measure(
        docs.select(
            key.alias("key"),
            col(id_column).alias("doc_id"),
            struct(col(source_column).alias("source")).alias("group"),
            word_count(text_column).alias("size"),
        ),
        rows=count("*"),
        words=coalesce(F.sum("size"), lit(0)),
    )
    num_blocks = block_count(metrics["rows"], _ROWS_PER_BLOCK)
    targets = _allocate_word_targets(
        workspace.save(_summarise_sources(doc_sizes, schedules)),
        fraction * metrics["words"],
        max_epochs,
    )

    sort_hash = xxhash64(lit(seed), "key")
    block = pmod(sort_hash, lit(num_blocks))
    hashed = doc_sizes.withColumns({"lot": sort_hash, "block": block})
    planned = salted_join(hashed, targets, ["group"], ["key"])
    planned = with_running_total(
        planned,
        "offset",
        col("size"),
        ["group"],
        "block",
        ["lot", "key"],
        counted=hashed,
    )
    planned = workspace.save(planned.withColumn("copies", _copies(max_epochs)))

    columns = ["key", "offset", "doc_id", col("group.source").alias("source"), "size"]
    draws = _schedule_draws(planned).withColumn(
        "block", floor(col("time") * num_blocks)
    )
    draws = with_running_total(
        draws,
        "position",
        col("size"),
        [],
        "block",
        ["time", "size", "lot", "key", "epoch"],
    )
    return MixPlan(
        planned.select(*columns, "source_size", "target", "copies"),
        draws.select(*columns, "epoch", "time", "position"),
        key,
        col(source_column),
        shiftleft(block, 47) + shiftright(sort_hash, 17),
    )


def _origin(source: Column | str) -> Column:
    return xxhash64(source).alias("origin")


def _compute_range_bounds(draws: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` sort key (``place``) for each source, epoch and range.

    Unless an interval is flagged as ``tangled``, it shares at most one sort key with the previous interval, and no
    third interval contains that key.
    """
    bounds = draws.groupBy("origin", "epoch", "range")
    bounds = bounds.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    previous = lag(struct("first", "last")).over(
        Window.partitionBy("origin", "epoch").orderBy("range")
    )
    overlaps_previous = (previous["first"] >= col("first")) | (
        previous["last"] > col("first")
    )
    size_bytes = _STRETCH_BYTES + when(previous.isNull(), _EPOCH_BYTES).otherwise(0)
    return bounds.withColumns({"tangled": overlaps_previous, "bytes": size_bytes})


def _with_ranges(rows: DataFrame, bounds: DataFrame, num_ranges: int) -> DataFrame:
    """Return each ``key`` and ``row`` once per interval containing its ``place``, with that interval's ``range``."""
    intervals = sort_array(collect_list(struct("range", "first", "last")))
    epochs = bounds.groupBy("origin", "epoch").agg(
        *(intervals[n].alias(f"{n}s") for n in ("range", "first", "last"))
    )
    indexed = with_count_up_to(
        rows.join(broadcast(epochs), "origin"), "begun", "firsts", "place", num_ranges
    )
    candidates = (col("begun") - offset for offset in (1, 2))
    matches = array(
        *(when(get("lasts", i) >= col("place"), get("ranges", i)) for i in candidates)
    )
    return indexed.select(explode(matches).alias("range"), "key", "row").filter(
        col("range").isNotNull()
    )


def _summarise_sources(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size and schedule, with the schedule's cumulative integral at each knot as ``demand``."""
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    knots = when(size(weights) == 1, concat(weights, weights)).when(
        size(weights) > 1, weights
    )
    source_knots = schedules.groupBy(struct("source").alias("group")).agg(
        F.max(knots).alias("schedule")
    )
    sources = (
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_knots, "group", "left")
    )
    sources = sources.withColumn("schedule", coalesce("schedule", lit([0.0, 0.0])))

    steps = size("schedule") - 1
    areas = zip_with(
        F.slice("schedule", 1, steps),
        F.slice("schedule", 2, steps),
        lambda a, b: (a + b) / 2 / steps,
    )
    demand = aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, array_max(acc) + area),
    )
    return sources.withColumn("demand", demand).withColumn(
        "weight", array_max("demand")
    )


def _allocate_word_targets(
    sources: DataFrame, words: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    limit = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = max(
            words_per_weight, (words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _document_midpoint(epoch: Column | int) -> Column:
    """Return the number of words read from a document's source up to the document's midpoint in ``epoch``."""
    return col("source_size") * epoch + col("offset") + col("size") / 2


def _copies(max_epochs: int) -> Column:
    epochs = sequence(lit(0), lit(max_epochs - 1))
    return size(
        F.filter(epochs, lambda epoch: _document_midpoint(epoch) < col("target"))
    )


def _schedule_draws(planned: DataFrame) -> DataFrame:
    """Assign each draw the ``time`` at which its source's cumulative demand reaches the document's midpoint."""
    epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    draws = planned.filter(col("copies") > 0).select("*", epochs)
    draws = draws.withColumn(
        "due", _document_midpoint(col("epoch")) / col("target") * col("weight")
    )
    steps = size("schedule") - 1
    draws = with_columns_evaluated_once(
        draws,
        step=least(size(F.filter("demand", lambda d: d <= col("due"))), steps) - 1,
    )

    # Within a step the weight is linear, so demand is quadratic. This form of the root also handles a constant weight.
    step = col("step")
    start_weight = get("schedule", step)
    end_weight = get("schedule", step + 1)
    area = (col("due") - get("demand", step)) * steps
    draw_weight = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * area,
            lit(0.0),
        )
    )
    step_fraction = coalesce(try_divide(2 * area, start_weight + draw_weight), lit(0.0))
    return draws.withColumn("time", least((step + step_fraction) / steps, lit(1.0)))
