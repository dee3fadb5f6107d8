"""Convert reply trees to training conversations by formatting the best root-to-leaf paths as text with a loss mask.

Each message's path to its root is found by pointer doubling, in O(log n) self-joins. Rows carry running totals and one
ancestor rather than the full path, so a thread of n messages costs O(n log n). Only the selected paths are then
expanded. Until that point each text is represented by its digest, so the texts are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    first,
    instr,
    length,
    lit,
    nanvl,
    nullif,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from reviewsieve.functions.columns import text_digest, union_all
from reviewsieve.llm.frames import Workspace, salted_join

_OPEN = '<turn role="'
_OPENED = '">\n'
_CLOSE = "</turn>\n"
_DIGEST_BYTES = 16


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of each turn tag, even if already escaped, so no text contains a raw tag."""
    return regexp_replace(text, r"<(\\*+/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+/?turn)", "<$1")


def turns_to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    Null turns sort last, ties are broken by role and text, and duplicate rows are kept. Each conversation is sorted in
    a single task, since it ends up as a single row anyway.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_role: str = "assistant",
    crowded_above: int = 10_000,
) -> DataFrame:
    """Return each tree's best paths as ``conv_id``, ``rank``, ``leaf_id``, ``score``, ``text`` and ``loss_spans``.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. Paths are ranked by mean score, then by length (both descending), then by leaf id. A turn is rendered
    as ``<turn role="user">``, a newline, its escaped text, ``</turn>`` and a newline. ``loss_spans`` holds the
    zero-based ``start`` and the ``length``, in code points, of each text from ``trained_role``.

    A null role or text is treated as empty, and a null or NaN score as 0. A message with a null or missing parent is a
    root. Rows are deduplicated by message id, keeping the highest score. Messages with a null id, and those that never
    reach a root because of a cycle, are dropped. Rows with a null ``conv_id`` form a tree of their own. Texts are never
    truncated, and empty input produces empty output.

    To limit skew, trees with more than ``crowded_above`` messages are filtered to the selected paths before their
    texts are shuffled to a single partition.
    """
    workspace = Workspace(messages.sparkSession, "chat")
    normalised = _normalise_messages(messages)
    with Workspace(messages.sparkSession, "paths") as scratch:
        nodes = scratch.save(_deduplicate_nodes(normalised))
        paths = _select_best_paths(nodes, branches, scratch).join(
            nodes.select("tree", "node", "content"), ["tree", "node"]
        )
        paths = workspace.save(paths.drop("node"))

    texts = normalised.select("tree", "content", "said")
    content_key = ["tree", "content"]
    large_trees = (
        normalised.groupBy("tree").count().filter(col("count") > crowded_above)
    )
    large_trees, metrics = workspace.save_and_measure(large_trees, trees=count("*"))
    if metrics["trees"]:
        pruned_texts = (
            texts.join(large_trees, "tree", "left_semi")
            .dropDuplicates(content_key)
            .join(paths, content_key, "left_semi")
        )
        texts = union_all([texts.join(large_trees, "tree", "left_anti"), pruned_texts])

    combined = union_all([paths, texts], allow_missing=True).repartition("tree")
    turns = combined.withColumn(
        "said", first("said", ignorenulls=True).over(Window.partitionBy(*content_key))
    )
    return _format_paths(
        turns.filter(col("rank").isNotNull()).select(*paths.columns, "said.*"),
        trained_role,
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn, inverting the chat template."""

    def parse_turn(rendered: Column) -> Column:
        role_end = instr(rendered, _OPENED)
        role = substring(rendered, len(_OPEN) + 1, role_end - len(_OPEN) - 1)
        body = substr(rendered, role_end + len(_OPENED))
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(
        F.filter(split(text, _CLOSE), lambda rendered: rendered != ""), parse_turn
    )


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped texts covered by a formatted conversation's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    return messages.select(
        struct("conv_id").alias("tree"),
        col("message_id").alias("node"),
        col("parent_id").alias("parent"),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        struct(role.alias("role"), text.alias("text")).alias("said"),
        substring(
            text_digest(concat(octet_length(role), lit(":"), role, text)),
            1,
            _DIGEST_BYTES,
        ).alias("content"),
    )


def _deduplicate_nodes(messages: DataFrame) -> DataFrame:
    by_node = messages.filter(col("node").isNotNull()).groupBy("tree", "node")
    return by_node.agg(
        F.max(struct("score", "parent", "content")).alias("message")
    ).select("tree", "node", "message.*")


def _select_best_paths(
    nodes: DataFrame, branches: int, workspace: Workspace
) -> DataFrame:
    """Return one row per message on each tree's top ``branches`` paths, with its one-based ``depth``."""
    ancestor_tables, path_totals = _build_ancestor_tables(nodes, workspace)
    parents = nodes.select("tree", col("parent").alias("node")).distinct()
    leaves = path_totals.join(parents, ["tree", "node"], "left_anti").withColumn(
        "score", col("total") / col("length")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "node"
    )
    top_leaves = leaves.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= branches
    )

    path_nodes = top_leaves.withColumns(
        {"leaf_id": col("node"), "depth": col("length")}
    )
    path_nodes = workspace.save(
        path_nodes.select("tree", "rank", "leaf_id", "score", "node", "depth")
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        path_nodes = path_nodes.union(
            workspace.save(_find_ancestors(path_nodes, ancestor_table, 1 << level))
        )
    return path_nodes


def _build_ancestor_tables(
    nodes: DataFrame, workspace: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Return a table of ``2 ** k``-th ancestors per level ``k``, and each complete path's length and total score."""
    ancestor = col("above")
    frontier = nodes.select(
        "tree",
        "node",
        col("parent").alias("above"),
        lit(1).alias("length"),
        col("score").alias("total"),
    )
    ancestor_tables, complete_paths = [], []
    while True:
        frontier, metrics = workspace.save_and_measure(
            frontier, paths=count_if(ancestor.isNull()), open=count(ancestor)
        )
        complete_paths.append(frontier.filter(ancestor.isNull()))
        # Every level up to the deepest completes some path. If one completes none, the remaining paths are cyclic.
        if not metrics["open"] or (ancestor_tables and not metrics["paths"]):
            return ancestor_tables, union_all(complete_paths)
        ancestor_tables.append(frontier.filter(ancestor.isNotNull()))

        lookup = union_all([*complete_paths, ancestor_tables[-1]]).toDF(
            "tree", "above", "further", "more", "rest"
        )
        frontier = salted_join(
            ancestor_tables[-1], lookup, ["tree", "above"], ["node"], "left"
        ).select(
            "tree",
            "node",
            col("further").alias("above"),
            (col("length") + coalesce("more", lit(0))).alias("length"),
            (col("total") + coalesce("rest", lit(0.0))).alias("total"),
        )


def _find_ancestors(
    path_nodes: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Return the ancestor ``distance`` steps above each of ``path_nodes``, where one exists."""
    joined = path_nodes.filter(col("depth") > distance).join(
        ancestor_table.select("tree", "node", "above"), ["tree", "node"]
    )
    return joined.withColumns(
        {"node": col("above"), "depth": col("depth") - distance}
    ).select(*path_nodes.columns)


def _format_paths(turns: DataFrame, trained_role: str) -> DataFrame:
    header = concat(lit(_OPEN), url_encode("role"), lit(_OPENED))
    turns = turns.withColumns({"header": header, "text": escape(col("text"))})
    rendered = concat("header", "text", lit(_CLOSE))
    end_offset = F.sum(length(rendered)).over(
        Window.partitionBy("tree", "rank").orderBy("depth")
    )
    span = struct(
        (end_offset - len(_CLOSE) - length("text")).alias("start"),
        length("text").alias("length"),
    )
    turns = turns.withColumns(
        {"written": rendered, "span": when(col("role") == trained_role, span)}
    )
    return (
        turns.groupBy("tree", "rank", "leaf_id", "score")
        .agg(
            array_join(
                sort_array(collect_list(struct("depth", "written")))["written"], ""
            ).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .select("tree.conv_id", "rank", "leaf_id", "score", "text", "loss_spans")
    )
