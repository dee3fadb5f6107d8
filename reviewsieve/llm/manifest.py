"""A Merkle manifest of a dataset: one root digest for all rows, and a short inclusion proof for each row.

The rows of each group form a tree, and the groups' subroots form another. Internal nodes are content-addressed: each
record maps a digest to its children, so identical subtrees are stored once. The records of several levels are packed
into a page keyed by its top digest, which takes one shuffle per page rather than one per level.

A leaf's ``route`` encodes its group's rank and its rank within the group, with one slot index per page. A proof request
follows the digits of those indices down from the root and collects the sibling digests. Requests that share a route
prefix are batched, so the root is visited once rather than once per leaf. The segments, reversed, form the proof.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    when,
)

from reviewsieve.functions.columns import union_all, with_columns_evaluated_once
from reviewsieve.llm.frames import (
    Workspace,
    block_count,
    salted_join,
    with_range,
    with_running_total,
)
from reviewsieve.operators.versions import join_on_key
from reviewsieve.sources import storage

_ROWS_PER_RANGE = 100_000
_RECORDS = pa.list_(
    pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])
)
_PROOF_STEPS_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """The columns to hash, and how leaves are grouped, ordered and combined. ``page_levels`` does not affect digests."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    arity: int = 2
    page_levels: int = 10

    def __post_init__(self) -> None:
        if self.arity < 2 or self.page_levels < 1 or self.page_span > 1 << 16:
            raise ValueError(
                "a node needs two children or more, and a page may span 65,536 nodes at most"
            )

    @property
    def page_span(self) -> int:
        return self.arity**self.page_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's values, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
        values = [col(name).cast("string") for name in self.columns]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*encoded), 256)

    def pages_deep(self, num_leaves: int) -> int:
        """Return the depth, in pages, of a tree with ``num_leaves`` leaves."""
        return (
            1
            if num_leaves <= self.page_span
            else 1 + self.pages_deep(-(-num_leaves // self.page_span))
        )


@dataclass(frozen=True)
class Manifest:
    """A paged Merkle tree over the rows of a dataset.

    ``leaves`` holds each row's ``doc_id``, ``leaf`` digest and ``route``. ``pages`` holds one DataFrame per depth.
    The first ``upper_pages`` depths lead from the ``root`` to the subroots. An empty manifest has no root.
    """

    layout: ManifestLayout
    root: str | None
    upper_pages: int
    leaves: DataFrame
    pages: Sequence[DataFrame]

    def prove(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for the given ids, or for all rows by default.

        A proof lists the sibling digests ``before`` and ``after`` the row's node at each level, from the leaf up.
        """
        requests = self.leaves.select("route", "doc_id")
        if ids is not None:
            requests = join_on_key(
                requests, ids.toDF("doc_id"), ["doc_id"], "left_semi"
            )
        return self._descended(requests, Workspace(requests.sparkSession, "proofs"))

    def audit(self, candidates: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning one row per distinct input row with its number of ``copies``.

        The result has the columns of ``prove``, the ``folded_root`` recomputed from the row's own digest and that
        proof, and a ``verified`` flag. A row that is not in the manifest uses the proof of a missing row with the same
        id. If there is none, or another unmatched row with that id has a lower digest, it has no proof and is not
        verified.
        """
        workspace = Workspace(candidates.sparkSession, "audit")
        keys = ["doc_id", "presented"]
        actual = candidates.select(
            col(self.layout.id_column), self.layout.leaf(), lit(1)
        ).toDF(*keys, "copies")
        expected = self.leaves.withColumnRenamed("leaf", "presented")
        merged = union_all([actual, expected], allow_missing=True).groupBy(*keys)
        merged = workspace.save(
            merged.agg(F.sum("copies").alias("copies"), F.min("route").alias("route"))
        )

        in_input = col("copies").isNotNull()
        in_manifest = col("route").isNotNull()
        fallbacks = merged.filter(in_input != in_manifest).groupBy("doc_id")
        fallbacks = fallbacks.agg(
            F.min(when(in_input, col("presented"))), F.min("route")
        ).toDF(*keys, "route")
        unmatched = workspace.save(
            join_on_key(
                merged.filter(~in_manifest).drop("route"), fallbacks, keys, "left"
            )
        )

        proofs = self._descended(
            union_all([merged, unmatched]).filter(in_input & in_manifest), workspace
        )
        with_roots = with_columns_evaluated_once(
            proofs, folded_root=compute_root_from_proof("presented", "proof")
        )
        results = union_all(
            [with_roots, unmatched.filter(~in_manifest).drop("route")],
            allow_missing=True,
        )
        return results.withColumn(
            "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. Metadata is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(storage.join(path, "leaves"))
        for depth, pages in enumerate(self.pages):
            pages.write.parquet(storage.join(path, "pages", str(depth)))
        metadata = {
            "layout": asdict(self.layout),
            "root": self.root,
            "upper_pages": self.upper_pages,
        }
        storage.write_document(
            self.leaves.sparkSession,
            storage.join(path, "manifest.json"),
            json.dumps(metadata),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        metadata = json.loads(
            storage.read_text_file(spark, storage.join(path, "manifest.json"))
        )
        depths = range(storage.next_sequence_number(spark, storage.join(path, "pages")))
        pages = [
            spark.read.parquet(storage.join(path, "pages", str(depth)))
            for depth in depths
        ]
        leaves = spark.read.parquet(storage.join(path, "leaves"))
        return cls(
            ManifestLayout(**metadata["layout"]),
            metadata["root"],
            metadata["upper_pages"],
            leaves,
            pages,
        )

    def _descended(self, requests: DataFrame, workspace: Workspace) -> DataFrame:
        """Add ``leaf``, ``subroot`` and ``proof`` to each request. Routes must be unique to bound requests per page."""
        payload = struct(*(name for name in requests.columns if name != "route"))
        root_state = {
            "digest": lit(self.root).cast("string"),
            "subroot": lit(None).cast("string"),
            "segments": array().cast(f"array<{_PROOF_STEPS_TYPE}>"),
        }
        frontier = None
        for depth, pages in enumerate(self.pages):
            request = payload if depth == len(self.pages) - 1 else lit(0)
            slot_requests = collect_set(
                struct(col("route")[depth].alias("slot"), request.alias("request"))
            )
            grouped = requests.groupBy(F.slice("route", 1, depth).alias("above")).agg(
                slot_requests.alias("asked")
            )
            grouped = grouped.withColumnRenamed("above", "route")
            lookups = (
                grouped.join(frontier.select("route", *root_state), "route")
                if depth
                else grouped.withColumns(root_state)
            )
            page_requests = salted_join(
                workspace.save(lookups), pages, ["digest"], ["route"]
            )
            next_state = {
                "route": array_append("route", col("asked.slot")),
                "subroot": col("digest" if depth < self.upper_pages else "subroot"),
                "segments": array_append("segments", col("segment")),
            }
            frontier = _traverse_pages(page_requests, self.layout.arity).withColumns(
                next_state
            )
        proof = reverse(flatten("segments")).alias("proof")
        return frontier.select(
            "asked.request.*", col("digest").alias("leaf"), "subroot", proof
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof. Verifying a row needs nothing else from the manifest."""
    leaf_col = col(leaf) if isinstance(leaf, str) else leaf
    return aggregate(
        proof,
        leaf_col,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row and combine the digests into one root. The texts are read once and never shuffled.

    Leaves are sorted by id within each group, and groups by value, both ascending with nulls first. Each chunk of
    ``arity`` nodes (the last may be shorter) is replaced by the SHA-256 of their hex digests until one node remains.
    Ties on id are broken by digest, and duplicate rows produce duplicate leaves. Null and empty values hash
    differently, and texts are never truncated. Empty input gives a manifest with no root. Extra columns are ignored.
    """
    workspace = Workspace(docs.sparkSession, "manifest")
    with Workspace(docs.sparkSession, "ranks") as temp_workspace:
        ranked, num_groups, max_group_size = _rank_leaves(docs, layout, temp_workspace)
        upper_pages = layout.pages_deep(num_groups)
        lower_pages = layout.pages_deep(max_group_size)
        route = array(
            *_page_slots("tree", upper_pages, layout),
            *_page_slots("rank", lower_pages, layout),
        )
        leaves = workspace.save(ranked.select("doc_id", "leaf", route.alias("route")))

    nodes = leaves.select("route", col("leaf").alias("digest"))
    pages = []
    for depth in reversed(range(upper_pages + lower_pages)):
        root_depth = upper_pages if depth >= upper_pages else 0
        nodes, metrics = workspace.save_and_measure(
            _build_parent_pages(nodes, depth, root_depth, layout), root=F.max("digest")
        )
        pages.insert(0, nodes.drop("route").dropDuplicates(["digest"]))
    return Manifest(layout, metrics["root"], upper_pages, leaves, pages)


def _rank_leaves(
    docs: DataFrame, layout: ManifestLayout, workspace: Workspace
) -> tuple[DataFrame, int, int]:
    """Return the ranked leaves, the number of groups and the size of the largest group.

    Each leaf gets its group's index, ``tree``, and its ``rank`` within that group. Sampled range boundaries split the
    sort order into even partitions, so the running total over a group only sums partition sizes.
    """
    key = struct(
        struct(col(layout.group_column).alias("value")).alias("group"),
        col(layout.id_column).alias("doc_id"),
        layout.leaf().alias("leaf"),
        monotonically_increasing_id().alias("row"),
    )
    keyed, counts = workspace.save_and_measure(
        docs.select(key.alias("key")), rows=count("*")
    )
    bucketed = with_range(
        keyed,
        "key",
        "key.row",
        counts["rows"],
        block_count(counts["rows"], _ROWS_PER_RANGE),
    )
    bucketed = workspace.save(bucketed.select("key.*", "range"))

    sizes = bucketed.groupBy("group", "range").agg(count("*").alias("size"))
    end_offset = F.sum("size").over(Window.partitionBy("group").orderBy("range"))
    is_group_start = (col("offset") == 0).cast("long")
    offsets, metrics = workspace.save_and_measure(
        sizes.withColumn("offset", end_offset - col("size")),
        groups=F.sum(is_group_start),
        largest=F.max(col("offset") + col("size")),
    )
    offsets = with_running_total(
        offsets, "opened", is_group_start, [], "range", ["group"]
    )
    offsets = offsets.select(
        "group", "range", "offset", (col("opened") + is_group_start - 1).alias("tree")
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "range").orderBy("doc_id", "leaf", "row")
    )
    ranked = bucketed.join(offsets, ["group", "range"]).withColumn(
        "rank", col("offset") + row_number - 1
    )
    return ranked, metrics["groups"] or 0, metrics["largest"] or 0


def _page_slots(
    rank_column: str, num_pages: int, layout: ManifestLayout
) -> list[Column]:
    span = layout.page_span
    return [
        expr(f"int({rank_column} div {span**power} % {span})")
        for power in reversed(range(num_pages))
    ]


def _build_parent_pages(
    nodes: DataFrame, depth: int, root_depth: int, layout: ManifestLayout
) -> DataFrame:
    """Build one page per route prefix of length ``depth``. Only a tree's first page may have fewer levels."""
    arity = layout.arity
    page_levels = layout.page_levels

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, route in enumerate(batch["route"].to_pylist()):
                digests, records, num_levels = batch["digests"][row].as_py(), [], 0
                while len(digests) > 1 or (
                    any(route[root_depth:]) and num_levels < page_levels
                ):
                    chunks = [
                        digests[start : start + arity]
                        for start in range(0, len(digests), arity)
                    ]
                    digests = [
                        hashlib.sha256("".join(chunk).encode()).hexdigest()
                        for chunk in chunks
                    ]
                    records += zip(digests, chunks)
                    num_levels += 1
                page = {
                    "digest": digests,
                    "levels": [num_levels],
                    "records": pa.array([records], _RECORDS),
                }
                yield pa.record_batch({"route": batch["route"].slice(row, 1), **page})

    ordered_digests = sort_array(collect_list(struct(col("route")[depth], "digest")))[
        "digest"
    ]
    grouped = (
        nodes.groupBy(F.slice("route", 1, depth).alias("above"))
        .agg(ordered_digests)
        .toDF("route", "digests")
    )
    records_type = "array<struct<digest: string, children: array<string>>>"
    return grouped.mapInArrow(
        build_pages,
        f"route array<int>, digest string, levels long, records {records_type}",
    )


def _traverse_pages(page_requests: DataFrame, arity: int) -> DataFrame:
    """Return one row per request in a page's ``asked`` array, with its final ``digest`` and proof ``segment``."""
    passthrough_cols = ["route", "subroot", "segments"]

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (root, num_levels) in enumerate(
                zip(batch["digest"].to_pylist(), batch["levels"].to_pylist())
            ):
                requests = batch["asked"][row].values
                records = batch["records"][row].values
                child_map = dict(
                    zip(
                        records.field("digest").to_pylist(),
                        records.field("children").to_pylist(),
                    )
                )
                digests, segments = _descend(
                    child_map,
                    root,
                    num_levels,
                    requests.field("slot").to_numpy(),
                    arity,
                )
                passthrough = batch.select(passthrough_cols).take(
                    np.full(len(requests), row)
                )
                yield pa.record_batch(
                    [*passthrough.columns, requests, digests, segments],
                    names=schema.names,
                )

    result_cols = [
        col("asked")[0].alias("asked"),
        "digest",
        lit(None).cast(_PROOF_STEPS_TYPE).alias("segment"),
    ]
    schema = page_requests.select(*passthrough_cols, *result_cols).schema.toNullable()
    return page_requests.mapInArrow(traverse_batches, schema)


def _descend(
    child_map: dict[str, list[str]],
    root: str,
    num_levels: int,
    slots: np.ndarray,
    arity: int,
) -> tuple[pa.Array, pa.Array]:
    """Traverse from ``root`` to each slot and return the digests and proof segments. Shared steps are computed once."""
    frontier, steps, step_indices = (
        {0: root},
        [],
        np.empty((len(slots), num_levels), dtype=np.int64),
    )
    for level in range(num_levels):
        prefixes, prefix_indices = np.unique(
            slots // arity ** (num_levels - 1 - level), return_inverse=True
        )
        step_indices[:, level], parents, frontier = (
            prefix_indices + len(steps),
            frontier,
            {},
        )
        for prefix in prefixes.tolist():
            children = child_map[parents[prefix // arity]]
            child_index = prefix % arity
            frontier[prefix] = children[child_index]
            steps.append(
                ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            )
    flat_steps = pa.array(
        steps, pa.struct([("before", pa.string()), ("after", pa.string())])
    ).take(step_indices.ravel())
    digests = pa.array([frontier[slot] for slot in slots.tolist()])
    return digests, pa.ListArray.from_arrays(
        np.arange(len(slots) + 1) * num_levels, flat_steps
    )
