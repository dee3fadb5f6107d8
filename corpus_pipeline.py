"""Pipeline that turns a table of raw documents into shuffled training shards.

Toxic documents are removed first, then near-duplicates, then documents that overlap a benchmark. The rest are mixed
by source and shuffled into shards. Each stage is checkpointed to shared storage, so a failure recomputes at most one
stage. Every stage except the last preserves its input columns; handling of nulls, duplicate rows and empty tables is
defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsieve.llm import (
    decontamination,
    mixing,
    queries,
    sharding,
    simhash,
    toxicity,
)
from reviewsieve.llm.frames import Workspace, freeing_workspaces


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    return toxicity.drop_toxic(
        docs, queries.build_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, queries.find_near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    overlaps = queries.find_benchmark_overlaps(docs, sf_dir)
    return decontamination.drop_contaminated(
        docs, overlaps, telling_words=queries.MIN_CONTAMINATION_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its target, in curriculum order. A document appears once each time it is sampled."""
    return queries.plan_curriculum_mix(docs).arrange(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``position`` in the mix, and its ``shard`` and ``slot`` in a uniform shuffle.

    Every shard is a uniform sample of the mix, so workers that each read one in ``position`` order follow the
    curriculum.
    """
    return sharding.shard_by_key(
        mixing.with_position(docs), queries.NUM_SHARDS, "position"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded training rows."""
    docs = queries.load(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        with freeing_workspaces():
            docs = workspace.save(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
