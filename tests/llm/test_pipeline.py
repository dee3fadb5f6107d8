from __future__ import annotations

import zlib
from collections import Counter

import corpus_pipeline
import pytest

from reviewsieve.llm import queries
from reviewsieve.llm.frames import Workspace
from reviewsieve.sources import storage
from tests.helpers import assert_same_rows, read_table, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_sharding import assert_balanced_contiguous_shards


def run_stages_individually(spark, docs, data_dir: str) -> dict[str, list[tuple]]:
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = Workspace(spark).save(stage(spark, docs, data_dir))
        outputs[name] = collect_rows(
            docs.select(
                "doc_id", "text", *docs.columns[-2:] if name == "sharding" else ()
            )
        )
    return outputs


def test_each_stage_takes_effect_and_run_returns_final_output(spark, larger_sample_dir):
    docs = queries.load(spark, larger_sample_dir, "documents")
    outputs = run_stages_individually(spark, docs, larger_sample_dir)
    ids = {name: [row[0] for row in rows] for name, rows in outputs.items()}
    assert (
        docs.count()
        > len(ids["toxicity"])
        > len(ids["near_dedup"])
        > len(ids["decontamination"])
    )

    train_labels = [
        row
        for row in read_table(larger_sample_dir, "labels")
        if zlib.crc32(str(row[0]).encode()) % 4 != 2
    ]
    retained_counts = Counter(
        toxic for doc_id, _, toxic in train_labels if doc_id in ids["toxicity"]
    )
    label_counts = Counter(toxic for *_, toxic in train_labels)
    assert (
        retained_counts[0] > 0.98 * label_counts[0]
        and retained_counts[1] < 0.35 * label_counts[1]
    )
    assert len({text for _, text in outputs["near_dedup"]}) == len(ids["near_dedup"])
    benchmark_items = [text for _, text in read_table(larger_sample_dir, "benchmark")]
    assert not any(
        item in text
        for _, text in outputs["decontamination"]
        for item in benchmark_items
    )
    assert (
        set(ids["mixing"]) < set(ids["decontamination"])
        and 1 < max(Counter(ids["mixing"]).values()) <= 3
    )
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])
    assert_balanced_contiguous_shards(
        [row[2:] for row in outputs["sharding"]], queries.NUM_SHARDS
    )

    existing_checkpoints = set(
        storage.list_names(spark, storage.get_checkpoint_dir(spark))
    )
    result_df = corpus_pipeline.run(spark, larger_sample_dir).select(
        "doc_id", "text", "shard", "slot"
    )
    assert sorted(collect_rows(result_df)) == sorted(outputs["sharding"])
    assert (
        len(
            set(storage.list_names(spark, storage.get_checkpoint_dir(spark)))
            - existing_checkpoints
        )
        == 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, rows):
    outputs = run_stages_individually(spark, documents(spark, rows), sample_dir)
    assert_same_rows(outputs["toxicity"], [row[:2] for row in rows])
    # Texts with no words count as duplicates of each other, as do texts that differ only in case.
    distinct_rows = [row[:2] for row in rows if row[0] not in (2, 3, 5)]
    assert_same_rows(outputs["near_dedup"], distinct_rows)
    assert_same_rows(outputs["decontamination"], distinct_rows)
    assert bool(outputs["mixing"]) == bool(rows) and Counter(
        outputs["mixing"]
    ) <= Counter(distinct_rows * 3)
    assert_same_rows([row[:2] for row in outputs["sharding"]], outputs["mixing"])
    assert_balanced_contiguous_shards(
        [row[2:] for row in outputs["sharding"]], queries.NUM_SHARDS
    )
