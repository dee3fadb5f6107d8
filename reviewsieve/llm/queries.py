"""Queries that run the operators with production settings over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``labels``
(doc_id, toxic). Queries that take ``(spark, data_dir)`` return one row per document, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from reviewsieve.llm import (
    chat,
    conversation_repair,
    decontamination,
    exact_copies,
    host_quality,
    licenses,
    manifest,
    mixing,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from reviewsieve.sources import storage

NUM_SHARDS = 16
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
TOXICITY_THRESHOLD = 0.3
# Shorter benchmark items occur in ordinary text by chance. Their overlaps are reported but not flagged as contamination.
MIN_CONTAMINATION_WORDS = 5
# Weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight sources decay,
# medium-weight sources peak halfway, and low-weight sources ramp up at the end.
CURRICULUM = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.0, 0.5, 3.0))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.join(data_dir, f"{table}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def find_near_duplicate_groups(docs: DataFrame) -> DataFrame:
    return simhash.group_near_duplicates(
        docs, SHINGLE_WORDS, simhash.HammingSearchConfig(MAX_HAMMING_DISTANCE)
    )


def find_benchmark_overlaps(docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.find_overlaps(
        docs, load(docs.sparkSession, data_dir, "benchmark")
    )


def plan_curriculum_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs.select("source"), CURRICULUM)
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 shards with equal row counts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_sizes = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(doc_sizes, NUM_SHARDS).select(
        *doc_sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return exact_copies.group_exact_duplicates(
        load(spark, data_dir, "documents"), keep="largest"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote 13 words of a benchmark item, or all of a shorter one, allowing a few substitutions."""
    docs = load(spark, data_dir, "documents")
    return decontamination.build_contamination_report(
        docs,
        find_benchmark_overlaps(docs, data_dir),
        telling_words=MIN_CONTAMINATION_WORDS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash their turns and loss text, for comparison with the source turns."""
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns("text").alias("turns"),
        array_join(chat.extract_loss_texts("text", "loss_spans"), "").alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation in ``turns`` for training, then parse it back and return its digests."""
    return conversation_digests(
        chat.format_reply_trees(chat.turns_to_reply_chains(turns))
    )


def edited_token_counts(docs: DataFrame, edits: Column) -> DataFrame:
    """Return each document's token counts before and after its array of ``edits``, and how much text was re-encoded."""
    vocabulary = token_counts.read_vocabulary(docs.sparkSession)
    counted = token_counts.count_tokens(docs, vocabulary)
    edited = token_counts.apply_edits(
        counted.withColumns({"before": col("n_tokens"), "edits": edits}), vocabulary
    )
    return edited.select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        length("text").cast("long").alias("n_chars_edited"),
        "reencoded_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    score = build_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicated 400-byte substrings, and a digest of the remainder.

    ``has_repeat`` is true if any bytes are removed, or if the document contains a duplicated passage of over 50 words.
    """
    return repeats.remove_repeats(
        load(spark, data_dir, "documents"),
        MIN_REPEAT_BYTES,
        passage_words=PASSAGE_WORDS,
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        ((size("spans") > 0) | (col("n_repeated_words") > 0)).alias("has_repeat"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the curriculum, and its first and last training positions."""
    plan = plan_curriculum_mix(load(spark, data_dir, "documents"))
    draw_stats = plan.draws.groupBy("key", "offset").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return plan.documents.join(draw_stats, ["key", "offset"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "first_position",
        "last_position",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's phrase-matched base licenses with their positions, plus all detected licenses."""
    findings = col("findings")
    base_findings = F.filter(
        findings,
        lambda finding: finding["template_no"] < len(licenses.BASE_LICENSE_NAMES),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return licenses.scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["start"]).alias("first_word"),
        array_max(base_findings["start"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        coalesce(array_max(findings["containment"]), lit(0.0)).alias("score"),
    )


def manifest_audit(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify rows against the manifest of ``docs``, returning each row's leaf, subroot, proof digest and result."""
    docs_manifest = manifest.build_manifest(docs)
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return docs_manifest.audit(candidates).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(docs_manifest.root).cast("string").alias("root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes document and source filters."""
    evaluated = host_quality.evaluate_quality_by_host(
        load(spark, data_dir, "documents")
    ).documents
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = [array_join("failed_rules", ",").alias("failed_rules"), "host_rate"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return each expected conversation's row errors, its minimum-cost repair, and a digest of the result."""
    return conversation_repair.build_repair_report(
        conversation_repair.repair_conversations(turns), conv_ids
    )
