"""Test the query plan and scratch space properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import os
import re
import time
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, unix_seconds, when

from reviewsieve.feed import WORD_RATIO_POLICY
from reviewsieve.operators.moderation import moderate
from reviewsieve.operators.moderation_reports import find_embedded_terms
from reviewsieve.operators.versions import version_history
from reviewsieve.plans.archive import move_to_archive
from reviewsieve.plans.summarise import summary_records
from reviewsieve.queries import moderation, quality, summaries, versions
from reviewsieve.queries.tables import load
from reviewsieve.queries.versions_sql import REVIEW_VERSION_HISTORY
from reviewsieve.sources import storage
from reviewsieve.sources.table import CuratedTable
from reviewsieve.streaming.files import append_rows, read_line_stream
from tests.helpers import (
    assert_matches_sql,
    at,
    get_data_file_mtimes,
    create_df,
    jobs_started,
    get_executed_plan,
    collect_rows,
    word_list,
    write_lines,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)(?<!Reused)Exchange ", plan))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        moderation.moderate_reviews,
        moderation.moderate_by_word_share,
        moderation.moderate_large_word_list,
        moderation.moderate_by_list_in_force,
        quality.validate_feed_lines,
    ],
)
def test_row_level_checks_scan_once_without_shuffle_join_or_python_udf(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_verdict_filter_does_not_reevaluate_regex_or_json_parsing(spark, sample_dir):
    valid_df = quality.validate_feed_lines(spark, sample_dir).filter("is_valid")
    for result_df in (moderation.moderate_reviews(spark, sample_dir), valid_df):
        filters = [
            line
            for line in get_executed_plan(result_df).splitlines()
            if re.search(r"\bFilter ", line)
        ]
        assert filters and not any(
            re.search("regexp_extract_all|parseJson", line) for line in filters
        )


def test_long_text_is_not_rescanned_per_word(spark):
    # Synthetic text and banned words. Rescanning per word would read 100 billion characters and take minutes.
    reviews_df = create_df(
        spark, [(1, 1, "so bad " + "fine grotto " * 100_000, 8.0, None)]
    )
    banned_words = word_list(spark, "grot", "so bad")
    start_time = time.monotonic()
    assert collect_rows(find_embedded_terms(reviews_df, banned_words)) == [
        ("grotto", "grot", 100_000, 1, 8.0)
    ]
    assert collect_rows(
        moderate(reviews_df, banned_words, WORD_RATIO_POLICY).select("offending_words")
    ) == [(100_000,)]
    assert time.monotonic() - start_time < 60


def test_summary_prunes_old_partitions_and_text_column_and_shuffles_once(
    spark, tmp_path
):
    table = CuratedTable.create(
        create_df(spark, [(1, 1, "a", 5.0, at("2024-06-01"))]), str(tmp_path)
    )
    plan = get_executed_plan(summary_records(table, date(2024, 7, 1)))
    assert re.search(r"PartitionFilters: \[.*2021-07-01", plan)
    assert count_shuffles(plan) == 1 and get_scanned_columns(plan) == {
        "restaurant_id",
        "text_length",
        "rating",
    }


def test_age_filter_is_pushed_down_on_unpartitioned_table(spark, sample_dir):
    assert "GreaterThanOrEqual(published_at" in get_executed_plan(
        summaries.management_overview(spark, sample_dir)
    )


def test_latest_versions_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(versions.latest_review_versions(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "partial_max" in plan and "Window" not in plan


def test_audit_sample_limits_each_stratum_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(moderation.audit_sample(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        versions.affected_partitions,
        quality.key_uniqueness_audit,
        quality.arrival_lag_report,
        quality.heavy_restaurants,
    ],
)
def test_key_and_timestamp_reports_prune_text_column(spark, sample_dir, query):
    scanned_columns = get_scanned_columns(get_executed_plan(query(spark, sample_dir)))
    assert scanned_columns and "text" not in scanned_columns


def test_version_history_numbers_skewed_key_consecutively_across_buckets(spark):
    edits_df = spark.range(30_000).select(
        lit(1).alias("restaurant_id"),
        lit(1).alias("review_id"),
        floor(col("id") / 7).cast("string").alias("text"),
        lit(5.0).alias("rating"),
        timestamp_seconds(col("id") * 11).alias("published_at"),
        timestamp_seconds(lit(0)).alias("uploaded_at"),
    )
    position = unix_seconds("published_at") / 11
    is_correct = (
        (col("version_no") == position + 1)
        & unix_seconds("valid_to").eqNullSafe(
            when(position < 29_999, (position + 1) * 11)
        )
        & (col("text_changed") == ((position % 7 == 0) & (position > 0)))
    )
    assert collect_rows(
        version_history(edits_df, crowded_above=1000).groupBy(is_correct).count()
    ) == [(True, 30_000)]


def test_skew_handling_does_not_change_version_history(spark, odd_dir):
    history_df = version_history(load(spark, odd_dir, "reviews"), crowded_above=1)
    assert_matches_sql(history_df, odd_dir, REVIEW_VERSION_HISTORY)


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = storage.qualify_path(spark, storage.get_checkpoint_dir(spark))
    with storage.ScratchSpace(spark) as scratch:
        (saved_dir,) = {
            os.path.dirname(path) for path in scratch.save(spark.range(3)).inputFiles()
        }
        assert storage.qualify_path(spark, saved_dir).startswith(
            checkpoint_dir
        ) and storage.exists(spark, saved_dir)
    assert not storage.exists(spark, saved_dir) and storage.exists(
        spark, checkpoint_dir
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_defaults_do_not_override_explicit_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(explicit_key)
    with storage.session_defaults(spark, {explicit_key: "999", unset_key: "7"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert spark.conf.get(unset_key) == "0"


@pytest.fixture
def untuned(spark):
    """Yield the session with Spark's default file source settings, as on a cluster."""
    tuned_keys = [
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.threshold",
    ]
    original_conf = {key: spark.conf.get(key) for key in tuned_keys}
    for key in original_conf:
        spark.conf.unset(key)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_stream_balances_files_by_size_and_avoids_one_task_per_file(untuned, tmp_path):
    for i in range(120):
        write_lines(
            tmp_path / "landing" / f"{i}.jsonl", *["x" * 999] * (1000 if i < 12 else 1)
        )
    output_path = str(tmp_path / "output")
    spark_context = untuned.sparkContext
    output_df = append_rows(
        read_line_stream(untuned, str(tmp_path / "landing"), output_path), output_path
    )

    tracker = spark_context.statusTracker()
    with jobs_started(untuned) as jobs:
        untuned.range(1).collect()
    last_stages = [
        stage
        for job in range(max(0, jobs[0] - 3), jobs[0])
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(tracker.getStageInfo(stage).numTasks for stage in last_stages) < 120
    rows_per_task = [
        count
        for _, count in collect_rows(output_df.groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_task) == 12_108 and max(rows_per_task) < 3000


def test_archive_creates_each_directory_once_and_does_not_overwrite_files(
    spark, settings, tmp_path, monkeypatch
):
    names = [f"2024-06-0{day}/{i}.jsonl" for day in (1, 2) for i in range(10)]
    uris = [f"file:{write_lines(tmp_path / 'landing' / name, 'new')}" for name in names]
    write_lines(tmp_path / "archive" / names[0], "earlier")
    created_dirs = []
    real_make_folder = storage.make_folder
    monkeypatch.setattr(
        storage,
        "make_folder",
        lambda *args: created_dirs.append(args[1]) or real_make_folder(*args),
    )
    for _ in range(2):
        move_to_archive(
            spark,
            uris,
            settings.overridden(archive_path=str(tmp_path / "archive")),
            "again",
        )
    assert len(created_dirs) <= 2 and not get_data_file_mtimes(settings.input_path)
    assert set(get_data_file_mtimes(tmp_path / "archive")) == {
        *names,
        f"{names[0]}.again",
    }
    assert (tmp_path / "archive" / names[0]).read_text() == "earlier\n"


def test_word_ratio_verdict_uses_full_text_regardless_of_prefix(spark):
    # The texts and the banned word are synthetic.
    expected = {
        "yuck " * 20 + "ok " * 81: "kept",
        "ok " * 80 + "yuck " * 20: "offensive",
        " " * 99 + "yuck": "offensive",
    }
    moderated_df = moderate(
        create_df(spark, [(text,) for text in expected], "text string"),
        word_list(spark, "yuck"),
        WORD_RATIO_POLICY,
    )
    assert dict(collect_rows(moderated_df.select("text", "verdict"))) == expected
