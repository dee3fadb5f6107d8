"""Tests for settings, the CLI and end-to-end jobs on real files. "yuck" is a placeholder offensive term."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from reviewsieve import cli
from reviewsieve.feed import WORD_RATIO_POLICY, RAW_REVIEW_ROLES, ModerationPolicy
from reviewsieve.operators.matching import MergeRule
from reviewsieve.plans import archive
from reviewsieve.plans.curate import curate, open_table, build_strict_curation
from reviewsieve.plans.ingest import row_counts, run_feed, summarise_feed
from reviewsieve.queries import cli as queries_cli
from reviewsieve.settings import FeedSettings, load_all_settings, load_settings
from reviewsieve.sources import changes, storage
from reviewsieve.sources.word_lists import WordList
from reviewsieve.streaming import tracking
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_rows,
    write_lines,
)

TODAY = date(2024, 7, 1)
EXAMPLES = Path(__file__).parents[1] / "examples"


def review(review_id, text, published_at="2024-06-01T10:00:00Z", rating=8) -> str:
    record = {
        "restaurantId": 1,
        "reviewId": review_id,
        "text": text,
        "rating": rating,
        "publishedAt": published_at,
    }
    return json.dumps(record)


def land(settings: FeedSettings, name: str, *lines: str) -> None:
    write_lines(Path(settings.input_path, name), *lines)


def read_stored_texts(spark, settings) -> list[str]:
    return sorted(
        row[0]
        for row in collect_rows(open_table(spark, settings).read().select("text"))
    )


def test_settings_precedence_is_override_then_file_then_default(spark, tmp_path):
    content = [
        "config:",
        "  INPUT_PATH: from-file",
        "  output_path: from-file",
        "  processing_date: 2024-07-01",
    ]
    content += [
        "  params:",
        "    max_perc_inappropriate_words: 0.5",
        "    unique_ids: [reviewId]",
    ]
    loaded = load_settings(
        spark,
        write_lines(tmp_path / "feed.yaml", *content),
        output_path="given",
        input_path=None,
    )
    assert (loaded.name, loaded.input_path, loaded.output_path, loaded.as_of) == (
        "feed",
        "from-file",
        "given",
        TODAY,
    )
    assert (loaded.policy, loaded.roles.key) == (
        ModerationPolicy(limit=0.5),
        ("reviewId",),
    )
    assert (loaded.max_age_years, loaded.roles.time) == (3, RAW_REVIEW_ROLES.time)


def test_strict_settings_default_to_word_ratio_policy():
    assert (
        FeedSettings.from_document({"config": {"strict": True}}).policy
        == WORD_RATIO_POLICY
    )
    char_ratio_settings = FeedSettings.from_document(
        {"config": {"strict": True, "share_of": "characters"}}
    )
    assert char_ratio_settings.policy == ModerationPolicy(mask="****")


@pytest.mark.parametrize(
    "config",
    [
        {"imput_path": "x"},
        {"merge_rule": "x"},
        {"share_of": "x"},
        {"n_days_processing": 0},
        {"archive_path": "x", "n_days_processing": 3},
        {"rows_per_file": 0},
        {"frequency": "daily"},
        {"start_date": "2024-06-02", "frequency": "often"},
        {"start_date": "2024-06-02", "end_date": "2024-06-01"},
    ],
)
def test_rejects_invalid_settings(config):
    with pytest.raises(ValueError):
        FeedSettings.from_document({"config": config})


def test_rejects_role_column_missing_from_feed_schema(spark):
    with pytest.raises(ValueError, match="body"):
        open_table(
            spark, FeedSettings.from_document({"config": {"review_column": "body"}})
        )


def test_rejects_feeds_with_same_output_path(spark, tmp_path):
    for name in ("a", "b"):
        write_lines(
            tmp_path / f"{name}.json",
            json.dumps({"config": {"output_aggregation_path": name}}),
        )
    with pytest.raises(ValueError, match="output_path"):
        load_all_settings(spark, str(tmp_path))


def test_example_settings_match_their_schemas(spark):
    feeds = load_all_settings(spark, str(EXAMPLES / "settings"))
    assert len(feeds) > 1 and all(open_table(spark, feed).columns for feed in feeds)


def test_cli_runs_every_job(spark, settings, capsys):
    land(
        settings,
        "a.jsonl",
        review(1, "yuck, said the two chefs"),
        review(2, "yuck"),
        review(3, "old", "2019-01-01"),
    )
    args = [
        "--input",
        settings.input_path,
        "--inappropriate_words",
        settings.word_list_path,
    ]
    args += [
        "--output",
        settings.output_path,
        "--aggregations",
        settings.summary_path,
        "--as_of",
        "2024-07-01",
    ]
    cli.main(args)
    snapshot_df = spark.read.json(
        f"{settings.summary_path}/2024-07-01_review_agg.jsonl"
    )
    assert collect_rows(
        snapshot_df.select("restaurantId", "reviewCount", "reviewAge.oldest")
    ) == [(1, 1, 30)]
    for job in cli.JOBS:
        cli.main([job, *args])
    assert "****, said the two chefs" in capsys.readouterr().out
    assert read_stored_texts(spark, settings) == ["****, said the two chefs"]


def test_cli_runs_builtin_query_by_name(spark, odd_dir, tmp_path):
    queries_cli.main(["threshold_sweep", odd_dir, "--output", str(tmp_path / "sweep")])
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 10


def test_every_builtin_query_is_documented():
    guide = (EXAMPLES.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in queries_cli.get_queries_by_name() if f"`{name}`" not in guide
    ] == []


def test_rejects_mixed_partitioned_and_unpartitioned_input(spark, settings):
    land(settings, "stray.jsonl", review(1, "fine"))
    land(settings, "2024-06-01/a.jsonl", review(2, "fine"))
    with pytest.raises(ValueError, match="both"):
        curate(spark, settings)


def test_summarise_feed_raises_on_missing_table(spark, settings):
    with pytest.raises(FileNotFoundError):
        summarise_feed(spark, settings)


def test_keeps_older_clean_version_when_newer_is_rejected(spark, settings):
    land(
        settings,
        "a.jsonl",
        review(1, "fine"),
        review(1, "yuck", "2024-06-02T10:00:00Z"),
    )
    curate(spark, settings)
    assert read_stored_texts(spark, settings) == ["fine"]


def test_overlapping_lookback_runs_are_order_independent(spark, settings):
    land(settings, "2024-06-01/a.jsonl", review(1, "outside every window"))
    land(settings, "2024-06-10/a.jsonl", review(2, "newer", "2024-06-09T00:00:00Z"))
    land(settings, "2024-06-20/a.jsonl", review(2, "older"), review(3, "other"))
    for as_of in (
        date(2024, 6, 15),
        date(2024, 6, 25),
        date(2024, 6, 21),
        date(2024, 8, 1),
    ):
        curate(
            spark,
            settings.overridden(
                as_of=as_of, lookback_days=14, merge_rule=MergeRule.LATEST
            ),
        )
    assert read_stored_texts(spark, settings) == ["newer", "other"]


def test_strict_run_preserves_discarded_lines_verbatim(spark, settings):
    discard_reasons = {
        " {broken ": "malformed",
        review(1, "fine", rating=0): "invalid",
        review(2, " "): "empty_text",
        review(3, "yuck is one in five"): "offensive",
        review(4, "first"): "superseded",
        review(5, "old", "2021-06-30T23:59:59Z"): "outdated",
    }
    land(
        settings,
        "a.jsonl",
        *discard_reasons,
        review(4, "yucky is one in six words", "2024-06-02T10:00:00Z"),
    )
    strict_settings = settings.overridden(
        strict=True,
        policy=WORD_RATIO_POLICY,
        summary_table=storage.unique_name("summary"),
    )
    snapshot_df = run_feed(spark, strict_settings)
    assert read_stored_texts(spark, strict_settings) == ["****y is one in six words"]
    discarded_df = spark.read.parquet(f"{settings.output_path}/discarded_lines")
    assert_same_rows(
        discarded_df.select("line", "discard_reason"), discard_reasons.items()
    )
    assert collect_rows(
        spark.table(strict_settings.summary_table).select(
            "averageReviewLength", "processing_date"
        )
    ) == [(25, TODAY)]
    assert collect_rows(row_counts(spark, strict_settings, snapshot_df)) == [
        ("reviews", 7, 3, 1, 1, 1)
    ]


def read_outcomes(spark, settings) -> list[tuple]:
    """Return (text, outcome) for all stored and discarded rows, using the raw line if a discard's text is null."""
    table = open_table(spark, settings)
    discarded_df = (
        build_strict_curation(table, settings)
        .discards()
        .selectExpr("coalesce(record.text, line)", "discard_reason")
    )
    return collect_rows(table.read().selectExpr("text", "'kept'").union(discarded_df))


def test_overlapping_strict_runs_record_each_line_exactly_once(spark, settings):
    land(
        settings,
        "2024-06-01/a.jsonl",
        review(1, "newest", "2024-06-09T00:00:00Z"),
        review(2, "to be replaced"),
    )
    curate(spark, settings)
    land(
        settings,
        "2024-06-20/a.jsonl",
        review(1, "loses to the table"),
        "broken",
        "broken",
        review(3, "sent twice"),
    )
    strict_settings = settings.overridden(strict=True, lookback_days=14)
    curate(spark, strict_settings)
    land(
        settings,
        "2024-06-21/a.jsonl",
        review(2, "replaces", "2024-06-09T00:00:00Z"),
        review(3, "sent twice"),
    )
    for _ in range(2):
        curate(spark, strict_settings)
    expected = [(text, "kept") for text in ("newest", "replaces", "sent twice")] + [
        ("broken", "malformed")
    ] * 2
    expected += [
        (text, "superseded")
        for text in ("loses to the table", "to be replaced", "sent twice")
    ]
    assert_same_rows(read_outcomes(spark, strict_settings), expected)


@pytest.mark.parametrize(
    "step",
    [(changes.Transaction, "_move_in"), (tracking, "move_to_archive")],
    ids=["merge", "move"],
)
def test_strict_incremental_run_recovers_without_data_loss_or_duplicates(
    spark, settings, tmp_path, monkeypatch, step
):
    strict_settings = settings.overridden(
        strict=True, archive_path=str(tmp_path / "archive")
    )
    land(settings, "2024-06-01/a.jsonl", review(1, "first"), "broken")
    tracking.curate_new_files(spark, strict_settings)
    land(
        settings,
        "2024-06-02/é +%.jsonl",
        review(1, "second", "2024-06-02T00:00:00Z"),
        "",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*step, lambda *_: 1 / 0)
        tracking.curate_new_files(spark, strict_settings)
    assert list(get_data_file_mtimes(settings.input_path)) == ["2024-06-02/é +%.jsonl"]

    tracking.curate_new_files(spark, strict_settings)
    expected = [
        ("first", "superseded"),
        ("second", "kept"),
        ("broken", "malformed"),
        ("", "malformed"),
    ]
    assert_same_rows(read_outcomes(spark, strict_settings), expected)
    assert (
        get_data_file_mtimes(settings.input_path) == {}
        and len(get_data_file_mtimes(strict_settings.archive_path)) == 2
    )


def test_strict_run_archives_hidden_files(spark, settings, tmp_path):
    strict_settings = settings.overridden(
        strict=True, archive_path=str(tmp_path / "archive")
    )
    land(settings, "2024-06-01/a.jsonl", review(1, "fine"))
    land(settings, "2024-06-01/_b.jsonl", "broken")
    assert (
        archive.curate_and_archive(spark, strict_settings) == 2
        and get_data_file_mtimes(settings.input_path) == {}
    )
    assert_same_rows(
        read_outcomes(spark, strict_settings),
        [("fine", "kept"), ("broken", "malformed")],
    )
    assert Path(strict_settings.archive_path, "2024-06-01", "_b.jsonl").exists()


def test_incremental_run_curates_and_archives_regular_hidden_and_empty_files(
    spark, settings, tmp_path
):
    strict_settings = settings.overridden(
        strict=True, archive_path=str(tmp_path / "archive")
    )
    input_files = {
        "a.jsonl": [review(1, "fine")],
        "_b.jsonl": [review(2, "hidden"), "broken"],
    }
    input_files |= {"c.jsonl": [], ".d.jsonl": []}
    for name, lines in input_files.items():
        land(settings, f"2024-06-01/{name}", *lines)
    for _ in range(2):
        tracking.curate_new_files(spark, strict_settings)
    assert_same_rows(
        read_outcomes(spark, strict_settings),
        [("fine", "kept"), ("hidden", "kept"), ("broken", "malformed")],
    )
    assert not any(Path(settings.input_path, "2024-06-01").iterdir())
    assert {
        path.name for path in Path(strict_settings.archive_path, "2024-06-01").iterdir()
    } == set(input_files)


def test_incremental_run_archives_nested_hidden_files_preserving_relative_paths(
    spark, settings, tmp_path
):
    archive_settings = settings.overridden(archive_path=str(tmp_path / "archive"))
    input_files = {
        "2024-06-01/eu/_a.jsonl": [review(1, "nested")],
        "2024-06-01/eu/09/.b.jsonl": [],
    }
    for name, lines in input_files.items():
        land(settings, name, *lines)
    assert_same_rows(
        tracking.curate_new_files(spark, archive_settings).read().select("text"),
        [("nested",)],
    )
    assert not any(Path(settings.input_path).rglob("*.jsonl"))
    assert all(
        Path(archive_settings.archive_path, name).is_file() for name in input_files
    )


def test_replay_is_idempotent_and_does_not_restore_stale_versions(spark, settings):
    def add_app_version(line: str, version="1.2") -> str:
        return json.dumps({**json.loads(line), "appVersion": version})

    invalid_line = add_app_version(review(3, "wrong type"), 1.2)
    offensive_line = add_app_version(review(4, "yuck"))
    newer_line = add_app_version(review(2, "newer", "2024-06-02T00:00:00Z"))
    land(
        settings,
        "a.jsonl",
        review(1, "stays", "2024-06-02T00:00:00Z"),
        add_app_version(review(1, "older")),
        "broken",
    )
    land(
        settings,
        "b.jsonl",
        review(2, "replaced"),
        newer_line,
        invalid_line,
        offensive_line,
    )
    table = curate(spark, settings.overridden(strict=True))
    new_schema_settings = settings.overridden(
        strict=True, record_schema="bundled:review_with_app_version"
    )
    build_strict_curation(table, new_schema_settings).replay()
    expected = [
        ("stays", "kept"),
        ("newer", "kept"),
        ("older", "superseded"),
        ("replaced", "superseded"),
    ]
    expected += [
        ("broken", "malformed"),
        (invalid_line, "invalid"),
        (offensive_line, "offensive"),
    ]
    assert_same_rows(read_outcomes(spark, new_schema_settings), expected)
    mtimes_before = get_data_file_mtimes(table.output)
    build_strict_curation(table, new_schema_settings).replay()
    assert get_data_file_mtimes(table.output) == mtimes_before


def test_strict_flag_rounds_summary_metrics_to_integers(spark, settings):
    land(
        settings,
        "a.jsonl",
        review(1, "yucky is one in six words"),
        review(2, "so", "2024-06-02T00:00:00Z"),
    )
    args = [
        "--input",
        settings.input_path,
        "--inappropriate_words",
        settings.word_list_path,
    ]
    args += ["--output", settings.output_path, "--aggregations", settings.summary_path]
    cli.main([*args, "--strict", "--as_of", "2024-07-01"])
    summary_json = spark.read.text(
        f"{settings.summary_path}/2024-07-01_review_agg.jsonl"
    ).first()[0]
    assert (
        '"averageReviewLength":14,"reviewAge":{"oldest":30,"newest":29,"average":30}'
        in summary_json
    )


def test_row_counts_does_not_rerun_moderation(spark, settings, monkeypatch):
    land(settings, "a.jsonl", review(1, "fine"), review(2, "yuck"))
    snapshot_df = run_feed(spark, settings)
    monkeypatch.setattr(WordList, "read", lambda *_: 1 / 0)
    assert collect_rows(row_counts(spark, settings, snapshot_df)) == [
        ("reviews", 2, 1, 1, 1, 1)
    ]


def test_files_are_archived_unchanged_only_after_successful_write(
    spark, settings, tmp_path, monkeypatch
):
    settings = settings.overridden(archive_path=str(tmp_path / "archive"))
    land(settings, "2024-06-01/a b.jsonl", review(1, "fine"), "", review(2, "yuck"))
    original_bytes = Path(settings.input_path, "2024-06-01/a b.jsonl").read_bytes()
    for step in (archive, "curate_lines"), (archive, "move_to_archive"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(*step, lambda *_: 1 / 0)
            archive.curate_and_archive(spark, settings)
        assert list(get_data_file_mtimes(settings.input_path)) == [
            "2024-06-01/a b.jsonl"
        ]

    assert archive.curate_and_archive(spark, settings) == 1
    assert get_data_file_mtimes(settings.input_path) == {}
    assert (
        Path(settings.archive_path, "2024-06-01/a b.jsonl").read_bytes()
        == original_bytes
    )
    assert collect_rows(archive.archive_log(spark, settings)) == [
        (date(2024, 6, 1), "a b.jsonl", 2, 3, 2, 1)
    ]

    mtimes_before = get_data_file_mtimes(settings.output_path)
    assert archive.curate_and_archive(spark, settings) == 0
    assert get_data_file_mtimes(settings.output_path) == mtimes_before


def test_incremental_run_ingests_file_reusing_an_archived_name(
    spark, settings, tmp_path
):
    settings = settings.overridden(archive_path=str(tmp_path / "archive"))
    for review_id, text in enumerate(["first", "second"], start=1):
        land(settings, "2024-06-01/é %.jsonl", review(review_id, text))
        tracking.curate_new_files(spark, settings)
    assert read_stored_texts(spark, settings) == ["first", "second"]
    assert (
        get_data_file_mtimes(settings.input_path) == {}
        and len(get_data_file_mtimes(settings.archive_path)) == 2
    )


def test_reused_file_name_does_not_overwrite_archived_file(spark, settings, tmp_path):
    settings = settings.overridden(archive_path=str(tmp_path / "archive"))
    for review_id, text in enumerate(["first", "second"], start=1):
        land(settings, "2024-06-01/a.jsonl", review(review_id, text))
        run_feed(spark, settings)
    assert sorted(get_data_file_mtimes(settings.archive_path)) == [
        "2024-06-01/a.jsonl",
        "2024-06-01/a.jsonl.run2",
    ]
    assert read_stored_texts(spark, settings) == ["first", "second"]
