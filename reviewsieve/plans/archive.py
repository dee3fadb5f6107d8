"""Curate landed files and move them to an archive, so that later runs do not reprocess them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from reviewsieve.feed import SOURCE_FILE, UPLOAD_DATE
from reviewsieve.plans.curate import curate_lines, open_table, passed
from reviewsieve.settings import FeedSettings
from reviewsieve.sources import jsonl, storage

_LOG_SCHEMA = (
    f"{UPLOAD_DATE} date, file_name string, landed_at timestamp, "
    "line_count long, rows_read long, rows_passed long, run_no int"
)


def curate_and_archive(
    spark: SparkSession, settings: FeedSettings, run_no: int | None = None
) -> int:
    """Merge all files in the landing area's date folders, then move them, unchanged, to ``archive_path``.

    Returns the number of files moved. A file is moved only after its rows are stored, so an interrupted run
    leaves it to be merged again. A file that lands during the run is left for the next one. The files are logged
    under ``run_no``, which defaults to the number after the last logged run.
    """
    if not settings.archive_path:
        raise ValueError("archiving needs an archive_path")
    files = jsonl.FeedFiles.landed(
        spark,
        list(jsonl.list_upload_folders(spark, settings.input_path)),
        settings.file_pattern,
    )
    # Use the same file listing for the read and the move.
    lines, landed_uris = files.lines_and_uris()
    if not landed_uris:
        return 0

    staged = curate_lines(lines, open_table(spark, settings), settings)
    run_no = run_no or storage.next_sequence_number(spark, _log_folder(settings)) or 1
    _file_counts(lines, staged).write.mode("append").parquet(
        storage.join(_log_folder(settings), f"run_no={run_no}")
    )
    move_to_archive(spark, landed_uris, settings, f"run{run_no}")
    return len(landed_uris)


def move_to_archive(
    spark: SparkSession, uris: list[str], settings: FeedSettings, label: str
) -> None:
    """Move the landed files that still exist to the archive, preserving their date folders."""
    landing_path = storage.qualify_path(spark, settings.input_path)
    targets = {
        unquote(uri): storage.join(
            settings.archive_path, storage.relative_path(uri, landing_path)
        )
        for uri in uris
    }
    targets = {
        source: targets[source]
        for source in storage.find_existing_paths(spark, targets)
    }
    existing_targets = storage.prepare_targets(spark, targets.values())

    def move_file(source: str) -> None:
        if targets[source] in existing_targets:
            # Avoid overwriting the earlier upload when the producer reuses a file name.
            storage.move(spark, source, f"{targets[source]}.{label}")
        else:
            storage.rename(spark, source, targets[source])

    storage.parallel_for_each(targets, move_file)


def find_skipped_files(
    spark: SparkSession, settings: FeedSettings, landed_by: float
) -> tuple[list[str], list[str]]:
    """Return the URIs of files that appear in no micro-batch: empty files, and files that reuse an earlier name.

    Files newer than ``landed_by``, in epoch seconds, are excluded because they may still be being written.
    """
    landing_path = storage.qualify_path(spark, settings.input_path)
    files = jsonl.FeedFiles.landed(spark, [landing_path], settings.file_pattern)
    empty_uris, reused_uris = [], []
    for uri in set(files.lines_and_uris()[1]):
        _, size, modified_ms = storage.stat_file(spark, unquote(uri))
        archived_path = storage.join(
            settings.archive_path, storage.relative_path(uri, landing_path)
        )
        if modified_ms <= landed_by * 1000 and (
            size == 0 or storage.exists(spark, archived_path)
        ):
            (reused_uris if size else empty_uris).append(uri)
    return empty_uris, reused_uris


def archive_log(spark: SparkSession, settings: FeedSettings) -> DataFrame:
    """Return one row per archived file, with its counts of lines, rows read and rows that passed moderation.

    A file left behind by an interrupted run is listed under the run that moved it.
    """
    folder = _log_folder(settings)
    entries = spark.read.schema(_LOG_SCHEMA).load(
        [folder] if storage.exists(spark, folder) else [], "parquet"
    )
    latest = F.max(struct("run_no", "line_count", "rows_read", "rows_passed")).alias(
        "last"
    )
    return (
        entries.groupBy(UPLOAD_DATE, "file_name", "landed_at")
        .agg(latest)
        .select(UPLOAD_DATE, "file_name", "last.*")
    )


def _log_folder(settings: FeedSettings) -> str:
    return storage.join(settings.output_path, "archive_log")


def _file_counts(lines: DataFrame, staged: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(SOURCE_FILE).agg(count("*").alias("line_count"))
    row_counts = staged.groupBy(SOURCE_FILE).agg(
        count("*").alias("rows_read"), count_if(passed()).alias("rows_passed")
    )
    return line_counts.join(row_counts, SOURCE_FILE, "left").select(
        jsonl.folder_date().alias(UPLOAD_DATE),
        jsonl.file_name().alias("file_name"),
        col(SOURCE_FILE)["modified"].alias("landed_at"),
        "line_count",
        *(coalesce(name, lit(0)).alias(name) for name in ("rows_read", "rows_passed")),
    )
