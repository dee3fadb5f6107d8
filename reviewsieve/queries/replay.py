"""Write the tables in a data folder as job input files, without adding, modifying or dropping rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros

from reviewsieve.feed import RAW_REVIEW_ROLES, UPLOAD_DATE, UPLOADED_AT
from reviewsieve.queries.tables import PROCESSING_DAY, TABLES, load, with_feed_names
from reviewsieve.settings import FeedSettings
from reviewsieve.sources import storage
from reviewsieve.sources.jsonl import list_upload_folders
from reviewsieve.sources.partitions import full_write_parallelism, write_by_day
from reviewsieve.sources.table import CuratedTable
from reviewsieve.sources.word_lists import VERSION_STAMP
from reviewsieve.streaming.files import read_parquet_stream


class ReplayWorkspace:
    """A new scratch folder for a job's landing area, word list and output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.path = storage.ScratchSpace(spark, "replay").path
        self.landing = self.path("landing")
        self.output = self.path("output")
        self.word_list_path = self.path("word_list")
        storage.make_folder(spark, self.landing)

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    def settings(self, **overrides: Any) -> FeedSettings:
        """Return the review feed settings with this workspace's paths. Also writes the word list file."""
        paths = {
            "input_path": self.landing,
            "output_path": self.output,
            "summary_path": self.path("summaries"),
        }
        return FeedSettings(
            word_list_path=self.word_list_file(), as_of=PROCESSING_DAY, **paths
        ).overridden(**overrides)

    def settings_file(self, name: str, config: Mapping[str, Any]) -> str:
        path = self.path("settings", f"{name}.json")
        document = {"config": {"processing_date": str(PROCESSING_DAY), **config}}
        storage.write_document(self.spark, path, json.dumps(document))
        return path

    def word_list_file(self) -> str:
        return self.upload_word_list(self.table("banned_words"))

    def upload_word_list(
        self, lines: DataFrame, start_micros: int | None = None
    ) -> str:
        """Overwrite the word list file with ``lines`` and record the version's start time, if given."""
        lines.write.mode("overwrite").text(self.word_list_path)
        if start_micros is not None:
            storage.write_document(
                self.spark,
                storage.join(self.word_list_path, VERSION_STAMP),
                str(start_micros),
            )
        return self.word_list_path

    def curated_table(self) -> CuratedTable:
        """Create a curated table from ``stored_reviews``."""
        return CuratedTable.create(self.table("stored_reviews"), self.output)

    def curated_feed_table(self) -> CuratedTable:
        """Create a curated table from ``stored_reviews``, using the raw feed's JSON keys as column names."""
        return CuratedTable.create(
            with_feed_names(self.table("stored_reviews")), self.output, RAW_REVIEW_ROLES
        )

    def land_lines(
        self, table_name: str = "review_lines", folder: str | None = None
    ) -> str:
        """Write all of a table's lines to one folder as JSON Lines files."""
        folder = folder or self.landing
        self.table(table_name).select("line").write.mode("append").text(folder)
        self._name_as_jsonl(storage.join(folder, "*.txt"))
        return folder

    def hold_by_date(self) -> PendingUploads:
        """Stage ``review_lines`` as JSON Lines files partitioned by upload date."""
        staging_dir = self.path("outbox")
        write_by_day(
            self.table("review_lines").select("line", UPLOAD_DATE),
            staging_dir,
            UPLOAD_DATE,
            file_format="text",
        )
        self._name_as_jsonl(storage.join(staging_dir, "*", "*.txt"))
        return PendingUploads(self.spark, staging_dir, self.landing)

    def hold_original_files(self) -> PendingUploads:
        """Stage ``review_lines`` as the original source files, partitioned by upload date."""
        self._write_original_files([UPLOAD_DATE], self.path("outbox"))
        return PendingUploads(self.spark, self.path("outbox"), self.landing)

    def land_original_files(self) -> str:
        """Write ``review_lines`` directly to the landing folder, one file per source file name."""
        self._write_original_files([], self.landing)
        return self.landing

    def review_stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.landing, TABLES["reviews"])

    def deliver_reviews(self, num_batches: int = 3) -> Iterator[int]:
        """Land ``reviews`` in upload order, in batches that cover equal time intervals."""
        upload_micros = unix_micros(UPLOADED_AT)
        min_micros, max_micros = (
            self.table("reviews")
            .agg(F.min(upload_micros), F.max(upload_micros))
            .first()
        )
        interval_micros = ((max_micros or 0) - (min_micros or 0)) // num_batches + 1
        return self.deliver_reviews_by(
            floor((upload_micros - (min_micros or 0)) / interval_micros), num_batches
        )

    def deliver_reviews_by(
        self, batch_id_col: Column, num_batches: int
    ) -> Iterator[int]:
        """Land ``reviews`` one batch at a time by ``batch_id_col``, starting at 0, and yield each batch ID."""
        staging_dir = self.path("outbox")
        self.table("reviews").withColumn("step", batch_id_col).write.partitionBy(
            "step"
        ).parquet(staging_dir)
        for batch_id in range(num_batches):
            batch_dir = storage.join(staging_dir, f"step={batch_id}")
            if storage.exists(self.spark, batch_dir):
                storage.move(
                    self.spark, batch_dir, storage.join(self.landing, str(batch_id))
                )
            yield batch_id

    def _name_as_jsonl(self, pattern: str) -> None:
        part_files = storage.glob_paths(self.spark, pattern)
        storage.move_all(
            self.spark,
            {
                part_file: part_file.removesuffix(".txt") + ".jsonl"
                for part_file in part_files
            },
        )

    def _write_original_files(self, partition_cols: list[str], target_dir: str) -> None:
        """Rebuild the source files. A file is a single byte stream, so one task writes it, holding a row at a time."""
        file_cols = [*partition_cols, "file_name"]
        parts_dir = self.path("parts")
        lines = self.table("review_lines").select("line", *file_cols)
        with full_write_parallelism(self.spark):
            lines.repartition(*file_cols).write.option(
                "maxRecordsPerFile", 0
            ).partitionBy(*file_cols).text(parts_dir)
        target_paths = {}
        for part_file in storage.glob_paths(
            self.spark, storage.join(parts_dir, *"*" * len(file_cols), "*.txt")
        ):
            *date_dirs, file_dir = part_file.split("/")[-len(file_cols) - 1 : -1]
            target_paths[part_file] = storage.join(
                target_dir, *date_dirs, unquote(file_dir.removeprefix("file_name="))
            )
        storage.move_all(self.spark, target_paths)


class PendingUploads:
    """Staged date folders that have not been moved to the landing area yet."""

    def __init__(self, spark: SparkSession, staging_dir: str, landing_dir: str) -> None:
        self._spark = spark
        self._outbox = staging_dir
        self._landing = landing_dir

    def land(self, until: date = date.max) -> str:
        """Move folders dated on or before ``until`` to the landing area, naming each ``YYYY-MM-DD``."""
        due_folders = {
            folder: day
            for folder, day in list_upload_folders(self._spark, self._outbox).items()
            if day <= until
        }
        storage.move_all(
            self._spark,
            {
                folder: storage.join(self._landing, str(day))
                for folder, day in due_folders.items()
            },
        )
        return self._landing

    def land_in_steps(self, num_batches: int = 3) -> Iterator[int]:
        """Split the dates evenly into batches and land one batch at a time, oldest first."""
        days = sorted(list_upload_folders(self._spark, self._outbox).values())
        for batch_id in range(num_batches):
            due_days = days[: -(-len(days) * (batch_id + 1) // num_batches)]
            self.land(max(due_days, default=date.min))
            yield batch_id
