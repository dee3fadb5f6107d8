"""Read a feed's JSON Lines files from a single folder or from a landing zone with one folder per upload date."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
)

from reviewsieve.feed import SOURCE_FILE, UPLOAD_DATE
from reviewsieve.functions.lenient_json import parse_records_sql
from reviewsieve.sources import hidden_files, storage
from reviewsieve.sources.hidden_files import is_hidden
from reviewsieve.sources.schema import RecordSchema

FEED_FILE_GLOB = "*.jsonl"

_DATE_FOLDER_PATTERN = rf"(?:{UPLOAD_DATE}=)?(\d{{4}}-\d\d-\d\d)"
# Matches the folders Spark traverses. Others, such as ``_temporary``, contain a writer's uncommitted output.
_VISIBLE_FOLDER_GLOB = "{[!_.]*,_*=*}"


@dataclass(frozen=True)
class FeedFiles:
    """A batch of input files: ``paths`` for Spark to list, plus the ``hidden`` files that its listing would skip."""

    spark: SparkSession
    paths: list[str]
    options: dict[str, str]
    hidden: list[str]

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, file_glob: str = FEED_FILE_GLOB
    ) -> FeedFiles:
        """Create a batch from a single file, or from the files directly inside a folder that match ``file_glob``."""
        if not storage.is_folder(spark, path):
            return (
                cls(spark, [], {}, [path])
                if is_hidden(path)
                else cls(spark, [path], {}, [])
            )
        paths = [path]
        if storage.matches_any(spark, storage.join(_escape_glob(path), "*", "*")):
            # Partition discovery would also read some subfolders, so list the files explicitly.
            matches = storage.glob_paths(
                spark, storage.join(_escape_glob(path), file_glob)
            )
            paths = [
                match
                for match in matches
                if not (is_hidden(match) or storage.is_folder(spark, match))
            ]
        return cls(
            spark,
            paths,
            {"pathGlobFilter": file_glob},
            list_hidden_files(spark, [path], file_glob),
        )

    @classmethod
    def landed(
        cls, spark: SparkSession, folders: list[str], file_glob: str = FEED_FILE_GLOB
    ) -> FeedFiles:
        """Create a batch from the matching files at any depth in the given upload date folders."""
        options = {"pathGlobFilter": file_glob, "recursiveFileLookup": "true"}
        return cls(
            spark,
            folders,
            options,
            list_hidden_files(spark, folders, file_glob, nested=True),
        )

    def listing(self) -> DataFrame:
        """Return the ``source_file`` of each non-empty file without opening it."""
        visible_df = self._load(self.spark.read.format("binaryFile")).select(
            source_file()
        )
        return (
            visible_df.union(hidden_files.listing(self.spark, self.hidden))
            if self.hidden
            else visible_df
        )

    def lines(self) -> DataFrame:
        """Return every raw ``line``, including blank lines, with its ``source_file``."""
        return self._with_hidden(self._load(_line_reader(self.spark)))

    def lines_and_uris(self) -> tuple[DataFrame, list[str]]:
        """Return ``lines`` and the URIs of exactly the files it reads, including empty files."""
        visible_df = self._load(_line_reader(self.spark))
        hidden_uris = [storage.stat_file(self.spark, path)[0] for path in self.hidden]
        return self._with_hidden(visible_df), [*visible_df.inputFiles(), *hidden_uris]

    def _with_hidden(self, visible_df: DataFrame) -> DataFrame:
        lines_df = visible_df.select("line", source_file())
        return (
            lines_df.union(hidden_files.read_lines(self.spark, self.hidden))
            if self.hidden
            else lines_df
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        with storage.limit_listing_parallelism(self.spark):
            return reader.options(**self.options).load(
                [_escape_glob(path) for path in self.paths]
            )


def read_feed(
    spark: SparkSession,
    path: str,
    schema: RecordSchema,
    file_glob: str = FEED_FILE_GLOB,
) -> DataFrame:
    """Read records from a single file, or from the files directly inside a folder that match ``file_glob``.

    Columns and types come from ``schema`` and are never inferred. Malformed input never fails the read. Blank lines
    are skipped, a top-level array is exploded into one row per element, and undeclared keys are ignored.
    """
    return parse_lines(FeedFiles.at(spark, path, file_glob).lines(), schema)


def read_upload_folders(
    spark: SparkSession,
    folders: list[str],
    schema: RecordSchema,
    file_glob: str = FEED_FILE_GLOB,
) -> DataFrame:
    """Read several date folders like ``read_feed``, deriving each row's ``upload_date`` from its folder."""
    return parse_lines(
        FeedFiles.landed(spark, folders, file_glob).lines(),
        schema,
        folder_date().alias(UPLOAD_DATE),
    )


def parse_lines(
    lines_df: DataFrame, schema: RecordSchema, *passthrough_cols: Column | str
) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame into records, appending ``passthrough_cols``."""
    return lines_df.select(
        inline(expr(parse_records_sql("line", schema.struct))), *passthrough_cols
    )


def list_hidden_files(
    spark: SparkSession, folders: list[str], file_glob: str, nested: bool = False
) -> list[str]:
    """List the matching files in ``folders`` that Spark skips because they are named like marker files.

    With ``nested``, also search every subfolder that Spark's recursive listing would visit.
    """

    def iter_depth_globs(folder: str) -> Iterator[str]:
        folder_glob = _escape_glob(folder)
        yield folder_glob
        while nested and storage.matches_any(
            spark, storage.join(folder_glob, _VISIBLE_FOLDER_GLOB, "*")
        ):
            folder_glob = storage.join(folder_glob, _VISIBLE_FOLDER_GLOB)
            yield folder_glob

    def glob_hidden(folder_glob: str, pattern: str) -> list[str]:
        return [
            path
            for path in storage.glob_paths(spark, storage.join(folder_glob, pattern))
            if is_hidden(path)
        ]

    folder_globs = (
        glob
        for folder in folders
        for glob in iter_depth_globs(folder)
        if glob_hidden(glob, "[_.]*")
    )
    hidden_paths = (
        path for glob in folder_globs for path in glob_hidden(glob, file_glob)
    )
    return [path for path in hidden_paths if not storage.is_folder(spark, path)]


def list_upload_folders(spark: SparkSession, landing_path: str) -> dict[str, date]:
    """Map each landing zone folder, named like ``2024-06-01`` or ``upload_date=2024-06-01``, to its upload date."""
    folder_dates = {}
    for name in storage.list_names(spark, landing_path):
        if date_match := re.fullmatch(_DATE_FOLDER_PATTERN, name):
            with suppress(ValueError):
                folder_dates[storage.join(landing_path, name)] = date.fromisoformat(
                    date_match[1]
                )
    return folder_dates


def list_lookback_folders(
    spark: SparkSession, landing_path: str, as_of: date, lookback_days: int
) -> list[str]:
    """List the folders for the ``lookback_days`` calendar days through ``as_of``, skipping days without uploads."""
    start_date = as_of - timedelta(days=lookback_days - 1)
    return [
        folder
        for folder, day in list_upload_folders(spark, landing_path).items()
        if start_date <= day <= as_of
    ]


def source_file() -> Column:
    """Return a struct of the input file's ``uri``, ``size`` and ``modified`` time, which identifies an upload."""
    fields = {"uri": "path", "size": "size", "modified": "modification_time"}
    return struct(
        *(
            col(f"_metadata.file_{suffix}").alias(name)
            for name, suffix in fields.items()
        )
    ).alias(SOURCE_FILE)


def folder_date() -> Column:
    """Extract the date from the innermost date folder in a row's ``source_file`` URI."""
    return regexp_extract(
        col(SOURCE_FILE)["uri"], f".*/{_DATE_FOLDER_PATTERN}/", 1
    ).try_cast("date")


def file_name() -> Column:
    """Extract the URL-decoded name of a row's ``source_file``. Plus signs are preserved, not decoded as spaces."""
    return url_decode(
        replace(substring_index(col(SOURCE_FILE)["uri"], "/", -1), lit("+"), lit("%2B"))
    )


def _line_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("text").schema("line string").option("lineSep", "\n")


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
