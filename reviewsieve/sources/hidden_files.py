"""Read files whose names start with ``_`` or ``.``, which Spark skips as marker files.

Executors read the files in byte-range splits through Arrow's file systems. Each line belongs to the split in which
it starts. Compressed files are not splittable, so the first split streams the whole file.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import re
import sys
from collections.abc import Iterator, Sequence
from posixpath import splitext

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    timestamp_millis,
    unix_millis,
)

from reviewsieve.feed import SOURCE_FILE, SOURCE_FILE_TYPE
from reviewsieve.functions.columns import union_all
from reviewsieve.sources import storage
from reviewsieve.sources.changes import Transaction

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = f"line string, {SOURCE_FILE} {SOURCE_FILE_TYPE}"
SPLIT_BYTES = 128 * 1024**2

_BLOCK_BYTES = 4 * 1024**2
# Compressed file extensions: those Arrow can decompress, and those with Hadoop-specific framing.
_ARROW_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")
# Marker, metadata and temporary files that Hadoop and Spark write alongside data files.
_MARKER_FILE_PATTERN = (
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\..*\.crc|.*\._COPYING_"
)


def is_hidden(path: str) -> bool:
    """Return whether Spark would skip this file even though it is not a marker file."""
    name = path.rpartition("/")[2]
    return (
        name.startswith((".", "_"))
        and not (name[0] == "_" and "=" in name)
        and not re.fullmatch(_MARKER_FILE_PATTERN, name)
    )


def listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row of ``source_file`` metadata per path."""
    file_stats = pa.table(
        list(zip(*(storage.stat_file(spark, path) for path in paths))),
        ["uri", "size", "millis"],
    )
    source_file = struct("uri", "size", timestamp_millis("millis").alias("modified"))
    return spark.createDataFrame(file_stats).select(source_file.alias(SOURCE_FILE))


def read_lines(
    spark: SparkSession, paths: Sequence[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each ``line`` with its ``source_file``. All paths must be on the same file system."""
    file_stats = [storage.stat_file(spark, path) for path in paths]
    if any(path.endswith(_HADOOP_CODECS) for path in paths) or not _is_arrow_accessible(
        file_stats[0][0]
    ):
        return union_all(_read_via_copy(spark, path) for path in paths)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch[SOURCE_FILE], batch["start"].to_pylist()):
                for lines in _iter_line_batches(
                    file["uri"].as_py(),
                    start,
                    min(start + split_bytes, file["size"].as_py()),
                ):
                    yield pa.record_batch(
                        {"line": lines, SOURCE_FILE: pa.repeat(file, len(lines))}
                    )

    split_offsets = explode(
        sequence(lit(0), col(SOURCE_FILE)["size"], lit(split_bytes))
    ).alias("start")
    num_partitions = sum(size for _, size, _ in file_stats) // split_bytes + 1
    splits_df = (
        listing(spark, paths)
        .select("*", split_offsets)
        .repartition(num_partitions, SOURCE_FILE, "start")
    )
    lines_df = splits_df.mapInArrow(
        read_splits, f"line binary, {SOURCE_FILE} {SOURCE_FILE_TYPE}"
    )
    return lines_df.withColumn("line", col("line").cast("string"))


class HiddenFileMirror:
    """A Parquet copy of hidden files' lines under ``path``, for streams and catalog tables that list files themselves.

    Each upload has its own partition, which is written once and committed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.path = storage.join(folder, "lines")

    def add(self, paths: Sequence[str]) -> list[str]:
        """Mirror any new files and return the ``upload`` partition value for each path."""
        paths_by_upload_id = {
            _upload_id(*storage.stat_file(self._spark, path)): path for path in paths
        }
        storage.make_folder(self._spark, self.path)
        if paths_by_upload_id:
            with Transaction(self._spark, self._folder) as txn:
                existing_ids = {
                    name.removeprefix("upload=")
                    for name in storage.list_names(self._spark, self.path)
                }
                if new_paths := [
                    path
                    for upload_id, path in paths_by_upload_id.items()
                    if upload_id not in existing_ids
                ]:
                    lines_df = read_lines(self._spark, new_paths).withColumn(
                        "upload", _upload_id_column(col(SOURCE_FILE))
                    )
                    lines_df.write.partitionBy("upload").parquet(txn.path("lines"))
        return list(paths_by_upload_id)


def _upload_id(uri: str, size: int, modified_ms: int) -> str:
    return hashlib.sha256(f"{uri} {size} {modified_ms}".encode()).hexdigest()


def _upload_id_column(file: Column) -> Column:
    return sha2(
        concat_ws(" ", file["uri"], file["size"], unix_millis(file["modified"])), 256
    )


def _iter_line_batches(uri: str, start: int, stop: int) -> Iterator[list[bytes]]:
    codec = _ARROW_CODECS.get(splitext(uri)[1])
    if codec and start:
        return
    for index, block in enumerate(
        _iter_decompressed_blocks(uri, codec)
        if codec
        else _iter_blocks(uri, start, stop)
    ):
        yield block.removeprefix(
            b"" if start or index else codecs.BOM_UTF8
        ).removesuffix(b"\n").split(b"\n")


def _iter_blocks(uri: str, start: int, stop: int) -> Iterator[bytes]:
    fs, path = _arrow_location(uri)
    with io.BufferedReader(fs.open_input_file(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while (position := file.tell()) < stop:
            block = file.read(min(_BLOCK_BYTES, stop - position))
            if not block:
                raise EOFError(f"{uri} has become shorter since it was listed")
            yield _extend_to_line_end(block, file)


def _iter_decompressed_blocks(uri: str, codec: str) -> Iterator[bytes]:
    fs, path = _arrow_location(uri)
    with io.BufferedReader(fs.open_input_stream(path, compression=codec)) as file:
        while block := file.read(_BLOCK_BYTES):
            yield _extend_to_line_end(block, file)


def _extend_to_line_end(block: bytes, file: io.BufferedReader) -> bytes:
    return block if block.endswith(b"\n") else block + file.readline()


def _arrow_location(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _is_arrow_accessible(uri: str) -> bool:
    try:
        fs, path = _arrow_location(uri)
        return fs.get_file_info(path).is_file
    except (pa.ArrowException, OSError, ValueError):
        return False


def _read_via_copy(spark: SparkSession, path: str) -> DataFrame:
    """Read a non-hidden copy of the file, as a fallback for file systems and codecs that only Hadoop supports."""
    temp_path = storage.ScratchSpace(spark, "hidden").path("lines" + splitext(path)[1])
    storage.copy_file(spark, path, temp_path)
    lines_df = spark.read.schema("line string").text(temp_path, lineSep="\n")
    return lines_df.withColumn(SOURCE_FILE, listing(spark, [path]).scalar())
