"""File operations and scratch space on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from functools import cache, lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

_CONCURRENT_MOVES = 8
_TASKS_PER_CORE = 2


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex}"


def run_folder(parent: str) -> str:
    """Return a unique path for this run under ``parent``. Names sort by time and parse as a ``run`` partition."""
    return join(
        parent,
        "run=" + unique_name(datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")),
    )


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


@lru_cache(maxsize=64)
def _file_system(context, store: str):
    """Return the Hadoop FileSystem for a scheme and authority. Cached because every JVM call is a round trip."""
    root = _java_class(context._jvm, "org.apache.hadoop.fs.Path")(store + "/")
    return root.getFileSystem(context._jsc.hadoopConfiguration())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    store = re.match(r"([^/:]+:(//[^/]*)?)?", path)[0]
    return _file_system(spark.sparkContext, store), _java_class(
        spark._jvm, "org.apache.hadoop.fs.Path"
    )(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def relative_path(uri: str, folder: str) -> str:
    """Convert a file URI reported by Spark to a path relative to ``folder``, as qualified by ``qualify_path``."""
    path, base_path = (
        re.sub(r"^[^/]*:(//[^/]*)?", "", location)
        for location in (unquote(uri), folder)
    )
    if not path.startswith(base_path.rstrip("/") + "/"):
        raise ValueError(f"{uri} does not lie in {folder}")
    return path.removeprefix(base_path).lstrip("/")


def overlap(spark: SparkSession, folder: str, other: str) -> bool:
    """Return whether two folders are the same or one contains the other."""
    shorter, longer = sorted(
        (join(qualify_path(spark, path), "") for path in (folder, other)), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names directly inside a folder. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def next_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return a folder's highest entry number plus one, or 0 if it has no entries. Older entries may have expired."""
    return max(
        (int(name.rpartition("=")[2]) + 1 for name in list_names(spark, folder)),
        default=0,
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` rather than overwriting an existing target."""
    if exists(spark, target):
        raise FileExistsError(target)
    make_folder(spark, target.rpartition("/")[0])
    rename(spark, source, target)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Like ``move``, but the caller must ensure that the target does not exist and its parent folder does."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source file or folder to its target. Nothing is moved if any target exists or is duplicated."""
    used_paths = prepare_targets(spark, targets.values())
    for target in targets.values():
        if target in used_paths:
            raise FileExistsError(target)
        used_paths.add(target)
    parallel_for_each(targets, lambda source: rename(spark, source, targets[source]))


def prepare_targets(spark: SparkSession, targets: Collection[str]) -> set[str]:
    """Create missing parent folders and return the ``targets`` that exist, skipping the check in new folders."""
    parents = {target.rpartition("/")[0] for target in targets}
    new_folders = {folder for folder in parents if not exists(spark, folder)}
    parallel_for_each(new_folders, lambda folder: make_folder(spark, folder))
    return find_existing_paths(
        spark,
        [target for target in targets if target.rpartition("/")[0] not in new_folders],
    )


def find_existing_paths(spark: SparkSession, paths: Collection[str]) -> set[str]:
    existing_paths = set()

    def add_if_exists(path: str) -> None:
        if exists(spark, path):
            existing_paths.add(path)

    parallel_for_each(paths, add_if_exists)
    return existing_paths


def parallel_for_each[Item](
    items: Collection[Item], action: Callable[[Item], None]
) -> None:
    """Apply ``action`` to each item, using a thread pool for larger batches because object store latency is high."""
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(
            pool.map(action, items)
            if len(items) > _CONCURRENT_MOVES
            else map(action, items)
        )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    (src_fs, src_path), (dst_fs, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_util = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        src_fs, src_path, dst_fs, dst_path, False, spark._jsc.hadoopConfiguration()
    )


def stat_file(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a file's URI, size in bytes and modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        status.getPath().toUri().toASCIIString(),
        status.getLen(),
        status.getModificationTime(),
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file or a schema document, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = join(path.rpartition("/")[0], unique_name(".draft"))
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark tuning settings, without overriding any that are already set on the session."""
    applied_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in applied_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one task per folder."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def balanced_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Balance input partitions by bytes when file sizes vary widely, using a few tasks per core.

    Spark assumes an open cost of 4 MB per file and bin-packs the largest first, so one task gets most of the rows in a
    folder of small files. That skew would carry over to every downstream step that reads these tasks' output.
    """
    min_partitions = str(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": min_partitions,
    }
    return session_defaults(spark, settings)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the cluster names in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reviewsieve-"))
    return context.getCheckpointDir()


class ManagedFolder:
    """A uniquely named folder that this run creates under ``parent``. A run never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = unique_name(label)
        self._folder = join(parent, self.name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._location)

    def path(self, *names: str) -> str:
        return join(self._folder, *names)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class ScratchSpace(ManagedFolder):
    """A temporary folder in the checkpoint directory for intermediate results that must survive executor loss.

    It is deleted when the ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch") -> None:
        super().__init__(spark, get_checkpoint_dir(spark), label)
        self._file_system.deleteOnExit(self._location)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to truncate the lineage and give the planner size statistics for the result."""
        return write_and_read(rows, self.path(unique_name("rows")))

    def save_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and observe aggregate ``metrics`` during the write, avoiding a second job."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return saved_df, observation.get

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self.remove()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on input file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(
            *([folder] if exists(spark, folder) else [])
        )


def write_and_read(
    rows: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``rows`` as Parquet and return the written copy."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
