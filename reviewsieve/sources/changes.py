"""All-or-nothing, file-level transactions across the Parquet directories of one output.

New files are written once to the staging directory ``<output>/pending``. Writing a small plan file then commits the
transaction, which is applied by this run or recovered by the next: replaced files are archived in
``<output>/replaced`` and staged files are renamed into place. Files from earlier runs are never deleted.

A transaction can span multiple root directories, even on different file systems. Each root has its own ``pending``
and ``replaced``, so files never move between roots. A single plan under the output commits all of them.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from reviewsieve.functions.json_values import sql_text
from reviewsieve.sources import storage

FILE = "_file"
FILE_ID = "_file_id"
POSITION = "_position"
_FILE_ID_EXPR = f"xxhash64(substring_index({FILE}, '/', -2))"

# Contents of a transaction directory, in write order.
_NEW, _PLAN, _DONE = "new", "plan.json", "done"


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's file path and physical position, which distinguishes even duplicate rows.

    The position stores a hash of the file path to keep joins on it cheap.
    """
    position = struct(
        "_metadata.row_index", xxhash64("_metadata.file_path").alias("file")
    )
    return df.withColumns({FILE: col("_metadata.file_path"), POSITION: position})


def in_files(files: Collection[str], column: str = FILE) -> Column:
    """Build a file-pruning predicate for a ``with_position`` DataFrame, so Spark only opens ``files``."""
    return (
        expr(f"{column} IN ({', '.join(map(sql_text, files))})")
        if files
        else lit(False)
    )


def file_id() -> Column:
    """Return a 64-bit hash of the file's name and parent directory name, which is stable when moved out of staging."""
    return expr(_FILE_ID_EXPR).alias(FILE_ID)


def has_file_id(file_ids: Collection[int]) -> Column:
    """Build a predicate like ``in_files`` that matches on ``file_id``."""
    ids_sql = ", ".join(f"{value}L" for value in file_ids)
    return expr(f"{_FILE_ID_EXPR} IN ({ids_sql})") if file_ids else lit(False)


def collect_file_paths(df: DataFrame) -> list[str]:
    return [row[0] for row in df.select(FILE).distinct().collect()]


class Transaction:
    """Context manager that stages changes and commits them on exit, or aborts if the block raises.

    Only one job may write to an output at a time. Every ``root`` parameter defaults to the output directory.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        recover(spark, output)
        self.spark = spark
        self.output = output
        self._folders: dict[str, storage.ManagedFolder] = {}
        self._retired: dict[str, list[str]] = defaultdict(list)
        self._afterwards: list[Callable[[], None]] = []
        self._own = self._folder(output)

    def path(self, *segments: str, root: str | None = None) -> str:
        """Return the staging path for files that will be committed to ``<root>/<segments>``."""
        return self._folder(root or self.output).path(_NEW, *segments)

    def retire(self, files: Collection[str], root: str | None = None) -> None:
        root = root or self.output
        qualified_root = storage.qualify_path(self.spark, root)
        self._folder(root)
        self._retired[root] += (
            storage.relative_path(file, qualified_root) for file in files
        )

    def take_out(
        self, stored_df: DataFrame, deletes_df: DataFrame, root: str | None = None
    ) -> DataFrame:
        """Mark the files containing ``deletes_df`` as replaced and return their remaining rows for rewriting.

        Both DataFrames must have the columns added by ``with_position``.
        """
        files = collect_file_paths(deletes_df)
        self.retire(files, root)
        remaining_df = stored_df.filter(in_files(files)).join(
            deletes_df.select(POSITION), POSITION, "left_anti"
        )
        return remaining_df.select(*stored_df.columns)

    def then(self, callback: Callable[[], None]) -> Transaction:
        """Register a post-commit callback, which runs once the files are in place."""
        self._afterwards.append(callback)
        return self

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            other_roots = [
                (
                    storage.qualify_path(self.spark, root),
                    folder.name,
                    self._retired[root],
                )
                for root, folder in self._folders.items()
                if root != self.output
            ]
            plan = {"retired": self._retired[self.output], "elsewhere": other_roots}
            storage.write_document(self.spark, self._own.path(_PLAN), json.dumps(plan))
            _retire_files(self.spark, self.output, self._own.name, plan["retired"])
            self._move_in()
            self._complete_elsewhere(other_roots)
            storage.write_document(self.spark, self._own.path(_DONE))
        for folder in self._folders.values():
            folder.remove()
        for callback in () if exc_type else self._afterwards:
            callback()

    def _folder(self, root: str) -> storage.ManagedFolder:
        if root not in self._folders:
            self._folders[root] = storage.ManagedFolder(
                self.spark, storage.join(root, "pending"), "change"
            )
        return self._folders[root]

    def _move_in(self) -> None:
        _merge_directories(self.spark, self.path(), self.output)

    def _complete_elsewhere(self, root_plans: list[tuple[str, str, list[str]]]) -> None:
        for root_plan in root_plans:
            _complete_transaction(self.spark, *root_plan)


def list_interrupted_transactions(spark: SparkSession, output: str) -> list[str]:
    """Return the IDs of transactions that were committed but not fully applied."""
    pending_path = storage.join(output, "pending")

    def has_file(txn_id: str, name: str) -> bool:
        return storage.exists(spark, storage.join(pending_path, txn_id, name))

    return [
        txn_id
        for txn_id in storage.list_names(spark, pending_path)
        if has_file(txn_id, _PLAN) and not has_file(txn_id, _DONE)
    ]


def recover(spark: SparkSession, output: str) -> None:
    """Roll forward interrupted transactions. Staged files are moved into place, leaving no copies behind.

    Recovery is idempotent: each rename removes its source, so a retry skips the renames already completed.
    """
    for txn_id in list_interrupted_transactions(spark, output):
        folder = storage.join(output, "pending", txn_id)
        plan = json.loads(storage.read_text_file(spark, storage.join(folder, _PLAN)))
        for root_plan in [(output, txn_id, plan["retired"]), *plan["elsewhere"]]:
            _complete_transaction(spark, *root_plan)
        storage.write_document(spark, storage.join(folder, _DONE))


def _complete_transaction(
    spark: SparkSession, root: str, txn_id: str, replaced_files: list[str]
) -> None:
    """Apply a transaction to one root. Raise if its staging directory is missing, as it may only be unreachable."""
    folder = storage.join(root, "pending", txn_id)
    if not storage.exists(spark, folder):
        raise FileNotFoundError(
            f"{folder} holds part of an unfinished change, but cannot be found"
        )
    _retire_files(spark, root, txn_id, replaced_files)
    _merge_directories(spark, storage.join(folder, _NEW), root)


def _retire_files(
    spark: SparkSession, output: str, txn_id: str, files: list[str]
) -> None:
    """Archive replaced files. Fully replaced partition directories are moved too, so later reads need not list them."""
    names_by_folder: dict[str, set[str]] = {}
    for file in files:
        folder, _, name = file.rpartition("/")
        names_by_folder.setdefault(folder, set()).add(name)

    archive_path = storage.join(output, "replaced", txn_id)
    folders_in_archive = set()
    for parent in {folder.rpartition("/")[0] for folder in names_by_folder}:
        storage.make_folder(spark, storage.join(archive_path, parent))
        folders_in_archive.update(
            storage.join(parent, name)
            for name in storage.list_names(spark, storage.join(archive_path, parent))
        )

    def archive_files(folder: str) -> None:
        source = storage.join(output, folder)
        target = storage.join(archive_path, folder)
        existing = set(storage.list_names(spark, source))
        if (
            existing
            and existing <= names_by_folder[folder]
            and "=" in folder
            and folder not in folders_in_archive
        ):
            storage.rename(spark, source, target)
        else:
            for name in existing & names_by_folder[folder]:
                storage.move(
                    spark, storage.join(source, name), storage.join(target, name)
                )

    storage.parallel_for_each(names_by_folder, archive_files)


def _merge_directories(spark: SparkSession, source: str, target: str) -> None:
    """Recursively merge ``source`` into ``target``. Spark file names are unique, so only directories can collide."""

    def move_entry(name: str) -> None:
        source_path = storage.join(source, name)
        target_path = storage.join(target, name)
        (_merge_directories if storage.exists(spark, target_path) else storage.rename)(
            spark, source_path, target_path
        )

    storage.parallel_for_each(storage.list_names(spark, source), move_entry)
