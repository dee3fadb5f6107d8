"""A restaurant summary that is refreshed incrementally instead of being fully recomputed."""

from __future__ import annotations

import json
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when
from pyspark.sql.types import StructType

from reviewsieve.feed import MAX_AGE_YEARS, REVIEW_ROLES, ColumnRoles
from reviewsieve.functions.columns import empty_dataframe, row_hash, union_all
from reviewsieve.functions.dates import years_before
from reviewsieve.operators.summary import METRIC_COLUMNS, metrics_from_totals
from reviewsieve.operators.takedowns import CUTOFF, get_takedown_cutoffs
from reviewsieve.operators.tallies import (
    build_histograms,
    share_of,
    build_deltas,
    explode_histograms,
)
from reviewsieve.operators.versions import join_on_key, latest_per_key, version_struct
from reviewsieve.sources import storage
from reviewsieve.sources.buckets import (
    KEY,
    KEY_BLOCK,
    bucket_count,
    rows_for_keys,
    write_bucketed,
)
from reviewsieve.sources.partitions import full_write_parallelism

# On-disk size, including text. Every refresh scans each bucket's narrow columns in a single task.
BYTES_PER_BUCKET = 1024**3

# False for takedown tombstones. It is the last column, so a tombstone loses every tie.
_SHOWN = "_shown"


class _GenerationMetadata(NamedTuple):
    """Commit marker contents for a refresh or compaction. ``size`` is the total bytes of all versions in use."""

    number: int
    as_of: str
    buckets: int
    summary_columns: str
    size: int = 0


class RunningSummary:
    """A summary of the latest version of every review, with the state needed to refresh it incrementally.

    Each refresh writes a new generation under ``folder`` and leaves earlier ones unchanged:

    * ``versions``: only the versions that became current in this generation, bucketed by key. Narrow columns hold each
      version's contribution to the summary (``share``) and that of the version it superseded (``replaced``);
    * ``summary``: one row per entity, with its metrics and the daily histogram they are derived from;
    * ``current``, every ``fold_every`` generations: a compacted snapshot of the latest version of every key, after
      which earlier generations are never read again. Its bucket count is based on the total size of the versions, and
      it is written early once they need twice their current number of buckets.

    A refresh looks up the batch's keys in their buckets, so the stored versions are neither shuffled nor regrouped.
    Text is read only from row groups where a different version has the same timestamp. New contributions are added to
    their entities' histograms, superseded ones are subtracted, and days past the age limit are dropped. All other
    entities are carried over. A generation is committed once its marker is written; a refresh interrupted before that
    is redone on retry.

    A takedown is stored as a tombstone: a version timestamped at its cutoff, with no contribution. It retracts the
    version it replaces, takes precedence over covered versions whenever they arrive, and is superseded by a later edit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        years: int = MAX_AGE_YEARS,
        roles: ColumnRoles = REVIEW_ROLES,
        fold_every: int = 50,
        bytes_per_bucket: int = BYTES_PER_BUCKET,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType([*schema]).add(_SHOWN, "boolean")
        self._years = years
        self._roles = roles
        self._fold_every = fold_every
        self._bytes_per_bucket = bytes_per_bucket
        self._key = struct(*roles.key).alias(KEY)

    def refresh(
        self, changes_df: DataFrame, as_of: date, takedowns_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply new and edited reviews and takedown requests, advance to ``as_of``, and return the summary.

        Versions that are not newer than the current one are ignored, so reapplying a batch is idempotent. The result
        is the same whether a takedown arrives before, with or after the versions it covers.
        """
        batch_df = changes_df.withColumn(_SHOWN, lit(True)).select(*self._schema.names)
        if takedowns_df is not None:
            batch_df = union_all(
                [batch_df, self._hiding(takedowns_df)], allow_missing=True
            )
        last_commit = self._last()
        incoming_df = latest_per_key(batch_df, self._roles)
        if last_commit and as_of < date.fromisoformat(last_commit.as_of):
            raise ValueError(
                f"the summary has moved past {as_of} and no longer holds that day's oldest reviews"
            )
        generation, num_buckets, total_bytes = (
            (last_commit.number + 1, last_commit.buckets, last_commit.size)
            if last_commit
            else (0, self._buckets_for(0), 0)
        )
        with storage.ScratchSpace(self._spark) as scratch, full_write_parallelism(
            self._spark
        ):
            newer_df = (
                self._advancing(incoming_df, last_commit, scratch)
                if last_commit
                else self._as_stored(incoming_df, generation)
            )
            write_bucketed(
                newer_df,
                self._path("versions", generation),
                num_buckets,
                "overwrite",
                shelved=True,
            )
            accepted_df = self._read_versions([self._path("versions", generation)])
            histograms_df = self._entities(accepted_df, last_commit, as_of)
            summary_df = histograms_df.select(
                "*", *metrics_from_totals(as_of, histograms_df)
            )
            summary_df.write.mode("overwrite").parquet(
                self._path("summary", generation)
            )

        total_bytes += storage.estimated_bytes(accepted_df)
        metadata = _GenerationMetadata(
            generation,
            as_of.isoformat(),
            num_buckets,
            summary_df.schema.toNullable().toDDL(),
            total_bytes,
        )
        storage.write_document(
            self._spark,
            self._path("complete", generation),
            json.dumps(metadata._asdict()),
        )
        if (generation + 1) % self._fold_every == 0 or self._buckets_for(
            total_bytes
        ) >= 2 * num_buckets:
            self._fold(metadata)
        return self.read()

    def read(self) -> DataFrame:
        """Return the summary from the last committed refresh."""
        if last_commit := self._last():
            summary_df = self._summary(last_commit)
        else:
            histograms_df = self._entities(self._no_versions, None, date.max)
            summary_df = histograms_df.select(
                "*", *metrics_from_totals(date.max, histograms_df)
            )
        return summary_df.select(
            col("entity").alias(self._roles.entity), *METRIC_COLUMNS
        )

    def as_of(self) -> date | None:
        """Return the processing date of the last committed refresh, or None if there is none."""
        last_commit = self._last()
        return last_commit and date.fromisoformat(last_commit.as_of)

    def _hiding(self, requests_df: DataFrame) -> DataFrame:
        key, time_col = self._roles.key, self._roles.time
        if time_col in key:
            raise ValueError(
                f"takedowns need {time_col} to order the versions of a key, but it is part of the key"
            )
        cutoffs_df = get_takedown_cutoffs(
            requests_df, StructType([self._schema[name] for name in key])
        )
        return cutoffs_df.withColumnRenamed(CUTOFF, time_col).withColumn(
            _SHOWN, lit(False)
        )

    def _advancing(
        self,
        incoming_df: DataFrame,
        last_commit: _GenerationMetadata,
        scratch: storage.ScratchSpace,
    ) -> DataFrame:
        """Return the incoming versions that are newer than their key's current version, in the storage schema."""
        time_col = self._roles.time
        folders = self._version_folders(last_commit)
        incoming_df = incoming_df.select("*", self._key)
        old_version = col("old")
        new_time = struct(time_col)
        old_time = struct(old_version[time_col].alias(time_col))
        needs_tiebreak = (
            old_version.isNotNull()
            & (new_time == old_time)
            & (old_version["digest"] != row_hash(*self._schema.names))
        )
        with rows_for_keys(
            incoming_df, folders, self._no_versions.schema, last_commit.buckets
        ) as stored_df:
            version_metadata = struct(
                "generation", time_col, "digest", "share", KEY_BLOCK
            )
            current_df = stored_df.groupBy(KEY).agg(
                F.max(version_metadata).alias("old")
            )
            joined_df = incoming_df.join(current_df, KEY, "left").withColumn(
                "tied", needs_tiebreak
            )
            candidates_df, metrics = scratch.save_and_measure(
                joined_df.filter(
                    old_version.isNull() | (new_time > old_time) | col("tied")
                ),
                shelves=collect_set(when(col("tied"), old_version[KEY_BLOCK])),
            )

        newer_df = candidates_df.filter(~col("tied"))
        if metrics["shelves"]:
            version = version_struct(self._schema.names, self._roles)
            pruned_df = self._read_versions(folders).filter(
                f"{KEY_BLOCK} IN ({', '.join(map(str, metrics['shelves']))})"
            )
            ties_df = candidates_df.filter("tied").withColumn(
                "generation", old_version["generation"]
            )
            tiebreak_df = ties_df.join(
                pruned_df.select(KEY, "generation", version.alias("rival")),
                [KEY, "generation"],
            )
            newer_df = newer_df.union(
                tiebreak_df.filter(version > col("rival")).select(
                    *candidates_df.columns
                )
            )
        return self._as_stored(newer_df, last_commit.number + 1, old_version["share"])

    def _entities(
        self,
        accepted_df: DataFrame,
        last_commit: _GenerationMetadata | None,
        as_of: date,
    ) -> DataFrame:
        """Return every entity's histogram after applying ``accepted_df``. Only affected histograms are rebuilt."""
        cutoff_date = years_before(as_of, self._years)
        deltas_df = build_deltas(accepted_df, "share", "replaced").filter(
            col("day") >= cutoff_date
        )
        if not last_commit:
            return build_histograms(deltas_df)

        previous_df = self._summary(last_commit).drop(*METRIC_COLUMNS)
        has_expired_days = col("first_day") < cutoff_date
        changed_entities_df = deltas_df.select(
            "entity", lit(True).alias("moved")
        ).distinct()
        flagged_df = join_on_key(previous_df, changed_entities_df, ["entity"], "left")
        needs_rebuild = has_expired_days | col("moved").isNotNull()
        unexpired_df = explode_histograms(flagged_df.filter(needs_rebuild)).filter(
            col("day") >= cutoff_date
        )
        return union_all(
            [
                flagged_df.filter(~needs_rebuild).drop("moved"),
                build_histograms(union_all([unexpired_df, deltas_df])),
            ]
        )

    def _as_stored(
        self,
        df: DataFrame,
        generation: int,
        replaced_contribution: Column | None = None,
    ) -> DataFrame:
        contribution = share_of(self._roles)
        return df.select(
            *self._schema.names,
            self._key,
            lit(generation).alias("generation"),
            row_hash(*self._schema.names).alias("digest"),
            when(col(_SHOWN), contribution).alias("share"),
            (
                when(lit(False), contribution)
                if replaced_contribution is None
                else replaced_contribution
            ).alias("replaced"),
        )

    def _fold(self, last_commit: _GenerationMetadata) -> None:
        versions_df = self._read_versions(self._version_folders(last_commit)).select(
            *self._schema.names
        )
        snapshot_df = self._as_stored(
            latest_per_key(versions_df, self._roles), last_commit.number
        )
        folder = self._path("current", last_commit.number)
        num_buckets = max(last_commit.buckets, self._buckets_for(last_commit.size))
        write_bucketed(snapshot_df, folder, num_buckets, "overwrite", shelved=True)
        metadata = last_commit._replace(
            buckets=num_buckets,
            size=storage.estimated_bytes(self._read_versions([folder])),
        )
        storage.write_document(
            self._spark,
            self._path("folded", last_commit.number),
            json.dumps(metadata._asdict()),
        )

    def _buckets_for(self, total_bytes: int) -> int:
        return bucket_count(self._spark, total_bytes, self._bytes_per_bucket)

    def _version_folders(self, last_commit: _GenerationMetadata) -> list[str]:
        snapshot_generation = (
            storage.next_sequence_number(
                self._spark, storage.join(self._folder, "folded")
            )
            - 1
        )
        incremental_folders = [
            self._path("versions", generation)
            for generation in range(snapshot_generation + 1, last_commit.number + 1)
        ]
        return (
            [self._path("current", snapshot_generation), *incremental_folders]
            if snapshot_generation >= 0
            else incremental_folders
        )

    def _read_versions(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._no_versions.schema).parquet(*folders)

    @cached_property
    def _no_versions(self) -> DataFrame:
        return self._as_stored(
            empty_dataframe(self._spark, self._schema), 0
        ).withColumn(KEY_BLOCK, lit(0))

    def _summary(self, metadata: _GenerationMetadata) -> DataFrame:
        return self._spark.read.schema(metadata.summary_columns).parquet(
            self._path("summary", metadata.number)
        )

    def _last(self) -> _GenerationMetadata | None:
        next_generation = storage.next_sequence_number(
            self._spark, storage.join(self._folder, "complete")
        )
        if not next_generation:
            return None
        snapshot_marker_path = self._path("folded", next_generation - 1)
        metadata_json = (
            storage.read_text_file(self._spark, snapshot_marker_path)
            if storage.exists(self._spark, snapshot_marker_path)
            else ""
        )
        metadata_json = metadata_json or storage.read_text_file(
            self._spark, self._path("complete", next_generation - 1)
        )
        return _GenerationMetadata(**json.loads(metadata_json))

    def _path(self, subfolder: str, generation: int) -> str:
        return storage.join(self._folder, subfolder, str(generation))
