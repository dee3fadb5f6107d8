"""Per-feed job settings, loaded from YAML or JSON files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    WORD_RATIO_POLICY,
    MAX_AGE_YEARS,
    RAW_REVIEW_ROLES,
    ModerationPolicy,
    ColumnRoles,
)
from reviewsieve.operators.matching import MergeRule
from reviewsieve.sources import storage
from reviewsieve.sources.jsonl import FEED_FILE_GLOB
from reviewsieve.sources.table import ROWS_PER_FILE

try:
    import yaml
except ImportError:
    yaml = None

SETTINGS_SUFFIXES = (".yaml", ".yml", ".json")

# Mappings from settings file keys to attribute names.
_JOB_KEYS = {
    "input_path": "input_path",
    "inappropriate_words_path": "word_list_path",
    "output_path": "output_path",
    "output_aggregation_path": "summary_path",
    "discard_path": "discard_path",
    "archive_path": "archive_path",
    "review_schema": "record_schema",
    "aggregation_schema": "summary_schema",
    "file_pattern": "file_pattern",
    "curated_table": "curated_table",
    "summary_table": "summary_table",
    "rows_per_file": "rows_per_file",
    "max_review_age_year": "max_age_years",
    "n_days_processing": "lookback_days",
    "processing_date": "as_of",
    "merge_rule": "merge_rule",
    "strict": "strict",
    "outdated_first": "outdated_first",
}
_ROLE_KEYS = {
    "unique_ids": "key",
    "entity_column": "entity",
    "review_column": "text",
    "rating_column": "rating",
    "timestamp_column": "time",
}
_POLICY_KEYS = {
    "max_perc_inappropriate_words": "limit",
    "share_of": "share_of",
    "mask": "mask",
}
_SCHEDULE_KEYS = {"frequency": "frequency", "start_date": "start", "end_date": "end"}
# Accepted but ignored: the caller owns the session and configures it through spark-submit.
_SESSION_KEYS = {"spark_master", "spark_app_name"}

_DAYS_BETWEEN_RUNS = {"daily": 1, "weekly": 7}


def _today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Schedule:
    """A schedule that runs every ``days`` days from ``start`` to the optional ``end``, both inclusive."""

    start: date
    end: date | None = None
    days: int = 1

    def __post_init__(self) -> None:
        if self.days < 1 or (self.end or self.start) < self.start:
            raise ValueError("a schedule must move forward from its start")

    @classmethod
    def parse(
        cls, start: object = None, end: object = None, frequency: str = "daily"
    ) -> Schedule:
        interval_days = _DAYS_BETWEEN_RUNS.get(str(frequency).removeprefix("@"))
        if start is None or interval_days is None:
            raise ValueError(
                f"a schedule needs a start_date, and a frequency of {' or '.join(_DAYS_BETWEEN_RUNS)}"
            )
        return cls(
            date.fromisoformat(str(start)),
            end and date.fromisoformat(str(end)),
            interval_days,
        )

    def due_by(self, today: date) -> list[date]:
        span_days = (min(today, self.end or today) - self.start).days
        return [
            self.start + timedelta(days=offset)
            for offset in range(0, span_days + 1, self.days)
        ]


@dataclass(frozen=True)
class FeedSettings:
    """Job configuration for a single feed.

    ``input_path`` is a file, a directory, or a landing area partitioned by upload date, where ``lookback_days``
    selects the most recent partitions. ``as_of`` is the processing date, resolved once so that every step of a run
    uses the same value. ``strict`` enforces both schemas and retains every discarded line. If ``merge_rule`` is
    unset, lenient batch runs keep the incoming row and all other runs keep the latest version. If ``discard_path``
    is set, discarded records and any other data with unmasked text are written there instead of ``output_path``.
    """

    name: str = "reviews"
    input_path: str = "data/landing"
    word_list_path: str = "data/word_list.txt"
    output_path: str = "data/output"
    summary_path: str = "data/summaries"
    discard_path: str | None = None
    archive_path: str | None = None
    record_schema: str = "bundled:review"
    summary_schema: str = "bundled:restaurant_summary"
    file_pattern: str = FEED_FILE_GLOB
    curated_table: str | None = None
    summary_table: str | None = None
    rows_per_file: int = ROWS_PER_FILE
    roles: ColumnRoles = RAW_REVIEW_ROLES
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY
    max_age_years: int = MAX_AGE_YEARS
    lookback_days: int | None = None
    as_of: date = field(default_factory=_today)
    merge_rule: MergeRule | None = None
    strict: bool = False
    outdated_first: bool = False
    schedule: Schedule | None = None

    def __post_init__(self) -> None:
        if self.lookback_days is not None and self.lookback_days < 1:
            raise ValueError(
                f"a look-back window needs at least one day, not {self.lookback_days}"
            )
        if self.archive_path and self.lookback_days:
            raise ValueError("archiving takes all that has landed; it cannot look back")
        if self.rows_per_file < 1:
            raise ValueError(f"a file holds at least one row, not {self.rows_per_file}")
        if not self.roles.key:
            raise ValueError("a feed needs at least one key column")

    @classmethod
    def from_document(
        cls, document: Mapping[str, Any], default_name: str = "reviews"
    ) -> FeedSettings:
        """Build settings from ``config`` and its ``params``. Missing keys use defaults; unknown keys raise an error."""
        config = {
            key.lower(): value for key, value in (document.get("config") or {}).items()
        }
        config.update(
            {
                key.lower(): value
                for key, value in (config.pop("params", None) or {}).items()
            }
        )
        unknown_keys = set(config) - {
            *_JOB_KEYS,
            *_ROLE_KEYS,
            *_POLICY_KEYS,
            *_SCHEDULE_KEYS,
            *_SESSION_KEYS,
        }
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")

        job, roles, policy, schedule = (
            {
                attribute: config[key]
                for key, attribute in key_map.items()
                if key in config
            }
            for key_map in (_JOB_KEYS, _ROLE_KEYS, _POLICY_KEYS, _SCHEDULE_KEYS)
        )
        if "key" in roles:
            roles["key"] = (
                (roles["key"],)
                if isinstance(roles["key"], str)
                else tuple(roles["key"])
            )
        if "as_of" in job:
            job["as_of"] = date.fromisoformat(str(job["as_of"]))
        if "merge_rule" in job:
            job["merge_rule"] = MergeRule(job["merge_rule"])
        return cls(
            name=document.get("name", default_name),
            roles=replace(RAW_REVIEW_ROLES, **roles),
            policy=replace(
                WORD_RATIO_POLICY if job.get("strict") else CHARACTER_RATIO_POLICY,
                **policy,
            ),
            schedule=Schedule.parse(**schedule) if schedule else None,
            **job,
        )

    def overridden(self, **overrides: Any) -> FeedSettings:
        """Return a copy with the given attributes replaced, ignoring None values.

        Enabling ``strict`` also switches the default lenient moderation policy to the strict one, keeping its limit.
        """
        updates = {
            name: value for name, value in overrides.items() if value is not None
        }
        if (
            updates.get("strict")
            and not self.strict
            and replace(CHARACTER_RATIO_POLICY, limit=self.policy.limit) == self.policy
        ):
            updates.setdefault(
                "policy", replace(WORD_RATIO_POLICY, limit=self.policy.limit)
            )
        return replace(self, **updates)


def load_settings(spark: SparkSession, path: str, **overrides: Any) -> FeedSettings:
    """Load settings from a file. Precedence is overrides, then file values, then defaults."""
    content = storage.read_text_file(spark, path)
    if path.endswith(".json"):
        document = json.loads(content)
    elif yaml is None:
        raise RuntimeError(
            f"reading {path} needs PyYAML; install it or use a .json settings file"
        )
    else:
        document = yaml.safe_load(content)
    return FeedSettings.from_document(document or {}, file_stem(path)).overridden(
        **overrides
    )


def file_stem(path: str) -> str:
    """Return a settings file's name without its extension, which is also the default feed name."""
    return path.rpartition("/")[2].rpartition(".")[0]


def list_settings_files(spark: SparkSession, folder: str) -> list[str]:
    names = [
        name
        for name in storage.list_names(spark, folder)
        if name.endswith(SETTINGS_SUFFIXES)
    ]
    if not names:
        raise FileNotFoundError(f"no settings files in {folder}")
    return [storage.join(folder, name) for name in names]


def load_all_settings(
    spark: SparkSession, folder: str, **overrides: Any
) -> list[FeedSettings]:
    """Load one feed per settings file in ``folder``. Feeds must have distinct output paths."""
    feeds = [
        load_settings(spark, path, **overrides)
        for path in list_settings_files(spark, folder)
    ]
    require_distinct_outputs(spark, feeds)
    return feeds


def require_distinct_outputs(
    spark: SparkSession, feeds: Sequence[FeedSettings]
) -> None:
    for attributes in (("output_path", "discard_path"), ("summary_path",)):
        configured_paths = (
            getattr(feed, attribute) for feed in feeds for attribute in attributes
        )
        paths = [storage.qualify_path(spark, path) for path in configured_paths if path]
        if len(set(paths)) < len(paths):
            raise ValueError(f"two feeds have the same {' or '.join(attributes)}")
