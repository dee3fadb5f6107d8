"""Quarantine rows before they are stored, and re-evaluate rejected rows.

Each call writes to its own run folders under the documented output paths, so earlier runs are never overwritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reviewsieve.feed import (
    CHARACTER_RATIO_POLICY,
    DISCARD_REASON,
    MAX_AGE_YEARS,
    REVIEW_ROLES,
    UPLOADED_AT,
    ModerationPolicy,
    ColumnRoles,
)
from reviewsieve.operators.moderation import (
    OFFENSIVE,
    is_accepted,
    mask_and_filter,
    moderate,
)
from reviewsieve.operators.summary import with_age_status
from reviewsieve.operators.validation import validate_rows, is_valid
from reviewsieve.operators.versions import latest_per_key
from reviewsieve.sources import storage
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.word_lists import WordList, WordListHistory


def quarantine_invalid(
    df: DataFrame, schema: RecordSchema, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows that conform to ``schema`` to ``<output>/valid`` and the rest to ``<output>/quarantine``.

    Both outputs include ``violations`` and are read back from storage and returned.
    """
    return _split_and_write(
        validate_rows(df, schema), is_valid(), output, "valid", "quarantine"
    )


def quarantine_outdated(
    df: DataFrame,
    output: str,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = REVIEW_ROLES,
) -> tuple[DataFrame, DataFrame]:
    """Write rows within the age limit to ``<output>/current``, and outdated or undated rows to ``<output>/set_aside``.

    Both outputs include ``age_days`` and ``status`` and are read back from storage and returned.
    """
    age_status_df = with_age_status(df, as_of, years, roles)
    return _split_and_write(
        age_status_df, col("status") == "current", output, "current", "set_aside"
    )


def store_rejections(
    uploads_df: DataFrame,
    history: WordListHistory,
    output: str,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Write uploads rejected by the word list in effect at upload time to ``<output>/rejected``.

    The rows keep their original text and include the ``discard_reason`` and the ``list_version`` that was applied.
    They are read back from storage and returned.
    """
    uploaded_at = col(UPLOADED_AT)
    rejected_df = moderate(
        uploads_df, history.in_force_at(uploaded_at), policy, roles.text
    ).filter(~is_accepted())
    audit_cols = (
        col("verdict").alias(DISCARD_REASON),
        history.version_at(uploaded_at).alias("list_version"),
    )
    return _write_run_output(
        rejected_df.select(*uploads_df.columns, *audit_cols), output, "rejected"
    )


def reinstate_rejections(
    rejections_df: DataFrame,
    word_list: WordList,
    policy: ModerationPolicy = CHARACTER_RATIO_POLICY,
    roles: ColumnRoles = REVIEW_ROLES,
) -> DataFrame:
    """Return the stored rejections that ``word_list`` accepts, masked and deduplicated to the latest per key."""
    offensive_df = rejections_df.filter(col(DISCARD_REASON) == OFFENSIVE).drop(
        DISCARD_REASON, "list_version", UPLOADED_AT
    )
    return latest_per_key(
        mask_and_filter(offensive_df, word_list, policy, roles.text), roles
    )


def _split_and_write(
    df: DataFrame, condition: Column, output: str, passed_name: str, failed_name: str
) -> tuple[DataFrame, DataFrame]:
    return _write_run_output(
        df.filter(condition), output, passed_name
    ), _write_run_output(df.filter(~condition), output, failed_name)


def _write_run_output(df: DataFrame, output: str, name: str) -> DataFrame:
    return storage.write_and_read(df, storage.run_folder(storage.join(output, name)))
