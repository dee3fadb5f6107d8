"""Strict curation: assign one outcome to every raw line, so that each discarded line has a recorded reason."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, when

from reviewsieve.feed import (
    WORD_RATIO_POLICY,
    DISCARD_REASON,
    MAX_AGE_YEARS,
    RAW_REVIEW_ROLES,
    SOURCE_FILE,
    ModerationPolicy,
    ColumnRoles,
)
from reviewsieve.functions.dates import utc_day, years_before
from reviewsieve.operators.moderation import NO_TEXT, OFFENSIVE, moderate
from reviewsieve.operators.validation import validate_lines, is_malformed, is_valid
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.word_lists import WordList

LINE_ID = "line_id"
SUPERSEDED, OUTDATED = "superseded", "outdated"


def classify_lines(
    lines_df: DataFrame,
    schema: RecordSchema,
    word_list: WordList,
    policy: ModerationPolicy = WORD_RATIO_POLICY,
    roles: ColumnRoles = RAW_REVIEW_ROLES,
) -> DataFrame:
    """Validate and moderate each line independently, adding ``violations``, ``discard_reason`` and a masked ``record``.

    The reason is the first of ``malformed``, ``invalid``, ``empty_text`` and ``offensive`` that applies. The
    record is non-null if and only if the reason is null.
    """
    validated_df = validate_lines(lines_df, schema).withColumn(
        "_text", col("record")[roles.text]
    )
    reason = (
        when(is_malformed(), "malformed")
        .when(~is_valid(), "invalid")
        .when(col("verdict") == NO_TEXT, "empty_text")
        .when(col("verdict") == OFFENSIVE, "offensive")
    )
    masked_record = col("record").withField(roles.text, col("masked_text"))
    return moderate(validated_df, word_list, policy, "_text").select(
        *lines_df.columns,
        "violations",
        reason.alias(DISCARD_REASON),
        when(reason.isNull(), masked_record).alias("record"),
    )


def get_latest_lines(
    classified_df: DataFrame,
    as_of: date,
    years: int = MAX_AGE_YEARS,
    roles: ColumnRoles = RAW_REVIEW_ROLES,
) -> DataFrame:
    """Return the record fields and metadata of each key's latest accepted line, omitting the raw line and source file.

    Ties are broken by the lowest ``line_id``. ``is_outdated`` flags lines older than the age limit.
    """
    record_fields = classified_df.schema["record"].dataType.fieldNames()
    excluded_columns = ("line", SOURCE_FILE, "violations", DISCARD_REASON, "record")
    metadata_columns = [
        name for name in classified_df.columns if name not in excluded_columns
    ]
    accepted_df = classified_df.filter(col(DISCARD_REASON).isNull()).select(
        "record.*", *metadata_columns
    )
    sort_key = struct(
        *roles.version_columns(record_fields),
        bitwise_not(LINE_ID).alias("_first_line"),
        *metadata_columns,
    )
    return (
        accepted_df.groupBy(*roles.key)
        .agg(F.max(sort_key).alias("_latest"))
        .select(*roles.key, "_latest.*")
        .select(
            *record_fields,
            *metadata_columns,
            (utc_day(roles.time) < years_before(as_of, years)).alias("is_outdated"),
        )
    )


def get_discarded_lines(classified_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return all discarded lines unchanged, adding the ``superseded`` and ``outdated`` discard reasons."""
    passed_checks = col(DISCARD_REASON).isNull()
    rejected_df = classified_df.filter(~passed_checks)
    accepted_df = classified_df.filter(passed_checks).join(
        latest_df.select(LINE_ID, "is_outdated"), LINE_ID, "left"
    )
    reason = when(col("is_outdated").isNull(), SUPERSEDED).when(
        col("is_outdated"), OUTDATED
    )
    stale_df = accepted_df.withColumn(DISCARD_REASON, reason).filter(
        col(DISCARD_REASON).isNotNull()
    )
    return rejected_df.unionByName(stale_df.drop("is_outdated"))
