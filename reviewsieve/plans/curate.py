"""Curate a feed's raw JSON Lines files into masked, deduplicated rows in the curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from reviewsieve.feed import DISCARD_REASON, SOURCE_FILE, UPLOAD_DATE
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.moderation import is_accepted, moderate
from reviewsieve.plans.merge import merge_batch
from reviewsieve.plans.strict import StrictCuration, staged_path
from reviewsieve.settings import FeedSettings
from reviewsieve.sources import jsonl, storage
from reviewsieve.sources.jsonl import FeedFiles
from reviewsieve.sources.schema import RecordSchema
from reviewsieve.sources.table import CuratedTable
from reviewsieve.sources.word_lists import WordList


def open_table(spark: SparkSession, settings: FeedSettings) -> CuratedTable:
    """Return the feed's curated table, with the columns of its schema document. The table need not exist yet."""
    schema = RecordSchema.load(spark, settings.record_schema)
    roles = settings.roles
    missing_cols = [name for name in roles.columns if name not in schema.columns]
    if missing_cols:
        raise ValueError(
            f"{settings.record_schema} does not require the columns {', '.join(missing_cols)}"
        )
    return CuratedTable(
        spark,
        settings.output_path,
        schema.struct,
        roles,
        name=settings.curated_table,
        discard_root=settings.discard_path,
        rows_per_file=settings.rows_per_file,
    )


def curate(
    spark: SparkSession, settings: FeedSettings, table: CuratedTable | None = None
) -> CuratedTable:
    """Read the feed's input, moderate it against the current word list, and merge it into the table.

    Unless strict mode is enabled, parsing is permissive: an invalid field becomes null and values are not validated.
    The job is idempotent for the same input. ``table`` defaults to the feed's curated table.
    """
    table = table or open_table(spark, settings)
    files = _input_files(spark, settings)
    curate_lines(
        files.lines(), table, settings, files.listing() if settings.strict else None
    )
    return table


def curate_lines(
    lines: DataFrame,
    table: CuratedTable,
    settings: FeedSettings,
    files: DataFrame | None = None,
) -> DataFrame:
    """Moderate a batch of raw lines once, stage the results, and merge the accepted rows. Returns the staged batch.

    Each record, or each line in strict mode, is staged with its ``source_file`` and, if rejected, a ``discard_reason``.
    Moderation runs before deduplication, so a review whose latest version is rejected keeps its earlier version.
    """
    if settings.strict:
        # Files outside a date folder use the processing date as their upload date.
        dated_lines = lines.withColumn(
            UPLOAD_DATE, coalesce(jsonl.folder_date(), lit(settings.as_of))
        )
        return build_strict_curation(table, settings).curate(dated_lines, files)

    staged = moderate_and_stage(lines, table, settings)
    merge_batch(
        table, staged.filter(passed()), settings.merge_rule or MergeRule.INCOMING
    )
    return staged


def moderate_and_stage(
    lines: DataFrame, table: CuratedTable, settings: FeedSettings
) -> DataFrame:
    """Parse raw lines permissively and moderate them. Returns the staged records, with accepted text masked."""
    spark, text_col = table.spark, table.roles.text
    records = jsonl.parse_lines(
        lines, RecordSchema.load(spark, settings.record_schema), SOURCE_FILE
    )
    moderated = moderate(
        records,
        WordList.read(spark, settings.word_list_path),
        settings.policy,
        text_col,
    )
    moderated = moderated.withColumn(
        text_col, when(is_accepted(), col("masked_text")).otherwise(col(text_col))
    )
    reason = when(~is_accepted(), col("verdict")).alias(DISCARD_REASON)
    return stage_records(moderated.select(*records.columns, reason), table.discard_root)


def build_strict_curation(
    table: CuratedTable, settings: FeedSettings
) -> StrictCuration:
    """Build the feed's strict curation job from its current schema document and word list."""
    return StrictCuration(
        table,
        RecordSchema.load(table.spark, settings.record_schema),
        WordList.read(table.spark, settings.word_list_path),
        settings.as_of,
        settings.policy,
        settings.max_age_years,
        settings.merge_rule or MergeRule.LATEST,
        outdated_first=settings.outdated_first,
    )


def passed() -> Column:
    """Return a predicate for staged rows that have no discard reason and so go on to the merge."""
    return col(DISCARD_REASON).isNull()


def stage_records(records: DataFrame, root: str) -> DataFrame:
    """Overwrite the columnar copy of the batch in ``<root>/staged`` and return it, so JSON is parsed only once."""
    return storage.write_and_read(records, staged_path(root), "overwrite")


def _input_files(spark: SparkSession, settings: FeedSettings) -> FeedFiles:
    landing_path = settings.input_path
    pattern = settings.file_pattern
    if settings.lookback_days is not None:
        if not storage.is_folder(spark, landing_path):
            raise FileNotFoundError(f"{landing_path} is not a folder of upload dates")
        folders = jsonl.list_lookback_folders(
            spark, landing_path, settings.as_of, settings.lookback_days
        )
        return FeedFiles.landed(spark, folders, pattern)
    folders = (
        list(jsonl.list_upload_folders(spark, landing_path))
        if storage.is_folder(spark, landing_path)
        else []
    )
    if folders and storage.matches_any(spark, storage.join(landing_path, pattern)):
        raise ValueError(
            f"{landing_path} holds both feed files and date folders; one of them would be left unread"
        )
    return (
        FeedFiles.landed(spark, folders, pattern)
        if folders
        else FeedFiles.at(spark, landing_path, pattern)
    )
