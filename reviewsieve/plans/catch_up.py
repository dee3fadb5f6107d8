"""Backfill a feed's missed scheduled runs, producing the same outputs as running them sequentially.

Under the default merge rule, each run upserts its rows by key. A version is therefore current from the run that
ingests it until the next run containing its key, and all summaries can be derived from those intervals. The table is
then scanned once and merged once, regardless of how many runs were missed. Other feeds are run one date at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from reviewsieve.feed import ColumnRoles
from reviewsieve.functions.columns import union_all
from reviewsieve.functions.dates import years_before
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.summary import (
    to_records,
    merge_partial_aggregates,
    aggregate_metrics_from_partials,
    publication_day,
    review_length,
    partial_aggregates,
)
from reviewsieve.operators.versions import latest_per_key
from reviewsieve.plans.curate import moderate_and_stage, open_table, passed
from reviewsieve.plans.ingest import run_feed
from reviewsieve.plans.merge import stage_merge
from reviewsieve.settings import FeedSettings
from reviewsieve.sources import jsonl, storage
from reviewsieve.sources.catalog import PROCESSING_DATE, publish_summaries
from reviewsieve.sources.exports import write_snapshot
from reviewsieve.sources.partitions import write_by_day
from reviewsieve.sources.table import CuratedTable

_PROGRESS = "caught_up"
# Index of the run that ingests a version, starting at 0 for the first missed run. Stored rows have -1.
_RUN = "_run"


def find_missed_runs(spark: SparkSession, settings: FeedSettings) -> list[date]:
    """Return the scheduled dates after the last backfilled date, up to the processing date."""
    if settings.schedule is None:
        return []
    last_completed = max(
        storage.list_names(spark, storage.join(settings.output_path, _PROGRESS)),
        default="",
    )
    return [
        day
        for day in settings.schedule.due_by(settings.as_of)
        if day.isoformat() > last_completed
    ]


def catch_up(spark: SparkSession, settings: FeedSettings) -> list[date]:
    """Bring the table up to date, and write the snapshot and summary table rows for each missed date.

    Each run reads the date folders since the previous run, or those in the lookback window if one is set, and its
    summary excludes later uploads. Returns the backfilled dates; a feed without a schedule has none.
    """
    table = open_table(spark, settings)
    table.recover()
    dates = find_missed_runs(spark, settings)
    if not dates:
        return dates
    if settings.archive_path or not storage.is_folder(spark, settings.input_path):
        raise ValueError(
            f"catching up needs {settings.input_path} to be a landing area that keeps its date folders"
        )

    if (
        settings.strict
        or settings.lookback_days
        or settings.merge_rule not in (None, MergeRule.INCOMING)
    ):
        lookback_days = settings.lookback_days or settings.schedule.days
        for day in dates:
            run_feed(spark, replace(settings, as_of=day, lookback_days=lookback_days))
            storage.write_document(
                spark, storage.join(settings.output_path, _PROGRESS, day.isoformat())
            )
    else:
        _backfill_runs(table, settings, dates)
    return dates


def _backfill_runs(
    table: CuratedTable, settings: FeedSettings, dates: Sequence[date]
) -> None:
    """Publish the summaries, which need the pre-merge table, then commit the merge and progress marker together."""
    spark = table.spark
    roles = table.roles
    interval_days = settings.schedule.days
    folders = jsonl.list_lookback_folders(
        spark, settings.input_path, dates[-1], len(dates) * interval_days
    )
    staged = moderate_and_stage(
        jsonl.FeedFiles.landed(spark, folders, settings.file_pattern).lines(),
        table,
        settings,
    )
    run_index = ceil(datediff(jsonl.folder_date(), lit(dates[0])) / interval_days).cast(
        "int"
    )
    incoming = staged.filter(passed()).select(*table.columns, run_index.alias(_RUN))

    with storage.ScratchSpace(spark) as scratch, table.change() as change:
        allowed, _ = table.split_taken_down(
            latest_per_key(incoming, replace(roles, key=(*roles.key, _RUN)))
        )
        versions = scratch.save(allowed)
        stored = table.read(with_length=True).withColumn(_RUN, lit(-1))
        records = to_records(
            _summarise_runs([stored, versions], dates, settings.max_age_years, roles)
        )
        _publish(records, settings, dates, scratch.path("summaries"))

        latest = versions.groupBy(*roles.key).agg(
            max_by(struct(*table.columns), _RUN).alias("_last")
        )
        stage_merge(
            change,
            scratch,
            table,
            scratch.save(latest.select("_last.*")),
            MergeRule.INCOMING,
        )
        storage.write_document(spark, change.path(_PROGRESS, dates[-1].isoformat()))


def _summarise_runs(
    versions: Sequence[DataFrame], dates: Sequence[date], years: int, roles: ColumnRoles
) -> DataFrame:
    """Summarise each run. Reviews are pre-aggregated by validity interval, so only partials are exploded per run."""
    group_cols = list(dict.fromkeys([*roles.key, roles.entity]))
    cutoffs = [years_before(day, years) for day in dates]

    def aggregate_by_interval(df: DataFrame) -> DataFrame:
        day = publication_day(df, roles)
        runs_before_expiry = size(
            F.filter(_date_array(cutoffs), lambda cutoff: cutoff <= day)
        )
        expiry_run = (
            when(day >= cutoffs[-1], len(dates))
            .when(day >= cutoffs[0], runs_before_expiry)
            .otherwise(0)
        )
        # Keep expired incoming versions, as they still close their predecessor's interval. Stored rows have none.
        df = df.filter((col(_RUN) >= 0) | (day >= cutoffs[0]))
        measures = partial_aggregates(day, col(roles.rating), review_length(df, roles))
        return df.groupBy(*group_cols, _RUN, expiry_run.alias("_too_old_from")).agg(
            *measures
        )

    later_runs = (
        Window.partitionBy(*roles.key)
        .orderBy(desc(_RUN))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    intervals = union_all(map(aggregate_by_interval, versions)).withColumns(
        {
            "_from": greatest(_RUN, lit(0)),
            "_until": least("_too_old_from", F.min(_RUN).over(later_runs)),
        }
    )
    intervals = (
        intervals.filter("_from < _until")
        .groupBy(roles.entity, "_from", "_until")
        .agg(*merge_partial_aggregates())
    )
    run_date = explode(
        F.slice(_date_array(dates), col("_from") + 1, col("_until") - col("_from"))
    )
    by_date = intervals.select("*", run_date.alias(PROCESSING_DATE)).groupBy(
        PROCESSING_DATE, roles.entity
    )
    return by_date.agg(*aggregate_metrics_from_partials(col(PROCESSING_DATE)))


def _date_array(dates: Sequence[date]) -> Column:
    return expr("array(" + ", ".join(f"DATE '{day}'" for day in dates) + ")")


def _publish(
    records: DataFrame, settings: FeedSettings, dates: Sequence[date], staging_path: str
) -> None:
    write_by_day(records, staging_path, PROCESSING_DATE)
    records = storage.read_folder(records.sparkSession, staging_path, records.schema)

    def write_daily_snapshot(day: date) -> None:
        write_snapshot(
            records.filter(col(PROCESSING_DATE) == day).drop(PROCESSING_DATE),
            settings.summary_path,
            day,
        )

    storage.parallel_for_each(dates, write_daily_snapshot)
    if settings.summary_table:
        publish_summaries(records, settings.summary_table, settings.output_path, dates)
