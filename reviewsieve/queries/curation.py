"""End-to-end pipeline queries, from raw files to the curated table and the summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    length,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reviewsieve import cli
from reviewsieve.feed import (
    DISCARD_REASON,
    PARTITION_DATE,
    RAW_REVIEW_ROLES,
    UPLOAD_DATE,
)
from reviewsieve.functions.columns import (
    null_safe_not_equal,
    total,
    valid_rating_or_null,
)
from reviewsieve.operators.matching import MergeRule
from reviewsieve.operators.moderation import KEPT, mask_and_filter
from reviewsieve.operators.restaurant_reports import compare_curations
from reviewsieve.operators.routing import LINE_ID, get_latest_lines, classify_lines
from reviewsieve.operators.summary import METRIC_COLUMNS, from_records, filter_by_age
from reviewsieve.operators.versions import join_on_key, latest_per_key
from reviewsieve.plans.archive import archive_log, curate_and_archive
from reviewsieve.plans.catch_up import catch_up
from reviewsieve.plans.curate import curate, open_table, build_strict_curation
from reviewsieve.plans.feeds import run_feeds, run_unfinished_feeds
from reviewsieve.plans.ingest import run_feed
from reviewsieve.plans.strict import StrictCuration
from reviewsieve.plans.summarise import read_validated_records
from reviewsieve.queries.replay import ReplayWorkspace
from reviewsieve.queries.tables import (
    PROCESSING_DAY,
    REVIEW_SCHEMA,
    SUMMARY_SCHEMA,
    banned_words,
    load,
    with_column_names,
)
from reviewsieve.settings import load_settings
from reviewsieve.sources import storage
from reviewsieve.sources.catalog import PROCESSING_DATE
from reviewsieve.sources.exports import read_snapshot
from reviewsieve.sources.jsonl import parse_lines
from reviewsieve.sources.table import CuratedTable
from reviewsieve.streaming.tracking import curate_new_files

DISH_FEED = {
    "review_schema": "bundled:dish_note",
    "params": {
        "unique_ids": ["dishCode", "noteRef"],
        "entity_column": "dishCode",
        "review_column": "body",
        "rating_column": "stars",
        "timestamp_column": "postedAt",
        "max_perc_inappropriate_words": 0.1,
        "max_review_age_year": 2,
    },
}

FIRST_UPLOAD_DAY = date(2024, 6, 2)
MID_JUNE = date(2024, 6, 15)


def curate_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new curated table from raw review files: mask banned words, drop abusive reviews and deduplicate."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.land_lines()
    return with_column_names(curate(spark, replay.settings()).read())


def curate_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw review files, upsert the reviews by key into the existing table and return the table."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.curated_feed_table()
    replay.land_lines()
    return with_column_names(curate(spark, replay.settings()).read())


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with a settings file and four path overrides, and return the exported snapshot."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.curated_feed_table()
    settings = load_settings(
        spark,
        replay.settings_file("reviews", {"review_schema": "bundled:review"}),
        input_path=replay.land_lines(),
        word_list_path=replay.word_list_file(),
        output_path=replay.output,
        summary_path=replay.path("summaries"),
    )
    return with_column_names(from_records(run_feed(spark, settings)))


def ingest_second_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the dish notes feed, which has a different schema, string keys and stricter limits."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.word_list_file()
    settings = load_settings(
        spark, _configure_feed(replay, "dishes", _land_dishes(replay), DISH_FEED)
    )
    return from_records(run_feed(spark, settings)).withColumnRenamed(
        "dishCode", "dish_code"
    )


def run_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds from a directory with one settings file per feed, and return their row counts."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.word_list_file()
    _configure_feed(replay, "reviews", replay.land_lines(), {})
    _configure_feed(replay, "dishes", _land_dishes(replay), DISH_FEED)
    return run_feeds(spark, replay.path("settings"))


def run_feeds_independently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three independent feeds in two attempts. Only the dishes feed, whose word list arrives late, is retried."""
    replay = ReplayWorkspace(spark, data_dir)
    reviews_path = replay.land_lines()
    feeds = [
        ("reviews", reviews_path, {}),
        ("strict_reviews", reviews_path, {"strict": True}),
    ]
    for name, landing_path, config in [
        *feeds,
        ("dishes", _land_dishes(replay), DISH_FEED),
    ]:
        _configure_feed(
            replay,
            name,
            landing_path,
            {**config, "inappropriate_words_path": replay.path(name, "words")},
        )

    def run_attempt(attempt_no: int, *feeds_receiving_word_list: str) -> DataFrame:
        for name in feeds_receiving_word_list:
            replay.table("banned_words").write.text(replay.path(name, "words"))
        return run_unfinished_feeds(spark, replay.path("settings")).select(
            lit(attempt_no).alias("attempt_no"), "*"
        )

    return run_attempt(1, "reviews", "strict_reviews").union(run_attempt(2, "dishes"))


def catch_up_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary table for a month of missed daily runs, using only the data received by each date."""
    replay = ReplayWorkspace(spark, data_dir)
    table_name = storage.unique_name("restaurant_summary")
    replay.curated_feed_table()
    schedule = {
        "frequency": "daily",
        "start_date": str(FIRST_UPLOAD_DAY),
        "end_date": str(PROCESSING_DAY),
    }
    config = {
        "output_path": replay.output,
        "inappropriate_words_path": replay.word_list_file(),
        "summary_table": table_name,
    }
    settings_file = _configure_feed(
        replay, "reviews", replay.hold_by_date().land(), config | schedule
    )
    catch_up(spark, load_settings(spark, settings_file))
    return with_column_names(from_records(spark.table(table_name))).select(
        PROCESSING_DATE, "restaurant_id", *METRIC_COLUMNS
    )


def curate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table in strict mode: keep valid lines, moderate by word ratio, quarantine outdated reviews."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.hold_by_date().land()
    return with_column_names(curate(spark, replay.settings(strict=True)).read())


def curate_strict_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last 14 days of uploads into the existing table in strict mode, keeping the latest version per key."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.curated_feed_table()
    replay.hold_by_date().land()
    settings = replay.settings(strict=True, lookback_days=14)
    return with_column_names(curate(spark, settings).read())


def route_discarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's outcome under strict curation, read back from the table and the discarded records."""
    replay = ReplayWorkspace(spark, data_dir)
    lines_df = replay.table("review_lines").select(LINE_ID, UPLOAD_DATE, "line")
    schema_with_lineage = StructType(
        [*REVIEW_SCHEMA.struct, lines_df.schema[LINE_ID], lines_df.schema[UPLOAD_DATE]]
    )
    table = CuratedTable(spark, replay.output, schema_with_lineage, RAW_REVIEW_ROLES)
    job = StrictCuration(
        table, REVIEW_SCHEMA, banned_words(spark, data_dir), PROCESSING_DAY
    )
    job.curate(lines_df)
    accepted_df = table.read().select(LINE_ID, UPLOAD_DATE, lit(KEPT).alias("outcome"))
    return accepted_df.union(
        job.discards().select(LINE_ID, UPLOAD_DATE, DISCARD_REASON)
    )


def lenient_strict_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's review count and rating under lenient and strict curation."""
    lines_df = load(spark, data_dir, "review_lines").select(LINE_ID, "line")
    word_list = banned_words(spark, data_dir)
    recent_df = filter_by_age(
        parse_lines(lines_df, REVIEW_SCHEMA), PROCESSING_DAY, roles=RAW_REVIEW_ROLES
    )
    lenient_df = latest_per_key(mask_and_filter(recent_df, word_list), RAW_REVIEW_ROLES)
    strict_df = get_latest_lines(
        classify_lines(lines_df, REVIEW_SCHEMA, word_list), PROCESSING_DAY
    ).filter(~col("is_outdated"))
    return with_column_names(compare_curations(lenient_df, strict_df, RAW_REVIEW_ROLES))


def curate_on_file_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into the curated table in three batches, restarting the stream between batches."""
    replay = ReplayWorkspace(spark, data_dir)
    settings = replay.settings()
    for _ in replay.hold_by_date().land_in_steps():
        table = curate_new_files(spark, settings)
    return with_column_names(table.read())


def curate_and_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive log of two runs that each curate and archive all landed files, regardless of extension."""
    replay = ReplayWorkspace(spark, data_dir)
    settings = replay.settings(
        archive_path=replay.path("archive"),
        file_pattern="*",
        merge_rule=MergeRule.LATEST,
    )
    uploads = replay.hold_original_files()
    for run_no, cutoff_date in enumerate((MID_JUNE, date.max), start=1):
        uploads.land(cutoff_date)
        curate_and_archive(spark, settings, run_no)
    return archive_log(spark, settings)


def curate_strict_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate files on arrival in strict mode, archive them and return one row per accepted or discarded line."""
    replay = ReplayWorkspace(spark, data_dir)
    settings = replay.settings(
        strict=True, archive_path=replay.path("archive"), file_pattern="*"
    )
    for _ in replay.hold_original_files().land_in_steps():
        table = curate_new_files(spark, settings)
    accepted_df = table.read().select(
        lit(KEPT).alias("outcome"),
        *table.columns,
        lit(None).cast("string").alias("line"),
    )
    unparsed_line = when(col("record").isNull(), col("line"))
    discarded_df = (
        build_strict_curation(table, settings)
        .discards()
        .select(DISCARD_REASON, "record.*", unparsed_line)
    )
    return with_column_names(accepted_df.union(discarded_df))


def curated_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics before and after a merge, querying the curated table by its catalog name."""
    replay = ReplayWorkspace(spark, data_dir)
    table_name = storage.unique_name("curated_reviews")
    replay.curated_feed_table()
    replay.land_lines()
    settings = replay.settings(curated_table=table_name)

    def compute_daily_metrics(stage: str) -> DataFrame:
        return (
            spark.table(table_name)
            .groupBy(lit(stage).alias("stage"), PARTITION_DATE)
            .agg(
                count("*").alias("row_count"),
                count_distinct("restaurantId").alias("restaurant_count"),
                total(length("text")).alias("text_characters"),
                total(length("text") - length(replace("text", lit("*")))).alias(
                    "masked_characters"
                ),
                avg(valid_rating_or_null("rating")).alias("average_rating"),
            )
        )

    open_table(spark, settings).register()
    before_df = storage.write_and_read(
        compute_daily_metrics("before"), replay.path("before")
    )
    curate(spark, settings)
    return before_df.union(compute_daily_metrics("after"))


def ingest_strict_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLI in strict mode and return the snapshot plus the summary rows that failed schema validation."""
    replay = ReplayWorkspace(spark, data_dir)
    summary_path = replay.path("summaries")
    path_args = [
        "--input",
        replay.land_lines(),
        "--inappropriate_words",
        replay.word_list_file(),
    ]
    path_args += ["--output", replay.output, "--aggregations", summary_path]
    cli.main([*path_args, "--strict", "--as_of", str(PROCESSING_DAY)], spark)

    table = CuratedTable(spark, replay.output, REVIEW_SCHEMA.struct, RAW_REVIEW_ROLES)
    invalid_df = read_validated_records(table, SUMMARY_SCHEMA, PROCESSING_DAY).filter(
        ~col("conforms")
    )
    invalid_df = invalid_df.drop("violations", "conforms")
    snapshot_df = read_snapshot(spark, summary_path, PROCESSING_DAY, invalid_df.schema)
    result_df = from_records(snapshot_df).withColumn("published", lit(True))
    result_df = result_df.union(
        from_records(invalid_df).withColumn("published", lit(False))
    )
    return with_column_names(
        result_df.withColumn("average_age", col("average_age").cast("int"))
    )


def replay_after_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strictly curated table after adding ``appVersion`` to the schema and reprocessing discarded rows."""
    replay = ReplayWorkspace(spark, data_dir)
    replay.hold_by_date().land()
    settings = replay.settings(strict=True)
    table = curate(spark, settings)
    version_struct = struct(*RAW_REVIEW_ROLES.version_columns(table.columns))
    before_df = table.read().select(
        *RAW_REVIEW_ROLES.key, version_struct.alias("before")
    )
    before_df = storage.write_and_read(before_df, replay.path("before"))

    build_strict_curation(
        table, settings.overridden(record_schema="bundled:review_with_app_version")
    ).replay()
    change_kind = (
        when(col("before").isNull(), "added")
        .when(null_safe_not_equal("before", version_struct), "replaced")
        .otherwise("unchanged")
    )
    joined_df = join_on_key(table.read(), before_df, RAW_REVIEW_ROLES.key, "left")
    return with_column_names(
        joined_df.withColumn("change_kind", change_kind).drop("before")
    )


def _land_dishes(replay: ReplayWorkspace) -> str:
    return replay.land_lines("dish_lines", replay.path("dishes", "landing"))


def _configure_feed(
    replay: ReplayWorkspace, name: str, landing_path: str, config: dict
) -> str:
    paths = {
        "input_path": landing_path,
        "inappropriate_words_path": replay.word_list_path,
        "output_path": replay.path(name, "output"),
        "output_aggregation_path": replay.path(name, "summaries"),
    }
    return replay.settings_file(name, {**paths, **config})
