"""Register the landing area, curated table and published summaries in the catalog for SQL access."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewsieve.feed import UPLOAD_DATE
from reviewsieve.functions.json_values import sql_text
from reviewsieve.functions.lenient_json import parse_records_sql
from reviewsieve.sources import storage
from reviewsieve.sources.hidden_files import HiddenFileMirror
from reviewsieve.sources.jsonl import list_hidden_files, list_upload_folders
from reviewsieve.sources.partitions import overwrite_days
from reviewsieve.sources.schema import RecordSchema

PROCESSING_DATE = "processing_date"


def register_raw_table(
    spark: SparkSession,
    name: str,
    landing_path: str,
    schema: RecordSchema,
    suffix: str = ".jsonl",
) -> None:
    """Register a landing area's JSON Lines files as ``name``, partitioned by ``upload_date``.

    Call this again to pick up new files and partitions. A catalog table reads every file in its directories,
    including partial uploads, so ``name`` is a view over the table ``<name>_lines`` that only parses files ending
    in ``suffix``. No data is copied except for files starting with ``_`` or ``.``, which Spark's file listing
    skips: their lines are stored in the warehouse as the table ``<name>_hidden``.
    """
    lines_table = f"{name}_lines"
    folders = list_upload_folders(spark, landing_path)
    line_schema = StructType().add("line", "string")
    _create_external_table(
        spark,
        lines_table,
        "text",
        landing_path,
        line_schema,
        UPLOAD_DATE,
        {"lineSep": "\n"},
    )
    _add_partitions(
        spark,
        lines_table,
        {folder: f"{UPLOAD_DATE} = '{day}'" for folder, day in folders.items()},
    )
    sources = [
        f"IDENTIFIER({sql_text(lines_table)}) WHERE endswith(_metadata.file_name, {sql_text(suffix)})"
    ]
    if hidden_files := {
        path: day
        for folder, day in folders.items()
        for path in list_hidden_files(spark, [folder], f"*{suffix}")
    }:
        sources.append(_register_hidden_files(spark, f"{name}_hidden", hidden_files))
    lines_sql = " UNION ALL ".join(
        f"SELECT line, {UPLOAD_DATE} FROM {source}" for source in sources
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({sql_text(name)}) AS "
        f"SELECT inline({parse_records_sql('line', schema.struct)}), {UPLOAD_DATE} FROM ({lines_sql})"
    )


def _register_hidden_files(
    spark: SparkSession, name: str, upload_dates: Mapping[str, date]
) -> str:
    """Mirror hidden files into a table and return a SQL fragment that selects their current versions."""
    mirror = HiddenFileMirror(
        spark, storage.join(unquote(spark.conf.get("spark.sql.warehouse.dir")), name)
    )
    dates_by_upload_id = dict(
        zip(mirror.add(list(upload_dates)), upload_dates.values())
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({sql_text(name)}) (line STRING, {UPLOAD_DATE} DATE, upload STRING) "
        f"USING parquet PARTITIONED BY ({UPLOAD_DATE}, upload) LOCATION {sql_text(mirror.path)}"
    )
    partitions = {
        storage.join(
            mirror.path, f"upload={upload_id}"
        ): f"{UPLOAD_DATE} = '{day}', upload = '{upload_id}'"
        for upload_id, day in dates_by_upload_id.items()
    }
    _add_partitions(spark, name, partitions)
    return f"IDENTIFIER({sql_text(name)}) WHERE upload IN ({', '.join(map(sql_text, dates_by_upload_id))})"


def publish_summaries(
    df: DataFrame, name: str, output_path: str, dates: Collection[date]
) -> DataFrame:
    """Overwrite the given processing date partitions of table ``name`` with ``df`` and return the full table.

    The table is stored in ``<output_path>/summaries`` and registered on first use. Other partitions are unchanged.
    """
    spark = df.sparkSession
    folder = storage.join(output_path, "summaries")
    _require_location(spark, name, folder)
    with storage.ScratchSpace(spark) as scratch:
        overwrite_days(
            scratch.save(df),
            folder,
            PROCESSING_DATE,
            [day.isoformat() for day in dates],
        )
    register_partitioned_table(
        spark, name, folder, df.drop(PROCESSING_DATE).schema, PROCESSING_DATE
    )
    return spark.table(name)


def register_partitioned_table(
    spark: SparkSession, name: str, folder: str, schema: StructType, partition_col: str
) -> None:
    """Register a Parquet directory as a table and sync the catalog's date partitions with storage.

    The table is external, so dropping a partition from the catalog does not delete its files.
    """
    _create_external_table(spark, name, "parquet", folder, schema, partition_col, {})
    spark.sql(f"REPAIR TABLE IDENTIFIER({sql_text(name)}) SYNC PARTITIONS")


def _create_external_table(
    spark: SparkSession,
    name: str,
    file_format: str,
    folder: str,
    schema: StructType,
    partition_col: str,
    options: dict[str, str],
) -> None:
    _require_location(spark, name, folder)
    options = {**options, "path": storage.qualify_path(spark, folder)}
    options_sql = ", ".join(
        f"{key} {sql_text(value)}" for key, value in options.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({sql_text(name)}) ({schema.toNullable().toDDL()}, {partition_col} DATE) "
        f"USING {file_format} OPTIONS ({options_sql}) PARTITIONED BY ({partition_col})"
    )


def _require_location(spark: SparkSession, name: str, folder: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER({sql_text(name)})"
    ).collect()
    location = {row.col_name: row.data_type for row in details}.get("Location", name)
    if storage.qualify_path(spark, folder) not in {
        storage.qualify_path(spark, path) for path in (location, unquote(location))
    }:
        raise ValueError(f"the table {name} lies in {location}, not in {folder}")


def _add_partitions(
    spark: SparkSession, name: str, specs_by_folder: Mapping[str, str]
) -> None:
    partitions = " ".join(
        f"PARTITION ({spec}) LOCATION {sql_text(storage.qualify_path(spark, folder))}"
        for folder, spec in specs_by_folder.items()
    )
    if partitions:
        spark.sql(
            f"ALTER TABLE IDENTIFIER({sql_text(name)}) ADD IF NOT EXISTS {partitions}"
        )
    spark.catalog.refreshTable(name)
