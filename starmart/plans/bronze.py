"""Bronze layer: raw ingestion without deduplication, one table per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, length, lit

from starmart.functions.measures import total
from starmart.functions.times import date_of
from starmart.operators.ordered import OrderedRows, running_sum
from starmart.session import run_concurrently
from starmart.sources import csv_text, json_text
from starmart.sources.archive import ARTICLES_FILE, USERS_FILE, filter_files_by_name
from starmart.sources.formats import Schema, read_file
from starmart.sources.landing import LandedFile, describe_file, list_loadable_files
from starmart.storage.scratch import workspace
from starmart.storage.tables import PartitionedTable, Table
from starmart.storage.warehouse import Layer

ARRIVAL_PARTITIONS = {"received_date": "date"}


def load_bronze(
    landing_folder: str,
    bronze: Layer,
    file_format: str | None = None,
    mode: str = "overwrite",
) -> list[str]:
    """Load each top-level file in the folder into a table named after it; return the table names.

    A missing folder, an unknown format or a table name collision raises before any table is
    written. ``mode`` is ``overwrite`` or ``append``.
    """
    files = list_loadable_files(bronze.spark, landing_folder, file_format)
    run_concurrently(bronze.spark, lambda file: _ingest(file, bronze, mode), files)
    return [file.table_name for file in files]


def ingest_file(
    path: str,
    bronze: Layer,
    file_format: str | None = None,
    mode: str = "overwrite",
    schema: Schema = None,
) -> Table:
    """Load a file into a table named after it. By default, its extension determines the format."""
    return _ingest(describe_file(bronze.spark, path, file_format), bronze, mode, schema)


def ingest_log(path: str, bronze: Layer) -> PartitionedTable:
    """Overwrite the table named after a log file, partitioned by the date of ``received_at``."""
    file = describe_file(bronze.spark, path)
    table = bronze.partitioned_table(file.table_name, ARRIVAL_PARTITIONS)
    table.replace(with_received_date(read_file(bronze.spark, path, file.file_format)))
    return table


def with_received_date(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn("received_date", date_of("received_at"))


def load_user_files(archive: DataFrame, bronze: Layer) -> tuple[DataFrame, DataFrame]:
    """Load valid records from all user CSV files and quarantine the rejected lines."""
    with workspace(bronze.spark) as scratch:
        records = scratch.keep(
            csv_text.parse_records(filter_files_by_name(archive, USERS_FILE))
        )
        return (
            bronze.store("landed_users", filter_valid_user_records(records)),
            bronze.store(
                "landed_users_quarantine", filter_rejected_user_lines(records)
            ),
        )


def filter_valid_user_records(records: DataFrame) -> DataFrame:
    return records.where(col("status") == csv_text.OK).drop("status", "raw_line")


def filter_rejected_user_lines(records: DataFrame) -> DataFrame:
    return records.where(col("status") != csv_text.OK).drop(*csv_text.USER_COLUMNS)


def load_article_files(
    archive: DataFrame, bronze: Layer
) -> tuple[DataFrame, DataFrame]:
    """Load records from all article JSON files and quarantine the corrupt files."""
    with workspace(bronze.spark) as scratch:
        records = json_text.parse_documents(
            filter_files_by_name(archive, ARTICLES_FILE), keep=scratch.keep
        )
        is_valid = col("status") == json_text.OK
        corrupt_df = records.where(~is_valid).drop(*json_text.ARTICLE_FIELDS)
        return (
            bronze.store("landed_articles", records.where(is_valid).drop("status")),
            bronze.store("landed_articles_quarantine", corrupt_df),
        )


def summarize_arrivals_by_date(page_views: DataFrame) -> DataFrame:
    """Summarize each ``received_date`` partition of the bronze page view log."""
    return page_views.groupBy("received_date").agg(
        count("*").alias("row_count"),
        count_distinct("view_id").alias("view_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        total(length("referrer")).alias("referrer_length"),
    )


def summarize_growth_by_load(users: DataFrame) -> DataFrame:
    """Return the size of an append-only user table after each load.

    Each user and version is counted in the load where it first appeared. Running totals over the
    loads then give every historical state without scanning the table once per load.
    """
    version_cols = [name for name in users.columns if name != "load_no"]
    first_load = F.min("load_no").alias("load_no")
    versions_df = users.groupBy(*version_cols).agg(first_load)
    accounts_df = (
        versions_df.dropna(subset="user_id").groupBy("user_id").agg(first_load)
    )
    additions_df = (
        users.select("load_no", lit("row").alias("kind"))
        .union(versions_df.select("load_no", lit("version")))
        .union(accounts_df.select("load_no", lit("account")))
    )
    load_counts_df = additions_df.groupBy("load_no").agg(
        *(
            count_if(col("kind") == kind).alias(kind)
            for kind in ("row", "version", "account")
        )
    )
    growth = OrderedRows.of(load_counts_df, [], ["load_no"]).with_columns(
        total_rows=running_sum("row"),
        distinct_users=running_sum("account"),
        repeated_rows=running_sum(col("row") - col("version")),
    )
    return growth.rows.withColumnRenamed("row", "added_rows").drop("version", "account")


def _ingest(file: LandedFile, bronze: Layer, mode: str, schema: Schema = None) -> Table:
    table = bronze.table(file.table_name)
    writers = {"overwrite": table.replace, "append": table.append}
    if mode not in writers:
        raise ValueError(f"The mode is one of {list(writers)}, not {mode!r}.")
    writers[mode](read_file(bronze.spark, file.path, file.file_format, schema))
    return table
