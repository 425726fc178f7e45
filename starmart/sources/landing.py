"""File discovery for landing folders, where each CSV, JSON or Parquet file maps to one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.functions.text import ascii_lower
from starmart.operators.joins import join_many_to_one
from starmart.sources.formats import READERS
from starmart.storage.files import SUCCESS_MARKER, Location


class LandingError(ValueError):
    """Raised when landed files fail validation and cannot be loaded."""


@dataclass(frozen=True)
class LandedFile:
    """A landed file with its format and target table name."""

    path: str
    file_format: str
    table_name: str


def extract_file_format(file_name: ColumnOrName) -> Column:
    """Return the lowercase file extension, or null if the name contains no dot."""
    file_name = as_column(file_name)
    return when(
        file_name.contains("."), ascii_lower(substring_index(file_name, ".", -1))
    )


def derive_table_name(file_name: ColumnOrName) -> Column:
    """A file name as an identifier: ``Dim Users.v2.CSV`` gives ``dim_users_v2``."""
    stem = regexp_replace(as_column(file_name), r"\.[^.]*\z", "")
    return regexp_replace(ascii_lower(stem), "[^a-z0-9]+", "_")


def classify_files(listing_df: DataFrame, file_format: str | None = None) -> DataFrame:
    """Add ``file_format``, ``table_name`` and ``status`` to rows of folder, name and size_bytes.

    The status is the first match among ``hidden``, ``empty``, ``unknown_format``, ``clash``
    (multiple loadable files in a folder map to the same table) and ``load``. If provided,
    ``file_format`` overrides the file extensions.
    """
    files_df = listing_df.withColumns(
        {
            "file_format": (
                lit(file_format) if file_format else extract_file_format("name")
            ),
            "table_name": derive_table_name("name"),
        }
    )
    exclusion_reason = (
        when(col("name").rlike(r"\A[_.]"), "hidden")
        .when(col("size_bytes") == 0, "empty")
        .when(
            ~coalesce(col("file_format").isin(*READERS), lit(False)), "unknown_format"
        )
    )
    join_keys = ["folder", "table_name"]
    collisions_df = (
        files_df.where(exclusion_reason.isNull())
        .groupBy(*join_keys)
        .count()
        .where("count > 1")
    )
    collisions_df = collisions_df.select(*join_keys, lit("clash").alias("clash"))
    flagged_df = join_many_to_one(files_df, collisions_df, join_keys)
    return flagged_df.withColumn(
        "status", coalesce(exclusion_reason, "clash", lit("load"))
    ).drop("clash")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files non-recursively as rows of ``folder``, ``name`` and ``size_bytes``.

    Subfolders are skipped, except for completed multipart exports such as ``dim_users.csv/``,
    which are each treated as a single file.
    """
    root = Location(spark, folder)
    if not root.is_folder():
        raise FileNotFoundError(f"There is no landing folder {folder}.")
    entries = [
        struct(
            lit(folder).alias("folder"),
            lit(entry.name).alias("name"),
            lit(entry.size()).cast("bigint").alias("size_bytes"),
        )
        for entry in root.children()
        if not entry.is_folder() or _is_multipart_export(entry)
    ]
    schema = "array<struct<folder: string, name: string, size_bytes: bigint>>"
    return spark.range(1, numPartitions=1).select(inline(array(*entries).cast(schema)))


def list_loadable_files(
    spark: SparkSession, folder: str, file_format: str | None = None
) -> list[LandedFile]:
    """Return one entry per table to load, skipping hidden and empty files.

    Raises :class:`LandingError` on unknown formats or table name collisions.
    """
    files = (
        classify_files(list_folder(spark, folder), file_format)
        .orderBy("name")
        .collect()
    )
    fatal_statuses = ("unknown_format", "clash")
    rejected_files = {
        file.name: file.status for file in files if file.status in fatal_statuses
    }
    if rejected_files:
        raise LandingError(f"Cannot load {folder}: {rejected_files}")
    root = Location(spark, folder)
    return [
        LandedFile((root / file.name).path, file.file_format, file.table_name)
        for file in files
        if file.status == "load"
    ]


def describe_file(
    spark: SparkSession, path: str, file_format: str | None = None
) -> LandedFile:
    """Derive one file's format and table name, using the same rules as :func:`classify_files`."""
    name = lit(Location(spark, path).name)
    extension, table_name = (
        spark.range(1)
        .select(extract_file_format(name), derive_table_name(name))
        .first()
    )
    return LandedFile(path, file_format or extension, table_name)


def _is_multipart_export(folder: Location) -> bool:
    has_extension = folder.name.lower().endswith(tuple(f".{ext}" for ext in READERS))
    return has_extension and (folder / SUCCESS_MARKER).exists()
