"""Landing files represented as rows of ``path``, ``landed_at`` and ``content``.

This schema lets a single Spark job validate and parse any number of small deliveries, whereas a
file reader would need one job per distinct header.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
)

from starmart.functions.times import from_zoned_timestamp
from starmart.sources.landing import LandingError, classify_files
from starmart.storage.files import Location
from starmart.storage.scratch import materialize

USERS_FILE = "dim_users.csv"
ARTICLES_FILE = "dim_articles.json"
HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*(?:/|$))"
MAX_HIDDEN_BYTES = 2**26


def read_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Read the UTF-8 files under ``root`` into the archive schema, with paths relative to it.

    Spark's readers skip empty files and those whose name starts with ``_`` or ``.``. These marker
    and metadata files are read individually on the driver. Raises ``LandingError`` if their total
    size exceeds 64 MB.
    """
    root_dir = Location(spark, root)
    files = spark.read.load(root, format="binaryFile", recursiveFileLookup=True)
    prefix = root_dir.absolute().path.rstrip("/") + "/"
    visible_files = files.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        unix_millis("modificationTime").alias("modified_at"),
        "content",
    ).where(~col("path").rlike(HIDDEN_PATH_PATTERN))
    return visible_files.union(_read_skipped_files(root_dir)).select(
        "path",
        from_zoned_timestamp(timestamp_millis("modified_at")).alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def filter_files_by_name(archive: DataFrame, file_name: str) -> DataFrame:
    """Return the files named ``file_name`` at the top level of each delivery folder."""
    return archive.where(
        col("path").endswith(f"/{file_name}") & _is_directly_in_folder()
    )


def build_manifest(archive: DataFrame) -> DataFrame:
    """List each folder's top-level files with their target table or the reason they cannot load."""
    listing = archive.where(_is_directly_in_folder()).select(
        "path",
        substring_index("path", "/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("name"),
        octet_length("content").cast("bigint").alias("size_bytes"),
    )
    # The name collision check rescans the listing; materialize it to read file contents only once.
    columns = ["path", "folder", "size_bytes", "file_format", "table_name", "status"]
    return classify_files(materialize(listing)).select(*columns)


def _is_directly_in_folder() -> Column:
    return regexp_count("path", lit("/")) == 1


def _read_skipped_files(root: Location) -> DataFrame:
    sizes = {
        path: size
        for path, size in root.walk()
        if not size or re.search(HIDDEN_PATH_PATTERN, path)
    }
    if sum(sizes.values()) > MAX_HIDDEN_BYTES:
        raise LandingError(
            f"Cannot archive hidden files as large as {max(sizes, key=sizes.get)}."
        )
    files = [
        (path, (root / path).modified_at(), (root / path).read_bytes())
        for path in sizes
    ]
    return root.spark.createDataFrame(
        files, "path string, modified_at bigint, content binary"
    )
