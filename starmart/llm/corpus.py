"""Corpus table readers and shared helpers for document keys and row packing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.storage.files import Location

FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or directory named ``<table>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        location = Location(self.spark, str(self.folder)) / f"{table}.parquet"
        return self.spark.read.parquet(location.path)

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.read("documents")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url`` and ``html``."""
        return self.read("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items to exclude from training data: ``item_id`` and ``text``."""
        return self.read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
        return self.read("labels")


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a document join key that tolerates null and duplicate ids.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    return struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id"),
        xxhash64(sanitize_text("text")).alias("content"),
    )


def is_holdout() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows_with_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Undo :func:`pack_rows`, updating ``text`` and ``n_chars`` where ``new_text`` is not null."""
    replacements = {"text": new_text, "n_chars": length(new_text)}
    columns = []
    for field in df.schema["row"].dataType:
        value = col("row")[field.name]
        if field.name in replacements:
            value = coalesce(replacements[field.name], value)
        columns.append(value.alias(field.name))
    return df.select(*columns)
