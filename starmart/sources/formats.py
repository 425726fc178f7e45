"""Readers for each landing file format, configured to prevent silent record loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count_if,
    json_array_length,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.columns import as_column
from starmart.session import get_size_setting_bytes
from starmart.storage.files import Location, escape_glob

Schema = StructType | str | None

CORRUPT_RECORD_COLUMN = "_unfit_record"


def read_csv(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read standard CSV with a header, quotes escaped by doubling, and multiline quoted fields.

    Records with missing fields are padded with nulls. Extra fields or values that do not match
    the declared type raise an error. Without a schema, type inference reads the file twice and
    turns ``007`` into 7, so provide a schema for large files and for string IDs.
    """
    lines_df = spark.read.text(escape_glob(path), lineSep="\n")
    header = (lines_df.first() or [""])[0]
    options = {
        "header": True,
        "escape": '"',
        "multiLine": not _can_split(lines_df, path, header),
    }
    if options["multiLine"] and header.endswith("\r"):
        # Set the separator explicitly: an auto-detected one is also normalized in quoted fields.
        options["lineSep"] = "\r\n"

    csv_schema = (
        _build_reader(spark, schema)
        .csv(escape_glob(path), inferSchema=True, **options)
        .schema
    )
    reader = _build_reader(
        spark, StructType([*csv_schema]).add(CORRUPT_RECORD_COLUMN, "string")
    )
    df = reader.csv(
        escape_glob(path), columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, **options
    )
    field_count = (
        regexp_count(regexp_replace(CORRUPT_RECORD_COLUMN, '"[^"]*"', ""), lit(",")) + 1
    )
    # Include every column in the message: the parser only checks field counts if none is pruned.
    record_json = to_json(struct(*map(as_column, df.columns)))
    message = concat(lit(f"A record does not fit the columns of {path}: "), record_json)
    schema_check = when(
        field_count >= len(csv_schema), raise_error(message).cast("boolean")
    )
    return df.where(schema_check.otherwise(True)).drop(CORRUPT_RECORD_COLUMN)


def read_json(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read a JSON file containing one object, an array of objects, or one of these per line.

    Spark reads only the first document of a line or file and ignores the rest, so the full text
    is validated first. Any other layout or a corrupt file raises an error.
    """
    lines_df = spark.read.text(escape_glob(path)).where(col("value").rlike(r"\S"))
    is_multiline = not _all_single_json_documents(lines_df)
    df = _build_reader(spark, schema).json(
        escape_glob(path), multiLine=is_multiline, mode="FAILFAST"
    )
    if is_multiline and not _all_single_json_documents(
        spark.read.text(escape_glob(path), wholetext=True)
    ):
        raise ValueError(f"{path} is neither one JSON document nor one on each line.")
    return df


def read_parquet(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read Parquet, using the embedded schema unless one is provided."""
    return _build_reader(spark, schema).parquet(escape_glob(path))


READERS = {"csv": read_csv, "json": read_json, "parquet": read_parquet}


def read_file(
    spark: SparkSession, path: str, file_format: str, schema: Schema = None
) -> DataFrame:
    """Read a file, or a folder of part files, in one of the :data:`READERS` formats."""
    if file_format not in READERS:
        raise ValueError(
            f"Cannot read {path}: {file_format!r} is none of {list(READERS)}."
        )
    return READERS[file_format](spark, path, schema)


def _can_split(lines_df: DataFrame, path: str, header: str) -> bool:
    """Return whether the CSV file is large enough to split and safe to parse line by line.

    A parallel scan checks for lines that would change the parsed rows or types: unclosed quotes,
    whitespace-only lines, stray carriage returns and repeated headers.
    """
    spark = lines_df.sparkSession
    if Location(spark, path).size() <= get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return False
    line = regexp_replace("value", r"\A\uFEFF|\r\z", "")
    unquoted = regexp_replace(line, r'(?<![^,])(?:"[^"]*+")++(?![^,])', "x")
    is_header = line == header.strip("\ufeff\r")
    unsafe_line_count, header_count = lines_df.agg(
        count_if(unquoted.rlike(r'"|\A[\x00- ]+\z') | line.contains("\r")),
        count_if(is_header),
    ).first()
    return not unsafe_line_count and 0 < header_count <= len(lines_df.inputFiles())


def _all_single_json_documents(text_df: DataFrame) -> bool:
    wrapped = concat(lit("["), btrim("value", lit("\ufeff")), lit(",0]"))
    return text_df.where(~json_array_length(wrapped).eqNullSafe(2)).isEmpty()


def _build_reader(spark: SparkSession, schema: Schema) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)
