"""Strict parsing of archived CSV files, using each file's own header.

Spark's CSV reader tolerates malformed quoting, applies one header to all files and does not report
line numbers, which makes it unsuitable for quarantining bad records. This parser does not support
multiline records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from starmart.functions.text import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    empty_to_null,
    is_full_match,
    parse_date,
    parse_integer,
    parse_timestamp,
)

OK, BAD_SHAPE = "ok", "bad_shape"

# A field is either quoted, with inner quotes escaped by doubling, or has no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

USER_COLUMNS = {
    "user_id": "bigint",
    "location": "string",
    "account_status": "string",
    "updated_at": "timestamp",
}

PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "bigint": lambda text: parse_integer(trim(text)),
    "date": parse_date,
    "timestamp": parse_timestamp,
    "string": lambda text: text,
}

# Ordered from narrowest to widest type; a column that matches none falls back to string.
TYPE_CHECKS: Mapping[str, Callable[[Column], Column]] = {
    "bigint": lambda text: parse_integer(text).isNotNull(),
    "double": lambda text: is_full_match(text, DECIMAL_PATTERN),
    "boolean": lambda text: is_full_match(text, BOOLEAN_PATTERN),
    "date": lambda text: parse_date(text).isNotNull(),
    "timestamp": lambda text: parse_timestamp(text).isNotNull(),
}


def split_lines(content_col: str, limit: int = -1) -> Column:
    """Strip any byte-order mark and split the file content on LF or CRLF."""
    return split(regexp_replace(content_col, r"\A\ufeff", ""), r"\r?\n", limit)


def column_names(header_fields: Column) -> Column:
    """Normalize header fields to trimmed, lowercase column names."""
    return transform(header_fields, lambda field: lower(trim(field)))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def parse_records(
    files: DataFrame, schema: Mapping[str, str] = USER_COLUMNS
) -> DataFrame:
    """Parse each record into ``path``, ``line_no``, ``status``, typed columns and ``raw_line``.

    Columns are matched by name. Empty fields and missing columns are null; extra columns are
    ignored. The status is ``bad_shape``, ``bad_<column>`` for the first value that fails to parse,
    or ``ok``. Typed columns are set only for valid records, and ``raw_line`` only for invalid ones.
    """
    records = _tokenize_files(files).where("line_no > 1")
    lineage_columns = ["path", "line_no", "line"]
    raw_records = records.select(
        *lineage_columns,
        _has_expected_field_count().alias("well_shaped"),
        *(_get_field_by_name(name).alias(f"{name}_text") for name in schema),
    )
    typed_records = raw_records.withColumns(
        {
            name: PARSERS[data_type](col(f"{name}_text"))
            for name, data_type in schema.items()
        }
    )
    status = when(~col("well_shaped"), BAD_SHAPE)
    for name in schema:
        status = status.when(
            col(f"{name}_text").isNotNull() & isnull(name), f"bad_{name}"
        )
    is_ok = col("status") == OK
    return typed_records.withColumn("status", status.otherwise(OK)).select(
        "path",
        "line_no",
        "status",
        *(when(is_ok, col(name)).alias(name) for name in schema),
        when(~is_ok, col("line")).alias("raw_line"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type of each file's columns from all of its well-formed records.

    ``loses_zeros`` flags numeric columns with leading zeros, such as ``007``. These are probably
    identifiers that loading with the inferred type would alter.
    """
    # The header line adds a null per column, so that a column without values is still reported.
    empty_array = array().cast("array<string>")
    values = when(col("line_no") == 1, empty_array).when(
        _has_expected_field_count(), col("fields")
    )
    cells = _tokenize_files(files).select(
        "path",
        posexplode(arrays_zip("header", values.alias("text"))).alias("index", "cell"),
    )
    value = empty_to_null(col("cell.text"))
    column_stats = cells.groupBy(
        "path",
        (col("index") + 1).alias("position"),
        col("cell.header").alias("column_name"),
    ).agg(
        count(value).alias("value_count"),
        bool_or(value.rlike(r"\A0[0-9]")).alias("zero_padded"),
        *(
            bool_and(when(value.isNotNull(), matches_type(value))).alias(
                f"fits_{data_type}"
            )
            for data_type, matches_type in TYPE_CHECKS.items()
        ),
    )
    candidate_types = [
        when(col(f"fits_{data_type}"), data_type) for data_type in TYPE_CHECKS
    ]
    inferred_type = coalesce(*candidate_types, lit("string"))
    return column_stats.select(
        "path",
        "position",
        "column_name",
        inferred_type.alias("inferred_type"),
        "value_count",
        (inferred_type.isin("bigint", "double") & col("zero_padded")).alias(
            "loses_zeros"
        ),
    )


def _tokenize_files(files: DataFrame) -> DataFrame:
    """Return one row per header or non-empty data line, with its fields and its file's header."""
    with_lines = files.where(col("content") != "").select(
        "path", split_lines("content").alias("lines")
    )
    with_header = with_lines.withColumn(
        "header", column_names(split_fields(col("lines")[0]))
    )
    lines = with_header.select(
        "path", "header", posexplode("lines").alias("index", "line")
    )
    return lines.where("index = 0 OR line != ''").select(
        "path",
        (col("index") + 1).alias("line_no"),
        "line",
        "header",
        split_fields(col("line")).alias("fields"),
    )


def _has_expected_field_count() -> Column:
    return coalesce(array_size("fields") == array_size("header"), lit(False))


def _get_field_by_name(name: str) -> Column:
    index = array_position("header", name).cast("int") - 1
    return empty_to_null(get("fields", index))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
