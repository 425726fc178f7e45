"""Strict parsing of archived JSON files that each contain one object or one array of objects.

The text is parsed into Spark's variant type, which preserves each value's JSON type. A type
mismatch can therefore be detected per field, and only the affected column becomes null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    get,
    lit,
    md5,
    posexplode,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from starmart.functions.text import parse_date
from starmart.session import unless_configured
from starmart.storage.scratch import materialize

OK, CORRUPT = "ok", "corrupt"


def json_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer. Other values, including ``"7"`` and ``7.0``, return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Extract a JSON string. Other values return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_date(value: Column) -> Column:
    """Parse a JSON string containing a valid ``yyyy-MM-dd`` date."""
    return parse_date(json_string(value))


def json_strings(value: Column) -> Column:
    """Extract a JSON array containing only strings. Other values return null."""
    all_strings = forall(
        _elements(value), lambda element: json_string(element).isNotNull()
    )
    return when(all_strings, value.try_cast("array<string>"))


Fields = Mapping[str, tuple[str, Callable[[Column], Column]]]

ARTICLE_FIELDS: Fields = {
    "article_id": ("$.article_id", json_integer),
    "author_id": ("$.author_id", json_integer),
    "title": ("$.title", json_string),
    "category": ("$.category", json_string),
    "publish_date": ("$.publish_date", json_date),
    "language": ("$.language", json_string),
    "tags": ("$.tags", json_strings),
    "source_system": ("$.source.system", json_string),
    "source_revision": ("$.source.revision", json_integer),
}


def parse_documents(
    files_df: DataFrame,
    fields: Fields = ARTICLE_FIELDS,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Parse each file into one ``ok`` row per object, or a single ``corrupt`` row.

    Valid records are numbered from 1 and contain the parsed fields. Corrupt rows are numbered 0
    and contain ``raw_content``. For duplicate keys in an object, the last value is used. Files
    are parsed eagerly, and ``keep`` materializes the result.
    """
    with unless_configured(
        files_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return keep(_parse_records(files_df, fields))


def _parse_records(files_df: DataFrame, fields: Fields) -> DataFrame:
    # The parser ignores anything after the first document. To detect trailing content, wrap the
    # text in an array with its own hash as a sentinel, which must parse as the second element.
    wrapped = concat(lit("["), "content", lit(',"'), "seal", lit('"]'))
    document = when(get("parts", 1).try_cast("string") == col("seal"), get("parts", 0))
    is_corrupt = col("is_corrupt")
    null_placeholder = array(lit(None).cast("variant"))
    objects = when(is_corrupt, null_placeholder).otherwise(col("items"))
    records_df = (
        files_df.withColumn("seal", md5("content"))
        .withColumn("parts", _elements(try_parse_json(wrapped)))
        .withColumn("items", coalesce(_elements(document), array(document)))
        .withColumn("is_corrupt", ~forall("items", _is_object))
        .withColumn("raw_content", when(is_corrupt, col("content")))
        .select(
            "path",
            is_corrupt,
            "raw_content",
            posexplode(objects).alias("index", "record"),
        )
    )
    return records_df.select(
        "path",
        when(is_corrupt, 0).otherwise(col("index") + 1).alias("record_no"),
        when(is_corrupt, CORRUPT).otherwise(OK).alias("status"),
        *(
            convert(try_variant_get("record", json_path, "variant")).alias(name)
            for name, (json_path, convert) in fields.items()
        ),
        "raw_content",
    )


def _elements(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _is_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>").isNotNull()
