"""Column profiling: exact statistics for every column of a table in a single scan."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    isnull,
    length,
    lit,
    sequence,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from starmart.functions.columns import as_column
from starmart.functions.measures import total
from starmart.operators.stacking import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with its 1-based ``position``, ``column_name`` and ``data_type``.

    All columns get ``row_count``, ``null_count``, ``distinct_count`` and ``top_count`` (frequency
    of the most common non-null value). String columns also get ``blank_count`` (empty or all
    spaces), ``padded_count`` (non-blank values with leading or trailing spaces), ``max_length``
    and ``text_length``.
    """
    value_counts = _value_counts(df)
    text = col("text")
    count = col("count")
    is_null = col("is_null")
    is_blank = trim(text) == ""
    text_statistics = {
        "blank_count": total(when(is_blank, count)),
        "padded_count": total(when(~is_blank & (trim(text) != text), count)),
        "max_length": F.max(length(text)),
        "text_length": total(length(text) * count),
    }

    def get_field_property(getter: Callable[[StructField], object]) -> Column:
        return element_at(lit([getter(field) for field in df.schema]), col("position"))

    is_text = get_field_property(lambda field: isinstance(field.dataType, StringType))
    return value_counts.groupBy("position").agg(
        get_field_property(lambda field: field.name).alias("column_name"),
        get_field_property(lambda field: field.dataType.simpleString()).alias(
            "data_type"
        ),
        total(count).alias("row_count"),
        total(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        coalesce(F.max(when(~is_null, count)), lit(0)).alias("top_count"),
        *(when(is_text, value).alias(name) for name, value in text_statistics.items()),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column.

    The table is unpivoted into one value column (slot) per data type, so atomic values are compared
    in their native type and partial aggregation collapses frequent values before the shuffle.
    """
    dtypes = dict.fromkeys(["string", *map(_slot_type, df.schema)])
    slots = {
        dtype: "text" if dtype == "string" else f"slot{i}"
        for i, dtype in enumerate(dtypes)
    }
    position = col("_position")

    def build_slot_column(dtype: str) -> Column:
        return coalesce(
            *(
                when(position == index, _slot_value(field))
                for index, field in enumerate(df.schema, start=1)
                if _slot_type(field) == dtype
            ),
            lit(None).cast(dtype),
        )

    all_positions = explode(sequence(lit(1), lit(len(df.columns))))
    unpivoted = df.withColumn("_position", all_positions).select(
        position.alias("position"),
        *(build_slot_column(dtype).alias(slot) for dtype, slot in slots.items()),
    )
    is_null = reduce(and_, map(isnull, slots.values()))
    counts = unpivoted.groupBy(*unpivoted.columns).count()
    counts = counts.select("position", "text", is_null.alias("is_null"), "count")
    # Add an uncounted placeholder row per column so that empty tables are still profiled.
    return union_by_name(
        [counts, df.sparkSession.range(1).select(all_positions.alias("position"))]
    )


def _slot_type(field: StructField) -> str:
    return (
        field.dataType.simpleString()
        if isinstance(field.dataType, AtomicType)
        else "string"
    )


def _slot_value(field: StructField) -> Column:
    value = as_column(field.name)
    return value if isinstance(field.dataType, AtomicType) else to_json(value)
