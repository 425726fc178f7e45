"""Helpers for quoting and referencing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks so dots, hyphens and spaces are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a name literally (CSV headers may contain dots), or return a Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column
