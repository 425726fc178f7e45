"""Initialize a warehouse from raw tables that are already Parquet and so need no bronze copy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.plans.silver import (
    ADS,
    ARTICLES,
    AUTHORS,
    DIMENSIONS,
    USERS,
    Dimension,
    load_silver,
)
from starmart.sources.raw import RawTables
from starmart.storage.warehouse import Layer, Warehouse

FULL_EXTRACTS = {
    USERS: "raw_users",
    ARTICLES: "raw_articles",
    AUTHORS: "raw_authors",
    ADS: "raw_ads",
}
# The synthetic engagement fact cross joins users and articles, so it uses only the panel users.
PANEL_EXTRACTS = {**FULL_EXTRACTS, USERS: "panel_users"}


def register_extract(
    raw: RawTables, source_table: str, bronze: Layer, target_table: str
) -> None:
    """Register a raw table in the catalog as a bronze table at its existing location."""
    bronze.table(target_table).attach(
        raw.location(source_table).absolute(), raw.read(source_table).schema
    )


def prepare_warehouse(
    raw: RawTables,
    warehouse: Warehouse | None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    extracts: Mapping[Dimension, str] = FULL_EXTRACTS,
) -> Warehouse:
    """Refresh the given dimensions from their extracts and return the warehouse.

    A new sandbox is created if ``warehouse`` is ``None``.
    """
    warehouse = warehouse or Warehouse.sandbox(raw.spark)
    for dimension in dimensions:
        register_extract(raw, extracts[dimension], warehouse.bronze, dimension.name)
    load_silver(warehouse.bronze, warehouse.silver, dimensions)
    return warehouse


def get_load_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``load_no`` values in ascending order, one for each load to run."""
    return sorted(row.load_no for row in df.select("load_no").distinct().collect())
