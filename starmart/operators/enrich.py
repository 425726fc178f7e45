"""Derived fact columns: load timestamps, seeded synthetic measures, KPIs and masking."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starmart.functions.columns import ColumnOrName
from starmart.functions.draws import (
    DEFAULT_SEED,
    draw,
    flag,
    uniform_amount,
    uniform_integer,
)
from starmart.functions.kpis import cpc, ctr, rpm
from starmart.functions.times import date_of, timestamp_literal, utc_now

# The distribution of each synthetic measure. Measures are independent, so clicks can exceed
# impressions: they are meant to exercise the pipeline, not to model real user behaviour.
SYNTHETIC_MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "read_time_seconds": partial(uniform_integer, below=300),
    "scroll_depth": partial(uniform_amount, maximum=100, places=2),
    "clicked_ad": partial(flag, threshold=0.7),
    "impression": partial(uniform_amount, maximum=1000, places=0),
    "clicks": partial(uniform_amount, maximum=500, places=0),
    "cost": partial(uniform_amount, maximum=200, places=2),
    "revenue": partial(uniform_amount, maximum=400, places=2),
}

# Mask values for the name columns that must not be exposed outside the warehouse.
NAME_MASKS: Mapping[str, str] = {"advertiser": "*****", "author_name": "******"}


def add_synthetic_measures(
    rows: DataFrame, key: ColumnOrName, *names: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the named :data:`SYNTHETIC_MEASURES`. Values are deterministic per key and seed."""
    return rows.withColumns(
        {name: SYNTHETIC_MEASURES[name](draw(key, name, seed)) for name in names}
    )


def add_random_flag(
    rows: DataFrame,
    key: ColumnOrName,
    name: str = "ads_flag",
    threshold: float = 0.5,
    above: Any = 1,
    otherwise: Any = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each key to one of two groups. Flags with different names are independent."""
    return rows.withColumn(
        name, flag(draw(key, name, seed), threshold, above, otherwise)
    )


def add_kpis(rows: DataFrame) -> DataFrame:
    """Add ``calc_ctr``, ``calc_cpc`` and ``calc_rpm`` at the precision stored in fact tables."""
    return rows.withColumns({"calc_ctr": ctr(), "calc_cpc": cpc(), "calc_rpm": rpm()})


def add_exact_kpis(rows: DataFrame) -> DataFrame:
    """Add the KPIs of :func:`add_kpis` at full precision, for aggregate reports."""
    return rows.withColumns(
        {"calc_ctr": ctr(None), "calc_cpc": cpc(None), "calc_rpm": rpm(None)}
    )


def mask_columns(rows: DataFrame, masks: Mapping[str, str] = NAME_MASKS) -> DataFrame:
    """Mask the given columns. Nulls are masked too, to hide which values are missing."""
    return rows.withColumns({name: lit(mask) for name, mask in masks.items()})


def stamp_load_time(rows: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``event_timestamp`` and ``event_date`` as constants that are stable across actions."""
    load_time = timestamp_literal(as_of or utc_now())
    return rows.withColumns(
        {"event_timestamp": load_time, "event_date": date_of(load_time)}
    )
