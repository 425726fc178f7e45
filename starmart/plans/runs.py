"""Restartable runs that publish both synthetic facts, and the end-to-end warehouse load.

The two facts commit separately, so a failure between commits leaves one of them stale. Each run
therefore first checkpoints its settings in the gold folder, then writes a marker file as each fact
commits. :func:`resume_gold` needs only this checkpoint to finish the run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starmart.functions.draws import DEFAULT_SEED
from starmart.functions.times import utc_now
from starmart.plans.bronze import load_bronze
from starmart.plans.gold import (
    SYNTHETIC_FACTS,
    Fact,
    get_excluded_article_keys,
    publish,
    require_unique_dimension_keys,
    build_synthetic_fact,
)
from starmart.plans.silver import (
    ARTICLES,
    DIMENSIONS,
    load_silver,
    deduplicate_extract,
    merge_dimension,
)
from starmart.session import run_concurrently
from starmart.storage.files import Location
from starmart.storage.warehouse import Layer, Warehouse

CHANGED_ARTICLES = "dim_articles_changed"
SETTINGS_FILE = "settings.json"


class LayerFailedError(RuntimeError):
    """Raised when a layer fails to load. Earlier layers are complete; later ones are untouched."""

    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"The {layer} layer failed: {cause}")
        self.layer = layer


@contextmanager
def loading(layer: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a :class:`LayerFailedError` for this layer."""
    try:
        yield
    except Exception as error:
        raise LayerFailedError(layer, error) from error


@dataclass(frozen=True)
class GoldRun:
    """Settings for one run. ``articles_table`` names the silver table of articles to process."""

    warehouse: Warehouse
    notes: Location
    as_of: datetime
    seed: int
    articles_table: str
    facts: Sequence[str] = tuple(fact.name for fact in SYNTHETIC_FACTS)

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        as_of: datetime | None = None,
        seed: int = DEFAULT_SEED,
        articles_table: str = ARTICLES.name,
        facts: Sequence[Fact] = SYNTHETIC_FACTS,
    ) -> GoldRun:
        """Checkpoint a new run. ``as_of`` defaults to now and is shared by both facts."""
        runs_folder = _get_runs_folder(warehouse)
        run_number = 1 + max(
            (int(folder.name) for folder in runs_folder.children()), default=0
        )
        fact_names = [fact.name for fact in facts]
        settings = {"seed": seed, "articles_table": articles_table, "facts": fact_names}
        run = cls(
            warehouse, runs_folder / f"{run_number:08d}", as_of or utc_now(), **settings
        )
        settings_json = json.dumps({"as_of": run.as_of.isoformat(), **settings})
        (run.notes / SETTINGS_FILE).write_note(settings_json)
        return run

    @classmethod
    def latest(cls, warehouse: Warehouse) -> GoldRun | None:
        """Return the most recently started run, whether or not it finished."""
        for run_folder in reversed(_get_runs_folder(warehouse).children()):
            if settings_json := (run_folder / SETTINGS_FILE).read_note():
                settings = json.loads(settings_json)
                as_of = datetime.fromisoformat(settings.pop("as_of"))
                return cls(warehouse, run_folder, as_of, **settings)
        return None

    def unpublished(self) -> list[Fact]:
        requested = (fact for fact in SYNTHETIC_FACTS if fact.name in self.facts)
        return [fact for fact in requested if not self._tick(fact).exists()]

    def publish(self, fact: Fact) -> None:
        silver = self.warehouse.silver
        gold = self.warehouse.gold
        require_unique_dimension_keys(fact, silver)
        fact_df = build_synthetic_fact(
            fact, silver, self.as_of, self.seed, self.articles_table
        )
        if self.articles_table == ARTICLES.name:
            publish(fact_df, fact, gold, verify=False)
        else:
            excluded_keys = get_excluded_article_keys(silver, self.articles_table)
            publish(fact_df, fact, gold, verify=False, bystanders=excluded_keys)
        self._tick(fact).write_note(utc_now().isoformat())

    def finish(self) -> None:
        """Publish any facts this run has not published yet."""
        run_concurrently(self.warehouse.spark, self.publish, self.unpublished())

    def _tick(self, fact: Fact) -> Location:
        return self.notes / f"{fact.name}.published"


def resume_gold(warehouse: Warehouse) -> GoldRun | None:
    """Resume the latest run with its saved settings. Return it, or None if nothing was pending."""
    run = GoldRun.latest(warehouse)
    if run is None or not run.unpublished():
        return None
    run.finish()
    return run


def load_article_changes(changes: DataFrame, silver: Layer) -> str:
    """Merge changed articles into their dimension ahead of an incremental fact rebuild.

    Returns the name of a silver table containing only the members in ``changes``, with their keys.
    """
    merge_dimension(changes, ARTICLES, silver)
    articles = silver.read(ARTICLES.name)
    changed = articles.join(
        deduplicate_extract(changes, ARTICLES), ARTICLES.hash_key, "left_semi"
    )
    silver.store(CHANGED_ARTICLES, changed.select(*articles.columns))
    return CHANGED_ARTICLES


def load_warehouse(
    landing_folder: str,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    *,
    file_format: str | None = None,
    bronze_mode: str = "overwrite",
    silver_mode: str = "overwrite",
    facts: Sequence[Fact] = SYNTHETIC_FACTS,
) -> None:
    """Load landing files into bronze, silver and gold, each layer reading from the previous one.

    The default modes suit full extracts. For an incremental batch, use ``append`` for bronze and
    ``merge_newer`` for silver. Existing dimensions absent from the batch are left unchanged.
    """
    as_of = as_of or utc_now()
    with loading("bronze"):
        ingested = load_bronze(
            landing_folder, warehouse.bronze, file_format, bronze_mode
        )
    with loading("silver"):
        dimensions_to_load = [
            dimension
            for dimension in DIMENSIONS
            if dimension.name in ingested
            or not warehouse.silver.table(dimension.name).exists()
        ]
        load_silver(warehouse.bronze, warehouse.silver, dimensions_to_load, silver_mode)
    with loading("gold"):
        GoldRun.start(warehouse, as_of, seed, facts=facts).finish()


def _get_runs_folder(warehouse: Warehouse) -> Location:
    return warehouse.gold.folder / "_runs"
