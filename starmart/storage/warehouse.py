"""The warehouse's medallion layers: bronze (raw), silver (keyed) and gold (facts)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.columns import quoted
from starmart.functions.times import utc_now
from starmart.storage.files import Location
from starmart.storage.scratch import get_scratch_root
from starmart.storage.tables import (
    ROWS_PER_FILE,
    ManagedTable,
    PartitionedTable,
    UnpartitionedTable,
)


@dataclass(frozen=True)
class Layer:
    """A catalog database and the directory that stores its tables.

    Existing managed tables in the database are writable only if ``take_over`` is set.
    """

    database: str
    folder: Location
    take_over: bool = False

    @classmethod
    def open(
        cls,
        name: str,
        folder: Location,
        catalog: str | None = None,
        take_over: bool = False,
    ) -> Layer:
        """Open the named layer, creating its database if it does not exist."""
        database = ".".join(quoted(part) for part in (catalog, name) if part)
        statement = f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder"
        folder.spark.sql(statement, {"folder": folder.path})
        return cls(database, folder, take_over)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(self, name: str) -> UnpartitionedTable | ManagedTable:
        qualified_name = self._qualified(name)
        catalog = self.spark.catalog
        can_take_over = self.take_over and catalog.tableExists(qualified_name)
        if can_take_over and catalog.getTable(qualified_name).tableType == "MANAGED":
            return ManagedTable(qualified_name, self.folder / "_staging" / name)
        return UnpartitionedTable(qualified_name, self.folder / name)

    def partitioned_table(
        self,
        name: str,
        partitioned_by: Mapping[str, str],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> PartitionedTable:
        qualified_name = self._qualified(name)
        folder = self.folder / name
        staging_dir = self.folder / "_staging" / name
        return PartitionedTable(
            qualified_name, folder, partitioned_by, staging_dir, rows_per_file
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace an unpartitioned table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def _qualified(self, name: str) -> str:
        # Prevent path traversal: the name is used for a directory that gets overwritten.
        if not name.replace("_", "").isalnum():
            raise ValueError(
                f"A table name takes letters, digits and underscores, not {name!r}."
            )
        return f"{self.database}.{quoted(name)}"


@dataclass(frozen=True)
class Warehouse:
    """The three layers and a root directory for non-table data: models, exports and stream state."""

    root: Location
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        *,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        gold_path: str | None = None,
        catalog: str | None = None,
        bronze_catalog: str | None = None,
        silver_catalog: str | None = None,
        gold_catalog: str | None = None,
        take_over: bool = False,
    ) -> Warehouse:
        """Open the warehouse at ``root``. Use ``gold_path`` to put gold where consumers can read it.

        ``catalog`` is the default for layers without their own catalog. With ``take_over``, loads
        also write to existing managed tables of the same name created by another application.
        """
        root_dir = Location(spark, root).absolute()
        gold_dir = (
            Location(spark, gold_path).absolute() if gold_path else root_dir / gold
        )
        return cls(
            root_dir,
            Layer.open(bronze, root_dir / bronze, bronze_catalog or catalog, take_over),
            Layer.open(silver, root_dir / silver, silver_catalog or catalog, take_over),
            Layer.open(gold, gold_dir, gold_catalog or catalog, take_over),
        )

    @classmethod
    def sandbox(cls, spark: SparkSession, take_over: bool = False) -> Warehouse:
        """Create an empty warehouse in scratch space for runs that must not modify real tables."""
        root = get_scratch_root(spark).new_folder("warehouse")
        databases = {
            layer: f"{layer}_{root.name[-12:]}"
            for layer in ("bronze", "silver", "gold")
        }
        return cls.open(spark, root.path, **databases, take_over=take_over)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def new_version(self, artifact_type: str, name: str) -> Location:
        """Return an unused directory under ``<root>/<artifact_type>/<name>``, sortable by time."""
        version_dir = (self.root / artifact_type / name).new_folder(
            f"{utc_now():%Y%m%dT%H%M%S%f}"
        )
        return Location(self.spark, version_dir.path)
