"""Parquet tables in the Spark catalog that can be safely rewritten from their own data.

Spark's overwrite mode truncates a table before writing and rejects a query that reads from the same
table. Each table type works around this differently:

* :class:`UnpartitionedTable` writes to a second directory and then switches the catalog location.
* :class:`PartitionedTable` stages the new data for the affected partitions and records a pending
  commit before overwriting them. The next writer completes an interrupted overwrite.
* :class:`ManagedTable` uses the same staging approach to overwrite an entire managed table.

Each table supports one writer at a time. Its directory is the source of truth: if the catalog entry
is lost, as happens between runs with Spark's default catalog, it is re-registered on first use.
"""

from __future__ import annotations

import json
import posixpath
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array, col, lit, min_by
from pyspark.sql.types import FractionalType, IntegralType, StructType

from starmart.functions.columns import as_column, quoted
from starmart.functions.keys import encode_key
from starmart.functions.text import empty_to_null
from starmart.session import MAX_CONCURRENT_JOBS, run_concurrently
from starmart.storage.files import KEYED_CODEC, SUCCESS_MARKER, Location, OwnedFolder

Transform = Callable[[DataFrame], DataFrame]

# Some clusters disable success markers, but they are needed here to detect incomplete writes.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
GENERATION_MARKER = "_generation"
ROWS_PER_FILE = 1_000_000
# Filename prefix of the staged file used to overwrite a partition before the rest are moved in.
OPENER_PREFIX = "opener-"
OPENED_MARKER = "_opened"


class SchemaMismatchError(ValueError):
    """Raised when writing to a table would lose columns or numeric precision."""


class ForeignTableError(RuntimeError):
    """Raised when a table of the same name was created elsewhere and must not be written to."""


class Table(ABC):
    """A catalog table that may not exist yet. ``name`` is qualified and quoted."""

    partitioned_by: Mapping[str, str] = {}

    def __init__(self, name: str, folder: Location):
        self.spark = folder.spark
        self.name = name
        self.folder = folder

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) or self._register_from_folder()

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"Table {self.name} has not been written yet.")
        return self.spark.table(self.name)

    def read_for_update(self) -> DataFrame:
        """Read the table in the consistent state that a writer needs to compute changes."""
        return self.read()

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast the columns of ``df`` to match the table schema."""
        schema = self.read().schema
        if sorted(df.columns) != sorted(schema.names):
            raise SchemaMismatchError(
                f"{self.name} has {schema.names}, not {df.columns}."
            )
        for field in df.schema:
            target_type = schema[field.name].dataType
            if isinstance(field.dataType, FractionalType) and isinstance(
                target_type, IntegralType
            ):
                raise SchemaMismatchError(
                    f"{field.name} of {self.name} cannot hold fractions."
                )
        return df.to(schema)

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Create the table, or replace its data and schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows as new files, creating the table if it does not exist."""

    @abstractmethod
    def rewrite(
        self,
        transform: Transform,
        touching: Transform | None = None,
        layout: Transform | None = None,
    ) -> None:
        """Replace the table's data with ``transform(existing_df)``. An interruption loses no data.

        ``touching(existing_df)`` returns rows that identify the only partitions allowed to change.
        ``transform`` then receives only those partitions, and all others are left untouched.
        ``layout`` repartitions and sorts the result before it is written.
        """

    @abstractmethod
    def discard_history(self) -> None:
        """Purge any files that still hold data from before the last rewrite."""

    @abstractmethod
    def _register_from_folder(self) -> bool:
        """Register the table in the catalog if its directory contains one."""

    def _catalog_location(self) -> Location | None:
        """Return the table's location from the catalog, or None if it is not registered."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).collect()
        details = json.loads(description[0][0])
        if details["type"] != "EXTERNAL":
            raise ForeignTableError(
                f"{self.name} is {details['type']}; choose another name."
            )
        return Location(self.spark, details["location"]).absolute()

    def _register(self, schema: StructType, location: Location) -> None:
        """Create or recreate the catalog entry. The table is external, so no files are modified."""
        partition_cols = ", ".join(map(quoted, self.partitioned_by))
        clause = f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        if self._catalog_location():
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) "
            f"USING parquet {clause} LOCATION :location",
            {"location": location.path},
        )


class UnpartitionedTable(Table):
    """An unpartitioned table that alternates between two directories (blue/green slots).

    Each replacement is written once and becomes visible atomically. Queries that are already
    running can still finish on the old files.
    """

    SLOTS = ("blue", "green")

    def attach(self, location: Location, schema: StructType) -> None:
        """Register Parquet files at another location as this table. They are never modified."""
        self._register(schema, location)

    def replace(self, df: DataFrame) -> None:
        exists = self.exists()
        target = self._idle_slot() if exists else self.folder / self.SLOTS[0]
        _build_writer(df).mode("overwrite").option(
            SUCCESS_MARKER_SETTING, True
        ).parquet(target.path)
        latest_generation = max(_generation(self.folder / slot) for slot in self.SLOTS)
        (target / GENERATION_MARKER).write_note(str(latest_generation + 1))
        if exists and self.read().schema == df.schema.toNullable():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :path", {"path": target.path}
            )
        else:
            self._register(df.schema, target)

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)
        elif live_slot := self._live_slot():
            _build_append_writer(self.conform(df)).parquet(live_slot.path)
            self.spark.catalog.refreshTable(self.name)
        else:
            self.replace(self.read().union(self.conform(df)))

    def rewrite(
        self,
        transform: Transform,
        touching: Transform | None = None,
        layout: Transform | None = None,
    ) -> None:
        df = transform(self.read())
        self.replace(layout(df) if layout else df)

    def discard_history(self) -> None:
        # Omit the success marker so the emptied slot is never mistaken for the latest version.
        writer = (
            self.read()
            .limit(0)
            .write.mode("overwrite")
            .option(SUCCESS_MARKER_SETTING, False)
        )
        writer.parquet(self._idle_slot().path)

    def _live_slot(self) -> Location | None:
        """Return the slot the catalog points to, or None if the table is attached elsewhere."""
        location = self._catalog_location()
        slots = (self.folder / slot for slot in self.SLOTS)
        return next((slot for slot in slots if slot.absolute() == location), None)

    def _idle_slot(self) -> Location:
        live_slot = self._live_slot()
        return next(
            self.folder / slot for slot in self.SLOTS if self.folder / slot != live_slot
        )

    def _register_from_folder(self) -> bool:
        slots = [self.folder / slot for slot in self.SLOTS]
        committed = [slot for slot in slots if (slot / SUCCESS_MARKER).exists()]
        if committed:
            # Modification time only breaks ties between slots that predate generation markers.
            committed.sort(
                key=lambda slot: (slot / SUCCESS_MARKER).modified_at(), reverse=True
            )
            latest_slot = max(committed, key=_generation)
            self._register(
                self.spark.read.parquet(latest_slot.path).schema, latest_slot
            )
        return bool(committed)


class PartitionedTable(Table):
    """A table with one subdirectory per partition; ``partitioned_by`` maps columns to SQL types.

    On read, partition columns come last and empty strings in them become null. Data is shuffled
    by the partition columns before writing, unless ``arranged`` indicates that it already has been.
    """

    def __init__(
        self,
        name: str,
        folder: Location,
        partitioned_by: Mapping[str, str],
        staging_dir: Location,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(name, folder)
        self.partitioned_by = partitioned_by
        self.rows_per_file = rows_per_file
        self._staging = staging_dir
        self._pending = staging_dir / "pending.json"

    def read_for_update(self) -> DataFrame:
        self._finish_pending()
        return self.read()

    def partitions_of(self, df: DataFrame, columns: Sequence[str] = ()) -> Column:
        """Return a predicate that prunes this table to the partitions present in ``df``.

        If ``columns`` is given, only those partition columns are compared.
        """
        return self._within(self._partitions(df, columns), columns)

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Create the table, or stage the new data and then overwrite the existing data."""
        if self.exists():
            self._require_own_folder()
            staged = _stage(df, self._staging)
            self._note_pending(
                staged=staged.name, schema=df.schema.jsonValue(), whole=True
            )
            self._finish_pending()
            staged.remove()
            return
        if any(
            (self.folder / slot / SUCCESS_MARKER).exists()
            for slot in UnpartitionedTable.SLOTS
        ):
            raise ForeignTableError(f"{self.folder.path} holds an unpartitioned table.")
        self._note_pending()
        self._overwrite(self._balanced(df, arranged), "static")
        self._register(df.schema, self.folder)
        self._finish_pending()

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        self._finish_pending()
        if not self.exists():
            self.replace(df, arranged)
            return
        self._note_pending()
        self._write(_build_append_writer(self._balanced(self.conform(df), arranged)))
        self._finish_pending()

    def amend(
        self,
        touching: DataFrame,
        keep: Transform,
        added: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Filter the partitions in ``touching`` with ``keep`` and append ``added`` to the table.

        Data is staged in its final file layout. Spark overwrites each affected partition with its
        smallest staged file and the rest are moved into place, so most rows are written only once.
        """
        existing_df = self.read_for_update()
        affected = self._partitions(touching)
        if not affected:
            self.append(added, arranged)
            return
        retained_df = keep(existing_df.where(self._within(affected)))
        df = retained_df.unionByName(self._balanced(self.conform(added), arranged))
        staged = _stage_with_writer(self._in_folders(_build_writer(df)), self._staging)

        staged_df = self.spark.read.schema(existing_df.schema).parquet(staged.path)
        files_df = staged_df.where(col("_metadata.row_index") == 0)
        smallest = min_by("_metadata.file_path", "_metadata.file_size").alias("_opener")
        overwrite_files = (
            files_df.where(self._within(affected))
            .groupBy(*self.partitioned_by)
            .agg(smallest)
        )
        overwrite_files = dict(
            overwrite_files.select(
                encode_key(*self._partition_texts(())), "_opener"
            ).collect()
        )
        for uri in overwrite_files.values():
            *subdirs, filename = map(
                unquote, uri.split("/")[-1 - len(self.partitioned_by) :]
            )
            partition_dir = staged / posixpath.join(*subdirs)
            (partition_dir / filename).move_to(
                partition_dir / f"{OPENER_PREFIX}{filename}"
            )
        if not overwrite_files:
            (staged / OPENED_MARKER).write_note("")

        to_drop = [
            values for key, values in affected.items() if key not in overwrite_files
        ]
        schema = existing_df.schema.jsonValue()
        self._note_pending(
            staged=staged.name, schema=schema, emptied=to_drop, as_files=True
        )
        self._finish_pending()
        staged.remove()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not read from this table.

        The table directory is not listed, so the cost is independent of the total partition count.
        """
        self._finish_pending()
        if not self.exists():
            self.replace(df)
            return
        self._overwrite(self._balanced(self.conform(df)), "dynamic")
        for values in self._partitions(df).values():
            self._on_partition(f"ALTER TABLE {self.name} ADD IF NOT EXISTS", values)
        self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self,
        transform: Transform,
        touching: Transform | None = None,
        layout: Transform | None = None,
    ) -> None:
        existing_df = self.read_for_update()
        affected = self._partitions(touching(existing_df) if touching else existing_df)
        if touching:
            if not affected:
                return
            existing_df = existing_df.where(self._within(affected))

        staged = _stage(self.conform(transform(existing_df)), self._staging)
        non_empty = self._partitions(
            self.spark.read.schema(existing_df.schema).parquet(staged.path)
        )
        if touching and not non_empty.keys() <= affected.keys():
            staged.remove()
            raise ValueError(
                f"A change to {self.name} left the partitions it had declared."
            )

        to_drop = [values for key, values in affected.items() if key not in non_empty]
        self._note_pending(
            staged=staged.name, schema=existing_df.schema.jsonValue(), emptied=to_drop
        )
        self._finish_pending(layout)
        staged.remove()

    def discard_history(self) -> None:
        _clear_stale_staging(self._staging, self.read_for_update())

    def _note_pending(self, **commit: object) -> None:
        """Record a pending commit, including its staged data if any, before modifying the table."""
        self._pending.write_note(json.dumps(commit))

    def _finish_pending(self, layout: Transform | None = None) -> None:
        """Complete the pending commit and update the catalog. This is idempotent."""
        try:
            commit = json.loads(self._pending.read_note())
        except json.JSONDecodeError:
            # A missing or truncated commit record means that no write has started.
            return
        if commit:
            schema = StructType.fromJson(commit["schema"])
            staged = self._staging / commit["staged"]
            replace_all = commit.get("whole")
            if commit.get("as_files"):
                self._move_in(staged, schema)
            else:
                df = self.spark.read.schema(schema).parquet(staged.path)
                self._overwrite(
                    (layout or self._balanced)(df),
                    "static" if replace_all else "dynamic",
                )
            if replace_all or not self.spark.catalog.tableExists(self.name):
                self._register(schema, self.folder)
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.recoverPartitions(self.name)
        for values in commit.get("emptied", ()):
            self._drop_partition(values)
        self._pending.write_note("")

    def _move_in(self, staged: Location, schema: StructType) -> None:
        if not (staged / OPENED_MARKER).exists():
            reader = self.spark.read.schema(schema).option(
                "pathGlobFilter", f"{OPENER_PREFIX}*"
            )
            self._overwrite(reader.parquet(staged.path), "dynamic")
            # Mark the overwrite as done: repeating it would delete the files already moved in.
            (staged / OPENED_MARKER).write_note("")
        paths = [
            path
            for path, _ in staged.walk()
            if posixpath.basename(path).startswith("part-")
        ]

        def move_files(worker_index: int) -> None:
            for path in paths[worker_index::MAX_CONCURRENT_JOBS]:
                (staged / path).move_to(self.folder / path)

        run_concurrently(
            self.spark, move_files, range(min(len(paths), MAX_CONCURRENT_JOBS))
        )

    def _drop_partition(self, values: list[str | None]) -> None:
        nulls = ", ".join(["NULL"] * (len(self.read().columns) - len(values)))
        # Dropping a partition of an external table leaves its files behind, so empty it first.
        self._on_partition(
            f"INSERT OVERWRITE {self.name}", values, f"SELECT {nulls} WHERE false"
        )
        self._on_partition(f"ALTER TABLE {self.name} DROP IF EXISTS", values)

    def _on_partition(
        self, prefix: str, values: list[str | None], suffix: str = ""
    ) -> None:
        """Run SQL with a ``PARTITION`` clause. Values are bound parameters, never interpolated."""
        params = {f"value{index}": value for index, value in enumerate(values)}
        spec = ", ".join(
            f"{quoted(name)} = :{param}"
            for name, param in zip(self.partitioned_by, params)
        )
        self.spark.sql(f"{prefix} PARTITION ({spec}) {suffix}", params)

    def _partition_texts(self, columns: Sequence[str]) -> list[Column]:
        names = columns or self.partitioned_by
        return [empty_to_null(as_column(name).cast("string")) for name in names]

    def _partitions(
        self, df: DataFrame, columns: Sequence[str] = ()
    ) -> dict[str, list[str | None]]:
        """Map encoded partition keys to values, with one entry per directory as in the catalog."""
        distinct_df = df.select(*(columns or self.partitioned_by)).distinct()
        string_cols = self._partition_texts(columns)
        return dict(
            distinct_df.select(encode_key(*string_cols), array(*string_cols)).collect()
        )

    def _within(
        self, partitions: Mapping[str, object], columns: Sequence[str] = ()
    ) -> Column:
        return encode_key(*self._partition_texts(columns)).isin(list(partitions))

    def _balanced(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df if arranged else df.hint("rebalance", *self.partitioned_by)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._write(
            _build_writer(df).mode("overwrite").option("partitionOverwriteMode", mode)
        )

    def _write(self, writer: DataFrameWriter) -> None:
        self._in_folders(writer).parquet(self.folder.path)

    def _in_folders(self, writer: DataFrameWriter) -> DataFrameWriter:
        self._require_own_folder()
        writer.option(SUCCESS_MARKER_SETTING, True).option(
            "maxRecordsPerFile", self.rows_per_file
        )
        return writer.partitionBy(*self.partitioned_by)

    def _require_own_folder(self) -> None:
        if self._catalog_location() not in (None, self.folder.absolute()):
            raise ForeignTableError(f"{self.name} does not lie in {self.folder.path}.")

    def _register_from_folder(self) -> bool:
        self._finish_pending()
        names = [child.name for child in self.folder.children()]
        if SUCCESS_MARKER in names and any("=" in name for name in names):
            typed_cols = {
                name: lit(None).cast(dtype)
                for name, dtype in self.partitioned_by.items()
            }
            schema = (
                self.spark.read.parquet(self.folder.path).withColumns(typed_cols).schema
            )
            self._register(schema, self.folder)
            self.spark.catalog.recoverPartitions(self.name)
        return self.spark.catalog.tableExists(self.name)


class ManagedTable(Table):
    """A managed table created by another application. Its format and schema are preserved.

    ``folder`` is used only to stage replacement data.
    """

    def replace(self, df: DataFrame) -> None:
        staged = _stage(self.conform(df), self.folder)
        (self.folder / "pending").write_note(staged.name)
        self._finish_pending()
        staged.remove()

    def append(self, df: DataFrame) -> None:
        self.conform(df).write.insertInto(self.name)

    def rewrite(
        self,
        transform: Transform,
        touching: Transform | None = None,
        layout: Transform | None = None,
    ) -> None:
        df = transform(self.read())
        self.replace(layout(df) if layout else df)

    def read(self) -> DataFrame:
        self._finish_pending()
        return super().read()

    def discard_history(self) -> None:
        _clear_stale_staging(self.folder, self.read())

    def _register_from_folder(self) -> bool:
        return False

    def _finish_pending(self) -> None:
        name = (self.folder / "pending").read_note()
        if name and (self.folder / name).exists():
            reader = self.spark.read.schema(self.spark.table(self.name).schema)
            reader.parquet((self.folder / name).path).write.insertInto(
                self.name, overwrite=True
            )
            (self.folder / "pending").write_note("")


def _generation(slot: Location) -> int:
    return int((slot / GENERATION_MARKER).read_note() or 0)


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", KEYED_CODEC)


def _stage(df: DataFrame, staging_dir: Location) -> OwnedFolder:
    return _stage_with_writer(_build_writer(df), staging_dir)


def _stage_with_writer(writer: DataFrameWriter, staging_dir: Location) -> OwnedFolder:
    staged = staging_dir.new_folder("rows")
    try:
        writer.parquet(staged.path)
    except Exception:
        staged.remove()
        raise
    return staged


def _clear_stale_staging(staging_dir: Location, template_df: DataFrame) -> None:
    """Empty staging directories left by interrupted rewrites. Other data is overwritten in place."""
    for child in staging_dir.children():
        if child.is_folder():
            template_df.limit(0).write.mode("overwrite").parquet(child.path)


def _build_append_writer(df: DataFrame) -> DataFrameWriter:
    """Build an append-mode writer with its own temporary directory.

    Hadoop's committer commits all task output it finds in the temporary directory. With the
    default directory, that would include leftovers from an earlier append that was killed.
    """
    attempt = 1 + secrets.randbelow(2**31 - 1)
    return (
        _build_writer(df)
        .mode("append")
        .option("mapreduce.job.application.attempt.id", attempt)
    )
