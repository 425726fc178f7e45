"""Materialization of intermediate results in the shared ``spark.checkpoint.dir`` folder.

Writing a table truncates its lineage and lets it survive executor loss. Unlike a cached table, it
is columnar and has a known size, which downstream steps use for pruning and join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.storage.files import Location, OwnedFolder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return Location(spark, configured_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return Location(spark, sc.getCheckpointDir())


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    The files are deleted when the enclosing :func:`scratch_scope` ends, or otherwise at Spark exit.
    ``read_as`` sets a storage-compatible read schema, such as vectors in place of their structs.
    """
    folder = get_scratch_root(rows.sparkSession).new_folder("rows")
    materialized_df = _write_and_read(rows, folder, read_as)
    if (scope := _SCOPE.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit. Save any results before then."""
    folders: list[OwnedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


class Workspace:
    """Temporary scratch tables for a single step. See :func:`workspace`."""

    def __init__(self, folder: OwnedFolder, codec: str | None = None):
        self._folder = folder
        self._codec = codec
        self._slots: dict[str, OwnedFolder] = {}

    def keep(self, rows: DataFrame, slot: str | None = None) -> DataFrame:
        """Materialize ``rows`` in scratch storage and read them back in the workspace's session.

        Earlier data in the same ``slot`` is deleted once the new data is written, so a loop keeps
        at most two iterations on disk.
        """
        folder = self._folder.new_folder(slot or "rows")
        materialized_df = _write_and_read(rows, folder, codec=self._codec)
        if slot is not None:
            if slot in self._slots:
                self._slots[slot].remove()
            self._slots[slot] = folder
        return materialized_df


@contextmanager
def workspace(spark: SparkSession, codec: str | None = None) -> Iterator[Workspace]:
    """Yield a :class:`Workspace` whose tables are deleted when the block exits."""
    folder = get_scratch_root(spark).new_folder("work")
    try:
        yield Workspace(folder, codec)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame,
    folder: Location,
    read_as: StructType | None = None,
    codec: str | None = None,
) -> DataFrame:
    rows.write.parquet(folder.path, compression=codec)
    return folder.spark.read.schema(read_as or rows.schema).parquet(folder.path)
