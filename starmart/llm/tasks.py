"""Helpers to run Python on size-limited Arrow batches in Spark tasks and materialize results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import starmart
from starmart.session import unless_configured
from starmart.storage.scratch import Workspace, get_scratch_root, workspace

BATCH_BYTES = 2**20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
ColumnFunction = Callable[..., Column]

_SHIPPED_APP_IDS: set[str] = set()
_SHIP_LOCK = threading.Lock()


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    max_batch_bytes: int = BATCH_BYTES,
) -> ColumnFunction:
    """Create an Arrow UDF from a function taking a list per column and returning a value per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches, max_batch_bytes):
            args = (column.to_pylist() for column in batch.flatten())
            yield pa.array(func(*args), arrow_type)

    # The UDF is deterministic. The flag only stops filter pushdown from evaluating it twice.
    udf = arrow_udf(evaluate, return_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> ColumnFunction:
    """Create a UDF from a row-at-a-time function. Data is transferred in Arrow batches."""
    return make_batch_udf(
        spark, lambda *columns: list(map(func, *columns)), return_type
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pieces(batches, BATCH_BYTES)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(evaluate, schema)


def pieces(batches: Iterable[Rows], max_bytes: int) -> Iterator[Rows]:
    """Recursively halve batches to fit ``max_bytes``. A single oversized row is never split."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from pieces([batch[:mid], batch[mid:]], max_bytes)
        elif len(batch):
            yield batch


@contextmanager
def lean_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace that cleans up each step's shuffle files once its result is materialized."""
    with unless_configured(spark, SHUFFLE_CLEANUP_CONF), workspace(spark) as scratch:
        yield scratch


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to executors, unless it was already deployed as an archive."""
    package_dir = Path(starmart.__file__).parent
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        staging_dir = get_scratch_root(spark).new_folder("library")
        zip_path = (staging_dir / f"{staging_dir.name}.zip").absolute()
        zip_path.write_bytes(buffer.getvalue())
        staging_dir.remove_at_exit()
        sc.addPyFile(zip_path.path)
        _SHIPPED_APP_IDS.add(sc.applicationId)
