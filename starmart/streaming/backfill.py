"""Backfill historical page views into a stream that expects them in arrival order."""

from __future__ import annotations

import json
import math
from urllib.parse import unquote

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from starmart.functions.times import epoch_micros
from starmart.operators.joins import Salting
from starmart.sources.raw import SCHEMAS
from starmart.storage.files import Location, escape_glob
from starmart.storage.warehouse import Warehouse
from starmart.streaming.feeds import (
    UNLIMITED_BATCH_BYTES,
    Feed,
    StreamJob,
    default_batch_bytes,
)

WAITING, FILES_NOTE = "waiting", "files.json"


def backfill(
    job: StreamJob,
    page_views: Location,
    warehouse: Warehouse,
    batch_bytes: int | None = None,
) -> None:
    """Run the job over the full page view log. Call again to resume or to ingest new files.

    A table's files are unordered, so a watermark would drop out-of-order rows as late data. Input
    that fits in one batch is processed as one; larger input is first split by arrival time. Either
    way, each run records its input files in a manifest so that later runs skip them.
    """
    spark = warehouse.spark
    backfill_dir = warehouse.root / "backfills" / job.__name__
    reader = spark.read.schema(SCHEMAS["page_views"])
    run_dirs = [
        run_dir
        for run_dir in (backfill_dir / "intakes").children()
        if _files_of(run_dir)
    ]
    all_files = reader.parquet(page_views.path).inputFiles()
    if new_files := sorted(set(all_files).difference(*map(_files_of, run_dirs))):
        views_df = reader.parquet(*(escape_glob(unquote(file)) for file in new_files))
        new_locations = (
            [Location(spark, unquote(file)) for file in new_files] if run_dirs else []
        )
        new_bytes = sum(location.size() for location in new_locations or [page_views])
        n_batches = math.ceil(new_bytes / (batch_bytes or default_batch_bytes(spark)))
        # The stream shuffles all duplicates of a view to one task, so deduplicate first if skewed.
        has_hot_keys = bool(Salting.measure(views_df, ["view_id"]).hot_hashes)
        previously_split = any((run_dir / WAITING).exists() for run_dir in run_dirs)

        run_dirs.append(backfill_dir / "intakes" / f"{len(run_dirs):08d}")
        if has_hot_keys or previously_split or n_batches > 1:
            views_df = views_df.distinct() if has_hot_keys else views_df
            _write_batches_by_arrival(
                views_df, max(n_batches, 2), run_dirs[-1] / WAITING
            )
        else:
            job(
                Feed(page_views.path, UNLIMITED_BATCH_BYTES), warehouse
            ).awaitTermination()
        (run_dirs[-1] / FILES_NOTE).write_note(json.dumps(new_files))

    landing_dir = backfill_dir / "inbox"
    feed = Feed((landing_dir / "*").path, UNLIMITED_BATCH_BYTES)
    if landing_dir.exists():
        job(feed, warehouse).awaitTermination()
    for run_dir in run_dirs:
        for batch in (run_dir / WAITING).children():
            if batch.is_folder():
                batch.move_to(
                    landing_dir / f"{run_dir.name}-{batch.name.replace('=', '-')}"
                )
                job(feed, warehouse).awaitTermination()


def _files_of(intake: Location) -> list[str]:
    """Return the files in a run's manifest, or an empty list if it stopped before writing one."""
    try:
        return json.loads((intake / FILES_NOTE).read_note())
    except json.JSONDecodeError:
        return []


def _write_batches_by_arrival(
    views_df: DataFrame, n_batches: int, output_dir: Location
) -> None:
    """Split views by arrival time into similar-sized batches, in directories that sort by time."""
    arrival_df = views_df.withColumn(
        "arrival", epoch_micros("received_at").cast("double")
    )
    discretizer = QuantileDiscretizer(
        numBuckets=n_batches,
        relativeError=0.1 / n_batches,
        inputCol="arrival",
        outputCol="stretch",
    )
    batch_id = format_string("%08d", col("stretch").cast("int")).alias("delivery")
    batched_df = (
        discretizer.fit(arrival_df)
        .transform(arrival_df)
        .select(*views_df.columns, batch_id)
    )
    writer = batched_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("delivery").parquet(output_dir.path)
