"""Fan-out joins for fact tables with one row per article and ad pair.

The output is far larger than the inputs, but Spark sizes tasks by their input. By default it would
run the whole join in the single task that read the articles, or in two tasks when joining on a
flag. These joins check the size of the right side first. If it can be broadcast, the left side is
distributed evenly across all tasks and joined there. Otherwise both sides are partitioned over a
square grid of tiles, so the replication factor is only the square root of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.functions.columns import as_column
from starmart.operators.joins import content_hash, fits_broadcast
from starmart.session import get_shuffle_partitions

TILE = "_tile"
BUCKET = "_bucket"
MATCHED = "_matched"
# The number of output rows a task can sort by partition in memory during a write.
RESULT_ROWS_PER_TASK = 500_000


def tiled_cross_join(
    left_df: DataFrame,
    right_df: DataFrame,
    spread_by: Sequence[str],
    together: Sequence[str] = (),
    result_rows: int = 0,
) -> DataFrame:
    """Cross join two DataFrames. ``spread_by`` lists the columns that identify a left row.

    The output is clustered by the left columns in ``together``, with large groups split across
    tasks. ``result_rows`` is the estimated final row count, used to choose the partition count.
    """
    if not fits_broadcast(right_df):
        joined_df = _grid_join(
            left_df, right_df, spread_by, on=[], has_partners=lit(True)
        )
        return _rebalance(joined_df, together)
    min_partitions = math.ceil(result_rows / RESULT_ROWS_PER_TASK)
    num_partitions = max(get_shuffle_partitions(left_df.sparkSession), min_partitions)
    if together:
        partitioned_df = left_df.repartitionByRange(
            num_partitions, *together, *spread_by
        )
    else:
        partitioned_df = left_df.repartitionById(
            num_partitions, _assign_tile(spread_by, num_partitions)
        )
    partitioned_df = partitioned_df.withColumn(TILE, _assign_tile(spread_by, 1))
    single_tile_df = right_df.withColumn(TILE, explode(lit([0])))
    return partitioned_df.join(broadcast(single_tile_df), TILE).drop(TILE)


def join_by_random_bucket(
    left_df: DataFrame,
    right_df: DataFrame,
    row_draw: Column,
    partner_draw: Column,
    spread_by: Sequence[str],
    buckets: int = 2,
    together: Sequence[str] = (),
) -> DataFrame:
    """Bucket both sides by a random draw and left join on the bucket.

    Each left row matches about ``1 / buckets`` of the right rows. Unmatched left rows are kept with
    nulls. With two buckets, the assignment is equivalent to ``draw > 0.5``. Existing clustering by
    the ``together`` columns is preserved.
    """
    left_df = left_df.withColumn(BUCKET, _bucket(row_draw, buckets))
    right_df = right_df.withColumn(BUCKET, _bucket(partner_draw, buckets))
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), BUCKET, "left").drop(BUCKET)
    right_buckets = [
        bucket for (bucket,) in right_df.select(BUCKET).distinct().collect()
    ]
    joined_df = _grid_join(
        left_df, right_df, spread_by, [BUCKET], col(BUCKET).isin(right_buckets)
    )
    return _rebalance(joined_df.drop(BUCKET), together)


def _rebalance(df: DataFrame, together: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *together) if together else df


def _bucket(uniform_draw: Column, buckets: int) -> Column:
    return greatest(ceil(uniform_draw * buckets) - 1, lit(0))


def _assign_tile(spread_by: Sequence[str], num_tiles: int) -> Column:
    return pmod(xxhash64(*map(as_column, spread_by)), lit(num_tiles)).cast("int")


def _grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    spread_by: Sequence[str],
    on: list[str],
    has_partners: Column,
) -> DataFrame:
    """Replicate the left side along grid rows and the right along columns; join each pair once."""
    grid_size = math.ceil(math.sqrt(get_shuffle_partitions(left_df.sparkSession)))
    row_start = _assign_tile(spread_by, grid_size) * grid_size
    row_tiles = sequence(
        row_start, row_start + when(has_partners, grid_size - 1).otherwise(0)
    )
    col_start = pmod(content_hash(right_df), lit(grid_size)).cast("int")
    col_tiles = sequence(col_start, lit(grid_size * grid_size - 1), lit(grid_size))

    tiled_left_df = left_df.withColumn(TILE, explode(row_tiles)).repartitionById(
        grid_size * grid_size, TILE
    )
    tiled_right_df = right_df.withColumn(TILE, explode(col_tiles)).withColumn(
        MATCHED, lit(True)
    )
    # Spark's size estimate ignores replication; a sort-merge join can spill, unlike a broadcast.
    tiled_right_df = tiled_right_df.repartitionById(grid_size * grid_size, TILE).hint(
        "merge"
    )
    joined_df = tiled_left_df.join(tiled_right_df, [TILE, *on], "left")
    return joined_df.where(col(MATCHED) | ~has_partners).drop(TILE, MATCHED)
