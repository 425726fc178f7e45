"""File layout metrics and small-file compaction for tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from starmart.operators.joins import content_hash
from starmart.operators.ordered import OrderedRows, row_number
from starmart.storage.tables import PartitionedTable


def estimate_lookup_cost(df: DataFrame, key: str) -> DataFrame:
    """Return one row: the file count (``files``) and row fraction read per lookup (``share_read``).

    A point lookup on ``key`` can skip files whose min/max range excludes the value. The fraction
    is averaged over all values in the key's range, which suits gapless surrogate keys.
    """
    file_stats_df = df.groupBy("_metadata.file_path").agg(
        count("*").alias("rows"),
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
    )
    file_key_range = (col("greatest") - col("least") + 1).cast("double")
    table_key_range = (F.max("greatest") - F.min("least") + 1).cast("double")
    fraction_read = F.sum(col("rows") * file_key_range) / (
        F.sum("rows") * table_key_range
    )
    return file_stats_df.agg(
        count("*").alias("files"), fraction_read.alias("share_read")
    )


def count_files_per_partition(table: PartitionedTable) -> DataFrame:
    """Count each partition's ``files``, flagging it ``cluttered`` if over twice the number needed."""
    partition_cols = list(table.partitioned_by)
    file_stats_df = (
        table.read_for_update().groupBy(*partition_cols, "_metadata.file_path").count()
    )
    needs_compaction = count("*") > 2 * ceil(F.sum("count") / table.rows_per_file)
    return file_stats_df.groupBy(*partition_cols).agg(
        count("*").alias("files"), needs_compaction.alias("cluttered")
    )


def compact(table: PartitionedTable) -> None:
    """Compact each ``cluttered`` partition to its minimum file count, leaving others unchanged."""
    partition_cols = list(table.partitioned_by)

    def repartition_into_full_files(df: DataFrame) -> DataFrame:
        ordered = OrderedRows.of(df, partition_cols, [content_hash(df)])
        numbered_df = ordered.with_columns(_number=row_number()).rows
        file_number = ceil(col("_number") / table.rows_per_file)
        return numbered_df.repartition(*partition_cols, file_number).drop("_number")

    table.rewrite(
        lambda df: df,
        touching=lambda df: count_files_per_partition(table).where("cluttered"),
        layout=repartition_into_full_files,
    )
