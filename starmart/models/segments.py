"""Cluster readers into ad-targeting segments by the mix of categories they read."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from starmart.functions.draws import DEFAULT_SEED
from starmart.functions.text import normalize_label
from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordered import OrderedRows, row_number
from starmart.storage.scratch import materialize


def compute_category_shares(
    page_views: DataFrame, articles: DataFrame, min_views: int = 5
) -> DataFrame:
    """Return each category's ``share`` of ``views`` for each reader with at least ``min_views``."""
    categories = get_latest_versions(articles, "article_id", "category")
    categories = categories.withColumn("category", normalize_label("category")).dropna()
    views = deduplicate_views(page_views, "user_id", "article_id").dropna()
    return (
        join_many_to_one(views, categories, "article_id", "inner", hot_as_in=page_views)
        .groupBy("user_id", "category")
        .count()
        .withColumn("views", F.sum("count").over(Window.partitionBy("user_id")))
        .where(col("views") >= min_views)
        .select(
            "user_id", "views", "category", (col("count") / col("views")).alias("share")
        )
    )


def with_segments(
    shares: DataFrame, num_segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each reader's ``segment`` to their category shares.

    Segments are assigned by k-means on sparse vectors with one dimension per category.
    """
    categories = OrderedRows.of(shares.select("category").distinct(), [], ["category"])
    num_categories = categories.rows.count()
    if not num_categories:
        return shares.withColumn("segment", lit(0))

    category_index = categories.with_columns(number=row_number()).rows
    entry = struct((col("number") - 1).cast("int").alias("axis"), "share")
    entries = sort_array(collect_list(entry))
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_categories).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    by_user = join_many_to_one(shares, category_index, "category").groupBy("user_id")
    vector_schema = StructType([shares.schema["user_id"]]).add("features", VectorUDT())
    profiles = materialize(by_user.agg(sparse_vector.alias("features")), vector_schema)
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=1e-3).fit(
        profiles
    )
    return shares.join(model.transform(profiles).drop("features"), "user_id")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``readers`` and ``mean_share`` per category read."""
    sizes = segmented.groupBy("segment").agg(count_distinct("user_id").alias("readers"))
    sums = segmented.groupBy("segment", "category").agg(F.sum("share").alias("shares"))
    mean_share = (col("shares") / col("readers")).alias("mean_share")
    return sums.join(sizes, "segment").select(
        "segment", "readers", "category", mean_share
    )


def compute_centroid_distances(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each reader's Euclidean ``distance`` from their segment's centroid."""
    squared_mean = col("mean_share") ** 2
    centroids = centroids.withColumn(
        "norm", F.sum(squared_mean).over(Window.partitionBy("segment"))
    )
    # Unread categories have no row; their share is zero, so each contributes its squared mean.
    unread_sq_dist = greatest(F.max("norm") - F.sum(squared_mean), lit(0.0))
    read_sq_dist = F.sum((col("share") - col("mean_share")) ** 2)
    return (
        join_many_to_one(segmented, centroids, ["segment", "category"])
        .groupBy("user_id", "views", "segment")
        .agg(sqrt(read_sq_dist + unread_sq_dist).alias("distance"))
    )
