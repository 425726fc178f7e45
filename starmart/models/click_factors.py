"""Decompose a placement's click-through rate (CTR) into ad and article factors.

Expected CTR is the overall CTR times both factors. A simple average underrates a good ad that runs
on low-CTR articles; fitting the factors jointly corrects this bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from starmart.functions.kpis import rate
from starmart.functions.measures import DELIVERY_COUNTS
from starmart.operators.current import get_latest_reports
from starmart.operators.joins import Join, cached_by, fits_broadcast, repeated_join
from starmart.operators.stacking import union_by_name
from starmart.storage.scratch import materialize, workspace

CHECKPOINT_INTERVAL = 4
KEY_COLUMN_BY_KIND = {"ad": "ad_id", "article": "article_id"}


def fit_click_factors(ad_reports: DataFrame, iterations: int = 20) -> DataFrame:
    """Return delivery totals and a CTR factor (1 is average) for each ad and each article.

    Fitting alternates between ads and articles: each factor is observed clicks divided by the
    clicks expected from the other side's factors. Add-one smoothing of both keeps it positive.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    with workspace(ad_reports.sparkSession) as scratch:
        placements = scratch.keep(_aggregate_valid_placements(ad_reports))
        overall_ctr = placements.agg(
            rate(F.sum("clicks"), F.sum("impression"))
        ).first()[0]

        def refit(with_other_factors: DataFrame, key: str) -> DataFrame:
            expected_clicks = overall_ctr * F.sum(col("impression") * col("factor"))
            factor = (F.sum("clicks") + 1) / (expected_clicks + 1)
            return with_other_factors.groupBy(key).agg(factor.alias("factor"))

        with _factor_joins(placements) as (join_ads, join_articles):
            ad_factors = refit(placements.withColumn("factor", lit(1.0)), "ad_id")
            for iteration in range(2, iterations + 1):
                ad_factors = refit(
                    join_articles(refit(join_ads(ad_factors), "article_id")), "ad_id"
                )
                if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                    ad_factors = scratch.keep(ad_factors, "ads")
            factors = {
                "ad": ad_factors,
                "article": refit(join_ads(ad_factors), "article_id"),
            }
            return materialize(
                union_by_name(
                    _join_delivery_totals(factors[kind], placements, kind)
                    for kind in KEY_COLUMN_BY_KIND
                )
            )


def _aggregate_valid_placements(ad_reports: DataFrame) -> DataFrame:
    keys = list(KEY_COLUMN_BY_KIND.values())
    reports = get_latest_reports(ad_reports.dropna(subset=keys), *DELIVERY_COUNTS)
    valid_reports = reports.where("impression > 0 AND clicks BETWEEN 0 AND impression")
    return valid_reports.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in DELIVERY_COUNTS)
    )


@contextmanager
def _factor_joins(placements: DataFrame) -> Iterator[tuple[Join, Join]]:
    """Yield functions that join ad factors and article factors to the placements.

    With few ads, no article has enough placements to cause skew. Placements then stay partitioned
    by article while ad factors are broadcast, so each iteration shuffles only per-ad sums.
    """
    if fits_broadcast(placements.select("ad_id", lit(1.0).alias("factor")).distinct()):
        with cached_by(placements, ["article_id"]) as cached:
            yield (
                lambda ad_factors: cached.rows.join(broadcast(ad_factors), "ad_id")
            ), cached.join
    else:
        with repeated_join(placements, "ad_id") as join_ads:
            with repeated_join(placements, "article_id") as join_articles:
                yield join_ads, join_articles


def _join_delivery_totals(
    factors: DataFrame, placements: DataFrame, kind: str
) -> DataFrame:
    key = KEY_COLUMN_BY_KIND[kind]
    totals = placements.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in DELIVERY_COUNTS)
    )
    return totals.join(factors, key).select(
        lit(kind).alias("kind"), col(key).alias("member_id"), *DELIVERY_COUNTS, "factor"
    )
