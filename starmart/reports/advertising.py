"""Ad performance reports. KPIs are ratios of totals, never averages of per-report ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from starmart.functions.draws import DEFAULT_SEED
from starmart.functions.keys import hash_key
from starmart.functions.kpis import ctr, rate
from starmart.functions.measures import (
    DELIVERY_COUNTS,
    DELIVERY_MEASURES,
    delivery_totals,
    is_click,
    total,
)
from starmart.operators.current import (
    EVENT_TIME_ORDER,
    deduplicate_views,
    get_latest_reports,
    get_latest_versions,
)
from starmart.operators.dedup import has_key
from starmart.operators.enrich import add_exact_kpis, add_random_flag
from starmart.operators.joins import join_dimensions
from starmart.operators.ordered import top_k


def compute_advertiser_daily_kpis(ad_reports: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute daily delivery and KPIs per advertiser, with 7-day CTR and month-to-date cost."""
    reports = get_latest_reports(
        ad_reports.dropna(subset="event_date"), *DELIVERY_MEASURES
    )
    ad_daily = reports.groupBy("ad_id", "event_date").agg(*delivery_totals())
    enriched = ad_daily.join(
        get_latest_versions(ads, "ad_id", "advertiser"), "ad_id", "left"
    )
    advertiser_daily = enriched.groupBy("advertiser", "event_date").agg(
        *delivery_totals()
    )

    window_7d = _calendar_day_window("advertiser").rangeBetween(-6, 0)
    month_to_date = _calendar_day_window("advertiser", trunc("event_date", "month"))
    return add_exact_kpis(advertiser_daily).withColumns(
        {
            "ctr_7d": rate(
                F.sum("clicks").over(window_7d), F.sum("impression").over(window_7d)
            ),
            "month_cost": F.sum("cost").over(month_to_date),
        }
    )


def build_kpi_cube(
    ad_reports: DataFrame, ads: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute KPIs for every combination of ad type, format and category, with all subtotals.

    ``level`` is the grouping ID, which distinguishes subtotals from null values. Its bits are 4, 2
    and 1 for a rolled-up ad type, format and category respectively.
    """
    dimensions = ["ad_type", "format", "category"]
    enriched = join_dimensions(
        get_latest_reports(ad_reports, *DELIVERY_MEASURES),
        hot_as_in=ad_reports,
        ad_id=get_latest_versions(ads, "ad_id", "ad_type", "format"),
        article_id=get_latest_versions(articles, "article_id", "category"),
    )
    # Pre-aggregate to the cube's finest grain, since it expands each input row into eight.
    base_totals = enriched.groupBy(*dimensions).agg(*delivery_totals())
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), *delivery_totals()
    )
    return add_exact_kpis(cube.select("level", *dimensions, *DELIVERY_MEASURES))


def get_top_ads_per_article(
    ad_reports: DataFrame, ads_per_article: int = 2, min_impressions: int = 1000
) -> DataFrame:
    """Return each article's top ads by CTR, among those with at least ``min_impressions``."""
    placements = _aggregate_delivery_counts(ad_reports, "article_id", "ad_id")
    eligible = placements.where(col("impression") >= min_impressions)
    order = [desc("calc_ctr"), desc("impression"), "ad_id"]
    with_ctr = eligible.withColumn("calc_ctr", ctr(None))
    top_ads = top_k(with_ctr, ["article_id"], order, ads_per_article, "ad_rank")
    return top_ads.select(
        "article_id", "ad_rank", "ad_id", *DELIVERY_COUNTS, "calc_ctr"
    )


def detect_ctr_anomalies(
    ad_reports: DataFrame,
    factor: int = 2,
    baseline_days: int = 14,
    min_impressions: int = 1000,
) -> DataFrame:
    """Find days when an ad's CTR is at least ``factor`` times above or below its trailing CTR."""
    baseline_window = _calendar_day_window("ad_id").rangeBetween(-baseline_days, -1)
    ad_daily = _aggregate_delivery_counts(
        ad_reports, "ad_id", "event_date"
    ).withColumns(
        {f"usual_{name}": F.sum(name).over(baseline_window) for name in DELIVERY_COUNTS}
    )
    has_enough_data = (
        (col("impression") >= min_impressions)
        & (col("usual_impression") >= min_impressions)
        & (col("usual_clicks") > 0)
    )
    # Cross-multiply as decimals so that a CTR exactly at the threshold is not missed.
    current = col("clicks").cast("decimal(20,0)") * col("usual_impression")
    baseline = col("usual_clicks").cast("decimal(20,0)") * col("impression")
    direction = when(current >= baseline * factor, "spike").when(
        current * factor <= baseline, "drop"
    )
    return ad_daily.where(has_enough_data & direction.isNotNull()).select(
        "ad_id",
        "event_date",
        *DELIVERY_COUNTS,
        ctr(None).alias("calc_ctr"),
        rate("usual_clicks", "usual_impression").alias("baseline_ctr"),
        direction.alias("direction"),
    )


def compute_frequency_response(
    page_views: DataFrame, max_exposure: int = 10
) -> DataFrame:
    """Compute each ad's click rate by exposure number (a reader's first view, second view, ...).

    The ``max_exposure`` bucket includes all later exposures. To avoid sorting all of a reader's
    views, only the earliest are ranked and the last bucket takes the remainder of the ad's totals.
    """
    required_columns = ["user_id", "ad_id", "event_timestamp"]
    views = deduplicate_views(
        page_views.where(has_key(required_columns)), *required_columns, "clicked_ad"
    )
    counts = {"views": count("*"), "ad_clicks": count_if(is_click())}

    ranked = top_k(
        views, ["user_id", "ad_id"], EVENT_TIME_ORDER, max_exposure, "exposure"
    )
    exposure_totals = ranked.groupBy("ad_id", "exposure").agg(
        *(c.alias(n) for n, c in counts.items())
    )
    ad_totals = views.groupBy("ad_id").agg(
        *(c.alias(f"all_{n}") for n, c in counts.items())
    )

    def with_remainder(name: str) -> Column:
        unranked_count = col(f"all_{name}") - F.sum(name).over(
            Window.partitionBy("ad_id")
        )
        remainder = when(col("exposure") == max_exposure, unranked_count).otherwise(0)
        return (col(name) + remainder).alias(name)

    buckets = exposure_totals.join(ad_totals, "ad_id").select(
        "ad_id",
        "exposure",
        with_remainder("views"),
        col("views").alias("readers"),
        with_remainder("ad_clicks"),
    )
    return buckets.withColumn("click_rate", rate("ad_clicks", "views"))


def compare_flag_groups(
    page_views: DataFrame, ads: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare ``ads_flag`` group click rates per ad type, with the difference's standard error.

    The unit of randomization is the reader, so readers are weighted equally regardless of views.
    """
    required_columns = ["user_id", "ad_id"]
    views = deduplicate_views(
        page_views.where(has_key(required_columns)), *required_columns, "clicked_ad"
    )
    enriched = join_dimensions(
        views, hot_as_in=page_views, ad_id=get_latest_versions(ads, "ad_id", "ad_type")
    )
    reader_rates = enriched.groupBy("user_id", "ad_type").agg(
        avg(is_click().cast("int")).alias("rate")
    )

    rates = [when(col("ads_flag") == group, col("rate")) for group in (0, 1)]
    variances = [try_divide(var_samp(group), count(group)) for group in rates]
    return (
        add_random_flag(reader_rates, hash_key("user_id"), seed=seed)
        .groupBy("ad_type")
        .agg(
            *(
                count(group).alias(f"readers_{flag}")
                for flag, group in enumerate(rates)
            ),
            *(avg(group).alias(f"rate_{flag}") for flag, group in enumerate(rates)),
            sqrt(variances[0] + variances[1]).alias("standard_error"),
        )
    )


def _aggregate_delivery_counts(ad_reports: DataFrame, *keys: str) -> DataFrame:
    reports = get_latest_reports(ad_reports.where(has_key(keys)), *DELIVERY_COUNTS)
    return reports.groupBy(*keys).agg(
        *(total(name).alias(name) for name in DELIVERY_COUNTS)
    )


def _calendar_day_window(*keys: Column | str) -> WindowSpec:
    """Return a window ordered by epoch day, so range frames span calendar days rather than rows."""
    return Window.partitionBy(*keys).orderBy(unix_date("event_date"))
