"""Load page view and ad report batches through bronze and validation into the observed facts.

Batches may arrive in any order, so older data can be backfilled after newer data. The final
tables are the same as if all data had arrived in a single batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.plans import facts
from starmart.plans.bronze import ARRIVAL_PARTITIONS, with_received_date
from starmart.plans.gold import (
    OBSERVED_AD_PERFORMANCE,
    OBSERVED_ENGAGEMENT,
    publish_observed_engagement,
)
from starmart.plans.runs import loading
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, USERS
from starmart.quality import validation
from starmart.storage.files import KEYED_CODEC
from starmart.storage.scratch import workspace
from starmart.storage.tables import PartitionedTable
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Warehouse

VIEWS, REPORTS = "page_views", "ad_reports"
FACT_BY_LOG = {VIEWS: OBSERVED_ENGAGEMENT, REPORTS: OBSERVED_AD_PERFORMANCE}
# Duplicates of a view share its arrival date; restatements of a report share its event date.
PARTITIONS_BY_LOG = {
    VIEWS: ARRIVAL_PARTITIONS,
    REPORTS: OBSERVED_AD_PERFORMANCE.partitioned_by,
}


def get_log_tables(log_name: str, warehouse: Warehouse) -> dict[str, PartitionedTable]:
    """Return the ``bronze``, ``clean``, ``quarantine`` and ``gold`` tables for a log."""
    partitions = PARTITIONS_BY_LOG[log_name]
    return {
        "bronze": warehouse.bronze.partitioned_table(
            f"delivered_{log_name}", partitions
        ),
        "clean": warehouse.silver.partitioned_table(f"accepted_{log_name}", partitions),
        "quarantine": warehouse.silver.partitioned_table(
            f"rejected_{log_name}", partitions
        ),
        "gold": FACT_BY_LOG[log_name].table(warehouse.gold),
    }


def load_logs(
    page_views: DataFrame, ad_reports: DataFrame, warehouse: Warehouse
) -> None:
    """Load one batch through all layers, validating it against the stored dimensions.

    Each event date in the batch's reports is revalidated using all reports received so far. A
    restatement therefore retracts the earlier figures even if it is itself rejected.
    """
    view_tables = get_log_tables(VIEWS, warehouse)
    report_tables = get_log_tables(REPORTS, warehouse)
    page_views = with_received_date(page_views)
    with loading("bronze"):
        view_tables["bronze"].append(page_views)
        report_tables["bronze"].append(ad_reports)

    def overwrite_partitions(layer: str, df: DataFrame) -> None:
        if report_tables[layer].exists():
            report_tables[layer].rewrite(
                lambda existing: df, touching=lambda existing: ad_reports
            )
        else:
            report_tables[layer].replace(df)

    def upsert_views(layer: str, df: DataFrame) -> None:
        table = view_tables[layer]
        if (
            table.exists()
            and table.read_for_update().where(table.partitions_of(df)).isEmpty()
        ):
            table.append(df)
        else:
            upsert_unique(
                table, df, ["view_id", *ARRIVAL_PARTITIONS], newer_by=["received_at"]
            )

    with workspace(warehouse.spark, KEYED_CODEC) as scratch:
        with loading("validation"):
            users, articles, authors, ads = (
                warehouse.silver.read(dim.name)
                for dim in (USERS, ARTICLES, AUTHORS, ADS)
            )
            views = scratch.keep(
                validation.validate_views(page_views, users, articles, ads)
            )
            clean_views = views.where("reasons = ''").drop("reasons", "copies")
            upsert_views("clean", clean_views)
            upsert_views("quarantine", views.where("reasons != ''").drop("copies"))

            bronze_reports = report_tables["bronze"]
            affected_reports = bronze_reports.read().where(
                bronze_reports.partitions_of(ad_reports)
            )
            reports = scratch.keep(
                validation.validate_reports(affected_reports, ads, articles)
            )
            accepted = reports.where(col("status") == validation.ACCEPTED)
            rejected = reports.where(col("status") == validation.REJECTED)
            overwrite_partitions("clean", accepted.drop("status", "reasons"))
            overwrite_partitions("quarantine", rejected.drop("status"))

        with loading("gold"):
            publish_observed_engagement(clean_views, warehouse)
            overwrite_partitions(
                "gold",
                facts.build_observed_ad_performance(accepted, ads, articles, authors),
            )
