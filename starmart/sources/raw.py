"""The publisher's raw tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import Location

_USERS_SCHEMA = (
    "user_id bigint, location string, account_status string, updated_at timestamp_ntz"
)
_ARTICLES_SCHEMA = (
    "article_id bigint, author_id bigint, title string, category string, publish_date date, "
    "language string, updated_at timestamp_ntz"
)

SCHEMAS = {
    "raw_users": f"{_USERS_SCHEMA}, load_no int",
    "panel_users": f"{_USERS_SCHEMA}, load_no int",
    "user_snapshots": f"{_USERS_SCHEMA}, load_no int",
    "raw_authors": (
        "author_id bigint, name string, department string, language_specialization string, "
        "updated_at timestamp_ntz"
    ),
    "raw_ads": (
        "ad_id bigint, ad_type string, advertiser string, format string, updated_at timestamp_ntz"
    ),
    "raw_articles": _ARTICLES_SCHEMA,
    "article_updates": f"{_ARTICLES_SCHEMA}, load_no int",
    "page_views": (
        "view_id bigint, user_id bigint, article_id bigint, ad_id bigint, "
        "event_timestamp timestamp_ntz, read_time_seconds bigint, scroll_depth double, "
        "clicked_ad int, device_id bigint, referrer string, received_at timestamp_ntz"
    ),
    "ad_reports": (
        "report_id bigint, ad_id bigint, article_id bigint, event_date date, impression bigint, "
        "clicks bigint, cost double, revenue double, reported_at timestamp_ntz"
    ),
    "landing_files": "path string, landed_at timestamp_ntz, content string",
}


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in a folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.location(table_name).path
        )

    @property
    def users(self) -> DataFrame:
        """Version history of all user accounts."""
        return self.read("raw_users")

    @property
    def panel_users(self) -> DataFrame:
        """Version history of the user accounts in the ongoing reader panel."""
        return self.read("panel_users")

    @property
    def user_snapshots(self) -> DataFrame:
        """Full account snapshots, numbered by ``load_no``. IDs may be absent from later ones."""
        return self.read("user_snapshots")

    @property
    def authors(self) -> DataFrame:
        """Version history of all authors."""
        return self.read("raw_authors")

    @property
    def ads(self) -> DataFrame:
        """Version history of all ads."""
        return self.read("raw_ads")

    @property
    def articles(self) -> DataFrame:
        """Version history of all articles, up to the last full extract."""
        return self.read("raw_articles")

    @property
    def article_updates(self) -> DataFrame:
        """Incremental article updates since the last full extract, numbered by ``load_no``."""
        return self.read("article_updates")

    @property
    def page_views(self) -> DataFrame:
        """Article page view events, with at-least-once delivery."""
        return self.read("page_views")

    @property
    def ad_reports(self) -> DataFrame:
        """Ad server totals per ad, article and day, including duplicates and restatements."""
        return self.read("ad_reports")

    @property
    def landing_files(self) -> DataFrame:
        """Archive of landed files: path, arrival time and full text content."""
        return self.read("landing_files")
