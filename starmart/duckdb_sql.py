"""Fragments shared by the ``duckdb_sql`` modules that lie beside the jobs.

Those modules state each job's result a second time, in the plainest SQL and for another engine.
The test suite compares the two. No job runs or imports them.
"""

from __future__ import annotations

from starmart.sources.raw import SCHEMAS


def get_column_names(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(",")]


def hash_key(*parts: str) -> str:
    encoded = (
        f"coalesce(length({part}::varchar) || ':' || {part}, '~')" for part in parts
    )
    return f"sha256({' || '.join(encoded)})"


def draw(salt: str, key: str) -> str:
    return f"(('0x' || left(sha256('42:{salt}:' || {key}), 8))::bigint / 4294967296::double)"


def round_half_up(value: str, places: int) -> str:
    """Halves away from zero, judged on the double's decimal text and not on its binary value."""
    exact = f"round(({value})::varchar::decimal(38, 20), {places})::decimal(18, {places})::double"
    return f"CASE WHEN isfinite({value}) THEN {exact} ELSE {value} END"


def latest_first_order(table: str) -> str:
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in ("updated_at", *get_column_names(table))
    )


def select_latest(table: str, keys: str | None = None) -> str:
    """A subquery: the newest row per key, by default per value of the table's first column."""
    window = f"PARTITION BY {keys or get_column_names(table)[0]} ORDER BY {latest_first_order(table)}"
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER ({window}) = 1)"


def dimension(name: str, table: str, *keys: str) -> str:
    """A query: the dimension after a first load."""
    return f"""
        SELECT *, {hash_key(*keys)} AS {name}_hash_key,
               row_number() OVER (ORDER BY {hash_key(*keys)}) AS {name}_sk_id
        FROM {select_latest(table, ", ".join(keys))}
    """


def finite_sum(value: str) -> str:
    return f"coalesce(sum({value}) FILTER (isfinite({value})), 0)"


def normalize_label(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def rate(numerator: str, divisor: str, per: int = 1, places: int | None = None) -> str:
    value = f"{numerator}::double / {divisor} * {per}"
    value = value if places is None else round_half_up(value, places)
    return f"CASE WHEN {divisor} > 0 THEN {value} ELSE 0::double END"


DISTINCT_VIEWS = "(SELECT DISTINCT * FROM page_views)"
DISTINCT_REPORTS = "(SELECT DISTINCT * FROM ad_reports)"
REPORT_RECENCY_RANK = """row_number() OVER (
    PARTITION BY ad_id, article_id, event_date ORDER BY reported_at DESC, report_id DESC)"""
LATEST_REPORTS = f"(SELECT * FROM ad_reports QUALIFY {REPORT_RECENCY_RANK} = 1)"

LATEST_USERS = select_latest("raw_users")
LATEST_ARTICLES = select_latest("raw_articles")
LATEST_AUTHORS = select_latest("raw_authors")
LATEST_ADS = select_latest("raw_ads")

AD_CLICK = "ad_id IS NOT NULL AND clicked_ad = 1"

DELIVERY_TOTALS = f"""
    coalesce(sum(impression), 0)::bigint AS impression, coalesce(sum(clicks), 0)::bigint AS clicks,
    {finite_sum("cost")} AS cost, {finite_sum("revenue")} AS revenue"""

ROUNDED_CTR = f"{rate('clicks', 'impression', places=4)} AS calc_ctr"
ROUNDED_CPC = f"{rate('cost', 'clicks', places=2)} AS calc_cpc"
ROUNDED_RPM = f"{rate('revenue', 'impression', 1000, places=2)} AS calc_rpm"
ROUNDED_KPIS = f"{ROUNDED_CTR}, {ROUNDED_CPC}, {ROUNDED_RPM}"

EXACT_RPM = f"{rate('revenue', 'impression', 1000)} AS calc_rpm"
EXACT_KPIS = f"""
    {rate("clicks", "impression")} AS calc_ctr, {rate("cost", "clicks")} AS calc_cpc, {EXACT_RPM}"""

TRANSITIONS = f"""(
    SELECT user_id, article_id, next_article_id
    FROM (SELECT *, lead(article_id) OVER reading AS next_article_id,
                 lead(event_timestamp) OVER reading AS next_at
          FROM {DISTINCT_VIEWS}
          WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND event_timestamp IS NOT NULL
          WINDOW reading AS (PARTITION BY user_id ORDER BY event_timestamp, view_id))
    WHERE next_article_id <> article_id AND next_at <= event_timestamp + INTERVAL 30 MINUTE)"""
