"""Sales jobs: silver deals, the won rules, the stage pipeline and sales KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import attribution, gold, kpis, propensity, silver, sketches
from leadflow.plans.inputs import latest, silver_marketing, silver_rows
from leadflow.plans.sql_fragments import (
    LATEST_DEALS_SQL,
    SILVER_DEALS_SQL,
    SILVER_MARKETING_SQL,
    WON_CONTAINS_SQL,
    WON_EXACT_SQL,
)
from leadflow.session import fresh_dir
from leadflow.sources.bronze import RawTables


# ---------------------------------------------------------------- silver deals

def silver_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the six silver deal columns (deal_name dropped)."""
    return silver_rows(RawTables(spark, folder), "crm_deals")


SILVER_DEALS_CHECK_SQL = SILVER_DEALS_SQL


def deals_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One deal row per deal_id: greatest close_date, ties by the other
    columns in table order, all descending, NULLs last."""
    return latest(RawTables(spark, folder), "crm_deals")


DEALS_LATEST_BY_KEY_SQL = LATEST_DEALS_SQL


def won_deals_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Silver deal rows that pass the loose won rule."""
    return kpis.won_deals(silver_rows(RawTables(spark, folder), "crm_deals"), "contains")


WON_DEALS_CONTAINS_SQL = f"SELECT * FROM ({SILVER_DEALS_SQL}) WHERE {WON_CONTAINS_SQL}"


def won_deals_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Silver deal rows that pass the strict won rule."""
    return kpis.won_deals(silver_rows(RawTables(spark, folder), "crm_deals"), "exact")


WON_DEALS_EXACT_SQL = f"SELECT * FROM ({SILVER_DEALS_SQL}) WHERE {WON_EXACT_SQL}"

# ------------------------------------------------------------- stage pipeline

def sales_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Deals per raw stage text: count and total value over silver deals."""
    return gold.sales_pipeline(silver_rows(RawTables(spark, folder), "crm_deals"))


SALES_STAGE_SUMMARY_SQL = f"""
SELECT stage, count(*) AS deals_count, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
FROM ({SILVER_DEALS_SQL}) GROUP BY stage
"""


def sales_stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stage pipeline with the conversion rate against all marketing leads and
    the per-stage velocity ratio (strict won rule)."""
    raw = RawTables(spark, folder)
    return gold.sales_pipeline_rates(silver_rows(raw, "crm_deals"), silver_marketing(raw), "exact")


SALES_STAGE_RATES_SQL = f"""
WITH d AS ({SILVER_DEALS_SQL}),
     m AS (SELECT sum(leads) AS l FROM ({SILVER_MARKETING_SQL})),
     g AS (SELECT stage, count(*) AS deals_count, CAST(sum(value) AS DECIMAL(38,2)) AS total_value,
                  count(*) FILTER (WHERE {WON_EXACT_SQL}) AS won
           FROM d GROUP BY stage)
SELECT stage, deals_count, total_value,
       CAST(won AS DOUBLE) / NULLIF(CAST((SELECT l FROM m) AS DOUBLE), 0) AS conversion_rate,
       CAST(won AS DOUBLE) / NULLIF(CAST(deals_count AS DOUBLE), 0) AS deal_velocity
FROM g
"""


def marketing_leads_total(spark: SparkSession, folder: str) -> DataFrame:
    """Stage pipeline rows, each with the grand total of marketing leads."""
    raw = RawTables(spark, folder)
    return gold.with_total_leads(gold.sales_pipeline(silver_rows(raw, "crm_deals")), silver_marketing(raw))


MARKETING_LEADS_TOTAL_SQL = f"""
SELECT stage, count(*) AS deals_count, CAST(sum(value) AS DECIMAL(38,2)) AS total_value,
       (SELECT CAST(sum(leads) AS BIGINT) FROM ({SILVER_MARKETING_SQL})) AS total_leads
FROM ({SILVER_DEALS_SQL}) GROUP BY stage
"""

# ------------------------------------------------------------------ won KPIs

_WON_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE {WON_CONTAINS_SQL}) AS deals_won,
       CAST(coalesce(sum(value) FILTER (WHERE {WON_CONTAINS_SQL}), 0) AS DECIMAL(38,2)) AS revenue_delivered,
       count(*) AS deals_total
FROM ({LATEST_DEALS_SQL})
"""


def deals_won_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of deals (one per deal_id) that pass the loose won rule."""
    return gold.deals_won(latest(RawTables(spark, folder), "crm_deals", ["stage"]))


DEALS_WON_COUNT_SQL = f"SELECT deals_won FROM ({_WON_TOTALS_SQL})"


def won_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total value of all won deals (one per deal_id); 0 when none."""
    return gold.won_revenue(latest(RawTables(spark, folder), "crm_deals", ["stage", "value"]))


WON_REVENUE_SQL = f"SELECT revenue_delivered FROM ({_WON_TOTALS_SQL})"


def deal_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals, all deals and their ratio, one deal per deal_id."""
    return kpis.conversion_rate(latest(RawTables(spark, folder), "crm_deals", ["stage"]))


DEAL_CONVERSION_RATE_SQL = f"""
SELECT deals_won, deals_total, CAST(deals_won AS DOUBLE) / NULLIF(CAST(deals_total AS DOUBLE), 0) AS conversion_rate
FROM ({_WON_TOTALS_SQL})
"""


def deal_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """The documented velocity proxy: won deals over all deals (no duration)."""
    return kpis.deal_velocity(latest(RawTables(spark, folder), "crm_deals", ["stage"]))


DEAL_VELOCITY_SQL = f"""
SELECT CAST(deals_won AS DOUBLE) / NULLIF(CAST(deals_total AS DOUBLE), 0) AS deal_velocity
FROM ({_WON_TOTALS_SQL})
"""

# ------------------------------------------------------------ stage lookups

def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw stage: pipeline value weighted by the stage probability lookup."""
    raw = RawTables(spark, folder)
    return kpis.revenue_forecast(latest(raw, "crm_deals", ["stage", "value"]), raw.stages)


REVENUE_FORECAST_SQL = f"""
WITH g AS (SELECT stage, count(*) AS deals_count, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
           FROM ({LATEST_DEALS_SQL}) GROUP BY stage)
SELECT g.stage, g.deals_count, g.total_value, s.probability,
       CAST(CAST(g.total_value AS DECIMAL(30,2)) * s.probability AS DECIMAL(38,6)) AS forecast_value
FROM g LEFT JOIN stages s ON s.stage_key = lower(trim(g.stage, ' '))
"""


def sales_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot funnel per normalised stage: order, deals, value and share."""
    raw = RawTables(spark, folder)
    return kpis.sales_funnel(latest(raw, "crm_deals", ["stage", "value"]), raw.stages)


SALES_FUNNEL_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}),
     g AS (SELECT lower(trim(stage, ' ')) AS stage_key, count(*) AS deals_count,
                  CAST(sum(value) AS DECIMAL(38,2)) AS total_value FROM d GROUP BY 1)
SELECT g.stage_key, s.stage_order, g.deals_count, g.total_value,
       CAST(g.deals_count AS DOUBLE) / NULLIF(CAST((SELECT count(*) FROM d) AS DOUBLE), 0) AS share
FROM g LEFT JOIN stages s ON s.stage_key = g.stage_key
"""


def account_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per account named on deals: deals, won deals, won value, open value and
    how many account records carry that name."""
    raw = RawTables(spark, folder)
    return attribution.account_revenue_rollup(latest(raw, "crm_deals"), raw.crm_accounts)


ACCOUNT_REVENUE_ROLLUP_SQL = f"""
WITH d AS (SELECT *, lower(trim(account_name, ' ')) AS account_key,
                  coalesce({WON_CONTAINS_SQL}, false) AS won,
                  coalesce(contains(lower(trim(stage, ' ')), 'lost'), false) AS lost
           FROM ({LATEST_DEALS_SQL})),
     g AS (SELECT account_key, count(*) AS deals_count, count(*) FILTER (WHERE won) AS won_deals,
                  CAST(coalesce(sum(value) FILTER (WHERE won), 0) AS DECIMAL(38,2)) AS won_value,
                  CAST(coalesce(sum(value) FILTER (WHERE NOT won AND NOT lost), 0) AS DECIMAL(38,2)) AS open_value
           FROM d GROUP BY account_key),
     a AS (SELECT lower(trim(account_name, ' ')) AS k, count(DISTINCT account_id) AS n
           FROM crm_accounts WHERE account_name IS NOT NULL GROUP BY 1)
SELECT g.*, CAST(coalesce(a.n, 0) AS BIGINT) AS account_records FROM g LEFT JOIN a ON a.k = g.account_key
"""


def deal_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deal value per normalised stage."""
    return sketches.value_quantiles(latest(RawTables(spark, folder), "crm_deals", ["stage", "value"]))


def deal_win_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Open deals scored with a win probability learned from closed deals."""
    raw = RawTables(spark, folder)
    return propensity.deal_win_propensity(
        latest(raw, "crm_deals"), raw.deal_changes, silver.latest_entities(raw.crm_leads, "crm_leads"), raw.crm_accounts,
        fresh_dir(spark, "deal_win_propensity", "model"),
    )
