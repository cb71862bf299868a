"""Marketing jobs: normalised channels, silver marketing rows and campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import gold, kpis, silver
from leadflow.plans.inputs import silver_marketing
from leadflow.plans.sql_fragments import SILVER_MARKETING_SQL
from leadflow.sources.bronze import RawTables


def bronze_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """The social ads table read with its six documented columns and types."""
    return RawTables(spark, folder).meta_ads


BRONZE_TYPED_READ_SQL = "SELECT date, campaign_name, impressions, ctr, spend, leads FROM meta_ads"


def meta_ads_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Social ad rows in the silver marketing shape (clicks estimated)."""
    return silver.normalize_meta_ads(RawTables(spark, folder).meta_ads)


def google_ads_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Search ad rows in the silver marketing shape."""
    return silver.normalize_google_ads(RawTables(spark, folder).google_ads)


def youtube_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Video rows in the silver marketing shape (clicks and leads estimated)."""
    return silver.normalize_youtube(RawTables(spark, folder).youtube_analytics)


_CHANNEL_SQL = "SELECT * FROM ({m}) WHERE channel = '{c}'"
META_ADS_NORMALIZED_SQL = _CHANNEL_SQL.format(m=SILVER_MARKETING_SQL, c="Meta Ads")
GOOGLE_ADS_NORMALIZED_SQL = _CHANNEL_SQL.format(m=SILVER_MARKETING_SQL, c="Google Ads")
YOUTUBE_NORMALIZED_SQL = _CHANNEL_SQL.format(m=SILVER_MARKETING_SQL, c="YouTube")


def silver_marketing_leads(spark: SparkSession, folder: str) -> DataFrame:
    """All three ad channels as one bag of silver marketing rows."""
    return silver_marketing(RawTables(spark, folder))


SILVER_MARKETING_LEADS_SQL = SILVER_MARKETING_SQL

_PERFORMANCE_SQL = f"""
SELECT channel, campaign,
       CAST(sum(cost) AS DECIMAL(38,2)) AS total_spend,
       CAST(sum(impressions) AS BIGINT) AS total_impressions,
       CAST(sum(clicks) AS BIGINT) AS total_clicks,
       CAST(sum(leads) AS BIGINT) AS leads_generated
FROM ({SILVER_MARKETING_SQL}) GROUP BY channel, campaign
"""


def gold_marketing_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and campaign: spend, impressions, clicks, leads, cost per lead."""
    return gold.marketing_performance(silver_marketing(RawTables(spark, folder)))


GOLD_MARKETING_PERFORMANCE_SQL = f"""
SELECT *, CAST(total_spend AS DOUBLE) / NULLIF(CAST(leads_generated AS DOUBLE), 0) AS cost_per_lead
FROM ({_PERFORMANCE_SQL})
"""


def campaign_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign performance with click-through rate, as the report shows it."""
    return gold.campaign_ctr(silver_marketing(RawTables(spark, folder)))


CAMPAIGN_CTR_SQL = f"""
SELECT *, CAST(total_spend AS DOUBLE) / NULLIF(CAST(leads_generated AS DOUBLE), 0) AS cost_per_lead,
       100.0 * CAST(total_clicks AS DOUBLE) / NULLIF(CAST(total_impressions AS DOUBLE), 0) AS ctr_pct
FROM ({_PERFORMANCE_SQL})
"""


def marketing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total spend, leads, cost per lead and click-through rate."""
    return kpis.marketing_totals(silver_marketing(RawTables(spark, folder)))


MARKETING_TOTALS_SQL = f"""
SELECT CAST(sum(cost) AS DECIMAL(38,2)) AS total_spend, CAST(sum(leads) AS BIGINT) AS leads_generated,
       CAST(sum(cost) AS DOUBLE) / NULLIF(CAST(sum(leads) AS DOUBLE), 0) AS cost_per_lead,
       100.0 * CAST(sum(clicks) AS DOUBLE) / NULLIF(CAST(sum(impressions) AS DOUBLE), 0) AS ctr_pct
FROM ({SILVER_MARKETING_SQL})
"""


def monthly_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month and channel: spend, impressions, clicks, leads, cost per lead."""
    return kpis.monthly_channel_trend(silver_marketing(RawTables(spark, folder)))


MONTHLY_CHANNEL_TREND_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
       CAST(sum(cost) AS DECIMAL(38,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(leads) AS BIGINT) AS leads,
       CAST(sum(cost) AS DOUBLE) / NULLIF(CAST(sum(leads) AS DOUBLE), 0) AS cost_per_lead
FROM ({SILVER_MARKETING_SQL}) GROUP BY 1, 2
"""


def top_campaigns(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k campaigns with most leads across all channels."""
    perf = gold.marketing_performance(silver_marketing(RawTables(spark, folder)))
    return kpis.top_campaigns(perf, k)


TOP_CAMPAIGNS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY leads_generated DESC NULLS LAST, channel ASC NULLS LAST,
                                 campaign ASC NULLS LAST) AS INTEGER) AS rank_no,
         channel, campaign, leads_generated, total_spend,
         CAST(total_spend AS DOUBLE) / NULLIF(CAST(leads_generated AS DOUBLE), 0) AS cost_per_lead
  FROM ({_PERFORMANCE_SQL})) WHERE rank_no <= 10
"""


def top_campaigns_per_channel(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k campaigns with most leads within each channel."""
    perf = gold.marketing_performance(silver_marketing(RawTables(spark, folder)))
    return kpis.top_campaigns_per_channel(perf, k)


TOP_CAMPAIGNS_PER_CHANNEL_SQL = f"""
SELECT * FROM (
  SELECT channel,
         CAST(row_number() OVER (PARTITION BY channel ORDER BY leads_generated DESC NULLS LAST,
                                 campaign ASC NULLS LAST) AS INTEGER) AS rank_no,
         campaign, leads_generated, total_spend,
         CAST(total_spend AS DOUBLE) / NULLIF(CAST(leads_generated AS DOUBLE), 0) AS cost_per_lead
  FROM ({_PERFORMANCE_SQL})) WHERE rank_no <= 5
"""
