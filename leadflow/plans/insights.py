"""Report jobs across marketing, sales and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import insights, silver
from leadflow.plans.inputs import latest
from leadflow.plans.sql_fragments import (
    COMPLETED_SQL,
    LATEST_DEALS_SQL,
    LATEST_LEADS_SQL,
    LATEST_PROJECTS_SQL,
    LATEST_TASKS_SQL,
    SILVER_MARKETING_SQL,
    WON_CONTAINS_SQL,
)
from leadflow.sources.bronze import RawTables


def channel_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: spend and marketing leads beside won deals and value of its leads."""
    raw = RawTables(spark, folder)
    return insights.channel_roi(
        silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics),
        latest(raw, "crm_leads", ["source"]),
        latest(raw, "crm_deals", ["lead_id", "stage", "value"]),
    )


CHANNEL_ROI_SQL = f"""
WITH m AS (SELECT channel, CAST(sum(cost) AS DECIMAL(38,2)) AS spend, CAST(sum(leads) AS BIGINT) AS marketing_leads
           FROM ({SILVER_MARKETING_SQL}) GROUP BY channel),
     d AS (SELECT lead_id, count(*) FILTER (WHERE {WON_CONTAINS_SQL}) AS won,
                  sum(value) FILTER (WHERE {WON_CONTAINS_SQL}) AS won_value
           FROM ({LATEST_DEALS_SQL}) WHERE lead_id IS NOT NULL GROUP BY lead_id),
     c AS (SELECT l.source, CAST(coalesce(sum(d.won), 0) AS BIGINT) AS won_deals,
                  CAST(coalesce(sum(d.won_value), 0) AS DECIMAL(38,2)) AS won_value
           FROM ({LATEST_LEADS_SQL}) l LEFT JOIN d ON d.lead_id = l.lead_id GROUP BY l.source)
SELECT coalesce(m.channel, c.source) AS channel, m.spend, m.marketing_leads, c.won_deals, c.won_value,
       CAST(c.won_value AS DOUBLE) / NULLIF(CAST(m.spend AS DOUBLE), 0) AS roi
FROM m FULL OUTER JOIN c ON m.channel = c.source
"""


def stage_reach_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised stage: deals that ever reached it in the change history."""
    raw = RawTables(spark, folder)
    return insights.stage_reach(raw.deal_changes, raw.stages)


STAGE_REACH_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT deal_id, lower(trim(stage, ' ')) AS stage_key FROM deal_changes),
     g AS (SELECT stage_key, count(*) AS deals_reached FROM r GROUP BY stage_key)
SELECT g.stage_key, s.stage_order, g.deals_reached,
       CAST(g.deals_reached AS DOUBLE) / NULLIF(CAST((SELECT count(DISTINCT deal_id) FROM deal_changes) AS DOUBLE), 0)
           AS share_of_deals
FROM g LEFT JOIN stages s ON s.stage_key = g.stage_key
"""


def monthly_won_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals and value per close month (one row per deal_id, loose won rule)."""
    return insights.monthly_won_revenue(latest(RawTables(spark, folder), "crm_deals", ["stage", "value", "close_date"]))


MONTHLY_WON_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, count(*) AS won_deals,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS won_value
FROM ({LATEST_DEALS_SQL}) WHERE {WON_CONTAINS_SQL} GROUP BY 1
"""


def account_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per project account: projects, tasks, completed tasks, hours and completion."""
    raw = RawTables(spark, folder)
    return insights.account_delivery(latest(raw, "projects", ["account_name"]), latest(raw, "tasks"))


ACCOUNT_DELIVERY_SQL = f"""
WITH t AS (SELECT project_id, count(*) AS n, count(*) FILTER (WHERE {COMPLETED_SQL}) AS done,
                  sum(time_logs_hours) AS h FROM ({LATEST_TASKS_SQL}) GROUP BY project_id),
     g AS (SELECT lower(trim(p.account_name, ' ')) AS account_key, count(*) AS projects,
                  CAST(coalesce(sum(t.n), 0) AS BIGINT) AS total_tasks,
                  CAST(coalesce(sum(t.done), 0) AS BIGINT) AS completed_tasks,
                  CAST(coalesce(sum(t.h), 0) AS DECIMAL(38,2)) AS hours_logged
           FROM ({LATEST_PROJECTS_SQL}) p LEFT JOIN t ON t.project_id = p.project_id GROUP BY 1)
SELECT *, coalesce(100.0 * CAST(completed_tasks AS DOUBLE) / NULLIF(CAST(total_tasks AS DOUBLE), 0), 0.0)
          AS completion_pct
FROM g
"""


def open_pipeline_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open deals and value per aging bucket of their expected close date."""
    deals = latest(RawTables(spark, folder), "crm_deals", ["stage", "value", "close_date"])
    return insights.open_pipeline_aging(deals)


OPEN_PIPELINE_AGING_SQL = f"""
WITH d AS (SELECT *, coalesce({WON_CONTAINS_SQL}, false) AS won,
                  coalesce(contains(lower(trim(stage, ' ')), 'lost'), false) AS lost
           FROM ({LATEST_DEALS_SQL})),
     a AS (SELECT max(close_date) AS as_of FROM d WHERE won OR lost),
     o AS (SELECT d.value, d.close_date, CAST(d.close_date - a.as_of AS BIGINT) AS days FROM d, a
           WHERE NOT d.won AND NOT d.lost)
SELECT CASE WHEN close_date IS NULL THEN 'no date'
            WHEN days IS NULL THEN NULL
            WHEN days <= -91 THEN 'overdue 91+'
            WHEN days <= -31 THEN 'overdue 31-90'
            WHEN days <= -1 THEN 'overdue 1-30'
            WHEN days <= 30 THEN 'due 0-30'
            WHEN days <= 90 THEN 'due 31-90'
            ELSE 'due 91+' END AS aging_bucket,
       count(*) AS open_deals, CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS open_value
FROM o GROUP BY 1
"""


def lead_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead source: leads, leads with a deal in the change feed and the
    average days from lead creation to that deal's first change."""
    raw = RawTables(spark, folder)
    return insights.lead_response_time(latest(raw, "crm_leads", ["created_date", "source"]), raw.deal_changes)


LEAD_RESPONSE_TIME_SQL = f"""
WITH f AS (SELECT lead_id, min(changed_at) AS first_change FROM deal_changes WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT l.source, count(*) AS leads, count(f.lead_id) AS leads_engaged,
       avg(CAST(CAST(f.first_change AS DATE) - l.created_date AS DOUBLE)) AS avg_days_to_first_deal
FROM ({LATEST_LEADS_SQL}) l LEFT JOIN f ON f.lead_id = l.lead_id GROUP BY l.source
"""
