"""Shared SQL building blocks for the check queries (DuckDB dialect).

They restate the silver layer over views named like the raw tables. Clicks
and video leads are truncated toward zero in exact decimal arithmetic.
"""

from __future__ import annotations

SILVER_MARKETING_SQL = """
SELECT date, 'Meta Ads' AS channel, campaign_name AS campaign, impressions,
       CAST(trunc(impressions * ctr * 0.01) AS BIGINT) AS clicks,
       CAST(spend AS DECIMAL(18,2)) AS cost, leads
FROM meta_ads
UNION ALL
SELECT date, 'Google Ads', campaign_name, impressions, clicks, CAST(cost AS DECIMAL(18,2)), conversions
FROM google_ads
UNION ALL
SELECT date, 'YouTube', video_name, views,
       CAST(trunc(views * engagement_rate * 0.01) AS BIGINT),
       CAST(0 AS DECIMAL(18,2)),
       CAST(trunc(subscribers * 1.5) AS BIGINT)
FROM youtube_analytics
"""

SILVER_DEALS_SQL = "SELECT DISTINCT deal_id, lead_id, stage, value, close_date, account_name FROM crm_deals"
SILVER_PROJECTS_SQL = (
    "SELECT DISTINCT project_id, deal_id, project_name, account_name, status, start_date, end_date FROM projects"
)
SILVER_TASKS_SQL = "SELECT DISTINCT task_id, project_id, assigned_to, status, time_logs_hours FROM tasks"
SILVER_LEADS_SQL = "SELECT DISTINCT lead_id, source, status, contact_email, created_date FROM crm_leads"
SILVER_ACCOUNTS_SQL = "SELECT DISTINCT account_id, account_name, industry, revenue FROM crm_accounts"


def latest_sql(table: str, key: str, order: list[str]) -> str:
    """One row per key: the greatest by ``order`` (each descending, NULLs last)."""
    order_by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order_by}) AS rn__ FROM {table}) WHERE rn__ = 1"
    )


LATEST_DEALS_SQL = latest_sql(
    "crm_deals", "deal_id", ["close_date", "deal_name", "lead_id", "stage", "value", "account_name"]
)
LATEST_LEADS_SQL = latest_sql(
    "crm_leads",
    "lead_id",
    ["created_date", "lead_name", "company", "contact_email", "phone", "source", "status"],
)
LATEST_PROJECTS_SQL = latest_sql(
    "projects", "project_id", ["start_date", "deal_id", "project_name", "account_name", "status", "end_date"]
)
LATEST_TASKS_SQL = latest_sql("tasks", "task_id", ["project_id", "assigned_to", "status", "time_logs_hours"])

# Won rules: loose (space-trimmed, lower-cased stage contains 'won') and strict.
WON_CONTAINS_SQL = "contains(lower(trim(stage, ' ')), 'won')"
WON_EXACT_SQL = "lower(stage) = 'won'"
COMPLETED_SQL = "status IN ('Closed', 'Completed')"
