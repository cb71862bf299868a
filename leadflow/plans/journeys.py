"""Jobs on how leads and deals move: where deals get stuck, when leads are won, which deals will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import journeys
from leadflow.plans.inputs import latest
from leadflow.plans.sql_fragments import LATEST_DEALS_SQL, LATEST_LEADS_SQL, WON_CONTAINS_SQL
from leadflow.sources.bronze import RawTables


def stage_duration(spark: SparkSession, folder: str) -> DataFrame:
    """How long deals stay in each stage, from the change feed."""
    return journeys.stage_durations(RawTables(spark, folder).deal_changes)


STAGE_DURATION_SQL = """
WITH v AS (SELECT DISTINCT deal_id, change_seq, changed_at, lower(trim(stage, ' ')) AS stage_key FROM deal_changes),
     p AS (SELECT *, row_number() OVER w AS rn, lag(stage_key) OVER w AS before FROM v
           WINDOW w AS (PARTITION BY deal_id ORDER BY change_seq)),
     s AS (SELECT stage_key, changed_at, lead(changed_at) OVER (PARTITION BY deal_id ORDER BY change_seq) AS until
           FROM p WHERE rn = 1 OR stage_key IS DISTINCT FROM before),
     d AS (SELECT stage_key, epoch_us(until) - epoch_us(changed_at) AS micros FROM s)
SELECT stage_key, count(micros) AS finished_stays, count(*) - count(micros) AS unfinished_stays,
       avg(micros) / 86400000000 AS avg_days, median(micros) / 86400000000 AS median_days
FROM d GROUP BY stage_key
"""


def lead_win_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """For the leads created in each month, how many were won after how many months."""
    raw = RawTables(spark, folder)
    return journeys.lead_win_cohorts(
        latest(raw, "crm_leads", ["created_date"]), latest(raw, "crm_deals", ["lead_id", "stage", "close_date"])
    )


LEAD_WIN_COHORTS_SQL = f"""
WITH w AS (SELECT lead_id, min(close_date) AS won_on FROM ({LATEST_DEALS_SQL}) WHERE {WON_CONTAINS_SQL} GROUP BY lead_id),
     c AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS cohort,
                  CAST(date_diff('month', created_date, won_on) AS INTEGER) AS months_to_win, count(*) AS leads
           FROM ({LATEST_LEADS_SQL}) l LEFT JOIN w ON w.lead_id = l.lead_id GROUP BY 1, 2)
SELECT *, CASE WHEN months_to_win IS NOT NULL THEN
              CAST(sum(leads) OVER (PARTITION BY cohort ORDER BY months_to_win NULLS LAST) AS DOUBLE)
              / sum(leads) OVER (PARTITION BY cohort) END AS won_share
FROM c
"""


def stage_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a deal in a stage is won in the end, learned from how deals moved."""
    return journeys.stage_win_chances(RawTables(spark, folder).deal_changes)
