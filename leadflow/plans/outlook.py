"""Jobs that hold plans against what happened: forecasts and campaign budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import forecasts
from leadflow.plans.inputs import silver_marketing
from leadflow.plans.sql_fragments import SILVER_MARKETING_SQL
from leadflow.sources.bronze import RawTables


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Open deals per stage at each past month's end, their forecast and what was won of them."""
    raw = RawTables(spark, folder)
    return forecasts.forecast_backtest(raw.deal_changes, raw.stages)


FORECAST_BACKTEST_SQL = """
WITH v AS (SELECT DISTINCT deal_id, change_seq, changed_at, stage, value FROM deal_changes),
     m AS (SELECT DISTINCT CAST(date_trunc('month', changed_at) AS DATE) AS month FROM v),
     s AS (SELECT month, deal_id, arg_max((stage, value), change_seq) AS x
           FROM m JOIN v ON v.changed_at < m.month + INTERVAL 1 MONTH GROUP BY month, deal_id),
     o AS (SELECT deal_id, arg_max((stage, value), change_seq) AS y FROM v GROUP BY deal_id),
     d AS (SELECT month, lower(trim(x[1], ' ')) AS stage_key, x[2] AS value,
                  coalesce(contains(lower(y[1]), 'won'), false) AS won, y[2] AS final
           FROM s JOIN o USING (deal_id)),
     g AS (SELECT month, stage_key, count(*) AS open_deals, CAST(sum(value) AS DECIMAL(38,2)) AS open_value,
                  count(*) FILTER (WHERE won) AS won_deals,
                  CAST(coalesce(sum(final) FILTER (WHERE won), 0) AS DECIMAL(38,2)) AS won_value
           FROM d WHERE stage_key IS NULL OR NOT (contains(stage_key, 'won') OR contains(stage_key, 'lost'))
           GROUP BY month, stage_key)
SELECT month, g.stage_key, open_deals, open_value,
       CAST(CAST(open_value AS DECIMAL(32,2)) * probability AS DECIMAL(38,6)) AS forecast_value, won_deals, won_value
FROM g LEFT JOIN stages ON g.stage_key = stages.stage_key
"""


def campaign_spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a campaign spent more than three times its mean of the 28 days before."""
    return forecasts.spend_spikes(silver_marketing(RawTables(spark, folder)))


CAMPAIGN_SPEND_SPIKES_SQL = f"""
WITH d AS (SELECT date, channel, campaign, CAST(sum(cost) AS DECIMAL(38,2)) AS spend FROM ({SILVER_MARKETING_SQL})
           WHERE date IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, count(*) OVER w AS baseline_days, sum(spend) OVER w AS total FROM d
           WINDOW w AS (PARTITION BY channel, campaign ORDER BY date
                        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT date, channel, campaign, spend, baseline_days, CAST(total AS DOUBLE) / baseline_days AS baseline_mean
FROM b WHERE baseline_days > 0 AND CAST(spend AS DECIMAL(28,2)) * baseline_days > CAST(total AS DECIMAL(28,2)) * 3
"""
