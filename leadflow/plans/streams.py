"""Streaming jobs over a folder of raw tables: start, drain what has landed, return the result.

Each job keeps its checkpoint and output under a folder named after the job,
the Spark application and the input folder, so calling it again in the same
application resumes from the checkpoint: files already processed are not
read again and nothing is counted twice. Pipelines that must resume across
applications call the ``leadflow.streaming`` functions with their own
checkpoint and output locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans.marketing import GOLD_MARKETING_PERFORMANCE_SQL, SILVER_MARKETING_LEADS_SQL
from leadflow.session import app_dir, folder_tag, table_name
from leadflow.streaming import deal_changes as deal_stream
from leadflow.streaming import marketing as marketing_stream_mod


def _place(spark: SparkSession, job: str, folder: str) -> str:
    return f"{app_dir(spark, job)}/{folder_tag(folder)}"


def _table_glob(folder: str, table: str) -> str:
    """A stream path that picks up a table stored as one file or as a folder of parts."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _sources(folder: str) -> dict[str, tuple[str, str | None]]:
    return {t: (_table_glob(folder, t), None) for t in marketing_stream_mod.MARKETING_TABLES}


def marketing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed ad tables into silver marketing rows (file sink); return the sink's rows."""
    place = _place(spark, "marketing_stream_ingest", folder)
    q = marketing_stream_mod.marketing_stream(spark, _sources(folder), f"{place}/rows", f"{place}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(
        "date DATE, channel STRING, campaign STRING, impressions BIGINT, clicks BIGINT, cost DECIMAL(18,2), leads BIGINT"
    ).parquet(f"{place}/rows")


MARKETING_STREAM_INGEST_SQL = SILVER_MARKETING_LEADS_SQL


def stream_campaign_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running campaign totals maintained by a checkpointed streaming aggregation."""
    place = _place(spark, "stream_campaign_totals", folder)
    q = marketing_stream_mod.campaign_totals_stream(spark, _sources(folder), f"{place}/totals", f"{place}/_checkpoint")
    q.awaitTermination()
    return marketing_stream_mod.read_campaign_totals(spark, f"{place}/totals")


STREAM_CAMPAIGN_TOTALS_SQL = GOLD_MARKETING_PERFORMANCE_SQL


def deal_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deal change feed into current deals, refreshing the gold tables per batch."""
    place = _place(spark, "deal_change_stream", folder)
    q = deal_stream.deal_change_stream(spark, _table_glob(folder, "deal_changes"), place, f"{place}/_checkpoint",
                                       table=table_name("current_deals", place))
    q.awaitTermination()
    return deal_stream.read_current_deals(spark, place)


DEAL_CHANGE_STREAM_SQL = """
SELECT deal_id, lead_id, stage, value, close_date, account_name, change_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY change_seq DESC) AS rn__ FROM deal_changes)
WHERE rn__ = 1
"""
