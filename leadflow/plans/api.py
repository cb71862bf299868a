"""CRM API jobs: landed deal pages -> raw deals -> API silver deals -> gold.

The scheduled refresh reads every landed page (not just the first) with a
fixed schema, keeps one row per deal_id by a fixed order, and overwrites the
sales pipeline and executive KPI tables. It refuses to overwrite them from
zero deals unless told to, so an error response cannot blank the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import gold, silver
from leadflow.session import output_dir
from leadflow.sources.deal_pages import read_deal_pages as scan_deal_pages
from leadflow.sources.sinks import write_table

API_ORDER = ["close_date", "deal_name", "stage", "value", "account_name"]


def _pages_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/deal_pages.parquet"


def read_deal_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per deal element of every landed page, fields as text."""
    return scan_deal_pages(spark, _pages_path(folder))


_ELEMENTS_SQL = "SELECT page_id, unnest(data) AS e FROM deal_pages"

READ_DEAL_PAGES_SQL = f"""
SELECT page_id, e.id AS id, e.Deal_Name AS Deal_Name, e.Stage AS Stage, e.Amount AS Amount,
       e.Closing_Date AS Closing_Date, e.Account_Name AS Account_Name
FROM ({_ELEMENTS_SQL})
"""


def api_deals_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """API deal elements renamed and typed into the API form of silver deals."""
    return silver.normalize_api_deals(read_deal_pages(spark, folder))


API_DEALS_NORMALIZED_SQL = f"""
SELECT e.id AS deal_id, e.Deal_Name AS deal_name, e.Stage AS stage,
       TRY_CAST(e.Amount AS DECIMAL(18,2)) AS value,
       CASE WHEN regexp_full_match(e.Closing_Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(e.Closing_Date AS DATE) END AS close_date,
       e.Account_Name AS account_name
FROM ({_ELEMENTS_SQL})
"""


def api_silver_deals_of(raw_api: DataFrame) -> DataFrame:
    """Typed API deals reduced to one row per deal_id (greatest close_date,
    then deal_name, stage, value, account_name; descending, NULLs last)."""
    return silver.latest_by_key(silver.normalize_api_deals(raw_api), "deal_id", API_ORDER[0], API_ORDER[1:])


def api_silver_deals(spark: SparkSession, folder: str) -> DataFrame:
    """API deals as the scheduled run keeps them: one row per deal_id."""
    return api_silver_deals_of(read_deal_pages(spark, folder))


API_SILVER_DEALS_SQL = f"""
SELECT * EXCLUDE (rn__) FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY close_date DESC NULLS LAST,
         deal_name DESC NULLS LAST, stage DESC NULLS LAST, value DESC NULLS LAST,
         account_name DESC NULLS LAST) AS rn__
  FROM ({API_DEALS_NORMALIZED_SQL})) WHERE rn__ = 1
"""


def refresh_from_pages(
    spark: SparkSession,
    pages_path: str,
    out_dir: str,
    fmt: str = "parquet",
    allow_empty: bool = False,
    pages_format: str = "parquet",
) -> DataFrame:
    """Landed pages -> deduplicated deals -> overwrite gold_sales_pipeline and
    gold_executive_kpis under ``out_dir``. Returns the stored pipeline table.

    The deduplicated deals are checkpointed once into the cluster's
    checkpoint folder and feed both gold tables, so the pages are scanned and
    shuffled once.
    """
    deals = api_silver_deals_of(scan_deal_pages(spark, pages_path, pages_format)).checkpoint(eager=True)
    if not allow_empty and deals.isEmpty():
        raise RuntimeError("no deals were read from the landed pages; refusing to overwrite the gold tables")
    write_table(gold.sales_pipeline(deals), "gold_sales_pipeline", f"{out_dir}/gold_sales_pipeline", fmt)
    pipeline = spark.read.format(fmt).load(f"{out_dir}/gold_sales_pipeline")
    # The KPI row follows from the stored per-stage table: no second pass over the deals.
    write_table(gold.kpis_from_pipeline(pipeline, "contains"), "gold_executive_kpis",
                f"{out_dir}/gold_executive_kpis", fmt)
    return pipeline


def deal_api_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled API run over the folder's landed pages; returns the stored pipeline."""
    return refresh_from_pages(spark, _pages_path(folder), output_dir(spark, "deal_api_gold_refresh", folder))


DEAL_API_GOLD_REFRESH_SQL = f"""
SELECT stage, count(*) AS deals_count, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
FROM ({API_SILVER_DEALS_SQL}) GROUP BY stage
"""
