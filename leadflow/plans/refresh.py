"""Storing jobs: full refreshes, silver builds, gold tables, views and audits.

Stored tables go to a folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless a caller passes its own location. Silver
tables that feed several gold tables are written once and read back, so the
raw tables are scanned and deduplicated once per refresh.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import gold, kpis, quality, silver
from leadflow.plans.sql_fragments import (
    COMPLETED_SQL,
    LATEST_DEALS_SQL,
    LATEST_LEADS_SQL,
    LATEST_PROJECTS_SQL,
    LATEST_TASKS_SQL,
    SILVER_ACCOUNTS_SQL,
    SILVER_DEALS_SQL,
    SILVER_LEADS_SQL,
    SILVER_MARKETING_SQL,
    SILVER_PROJECTS_SQL,
    SILVER_TASKS_SQL,
    WON_CONTAINS_SQL,
)
from leadflow.schemas import CRM_DEALS, CRM_LEADS
from leadflow.session import application_id, output_dir
from leadflow.sources.bronze import RawTables
from leadflow.sources.deal_pages import read_deal_pages
from leadflow.sources.sinks import (
    publish_view,
    publish_views,
    recreate_table,
    run_concurrently,
    write_observed,
    write_table,
)

COUNT_SCHEMA = "{name} STRING, row_count BIGINT"


def _counts(spark: SparkSession, name_col: str, figures: dict[str, int]) -> DataFrame:
    """A small (name, row_count) table from figures gathered during writes."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in figures.items()], COUNT_SCHEMA.format(name=name_col)
    )


def _count_rows(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """(name, row_count) of several tables in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ silver build

SILVER_TABLES = ["silver_marketing_leads", "silver_sales_leads", "silver_deals", "silver_accounts",
                 "silver_projects", "silver_tasks"]


def silver_frames(raw: RawTables) -> dict[str, DataFrame]:
    """The six silver tables as lazy DataFrames (distinct rows; marketing as a bag)."""
    return {
        "silver_marketing_leads": silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics),
        "silver_sales_leads": silver.silver_table(raw.crm_leads, "crm_leads"),
        "silver_deals": silver.silver_table(raw.crm_deals, "crm_deals"),
        "silver_accounts": silver.silver_table(raw.crm_accounts, "crm_accounts"),
        "silver_projects": silver.silver_table(raw.projects, "projects"),
        "silver_tasks": silver.silver_table(raw.tasks, "tasks"),
    }


def build_silver(spark: SparkSession, raw: RawTables, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the six silver tables, publish them as views, return (table_name, row_count)."""
    writes = {
        name: (lambda df=df, name=name: write_observed(df, name, f"{out_dir}/{name}", fmt)["row_count"])
        for name, df in silver_frames(raw).items()
    }
    figures = run_concurrently(writes)
    for name in SILVER_TABLES:
        publish_view(spark, name, f"{out_dir}/{name}", fmt)
    return _counts(spark, "table_name", figures)


def bronze_to_silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the eight raw tables into six stored silver tables and publish them."""
    return build_silver(spark, RawTables(spark, folder), output_dir(spark, "bronze_to_silver_build", folder))


BRONZE_TO_SILVER_BUILD_SQL = f"""
SELECT 'silver_marketing_leads' AS table_name, count(*) AS row_count FROM ({SILVER_MARKETING_SQL})
UNION ALL SELECT 'silver_sales_leads', count(*) FROM ({SILVER_LEADS_SQL})
UNION ALL SELECT 'silver_deals', count(*) FROM ({SILVER_DEALS_SQL})
UNION ALL SELECT 'silver_accounts', count(*) FROM ({SILVER_ACCOUNTS_SQL})
UNION ALL SELECT 'silver_projects', count(*) FROM ({SILVER_PROJECTS_SQL})
UNION ALL SELECT 'silver_tasks', count(*) FROM ({SILVER_TASKS_SQL})
"""

# ------------------------------------------------------------- view publish

def gold_views(frames: dict[str, DataFrame], won_mode: str = "exact") -> dict[str, DataFrame]:
    """The four gold views over the silver frames, as the SQL layer defines them."""
    return {
        "gold_marketing_performance": gold.marketing_performance(frames["silver_marketing_leads"]),
        "gold_sales_pipeline": gold.sales_pipeline_rates(
            frames["silver_deals"], frames["silver_marketing_leads"], won_mode
        ),
        "gold_sales_to_projects": gold.sales_to_projects(frames["silver_deals"], frames["silver_projects"], won_mode),
        "gold_project_delivery": gold.project_delivery(frames["silver_projects"], frames["silver_tasks"]),
    }


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six silver and four gold results as catalog views; return their row counts.

    The gold results are computed from the stored silver ones.
    """
    base = output_dir(spark, "view_publish", folder)
    views = publish_views(silver_frames(RawTables(spark, folder)), base)
    return _count_rows(views | publish_views(gold_views(views), base), "view_name")


VIEW_PUBLISH_SQL = f"""
SELECT 'silver_marketing_leads' AS view_name, count(*) AS row_count FROM ({SILVER_MARKETING_SQL})
UNION ALL SELECT 'silver_sales_leads', count(*) FROM ({SILVER_LEADS_SQL})
UNION ALL SELECT 'silver_deals', count(*) FROM ({SILVER_DEALS_SQL})
UNION ALL SELECT 'silver_accounts', count(*) FROM ({SILVER_ACCOUNTS_SQL})
UNION ALL SELECT 'silver_projects', count(*) FROM ({SILVER_PROJECTS_SQL})
UNION ALL SELECT 'silver_tasks', count(*) FROM ({SILVER_TASKS_SQL})
UNION ALL SELECT 'gold_marketing_performance', count(*) FROM (SELECT DISTINCT channel, campaign FROM ({SILVER_MARKETING_SQL}))
UNION ALL SELECT 'gold_sales_pipeline', count(*) FROM (SELECT DISTINCT stage FROM ({SILVER_DEALS_SQL}))
UNION ALL SELECT 'gold_sales_to_projects', count(*) FROM ({SILVER_DEALS_SQL}) d
          LEFT JOIN ({SILVER_PROJECTS_SQL}) p ON d.deal_id = p.deal_id WHERE lower(d.stage) = 'won'
UNION ALL SELECT 'gold_project_delivery', count(*) FROM ({SILVER_PROJECTS_SQL})
"""

# ----------------------------------------------------------- gold storage

def gold_table_overwrite(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the stage pipeline to a table twice (overwrite); return the stored rows."""
    raw = RawTables(spark, folder)
    path = f"{output_dir(spark, 'gold_table_overwrite', folder)}/gold_sales_pipeline"
    pipeline = gold.sales_pipeline(silver.silver_table(raw.crm_deals, "crm_deals"))
    write_table(pipeline, "gold_sales_pipeline", path, fmt)
    write_table(pipeline, "gold_sales_pipeline", path, fmt)
    return spark.read.format(fmt).load(path)


def table_recreate(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write a four-column mapping table, then recreate it from gold_sales_to_projects."""
    raw = RawTables(spark, folder)
    name = "gold_deal_project_mapping"
    path = f"{output_dir(spark, 'table_recreate', folder)}/{name}"
    mapping = gold.sales_to_projects(
        silver.silver_table(raw.crm_deals, "crm_deals"), silver.silver_table(raw.projects, "projects"), "exact"
    )
    recreate_table(mapping.select("deal_id", "project_name", "value", "project_status"), name, path, fmt)
    recreate_table(mapping, name, path, fmt)
    return spark.table(name)


def gold_executive_kpis(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the one-row executive KPI table (loose won rule, one row per
    deal_id) and return the stored row."""
    deals = silver.latest_entities(RawTables(spark, folder).crm_deals, "crm_deals")
    path = f"{output_dir(spark, 'gold_executive_kpis', folder)}/gold_executive_kpis"
    write_table(gold.executive_kpis(deals, "contains"), "gold_executive_kpis", path, fmt)
    return spark.read.format(fmt).load(path)


GOLD_EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) FILTER (WHERE {WON_CONTAINS_SQL}) AS deals_won,
       CAST(coalesce(sum(value) FILTER (WHERE {WON_CONTAINS_SQL}), 0) AS DECIMAL(38,2)) AS revenue_delivered
FROM ({LATEST_DEALS_SQL})
"""


def executive_scorecard(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Compute the nine-metric scorecard, store it as gold_executive_scorecard, return it."""
    raw = RawTables(spark, folder)
    card = kpis.executive_scorecard(
        silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics),
        silver.latest_entities(raw.crm_leads, "crm_leads", ["status"]),
        silver.latest_entities(raw.crm_deals, "crm_deals", ["stage", "value"]),
        silver.latest_entities(raw.projects, "projects", ["deal_id"]),
        silver.latest_entities(raw.tasks, "tasks", ["project_id", "status"]),
    )
    path = f"{output_dir(spark, 'executive_scorecard', folder)}/gold_executive_scorecard"
    write_table(card, "gold_executive_scorecard", path, fmt)
    return spark.read.format(fmt).load(path)


EXECUTIVE_SCORECARD_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}), p AS ({LATEST_PROJECTS_SQL}), t AS ({LATEST_TASKS_SQL}),
     w AS (SELECT deal_id, value FROM d WHERE {WON_CONTAINS_SQL}),
     c AS (SELECT deal_id, count(*) AS n FROM p WHERE deal_id IS NOT NULL GROUP BY deal_id),
     j AS (SELECT w.value, coalesce(c.n, 0) AS n FROM w LEFT JOIN c ON w.deal_id = c.deal_id),
     links AS (SELECT count(*) AS deals_won, CAST(coalesce(sum(n), 0) AS BIGINT) AS projects_created,
                      CAST(coalesce(sum(value) FILTER (WHERE n > 0), 0) AS DECIMAL(38,2)) AS revenue_delivered FROM j),
     conv AS (SELECT CAST(count(*) FILTER (WHERE {WON_CONTAINS_SQL}) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS r
              FROM d),
     k AS (SELECT * FROM t WHERE project_id IN (SELECT project_id FROM projects)),
     comp AS (SELECT coalesce(100.0 * CAST(count(*) FILTER (WHERE {COMPLETED_SQL}) AS DOUBLE)
                              / NULLIF(CAST(count(*) AS DOUBLE), 0), 0.0) AS pct FROM k)
SELECT (SELECT CAST(sum(leads) AS BIGINT) FROM ({SILVER_MARKETING_SQL})) AS leads_generated,
       (SELECT count(*) FILTER (WHERE lower(trim(status, ' ')) = 'qualified') FROM ({LATEST_LEADS_SQL})) AS leads_qualified,
       links.deals_won, conv.r AS conversion_rate, conv.r AS deal_velocity, links.projects_created,
       CAST(links.projects_created AS DOUBLE) / NULLIF(CAST(links.deals_won AS DOUBLE), 0) AS deals_to_projects,
       links.revenue_delivered,
       CAST(links.revenue_delivered AS DOUBLE) / NULLIF(CAST(links.projects_created AS DOUBLE), 0) AS avg_project_value,
       comp.pct AS completion_pct
FROM links, conv, comp
"""

# ----------------------------------------------------------- full refresh

def full_refresh(
    spark: SparkSession,
    raw: RawTables,
    out_dir: str,
    won_mode: str = "contains",
    fmt: str = "parquet",
    store_silver: bool = True,
    allow_empty: bool = False,
) -> DataFrame:
    """Raw tables -> silver -> the five gold tables, with one won rule throughout.

    Entity tables are first reduced to one row per key. With ``store_silver``
    the silver tables are written once and the gold tables read them back;
    otherwise they are checkpointed for the duration of the run. Returns
    (table_name, row_count) of the gold tables, counted during their writes.
    An input without deals is refused before anything is written, unless
    ``allow_empty``.
    """
    if not allow_empty and raw.crm_deals.isEmpty():
        raise RuntimeError("no deals in the input; refusing to overwrite the stored tables")
    entities = {
        "silver_marketing_leads": silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics),
        "silver_sales_leads": silver.latest_entities(silver.dealt(raw.crm_leads, "crm_leads"), "crm_leads"),
        "silver_accounts": silver.latest_entities(silver.dealt(raw.crm_accounts, "crm_accounts"), "crm_accounts"),
        "silver_deals": silver.latest_entities(silver.dealt(raw.crm_deals, "crm_deals"), "crm_deals"),
        "silver_projects": silver.latest_entities(silver.dealt(raw.projects, "projects"), "projects"),
        "silver_tasks": silver.latest_entities(silver.dealt(raw.tasks, "tasks"), "tasks"),
    }

    def materialize(name: str, df: DataFrame) -> DataFrame:
        if not store_silver:
            return df.checkpoint(eager=True)
        write_table(df, name, f"{out_dir}/{name}", fmt)
        return spark.read.format(fmt).load(f"{out_dir}/{name}")

    # The six silver tables are independent: write them side by side.
    frames: dict[str, DataFrame] = run_concurrently(
        {name: (lambda name=name, df=df: materialize(name, df)) for name, df in entities.items()}
    )
    marketing, deals = frames["silver_marketing_leads"], frames["silver_deals"]
    golds = {
        "gold_marketing_performance": gold.campaign_ctr(marketing),
        "gold_sales_pipeline": gold.sales_pipeline_rates(deals, marketing, won_mode),
        "gold_sales_to_projects": gold.sales_to_projects(deals, frames["silver_projects"], won_mode),
        "gold_project_delivery": gold.project_delivery(frames["silver_projects"], frames["silver_tasks"]),
    }
    figures = run_concurrently({
        name: (lambda name=name, df=df: write_observed(df, name, f"{out_dir}/{name}", fmt)["row_count"])
        for name, df in golds.items()
    })
    # The KPI row follows from the stored per-stage pipeline: no further pass over the deals.
    pipeline = spark.read.format(fmt).load(f"{out_dir}/gold_sales_pipeline")
    figures["gold_executive_kpis"] = write_observed(
        gold.kpis_from_pipeline(pipeline, won_mode), "gold_executive_kpis", f"{out_dir}/gold_executive_kpis", fmt
    )["row_count"]
    return _counts(spark, "table_name", figures)


def medallion_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One call: all raw tables -> silver -> five gold tables (loose won rule)."""
    return full_refresh(spark, RawTables(spark, folder), output_dir(spark, "medallion_full_refresh", folder))


MEDALLION_FULL_REFRESH_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}), p AS ({LATEST_PROJECTS_SQL})
SELECT 'gold_marketing_performance' AS table_name, count(*) AS row_count
  FROM (SELECT DISTINCT channel, campaign FROM ({SILVER_MARKETING_SQL}))
UNION ALL SELECT 'gold_sales_pipeline', count(*) FROM (SELECT DISTINCT stage FROM d)
UNION ALL SELECT 'gold_sales_to_projects', count(*) FROM d LEFT JOIN p ON d.deal_id = p.deal_id
          WHERE {WON_CONTAINS_SQL.replace('stage', 'd.stage')}
UNION ALL SELECT 'gold_project_delivery', count(*) FROM p
UNION ALL SELECT 'gold_executive_kpis', 1
"""

# ---------------------------------------------------------- quality report

def data_quality_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Count quality failures per table and check; store the report and return it."""
    raw = RawTables(spark, folder)
    report = quality.quality_report(
        raw.crm_leads, raw.crm_accounts, raw.crm_deals, raw.projects, raw.tasks,
        read_deal_pages(spark, raw.path("deal_pages")),
    )
    path = f"{output_dir(spark, 'data_quality_report', folder)}/data_quality_report"
    write_table(report, "data_quality_report", path, fmt)
    return spark.read.format(fmt).load(path)


def _profile_sql(table: str, key: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.check_name, c.failures FROM (
  SELECT coalesce(sum(r) FILTER (WHERE {key} IS NULL OR trim(CAST({key} AS VARCHAR), ' ') = ''), 0) AS null_key,
         count(*) FILTER (WHERE v >= 2) AS broken_grain,
         coalesce(sum(r) - sum(v), 0) AS exact_repeat
  FROM (SELECT {key}, count(*) AS v, sum(n) AS r FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL)
        GROUP BY {key})) s,
  LATERAL (VALUES ('null_key', CAST(s.null_key AS BIGINT)), ('broken_grain', CAST(s.broken_grain AS BIGINT)),
                  ('exact_repeat', CAST(s.exact_repeat AS BIGINT))) AS c(check_name, failures)
"""


def _orphan_sql(table: str, fk: str, parent: str, pk: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'orphan' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM {table} c
WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})
"""


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _profile_sql("crm_leads", "lead_id", "lead_id, lead_name, company, contact_email, phone, source, status, created_date"),
        _profile_sql("crm_accounts", "account_id", "account_id, account_name, industry, revenue"),
        _profile_sql("crm_deals", "deal_id", "deal_id, deal_name, lead_id, stage, value, close_date, account_name"),
        _profile_sql("projects", "project_id",
                     "project_id, deal_id, project_name, account_name, status, start_date, end_date"),
        _profile_sql("tasks", "task_id", "task_id, project_id, assigned_to, status, time_logs_hours"),
        _orphan_sql("crm_deals", "lead_id", "crm_leads", "lead_id"),
        _orphan_sql("projects", "deal_id", "crm_deals", "deal_id"),
        _orphan_sql("tasks", "project_id", "projects", "project_id"),
        """
SELECT 'deal_pages' AS table_name, 'failed_cast' AS check_name,
       CAST(count(*) FILTER (WHERE e.Amount IS NOT NULL AND TRY_CAST(e.Amount AS DECIMAL(18,2)) IS NULL)
          + count(*) FILTER (WHERE e.Closing_Date IS NOT NULL AND NOT coalesce(
                regexp_full_match(e.Closing_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(e.Closing_Date AS DATE) IS NOT NULL, false)) AS BIGINT) AS failures
FROM (SELECT unnest(data) AS e FROM deal_pages)
""",
    ]
)

# ------------------------------------------------------- lineage and audit

def lineage_stamped_bronze(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Raw deal rows stamped with source table, source file and load batch
    (by default the Spark application id of the load)."""
    path = RawTables(spark, folder).path("crm_deals")
    scanned = spark.read.schema(CRM_DEALS).parquet(path)
    batch = batch_id or application_id(spark)
    return quality.with_lineage(scanned, "crm_deals", batch)


def null_handling_quarantine(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Clean CRM leads: blanks to NULL, quarantine rows missing lead_id or
    contact_email (stored with a reason), default source and status."""
    raw = spark.read.schema(CRM_LEADS).parquet(RawTables(spark, folder).path("crm_leads"))
    clean, rejected = quality.handle_nulls(
        raw, ["lead_id", "contact_email"], {"source": "Unknown", "status": "New"}
    )
    path = f"{output_dir(spark, 'null_handling_quarantine', folder)}/crm_leads_rejected"
    write_table(rejected, "crm_leads_rejected", path, fmt)
    return clean


NULL_HANDLING_QUARANTINE_SQL = """
WITH b AS (SELECT CASE WHEN trim(lead_id, ' ') <> '' THEN lead_id END AS lead_id,
                  CASE WHEN trim(lead_name, ' ') <> '' THEN lead_name END AS lead_name,
                  CASE WHEN trim(company, ' ') <> '' THEN company END AS company,
                  CASE WHEN trim(contact_email, ' ') <> '' THEN contact_email END AS contact_email,
                  CASE WHEN trim(phone, ' ') <> '' THEN phone END AS phone,
                  CASE WHEN trim(source, ' ') <> '' THEN source END AS source,
                  CASE WHEN trim(status, ' ') <> '' THEN status END AS status,
                  created_date FROM crm_leads)
SELECT lead_id, lead_name, company, contact_email, phone, coalesce(source, 'Unknown') AS source,
       coalesce(status, 'New') AS status, created_date
FROM b WHERE lead_id IS NOT NULL AND contact_email IS NOT NULL
"""


def layer_reconciliation(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Row counts and money totals per table and layer, gathered while the
    silver and gold tables are written (no extra pass over the data)."""
    raw = RawTables(spark, folder)
    out_dir = output_dir(spark, "layer_reconciliation", folder)
    from pyspark.sql import Observation

    def observed(df: DataFrame, name: str, money: str | None) -> tuple[DataFrame, Observation]:
        obs = Observation(f"bronze_{name}_{uuid.uuid4().hex[:8]}")
        total = F.sum(F.col(money)) if money else F.sum(F.lit(0).cast("decimal(18,2)"))
        return df.observe(obs, F.count(F.lit(1)).alias("row_count"), total.alias("money_total")), obs

    # The ad tables are observed where they flow, unshuffled, into the silver
    # marketing write: that is the write's final stage, whose metrics count
    # each task once even when tasks are retried.
    meta, o_meta = observed(raw.meta_ads, "meta_ads", "spend")
    google, o_google = observed(raw.google_ads, "google_ads", "cost")
    youtube, o_youtube = observed(raw.youtube_analytics, "youtube_analytics", None)

    figures: dict[str, tuple[str, dict]] = {}
    silver_figures = run_concurrently({
        "silver_marketing_leads": lambda: write_observed(
            silver.silver_marketing_leads(meta, google, youtube), "silver_marketing_leads",
            f"{out_dir}/silver_marketing_leads", fmt, "cost"),
        "silver_deals": lambda: write_observed(
            silver.silver_table(raw.crm_deals, "crm_deals"), "silver_deals", f"{out_dir}/silver_deals", fmt, "value"),
    })
    for name, f in silver_figures.items():
        figures[name] = ("silver", f)
    for name, o in (("meta_ads", o_meta), ("google_ads", o_google), ("youtube_analytics", o_youtube)):
        figures[name] = ("bronze", o.get)
    # Raw deals reach the silver write only through a shuffle (the distinct),
    # where observed metrics could count a re-run map task twice; their
    # figures come from a plain aggregate, which stays exact under retries.
    bronze_deals = raw.crm_deals.agg(F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("money_total"))
    figures["crm_deals"] = ("bronze", bronze_deals.first().asDict())
    marketing = spark.read.format(fmt).load(f"{out_dir}/silver_marketing_leads")
    sdeals = spark.read.format(fmt).load(f"{out_dir}/silver_deals")
    gold_figures = run_concurrently({
        "gold_marketing_performance": lambda: write_observed(
            gold.marketing_performance(marketing), "gold_marketing_performance",
            f"{out_dir}/gold_marketing_performance", fmt, "total_spend"),
        "gold_sales_pipeline": lambda: write_observed(
            gold.sales_pipeline(sdeals), "gold_sales_pipeline", f"{out_dir}/gold_sales_pipeline", fmt, "total_value"),
    })
    for name, f in gold_figures.items():
        figures[name] = ("gold", f)
    rows = [
        (name, layer, int(f["row_count"]), f["money_total"] if f["money_total"] is not None else Decimal(0))
        for name, (layer, f) in figures.items()
    ]
    return spark.createDataFrame(rows, "table_name STRING, layer STRING, row_count BIGINT, money_total DECIMAL(38,2)")


LAYER_RECONCILIATION_SQL = f"""
SELECT 'meta_ads' AS table_name, 'bronze' AS layer, count(*) AS row_count,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS money_total FROM meta_ads
UNION ALL SELECT 'google_ads', 'bronze', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM google_ads
UNION ALL SELECT 'youtube_analytics', 'bronze', count(*), CAST(0 AS DECIMAL(38,2)) FROM youtube_analytics
UNION ALL SELECT 'crm_deals', 'bronze', count(*), CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) FROM crm_deals
UNION ALL SELECT 'silver_marketing_leads', 'silver', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2))
          FROM ({SILVER_MARKETING_SQL})
UNION ALL SELECT 'silver_deals', 'silver', count(*), CAST(coalesce(sum(value), 0) AS DECIMAL(38,2))
          FROM ({SILVER_DEALS_SQL})
UNION ALL SELECT 'gold_marketing_performance', 'gold', count(*), CAST(coalesce(sum(s), 0) AS DECIMAL(38,2))
          FROM (SELECT sum(cost) AS s FROM ({SILVER_MARKETING_SQL}) GROUP BY channel, campaign)
UNION ALL SELECT 'gold_sales_pipeline', 'gold', count(*), CAST(coalesce(sum(s), 0) AS DECIMAL(38,2))
          FROM (SELECT sum(value) AS s FROM ({SILVER_DEALS_SQL}) GROUP BY stage)
"""
