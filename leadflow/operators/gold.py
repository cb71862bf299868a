"""Silver -> gold: campaign performance, sales pipeline, delivery and KPIs.

Aggregations are plain ``groupBy().agg()`` so Spark splits them into a
map-side partial and a final step; skewed groups (one always-on campaign, one
huge account) are combined before the shuffle. Every join that meets a skewed
fact table (tasks) joins an aggregate that is already one row per key, and a
left join whose right side may hold a hot key is split (see ``joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import completed_task, count_where, is_won, pct, ratio
from leadflow.operators.joins import split_left_join

SUM_DECIMAL = "decimal(38,2)"


def zero_money() -> F.Column:
    """A DECIMAL(38,2) zero, the default of money sums over no rows."""
    return F.lit(0).cast(SUM_DECIMAL)


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(SUM_DECIMAL)


def marketing_performance(marketing: DataFrame) -> DataFrame:
    """Per (channel, campaign): sums of cost, impressions, clicks, leads and
    cost_per_lead as a ratio of sums (NULL at zero or NULL leads)."""
    agg = marketing.groupBy("channel", "campaign").agg(
        _sum_money("cost").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("leads").alias("leads_generated"),
    )
    return agg.withColumn("cost_per_lead", ratio("total_spend", "leads_generated"))


def campaign_ctr(marketing: DataFrame) -> DataFrame:
    """Campaign performance plus ctr_pct = 100 * clicks / impressions."""
    return marketing_performance(marketing).withColumn(
        "ctr_pct", pct("total_clicks", "total_impressions")
    )


def sales_pipeline(deals: DataFrame) -> DataFrame:
    """Per raw stage text (NULL its own group): deal rows and total value."""
    return deals.groupBy("stage").agg(
        F.count(F.lit(1)).alias("deals_count"),
        _sum_money("value").alias("total_value"),
    )


def total_leads(marketing: DataFrame) -> F.Column:
    """The grand total of marketing leads as a scalar-subquery column."""
    return marketing.agg(F.sum("leads")).scalar()


def with_total_leads(df: DataFrame, marketing: DataFrame) -> DataFrame:
    """Give every row the grand total of marketing leads (evaluated once)."""
    return df.withColumn("total_leads", total_leads(marketing))


def sales_pipeline_rates(deals: DataFrame, marketing: DataFrame, won_mode: str = "exact") -> DataFrame:
    """Sales pipeline plus conversion_rate = won deals of the stage / all
    marketing leads, and deal_velocity = won deals of the stage / its deals."""
    leads = total_leads(marketing)
    agg = deals.groupBy("stage").agg(
        F.count(F.lit(1)).alias("deals_count"),
        _sum_money("value").alias("total_value"),
        count_where(is_won("stage", won_mode)).alias("won_in_stage"),
    )
    return agg.select(
        "stage",
        "deals_count",
        "total_value",
        ratio("won_in_stage", leads).alias("conversion_rate"),
        ratio("won_in_stage", "deals_count").alias("deal_velocity"),
    )


def task_summary(tasks: DataFrame) -> DataFrame:
    """Per project_id as stored: total, completed (exact status) and hours."""
    return tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        count_where(completed_task("status")).alias("completed_tasks"),
        _sum_money("time_logs_hours").alias("hours_logged"),
    )


def project_delivery(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each project row with its task totals; projects without tasks get zeros.

    Tasks are aggregated to one row per project before the join, so the one
    project that holds a tenth of all tasks costs a partial aggregate, not a
    skewed join.
    """
    return delivery_of(projects, task_summary(tasks))


def delivery_of(projects: DataFrame, summary: DataFrame) -> DataFrame:
    """Each project row with its totals from a ``task_summary``."""
    joined = projects.select("project_id", "project_name", "status").join(summary, "project_id", "left")
    total = F.coalesce(F.col("total_tasks"), F.lit(0)).cast("bigint")
    done = F.coalesce(F.col("completed_tasks"), F.lit(0)).cast("bigint")
    return joined.select(
        "project_id",
        "project_name",
        "status",
        total.alias("total_tasks"),
        done.alias("completed_tasks"),
        F.coalesce(pct("completed_tasks", "total_tasks"), F.lit(0.0)).alias("task_completion_pct"),
        F.coalesce(F.col("hours_logged"), zero_money()).alias("hours_logged"),
    )


def task_activity(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Project delivery with active_tasks = total - completed."""
    d = project_delivery(projects, tasks)
    return d.select(
        "project_id",
        "project_name",
        "status",
        "total_tasks",
        "completed_tasks",
        (F.col("total_tasks") - F.col("completed_tasks")).alias("active_tasks"),
        "hours_logged",
    )


def sales_to_projects(deals: DataFrame, projects: DataFrame, won_mode: str = "exact") -> DataFrame:
    """Won deals left-joined to their projects: one row per (deal row, project
    row), or one row with NULL project columns. project_created flags a match."""
    won = deals.filter(is_won("stage", won_mode)).select("deal_id", "lead_id", "account_name", "value")
    p = projects.select(
        F.col("deal_id").alias("p_deal_id"),
        "project_id",
        "project_name",
        F.col("status").alias("project_status"),
    )
    joined = split_left_join(won, p, "deal_id", "p_deal_id", ["project_id", "project_name", "project_status"])
    return joined.select(
        "deal_id",
        "lead_id",
        "account_name",
        "value",
        "project_id",
        "project_name",
        "project_status",
        F.when(F.col("project_id").isNotNull(), 1).otherwise(0).cast("int").alias("project_created"),
    )


def won_totals(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """One row, even on empty input: deals_won and revenue_delivered (sum of
    the value of all won deals, 0 when none or all NULL)."""
    won = is_won("stage", won_mode)
    return deals.agg(
        count_where(won).alias("deals_won"),
        F.coalesce(
            F.sum(F.when(won, F.col("value"))).cast(SUM_DECIMAL), zero_money()
        ).alias("revenue_delivered"),
    )


def deals_won(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """One row: the number of won deals (reads only the stage)."""
    return deals.agg(count_where(is_won("stage", won_mode)).alias("deals_won"))


def won_revenue(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """One row: the summed value of all won deals (0 when none or all NULL)."""
    return won_totals(deals, won_mode).select("revenue_delivered")


def executive_kpis(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """The gold executive KPI row: deals_won, revenue_delivered."""
    return won_totals(deals, won_mode)


def kpis_from_pipeline(pipeline: DataFrame, won_mode: str = "contains") -> DataFrame:
    """The executive KPI row derived from a per-stage pipeline table
    (stage, deals_count, total_value) instead of from the deals.

    Whether a deal is won depends on its stage alone, so summing the won
    stages' counts and values gives the same row as ``executive_kpis`` over
    the deals, without reading them again.
    """
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    return pipeline.agg(
        F.coalesce(F.sum(F.when(won, F.col("deals_count"))), F.lit(0)).cast("bigint").alias("deals_won"),
        F.coalesce(F.sum(F.when(won, F.col("total_value"))).cast(SUM_DECIMAL), zero_money()).alias(
            "revenue_delivered"
        ),
    )
