"""Entity-chain operators: channel -> lead -> deal -> project -> task.

Joins along the chain follow one rule: aggregate the many side to one row per
join key before joining, so hot keys (one account with 8% of deals, one
project with a tenth of all tasks) are absorbed by map-side partial
aggregation and never fan out into a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import completed_task, count_where, is_lost, is_won, space_trim_lower
from leadflow.operators.gold import SUM_DECIMAL, task_summary, zero_money
from leadflow.operators.joins import distinct_keys, split_left_join


def completed_tasks(tasks: DataFrame) -> DataFrame:
    """Task rows whose status is exactly 'Closed' or 'Completed'."""
    return tasks.filter(completed_task("status"))


def channel_attribution(marketing: DataFrame, leads: DataFrame) -> DataFrame:
    """Per channel (= CRM lead source, exact text): spend, marketing leads and CRM leads.

    Both sides are aggregated to one row per channel first; the full outer
    join keeps values seen on one side only. NULL sources match nothing.
    """
    m = marketing.groupBy("channel").agg(
        F.sum("cost").cast(SUM_DECIMAL).alias("spend"),
        F.sum("leads").alias("marketing_leads"),
    )
    c = leads.groupBy(F.col("source").alias("_source")).agg(F.count_distinct("lead_id").alias("crm_leads"))
    j = m.join(c, m["channel"] == c["_source"], "full")
    return j.select(
        F.coalesce(F.col("channel"), F.col("_source")).alias("channel"),
        "spend",
        "marketing_leads",
        "crm_leads",
    )


def daily_channel_attribution(marketing: DataFrame, leads: DataFrame) -> DataFrame:
    """Per (date, channel): marketing leads and spend beside CRM leads created
    that day from that source. Keys from either side appear; NULL keys are
    keys too (matched null-safely)."""
    m = marketing.groupBy("date", "channel").agg(
        F.sum("leads").alias("marketing_leads"),
        F.sum("cost").cast(SUM_DECIMAL).alias("spend"),
        F.lit(True).alias("_in_m"),
    )
    c = leads.groupBy(F.col("created_date").alias("_d"), F.col("source").alias("_s")).agg(
        F.count(F.lit(1)).alias("crm_leads")
    )
    cond = m["date"].eqNullSafe(c["_d"]) & m["channel"].eqNullSafe(c["_s"])
    j = m.join(c, cond, "full")
    # Both sides are one row per key, so the join is one-to-one. A key seen
    # only on the CRM side takes its date and source from that side.
    from_m = F.col("_in_m").isNotNull()
    return j.select(
        F.when(from_m, F.col("date")).otherwise(F.col("_d")).alias("date"),
        F.when(from_m, F.col("channel")).otherwise(F.col("_s")).alias("channel"),
        "marketing_leads",
        "spend",
        "crm_leads",
    )


def leads_to_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Each lead with each of its deals, or one row with NULL deal columns."""
    d = deals.filter(F.col("lead_id").isNotNull()).select(
        F.col("lead_id").alias("_lead"), "deal_id", "stage", "value", "close_date"
    )
    return split_left_join(
        leads.select("lead_id", "source", "status", "created_date"),
        d, "lead_id", "_lead", ["deal_id", "stage", "value", "close_date"],
    )


def lead_to_delivery(
    leads: DataFrame, deals: DataFrame, projects: DataFrame, tasks: DataFrame, won_mode: str = "contains"
) -> DataFrame:
    """Lead -> deals -> projects (won deals only) -> task totals, one row per
    lead x deal x project. Tasks are summarised per project before joining."""
    chain = leads_to_deals(leads, deals)
    summary = task_summary(tasks).withColumnRenamed("project_id", "_tproj")
    totals = ["total_tasks", "completed_tasks", "hours_logged"]
    # Totals join the projects, which have ids, and not the chain, where most rows have no project.
    p = projects.join(summary, F.col("project_id") == F.col("_tproj"), "left").select(
        F.col("deal_id").alias("_pdeal"), "project_id", *totals
    )
    full = split_left_join(
        chain, p, "deal_id", "_pdeal", ["project_id", *totals], F.coalesce(is_won("stage", won_mode), F.lit(False))
    )
    has_project = F.col("project_id").isNotNull()
    return full.select(
        "lead_id",
        "source",
        "deal_id",
        "stage",
        "value",
        "project_id",
        F.when(has_project, F.coalesce(F.col("total_tasks"), F.lit(0))).cast("bigint").alias("total_tasks"),
        F.when(has_project, F.coalesce(F.col("completed_tasks"), F.lit(0))).cast("bigint").alias("completed_tasks"),
        F.when(has_project, F.coalesce(F.col("hours_logged"), zero_money())).cast(SUM_DECIMAL).alias("hours_logged"),
    )


def lead_source_funnel(leads: DataFrame, deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Per lead source: leads, leads with a deal, won deals and won value.

    Deals are first reduced to one row per lead_id (counts and won value), so
    the join to leads is one-to-one.
    """
    per_lead = deals.filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("_lead")).agg(
        count_where(is_won("stage", won_mode)).alias("won"),
        F.sum(F.when(is_won("stage", won_mode), F.col("value"))).alias("won_value"),
    )
    j = leads.select("lead_id", "source").join(per_lead, F.col("lead_id") == F.col("_lead"), "left")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("_lead").alias("leads_with_deal"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("won_deals"),
        F.coalesce(F.sum("won_value").cast(SUM_DECIMAL), zero_money()).alias("won_value"),
    )


def account_revenue_rollup(deals: DataFrame, accounts: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Per account name on deals (space-trimmed, lower-cased): deals, won deals,
    won value, open pipeline value and the number of matching account records."""
    key = space_trim_lower("account_name")
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    lost = F.coalesce(is_lost("stage"), F.lit(False))
    per_account = deals.groupBy(key.alias("account_key")).agg(
        F.count(F.lit(1)).alias("deals_count"),
        F.count_if(won).alias("won_deals"),
        F.coalesce(F.sum(F.when(won, F.col("value"))).cast(SUM_DECIMAL), zero_money()).alias("won_value"),
        F.coalesce(F.sum(F.when(~won & ~lost, F.col("value"))).cast(SUM_DECIMAL), zero_money()).alias("open_value"),
    )
    records = (
        accounts.filter(F.col("account_name").isNotNull())
        .groupBy(space_trim_lower("account_name").alias("_akey"))
        .agg(F.count_distinct("account_id").alias("account_records"))
    )
    j = per_account.join(records, F.col("account_key") == F.col("_akey"), "left")
    return j.select(
        "account_key",
        "deals_count",
        "won_deals",
        "won_value",
        "open_value",
        F.coalesce(F.col("account_records"), F.lit(0)).cast("bigint").alias("account_records"),
    )


def project_start_lag(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Each project of a won deal with the days from deal close to project start."""
    won = deals.filter(is_won("stage", won_mode)).select(F.col("deal_id").alias("_deal"), "close_date")
    j = projects.select("project_id", "deal_id", "start_date").join(won, F.col("deal_id") == F.col("_deal"))
    return j.select(
        "project_id",
        "deal_id",
        "close_date",
        "start_date",
        F.date_diff("start_date", "close_date").cast("int").alias("lag_days"),
    )


def unstarted_won_deals(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Won deals for which no project names the deal: the delivery backlog."""
    won = deals.filter(is_won("stage", won_mode))
    with_project = distinct_keys(projects, "deal_id", "_deal")
    return won.join(with_project, won["deal_id"] == with_project["_deal"], "left_anti").select(
        "deal_id", "account_name", "value", "close_date"
    )


def assignee_workload(tasks: DataFrame) -> DataFrame:
    """Per assignee as stored: tasks, completed, distinct projects and hours."""
    return tasks.groupBy("assigned_to").agg(
        F.count(F.lit(1)).alias("tasks"),
        count_where(completed_task("status")).alias("completed"),
        F.count_distinct("project_id").alias("projects"),
        F.coalesce(F.sum("time_logs_hours").cast(SUM_DECIMAL), zero_money()).alias("hours_logged"),
    )
