"""Cross-domain reports: channel return, stage reach, won revenue by month,
delivery per account. Same rules as elsewhere: the many side of each join is
aggregated to one row per key first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import is_won, pct, ratio, space_trim_lower
from leadflow.operators.gold import SUM_DECIMAL, task_summary, zero_money


def channel_roi(marketing: DataFrame, leads: DataFrame, deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Per marketing channel (= lead source, exact text): spend and marketing
    leads beside the won deals and won value of leads from that source, and
    roi = won value / spend. Channels or sources seen on one side only keep
    NULL measures for the other side."""
    m = marketing.groupBy("channel").agg(
        F.sum("cost").cast(SUM_DECIMAL).alias("spend"),
        F.sum("leads").alias("marketing_leads"),
    )
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    per_lead = deals.filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("_lead")).agg(
        F.count_if(won).alias("won"),
        F.sum(F.when(won, F.col("value"))).alias("won_value"),
    )
    crm = (
        leads.select("lead_id", "source")
        .join(per_lead, F.col("lead_id") == F.col("_lead"), "left")
        .groupBy(F.col("source").alias("_source"))
        .agg(
            F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("won_deals"),
            F.coalesce(F.sum("won_value").cast(SUM_DECIMAL), zero_money()).alias("won_value"),
        )
    )
    j = m.join(crm, F.col("channel") == F.col("_source"), "full")
    return j.select(
        F.coalesce(F.col("channel"), F.col("_source")).alias("channel"),
        "spend",
        "marketing_leads",
        "won_deals",
        "won_value",
        ratio("won_value", "spend").alias("roi"),
    )


def stage_reach(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Per normalised stage: deals whose change history ever had it, their
    share of all deals in the feed, and the stage's order from the lookup."""
    reached = changes.select("deal_id", space_trim_lower("stage").alias("stage_key")).distinct()
    per_stage = reached.groupBy("stage_key").agg(F.count(F.lit(1)).alias("deals_reached"))
    total = reached.agg(F.count_distinct("deal_id")).scalar()
    lookup = stages.select(F.col("stage_key").alias("_key"), "stage_order")
    j = per_stage.join(lookup, F.col("stage_key") == F.col("_key"), "left")
    return j.select(
        "stage_key",
        F.col("stage_order").cast("int").alias("stage_order"),
        "deals_reached",
        ratio("deals_reached", total).alias("share_of_deals"),
    )


def monthly_won_revenue(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Per calendar month of close_date (NULL month for undated deals): won
    deals and their value."""
    won = deals.filter(is_won("stage", won_mode))
    return won.groupBy(F.trunc("close_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.coalesce(F.sum("value").cast(SUM_DECIMAL), zero_money()).alias("won_value"),
    )


def account_delivery(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per account (space-trimmed, lower-cased project account name): projects,
    tasks, completed tasks, hours logged and pooled completion percentage."""
    summary = task_summary(tasks).withColumnRenamed("project_id", "_tproj")
    j = projects.select("project_id", space_trim_lower("account_name").alias("account_key")).join(
        summary, F.col("project_id") == F.col("_tproj"), "left"
    )
    agg = j.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("total_tasks"), F.lit(0)).cast("bigint").alias("total_tasks"),
        F.coalesce(F.sum("completed_tasks"), F.lit(0)).cast("bigint").alias("completed_tasks"),
        F.coalesce(F.sum("hours_logged").cast(SUM_DECIMAL), zero_money()).alias("hours_logged"),
    )
    return agg.withColumn("completion_pct", F.coalesce(pct("completed_tasks", "total_tasks"), F.lit(0.0)))


# Aging buckets of open deals: (label, lowest days until close, highest), in
# order; days are close_date minus the as-of day, negative when overdue.
AGING_BUCKETS = [
    ("overdue 91+", None, -91),
    ("overdue 31-90", -90, -31),
    ("overdue 1-30", -30, -1),
    ("due 0-30", 0, 30),
    ("due 31-90", 31, 90),
    ("due 91+", 91, None),
]


def open_pipeline_aging(deals: DataFrame, as_of: F.Column | None = None, won_mode: str = "contains") -> DataFrame:
    """Open deals (neither won nor lost) per aging bucket of their expected
    close date relative to ``as_of``: deals and value. ``as_of`` defaults to
    the latest close date of any closed deal, so the report is reproducible.
    Deals without a close date form the bucket 'no date'; with no closed deal
    to anchor the default as-of day, dated deals have a NULL bucket."""
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    lost = F.coalesce(space_trim_lower("stage").contains("lost"), F.lit(False))
    if as_of is None:
        as_of = deals.filter(won | lost).agg(F.max("close_date")).scalar()
    # The day difference is computed once, so the as-of subquery is planned once.
    open_deals = deals.filter(~won & ~lost).withColumn("_days", F.date_diff(F.col("close_date"), as_of))
    days = F.col("_days")
    bucket = F.when(F.col("close_date").isNull(), F.lit("no date"))
    for label, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        bucket = bucket.when(cond, F.lit(label))
    return open_deals.groupBy(bucket.alias("aging_bucket")).agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.coalesce(F.sum("value").cast(SUM_DECIMAL), zero_money()).alias("open_value"),
    )


def lead_response_time(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Per lead source (exact text, NULL its own group): leads, leads whose
    id appears on a deal change, and the average days from a lead's creation
    to the first change of any of its deals (over leads with both dates).

    Changes are reduced to the first change per lead_id before the join, so
    a lead with a huge deal history costs one partial aggregate.
    """
    first = changes.filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("_lead")).agg(
        F.min("changed_at").alias("_first_change")
    )
    j = leads.select("lead_id", "source", "created_date").join(first, F.col("lead_id") == F.col("_lead"), "left")
    days = F.date_diff(F.to_date("_first_change"), F.col("created_date"))
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("_lead").alias("leads_engaged"),
        F.avg(days.cast("double")).alias("avg_days_to_first_deal"),
    )


def project_overruns(projects: DataFrame, tasks: DataFrame, plans: DataFrame) -> DataFrame:
    """Per known project: first and newest planned hours, hours logged and how far they exceed the plan.

    ``tasks`` holds one row per task. A higher ``plan_id`` is a newer plan; plans
    without hours don't count. Hours without a plan exceed nothing: NULL.
    """
    planned = plans.filter("planned_hours IS NOT NULL").groupBy("project_id").agg(
        F.min_by("planned_hours", "plan_id").alias("first_planned_hours"),
        F.max_by("planned_hours", "plan_id").alias("planned_hours"),
    )
    logged = tasks.groupBy("project_id").agg(F.sum("time_logs_hours").alias("logged"))
    hours = F.coalesce("logged", F.lit(0)).cast("decimal(38,2)")
    known = projects.select("project_id").distinct()
    return known.join(planned, "project_id", "left").join(logged, "project_id", "left").select(
        "project_id", "first_planned_hours", "planned_hours", hours.alias("logged_hours"),
        (hours - F.col("planned_hours")).cast("decimal(38,2)").alias("overrun_hours"),
    )
