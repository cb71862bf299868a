"""Documented KPIs as Spark aggregations.

Entity inputs are expected one row per key (see ``silver.latest_by_key``).
``_pct`` columns run 0-100, other rates are fractions, and a zero denominator
gives NULL unless stated. Global KPIs are single ``agg`` calls (one row even
on empty input); several one-row results are combined with scalar subqueries,
never with a join that could fan out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rules import (
    completed_task,
    count_where,
    is_won,
    pct,
    ratio,
    space_trim_lower,
)
from leadflow.operators.gold import SUM_DECIMAL, marketing_performance, zero_money


def won_deals(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Deal rows that pass the won rule of ``won_mode``."""
    return deals.filter(is_won("stage", won_mode))


def conversion_rate(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """deals_won, deals_total and conversion_rate = won / all deals."""
    agg = deals.agg(
        count_where(is_won("stage", won_mode)).alias("deals_won"),
        F.count(F.lit(1)).alias("deals_total"),
    )
    return agg.withColumn("conversion_rate", ratio("deals_won", "deals_total"))


def deal_velocity(deals: DataFrame, won_mode: str = "contains") -> DataFrame:
    """The velocity proxy as documented: the same formula as the conversion rate."""
    return conversion_rate(deals, won_mode).select(F.col("conversion_rate").alias("deal_velocity"))


def marketing_totals(marketing: DataFrame) -> DataFrame:
    """Overall spend, leads, cost per lead and click-through rate (percent)."""
    agg = marketing.agg(
        F.sum("cost").cast(SUM_DECIMAL).alias("total_spend"),
        F.sum("leads").alias("leads_generated"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    return agg.select(
        "total_spend",
        "leads_generated",
        ratio("total_spend", "leads_generated").alias("cost_per_lead"),
        pct("clicks", "impressions").alias("ctr_pct"),
    )


def monthly_channel_trend(marketing: DataFrame) -> DataFrame:
    """Per (calendar month, channel): spend, impressions, clicks, leads, cost per lead."""
    agg = marketing.groupBy(F.trunc("date", "month").alias("month"), "channel").agg(
        F.sum("cost").cast(SUM_DECIMAL).alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("leads").alias("leads"),
    )
    return agg.withColumn("cost_per_lead", ratio("spend", "leads"))


def _rank_order(per_channel: bool, by: str) -> list:
    order = [F.col(by).desc_nulls_last()]
    if not per_channel:
        order.append(F.col("channel").asc_nulls_last())
    order.append(F.col("campaign").asc_nulls_last())
    return order


def top_campaigns(performance: DataFrame, k: int = 10, by: str = "leads_generated") -> DataFrame:
    """The k campaigns with the highest ``by`` across channels, ranked 1..k.

    Ordering: ``by`` descending with NULLs last, then channel, then campaign,
    ascending by code point with NULLs last. Spark runs it as a top-k
    (``TakeOrderedAndProject``): each task keeps only its k best rows.
    """
    top = performance.orderBy(*_rank_order(False, by)).limit(k)
    w = Window.orderBy(*_rank_order(False, by))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "channel",
        "campaign",
        "leads_generated",
        "total_spend",
        "cost_per_lead",
    )


def top_campaigns_per_channel(performance: DataFrame, k: int = 5, by: str = "leads_generated") -> DataFrame:
    """The k best campaigns within each channel, ranked 1..k per channel.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each task sends at most k rows per channel.
    """
    w = Window.partitionBy("channel").orderBy(*_rank_order(True, by))
    ranked = performance.withColumn("rank_no", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank_no") <= k).select(
        "channel", "rank_no", "campaign", "leads_generated", "total_spend", "cost_per_lead"
    )


def leads_qualified(leads: DataFrame, statuses: Iterable[str] = ("qualified",)) -> DataFrame:
    """Leads whose space-trimmed, lower-cased status is in ``statuses``, and all leads."""
    wanted = [s.strip(" ").lower() for s in statuses]
    return leads.agg(
        count_where(space_trim_lower("status").isin(*wanted)).alias("leads_qualified"),
        F.count(F.lit(1)).alias("leads_total"),
    )


def revenue_forecast(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Per raw stage: deals, total value, stage probability and weighted value.

    The lookup matches the space-trimmed, lower-cased stage. The deals are
    aggregated to one row per stage first, so the join meets a handful of
    rows; Spark broadcasts the side that AQE measures as small.
    """
    per_stage = deals.groupBy("stage").agg(
        F.count(F.lit(1)).alias("deals_count"),
        F.sum("value").cast(SUM_DECIMAL).alias("total_value"),
    )
    lookup = stages.select(F.col("stage_key").alias("_key"), "probability")
    joined = per_stage.join(lookup, space_trim_lower("stage") == F.col("_key"), "left")
    return joined.select(
        "stage",
        "deals_count",
        "total_value",
        "probability",
        (F.col("total_value") * F.col("probability")).cast("decimal(38,6)").alias("forecast_value"),
    )


def sales_funnel(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Per normalised stage: its order, deals, value and share of all deals."""
    per_key = deals.groupBy(space_trim_lower("stage").alias("stage_key")).agg(
        F.count(F.lit(1)).alias("deals_count"),
        F.sum("value").cast(SUM_DECIMAL).alias("total_value"),
    )
    # The total comes from the per-stage aggregate, not from a second pass over the deals.
    total = per_key.agg(F.sum("deals_count")).scalar()
    lookup = stages.select(F.col("stage_key").alias("_key"), "stage_order")
    joined = per_key.join(lookup, F.col("stage_key") == F.col("_key"), "left")
    return joined.select(
        "stage_key",
        F.col("stage_order").cast("int").alias("stage_order"),
        "deals_count",
        "total_value",
        ratio("deals_count", total).alias("share"),
    )


def deal_link_totals(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """One row over all deals: deals_total, deals_won, projects_created,
    deals_converted and linked_revenue, in a single pass over the deals.

    Projects are first counted per deal_id, so the left join is one row per
    deal and a deal with many projects never multiplies its value.
    """
    counts = projects.filter(F.col("deal_id").isNotNull()).groupBy(F.col("deal_id").alias("_pdeal")).agg(
        F.count(F.lit(1)).alias("n_projects")
    )
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    joined = deals.select("deal_id", "stage", "value").join(counts, F.col("deal_id") == F.col("_pdeal"), "left")
    n = F.coalesce(F.col("n_projects"), F.lit(0))
    linked = won & (n > 0)
    return joined.agg(
        F.count(F.lit(1)).alias("deals_total"),
        F.count_if(won).alias("deals_won"),
        F.coalesce(F.sum(F.when(won, n)), F.lit(0)).cast("bigint").alias("projects_created"),
        F.count_if(linked).alias("deals_converted"),
        F.coalesce(F.sum(F.when(linked, F.col("value"))).cast(SUM_DECIMAL), zero_money()).alias("linked_revenue"),
    )


def project_link_totals(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """One row: deals_won, projects_created, deals_converted, linked_revenue."""
    return deal_link_totals(deals, projects, won_mode).drop("deals_total")


def deals_to_projects(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Projects created per deal won (may exceed 1) and won deals with a project."""
    t = project_link_totals(deals, projects, won_mode)
    return t.select(
        "deals_won",
        "projects_created",
        "deals_converted",
        ratio("projects_created", "deals_won").alias("conversion_rate"),
    )


def linked_revenue(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Value of won deals that have at least one project, each deal once."""
    return project_link_totals(deals, projects, won_mode).select("linked_revenue")


def avg_project_value(deals: DataFrame, projects: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Linked revenue divided by the projects created for won deals."""
    t = project_link_totals(deals, projects, won_mode)
    return t.select(
        "linked_revenue",
        "projects_created",
        ratio("linked_revenue", "projects_created").alias("avg_project_value"),
    )


def project_completion(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Pooled completion over tasks of known projects: 100 * completed / all, 0 without tasks.

    Tasks are first counted per project_id (map-side partial aggregation
    absorbs the hot project), then semi-joined to the known project ids.
    """
    per_project = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(completed_task("status")).alias("done"),
    )
    known = per_project.join(projects.select("project_id").distinct(), "project_id", "left_semi")
    agg = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tasks"),
        F.coalesce(F.sum("done"), F.lit(0)).cast("bigint").alias("completed_tasks"),
    )
    return agg.withColumn(
        "completion_pct", F.coalesce(pct("completed_tasks", "total_tasks"), F.lit(0.0))
    )


def active_projects(projects: DataFrame, status: str = "Active") -> DataFrame:
    """Projects whose status equals ``status`` exactly, and all projects."""
    return projects.agg(
        count_where(F.col("status") == status).alias("active_projects"),
        F.count(F.lit(1)).alias("total_projects"),
    )


def executive_scorecard(
    marketing: DataFrame,
    leads: DataFrame,
    deals: DataFrame,
    projects: DataFrame,
    tasks: DataFrame,
    won_mode: str = "contains",
    qualified_statuses: Iterable[str] = ("qualified",),
) -> DataFrame:
    """One row with the nine documented metrics across marketing, sales and delivery.

    All deal metrics come from one pass over the deals; marketing, lead and
    task metrics are global aggregates of their own, attached as scalar
    subqueries (evaluated once each), so no join can fan out.
    """
    links = deal_link_totals(deals, projects, won_mode)
    completion = project_completion(projects, tasks)
    leads_generated = marketing.agg(F.sum("leads")).scalar()
    qualified = leads_qualified(leads, qualified_statuses).select("leads_qualified").scalar()
    rate = ratio("deals_won", "deals_total")
    completion_pct = completion.select("completion_pct").scalar()
    return links.select(
        leads_generated.cast("bigint").alias("leads_generated"),
        qualified.alias("leads_qualified"),
        "deals_won",
        rate.alias("conversion_rate"),
        rate.alias("deal_velocity"),
        "projects_created",
        ratio("projects_created", "deals_won").alias("deals_to_projects"),
        F.col("linked_revenue").alias("revenue_delivered"),
        ratio("linked_revenue", "projects_created").alias("avg_project_value"),
        completion_pct.alias("completion_pct"),
    )


__all__ = [
    "active_projects",
    "avg_project_value",
    "conversion_rate",
    "deal_link_totals",
    "deal_velocity",
    "deals_to_projects",
    "executive_scorecard",
    "leads_qualified",
    "linked_revenue",
    "marketing_performance",
    "marketing_totals",
    "monthly_channel_trend",
    "project_completion",
    "project_link_totals",
    "revenue_forecast",
    "sales_funnel",
    "top_campaigns",
    "top_campaigns_per_channel",
    "won_deals",
]
