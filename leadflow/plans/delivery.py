"""Delivery jobs: silver projects and tasks, project delivery and delivery KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.rules import is_won
from leadflow.operators import attribution, gold, insights, kpis, silver
from leadflow.plans.inputs import latest
from leadflow.plans.sql_fragments import (
    COMPLETED_SQL,
    LATEST_DEALS_SQL,
    LATEST_PROJECTS_SQL,
    LATEST_TASKS_SQL,
    SILVER_DEALS_SQL,
    SILVER_PROJECTS_SQL,
    SILVER_TASKS_SQL,
    WON_CONTAINS_SQL,
    WON_EXACT_SQL,
)
from leadflow.sources.bronze import RawTables


def silver_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the seven project columns."""
    return silver.silver_table(RawTables(spark, folder).projects, "projects")


SILVER_PROJECTS_CHECK_SQL = SILVER_PROJECTS_SQL


def silver_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the five task columns."""
    return silver.silver_table(RawTables(spark, folder).tasks, "tasks")


SILVER_TASKS_CHECK_SQL = SILVER_TASKS_SQL


def completed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Silver task rows whose status is exactly 'Closed' or 'Completed'."""
    tasks = silver.silver_table(RawTables(spark, folder).tasks, "tasks")
    return attribution.completed_tasks(tasks)


COMPLETED_TASKS_SQL = f"SELECT * FROM ({SILVER_TASKS_SQL}) WHERE {COMPLETED_SQL}"


def task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per project_id as stored: tasks, completed tasks and hours logged."""
    return gold.task_summary(silver.silver_table(RawTables(spark, folder).tasks, "tasks"))


TASK_SUMMARY_SQL = f"""
SELECT project_id, count(*) AS total_tasks, count(*) FILTER (WHERE {COMPLETED_SQL}) AS completed_tasks,
       CAST(sum(time_logs_hours) AS DECIMAL(38,2)) AS hours_logged
FROM ({SILVER_TASKS_SQL}) GROUP BY project_id
"""

_DELIVERY_SQL = f"""
SELECT p.project_id, p.project_name, p.status,
       CAST(coalesce(t.total_tasks, 0) AS BIGINT) AS total_tasks,
       CAST(coalesce(t.completed_tasks, 0) AS BIGINT) AS completed_tasks,
       coalesce(100.0 * CAST(t.completed_tasks AS DOUBLE) / NULLIF(CAST(t.total_tasks AS DOUBLE), 0), 0.0)
           AS task_completion_pct,
       CAST(coalesce(t.hours_logged, 0) AS DECIMAL(38,2)) AS hours_logged
FROM ({SILVER_PROJECTS_SQL}) p LEFT JOIN ({TASK_SUMMARY_SQL}) t ON p.project_id = t.project_id
"""


def gold_project_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver project row: task totals, completion percentage and hours."""
    raw = RawTables(spark, folder)
    return gold.project_delivery(
        silver.silver_table(raw.projects, "projects"), silver.silver_table(raw.tasks, "tasks")
    )


GOLD_PROJECT_DELIVERY_SQL = _DELIVERY_SQL


def task_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Project delivery with active tasks = total - completed."""
    raw = RawTables(spark, folder)
    return gold.task_activity(
        silver.silver_table(raw.projects, "projects"), silver.silver_table(raw.tasks, "tasks")
    )


TASK_ACTIVITY_SQL = f"""
SELECT project_id, project_name, status, total_tasks, completed_tasks,
       total_tasks - completed_tasks AS active_tasks, hours_logged
FROM ({_DELIVERY_SQL})
"""


def gold_sales_to_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals (strict rule) mapped to their projects, flagging deals without one."""
    raw = RawTables(spark, folder)
    # Both inputs feed two join branches; checkpoint them so each is deduplicated once.
    return gold.sales_to_projects(
        silver.silver_table(raw.crm_deals.filter(is_won("stage", "exact")), "crm_deals").checkpoint(eager=True),
        silver.silver_table(raw.projects, "projects").checkpoint(eager=True),
        "exact",
    )


GOLD_SALES_TO_PROJECTS_SQL = f"""
SELECT d.deal_id, d.lead_id, d.account_name, d.value, p.project_id, p.project_name,
       p.status AS project_status,
       CAST(CASE WHEN p.project_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS project_created
FROM ({SILVER_DEALS_SQL}) d LEFT JOIN ({SILVER_PROJECTS_SQL}) p ON d.deal_id = p.deal_id
WHERE {WON_EXACT_SQL.replace('stage', 'd.stage')}
"""

_LINKS_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}), p AS ({LATEST_PROJECTS_SQL}),
     w AS (SELECT deal_id, value FROM d WHERE {WON_CONTAINS_SQL}),
     c AS (SELECT deal_id, count(*) AS n FROM p WHERE deal_id IS NOT NULL GROUP BY deal_id),
     j AS (SELECT w.deal_id, w.value, coalesce(c.n, 0) AS n FROM w LEFT JOIN c ON w.deal_id = c.deal_id)
SELECT count(*) AS deals_won, CAST(coalesce(sum(n), 0) AS BIGINT) AS projects_created,
       count(*) FILTER (WHERE n > 0) AS deals_converted,
       CAST(coalesce(sum(value) FILTER (WHERE n > 0), 0) AS DECIMAL(38,2)) AS linked_revenue
FROM j
"""


def _links(spark: SparkSession, folder: str, fn):
    raw = RawTables(spark, folder)
    return fn(latest(raw, "crm_deals", ["stage", "value"]), latest(raw, "projects", ["deal_id"]))


def deals_to_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects created per deal won, and won deals with at least one project."""
    return _links(spark, folder, kpis.deals_to_projects)


DEALS_TO_PROJECTS_SQL = f"""
SELECT deals_won, projects_created, deals_converted,
       CAST(projects_created AS DOUBLE) / NULLIF(CAST(deals_won AS DOUBLE), 0) AS conversion_rate
FROM ({_LINKS_SQL})
"""


def linked_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Value of won deals that became at least one project, each deal once."""
    return _links(spark, folder, kpis.linked_revenue)


LINKED_REVENUE_SQL = f"SELECT linked_revenue FROM ({_LINKS_SQL})"


def avg_project_value(spark: SparkSession, folder: str) -> DataFrame:
    """Linked revenue per project created for a won deal."""
    return _links(spark, folder, kpis.avg_project_value)


AVG_PROJECT_VALUE_SQL = f"""
SELECT linked_revenue, projects_created,
       CAST(linked_revenue AS DOUBLE) / NULLIF(CAST(projects_created AS DOUBLE), 0) AS avg_project_value
FROM ({_LINKS_SQL})
"""


def project_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled completion percentage over the tasks of known projects."""
    raw = RawTables(spark, folder)
    return kpis.project_completion(raw.projects, latest(raw, "tasks"))


PROJECT_COMPLETION_SQL = f"""
WITH t AS ({LATEST_TASKS_SQL}),
     k AS (SELECT * FROM t WHERE project_id IN (SELECT project_id FROM projects))
SELECT count(*) AS total_tasks, count(*) FILTER (WHERE {COMPLETED_SQL}) AS completed_tasks,
       coalesce(100.0 * CAST(count(*) FILTER (WHERE {COMPLETED_SQL}) AS DOUBLE)
                / NULLIF(CAST(count(*) AS DOUBLE), 0), 0.0) AS completion_pct
FROM k
"""


def active_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects (one per project_id) in status 'Active', and all projects."""
    return kpis.active_projects(latest(RawTables(spark, folder), "projects", ["status"]))


ACTIVE_PROJECTS_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'Active') AS active_projects, count(*) AS total_projects
FROM ({LATEST_PROJECTS_SQL})
"""


def project_start_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a won deal's close to the start of each of its projects."""
    raw = RawTables(spark, folder)
    return attribution.project_start_lag(
        latest(raw, "crm_deals", ["stage", "close_date"]), latest(raw, "projects", ["deal_id", "start_date"])
    )


PROJECT_START_LAG_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}), p AS ({LATEST_PROJECTS_SQL})
SELECT p.project_id, p.deal_id, d.close_date, p.start_date,
       CAST(p.start_date - d.close_date AS INTEGER) AS lag_days
FROM p JOIN d ON p.deal_id = d.deal_id
WHERE {WON_CONTAINS_SQL.replace('stage', 'd.stage')}
"""


def unstarted_won_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals with no project yet: the delivery backlog."""
    raw = RawTables(spark, folder)
    return attribution.unstarted_won_deals(latest(raw, "crm_deals"), raw.projects)


UNSTARTED_WON_DEALS_SQL = f"""
SELECT deal_id, account_name, value, close_date FROM ({LATEST_DEALS_SQL}) d
WHERE {WON_CONTAINS_SQL}
  AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.deal_id = d.deal_id)
"""


def assignee_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per assignee: tasks, completed tasks, projects touched and hours logged."""
    return attribution.assignee_workload(latest(RawTables(spark, folder), "tasks"))


ASSIGNEE_WORKLOAD_SQL = f"""
SELECT assigned_to, count(*) AS tasks, count(*) FILTER (WHERE {COMPLETED_SQL}) AS completed,
       count(DISTINCT project_id) AS projects,
       CAST(coalesce(sum(time_logs_hours), 0) AS DECIMAL(38,2)) AS hours_logged
FROM ({LATEST_TASKS_SQL}) GROUP BY assigned_to
"""


def project_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Hours logged on each project beside the hours planned for it."""
    raw = RawTables(spark, folder)
    return insights.project_overruns(raw.projects, latest(raw, "tasks"), raw.project_plans)


PROJECT_OVERRUNS_SQL = f"""
WITH p AS (SELECT project_id, arg_min(planned_hours, plan_id) AS first_planned_hours,
                  arg_max(planned_hours, plan_id) AS planned_hours
           FROM project_plans WHERE planned_hours IS NOT NULL GROUP BY project_id),
     t AS (SELECT project_id, sum(time_logs_hours) AS h FROM ({LATEST_TASKS_SQL}) GROUP BY project_id)
SELECT k.project_id, first_planned_hours, planned_hours, CAST(coalesce(h, 0) AS DECIMAL(38,2)) AS logged_hours,
       CAST(coalesce(h, 0) - planned_hours AS DECIMAL(38,2)) AS overrun_hours
FROM (SELECT DISTINCT project_id FROM projects) k
LEFT JOIN p ON p.project_id = k.project_id LEFT JOIN t ON t.project_id = k.project_id
"""
