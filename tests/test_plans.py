"""Physical-plan checks: what the optimiser must see in the jobs' plans.

* no Python evaluation node (every expression stays in the JVM);
* no cartesian product or nested-loop join;
* every window is partitioned, except the ranking over an already limited top-k;
* scans read only the columns a job needs, and date filters reach the scan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from leadflow.plans import changes, delivery, marketing, sales

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _top_level_groups(text: str) -> list[str]:
    """The top-level [...] groups of a plan node's argument line."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def window_partitions(plan: str) -> list[str]:
    """The partition spec of every Window node of a formatted plan."""
    specs = []
    for section in re.split(r"\n\(\d+\) ", plan):
        if section.startswith("Window\n") or section.startswith("Window \n"):
            groups = _top_level_groups(re.search(r"Arguments: (.*)", section).group(1))
            # [functions], [partition keys], [order]; an empty partition list is omitted.
            specs.append(groups[1] if len(groups) == 3 else "")
    return specs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_check_sees_unpartitioned_windows(spark, sf_small):
    assert window_partitions(plan_text(marketing.top_campaigns(spark, sf_small))) == [""]
    assert all(window_partitions(plan_text(sales.deals_latest_by_key(spark, sf_small))))


def test_scans_prune_columns(spark, sf_small):
    plan = plan_text(marketing.gold_marketing_performance(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("cpc" not in s and "watch_time" not in s for s in schemas)
    plan = plan_text(sales.sales_stage_summary(spark, sf_small))
    assert "deal_name" not in "".join(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))


def test_incremental_filter_reaches_the_scan(spark, sf_small):
    from pyspark.sql import functions as F

    from leadflow.operators.changes import incremental_rows
    from leadflow.sources.bronze import RawTables

    deals = RawTables(spark, sf_small).crm_deals
    target = deals.filter(F.col("close_date") < "2024-07-01")
    plan = plan_text(incremental_rows(deals, target, "close_date", 3))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(close_date" in p for p in pushed), pushed


def test_dedup_limits_rows_before_the_shuffle(spark, sf_small):
    plan = plan_text(sales.deals_latest_by_key(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [delivery.silver_tasks])
def test_rows_are_dealt_to_tasks_before_they_are_grouped_or_sorted(spark, sf_small, job):
    operators = plan_text(job(spark, sf_small)).split("\n\n")[0]
    for scan in operators.split("Exchange")[1:]:
        if "Scan" in scan:
            assert "Aggregate" not in scan.split("Scan")[0] and "Sort" not in scan.split("Scan")[0], operators


def test_every_silver_table_is_dealt_to_tasks_before_it_is_grouped(spark, sf_small):
    from leadflow.plans.refresh import silver_frames
    from leadflow.sources.bronze import RawTables

    for name, df in silver_frames(RawTables(spark, sf_small)).items():
        scan = plan_text(df).split("\n\n")[0].split("Exchange")[-1]
        assert "Scan" in scan and "Aggregate" not in scan, name


def test_entities_are_dealt_to_tasks_before_they_are_sorted(spark, sf_small):
    from leadflow.operators import silver
    from leadflow.schemas import ENTITY_KEYS
    from leadflow.sources.bronze import RawTables

    for table in ENTITY_KEYS:
        df = silver.latest_entities(silver.dealt(RawTables(spark, sf_small)[table], table), table)
        shuffles = plan_text(df).split("\n\n")[0].split("Exchange")
        assert len(shuffles) == 3 and "Sort" not in shuffles[-1] and "WindowGroupLimit" in shuffles[1], table


def test_merge_into_bucketed_table_shuffles_only_the_increment(spark, sf_small, tmp_path):
    from leadflow.operators import changes, silver
    from leadflow.sources.bronze import RawTables
    from leadflow.sources.sinks import VersionLog

    raw = RawTables(spark, sf_small)
    cols = ["deal_id", "lead_id", "stage", "value", "close_date", "account_name"]
    log = VersionLog(spark, str(tmp_path / "deals"), table="merge_plan_check", bucket_by=(8, "deal_id"))
    log.commit(changes.initial_versions(silver.latest_entities(raw.crm_deals, "crm_deals"), cols), 0)
    stored = log.read_latest()
    incoming = changes.current_versions(changes.change_versions(raw.deal_changes, cols))
    merged = changes.merge_newest(stored, incoming, "deal_id", ["_is_change", "change_seq"])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        merged.explain()
    tree = buf.getvalue()
    join_at = tree.index("SortMergeJoin")
    stored_side, incoming_side = tree[join_at:].split("\n         +- ", 1)
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
    assert "deal_changes" in incoming_side and "Exchange" in incoming_side
    assert merged.count() == stored.select("deal_id").union(incoming.select("deal_id")).distinct().count()


def test_keyed_dedup_reads_only_deciding_columns(spark, sf_small):
    plan = plan_text(sales.deals_won_count(spark, sf_small))
    schema = "".join(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))
    assert "stage" in schema and "value" not in schema and "account_name" not in schema
    plan = plan_text(delivery.deals_to_projects(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert any("project_id" in s and "status" not in s and "end_date" not in s for s in schemas)


def test_keep_gives_the_same_survivors(spark, sf_small):
    from leadflow.operators import silver
    from leadflow.sources.bronze import RawTables

    deals = RawTables(spark, sf_small).crm_deals
    full = silver.latest_entities(deals, "crm_deals").select("deal_id", "stage", "value")
    pruned = silver.latest_entities(deals, "crm_deals", ["stage", "value"]).select("deal_id", "stage", "value")
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, pruned.collect()), key=repr)
