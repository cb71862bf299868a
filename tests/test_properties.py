"""Properties over generated rows (hypothesis): laws the operators must keep
whatever the input, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.functions.rules import is_won
from leadflow.operators import changes, gold, kpis, silver
from leadflow.schemas import CRM_DEALS, PROJECTS, TASKS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

stages = st.sampled_from(["Won", "WON", " won ", "Won\t", "Won ", "Closed Won", "Not Won", "Lost",
                          "Closed Lost", "Qualification", "Négociation", None])
ids = st.sampled_from(["d1", "d2", "d3", "d4", None])
values = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 7, 1)))
deal_rows = st.lists(st.tuples(ids, st.sampled_from(["a", "b", None]), st.sampled_from(["L1", None]), stages,
                               values, dates, st.sampled_from(["Acme", "ACME ", None])), max_size=25)


@SETTINGS
@given(rows=deal_rows)
def test_stage_counts_add_up_and_rules_nest(spark, rows):
    deals = spark.createDataFrame(rows, CRM_DEALS)
    silver_deals = silver.silver_table(deals, "crm_deals")
    pipeline = gold.sales_pipeline(silver_deals)
    assert (pipeline.agg(F.sum("deals_count")).first()[0] or 0) == silver_deals.count()
    exact = {tuple(r) for r in silver_deals.filter(is_won("stage", "exact")).collect()}
    loose = {tuple(r) for r in silver_deals.filter(is_won("stage", "contains")).collect()}
    assert exact <= loose


@SETTINGS
@given(rows=deal_rows, seed=st.integers(0, 1000))
def test_latest_by_key_ignores_order_and_partitioning(spark, rows, seed):
    import random

    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = silver.latest_entities(spark.createDataFrame(rows, CRM_DEALS), "crm_deals")
    b = silver.latest_entities(spark.createDataFrame(shuffled, CRM_DEALS).repartition(3), "crm_deals")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert a.count() == len({r[0] for r in rows})


@SETTINGS
@given(rows=deal_rows, extra=deal_rows)
def test_upsert_is_idempotent(spark, rows, extra):
    target = silver.latest_entities(spark.createDataFrame(rows, CRM_DEALS), "crm_deals")
    inc = spark.createDataFrame(extra, CRM_DEALS)
    once = changes.upsert_by_key(target, inc, "deal_id", "close_date")
    twice = changes.upsert_by_key(once, inc, "deal_id", "close_date")
    full = silver.latest_entities(spark.createDataFrame(rows + extra, CRM_DEALS), "crm_deals")
    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows_of(once) == rows_of(twice) == rows_of(full)


task_rows = st.lists(
    st.tuples(st.text(min_size=1, max_size=3), st.sampled_from(["p1", "p2", "p1 ", None]), st.none(),
              st.sampled_from(["Closed", "Completed", "completed", "CLOSED", "Open", None]),
              st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=2))),
    max_size=30,
)


@SETTINGS
@given(tasks=task_rows)
def test_completion_stays_within_bounds(spark, tasks):
    projects = spark.createDataFrame(
        [("p1", "d", "P", "A", "Active", None, None), ("p2", "d", "P", "A", "Active", None, None)], PROJECTS
    )
    t = spark.createDataFrame(tasks, TASKS)
    for r in gold.project_delivery(projects, t).collect():
        assert 0 <= r.completed_tasks <= r.total_tasks
        assert 0.0 <= r.task_completion_pct <= 100.0
    pooled = kpis.project_completion(projects, t).first()
    assert 0.0 <= pooled.completion_pct <= 100.0


def test_money_sums_stay_exact(spark):
    rows = [("d", None, None, "Won", D("0.10"), None, None)] * 3
    out = gold.executive_kpis(spark.createDataFrame(rows, CRM_DEALS)).first()
    assert out.revenue_delivered == D("0.30")


histories = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50),
              st.sampled_from(["Qualification", "Proposal", "Won", " won ", None])),
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=histories, bucket=st.integers(1, 9))
def test_version_pairs_match_brute_force(spark, rows, bucket):
    df = spark.createDataFrame(rows, "deal_id STRING, change_seq BIGINT, stage STRING")
    got = sorted(
        (tuple(r) for r in changes.consecutive_versions(df, "deal_id", "change_seq", "stage", bucket).collect()),
        key=repr,
    )
    expected = []
    for deal in {r[0] for r in rows}:
        versions = sorted((r for r in rows if r[0] == deal), key=lambda r: r[1])
        expected += [(a[2], b[2]) for a, b in zip(versions, versions[1:])]
    assert got == sorted(expected, key=repr)


left_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.integers(0, 3)), max_size=20)
right_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k4", None]), st.integers(0, 99)), max_size=30)


keyed_rows = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3", "d4"]), st.one_of(st.none(), st.integers(0, 5)),
              st.sampled_from(["Won", "Lost", None])),
    max_size=8,
    unique_by=lambda r: r[0],
)


@SETTINGS
@given(previous=keyed_rows, incoming=keyed_rows)
def test_merge_newest_equals_dedup_of_the_union(spark, previous, incoming):
    schema = "deal_id STRING, change_seq BIGINT, stage STRING"
    p = spark.createDataFrame(previous, schema)
    i = spark.createDataFrame(incoming, schema)
    merged = changes.merge_newest(p, i, "deal_id", ["change_seq"])
    reference = silver.latest_by_key(p.unionByName(i), "deal_id", "change_seq")
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, reference.collect()), key=repr)


@SETTINGS
@given(rows=deal_rows, mode=st.sampled_from(["contains", "exact"]))
def test_kpis_from_pipeline_equal_direct_kpis(spark, rows, mode):
    deals = spark.createDataFrame(rows, CRM_DEALS)
    direct = [tuple(r) for r in gold.executive_kpis(deals, mode).collect()]
    derived = [tuple(r) for r in gold.kpis_from_pipeline(gold.sales_pipeline(deals), mode).collect()]
    assert derived == direct
