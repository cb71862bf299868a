"""Operator edge cases on small hand-built rows, and the golden report rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from leadflow.functions.rules import is_won
from leadflow.operators import attribution, gold, kpis, silver
from leadflow.schemas import CRM_DEALS, GOOGLE_ADS, META_ADS, PROJECTS, TASKS, YOUTUBE_ANALYTICS
from leadflow.sources.deal_pages import read_deal_pages

STAGES = ["Won", "WON", " won ", "Closed Won", "Not Won", "Lost", None]


def deals_df(spark, rows):
    """Deals from (deal_id, stage, value[, close_date]) tuples."""
    full = []
    for r in rows:
        deal_id, stage, value = r[:3]
        close = r[3] if len(r) > 3 else dt.date(2024, 1, 1)
        full.append((deal_id, None, None, stage, None if value is None else D(str(value)), close, "Acme"))
    return spark.createDataFrame(full, CRM_DEALS)


def test_won_rules(spark):
    df = spark.createDataFrame([(s,) for s in STAGES + ["Won\t", "Won "]], "stage STRING")
    loose = {r.stage for r in df.filter(is_won("stage", "contains")).collect()}
    strict = {r.stage for r in df.filter(is_won("stage", "exact")).collect()}
    assert loose == {"Won", "WON", " won ", "Closed Won", "Not Won", "Won\t", "Won "}
    assert strict == {"Won", "WON"}
    assert strict <= loose


def test_pipeline_groups_raw_stages(spark):
    deals = deals_df(spark, [(f"d{i}", s, 10) for i, s in enumerate(STAGES)])
    out = {r.stage: (r.deals_count, r.total_value) for r in gold.sales_pipeline(deals).collect()}
    assert len(out) == 7 and out[None] == (1, D("10.00"))


def test_pipeline_rates(spark):
    deals = deals_df(spark, [("a", "Won", 1), ("b", "Won", 1), ("c", "Lost", 1)])
    ads = spark.createDataFrame([(dt.date(2024, 1, 1), "c", 100, D("1"), D("5"), 8)], META_ADS)
    marketing = silver.silver_marketing_leads(
        ads, spark.createDataFrame([], GOOGLE_ADS), spark.createDataFrame([], YOUTUBE_ANALYTICS)
    )
    rates = {r.stage: (r.conversion_rate, r.deal_velocity) for r in gold.sales_pipeline_rates(deals, marketing).collect()}
    assert rates == {"Won": (0.25, 1.0), "Lost": (0.0, 0.0)}
    empty = marketing.limit(0)
    rates = {r.stage: (r.conversion_rate, r.deal_velocity) for r in gold.sales_pipeline_rates(deals, empty).collect()}
    assert rates == {"Won": (None, 1.0), "Lost": (None, 0.0)}


def test_click_and_lead_estimates_truncate(spark):
    meta = spark.createDataFrame(
        [(None, "m", 999, D("2.5"), D("1"), 1), (None, "m", 100, D("29"), D("1"), 1), (None, "m", None, D("3"), None, None)],
        META_ADS,
    )
    assert [r.clicks for r in silver.normalize_meta_ads(meta).collect()] == [24, 29, None]
    yt = spark.createDataFrame(
        [(None, "v", 100, D("2.5"), s) for s in (3, -3, 1, None)], YOUTUBE_ANALYTICS
    )
    assert [r.leads for r in silver.normalize_youtube(yt).collect()] == [4, -4, 1, None]


def test_video_leads_truncate_per_row_and_cost_zero(spark):
    yt = spark.createDataFrame([(None, "Video X", 10, D("1"), 1), (None, "Video X", 10, D("1"), 1)], YOUTUBE_ANALYTICS)
    m = silver.silver_marketing_leads(
        spark.createDataFrame([], META_ADS), spark.createDataFrame([], GOOGLE_ADS), yt
    )
    row = gold.marketing_performance(m).collect()[0]
    assert (row.leads_generated, row.total_spend, row.cost_per_lead) == (2, D("0.00"), 0.0)


def test_repeated_ad_rows_count_twice(spark):
    row = (dt.date(2024, 1, 1), "c", 10, 1, D("50"), 0)
    g = spark.createDataFrame([row, row], GOOGLE_ADS)
    m = silver.silver_marketing_leads(spark.createDataFrame([], META_ADS), g, spark.createDataFrame([], YOUTUBE_ANALYTICS))
    out = gold.marketing_performance(m).collect()[0]
    assert (out.total_spend, out.cost_per_lead) == (D("100.00"), None)


def test_distinct_versus_latest_by_key(spark):
    rows = [("d1", "Proposal", 5, dt.date(2024, 1, 1))] * 2 + [("d1", "Won", 5, dt.date(2024, 1, 8))]
    deals = deals_df(spark, rows)
    assert silver.silver_table(deals, "crm_deals").count() == 2
    kept = silver.latest_entities(deals, "crm_deals").collect()
    assert [r.stage for r in kept] == ["Won"]


def test_latest_by_key_ignores_order_and_partitioning(spark):
    rows = [(f"d{i % 7}", s, i, dt.date(2024, 1, 1 + i % 3)) for i, s in enumerate(STAGES * 5)]
    a = silver.latest_entities(deals_df(spark, rows), "crm_deals").orderBy("deal_id").collect()
    b = silver.latest_entities(deals_df(spark, rows[::-1]).repartition(5), "crm_deals").orderBy("deal_id").collect()
    assert a == b


def test_kpis_on_empty_and_null_value(spark):
    empty = deals_df(spark, [])
    assert [tuple(r) for r in gold.executive_kpis(empty).collect()] == [(0, D("0.00"))]
    one = deals_df(spark, [("d", "Won", None)])
    assert [tuple(r) for r in gold.executive_kpis(one).collect()] == [(1, D("0.00"))]
    assert gold.sales_pipeline(one).collect()[0].total_value is None


def test_two_projects_do_not_inflate_revenue(spark):
    deals = deals_df(spark, [("d1", "Won", 100), ("d2", "Won", 50)])
    projects = spark.createDataFrame(
        [("p1", "d1", "P1", "A", "Active", None, None), ("p2", "d1", "P2", "A", "Active", None, None)], PROJECTS
    )
    assert gold.sales_to_projects(deals, projects).count() == 3
    assert gold.won_revenue(deals).collect()[0][0] == D("150.00")
    t = kpis.deals_to_projects(deals, projects).collect()[0]
    assert (t.deals_won, t.projects_created, t.deals_converted, t.conversion_rate) == (2, 2, 1, 1.0)
    assert kpis.linked_revenue(deals, projects).collect()[0][0] == D("100.00")
    assert kpis.avg_project_value(deals, projects).collect()[0].avg_project_value == 50.0
    backlog = attribution.unstarted_won_deals(deals, projects).collect()
    assert [r.deal_id for r in backlog] == ["d2"]


def test_project_delivery_statuses_and_orphans(spark):
    projects = spark.createDataFrame(
        [("p1", "d", "P1", "A", "Active", None, None), ("p2", "d", "P2", "A", "Active", None, None)], PROJECTS
    )
    tasks = spark.createDataFrame(
        [("t1", "p1", "u", "Closed", D("1")), ("t2", "p1", "u", "Completed", None),
         ("t3", "p1", "u", "completed", D("2")), ("t4", "p1", "u", None, None), ("t5", "px", "u", "Closed", D("9"))],
        TASKS,
    )
    out = {r.project_id: tuple(r)[3:] for r in gold.project_delivery(projects, tasks).collect()}
    assert out == {"p1": (4, 2, 50.0, D("3.00")), "p2": (0, 0, 0.0, D("0.00"))}


def test_golden_report_rows(spark):
    """The report's sample rows, reproduced from inputs chosen to give them."""
    meta = spark.createDataFrame([(None, "Campaign A", 100000, D("2.92"), D("4980"), 673)], META_ADS)
    google = spark.createDataFrame([(None, "Campaign B", 50000, 2260, D("1930"), 205)], GOOGLE_ADS)
    yt = spark.createDataFrame([(None, "Video X", 20000, D("1.5"), 62)], YOUTUBE_ANALYTICS)
    perf = {r.campaign: r for r in gold.campaign_ctr(silver.silver_marketing_leads(meta, google, yt)).collect()}
    assert (perf["Campaign A"].total_spend, perf["Campaign A"].leads_generated) == (D("4980.00"), 673)
    assert round(perf["Campaign A"].cost_per_lead, 2) == 7.40 and round(perf["Campaign A"].ctr_pct, 2) == 2.92
    assert round(perf["Campaign B"].cost_per_lead, 2) == 9.41 and round(perf["Campaign B"].ctr_pct, 2) == 4.52
    assert (perf["Video X"].leads_generated, perf["Video X"].cost_per_lead) == (93, 0.0)
    assert round(perf["Video X"].ctr_pct, 2) == 1.50

    projects = spark.createDataFrame(
        [("proj_001", "deal_003", "Project Gamma", "A", "Active", None, None),
         ("proj_002", "deal_009", "Project Alpha", "A", "Completed", None, None)],
        PROJECTS,
    )
    statuses = ["Completed", "Completed", "Closed", "Open", "Open"]
    tasks = [(f"a{i}", "proj_001", "u", s, D("24")) for i, s in enumerate(statuses)]
    tasks += [(f"b{i}", "proj_002", "u", "Completed", D("15")) for i in range(3)]
    delivery = {r.project_id: tuple(r)[2:] for r in gold.project_delivery(projects, spark.createDataFrame(tasks, TASKS)).collect()}
    assert delivery == {
        "proj_001": ("Active", 5, 3, 60.0, D("120.00")),
        "proj_002": ("Completed", 3, 3, 100.0, D("45.00")),
    }
    deals = deals_df(spark, [("deal_003", "Won", 35000)])
    mapping = gold.sales_to_projects(deals, projects).collect()
    assert [(r.deal_id, r.project_name, r.value, r.project_status) for r in mapping] == [
        ("deal_003", "Project Gamma", D("35000.00"), "Active")
    ]


def test_pooled_completion(spark):
    projects = spark.createDataFrame(
        [("p1", "d", "P", "A", "Active", None, None), ("p2", "d", "P", "A", "Active", None, None)], PROJECTS
    )
    tasks = [(f"a{i}", "p1", "u", s, None) for i, s in enumerate(["Closed"] * 3 + ["Open"] * 2)]
    tasks += [(f"b{i}", "p2", "u", "Completed", None) for i in range(3)]
    out = kpis.project_completion(projects, spark.createDataFrame(tasks, TASKS)).collect()[0]
    assert (out.total_tasks, out.completed_tasks, out.completion_pct) == (8, 6, 75.0)


def test_json_pages_every_element(spark, tmp_path):
    # Made-up API responses for the test.
    big = {"data": [{"id": f"d{i}", "Deal_Name": "N", "Stage": "Won", "Amount": 10} for i in range(200)],
           "info": {"per_page": 200, "count": 200, "page": 1, "more_records": True}}
    small = {"data": [{"id": "x1", "Amount": 12.5}, {"id": "x2", "Amount": "n/a"}, {"id": "x3"}],
             "info": {"per_page": 200, "count": 3, "page": 2, "more_records": False}}
    folder = tmp_path / "pages"
    folder.mkdir()
    for i, doc in enumerate([big, small, {}]):
        (folder / f"page{i}.json").write_text(json.dumps(doc))
    raw = read_deal_pages(spark, str(folder), fmt="json")
    assert raw.count() == 203
    typed = {r.deal_id: r.value for r in silver.normalize_api_deals(raw).collect()}
    assert typed["x1"] == D("12.50") and typed["x2"] is None and typed["d0"] == D("10.00")


def test_json_pages_fail_on_malformed_file(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up page, deliberately cut off mid-document.
    (folder / "page.json").write_text('{"data": [ {"id": "d1" ')
    with pytest.raises(Exception):
        read_deal_pages(spark, str(folder), fmt="json").collect()


def test_csv_export_columns_bind_by_name(spark, tmp_path, sf_small):
    from leadflow.schemas import EXPORT_HEADERS
    from leadflow.sources.bronze import RawTables
    from leadflow.sources.csv_exports import read_csv_export, write_csv_export

    leads = RawTables(spark, sf_small).crm_leads
    cols = leads.columns
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    write_csv_export(leads.select(*cols), a, EXPORT_HEADERS["crm_leads"])
    write_csv_export(leads.select(*cols[::-1]), b, EXPORT_HEADERS["crm_leads"])
    ra, rb = read_csv_export(spark, a, "crm_leads"), read_csv_export(spark, b, "crm_leads")
    assert ra.columns == cols
    assert sorted(map(tuple, ra.collect()), key=repr) == sorted(map(tuple, rb.collect()), key=repr)
    expected = leads.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c != "created_date" else F.col(c) for c in cols])
    assert sorted(map(tuple, ra.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_null_quarantine_keeps_every_row(spark, odd_dir):
    from leadflow.operators.quality import handle_nulls
    from leadflow.sources.bronze import RawTables

    leads = RawTables(spark, odd_dir).crm_leads
    clean, rejected = handle_nulls(leads, ["lead_id", "contact_email"], {"source": "Unknown", "status": "New"})
    assert clean.count() + rejected.count() == leads.count()
    assert clean.filter(F.col("source").isNull() | F.col("status").isNull()).count() == 0
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing lead_id", "missing contact_email"}


def test_raw_read_tolerates_extra_and_missing_columns(spark, tmp_path):
    from leadflow.sources.bronze import read_bronze

    path = str(tmp_path / "meta_ads.parquet")
    spark.createDataFrame(
        [(dt.date(2024, 1, 1), "c", 10, D("1.5"), D("3.00"), 99)],
        "date DATE, campaign_name STRING, impressions BIGINT, ctr DECIMAL(9,4), cpc DECIMAL(18,2), extra INT",
    ).write.parquet(path)
    df = read_bronze(spark, path)
    assert df.columns == ["date", "campaign_name", "impressions", "ctr", "spend", "leads"]
    assert dict(df.dtypes)["spend"] == "decimal(18,2)" and dict(df.dtypes)["leads"] == "bigint"
    assert [tuple(r) for r in df.collect()] == [(dt.date(2024, 1, 1), "c", 10, D("1.5000"), None, None)]


def test_raw_read_from_catalog_table(spark, tmp_path):
    from leadflow.sources.bronze import read_bronze

    spark.createDataFrame([("s1", 1, D("0.5"))], "stage_key STRING, stage_order INT, probability DECIMAL(5,4)") \
        .write.mode("overwrite").option("path", str(tmp_path / "t")).saveAsTable("stages_catalog_copy")
    df = read_bronze(spark, "stages_catalog_copy", "stages")
    assert [tuple(r) for r in df.collect()] == [("s1", 1, D("0.5000"))]


def test_layer_audit_reconciles(spark, sf_small):
    from leadflow.operators.quality import layer_audit
    from leadflow.sources.bronze import RawTables

    raw = RawTables(spark, sf_small)
    m = silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics)
    out = {r.table_name: r for r in layer_audit({
        "meta_ads": ("bronze", raw.meta_ads, "spend"),
        "google_ads": ("bronze", raw.google_ads, "cost"),
        "youtube_analytics": ("bronze", raw.youtube_analytics, None),
        "silver_marketing_leads": ("silver", m, "cost"),
        "gold_marketing_performance": ("gold", gold.marketing_performance(m), "total_spend"),
    }).collect()}
    bronze = out["meta_ads"].money_total + out["google_ads"].money_total + out["youtube_analytics"].money_total
    assert bronze == out["silver_marketing_leads"].money_total == out["gold_marketing_performance"].money_total
    assert out["youtube_analytics"].money_total == 0


def test_csv_files_with_different_header_orders_fail(spark, tmp_path, sf_small):
    from leadflow.schemas import EXPORT_HEADERS
    from leadflow.sources.bronze import RawTables
    from leadflow.sources.csv_exports import read_csv_export, write_csv_export

    accounts = RawTables(spark, sf_small).crm_accounts
    folder = str(tmp_path / "mixed")
    write_csv_export(accounts.coalesce(1), folder, EXPORT_HEADERS["crm_accounts"])
    write_csv_export(accounts.select(*accounts.columns[::-1]).coalesce(1), folder, EXPORT_HEADERS["crm_accounts"],
                     mode="append")
    with pytest.raises(Exception):
        read_csv_export(spark, folder, "crm_accounts").collect()


def test_kpis_from_pipeline_equal_kpis_from_deals(spark, odd_dir):
    from leadflow.sources.bronze import RawTables

    rows = [(f"d{i}", s, v) for i, (s, v) in enumerate(zip(STAGES * 2, [10, None, 5, 7, None, 3, 1] * 2))]
    for deals in (deals_df(spark, rows), deals_df(spark, []), deals_df(spark, [("d", "Won", None)]),
                  silver.latest_entities(RawTables(spark, odd_dir).crm_deals, "crm_deals")):
        for mode in ("contains", "exact"):
            direct = gold.executive_kpis(deals, mode).collect()
            derived = gold.kpis_from_pipeline(gold.sales_pipeline(deals), mode).collect()
            assert [tuple(r) for r in derived] == [tuple(r) for r in direct]


def test_concurrent_writes_return_by_name_and_raise(spark, tmp_path, sf_small):
    from leadflow.sources.bronze import RawTables
    from leadflow.sources.sinks import run_concurrently, write_observed

    raw = RawTables(spark, sf_small)
    out = run_concurrently({
        t: (lambda t=t: write_observed(raw[t], t + "_copy", str(tmp_path / t))["row_count"])
        for t in ("meta_ads", "google_ads", "youtube_analytics")
    })
    assert out == {t: raw[t].count() for t in ("meta_ads", "google_ads", "youtube_analytics")}

    def boom():
        raise ValueError("failed write")

    with pytest.raises(ValueError):
        run_concurrently({"ok": lambda: 1, "bad": boom})
