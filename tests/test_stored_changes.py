"""Stored tables that are changed bit by bit: any split, order, repetition or restart gives one result."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadflow.operators import forecasts
from leadflow.plans.deal_sync import current_deals, sync_deals
from leadflow.plans.erasure import erase_contacts
from leadflow.plans.refresh import full_refresh
from leadflow.sources.sinks import write_table

FEED = ("deal_id string, lead_id string, stage string, value decimal(18,2), close_date date, account_name string, "
        "change_seq bigint, changed_at timestamp_ntz")


def _version(spark, seq, stage, day, deal="d"):
    at = f"timestamp_ntz'2024-01-{day:02d}'"
    return spark.range(1).selectExpr(
        f"'{deal}' deal_id", "cast(null as string) lead_id", f"{stage} stage", "1.00bd value", "cast(null as date) close_date",
        "'a' account_name", f"cast({seq} as bigint) change_seq", f"{at} changed_at",
    ).select(*(F.col(c.split()[0]).cast(c.split(" ", 1)[1]) for c in FEED.split(", ")))


def _periods(history):
    return [(r.change_seq, r.stage, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("change_seq").collect()]


def _document(page, fetched, deals):
    """A made-up API response."""
    body = {"page_id": page, "run_id": 1, "page": page, "fetched_at": f"2024-01-{fetched:02d} 00:00:00.000001"}
    if deals is not None:
        body["data"] = [{"id": i, "Stage": s, "Amount": a} for i, s, a in deals]
    return json.dumps(body, indent=1)


def test_one_file_holds_many_deal_documents(spark, tmp_path):
    documents = [_document(1, 5, [("x", "Won", "10")]), _document(2, 6, None), _document(3, 7, [("x", "Lost", "4"), ("y", "Open", "2")])]
    (tmp_path / "a.json").write_text("\x1e".join(documents))
    store = sync_deals(spark, f"{tmp_path}/*.json", str(tmp_path / "state"))
    assert {(r.deal_id, r.stage, r.fetched_at.day) for r in current_deals(store).collect()} == {("x", "Lost", 7), ("y", "Open", 7)}
    assert [tuple(r) for r in store.read("pages_without_data").collect()] == [(1, 2)]


def test_no_deals_do_not_blank_the_report(spark, tmp_path):
    (tmp_path / "a.json").write_text(_document(1, 1, None))
    with pytest.raises(RuntimeError, match="refusing"):
        sync_deals(spark, f"{tmp_path}/*.json", str(tmp_path / "state"))


def test_erased_people_leave_all_tables(spark, tmp_path):
    # Made-up people.
    leads = spark.createDataFrame([("1", " Ann@x.org"), ("1", None), ("2", "bob@x.org"), ("2", "bob@x.org"), ("3", ""), ("4", "ANN@X.ORG ")],
                                  "lead_id string, contact_email string")
    deals = spark.createDataFrame([("a", "1", "won"), ("b", "2", "won"), ("c", None, "lost"), ("d", "4", "won")],
                                  "deal_id string, lead_id string, stage string")
    tables = {"erasure_leads": str(tmp_path / "leads"), "erasure_deals": str(tmp_path / "deals")}
    write_table(leads, "erasure_leads", tables["erasure_leads"])
    write_table(deals, "erasure_deals", tables["erasure_deals"])
    requests = spark.createDataFrame([("ann@x.org ",), ("",), (None,)], "contact_email string")
    for _ in range(2):  # the same request again changes nothing
        kept = erase_contacts(spark, requests, tables, str(tmp_path), leads_table="erasure_leads")
        assert sorted(map(tuple, kept.collect())) == [("2", "bob@x.org"), ("2", "bob@x.org"), ("3", "")]
        assert sorted((r.deal_id, r.lead_id) for r in spark.table("erasure_deals").collect()) == [("a", None), ("b", "2"), ("c", None), ("d", None)]
    log = spark.read.parquet(str(tmp_path / "erasure_log")).filter("finished").collect()
    assert sorted((r.table_name, r.rows_changed) for r in log) == [("erasure_deals", 2), ("erasure_leads", 3)]
    for table in tables:
        spark.sql(f"DROP TABLE {table}")


def test_spend_spikes_compare_with_the_days_before(spark):
    rows = [("2024-01-01", "10"), ("2024-01-02", "20"), ("2024-01-03", "25"), ("2024-01-03", "21"), ("2024-01-30", "70"), ("2024-03-01", "999")]
    ads = spark.createDataFrame(rows, "d string, c string").selectExpr(
        "date(d) date", "'Google Ads' channel", "cast(null as string) campaign", "cast(c as decimal(18,2)) cost")
    got = [(r.date.isoformat(), str(r.spend), r.baseline_days, r.baseline_mean) for r in forecasts.spend_spikes(ads).collect()]
    assert got == [("2024-01-03", "46.00", 2, 15.0)]
