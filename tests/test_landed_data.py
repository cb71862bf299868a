"""Loads lose nothing that lands late, and refuse before they write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.operators import identity, silver
from leadflow.plans import changes, refresh
from leadflow.sources.bronze import RawTables


def test_half_a_month_then_the_rest_equals_one_load(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/deal_changes.parquet")
    spark.read.parquet(f"{sf_small}/crm_deals.parquet").write.parquet(f"{tmp_path}/parts/crm_deals.parquet")
    early = F.dayofmonth("changed_at") <= 15
    landing = f"{tmp_path}/parts/deal_changes.parquet"
    feed.filter(early).write.parquet(landing)
    changes.incremental_deal_load(spark, f"{tmp_path}/parts")
    feed.filter(~early).write.mode("append").parquet(landing)
    spark.catalog.refreshByPath(landing)
    in_two = changes.incremental_deal_load(spark, f"{tmp_path}/parts")
    at_once = changes.incremental_deal_load(spark, sf_small)
    assert in_two.exceptAll(at_once).isEmpty() and at_once.exceptAll(in_two).isEmpty()


def test_refusal_leaves_stored_tables_as_they_were(spark, sf_small, tmp_path):
    out = f"{tmp_path}/gold"
    refresh.full_refresh(spark, RawTables(spark, sf_small), out)
    before = spark.read.parquet(f"{out}/silver_deals").count()
    for name in ("meta_ads", "google_ads", "youtube_analytics", "crm_leads", "crm_accounts", "crm_deals", "projects", "tasks"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    with pytest.raises(RuntimeError, match="no deals"):
        refresh.full_refresh(spark, RawTables(spark, f"{tmp_path}/none"), out)
    assert before > 0 and spark.read.parquet(f"{out}/silver_deals").count() == before


def test_date_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2024-05-01",), ("2024-05-01\n",)], "d string")
    assert [r[0] is None for r in df.select(silver.parse_iso_date(F.col("d"))).collect()] == [False, True]


def test_long_chain_of_leads_is_one_cluster(spark):
    # Made-up leads: each shares its phone with the one before and its email with the next.
    leads = spark.range(1000).selectExpr(
        "format_string('L%04d', id) AS lead_id",
        "concat('p', (id + 1) div 2, '@example.com') AS contact_email",
        "format_string('5550%06d', id div 2) AS phone",
    )
    sizes = identity.duplicate_lead_clusters(leads).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in sizes] == [("L0000", 1000)]


def test_views_are_read_by_other_sessions_and_hide_no_table(spark, sf_small):
    counts = {r.view_name: r.row_count for r in refresh.view_publish(spark, sf_small).collect()}
    stored = refresh.gold_table_overwrite(spark, sf_small)
    other = spark.newSession()
    assert len(counts) == 10
    assert {n: other.table(f"reporting.{n}").count() for n in counts} == counts
    assert other.table("gold_sales_pipeline").columns == stored.columns
    assert {r.view_name: r.row_count for r in refresh.view_publish(other, sf_small).collect()} == counts
