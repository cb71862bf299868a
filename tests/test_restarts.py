"""Incremental loads and streams: replays, other splits and restarts give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import changes, gold, silver
from leadflow.plans.changes import CURRENT_DEAL_COLUMNS, load_deal_changes
from leadflow.plans.sql_fragments import LATEST_DEALS_SQL
from leadflow.sources.bronze import RawTables
from leadflow.streaming import deal_changes as deal_stream
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import duck_views


def _land(df, folder, parts, key):
    """Write ``df`` as ``parts`` files into ``folder``, one per hash bucket of ``key``."""
    for i in range(parts):
        df.filter(F.abs(F.xxhash64(key)) % parts == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _copy_part(src, dst, i):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(f"{src}/part{i}"):
        if name.endswith(".parquet"):
            with open(f"{src}/part{i}/{name}", "rb") as fi, open(f"{dst}/p{i}-{name}", "wb") as fo:
                fo.write(fi.read())


def test_upsert_replay_changes_nothing(spark, sf_check):
    raw = RawTables(spark, sf_check)
    deals = raw.crm_deals
    target = silver.latest_entities(deals.filter(F.col("close_date") < "2024-07-01"), "crm_deals")
    inc = changes.incremental_rows(deals, deals.filter(F.col("close_date") < "2024-07-01"), "close_date", 3)
    once = changes.upsert_by_key(target, inc, "deal_id", "close_date")
    twice = changes.upsert_by_key(once, inc, "deal_id", "close_date")
    expected = duck_views(sf_check).execute(LATEST_DEALS_SQL).fetchall()
    assert_same_bag(spark_rows(once), expected)
    assert_same_bag(spark_rows(twice), expected)


def test_incremental_rows_everything_on_empty_target(spark, sf_small):
    deals = RawTables(spark, sf_small).crm_deals
    assert changes.incremental_rows(deals, deals.limit(0), "close_date", 3).count() == deals.count()


def test_deal_load_other_split_and_replay(spark, sf_check, tmp_path):
    raw = RawTables(spark, sf_check)
    initial = silver.latest_entities(raw.crm_deals, "crm_deals")
    feed = raw.deal_changes
    monthly = load_deal_changes(spark, initial, feed, F.date_format("changed_at", "yyyy-MM"), str(tmp_path / "m"))
    expected = spark_rows(monthly)
    yearly_dir = str(tmp_path / "y")
    # Apply the feed in two runs: first the changes up to 2024, then the rest.
    year = F.date_format("changed_at", "yyyy")
    load_deal_changes(spark, initial, feed.filter(F.year("changed_at") <= 2024), year, yearly_dir)
    second = load_deal_changes(spark, initial, feed, year, yearly_dir)
    assert_same_bag(spark_rows(second), expected)
    replay = load_deal_changes(spark, initial, feed, year, yearly_dir)
    assert_same_bag(spark_rows(replay), expected)
    assert second.columns == CURRENT_DEAL_COLUMNS


def test_deal_change_stream_late_rows_and_restart(spark, sf_check, tmp_path):
    raw = RawTables(spark, sf_check)
    feed = raw.deal_changes
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    # Newest versions land first, older ones later: the late, older rows must lose.
    newest = feed.filter(F.col("change_seq") % 2 == 0)
    older = feed.filter(F.col("change_seq") % 2 == 1)
    newest.coalesce(1).write.parquet(f"{staged}/part0")
    older.coalesce(1).write.parquet(f"{staged}/part1")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(2):
        _copy_part(staged, landing, i)
        deal_stream.deal_change_stream(spark, landing, out, ck).awaitTermination()
    deal_stream.deal_change_stream(spark, landing, out, ck).awaitTermination()
    got = deal_stream.read_current_deals(spark, out)
    expected = deal_stream.newest_versions(feed)
    assert_same_bag(spark_rows(got), spark_rows(expected))
    pipeline = spark.read.parquet(f"{out}/gold_sales_pipeline")
    assert_same_bag(spark_rows(pipeline), spark_rows(gold.sales_pipeline(expected)))
    kpis = spark.read.parquet(f"{out}/gold_executive_kpis")
    assert_same_bag(spark_rows(kpis), spark_rows(gold.executive_kpis(expected)))


def test_stage_transitions_across_seq_buckets(spark, sf_check):
    from leadflow.plans.changes import STAGE_TRANSITIONS_SQL

    feed = RawTables(spark, sf_check).deal_changes
    expected = duck_views(sf_check).execute(STAGE_TRANSITIONS_SQL).fetchall()
    for bucket in (1, 2, 3, 1000):
        assert_same_bag(spark_rows(changes.stage_transitions(feed, bucket)), expected)


def test_stage_transitions_hot_deal(spark):
    # Made-up change feed: one deal with 5,000 versions cycling through stages, plus a small deal.
    names = ["Qualification", "Proposal", " won ", None]
    rows = [("hot", names[i % 4], i * 3) for i in range(5000)] + [("cold", "Won", 7), ("cold", "Lost", 2)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "deal_id STRING, stage STRING, change_seq BIGINT")
    got = {(r.from_stage, r.to_stage): r.transitions for r in changes.stage_transitions(df, bucket=64).collect()}
    assert sum(got.values()) == 4999 + 1
    assert got[("lost", "won")] == 1
    assert got[("qualification", "proposal")] == 1250


def test_deal_load_resumes_after_a_crash_before_recording(spark, sf_check, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    raw = RawTables(spark, sf_check)
    initial = silver.latest_entities(raw.crm_deals, "crm_deals")
    feed = raw.deal_changes
    month = F.date_format("changed_at", "yyyy-MM")
    expected = spark_rows(load_deal_changes(spark, initial, feed, month, str(tmp_path / "clean")))

    # Stop the run after the new version is written but before the increments are recorded.
    real_parquet = DataFrameWriter.parquet
    state = {"failed": False}

    def failing_parquet(self, path, *args, **kwargs):
        if path.endswith("_applied_increments") and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped before recording the increments")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_parquet)
    crashed = str(tmp_path / "crashed")
    with pytest.raises(RuntimeError):
        load_deal_changes(spark, initial, feed, month, crashed)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    resumed = load_deal_changes(spark, initial, feed, month, crashed)
    assert_same_bag(spark_rows(resumed), expected)
    assert_same_bag(spark_rows(load_deal_changes(spark, initial, feed, month, crashed)), expected)


def test_deal_change_stream_replays_a_failed_batch(spark, sf_check, tmp_path, monkeypatch):
    import leadflow.streaming.deal_changes as module

    feed = RawTables(spark, sf_check).deal_changes
    landing = str(tmp_path / "landing")
    feed.coalesce(1).write.parquet(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    real_write = module.write_table
    state = {"failed": False}

    def failing_write(df, name, path, fmt="parquet", partition_by=None):
        if name == "gold_executive_kpis" and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped after committing the deals version")
        return real_write(df, name, path, fmt, partition_by)

    monkeypatch.setattr(module, "write_table", failing_write)
    with pytest.raises(Exception):
        deal_stream.deal_change_stream(spark, landing, out, ck).awaitTermination()
    monkeypatch.setattr(module, "write_table", real_write)
    deal_stream.deal_change_stream(spark, landing, out, ck).awaitTermination()
    expected = deal_stream.newest_versions(feed)
    assert_same_bag(spark_rows(deal_stream.read_current_deals(spark, out)), spark_rows(expected))
    kpis = spark.read.parquet(f"{out}/gold_executive_kpis")
    assert_same_bag(spark_rows(kpis), spark_rows(gold.executive_kpis(expected)))
