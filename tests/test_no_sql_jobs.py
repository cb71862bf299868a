"""Jobs whose result plain SQL cannot state, checked against brute force,
exact counts or held-out accuracy."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from leadflow.operators import identity, propensity, silver
from leadflow.plans import refresh, sales
from leadflow.plans.sql_fragments import LATEST_DEALS_SQL
from tests.conftest import data_root, duck_views


def _union_find_clusters(rows):
    """Brute-force connected components over (lead_id, email, phone) rows."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra

    owner = {}
    for lead_id, email, phone in rows:
        parent.setdefault(lead_id, lead_id)
        keys = []
        if email is not None:
            e = email.strip(" ").lower()
            if e:
                keys.append("e:" + e)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(lead_id, owner[k])
            else:
                owner[k] = lead_id
    members = {}
    for lead_id in parent:
        members.setdefault(find(lead_id), []).append(lead_id)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for lead_id in group:
            out[lead_id] = (smallest, len(group))
    return out


def test_clusters_chain_through_email_and_phone(spark):
    # Made-up contacts for the test.
    rows = [
        ("L3", " Ann@Example.com", None),
        ("L1", "ann@example.com ", "+1 (555) 010-2030"),
        ("L2", None, "1-555-010-2030"),
        ("L4", "bob@example.com", "555-01"),  # too few digits: no phone link
        ("L5", "", "0005550"),
        ("L6", "carl@example.com", "000-5550"),
        ("L7", None, None),
    ]
    df = spark.createDataFrame(rows, "lead_id STRING, contact_email STRING, phone STRING")
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in identity.duplicate_lead_clusters(df).collect()}
    assert got == {
        "L1": ("L1", 3), "L2": ("L1", 3), "L3": ("L1", 3),
        "L4": ("L4", 1), "L5": ("L5", 2), "L6": ("L5", 2), "L7": ("L7", 1),
    }


def test_keys_of_one_lead_make_no_links(spark):
    # Made-up leads and keys: only k2 is shared.
    keys = spark.createDataFrame([("L1", "k1"), ("L1", "k2"), ("L2", "k2"), ("L3", "k3")], "node STRING, key STRING")
    assert [tuple(r) for r in identity.key_links(keys).collect()] == [("L2", "L1")]


def test_clusters_hot_key_is_not_quadratic(spark):
    # Made-up leads: 3,000 share one phone number, one long email chain hangs off them.
    hot = [(f"H{i:05d}", None, "555 123 4567") for i in range(3000)]
    chain = [(f"C{i:03d}", f"c{i}@x.org", None) for i in range(50)]
    chain += [(f"D{i:03d}", f"c{i}@x.org", None) for i in range(50)]
    df = spark.createDataFrame(hot + chain, "lead_id STRING, contact_email STRING, phone STRING")
    edges = identity.identity_edges(df)
    assert edges.count() == 3000 + 100
    got = identity.duplicate_lead_clusters(df)
    sizes = {r.cluster_id: r.cluster_size for r in got.select("cluster_id", "cluster_size").distinct().collect()}
    assert sizes["H00000"] == 3000
    assert sizes["C000"] == 2


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_deal_value_quantiles_rank_error(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    con = duck_views(folder)
    values = {}
    for key, value in con.execute(
        f"SELECT lower(trim(stage, ' ')), value FROM ({LATEST_DEALS_SQL}) WHERE value IS NOT NULL"
    ).fetchall():
        values.setdefault(key, []).append(value)
    got = {r.stage_key: r for r in sales.deal_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (key, q, v, lo, hi, n)


def test_lineage_stamps(spark, sf_check):
    df = refresh.lineage_stamped_bronze(spark, sf_check, batch_id="batch-7")
    raw = spark.read.parquet(os.path.join(sf_check, "crm_deals.parquet"))
    assert df.count() == raw.count()
    stamps = df.select("source_table", "source_file", "batch_id").distinct().collect()
    assert [tuple(r) for r in stamps] == [("crm_deals", "crm_deals.parquet", "batch-7")]
    from leadflow.operators.quality import without_lineage

    assert without_lineage(df).columns == raw.columns
    whole = silver.silver_table(without_lineage(df), "crm_deals").count()
    assert whole == silver.silver_table(raw, "crm_deals").count()
    kept = silver.latest_by_key(df, "deal_id", "close_date", ["deal_name", "lead_id", "stage", "value", "account_name"])
    assert kept.filter(F.col("batch_id") == "batch-7").count() == raw.select("deal_id").distinct().count()


def test_propensity_is_calibrated_on_held_out_deals(spark, sf_check, tmp_path):
    from leadflow.sources.bronze import RawTables

    raw = RawTables(spark, sf_check)
    deals = silver.latest_entities(raw.crm_deals, "crm_deals")
    feats = propensity.deal_features(
        deals, raw.deal_changes, silver.latest_entities(raw.crm_leads, "crm_leads"), raw.crm_accounts
    )
    closed = feats.filter(F.col("outcome") != "open")
    bucket = F.abs(F.xxhash64("deal_id")) % 5
    train, test = closed.filter(bucket != 0), closed.filter(bucket == 0)
    model = propensity.fit_propensity(train, str(tmp_path / "model"))
    scored = propensity.score(model, test).select("outcome", "win_probability").collect()
    y = [1.0 if r.outcome == "won" else 0.0 for r in scored]
    p = [r.win_probability for r in scored]
    base = sum(1.0 if r.outcome == "won" else 0.0 for r in train.select("outcome").collect()) / train.count()
    assert all(0.0 < v < 1.0 for v in p)
    assert abs(sum(p) / len(p) - sum(y) / len(y)) < 0.05

    def logloss(probs):
        return -sum(t * math.log(q) + (1 - t) * math.log(1 - q) for t, q in zip(y, probs)) / len(y)

    assert logloss(p) <= logloss([base] * len(y)) + 0.02


def test_propensity_scores_every_open_deal_once(spark, sf_check):
    out = sales.deal_win_propensity(spark, sf_check)
    con = duck_views(sf_check)
    n_open = con.execute(
        f"SELECT count(*) FROM ({LATEST_DEALS_SQL}) WHERE NOT coalesce(contains(lower(trim(stage, ' ')), 'won'), false)"
        " AND NOT coalesce(contains(lower(trim(stage, ' ')), 'lost'), false)"
    ).fetchone()[0]
    assert out.count() == n_open == out.select("deal_id").distinct().count()


def test_propensity_without_closed_deals_leaves_open_deals_unscored(spark, tmp_path):
    from leadflow.schemas import CRM_ACCOUNTS, CRM_DEALS, CRM_LEADS, DEAL_CHANGES

    deals = spark.createDataFrame([("d1", "n", "L1", "Proposal", None, None, "Acme")], CRM_DEALS)
    out = propensity.deal_win_propensity(
        deals, spark.createDataFrame([], DEAL_CHANGES), spark.createDataFrame([], CRM_LEADS),
        spark.createDataFrame([], CRM_ACCOUNTS), str(tmp_path / "model"),
    ).collect()
    assert [(r.deal_id, r.win_probability) for r in out] == [("d1", None)]


def test_clusters_without_any_keys(spark):
    # Made-up leads with no usable email or phone.
    df = spark.createDataFrame([("L2", " ", "12"), ("L1", None, None)], "lead_id STRING, contact_email STRING, phone STRING")
    got = sorted(tuple(r) for r in identity.duplicate_lead_clusters(df).collect())
    assert got == [("L1", "L1", 1), ("L2", "L2", 1)]
