"""Exports with spaced headers against rows worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from leadflow.operators import silver
from leadflow.schemas import EXPORT_HEADERS

DAY = datetime.date(2024, 5, 1)


def test_marketing_exports_become_one_shape(spark):
    meta = spark.createDataFrame(
        [(7, "Spring", DAY, 999, Decimal("1.5000"), Decimal("12.30"))],
        "Leads long, `Campaign Name` string, Date date, Impressions long, Ctr decimal(9,4), Spend decimal(18,2)",
    )
    google = spark.createDataFrame(
        [(DAY, None, 50, 5, Decimal("2.00"), None)] * 2,
        "Date date, `Campaign Name` string, Impressions long, Clicks long, Cost decimal(18,2), Conversions long",
    )
    youtube = spark.createDataFrame(
        [(DAY, "Tour", 30, Decimal("10.0000"), -3)],
        "Date date, `Video Name` string, Views long, `Engagement Rate` decimal(9,4), Subscribers long",
    )
    rows = silver.normalize_marketing_exports(meta, google, youtube, EXPORT_HEADERS).collect()
    assert [tuple(r) for r in rows] == [
        (DAY, "Meta Ads", "Spring", 999, 14, Decimal("12.30"), 7),  # 14.985 clicks, truncated
        (DAY, "Google Ads", None, 50, 5, Decimal("2.00"), None),
        (DAY, "Google Ads", None, 50, 5, Decimal("2.00"), None),
        (DAY, "YouTube", "Tour", 30, 3, Decimal("0.00"), -4),  # -4.5 leads, truncated toward zero
    ]


def test_lead_export_keeps_versions_and_drops_repeats(spark):
    # Made-up people.
    rows = [("1", "Ann", "X", "ann@x.org", "1", "Web", "New", DAY), ("1", "Ann", "X", "ann@x.org", "1", "Web", "New", None),
            ("1", "Ann", "X", "ann@x.org", "1", "Web", "Qualified", DAY), (None, None, None, None, None, None, None, DAY)]
    export = spark.createDataFrame(rows, ", ".join(f"`{h}` {'date' if h == 'Created Date' else 'string'}" for h in EXPORT_HEADERS["crm_leads"]))
    got = silver.normalize_lead_export(export, EXPORT_HEADERS["crm_leads"])
    assert got.columns == ["lead_id", "lead_name", "company", "contact_email", "phone", "source", "status"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0][:7], rows[2][:7], rows[3][:7]], key=str)


def test_account_export_keeps_versions_and_drops_repeats(spark):
    rows = [("1", "Acme", "tech", Decimal("5.00")), ("1", "Acme", "tech", Decimal("5.00")), ("1", "ACME", "tech", None)]
    export = spark.createDataFrame(rows, "`Account Id` string, `Account Name` string, Industry string, Revenue decimal(18,2)")
    got = silver.normalize_account_export(export, EXPORT_HEADERS["crm_accounts"])
    assert got.columns == ["account_id", "account_name", "industry", "revenue"]
    assert sorted(map(tuple, got.collect())) == [("1", "ACME", "tech", None), ("1", "Acme", "tech", Decimal("5.00"))]
