"""Stays in a stage and chances to win, against rows worked out by hand."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest

from leadflow.operators import journeys

SCHEMA = "deal_id string, change_seq long, changed_at timestamp, stage string"


def _feed(spark, deals: dict[str, list], step_days: int = 1):
    """One version per listed stage, ``step_days`` apart, numbered across all deals; every row twice."""
    start, rows = datetime.datetime(2024, 1, 1), []
    for deal, stages in deals.items():
        for k, stage in enumerate(stages):
            rows.append((deal, len(rows) + 1, start + datetime.timedelta(days=k * step_days), stage))
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows + rows, SCHEMA)


@pytest.mark.parametrize("bucket", [2, 1 << 20])
def test_stays_run_over_equal_stages_and_bucket_borders(spark, bucket):
    feed = _feed(spark, {"a": ["New", " new", "NEW", None, None, "New", "Won"], "b": ["New"], "c": [None, "Won"]})
    got = {r.stage_key: tuple(r)[1:] for r in journeys.stage_durations(feed, bucket).collect()}
    assert got == {"new": (2, 1, 2.0, 2.0), None: (2, 0, 1.5, 1.5), "won": (0, 2, None, None)}


def test_median_is_exact_for_ties_negative_and_far_apart_values(spark):
    rng = random.Random(7)
    groups = {
        "one": [5], "two": [-3, 4], "ties": [2] * 9 + [8], "negative": [-(1 << 40), -1, -1, -70_000],
        None: [rng.randrange(-(1 << 45), 1 << 45) for _ in range(500)], "odd": [rng.randrange(1 << 33) for _ in range(301)],
    }
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long")
    got = {r.k: r.median for r in journeys.middle_values(df, "k", "v").collect()}
    assert got == {k: float(statistics.median(v)) for k, v in groups.items()}


def test_chances_of_a_small_chain(spark):
    # From a, one move in two leads to b and one to lost; from b, two in three lead to won and one back to a.
    deals = {"1": ["a", "b", "Closed Won"], "2": ["a", "b", "won"], "3": ["b", "a", "Lost"], "4": ["A ", "lost"]}
    deals |= {"5": ["x", "y", "x"], "6": [None], "7": ["a", "a"]}
    got = {r.stage_key: tuple(r)[1:] for r in journeys.stage_win_chances(_feed(spark, deals)).collect()}
    # a = b / 2 and b = 2 / 3 + a / 3 give a = 2 / 5 and b = 4 / 5.
    assert got["a"] == pytest.approx((4, 0.4, 0.6)) and got["b"] == pytest.approx((3, 0.8, 0.2))
    assert got["x"] == (1, 0, 0) and got["y"] == (1, 0, 0) and got[None] == (0, 0, 0) and len(got) == 5


def test_chances_of_deals_that_wander_for_long(spark):
    # Out of 1,000 moves from a, one wins and the others come back through b.
    deals = {"w": ["a", "b"] * 999 + ["a", "won"]}
    got = {r.stage_key: r.win_chance for r in journeys.stage_win_chances(_feed(spark, deals, 0)).collect()}
    assert got == pytest.approx({"a": 1.0, "b": 1.0})


def test_empty_feed(spark):
    feed = spark.createDataFrame([], SCHEMA)
    assert journeys.stage_durations(feed).count() == 0 and journeys.stage_win_chances(feed).count() == 0
