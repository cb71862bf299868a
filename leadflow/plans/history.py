"""The stored history of deals, kept up to date as parts of the change feed land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.history import deal_periods, deal_versions
from leadflow.session import output_dir
from leadflow.sources.keyed_store import KeyedStore, drain
from leadflow.streaming.marketing import read_stream


def update_deal_history(spark: SparkSession, landed: str, state_dir: str, buckets: int = 32) -> DataFrame:
    """Bring the history under ``state_dir`` up to date with the feed files at ``landed``.

    Only files that no earlier run has applied are read. Their versions join the
    stored ones, and the periods of the buckets they fall into are made anew, so a
    version that arrives late splits or joins the periods around it. Files may
    arrive in any split and order. Returns one row per period.
    """
    store = KeyedStore(spark, state_dir, buckets)

    def apply(batch: DataFrame, notes: dict[str, object]) -> None:
        fresh = deal_versions(batch).checkpoint(eager=True)
        touched = store.touched(fresh, "deal_id")
        known = store.read("versions", touched)
        versions = fresh if known is None else deal_versions(known.unionByName(fresh)).checkpoint(eager=True)
        periods = (*store.write(deal_periods(versions), "periods", "deal_id"), touched)
        if store.crowded("versions", touched):
            merged = (*store.write(versions, "versions", "deal_id"), touched)
            store.commit(replaced={"versions": merged, "periods": periods}, notes=notes)
        else:
            store.commit({"versions": store.write(fresh, "versions", "deal_id")}, {"periods": periods}, notes)

    drain(store, "deal_changes", read_stream(spark, landed, "deal_changes"), apply).awaitTermination()
    history = store.read("periods")
    return deal_periods(deal_versions(spark.createDataFrame([], _FEED))) if history is None else history


_FEED = ("deal_id STRING, change_seq BIGINT, changed_at TIMESTAMP_NTZ, lead_id STRING, stage STRING, "
         "value DECIMAL(18,2), close_date DATE, account_name STRING")


def deals_as_of(history: DataFrame, moment: str) -> DataFrame:
    """Every deal as it stood at ``moment``; deals without a version by then are left out."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def deal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every deal's periods from the change feed: its fields, valid from when to when."""
    landed = f"{folder.rstrip('/')}/deal_changes.parquet*"
    return update_deal_history(spark, landed, output_dir(spark, "deal_history", folder))


DEAL_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT deal_id, change_seq, changed_at, lead_id, stage, value, close_date, account_name FROM deal_changes),
     p AS (SELECT *, lag((lead_id, stage, value, close_date, account_name)) OVER w AS before, row_number() OVER w AS k
           FROM v WINDOW w AS (PARTITION BY deal_id ORDER BY change_seq))
SELECT deal_id, change_seq, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY deal_id ORDER BY change_seq) AS valid_to,
       lead_id, stage, value, close_date, account_name
FROM p WHERE k = 1 OR before IS DISTINCT FROM (lead_id, stage, value, close_date, account_name)
"""
