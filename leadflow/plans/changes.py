"""Change-feed jobs: cycle times, stage transitions and incremental deal loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import changes, silver
from leadflow.session import app_dir, folder_tag, table_name
from leadflow.sources.bronze import RawTables
from leadflow.sources.sinks import VersionLog, read_if_exists

CURRENT_DEAL_COLUMNS = ["deal_id", "lead_id", "stage", "value", "close_date", "account_name"]

# Buckets of the stored current deals table (fixed when the table is created).
DEFAULT_BUCKETS = 64


def deal_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a deal's first recorded change to its first won version."""
    return changes.deal_cycle_time(RawTables(spark, folder).deal_changes)


DEAL_CYCLE_TIME_SQL = """
WITH g AS (
  SELECT deal_id, min(changed_at) AS first_seen,
         arg_min(changed_at, change_seq) FILTER (WHERE contains(lower(trim(stage, ' ')), 'won')) AS won_at
  FROM deal_changes GROUP BY deal_id)
SELECT deal_id, first_seen, won_at, CAST(CAST(won_at AS DATE) - CAST(first_seen AS DATE) AS INTEGER) AS days_to_win
FROM g WHERE won_at IS NOT NULL
"""


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of stage-to-stage moves between consecutive deal versions."""
    return changes.stage_transitions(RawTables(spark, folder).deal_changes)


STAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT deal_id, change_seq, stage FROM deal_changes),
     p AS (SELECT lag(lower(trim(stage, ' '))) OVER (PARTITION BY deal_id ORDER BY change_seq) AS from_stage,
                  lower(trim(stage, ' ')) AS to_stage,
                  row_number() OVER (PARTITION BY deal_id ORDER BY change_seq) AS rn
           FROM v)
SELECT from_stage, to_stage, count(*) AS transitions FROM p WHERE rn > 1 GROUP BY from_stage, to_stage
"""


def deal_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Deals whose expected close date moved later, with the days slipped per stage."""
    return changes.deal_slippage(RawTables(spark, folder).deal_changes)


DEAL_SLIPPAGE_SQL = """
WITH v AS (SELECT DISTINCT deal_id, change_seq, lower(trim(stage, ' ')) AS stage_key, close_date FROM deal_changes
           WHERE close_date IS NOT NULL AND (stage IS NULL OR NOT (contains(lower(stage), 'won') OR contains(lower(stage), 'lost')))),
     m AS (SELECT deal_id, stage_key,
                  close_date - lag(close_date) OVER (PARTITION BY deal_id ORDER BY change_seq) AS days FROM v)
SELECT deal_id, stage_key, count(*) AS slips, CAST(sum(days) AS BIGINT) AS days_slipped
FROM m WHERE days > 0 GROUP BY deal_id, stage_key
"""


def load_deal_changes(
    spark: SparkSession,
    initial: DataFrame,
    feed: DataFrame,
    increment_of: F.Column,
    out_dir: str,
    table: str = "silver_deals_current",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Bring a keyed deals table up to date from a change feed.

    ``initial`` is the first full load (one row per deal_id); ``feed`` holds
    change rows and ``increment_of`` names the increment each row belongs to.
    An increment must be complete when it is first seen: a landed file is, a
    calendar month is not, because more of its changes may still arrive. A manifest under ``out_dir`` records the
    applied increments. Each run reduces every pending increment to the
    newest version per deal and merges it into the current version with a
    full outer join on deal_id; the current table is stored bucketed by
    deal_id (catalog table ``table``), so only the pending changes are
    shuffled. The result is written as a new version; only then are the
    increments recorded. A run that stops before recording is replayed as a
    whole; the merge is idempotent, so nothing is lost or applied twice.
    Returns the current table (CURRENT_DEAL_COLUMNS).
    """
    manifest_path = f"{out_dir}/_applied_increments"
    log = VersionLog(spark, f"{out_dir}/{table}", table=table, bucket_by=(buckets, "deal_id"))
    tagged = feed.withColumn("increment_id", increment_of.cast("string"))
    latest = log.latest()
    applied = read_if_exists(spark, manifest_path)
    if latest is None:
        current = changes.initial_versions(initial, CURRENT_DEAL_COLUMNS)
        pending = tagged
    else:
        current = log.read(latest[1])
        pending = tagged if applied is None else tagged.join(
            applied.select("increment_id").distinct(), "increment_id", "left_anti"
        )
    pending = pending.checkpoint(eager=True)
    new_ids = pending.select("increment_id").distinct()
    if latest is not None and new_ids.isEmpty():
        return current.select(*CURRENT_DEAL_COLUMNS)
    incoming = changes.current_versions(changes.change_versions(pending, CURRENT_DEAL_COLUMNS))
    merged = changes.merge_newest(current, incoming, "deal_id", ["_is_change", "change_seq"])
    version = 0 if latest is None else latest[0] + 1
    path = log.commit(merged, version)
    record = new_ids.withColumn("version_path", F.lit(path)).withColumn("applied_at", F.current_timestamp())
    record.write.mode("append").parquet(manifest_path)
    return log.read(path).select(*CURRENT_DEAL_COLUMNS)


def incremental_deal_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deals kept current from the change feed, applied file by file as files land."""
    raw = RawTables(spark, folder)
    initial = silver.latest_entities(raw.crm_deals, "crm_deals")
    feed = raw.deal_changes
    out_dir = f"{app_dir(spark, 'incremental_deal_load')}/{folder_tag(folder)}"
    landed = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return load_deal_changes(spark, initial, feed, landed, out_dir,
                             table=table_name("silver_deals_current", out_dir))


INCREMENTAL_DEAL_LOAD_SQL = """
WITH i AS (
  SELECT * EXCLUDE (rn__) FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY close_date DESC NULLS LAST, deal_name DESC NULLS LAST,
           lead_id DESC NULLS LAST, stage DESC NULLS LAST, value DESC NULLS LAST, account_name DESC NULLS LAST) rn__
    FROM crm_deals) WHERE rn__ = 1),
v AS (SELECT deal_id, lead_id, stage, value, close_date, account_name, 0 AS c, CAST(NULL AS BIGINT) AS change_seq FROM i
      UNION ALL
      SELECT deal_id, lead_id, stage, value, close_date, account_name, 1, change_seq FROM deal_changes)
SELECT deal_id, lead_id, stage, value, close_date, account_name FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY c DESC, change_seq DESC NULLS LAST) AS rn__ FROM v)
WHERE rn__ = 1
"""
