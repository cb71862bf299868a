"""The periods in which a deal stayed as it was, from its versions in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.changes import SEQ_BUCKET, consecutive_versions

DEAL_STATE = ["lead_id", "stage", "value", "close_date", "account_name"]
VERSION_COLUMNS = ["deal_id", "change_seq", "changed_at", *DEAL_STATE]


def deal_versions(changes: DataFrame) -> DataFrame:
    """Each version of each deal once."""
    return changes.select(*VERSION_COLUMNS).dropDuplicates(["deal_id", "change_seq"])


def deal_periods(versions: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """One row per period: consecutive versions that agree in ``DEAL_STATE``, NULL equal to NULL.

    ``change_seq`` and ``valid_from`` are those of its first version; ``valid_to``
    is the start of the deal's next period, NULL for the last. Versions are
    paired in buckets of ``change_seq``, so a deal with a very long history is
    spread over many tasks.
    """
    version = F.struct("deal_id", "change_seq", "changed_at", F.struct(*DEAL_STATE).alias("state"))
    rows = versions.select("deal_id", "change_seq", version.alias("v"))
    pairs = consecutive_versions(rows, "deal_id", "change_seq", "v", bucket)
    changed = pairs.filter(~F.col("from_value.state").eqNullSafe(F.col("to_value.state"))).select(F.col("to_value").alias("v"))
    first = rows.groupBy("deal_id").agg(F.min_by("v", "change_seq").alias("v")).select("v")
    starts = first.unionByName(changed).select("v.deal_id", "v.change_seq", "v").checkpoint(eager=True)

    followed = consecutive_versions(starts, "deal_id", "change_seq", "v", bucket).select(
        F.col("from_value").alias("v"), F.col("to_value.changed_at").alias("valid_to")
    )
    last = starts.groupBy("deal_id").agg(F.max_by("v", "change_seq").alias("v")).select(
        "v", F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )
    return followed.unionByName(last).select(
        "v.deal_id", "v.change_seq", F.col("v.changed_at").alias("valid_from"), "valid_to", "v.state.*"
    )
