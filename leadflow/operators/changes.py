"""Change-feed analytics and incremental maintenance of keyed tables.

The deal change feed carries one row per version of a deal; ``change_seq``
grows with every change, so a higher value is a newer version and rows equal
in ``change_seq`` are copies. Results here do not depend on arrival order and
are unchanged by repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rules import is_lost, is_won, space_trim_lower
from leadflow.operators.silver import latest_by_key


def deal_cycle_time(changes: DataFrame, won_mode: str = "contains") -> DataFrame:
    """Per deal with a won version: first change, first won change and the
    calendar days between them. One grouped aggregate per deal_id."""
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    agg = changes.groupBy("deal_id").agg(
        F.min("changed_at").alias("first_seen"),
        F.min_by("changed_at", F.when(won, F.col("change_seq"))).alias("first_won"),
    )
    return agg.filter(F.col("first_won").isNotNull()).select(
        "deal_id",
        F.col("first_seen").cast("timestamp_ntz").alias("first_seen"),
        F.col("first_won").cast("timestamp_ntz").alias("won_at"),
        F.date_diff(F.to_date("first_won"), F.to_date("first_seen")).cast("int").alias("days_to_win"),
    )


# Width of the change_seq buckets used to pair consecutive versions. A deal
# has at most this many versions per bucket (change_seq is unique per version).
SEQ_BUCKET = 1 << 20


def consecutive_versions(versions: DataFrame, key: str, seq: str, value: str, bucket: int = SEQ_BUCKET) -> DataFrame:
    """(from, to) value pairs of consecutive versions of each key, ordered by ``seq``.

    ``versions`` must hold one row per (key, seq). A window partitioned by
    the key alone would put every version of a hot key into one task, so
    versions are paired in two levels: inside windows partitioned by (key,
    seq bucket), each holding at most ``bucket`` rows, and across buckets by
    a window over the first and last version of each (key, bucket), which is
    about ``bucket`` times smaller. Both levels read the same windowed frame.
    """
    bucketed = versions.withColumn("_bucket", F.expr(f"`{seq}` div {int(bucket)}"))
    w1 = Window.partitionBy(key, "_bucket").orderBy(seq)
    win = bucketed.select(
        key,
        "_bucket",
        seq,
        value,
        F.lag(value).over(w1).alias("_prev"),
        F.row_number().over(w1).alias("_rn"),
        F.lead(seq).over(w1).isNull().alias("_is_last"),
    )
    inner = win.filter(F.col("_rn") > 1).select(F.col("_prev").alias("from_value"), F.col(value).alias("to_value"))
    # The first and last version of every (key, bucket), in one small frame.
    ends = win.filter((F.col("_rn") == 1) | F.col("_is_last")).select(
        key, "_bucket", seq, value, (F.col("_rn") == 1).alias("_is_first")
    )
    w2 = Window.partitionBy(key).orderBy("_bucket", seq)
    across = ends.select(
        F.lag(value).over(w2).alias("from_value"),
        F.col(value).alias("to_value"),
        F.col("_is_first"),
        F.lag("_bucket").over(w2).alias("_prev_bucket"),
    ).filter(F.col("_is_first") & F.col("_prev_bucket").isNotNull())
    return inner.unionByName(across.select("from_value", "to_value"))


def stage_transitions(changes: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Counts of (from_stage, to_stage) moves between consecutive versions.

    Stages are space-trimmed and lower-cased; repeated rows count once; a
    deal with one version gives none.
    """
    versions = changes.select("deal_id", "change_seq", space_trim_lower("stage").alias("stage")).distinct()
    pairs = consecutive_versions(versions, "deal_id", "change_seq", "stage", bucket)
    return pairs.groupBy(F.col("from_value").alias("from_stage"), F.col("to_value").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def deal_slippage(changes: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per deal and normalised stage: how often the expected close date moved later
    in that stage, and by how many days in total.

    Only open versions (neither won nor lost) with a close date count, each
    compared with the one before it. Moves to an earlier date offset nothing.
    """
    closed = F.coalesce(is_won("stage", "contains"), F.lit(False)) | F.coalesce(is_lost("stage"), F.lit(False))
    version = F.struct("deal_id", space_trim_lower("stage").alias("stage_key"), "close_date")
    versions = (
        changes.filter(~closed & F.col("close_date").isNotNull())
        .select("deal_id", "change_seq", version.alias("version")).distinct()
    )
    pairs = consecutive_versions(versions, "deal_id", "change_seq", "version", bucket)
    days = F.date_diff("to_value.close_date", "from_value.close_date")
    return pairs.filter(days > 0).groupBy("to_value.deal_id", "to_value.stage_key").agg(
        F.count(F.lit(1)).alias("slips"), F.sum(days).cast("bigint").alias("days_slipped")
    )


def high_water_mark(target: DataFrame, ts_col: str):
    """The target's greatest ``ts_col`` (one small aggregate action), or None."""
    return target.agg(F.max(ts_col)).first()[0]


def incremental_rows(source: DataFrame, target: DataFrame, ts_col: str, lookback_days: int = 3) -> DataFrame:
    """Source rows an incremental load must process.

    Rows dated on or after (target maximum - lookback), plus undated rows;
    everything when the target is empty. The mark is computed first and
    applied as a literal filter, so it reaches the Parquet scan (row groups
    and partitions below the mark are skipped).
    """
    mark = high_water_mark(target, ts_col)
    if mark is None:
        return source
    since = F.date_sub(F.lit(mark), lookback_days)
    return source.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= since))


def upsert_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Merge an increment into a keyed target: the greatest version of each
    key wins (by ``order_by`` then the other columns, descending, NULLs
    last). Applying the same increment again changes nothing."""
    merged = target.unionByName(changes.select(*target.columns))
    return latest_by_key(merged, keys, order_by)


def initial_versions(initial: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of a full load, ranked below every change."""
    return initial.select(*columns, F.lit(0).alias("_is_change"), F.lit(None).cast("bigint").alias("change_seq"))


def change_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Change rows, ranked above any full-load row and among themselves by change_seq."""
    return changes.select(*columns, F.lit(1).alias("_is_change"), F.col("change_seq").cast("bigint"))


def current_versions(versions: DataFrame, key: str = "deal_id") -> DataFrame:
    """One row per key: the highest (is_change, change_seq) version."""
    return latest_by_key(versions, key, ["_is_change", "change_seq"])


def merge_newest(previous: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge two tables that each hold one row per (non-NULL) key: per key,
    the row greatest by ``order`` and then the remaining columns, all
    descending with NULLs last (the rule of ``latest_by_key``).

    A full outer join on the key replaces a union and re-deduplication: when
    ``previous`` is stored bucketed by the key, Spark reads it without a
    shuffle and only ``incoming`` is shuffled into the same buckets.
    """
    cols = previous.columns
    ordered = list(order) + [c for c in cols if c != key and c not in order]
    p = previous.select(key, F.struct(*ordered).alias("_p"))
    i = incoming.select(key, F.struct(*[F.col(c) for c in ordered]).alias("_i"))
    merged = p.join(i, key, "full_outer").select(key, F.greatest("_p", "_i").alias("_w"))
    return merged.select(key, *[F.col(f"_w.{c}").alias(c) for c in ordered]).select(*cols)
