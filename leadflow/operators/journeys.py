"""How leads and deals move over time: stays in a stage, months to a win, chances to win.

A deal's versions are paired through ``consecutive_versions``, so a deal with very
many versions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rules import is_lost, is_won, space_trim_lower
from leadflow.operators.changes import SEQ_BUCKET, consecutive_versions, stage_transitions

MICROS_PER_DAY = 86_400_000_000


def middle_values(values: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of the whole numbers in ``value`` per key, exact; NULL is a key.

    With an even number of values it is the mean of the middle two. The range that
    holds the middle is narrowed in three steps of 16 bits or more, each by counts
    per part of the range, so no task ever holds all values of a key.
    """
    count = F.count(F.lit(1))
    chosen = values.groupBy(F.col(key).alias("_key")).agg(
        F.floor((count - 1) / 2).alias("_low"), F.floor(count / 2).alias("_high")
    ).withColumns({"_within": F.lit(0).cast("long"), "_before": F.lit(0).cast("long")})
    within = F.lit(0).cast("long")
    for shift in (32, 16, 0):
        part = F.shiftright(F.col(value), shift)
        inside = values.join(chosen, F.col(key).eqNullSafe(F.col("_key")) & (within == F.col("_within")))
        sizes = inside.groupBy("_key", "_within", "_low", "_high", "_before", part.alias("_part")).agg(count.alias("_size"))
        upto = F.col("_before") + F.sum("_size").over(Window.partitionBy("_key", "_within").orderBy("_part"))
        chosen = sizes.withColumn("_upto", upto).filter("_upto > _low AND _upto - _size <= _high").select(
            "_key", "_low", "_high", F.col("_part").alias("_within"), (F.col("_upto") - F.col("_size")).alias("_before")
        ).checkpoint()
        within = part
    return chosen.groupBy(F.col("_key").alias(key)).agg(F.avg("_within").alias("median"))


def stage_durations(changes: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per normalised stage: finished and unfinished stays, mean and median length in days.

    A stay is a longest run of versions in one stage. It ends when the deal's next
    version has another stage; a deal's last stay is unfinished and has no length.
    """
    version = F.struct("deal_id", "change_seq", space_trim_lower("stage").alias("stage_key"), "changed_at")
    versions = changes.select("deal_id", "change_seq", version.alias("version")).distinct().checkpoint()
    ends = versions.groupBy("deal_id").agg(
        F.min_by("version", "change_seq").alias("version"), F.max_by("version.stage_key", "change_seq").alias("stage_key")
    ).checkpoint()
    pairs = consecutive_versions(versions, "deal_id", "change_seq", "version", bucket)
    entered = pairs.filter(~F.col("from_value.stage_key").eqNullSafe(F.col("to_value.stage_key"))).select(
        F.col("to_value").alias("version")
    )
    starts = entered.unionByName(ends.select("version")).select("version.deal_id", "version.change_seq", "version")
    micros = F.unix_micros(F.col("to_value.changed_at").cast("timestamp")) - F.unix_micros(
        F.col("from_value.changed_at").cast("timestamp")
    )
    stays = consecutive_versions(starts, "deal_id", "change_seq", "version", bucket).select(
        F.col("from_value.stage_key").alias("stage_key"), micros.alias("micros")
    ).checkpoint()
    finished = stays.groupBy("stage_key").agg(F.count("micros").alias("finished_stays"), F.avg("micros").alias("mean"))
    unfinished = ends.groupBy("stage_key").agg(F.count(F.lit(1)).alias("unfinished_stays"))
    parts = [finished, unfinished, middle_values(stays, "stage_key", "micros")]
    columns = ["finished_stays", "unfinished_stays", "mean", "median"]
    rows = None
    for part in parts:
        padded = part.select("stage_key", *(F.col(c) if c in part.columns else F.lit(None).alias(c) for c in columns))
        rows = padded if rows is None else rows.unionByName(padded)
    merged = rows.groupBy("stage_key").agg(*(F.max(c).alias(c) for c in columns))
    return merged.select(
        "stage_key", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns[:2]),
        (F.col("mean") / MICROS_PER_DAY).alias("avg_days"), (F.col("median") / MICROS_PER_DAY).alias("median_days"),
    )


def lead_win_cohorts(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Leads by month of creation and months until their first win, with the share won so far.

    ``leads`` and ``deals`` hold one row per id. A lead without a win, or without a
    created_date, counts under NULL months.
    """
    wins = deals.filter(is_won("stage") & F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.min("close_date").alias("won_on")
    )
    months = (F.year("won_on") - F.year("created_date")) * 12 + F.month("won_on") - F.month("created_date")
    counts = leads.join(wins, "lead_id", "left").groupBy(
        F.trunc("created_date", "month").alias("cohort"), months.cast("int").alias("months_to_win")
    ).agg(F.count(F.lit(1)).alias("leads"))
    cohort = Window.partitionBy("cohort")
    so_far = F.sum("leads").over(cohort.orderBy(F.col("months_to_win").asc_nulls_last()))
    share = so_far.cast("double") / F.sum("leads").over(cohort)
    return counts.withColumn("won_share", F.when(F.col("months_to_win").isNotNull(), share))


def stage_win_chances(changes: DataFrame, precision: float = 1e-15) -> DataFrame:
    """Per open stage: the moves out of it and the chance that a deal there is won, or lost, in the end.

    Deals are taken to keep moving between stages as they did so far. Each round
    doubles the number of moves looked ahead, so even deals that wander for long
    take few rounds; they end when a round changes no chance by ``precision``.
    The chances of stages that deals never leave for a won or lost one stay 0.
    """
    def name(stage: str):  # tells NULL from every text, and can be joined
        return F.coalesce(F.concat(F.lit("="), F.col(stage)), F.lit(""))

    def is_open(stage: str):
        return ~F.coalesce(is_won(stage) | is_lost(stage), F.lit(False))

    stages = changes.select(space_trim_lower("stage").alias("stage_key")).distinct().filter(is_open("stage_key"))
    moves = stage_transitions(changes).filter(
        is_open("from_stage") & ~F.col("from_stage").eqNullSafe(F.col("to_stage"))
    )
    total = F.sum("transitions").over(Window.partitionBy("s"))
    shares = moves.select(name("from_stage").alias("s"), "to_stage", "transitions").select(
        "s", name("to_stage").alias("t"), "to_stage", "transitions", (F.col("transitions") / total).alias("share")
    ).checkpoint()
    won = F.coalesce(is_won("to_stage"), F.lit(False))
    direct = shares.groupBy("s").agg(
        F.sum("transitions").alias("moves"),
        F.sum(F.when(won, F.col("share")).otherwise(0.0)).alias("win"),
        F.sum(F.when(~won & ~is_open("to_stage"), F.col("share")).otherwise(0.0)).alias("loss"),
    ).checkpoint()
    chances = direct.select("s", "win", "loss")
    ahead = shares.filter(is_open("to_stage")).select("s", "t", "share")
    while True:
        later = ahead.join(chances.withColumnRenamed("s", "t"), "t").groupBy("s").agg(
            F.sum(F.col("share") * F.col("win")).alias("win"), F.sum(F.col("share") * F.col("loss")).alias("loss")
        ).checkpoint()
        if later.filter(F.greatest("win", "loss") > precision).isEmpty():
            break
        chances = chances.unionByName(later).groupBy("s").agg(F.sum("win").alias("win"), F.sum("loss").alias("loss")).checkpoint()
        further = ahead.select(F.col("s").alias("t"), F.col("t").alias("u"), F.col("share").alias("next"))
        ahead = ahead.join(further, "t").groupBy("s", F.col("u").alias("t")).agg(
            F.sum(F.col("share") * F.col("next")).alias("share")
        ).checkpoint()
    known = direct.select("s", "moves").join(chances, "s")
    win, loss = (F.coalesce(c, F.lit(0.0)) for c in ("win", "loss"))
    return stages.withColumn("s", name("stage_key")).join(known, "s", "left").select(
        "stage_key", F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
        # Rounding may carry the sums past 1.
        F.least(win, F.lit(1.0)).alias("win_chance"),
        F.least(loss, F.greatest(1 - win, F.lit(0.0))).alias("loss_chance"),
    )
