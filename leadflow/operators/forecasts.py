"""How earlier forecasts turned out, and days on which a campaign's spend stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rules import is_lost, is_won, space_trim_lower


def forecast_backtest(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Open deals at the end of each month in which a deal changed, per stage, with
    their forecast and what was won of them since.

    Of each deal and month only the newest version counts; from one to the next
    the deal adds to its stage's totals once, when it enters, and is taken off
    once, when it leaves. Running totals over these entries give every month's
    end, so there is no row per deal and month.
    """
    month = F.trunc(F.to_date("changed_at"), "month").alias("month")
    version = F.struct("change_seq", "stage", "value")
    newest = changes.groupBy("deal_id", month).agg(F.max_by(version, "change_seq").alias("v")).checkpoint(eager=True)
    deal = Window.partitionBy("deal_id")
    seen = F.max("v.change_seq").over(deal.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    # A version that arrives late under a newer one never shows.
    shown = newest.withColumns({"seen": seen, "outcome": F.max("v").over(deal)}).filter("seen IS NULL OR v.change_seq > seen")
    shown = shown.withColumn("until", F.lead("month").over(deal.orderBy("month")))

    closed = F.coalesce(is_won("v.stage") | is_lost("v.stage"), F.lit(False))
    won = F.coalesce(is_won("outcome.stage"), F.lit(False))
    entry = shown.filter(~closed).select(
        "month", "until", space_trim_lower("v.stage").alias("stage_key"), F.col("v.value").alias("value"),
        won.cast("int").alias("won"), F.when(won, F.col("outcome.value")).alias("won_value"),
    )
    sign = F.explode(F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))).alias("e")
    steps = entry.select("*", sign).filter("e.at IS NOT NULL").groupBy("stage_key", F.col("e.at").alias("month")).agg(
        F.sum("e.sign").alias("open_deals"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("e.sign"))).alias("valued"),
        F.sum(F.col("value") * F.col("e.sign")).alias("open_value"),
        F.sum(F.col("won") * F.col("e.sign")).alias("won_deals"),
        F.sum(F.col("won_value") * F.col("e.sign")).alias("won_value"),
    )
    # Months are numbered in order; a stage keeps its totals until its next step.
    months = newest.select("month").distinct().withColumn("k", F.row_number().over(Window.orderBy("month")))
    stage = Window.partitionBy("stage_key").orderBy("k")
    numbered = steps.join(months, "month").checkpoint(eager=True)
    totals = ["open_deals", "valued", "open_value", "won_deals", "won_value"]
    running = numbered.select(
        "stage_key", "k", F.lead("k").over(stage).alias("next"),
        *(F.coalesce(F.sum(c).over(stage.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias(c) for c in totals),
    )
    last = months.agg(F.max("k")).scalar()
    every = running.filter("open_deals > 0").withColumn("k", F.explode(F.sequence("k", F.coalesce(F.col("next") - 1, last))))
    value = F.when(F.col("valued") > 0, F.col("open_value"))
    forecast = (value.cast("decimal(32,2)") * F.col("probability")).cast("decimal(38,6)")
    return every.join(months, "k").join(stages.select("stage_key", "probability"), "stage_key", "left").select(
        "month", "stage_key", F.col("open_deals").cast("bigint").alias("open_deals"),
        value.cast("decimal(38,2)").alias("open_value"), forecast.alias("forecast_value"),
        F.col("won_deals").cast("bigint").alias("won_deals"), F.col("won_value").cast("decimal(38,2)").alias("won_value"),
    )


def spend_spikes(marketing: DataFrame, window_days: int = 28, factor: int = 3) -> DataFrame:
    """Days on which a campaign spent more than ``factor`` times its mean over the days before.

    The baseline is the campaign's spend on those of the ``window_days`` calendar
    days before that have rows. Spend is summed up per day first, so even a
    campaign that never stops has one row per day in its window.
    """
    daily = marketing.filter("date IS NOT NULL AND cost IS NOT NULL").groupBy("channel", "campaign", "date").agg(
        F.sum("cost").cast("decimal(38,2)").alias("spend")
    )
    day = F.unix_date("date")
    before = Window.partitionBy("channel", "campaign").orderBy(day).rangeBetween(-window_days, -1)
    based = daily.withColumns({"baseline_days": F.count("spend").over(before), "total": F.sum("spend").over(before)})
    # Compared as products, so that nothing is rounded.
    higher = F.col("spend").cast("decimal(28,2)") * F.col("baseline_days") > F.col("total").cast("decimal(28,2)") * factor
    return based.filter((F.col("baseline_days") > 0) & higher).select(
        "date", "channel", "campaign", "spend", "baseline_days",
        (F.col("total").cast("double") / F.col("baseline_days")).alias("baseline_mean"),
    )
