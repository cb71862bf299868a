"""Mixing the sources of a corpus in given proportions.

Weights say how much of the mix each source should make up. A small source
could only fill its share by being repeated over and over, so no source is
taken more than ``max_epochs`` times: what it cannot fill goes to the others in
proportion to their weights, again and again until no source is above its cap
(capped water-filling). A source that is due, say, 1.3 times gives every
document once and a seeded choice of documents, worth 0.3 of its words, again.

The source table has one row per source; everything per document happens in
plain aggregates and one join, which Spark broadcasts if the stored source
table is small and can split by source otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.storage import stored

#: Documents are dealt to so many bins per source by a hash; whole bins are taken again.
BINS = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than the space and U+0009-U+000D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: ``weights`` in turn over the sources by code point, NULL last.

    ``sources`` has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.lit([float(w) for w in weights])[turn])


def water_filled(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): ``share`` of all
    sizes by weight, none above ``max_epochs`` times its source's size.

    Each pass sends only a few sums to the driver. If all sources together
    cannot fill the share, each gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, full = 0.0, -1
    while True:
        at_cap = cap <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum("source_size").alias("all"), F.count_if(at_cap).alias("full"),
            F.sum(F.when(at_cap, cap).otherwise(0.0)).alias("held"), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if sums.full == full or not sums.free:
            break
        full, level = sums.full, (share * sums["all"] - sums.held) / sums.free
    level = level if sums.free else float("inf")
    return sources.withColumn("target", F.least(cap, F.when(cap > 0, F.col("weight") * F.lit(level)).otherwise(0.0)))


def _bin(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BINS))


def plan_mix(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int) -> DataFrame:
    """One row per source of ``sized`` (doc_id, source, size): source, source_size,
    target, ``whole`` repetitions and ``again``, the number of bins taken once more."""
    bins = stored(
        sized.groupBy("source", _bin("doc_id", seed).alias("bin")).agg(F.sum("size").alias("size")), "mix_bins"
    )
    sources = stored(
        cycled_weights(bins.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix_sources"
    )
    targets = water_filled(sources, share, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    running = Window.partitionBy("source").orderBy("bin")
    filled = bins.withColumn("filled", F.sum("size").over(running)).withColumnRenamed("source", "_source")
    near = F.struct(F.abs(F.col("filled") - F.col("rest")).alias("off"), (F.col("bin") + 1).alias("again"))
    cut = (
        targets.withColumn("rest", rest)
        .join(filled, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("source", "source_size", "target", "whole", "rest").agg(F.min(near).alias("near"))
    )
    again = F.when(F.col("near.off") < F.col("rest"), F.col("near.again")).otherwise(0)
    return stored(cut.select("source", "source_size", "target", "whole", again.alias("again")), "mix_plan")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Rows of ``docs`` as ``row``, beside ``source_size``, ``target`` and ``times``,
    how often the mix takes the row."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    times = F.col("whole") + (_bin(f"row.{id_col}", seed) < F.col("again")).cast("int")
    return rows.join(plan, F.col("row")[source_col].eqNullSafe(F.col("source"))).select(
        "row", "source_size", "target", times.cast("int").alias("times")
    )


def mixed(
    docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: float = 2, seed: int = 11
) -> DataFrame:
    """The mix itself: the rows of ``docs`` (doc_id, source, text and others), each as
    often as the mix takes it.

    Runs with the same seed agree. A NULL source is a source; NULL and empty
    texts have no words, so they cost nothing and follow their source. Rows with
    one id are taken together.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    taken = repetitions(docs, plan_mix(sized, weights, share, max_epochs, seed), seed)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
