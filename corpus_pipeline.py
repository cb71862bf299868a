"""From raw documents to training tokens.

``run(spark, folder)`` takes the documents of ``<folder>/documents.parquet``
through the stages below. Each stage is written before the next one reads it,
so a stage that fails can be run again from the files of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import bpe, line_dedup, mixing, ngram_join, queries, toxicity
from leadflow.llm.storage import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose learned toxicity is below one half."""
    model = queries.toxicity_model(docs, read(spark, folder, "labels"))
    return toxicity.score(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones already hold; n_chars follows the text."""
    cut = line_dedup.without_repeated_lines(docs)
    changed = cut.withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    )
    return changed.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The longest document of each group of similar documents; of equally long ones, that with the smallest id.

    The stage before left each repeated passage in one document only. That one is
    longer than its near copies without the passage, so the passage stays.
    ``doc_id`` names a document: rows that share it stay or go together.
    """
    groups = ngram_join.similar_documents(docs)
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    members = stored(groups.join(sizes, "doc_id").select("doc_id", "component_id", "size"), "similar_documents")
    longest = members.groupBy("component_id").agg(F.max(F.struct("size", -F.col("doc_id"))).alias("best"))
    kept = longest.select((-F.col("best.col2")).alias("kept"))
    others = members.join(kept, members["doc_id"] == kept["kept"], "left_anti").select("doc_id")
    return docs.join(stored(others, "dropped_documents"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them: rows repeat."""
    return mixing.mixed(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS, queries.MIX_SEED)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's packed token ids and their number."""
    tokens = bpe.encode(docs, queries.tokenizer_file())
    return tokens.select(
        "doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the documents that the stages keep."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
