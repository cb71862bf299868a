"""The corpus operations over a folder of tables: each takes (spark, folder).

The operators return texts, ids and files; these queries reduce them to one row
per document or vector with counts and digests, which are easy to compare
between runs and with other tools.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    bpe,
    collocations,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    pii,
    repetition,
    token_counts,
    topk,
    toxicity,
    vector_dedup,
    warc,
)
from leadflow.llm.storage import read, stored
from leadflow.session import fresh_dir

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MIX_EPOCHS = 2.0
MIX_SEED = 11
#: Tokens that fit into a model's context.
TOKEN_LIMIT = 1024


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names; by default the word-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that never teaches a model."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold: doc_id, text, removed_lines."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_file(), check=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at set weights takes."""
    sized = stored(
        read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes"
    )
    plan = mixing.plan_mix(sized, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS, MIX_SEED)
    return mixing.repetitions(sized, plan, MIX_SEED).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("times")).alias("taken")
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return ngram_join.similar_documents(read(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Fitted on the labelled documents that are not held out."""
    known = labels.filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(docs, known)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned toxicity score for every document, and whether it was held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    scored = toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans as kind:start:end."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs).select("doc_id", F.col("personal_data").alias("all"))
    base = F.filter("all", lambda s: s["kind"].isin([k.name for k in pii.KINDS]))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k.name) for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("all")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions in every document, with a score for how freely it may be reused."""
    found = licenses.licenses(read(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_products(vectors, vectors.filter("vec_id % 50 = 0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors among those with one label."""
    return vector_dedup.near_duplicates(read(spark, folder, "embeddings"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back: size, digest and kind of each record."""
    archives = fresh_dir(spark, "corpus", "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the longest one, and digests of all runs and of the text without them."""
    found = repetition.without_repetition(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    top = found.withColumn("top", F.struct(best["length"].alias("length"), (-best["col2"]).alias("start"), (-best["col3"]).alias("period")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, the phrases whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"))
