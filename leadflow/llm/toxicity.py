"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into buckets. The
model is a bias, a weight per bucket and, per pair of buckets, the inner
product of two short learned vectors, so it can tell an insult beside the
mention of a group from either of them alone, which added weights cannot.

Only the fit is bounded: at most ``max_rows`` labelled texts per class, chosen
by a hash of their ids, teach the model, and it uses the ``n_terms`` buckets
whose presence tells most about the label. The bias is corrected for the share
of each class that was chosen, so scores do not drift with the number of labels.
Every text is then scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.llm.storage import stored

BUCKETS = 1 << 22
#: Word beginnings of these lengths are terms too, so inflected forms share weight.
STEMS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of ``text``; none for NULL."""
    found = set(_WORD.findall(text.lower())) if text else set()
    found |= {f"{w[:n]}-" for w in found for n in STEMS if len(w) > n}
    return np.fromiter((xxhash.xxh32_intdigest(t) % BUCKETS for t in found), np.int64, len(found))


@dataclass
class FactorizationMachine:
    """A fitted model: ``buckets`` (sorted), their weights and vectors, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, present: np.ndarray) -> float:
        """The probability of the toxic label for a text with these buckets."""
        at = np.searchsorted(self.buckets, present)
        at[at == len(self.buckets)] = 0
        at = np.unique(at[self.buckets[at] == present]) if len(self.buckets) else at[:0]
        vectors = self.vectors[at]
        pairs = 0.5 * float((vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())
        margin = self.bias + float(self.weights[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds few texts at once."""
    return (b.slice(k, rows) for b in batches for k in range(0, len(b), rows))


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        found = [np.unique(terms(t.as_py())) for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["label", "terms"])


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, n_terms: int = 256, factors: int = 4, seed: int = 17
) -> FactorizationMachine:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names.

    Labels other than 0 and 1 are ignored. With one class only, or none, the
    model gives every text that class's label as its score (0 without any).
    """
    # Imported here, as the workers that only score have no use for it.
    from pyspark.ml.classification import FMClassifier
    from pyspark.ml.functions import array_to_vector

    known = stored(
        labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "label").distinct(), "toxicity_labels"
    )
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    toxic_ids, clean_ids = (
        known.filter(F.col("label") == k).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows) for k in (1, 0)
    )
    chosen = stored(toxic_ids.unionAll(clean_ids), "toxicity_sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * max_rows ids at most
    rows = stored(
        texts.select(F.col("label").cast("int"), "text").mapInArrow(_labelled_terms, "label int, terms array<long>"),
        "toxicity_terms",
    )
    classes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        bias = 500.0 if classes.get(1) else -500.0
        return FactorizationMachine(np.empty(0, np.int64), np.empty(0), np.empty((0, factors)), bias)

    toxic, clean = classes[1], classes[0]
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    # The log odds, less two standard deviations: rare or barely telling terms fall behind.
    tells = F.abs(F.log(a * (clean + 1) / (b * (toxic + 1)))) - 2 * F.sqrt(1 / a + 1 / b)
    top = (
        rows.select("label", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .filter("toxic + clean >= 3")
        .orderBy(tells.desc(), "term").limit(n_terms)
    )
    buckets = np.array(sorted(r.term for r in top.select("term").collect()), np.int64)
    used = F.lit([int(x) for x in buckets])
    features = rows.select(
        F.col("label").cast("double"),
        array_to_vector(F.transform(used, lambda t: F.array_contains("terms", t).cast("double"))).alias("features"),
    ).persist()
    learner = FMClassifier(factorSize=factors, maxIter=60, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=seed)
    model = learner.fit(features)
    features.unpersist()
    # A class of which a smaller share was chosen is rarer in the sample than among all labels.
    shares = {k: min(1.0, max_rows / n) for k, n in totals.items()}
    bias = float(model.intercept) - float(np.log(shares[1] / shares[0]))
    return FactorizationMachine(buckets, model.linear.toArray(), model.factors.toArray(), bias)


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``; NULL and empty texts get the bias alone.

    An input column named ``toxicity`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "toxicity"]
    shape = T.StructType([*(docs.schema[c] for c in others), T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sliced(batches):
            scores = [shared.value.score(terms(t.as_py())) for t in part.column(others.index(text_col))]
            yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], names=shape.names)

    return docs.select(*others).mapInArrow(run, shape)
