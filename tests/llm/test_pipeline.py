"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_a_repeated_passage_stays_in_a_document_that_is_kept(spark):
    rng = random.Random(3)
    passage, other, lines = _words(rng, 40), _words(rng, 60), [_words(rng, 60) for _ in range(10)]
    # A near copy: no line is the same, nearly all words are.
    near = [f"{line[:180]}{_words(rng, 1)}{line[185:]}" for line in lines]
    texts = {1: "\n".join(lines), 2: "\n".join([*near, passage]), 3: f"{other}\n{passage}", 4: None, 5: "", 6: "short text"}
    docs = spark.createDataFrame([(k, t, "en", "a", len(t or "")) for k, t in texts.items()], SHAPE)
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    kept = corpus_pipeline.keep_one_of_similar(spark, cut, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert {3, 4, 5, 6} <= found.keys() and 1 not in found and 2 in found
    assert sum(passage in (t or "") for t in found.values()) == 1
