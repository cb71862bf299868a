"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
walk over a text's words. The expression behind a tag, such as ``MIT OR
(Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)``, is put in postfix
order by a shunting-yard parser and evaluated: of alternatives (or) the freest
counts, of joint terms (and) the strictest, and an exception (with) loosens the
licence it follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence outright.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, most of them sentences that stand in the licences themselves.
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: How freely a text under the licence may be reused, by the beginning of its identifier.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "apache": 0.9, "cc-by-nc": 0.1, "cc-by-sa": 0.4, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "proprietary": 0.0,
}
_UNKNOWN = 0.2
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_EXPRESSION = re.compile(r"spdx-license-identifier[^\S\r\n]*:([^\r\n]*)", re.IGNORECASE)
_BINDS = {"or": 1, "and": 2, "with": 3}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def postfix(expression: str) -> list[str]:
    """The identifiers and operators of a licence expression in postfix order.

    Reads as far as the text is an expression, so a comment's end or a sentence
    behind it does no harm; brackets that do not match are ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[a-z0-9.+-]+|\S", expression.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if waiting:
                waiting.pop()
        elif token in _BINDS and not operand_next:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and re.match(r"[a-z0-9]", token) and token not in _BINDS:
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # an operator that nothing follows
    return out + [x for x in reversed(waiting) if x != "("]


def freedom(identifier: str) -> float:
    """How freely text under a licence may be reused, 0 to 1."""
    return next((v for k, v in FREEDOM.items() if identifier.startswith(k)), _UNKNOWN)


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """The licences an expression names and its freedom; None if it names none."""
    stack: list[float] = []
    names: set[str] = set()
    order = postfix(expression)
    for token in order:
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.2)}[token])
        else:
            names.add(token)
            stack.append(freedom(token))
    exceptions = {order[k - 1] for k, x in enumerate(order) if x == "with"}
    return names - exceptions, stack[-1] if stack else None


def scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """What ``licenses`` returns for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = b" " + b" ".join(raw) + b" "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(joined.decode("latin-1"))]
    phrases = BASE_PHRASES | MORE_PHRASES
    labels, scores, places = {phrases[p] for _, p in hits if p != TAG}, [], []
    scores += [freedom(x) for x in labels]
    if hits:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        places = [int(np.searchsorted(gaps, at)) for at, p in hits if p in BASE_PHRASES]
    if any(p == TAG for _, p in hits):
        for expression in _EXPRESSION.findall(text or ""):
            names, score = evaluate(expression)
            labels |= names
            scores += [score] if score is not None else []
    return {
        "n_words": len(raw), "n_base": len(places), "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted({BASE_PHRASES[p] for _, p in hits if p in BASE_PHRASES}),
        "labels": sorted(labels), "score": min(scores, default=0.0),
    }


_FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"
)


def licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the number of words, the places (counted in words from 0)
    of the phrases that name a licence outright, the licences found and a score.

    The score is the freedom of the strictest licence found, 0 where none is.
    NULL and empty texts have no words. Rows may repeat.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = pa.RecordBatch.from_pylist([scan(t.as_py(), automaton) for t in batch.column(1)], schema=shape)
            yield pa.record_batch([batch.column(0), *rows.columns], names=["id", *shape.names])

    texts = pa.list_(pa.string())
    shape = pa.schema(
        [*((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
         ("base_labels", texts), ("labels", texts), ("score", pa.float64())]
    )
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {id_type}, {_FOUND}")
    return found.withColumnRenamed("id", id_col)
