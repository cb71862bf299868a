"""Periodic runs, token counts and phrase collocations against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadflow.llm import collocations, queries, repetition, token_counts

SHAPE = "doc_id long, text string, lang string, n_tokens string, runs int, collapsed int, rank int, copy string"
LONG = "long " * 30_000


def _docs(spark, texts):
    """Rows (id, text, lang); the other columns clash with the ones the operators make."""
    return spark.createDataFrame([(*t, "x", 1, 2, 3, "y") for t in texts], SHAPE)


ODD = [(1, None, "a"), (2, "", None), (None, "some words stand here today", "a"), (4, " \n\t\n ", "b"),
       (5, "same row", "b"), (5, "same row", "b"), (6, LONG, "a")]


def _runs(words):
    """Every maximal stretch by its smallest period, period by period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _repeating_texts(rng, n):
    for _ in range(n):
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.randrange(200))]
        for _ in range(rng.randrange(3) if words else 0):
            start, period = rng.randrange(len(words)), 1 + rng.randrange(50)
            for k in range(start + period, min(len(words), start + period * rng.randrange(2, 6))):
                words[k] = words[k - period]
        yield words


def test_runs_equal_those_found_period_by_period(spark):
    rng = random.Random(4)
    texts = list(_repeating_texts(rng, 400))
    rows = [(100 + k, rng.choice(["", " "]) + "\n\t".join(w), "a") for k, w in enumerate(texts)]
    got = repetition.without_repetition(_docs(spark, rows + ODD)).collect()
    assert len(got) == len(rows) + len(ODD) and got[0].n_tokens == "x" and got[0].rank == 3
    by_id = defaultdict(list)
    for r in got:
        by_id[r.doc_id].append(r)
    for k, words in enumerate(texts):
        runs, keep = _runs(words), [True] * len(words)
        for start, period, length in runs:
            keep[start + period : start + length] = [False] * (length - period)
        (row,) = by_id[100 + k]
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for w, stays in zip(words, keep, strict=True) if stays)
    assert [tuple(r) for r in by_id[6][0].runs] == [(0, 1, 30_000)] and by_id[6][0].collapsed == "long"
    assert [r.collapsed for k in (1, 2, None, 4, 5) for r in by_id[k]] == [
        "", "", "some words stand here today", "", "same row", "same row"
    ]


def test_run_digests_name_the_longest_run(spark):
    text = "a b c d e f " * 2 + "x " + "p q r s t u v w " * 2
    docs = _docs(spark, [(1, text, "a"), (2, "a b", "a")])
    rows = {r.doc_id: r for r in queries.repetition_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 13, 16, 8, 2000) and tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_token_counts_equal_the_library(spark):
    rng = random.Random(5)
    path = queries.tokenizer_file("byte_bpe_50k.json")
    alphabet = "ab eE'st\n .,1<|>é中あ\U0001F600١"
    texts = ["a" * 5001, "aaaa aaa aa  a", "<|endoftext|>x<|endoftext|", "  \n\n  a \t b", "don't WE'LL 's", "中文" * 50]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(500)]
    rows = ODD + [(100 + k, t, "a") for k, t in enumerate(texts)]
    got = token_counts.with_token_counts(_docs(spark, rows), path).select("text", "n_tokens", "rank").collect()
    library = Tokenizer.from_file(os.fspath(path))
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in rows]
    assert sorted((r.text or "", r.n_tokens) for r in got) == sorted((t or "", n) for (_, t, _), n in zip(rows, want, strict=True))


def _phrases(docs, least, first):
    """The ranking by counting every phrase in dictionaries."""
    found, sizes = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    out = []
    for lang, counts in found.items():
        often = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        covered = Counter()
        for p, n in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                covered[part] = max(covered[part], n)
        rows = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, k, p.decode(), -a, left, right, sizes[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


def test_collocations_equal_counting_every_phrase(spark, monkeypatch):
    rng = random.Random(6)
    names = ["New York", "in spite of", "as well as the", "é à", "x"]
    rows = list(ODD[:-1])
    for k in range(300):
        words = [rng.choice(names) if rng.random() < 0.3 else rng.choice("abcdefgh") for _ in range(rng.randrange(40))]
        rows.append((100 + k, "".join(w + rng.choice([" ", " ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "en", "fr", None])))
    want = _phrases(rows, 8, 25)
    assert len(want) > 60
    docs = _docs(spark, rows)
    assert sorted(map(tuple, collocations.collocations(docs, least=8, first=25).collect())) == want
    monkeypatch.setattr(collocations, "PHRASES_TOGETHER", 40)  # several tries for each length
    assert sorted(map(tuple, collocations.collocations(docs, least=8, first=25).collect())) == want


def test_a_repeated_word_overlaps_itself(spark):
    rows = collocations.collocations(_docs(spark, [ODD[-1]]), longest=2).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "long long", 29_999, 30_000, 30_000, 30_000, 999_966)]


def test_tables_without_rows_or_words(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    for rows in ([], ODD[:2]):
        docs = _docs(spark, rows)
        assert collocations.collocations(docs).collect() == []
        assert {r.n_tokens for r in token_counts.with_token_counts(docs, path).collect()} <= {0}
        assert {r.collapsed for r in repetition.without_repetition(docs).collect()} <= {""}


def test_chunks_stay_small_and_lose_nothing(monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_TOGETHER", 400_000)
    # Made-up sentences; a task that reads or writes chunks holds many at once.
    texts = [" ".join(f"w{(k * 7 + i) % 997} common." if i % 9 == 8 else f"w{(k * 7 + i) % 997}" for i in range(20_000)) for k in range(12)]
    batch = pa.record_batch([pa.array(["en", "de"] * 6), pa.array(texts)], names=["lang", "text"])
    rows = [row for chunk in collocations._chunks(iter([batch])) for row in chunk.to_pylist()]
    assert max(len(row["codes"]) for row in rows) <= 8 * (collocations.WORDS_TOGETHER + 11)
    assert all(row["codes"][-8:] == bytes(8) for row in rows)
    for lang, own in (("en", texts[::2]), ("de", texts[1::2])):
        found = Counter()
        for row in rows:
            if row["lang"] == lang:
                found.update({v["word"]: v["n"] for v in row["vocabulary"]})
        assert found == Counter(" ".join(own).replace(".", "").split())


def test_counted_pairs_are_packed_closely_and_add_up():
    rng = np.random.default_rng(5)
    dealt = collocations.PairParts(letters=50_000, parts=40)
    tasks, want = [], Counter()
    for _ in range(2):
        pairs = np.unique(rng.integers(0, 50_000, 200_000) << 32 | rng.zipf(1.3, 200_000) % 50_000)
        counts = rng.integers(1, 4, len(pairs))
        want.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
        tasks.append(dealt.pack(pairs >> 32, pairs & 0xFFFFFFFF, counts))
        sent = b"".join(value.as_py() for name in ("pairs", "counts") for value in tasks[-1].column(name))
        assert len(pa.compress(sent, "lz4", asbytes=True)) < 6 * len(pairs)
    rows, got = pa.Table.from_batches(tasks), {}
    for part in range(40):
        found, letters, sums = dealt.total(rows.filter(pc.equal(rows["part"], part)), least=4)
        got |= dict(zip((found << 32 | letters).tolist(), sums.tolist(), strict=True))
    assert got == {pair: n for pair, n in want.items() if n >= 4}
