"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest

from leadflow.llm import bpe, licenses, line_dedup, mixing, ngram_join, pii, topk, toxicity, vector_dedup, warc

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Columns named like the ones the operators make must do no harm.
SHAPE = "doc_id long, text string, source string, row string, repeats int, toxicity string, component int"


def _docs(spark, texts):
    """Rows (id, text, source) with clashing extra columns."""
    return spark.createDataFrame([(*t, "x", 1, "y", 2) for t in texts], SHAPE)


ODD = [(1, None, "a"), (2, "", None), (None, "some words stand here today", "a"), (4, " \n\t\n ", "b"),
       (5, "same row", "b"), (5, "same row", "b"), (6, "long " * 30_000, "a")]


def _words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(1)
    passage = [" ".join(_words(rng, 12)) for _ in range(30)]
    rows = [(k, "\n".join([f"head {k}", f"next {k}", *passage, f"tail {k}"]), "s") for k in (13, 11, 12)]
    rows += [(9, "only\nclean\nlines\nhere", "s"), *ODD]
    got = line_dedup.without_repeated_lines(_docs(spark, rows)).collect()
    assert len(got) == len(rows)
    text = {r.doc_id: r.text for r in got}
    assert text[11] == rows[1][1] and text[9] == rows[3][1] and text[6] == "long " * 30_000
    assert all(text[k] == f"head {k}\nnext {k}\ntail {k}" for k in (12, 13))


def test_short_and_shifted_passages_go_whole(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(_words(rng, 30)) for _ in range(4))
    rows = [
        (1, f"a\n{one}\n{two}\nb", "s"), (2, f"{one}  \n\n{two}", "s"), (3, f"c\nd\n{one}\n{two}\n\ne\n", "s"),
        (4, f"{three}\nf\n{three}\ng", "s"), (5, f"h\n{two}\n{three}", "s"), (6, f"{four}\n{four}\n{four}\ni", "s"),
        (None, f"j\n{four}\nk", "s"), (None, f"l\n{four}\nk", "s"),
    ]
    got = line_dedup.without_repeated_lines(_docs(spark, rows)).collect()
    text = {r.doc_id: r.text for r in got if r.doc_id}
    assert (text[1], text[2], text[3]) == (rows[0][1], "", "c\nd\ne\n")
    assert (text[4], text[5]) == (rows[3][1], rows[4][1]), "single lines stay"
    assert text[6] == f"{four}\ni", "each line stays at its first place"
    assert sorted(r.removed_lines for r in got if r.doc_id is None) == [0, 2]


def test_short_repeats_stay_however_often_they_follow_each_other(spark):
    rng = random.Random(9)
    common = [" ".join(_words(rng, 4)) for _ in range(12)]
    rows = [(k, f"    }}\n}}\nown {k}\n{common[k]}\n{common[k + 1]}\n", "s") for k in range(11)]
    rows.append((20, "\n".join(common), "s"))  # each pair of lines is known, the whole is not
    got = line_dedup.without_repeated_lines(_docs(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {k: t for k, t, _ in rows}


def test_long_paragraphs_go_without_a_repeated_neighbour(spark):
    rng = random.Random(10)
    long, other = (" ".join(_words(rng, 51)) for _ in range(2))
    han = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(110))
    rows = [(1, f"a\n{long}\nb", "s"), (2, f"c\n{long}\nd", "s"), (3, long, "s"), (4, other, "s"), (5, other, "s"),
            (6, han, "s"), (7, f"e\n{han}", "s"), (8, f"f\n{other}\nshort end", "s"), (9, f"{other}\nshort end\ng", "s")]
    text = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(_docs(spark, rows)).collect()}
    assert [text[k] for k in range(1, 10)] == [rows[0][1], "c\nd", "", other, "", han, "e", "f\nshort end", "g"]


def test_personal_data_matches_plain_regular_expressions(spark):
    # Made-up addresses and numbers.
    texts = [
        "écrivez à a.b@c.example_x@d.example ou +1 (555) 010-2030, 10.0.0.256 10.0.0.1.7",
        "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "bank GB82 WEST 1234 5698 7654 32 ssn 123-45-6789 or 123-45-6789",
        "a" * 50_000 + "@", "1" * 50_000, "x@" + "a." * 20_000 + "b", "",
    ]
    got = pii.with_personal_data(_docs(spark, [*((k, t, "s") for k, t in enumerate(texts, 100)), *ODD])).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in got}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [s[1:] for s in spans[100] if s[0] == "email"] == [m.span() for m in email.finditer(texts[0])]
    assert [texts[0][a:b] for k, a, b in spans[100] if k != "email"] == ["10.0.0.1", "+1 (555) 010-2030"]
    assert [texts[1][a:b] for _, a, b in spans[101]] == ["4111 1111 1111 1111"]
    assert [(k, texts[2][a:b]) for k, a, b in spans[102] if k in ("iban", "ssn")] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert len(spans[105]) == 1 and not spans[103] and not spans[1]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers in made-up sentences.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR1420041010050500013M02606"]
    behind = [" BIC COBADEFF", " Please pay", " Amount 5", " 2024", ".", " DE89 3704 0044 0532 0130 00", ""]
    texts = [f"To {n}{b}" for n in numbers for b in behind] + ["To DE89 3704 0044 0532 0130 01 Please", "To DE89 3704 0044 0532 0130 007"]
    got = pii.with_personal_data(_docs(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r in got}
    second = "DE89 3704 0044 0532 0130 00"
    assert [found[k] for k in range(len(texts))] == [
        [n, second] if b.strip() == second else [n] for n in numbers for b in behind] + [[], []]


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(TOKENIZER)
    texts = ["It's WE'LL <|endoftext|>x", "ΟΔΟΣ. İstanbul ﬁne é", "aaaaaaaaaaaaaaaaaaaaaaaa", "՘ \U0001f600‍", *(t[1] for t in ODD)]
    docs = _docs(spark, [(k, t, "s") for k, t in enumerate(texts)])
    tokens = bpe.encode(docs, TOKENIZER, check=True)
    assert "row" in tokens.columns
    for r in bpe.decode(tokens.withColumnRenamed("decoded", "first"), TOKENIZER).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.first == r.decoded == reference.decode(ids, skip_special_tokens=False)


def test_archives_round_trip_and_repeat(spark, tmp_path):
    pages = [(k, f"http://x.example/{k}", f"<p>{k % 4}</p>" * 50) for k in range(40)] + [(50, None, None), (51, "a\r\nb", ""), (None, "u", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    one = warc.write_archives(df, f"{tmp_path}/one", shard_bytes=4000, file_bytes=600)
    two = warc.write_archives(df.repartition(5), f"{tmp_path}/two", shard_bytes=4000, file_bytes=600)
    assert one.count() > 3 and one.exceptAll(two).isEmpty()
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/one").collect()}
    latest = {h or "": i for i, _, h in pages}
    assert len(got) == len(pages)
    for i, _, html in pages:
        data, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == (None if latest[html or ""] == i else latest[html or ""])
        assert r.payload == (data if r.refers_to is None else None)


def test_mix_fills_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", None])) for k in range(2000)] + ODD[:6]
    docs = _docs(spark, rows)
    mix = mixing.mixed(docs, (3.0, 1.0, 2.0), seed=4)
    assert mix.columns == docs.columns and mix.exceptAll(mixing.mixed(docs.repartition(7), (3.0, 1.0, 2.0), seed=4)).isEmpty()
    size, taken = {}, {}
    for _, t, s in rows:
        size[s] = size.get(s, 0) + len((t or "").split())
    for r in mix.collect():
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    weight, level = {"a": 3, "b": 1, None: 2}, 0.0
    for _ in range(9):  # the water level, by repetition
        full = [s for s in size if 2 * size[s] <= level * weight[s]]
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in full)) / max(1, sum(weight[s] for s in size if s not in full))
    for s in size:
        assert taken[s] == pytest.approx(min(2 * size[s], level * weight[s]), rel=0.02)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in np.round(rng.standard_normal(4), 1)]) for k in range(300)] + [(300 + k, [0.5] * 4) for k in range(30)]
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 4), (903, []), (5, vectors[5][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in topk.top_products(df, df.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    assert got == {
        q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
        for q in whole if q % 10 == 0
    }


def test_near_duplicate_vectors_and_their_links(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = [(k, base[k % 60] + rng.standard_normal(16) * 0.05, k % 60 % 3) for k in range(300)]
    rows = [(k, [float(x) for x in v], label) for k, v, label in rows] + [(400, [float(x) for x in base[0]], None)]
    rows += [(500 + k, rows[0][1], 0) for k in range(20)] + [(600, None, 1), (601, [0.0] * 16, 1), (602, [None] * 16, 1)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    ok = [r for r in rows if r[2] is not None and r[1] and r[1][0]]
    unit = np.array([r[1] for r in ok]) / np.linalg.norm([r[1] for r in ok], axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in ok])[:, None] == np.array([r[2] for r in ok]))
    expected = near.sum(1) - 1
    assert len(got) == len(rows) and sum(got[r[0]].n_links for r in ok) >= 0.99 * expected.sum()
    assert all(got[r[0]].n_links <= n for r, n in zip(ok, expected, strict=True))
    assert all(got[k].n_links == 0 and got[k].kept for k in (400, 600, 601, 602))


@pytest.mark.parametrize("pairs", [1000, 5000])
def test_near_vectors_are_found_where_all_share_a_direction(spark, pairs):
    rng = np.random.default_rng(8)
    shared = np.full(64, (0.7 / 64) ** 0.5)
    base = shared + rng.standard_normal((pairs, 64)) * (0.3 / 64) ** 0.5
    unit = np.concatenate([base, base + rng.standard_normal((pairs, 64)) * (0.12 / 64) ** 0.5])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    assert 0.6 < np.mean(unit[:500] @ unit[500:1000].T) < 0.75
    near = sum(int((unit[k : k + 1000] @ unit.T >= 0.93).sum()) for k in range(0, len(unit), 1000)) - len(unit)
    frame = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(unit)], "vec_id long, embedding array<double>, label string")
    found = vector_dedup.near_duplicates(frame).agg({"n_links": "sum"}).first()[0]
    assert near > pairs and 0.98 * near <= found <= near


def test_license_places_and_expressions(spark):
    assert licenses.postfix("MIT OR (Apache-2.0 AND GPL-2.0 WITH x) */") == ["mit", "apache-2.0", "gpl-2.0", "x", "with", "and", "or"]
    assert licenses.evaluate("GPL-2.0 AND MIT")[1] == 0.3 and licenses.evaluate("GPL-2.0 OR MIT OR")[1] == 1.0
    assert licenses.evaluate(") ( and")[1] is None
    text = "Under the MIT-License, mit license mit  license; é # SPDX-License-Identifier: BSD-3-Clause OR ISC\nAll"
    got = {r.doc_id: r for r in licenses.licenses(_docs(spark, [(100, text, "s"), *ODD])).collect()}
    r = got[100]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (18, 3, 2, 6, ["mit"])
    assert r.labels == ["bsd-3-clause", "isc", "mit"] and got[1].first_word is None and got[1].score == 0


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(5)
    base = [_words(rng, 60) for _ in range(12)]
    rows = [(0, "One two", "s"), (1, "one TWO", "s")]
    for k in range(2, 150):
        words = list(base[k % 12])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = "new"
        rows.append((k, " ".join(words), "s"))
    every = [*rows, *((i and i + 1000, t, s) for i, t, s in ODD)]
    sets = {}
    for i, t, _ in every:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets if i is not None}
    for a in sorted(part):
        for b in part:
            if a < b and part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    got = ngram_join.similar_documents(_docs(spark, every)).collect()
    assert len(got) == len(every)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), part.get(i)) for i, s in sets.items()}


def test_spans_of_a_text_with_many_matches(spark):
    # Made-up numbers and addresses; more of each than are gathered together.
    rng = random.Random(12)
    parts = [f"+1 555 010 {rng.randrange(10_000):04d}" if rng.random() < 0.5 else f"é{k}@mail{k}.example.org" for k in range(1500)]
    text = "".join(part + rng.choice([", ", "; ", "\n"]) for part in parts)
    (row,) = pii.with_personal_data(_docs(spark, [(1, text, "s")])).select("personal_data").collect()
    patterns = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]"))
    want = [(kind, m.start(), m.end()) for kind, pattern in patterns for m in re.finditer(pattern, text)]
    assert len(want) == 1500
    assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in ("email", "phone")] == want


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up words.
    rng = random.Random(6)
    rows = [(k, " ".join(_words(rng, 30) + (["you", "grobble"] if k % 4 == 0 else ["you"])), "s") for k in range(400)]
    docs = _docs(spark, [*rows, *((i and i + 1000, t, s) for i, t, s in ODD)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(1, None), (None, 1)], "doc_id long, label int")
    scores = {r.doc_id: float(r.toxicity) for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400)) and scores[1001] < 0.5
    assert toxicity.fit(docs, labels.limit(0)).score(np.array([3])) < 0.01


def test_toxicity_keeps_the_share_of_toxic_labels_when_rows_are_bounded(spark):
    # Made-up words that tell nothing: the score is the share of the toxic label.
    docs = _docs(spark, [(k, "plain words only", "s") for k in range(1000)])
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(1000)], "doc_id long, label int")
    present = toxicity.terms("plain words only")
    whole, bounded = (toxicity.fit(docs, labels, max_rows=n).score(present) for n in (1000, 100))
    assert whole == pytest.approx(0.1, abs=0.05) and bounded == pytest.approx(0.1, abs=0.05)


def test_empty_tables(spark, tmp_path):
    docs = _docs(spark, [(1, "a", "s")]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    for df in (
        line_dedup.without_repeated_lines(docs), pii.with_personal_data(docs), bpe.encode(docs, TOKENIZER),
        mixing.mixed(docs, (1.0,)), topk.top_products(vectors, vectors), vector_dedup.near_duplicates(vectors),
        licenses.licenses(docs), ngram_join.similar_documents(docs), warc.read_archives(spark, f"{tmp_path}/none"),
    ):
        assert df.count() == 0
