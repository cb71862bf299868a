"""Removal of passages that occur elsewhere in the corpus.

A passage is a run of whole lines with at least ``LEAST_WORDS`` words: many short
lines, or one long paragraph. From every line on, and up to every line, the
shortest such run is a chunk, and its hash is compared with those of all others.
Content alone sets the boundaries, so lines added or removed around a passage
shift none of them, and its chunks together cover it from its first line to its
last. The lines of a chunk are removed once they equal, byte for byte, those at
the first place of the chunk (by id, then position). Shorter repeats, such as
closing brackets or a greeting, are part of clean documents and always stay, and
so does a repeated part of a line whose rest is new.

The chunks are found and matched as numbers; only the texts of repeated chunks
are moved for the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import stored

#: Words of the shortest passage that is removed.
LEAST_WORDS = 31
_BLANK = " \t\r\n"
# Scripts without spaces: two Han or kana characters, or five of South-East Asia, count as a word.
_HAN, _ASIA = r"\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF", r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
_WORD = rf"[^\s{_HAN}{_ASIA}]++|[{_HAN}]{{1,2}}+|[{_ASIA}]{{1,5}}+"


def _lines(text: Column) -> Column:
    """The lines with their line ends; blank lines belong to the line before them."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?=[^\S\n]*+\S)", -1)


def _bare(line: Column) -> Column:
    return F.rtrim(line, F.lit(_BLANK))


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc"].eqNullSafe(right["doc"]) & (left["copy"] == right["copy"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, copy, lines); ``copy`` tells texts with one id apart."""
    return docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("copy"), _lines(F.col(text_col)).alias("lines")
    )


def _reach(words: Column) -> Column:
    """How many of the first numbers add up to ``LEAST_WORDS``; 0 if all of them do not."""
    enough = LEAST_WORDS << 8  # the sum stands above the lowest eight bits, the count in them
    packed = F.aggregate(words, F.lit(0).cast("long"), lambda s, w: F.when(s < enough, s + w * 256 + 1).otherwise(s))
    return F.when(packed >= enough, packed % 256).otherwise(0).cast("int")


def _chunks(line: Column) -> Column:
    """(at, n, roll) of every chunk, from the hashes and numbers of words of a text's lines."""
    hashes, words, most = line["hashes"], line["words"], F.lit(LEAST_WORDS)

    def onward(w: Column, i: Column) -> Column:
        # Blank lines before the text belong to no passage.
        return F.struct(i.alias("at"), F.when(w > 0, _reach(F.slice(words, i + 1, most))).otherwise(0).alias("n"))

    def backward(w: Column, i: Column) -> Column:
        n = _reach(F.reverse(F.slice(words, F.greatest(i + 2 - most, F.lit(1)), F.least(i + 1, most))))
        return F.struct((i + 1 - n).alias("at"), n.alias("n"))

    places = F.array_distinct(F.concat(F.transform(words, onward), F.transform(words, backward)))
    return F.transform(
        F.filter(places, lambda c: c["n"] > 0),
        lambda c: F.struct(c["at"].alias("at"), c["n"].alias("n"), F.xxhash64(F.slice(hashes, c["at"] + 1, c["n"])).alias("roll")),
    )


def windows(texts: DataFrame) -> DataFrame:
    """(doc, copy, at, n, roll): the hash of the ``n`` lines from line ``at`` on, for every chunk."""
    line = F.struct(
        F.transform("lines", lambda x: F.xxhash64(_bare(x))).alias("hashes"),
        F.transform("lines", lambda x: F.regexp_count(x, F.lit(_WORD)).cast("long")).alias("words"),
    )
    # As an argument the arrays are made once; as columns the optimizer may put them inside the loops.
    return texts.select("doc", "copy", F.inline(F.flatten(F.transform(F.array(line), _chunks))))


def _covering(found: Column) -> Column:
    """Of a text's repeated chunks, sorted by place, as many as cover all their lines."""

    def needed(w: Column, k: Column) -> Column:
        before, after = found[F.greatest(k - 1, F.lit(0))], found[F.least(k + 1, F.size(found) - 1)]
        return (k % 2 == 0) | (k == F.size(found) - 1) | (after["at"] > before["at"] + before["n"])

    return F.filter(found, needed)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, copy, repeats): the line indexes of each text that lie in a repeated chunk."""
    texts = _texts(docs, id_col, text_col)
    every = stored(windows(texts), "line_windows")
    again = stored(every.groupBy("roll").agg(F.count("*").alias("c")).filter("c > 1").select("roll"), "repeated_windows")
    # The hints keep one plan for every size of the corpus.
    found = stored(every.join(again.hint("merge"), "roll"), "window_places")
    place = F.struct("doc", "copy", "at", "n")
    first = stored(found.groupBy("roll").agg(F.min(place).alias("first")), "first_places")
    later = found.join(first.hint("merge"), "roll").filter(place != F.col("first"))
    chunks = later.groupBy("doc", "copy").agg(F.sort_array(F.collect_set(F.struct("at", "n", "roll"))).alias("found"))
    claims = stored(chunks.select("doc", "copy", F.explode(_covering(F.col("found"))).alias("w")), "repeat_claims")

    claimed = claims.select(F.col("w.roll").alias("roll")).distinct()
    origins = first.join(claimed.hint("merge"), "roll").select(
        "first.doc", "first.copy", F.struct("first.at", "first.n", "roll").alias("w"), F.lit(True).alias("origin")
    )
    wanted = claims.withColumn("origin", F.lit(False)).unionAll(origins).groupBy("doc", "copy").agg(
        F.collect_set(F.struct("w.at", "w.n", "w.roll", "origin")).alias("wanted")
    )
    read = texts.join(wanted.hint("merge"), _same_text(texts, wanted)).select(
        texts["doc"], texts["copy"], "lines", F.explode("wanted").alias("w")
    )
    body = F.transform(F.slice("lines", F.col("w.at") + 1, F.col("w.n")), _bare)
    bodies = stored(read.select("doc", "copy", "w.*", F.array_join(body, "\n").alias("body")), "chunk_texts")
    same = bodies.filter("NOT origin").join(
        bodies.filter("origin").select("roll", "body").hint("merge"), ["roll", "body"], "left_semi"
    )
    covered = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)).alias("line")
    return same.select("doc", "copy", covered).groupBy("doc", "copy").agg(F.collect_set("line").alias("repeats"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated chunks cut out of the text, plus ``removed_lines``.

    Every row stays, with all its other columns; a text that was repeated whole
    becomes empty, NULL stays NULL. Every line that is removed stays at an earlier
    place. White space at the end of lines and blank lines make no difference to
    the comparison. Rows with the same id and text are one document and lose the
    same lines; a NULL id counts as an id that sorts first.
    """
    repeats = repeated_lines(docs, id_col, text_col)
    marked = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("copy")
    )
    text = F.col("row")[text_col]
    joined = marked.join(repeats, _same_text(marked, repeats), "left").select(
        "row", "repeats", F.when(F.col("repeats").isNotNull(), _lines(text)).alias("lines")
    )
    lines = F.col("lines")
    last = F.size(lines) - 1
    kept = F.array_except(F.sequence(F.lit(0), last), "repeats")
    cut = F.array_join(F.transform(kept, lambda i: lines[i]), "")
    cut = F.when(F.array_contains("repeats", last), F.rtrim(cut, F.lit("\r\n"))).otherwise(cut)
    new = F.when(lines.isNull(), text).otherwise(cut)
    others = [new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*others, F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("removed_lines"))
