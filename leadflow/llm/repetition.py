"""Periodic runs in texts: stretches of words that repeat themselves, and texts without them.

A run is a stretch of at least ``LEAST_WORDS`` words in which words ``period``
places apart are the same, at least twice over, and which no neighbouring word
extends; ``period`` is the smallest that fits. Loops of a generator, menus and
padding look like that.

Periods are handled in octaves, and each octave has its own tiles: windows of a
few periods around boundaries so close that every run crosses one. A tile tells
by two Z-functions, one from its boundary on and one backwards, how far the text
repeats with each period. Tiles are rows, so a long text is spread over many
tasks; only tiles in which words repeat at a fitting distance are made. What the
tiles find is shuffled by text and period and stitched where it touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.llm.storage import stored

#: Words of the shortest run.
LEAST_WORDS = 12
_RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TILE = "low int, high int, step int, at long, middle long, words array<int>"
#: Words that a task looks through at once.
WORDS_TOGETHER = 500_000


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; the white space 0x20 and 0x09-0x0D parts them."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def scales(n: int) -> Iterator[tuple[int, int, int]]:
    """(lowest period, highest period, distance of the boundaries) for texts of ``n`` words.

    Words that equal the one a period on form an unbroken row of at least
    max(12, 2 * period) - period places in a run, so each row meets a boundary.
    """
    if n >= LEAST_WORDS:
        yield 1, 7, LEAST_WORDS // 2
    low = 8
    while 2 * low <= n:
        yield low, 2 * low - 1, low
        low *= 2


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of longer stretches from those of two neighbouring parts."""
    out = left[: len(right)] * _FACTOR + right
    return out ^ (out >> np.uint64(31))


def _boundaries(stretches: np.ndarray, half: int, low: int, high: int, step: int) -> np.ndarray:
    """Boundaries near which some ``half`` words stand again ``low`` to ``high`` places on.

    A row that is long enough holds a whole block of ``half`` words.
    """
    padded = np.concatenate([stretches, np.zeros(high + 1, np.uint64)])
    blocks = stretches[::half]
    later = np.lib.stride_tricks.sliding_window_view(padded, high - low + 1)[low::half][: len(blocks)]
    again = np.flatnonzero((later == blocks[:, None]).any(1)) * half // step
    return np.unique(np.concatenate([again, again + 1])) * step


def _repeats_within(codes: np.ndarray, stretches: np.ndarray, begin: int, end: int, low: int) -> bool:
    """Whether the whole tile repeats with a period below ``low``, so that smaller tiles find its runs."""
    again = np.flatnonzero(stretches[begin + 1 : begin + low] == stretches[begin]) + 1
    return len(again) > 0 and np.array_equal(codes[begin + again[0] : end], codes[begin : end - again[0]])


def tiles_of(texts: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """The tiles of the texts (given as words) that may hold part of a run, scale by scale.

    ``text`` is the text's number, ``at`` the boundary, and ``middle`` its place
    among the ``words`` of the tile, which are numbered.
    """
    # The texts lie side by side; a word of its own behind each keeps them apart.
    side_by_side = [w for k, text in enumerate(texts) for w in (*text, b"\xff%d" % k)]
    codes = pa.array(side_by_side, pa.binary()).dictionary_encode().indices.to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    ones = (codes.astype(np.uint64) + np.uint64(1)) * _FACTOR
    ones ^= ones >> np.uint64(29)
    twos = _joined(ones, ones[1:])
    stretches = twos
    for low, high, step in scales(int(sizes.max(initial=0))):
        if low == 1:
            at = _boundaries(_joined(twos, ones[2:]), 3, low, high, step)
        else:
            stretches = _joined(stretches, stretches[low // 4 :])
            at = _boundaries(stretches, low // 2, low, high, step)
        text = np.searchsorted(ends, at[at < len(codes)])
        at = at[: len(text)]
        begin, end = np.maximum(at - step, ends[text] - sizes[text]), np.minimum(at + step + high, ends[text])
        good = (at < end) & (sizes[text] >= max(LEAST_WORDS, 2 * low))
        if low > 1:
            for k in np.flatnonzero(good).tolist():
                good[k] = not _repeats_within(codes, stretches, int(begin[k]), int(end[k]), low)
        text, at, begin, end = text[good], at[good], begin[good], end[good]
        if len(at):
            bounds = np.concatenate([[0], np.cumsum(end - begin)])
            places = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], end - begin)
            tiles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes[places], pa.int32()))
            scale = (pa.array(np.full(len(at), x, np.int32)) for x in (low, high, step))
            columns = [pa.array(text), *scale, pa.array(at - ends[text] + sizes[text]), pa.array(at - begin), tiles]
            yield pa.record_batch(columns, names=["text", "low", "high", "step", "at", "middle", "words"])


def _z(text: list[int]) -> list[int]:
    """For each place, how many words from there on equal the text's first ones."""
    n = len(text)
    out = [n] + [0] * (n - 1)
    begin = end = 0
    for k in range(1, n):
        same = min(end - k, out[k - begin]) if k < end else 0
        if k + same >= end:
            while k + same < n and text[same] == text[k + same]:
                same += 1
            begin, end = k, k + same
        out[k] = same
    return out


@lru_cache(maxsize=100_000)
def _parts(period: int) -> tuple[int, ...]:
    """``period`` divided by each of its prime factors."""
    out, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            out.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*out, period // rest) if rest > 1 else tuple(out)


def solve_tile(low: int, high: int, step: int, at: int, middle: int, tile: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the places around the boundary ``at`` whose word stands again a period on.

    Rows that reach the next boundary are cut there. Periods that are multiples
    of a smaller one are left to that one.
    """
    right = tile[middle:]
    reach = min(high, len(right))
    onward = [*_z(right), 0]
    backward = _z([*tile[:middle][::-1], -1, *tile[: middle + reach][::-1]])
    for period in range(low, reach + 1):
        after = min(onward[period], step)
        if not after:
            continue  # what ends here meets the boundary before
        before = backward[middle + 1 + reach - period] if middle else 0
        if before < step and after < step and before + after < max(LEAST_WORDS - period, period):
            continue
        if any(onward[p] >= period - p for p in _parts(period)):
            continue
        yield period, at - before, at + after


def _with_keys(batch: pa.RecordBatch, rows: pa.Array, columns: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """``columns`` beside the first two columns (doc, copy) of the given rows of ``batch``."""
    return pa.record_batch([*batch.select([0, 1]).take(rows).columns, *columns], names=["doc", "copy", *names])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held: list[list[bytes]] = []
        size = first = 0
        for k, text in enumerate(batch.column(2), 1):
            held.append(words(text.as_py()))
            size += len(held[-1])
            if size > WORDS_TOGETHER or k == len(batch):
                for tiles in tiles_of(held):
                    rows = pa.array(tiles.column(0).to_numpy() + first)
                    yield _with_keys(batch, rows, tiles.columns[1:], tiles.schema.names[1:])
                held, size, first = [], 0, k


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(*(batch.column(c).to_pylist() for c in range(2, 7)), batch.column(7), strict=True)
        found = [(k, *piece) for k, (*tile, text) in enumerate(tiles) for piece in solve_tile(*tile, text.values.to_numpy().tolist())]
        if found:
            rows, *columns = (pa.array(c, pa.int64()) for c in zip(*found, strict=True))
            yield _with_keys(batch, rows, columns, ["period", "start", "end"])


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, copy, runs) of the texts that have runs; ``copy`` tells texts with one id apart.

    ``runs`` holds (start, period, length), counted in words from 0, by start, then period.
    """
    key = f"doc {docs.schema[id_col].dataType.simpleString()}, copy long"
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("copy"), text_col)
    tiles = texts.mapInArrow(_tiles, f"{key}, {_TILE}").repartition("doc", "copy", "low", "at")
    pieces = tiles.mapInArrow(_solved, f"{key}, period long, start long, end long")

    along = Window.partitionBy("doc", "copy", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    rows = (
        pieces.withColumn("reached", reached).withColumn("row", F.sum(fresh).over(along))
        .groupBy("doc", "copy", "period", "row").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    length = F.col("end") - F.col("start") + F.col("period")
    run = F.struct("start", "period", length.alias("length"))
    whole = rows.filter(length >= F.greatest(F.lit(LEAST_WORDS), 2 * F.col("period")))
    return whole.groupBy("doc", "copy").agg(F.sort_array(F.collect_list(run)).alias("runs"))


@F.arrow_udf(T.StringType())
def _collapsed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, found in batches:
        out = []
        for text, own in zip(texts, found, strict=True):
            parts = words(text.as_py())
            if own.is_valid and len(own):
                keep = np.ones(len(parts), bool)
                for run in own.as_py():
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                parts = [parts[k] for k in np.flatnonzero(keep)]
            out.append(b" ".join(parts).decode("utf-8", "surrogatepass"))
        yield pa.array(out, pa.string())


def without_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``runs`` (see ``runs``) and ``collapsed``: the text's words, one space apart,
    of which each run keeps only its first period.

    A text without runs has an empty array; NULL and empty texts also have an
    empty ``collapsed``. Rows with the same id and text get the same result, a
    NULL id included. Columns with the new names are replaced; all others stay.
    """
    found = stored(runs(docs, id_col, text_col), "periodic_runs")
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("row"), F.xxhash64(text_col).alias("copy"))
    same = rows["row"][id_col].eqNullSafe(found["doc"]) & (rows["copy"] == found["copy"])
    own = F.coalesce("runs", F.array().cast(_RUNS)).alias("runs")
    # The hint keeps one plan for every size of the corpus.
    joined = rows.join(found.hint("merge"), same, "left").select(*(F.col("row")[c].alias(c) for c in kept), own)
    return joined.withColumn("collapsed", _collapsed(text_col, "runs"))
