"""Documents whose sets of word n-grams have a Jaccard similarity above a threshold.

An exact set-similarity join by prefix filtering:

1. *Sets.* One pass over the texts hashes every document's distinct shingles.
   Documents with equal sets are one node from here on, so copies are never
   paired. The same pass counts all shingles in a table of fixed size.
2. *Prefixes.* Each set is ordered from rare to frequent by these counts. Two
   sets that reach the threshold must share one of their first
   ``n - ceil(t * n) + 1`` shingles, so only those are indexed.
3. *Candidates.* All nodes that hold one prefix shingle meet in the cell of
   the smallest of them. A node joins a cell once, however many shingles lead
   there, so a group of near copies costs rows in proportion to its size. A
   cell with more nodes than ``CELL_NODES`` is split into blocks, each pair of
   which is a task's work of bounded size.
4. *Verification.* In a cell, pairs pass a length filter and a positional
   filter (what can still follow the first shared shingle). Only nodes with a
   partner left fetch their texts. A suffix filter (the overlap that the counts
   per hash range allow) comes before the full sets are compared. Pairs already connected are skipped: the result needs the
   components, not every link inside them.

The counts only decide the order, so the result is exact whatever they are.
Sets are held as 64-bit hashes; two different sets or shingles are mistaken for
each other with probability 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.shingles import shingle_hashes
from leadflow.llm.storage import stored
from leadflow.operators.components import connected_components

WIDTH = 5
THRESHOLD_PCT = 75
#: Counters of the frequency table: 8 MB, at any size of the corpus.
COUNTERS = 1 << 21
CHUNK = 1 << 14
CELL_NODES = 256

_SETS = "doc_id long, n_shingles long, node long, chunk int, counts binary"
_INDEX = "token long, node long, n int, pos int"
_PLACED = "cell long, i long, j long, node long, pos long, own long"


def _set_id(tokens: np.ndarray) -> int:
    """A document's node: a hash of its set (0 for the empty set)."""
    if not len(tokens):
        return 0
    mixed = tokens * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(33)
    return int((mixed * np.uint64(0xC4CEB9FE1A85EC53)).sum(dtype=np.uint64).astype(np.int64)) or 1


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sizes, nodes, slots = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), [np.empty(0, np.int64)]
            for i, text in enumerate(texts):
                tokens = shingle_hashes(text.as_py(), width)
                sizes[i], nodes[i] = len(tokens), _set_id(tokens)
                slots.append(_slots(tokens))
            counts += np.bincount(np.concatenate(slots), minlength=COUNTERS).astype(np.uint32)
            none = pa.nulls(len(ids))
            yield pa.record_batch(
                [ids, pa.array(sizes), pa.array(nodes), none.cast(pa.int32()), none.cast(pa.binary())],
                names=["doc_id", "n_shingles", "node", "chunk", "counts"],
            )
        filled = [k for k in range(COUNTERS // CHUNK) if counts[k * CHUNK : (k + 1) * CHUNK].any()]
        none = pa.nulls(len(filled), pa.int64())
        parts = [counts[k * CHUNK : (k + 1) * CHUNK].tobytes() for k in filled]
        yield pa.record_batch(
            [none, none, none, pa.array(filled, pa.int32()), pa.array(parts, pa.binary())],
            names=["doc_id", "n_shingles", "node", "chunk", "counts"],
        )

    return run


def _summed(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CHUNK, np.uint32)
    for batch in batches:
        for part in batch.column("counts"):
            each = np.frombuffer(part.as_buffer(), np.uint32)
            total = np.where(total > ~each, np.uint32(0xFFFFFFFF), total + each)
    yield pa.record_batch([pa.array([keys[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["chunk", "counts"])


def shingle_counts(parts: DataFrame) -> np.ndarray:
    """Sum the tasks' counters (chunk, counts) to one table of ``COUNTERS`` numbers."""
    shape = "chunk int, counts binary"
    some = parts.groupBy("chunk", (F.rand(7) * 64).cast("int").alias("part")).applyInArrow(_summed, shape)
    counts = np.zeros(COUNTERS, np.uint32)
    for row in some.groupBy("chunk").applyInArrow(_summed, shape).toLocalIterator():
        counts[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.uint32)
    return counts


def _least_overlap(n, pct: int):
    """ceil(pct % of n)."""
    return -(-pct * n // 100)


def _prefixes(width: int, pct: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, done = shared.value, set()
        for batch in batches:
            rows = []
            for text in batch.column(0):
                tokens = shingle_hashes(text.as_py(), width)
                node, n = _set_id(tokens), len(tokens)
                if not n or node in done:
                    continue
                done.add(node)
                if len(done) > 1_000_000:  # only saves repeats, so it may start afresh
                    done.clear()
                first = np.lexsort((tokens, counts[_slots(tokens)]))[: n - _least_overlap(n, pct) + 1]
                rows.append((tokens[first].view(np.int64), node, n))
            if rows:
                sizes = [len(r[0]) for r in rows]
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([r[0] for r in rows])),
                        pa.array(np.repeat(np.array([r[1] for r in rows], np.int64), sizes)),
                        pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), sizes)),
                        pa.array(np.concatenate([np.arange(s, dtype=np.int32) for s in sizes])),
                    ],
                    names=["token", "node", "n", "pos"],
                )

    return run


def _partners(i: int, size: np.ndarray, left: np.ndarray, side: np.ndarray, pct: int):
    """The later nodes that may reach the threshold with node ``i`` of a cell sorted by
    size: their range, the overlap each pair needs, and which pass the positional filter.

    ``left`` is what a set still holds from the first shingle that led it here. Nodes
    of two blocks are compared across the blocks only.
    """
    js = slice(i + 1, max(i + 1, np.searchsorted(size, size[i] * 100 // pct, "right")))  # length filter
    need = -(-pct * (size[i] + size[js]) // (100 + pct))
    open_ = np.minimum(left[i], left[js]) >= need
    if side.min() != side.max():
        open_ &= side[js] != side[i]
    return js, need, open_


def linked_pairs(
    nodes: list[int], first: list[int], block: list[int], sets: list[np.ndarray], pct: int
) -> list[tuple[int, int]]:
    """Links that connect the nodes of one cell as all its pairs above the threshold would."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, sets = size[order], [sets[k] for k in order]
    node, left, side = np.array(nodes)[order], size - np.array(first)[order], np.array(block)[order]
    starts = np.concatenate([[0], np.cumsum(size)])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ranges = np.stack([np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=16) for s in sets])
    part, held, links = np.arange(len(sets)), np.zeros(len(distinct), bool), []
    for i in range(len(sets) - 1):
        js, need, open_ = _partners(i, size, left, side, pct)
        open_ &= part[js] != part[i]
        if open_.any():
            open_ &= np.minimum(ranges[i], ranges[js]).sum(1) >= need  # suffix filter
        if not open_.any():
            continue
        own = flat[starts[i] : starts[i + 1]]
        held[own] = True
        overlap = np.add.reduceat(held[flat[starts[i + 1] : starts[js.stop]]], starts[js] - starts[i + 1], dtype=np.int64)
        held[own] = False
        for j in np.flatnonzero(open_ & (overlap >= need)) + i + 1:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((int(node[i]), int(node[j])))
    return links


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one cell at a time; the first three columns name it."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for _, cell in groupby(rows, key=lambda r: r[:3]):
        yield list(cell)


def _batched(rows: Iterator[tuple], names: list[str], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*part, strict=True)], names=names)


def _hopeful(pct: int):
    """Keeps the nodes of a cell that have any partner by size and position."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for cell in _cells(batches):
            if len(cell) < 2:
                continue
            cell.sort(key=lambda r: r[6])
            side, size = np.array([r[5] for r in cell]), np.array([r[6] for r in cell])
            left, hope = size - np.array([r[4] for r in cell]), np.zeros(len(cell), bool)
            for i in range(len(cell) - 1):
                js, _, open_ = _partners(i, size, left, side, pct)
                hope[js] |= open_
                hope[i] |= open_.any()
            yield from (cell[k][:6] for k in np.flatnonzero(hope))

    return lambda batches: _batched(kept(batches), ["cell", "i", "j", "node", "pos", "own"])


def _verified(width: int, pct: int):
    """Compares the full sets of the nodes of each cell."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for cell in _cells(batches):
            seen: dict[int, tuple] = {}
            for *_, node, pos, own, text in cell:
                if node not in seen and _set_id(tokens := shingle_hashes(text, width)) == node:
                    seen[node] = (pos, own, tokens)  # a repeated id brings other rows' texts, which are not this set
            if len(seen) > 1:
                yield from linked_pairs(list(seen), *map(list, zip(*seen.values(), strict=True)), pct)

    return lambda batches: _batched(links(batches), ["a", "b"])


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, pct: int = THRESHOLD_PCT
) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's number of distinct
    shingles and the smallest id of its group of similar documents.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``pct`` percent. NULL and empty texts have no shingles and link
    with nothing. Ids may repeat: each row gets its own result row. A row
    without an id takes no part and has no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    hashed = stored(texts.mapInArrow(_sets(width), _SETS), "shingle_sets")
    sets = hashed.filter("chunk IS NULL").select("doc_id", "n_shingles", "node")
    counts = spark.sparkContext.broadcast(shingle_counts(hashed.filter("chunk IS NOT NULL").select("chunk", "counts")))

    texts, unnamed = texts.filter("doc_id IS NOT NULL"), sets.filter("doc_id IS NULL")
    sets = sets.filter("doc_id IS NOT NULL")
    index = stored(texts.select("text").mapInArrow(_prefixes(width, pct, counts), _INDEX), "prefix_index")
    shared = stored(
        index.groupBy("token").agg(F.min("node").alias("cell"), F.max("node").alias("other"))
        .filter("cell != other").select("token", "cell"),
        "shared_shingles",
    )
    members = stored(
        index.join(shared, "token").groupBy("cell", "node").agg(F.min("pos").alias("pos"), F.max("n").alias("n")), "cell_members"
    )
    blocks = stored(
        members.groupBy("cell").agg(F.ceil(F.count("*") / CELL_NODES).cast("int").alias("blocks")), "cell_blocks"
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x")
    placed = (
        members.join(blocks, "cell").select("cell", "node", "pos", "n", own.alias("own"), spread)
        .select("cell", F.least("own", "x").alias("i"), F.greatest("own", "x").alias("j"), "node", "pos", "own", "n")
    )
    hopeful = stored(_by_cell(placed).mapInArrow(_hopeful(pct), _PLACED), "hopeful_members")
    owners = stored(sets.filter("node != 0").groupBy("node").agg(F.min("doc_id").alias("owner")), "set_owners")
    wanted = hopeful.select("node").distinct().join(owners, "node")
    wanted_texts = stored(texts.join(wanted, texts.doc_id == wanted.owner).select("node", "text"), "cell_texts")
    links = _by_cell(hopeful.join(wanted_texts, "node").select(*hopeful.columns, "text")).mapInArrow(
        _verified(width, pct), "a long, b long"
    )
    groups = connected_components(links)
    named = owners.join(groups, "node", "left").select("node", "owner", F.coalesce("component", "node").alias("part"))
    smallest = stored(named.groupBy("part").agg(F.min("owner").alias("component_id")), "component_names")
    named = stored(named.select("node", "part").join(smallest, "part").select("node", "component_id"), "set_components")
    alone = sets.filter("node = 0").unionAll(unnamed).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return sets.filter("node != 0").join(named, "node").select("doc_id", "n_shingles", "component_id").unionAll(alone)
