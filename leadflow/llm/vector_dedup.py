"""Near-duplicate vectors by cosine similarity, among vectors of one label.

Candidates come from sorted projections. In each pass, random hyperplanes give
every vector a string of bits, the vectors are sorted by it, and each is
compared with its neighbours in that order. Close vectors share most leading
bits, so they stand side by side in most passes; the pairs found in all passes
are united. The number of passes follows the number of vectors, so the chance
to miss a pair at the threshold stays about the same at any size.

Vectors of one label often share a direction, and then share most bits by chance.
So their mean is taken off before they are projected. What is left of two close
vectors differs more than they do, so such labels get more passes.

A bounded window cannot see every link inside a large group of near copies.
So the groups found are then compared in full, in blocks of bounded size, which
counts all links inside them. Equal vectors are one vector with a count from
the start: copies are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.cells import by_cell, cells, with_running_total
from leadflow.llm.storage import stored
from leadflow.llm.topk import usable
from leadflow.operators.components import connected_components

THRESHOLD = 0.93
WINDOW = 64
BLOCK = 1024
_BITS = 60
#: The chance to miss a pair just at the threshold in all passes.
_MISS = 0.01
#: Where even the rests of close vectors are less alike than this, nearly all vectors of the label are close.
_LEAST_ALIKE = 0.5


def passes_for(vectors: int, threshold: float = THRESHOLD, spread: float = 1.0) -> int:
    """Passes after which a pair at ``threshold`` was neighbours at least once, but for a chance of ``_MISS``.

    ``spread`` is the mean squared length of unit vectors once their mean is taken off.
    """
    alike = max(_LEAST_ALIKE, 1 - (1 - threshold) / max(spread, 1e-9))
    same_bit = 1 - math.acos(min(threshold, alike)) / math.pi
    together = same_bit ** max(1.0, math.log2(max(2, vectors) / WINDOW))
    return max(2, math.ceil(math.log(_MISS) / math.log(1 - together)))


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, label and length: the number of vectors and the sum of their directions."""
    for part in batches:
        names = part.column("label").dictionary_encode()
        codes, dims = names.indices.to_numpy(), np.array([len(v) for v in part.column("vector")])
        for size in np.unique(dims):
            at = np.flatnonzero(dims == size)
            units = _unit(pa.chunked_array([part.column("vector").take(pa.array(at))]))
            own, place = np.unique(codes[at], return_inverse=True)
            sums = np.zeros((len(own), int(size)))
            np.add.at(sums, place, units)
            yield pa.record_batch(
                [names.dictionary.take(pa.array(own)), pa.array(np.full(len(own), size, np.int32)),
                 pa.array(np.bincount(place)), pa.array(list(sums), pa.list_(pa.float64()))],
                names=["label", "dims", "n", "sums"],
            )


def _means(vectors: DataFrame) -> DataFrame:
    """The mean direction of each label's vectors of one length."""
    sums = vectors.select("label", "vector").mapInArrow(_directions, "label string, dims int, n long, sums array<double>")
    parts = sums.select("label", "dims", "n", F.posexplode("sums").alias("at", "part"))
    means = parts.groupBy("label", "dims", "at").agg((F.sum("part") / F.sum("n")).alias("mean"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "mean")))
    return means.groupBy("label", "dims").agg(F.transform(ordered, lambda x: x["mean"]).alias("mean"))


def _projected(vectors: int, threshold: float, seed: int):
    """One row per vector and pass: the signs of ``_BITS`` projections as one number."""
    shifts = np.int64(1) << np.arange(_BITS - 1, -1, -1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            table = pa.Table.from_batches([part])
            dims = np.array([len(v) for v in part.column("vector")])
            for size in np.unique(dims):
                own = table.take(pa.array(np.flatnonzero(dims == size)))
                means = own["mean"].combine_chunks().flatten().to_numpy().reshape(own.num_rows, -1)
                rest = _unit(own["vector"]) - means
                spreads, place = np.unique((1 - (means**2).sum(1)).round(3), return_inverse=True)
                passes = np.array([passes_for(vectors, threshold, x) for x in spreads])[place]
                rng = np.random.default_rng([seed, int(size)])
                for k in range(passes.max()):
                    planes, at = rng.standard_normal((int(size), _BITS)), np.flatnonzero(passes > k)
                    labels, ids = (own[c].combine_chunks().take(pa.array(at)) for c in ("label", "id"))
                    yield pa.record_batch(
                        [pa.array(np.full(len(at), k, np.int32)), labels, pa.array(np.full(len(at), size, np.int32)),
                         pa.array(((rest[at] @ planes) > 0) @ shifts), ids],
                        names=["pass", "label", "dims", "key", "id"],
                    )

    return run


def _neighbours(threshold: float):
    """Links between near vectors that stand within the window, as many as connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, 4):
            cell = cell.sort_by("at")
            ids, units = cell["id"].to_numpy(), _unit(cell["vector"])
            part, left, right = np.arange(len(ids)), [], []
            for i in range(len(ids) - 1):
                near = np.flatnonzero(units[i + 1 : i + 1 + WINDOW] @ units[i] >= threshold) + i + 1
                for j in near[part[near] != part[i]]:
                    if part[j] != part[i]:
                        part[part == part[j]] = part[i]
                        left.append(ids[i])
                        right.append(ids[j])
            if left:
                yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return run


def _link_counts(threshold: float):
    """Per vector of a cell, the copies it links with on the cell's other side (or in it, if it has one side)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, 3):
            ids, copies, side = (cell[c].to_numpy() for c in ("id", "copies", "own"))
            groups, units = cell["component"].to_numpy(), _unit(cell["vector"])
            one_sided = cell["i"][0].as_py() == cell["j"][0].as_py()
            links = np.zeros(len(ids), np.int64)
            for group in np.unique(groups):
                at = np.flatnonzero(groups == group)
                near = units[at] @ units[at].T >= threshold
                near &= ~np.eye(len(at), dtype=bool) if one_sided else side[at][:, None] != side[at][None, :]
                links[at] = near @ copies[at]
            yield pa.record_batch([pa.array(ids), pa.array(links)], names=["id", "links"])

    return run


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    threshold: float = THRESHOLD, seed: int = 5,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that row. A vector that is
    NULL, zero or holds NULL or non-finite components, or has no label or no id,
    links with nothing. Vectors of different length never link.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).alias("vector"),
    )
    able = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    taking = F.coalesce(able, F.lit(False))
    distinct = stored(
        rows.filter(taking).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    means = stored(_means(distinct), "mean_directions")
    centred = distinct.withColumn("dims", F.size("vector")).join(means, ["label", "dims"])
    keys = centred.select("label", "id", "vector", "mean").mapInArrow(
        _projected(distinct.count(), threshold, seed), "pass int, label string, dims int, key long, id long"
    )
    order = ["pass", "label", "dims", "key", "id"]
    placed = with_running_total(keys.withColumn("one", F.lit(1)), order, "one", "at")
    block, first = F.floor(F.col("at") / BLOCK), F.floor((F.col("at") + WINDOW) / BLOCK)
    windows = placed.select("pass", "label", "dims", F.explode(F.array_distinct(F.array(block, first))).alias("block"), "at", "id")
    same = distinct.select("id", "vector")
    pairs = by_cell(
        windows.join(same, "id").select("pass", "label", "dims", "block", "at", "id", "vector"), "pass", "label", "dims", "block"
    ).mapInArrow(_neighbours(threshold), "a long, b long")
    groups = stored(connected_components(pairs).withColumnRenamed("node", "id"), "vector_groups")

    sizes = stored(groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "group_blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("own")
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x")
    # Small groups share cells, by a hash of their name.
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(1 << 20)) - (1 << 20)).otherwise(F.col("component"))
    members = groups.join(sizes, "component").select("component", "id", cell.alias("cell"), own, spread)
    dealt = members.join(distinct, "id").select(
        "cell", F.least("own", "x").alias("i"), F.greatest("own", "x").alias("j"), "own", "component", "id", "copies", "vector"
    )
    counted = by_cell(dealt, "cell", "i", "j").mapInArrow(_link_counts(threshold), "id long, links long")
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(
        distinct.join(links, "id", "left").join(groups, "id", "left").select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        ),
        "vector_links",
    )
    linked = rows.filter(taking).join(found, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")))
    alone = rows.filter(~taking).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.select("id", "n_links", "component_id").unionAll(alone)
    return every.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
