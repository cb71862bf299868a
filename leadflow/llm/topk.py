"""The vectors with the highest inner product, exactly, for a set of query vectors.

Fagin's threshold algorithm: a block of candidates is sorted once per dimension.
For a query, all lists are read together from their favourable ends, every
vector met is scored in full, and the values last read bound what any vector
not yet met can score. Reading stops as soon as this bound is below the k-th
best score.

Candidates and queries are dealt into blocks of bounded size, and each pair of
blocks is one cell of work, so neither side needs to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.cells import by_cell, cells

BLOCK = 4096
_FIRST_DEPTH = 16


def usable(vector: str) -> Column:
    """True for vectors that are not NULL or empty and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def quantised(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


class SortedLists:
    """Candidates with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")  # equal scores then go by the smaller id
        self.ids, self.vectors = ids[order], vectors[order]
        self.up = np.argsort(self.vectors, axis=0, kind="stable")
        self.down = self.up[::-1]

    def top(self, query: np.ndarray, k: int, not_id: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best (id, score), by falling score, then id."""
        n, dims = self.vectors.shape
        met, scores = np.zeros(n, bool), np.full(n, -np.inf)
        allowed = self.ids != not_id if not_id is not None else np.ones(n, bool)
        start, depth = 0, min(_FIRST_DEPTH, n)
        while True:
            read = np.where(query > 0, self.down[start:depth], self.up[start:depth])
            now = np.zeros(n, bool)
            now[read] = True
            new = np.flatnonzero(now & ~met)
            met[new] = True
            scores[new] = self.vectors[new] @ query
            if depth == n:
                break
            bound = float(self.vectors[read[-1], np.arange(dims)] @ query)
            best = scores[met & allowed]
            if len(best) >= k and np.partition(best, -k)[-k] > bound:
                break
            start, depth = depth, min(2 * depth, n)
        chosen = np.flatnonzero(met & allowed)
        chosen = chosen[np.lexsort((self.ids[chosen], -scores[chosen]))][:k]
        return [(int(self.ids[c]), int(scores[c])) for c in chosen]


def top_products(
    candidates: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` candidates with the highest integer inner product.

    Components x count as floor(scale * x). Equal scores go by the smaller id,
    and a query is no candidate of its own. Vectors that are NULL, empty or hold
    NULL or non-finite components take no part, nor do rows without an id; a
    repeated id counts once, with its smallest vector. Only vectors of one
    length are compared. Scores are exact up to 2**53.
    """
    def sides(df: DataFrame) -> DataFrame:
        rows = df.filter(usable(vector_col) & F.col(id_col).isNotNull())
        return rows.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))

    found, asked = sides(candidates), sides(queries)
    n_found, n_asked = (max(1, -(-df.count() // BLOCK)) for df in (found, asked))

    def placed(df: DataFrame, own: str, n: int, other: str, others: int, query: bool) -> DataFrame:
        return df.select(
            F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(query).alias("query"), "id", "vector",
        ).select("dims", "c", "q", "query", "id", "vector")

    both = placed(found, "c", n_found, "q", n_asked, False).unionAll(placed(asked, "q", n_asked, "c", n_found, True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, 3):
            query, ids = cell["query"].to_numpy(), cell["id"].to_numpy()
            vectors = quantised(cell["vector"], scale)
            if query.all() or not query.any():
                continue
            lists = SortedLists(ids[~query], vectors[~query])
            rows = [(int(i), *hit) for i, v in zip(ids[query], vectors[query], strict=True) for hit in lists.top(v, k, i)]
            if rows:
                yield pa.record_batch(
                    [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["query_id", "vec_id", "score"]
                )

    best = by_cell(both, "dims", "c", "q").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
