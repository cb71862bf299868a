"""Rows dealt to tasks as cells of bounded size, and global order without one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.storage import stored


def with_running_total(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over this row and all before it in ``order``.

    Rows are sorted in ranges; each range adds the sums of the ranges before
    it. The result depends on the order alone, not on where ranges begin, as
    long as ``order`` tells all rows apart.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = stored(
        sums.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_before")),
        "range_offsets",
    )
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(total, within).join(before, "_range").withColumn(
        total, F.col(total) + F.col("_before")
    ).drop("_range", "_before")


def by_cell(df: DataFrame, *cell: str) -> DataFrame:
    """Rows of a cell side by side in one partition."""
    return df.repartition(*cell).sortWithinPartitions(*cell)


def cells(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        names = list(zip(*(batch.column(k).to_pylist() for k in range(keys)), strict=True))
        start = 0
        for k, name in enumerate(names):
            if name != last:
                if k > start:
                    held.append(batch.slice(start, k - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], k, name
        if len(names) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
