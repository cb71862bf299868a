"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.session import fresh_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str, row_group: int = 128 << 20, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Cuts the lineage with files that outlive any executor, and gives Spark the
    table's true size: it broadcasts a stored side only below its threshold
    and otherwise shuffles both sides, where skewed keys can be split. Tables
    with long values need smaller row groups (in bytes), since a task that reads
    them holds one whole.
    """
    path = fresh_dir(df.sparkSession, "corpus", name)
    df.write.option("parquet.block.size", row_group).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
