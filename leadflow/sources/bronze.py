"""Scan raw (bronze) tables with their fixed schemas.

A raw table is read from the catalog by name or from Parquet by path. The
declared schema is passed to the reader, so Spark neither infers nor merges
schemas, extra columns (such as ``cpc``) are never read, and missing columns
come back as typed NULLs. Column pruning and filters still reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: keep its columns in order, cast them,
    drop extras and add missing ones as typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_bronze(
    spark: SparkSession,
    name_or_path: str,
    table: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one raw table with its fixed schema.

    ``name_or_path`` is a catalog table name, or a file or folder path. ``table``
    names the raw table whose schema applies; it defaults to the last path
    component without extension.
    """
    table = table or os.path.splitext(os.path.basename(name_or_path.rstrip("/")))[0]
    if table not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}; known: {sorted(RAW_SCHEMAS)}")
    schema = RAW_SCHEMAS[table]
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return conform(spark.table(name_or_path), schema)
    return conform(spark.read.schema(schema).format(fmt).load(name_or_path), schema)


class RawTables:
    """Lazy access to the raw tables of one folder (``<folder>/<name>.parquet``).

    Each access builds a fresh scan with the fixed schema; nothing is read
    until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def __getitem__(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.path(name), name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
