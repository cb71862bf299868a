"""Scan landed CRM deal API pages.

Each landed page is one row holding the API response: a ``data`` array of deal
objects and an ``info`` paging block. Pages are read with a fixed envelope
schema and exploded into one raw row per deal element, so every page of every
fetch run is read (not just the first) and the work spreads across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import API_DEAL, DEAL_PAGES

API_FIELDS = [f.name for f in API_DEAL.fields]


def read_page_envelopes(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read landed pages with the fixed envelope schema; never infers.

    JSON is read in FAILFAST mode, so a malformed page file fails the read
    instead of silently turning into zero deals. ``multi_line`` reads files
    that hold one pretty-printed JSON document each.
    """
    reader = spark.read.schema(DEAL_PAGES)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("multiLine", multi_line)
    return reader.format(fmt).load(path)


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``data``; NULL or empty data gives none."""
    return pages.select("page_id", F.explode("data").alias("d")).select(
        "page_id", *[F.col(f"d.{c}").alias(c) for c in API_FIELDS]
    )


def read_deal_pages(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Raw API deals: page_id plus the six API fields as text, unchanged."""
    return explode_pages(read_page_envelopes(spark, path, fmt, multi_line))
