"""The inputs the jobs start from, built the same way everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow.operators import silver
from leadflow.sources.bronze import RawTables


def latest(raw: RawTables, table: str, keep: list[str] | None = None) -> DataFrame:
    """An entity table with one row per key; ``keep`` limits the columns read
    to those that decide the kept values (see ``silver.latest_by_key``)."""
    return silver.latest_entities(raw[table], table, keep)


def latest_stored(raw: RawTables, table: str) -> DataFrame:
    """One row per key, checkpointed: for inputs that several branches of a
    job read, so the deduplicating shuffle runs once."""
    return latest(raw, table).checkpoint(eager=True)


def silver_marketing(raw: RawTables) -> DataFrame:
    """All three ad tables as silver marketing rows."""
    return silver.silver_marketing_leads(raw.meta_ads, raw.google_ads, raw.youtube_analytics)


def silver_rows(raw: RawTables, table: str) -> DataFrame:
    """The distinct silver rows of an entity table."""
    return silver.silver_table(raw[table], table)
