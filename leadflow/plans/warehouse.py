"""Warehouse load from CSV exports with spaced headers.

Five exports (three ad tables, CRM leads, CRM accounts) are read by header
name into their raw types, then published as the three warehouse silver
views: marketing rows, the export form of leads and distinct accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import silver
from leadflow.schemas import EXPORT_HEADERS
from leadflow.session import fresh_dir
from leadflow.sources.csv_exports import read_csv_export
from leadflow.sources.sinks import publish_views, run_concurrently, write_table

WAREHOUSE_EXPORTS = ("meta_ads", "google_ads", "youtube_analytics", "crm_leads", "crm_accounts")
WAREHOUSE_VIEWS = ("silver_marketing_leads", "silver_sales_leads", "silver_accounts")


def load_raw_exports(spark: SparkSession, exports: dict[str, str], out_dir: str | None = None,
                     fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read each export into its raw table. With ``out_dir`` the raw tables
    are stored (as ``bronze_<table>``) and read back, so the CSV text is
    parsed once however many views use it."""
    raw = {t: read_csv_export(spark, exports[t], t) for t in WAREHOUSE_EXPORTS}
    if out_dir is None:
        return raw
    def store(t: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/bronze_{t}"
        write_table(df, f"bronze_{t}", path, fmt)
        return spark.read.format(fmt).load(path)

    # The five exports are independent: load them side by side.
    return run_concurrently({t: (lambda t=t, df=df: store(t, df)) for t, df in raw.items()})


def warehouse_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three warehouse silver frames over the five raw tables."""
    return {
        "silver_marketing_leads": silver.silver_marketing_leads(
            raw["meta_ads"], raw["google_ads"], raw["youtube_analytics"]
        ),
        "silver_sales_leads": silver.distinct_rows(raw["crm_leads"], silver.LEAD_EXPORT_COLUMNS),
        "silver_accounts": silver.silver_table(raw["crm_accounts"], "crm_accounts"),
    }


def load_warehouse_exports(spark: SparkSession, exports: dict[str, str], out_dir: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Load the exports into raw tables (stored under ``out_dir`` when given),
    publish the three views, return (view_name, row_count)."""
    frames = warehouse_frames(load_raw_exports(spark, exports, out_dir, fmt))
    views = publish_views(frames, out_dir or fresh_dir(spark, "warehouse_views"), fmt)
    parts = [
        views[v].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in WAREHOUSE_VIEWS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_header_map(table: str) -> dict[str, str]:
    """Spaced export header -> raw column for one table."""
    return dict(EXPORT_HEADERS[table])
