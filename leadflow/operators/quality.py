"""Data quality, lineage and reconciliation.

* ``handle_nulls`` turns blanks into NULLs, sets aside rows that lack a
  required field (with a reason) and fills defaults in the rest. It is
  opt-in: the parity outputs never call it.
* ``quality_report`` counts failures per (table, check): NULL keys, keys with
  conflicting rows, exact repeats, orphans along the entity chain and failed
  casts of API text. Every table is profiled in one pipeline of two grouped
  aggregates, and orphans are counted after grouping the child by its
  foreign key, so hot keys never meet a skewed join.
* ``with_lineage`` stamps raw rows with their table, file and load batch.
* ``layer_audit`` gives row counts and money totals per table and layer, so
  gold can be reconciled with bronze.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadflow.operators.silver import ISO_DATE

REPORT_COLUMNS = ["table_name", "check_name", "failures"]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every text value that is empty or only spaces (U+0020) becomes NULL."""
    return df.select(
        *[
            F.when(F.trim(F.col(f.name)) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def handle_nulls(
    df: DataFrame, required: Sequence[str], defaults: Mapping[str, object]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, rejected).

    Blanks become NULL first. A row with a NULL required column is rejected
    with reason 'missing <column>' (the first such column in ``required``
    order); the other rows get ``defaults`` where NULL. Clean and rejected
    rows together are exactly the input rows.
    """
    cleaned = blank_to_null(df)
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required], F.lit(None))
    tagged = cleaned.withColumn("reason", reason)
    rejected = tagged.filter(F.col("reason").isNotNull())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").fillna(dict(defaults))
    return clean, rejected


def _stacked(table: str, summary: DataFrame, checks: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return summary.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, failures)"),
    )


def profile_table(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Rows (table, check, failures) for null_key, broken_grain and exact_repeat.

    ``key`` defaults to the first column. Whole rows are grouped once with
    their multiplicity, then grouped by key: both steps combine map-side.
    """
    key = key or df.columns[0]
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(key).agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum("_n").alias("_rows"),
    )
    blank_key = F.col(key).isNull() | (F.trim(F.col(key).cast("string")) == "")
    summary = per_key.agg(
        F.coalesce(F.sum(F.when(blank_key, F.col("_rows"))), F.lit(0)).alias("null_key"),
        F.count_if(F.col("_variants") >= 2).alias("broken_grain"),
        F.coalesce(F.sum("_rows") - F.sum("_variants"), F.lit(0)).alias("exact_repeat"),
    )
    return _stacked(table, summary, ["null_key", "broken_grain", "exact_repeat"])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> DataFrame:
    """One row (table, 'orphan', n): child rows whose non-NULL ``fk`` matches
    no parent ``pk`` (exact text). The child is grouped by ``fk`` first."""
    per_fk = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    missing = per_fk.join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan")).select(
        F.lit(table).alias("table_name"), F.lit("orphan").alias("check_name"), F.col("orphan").alias("failures")
    )


def failed_api_casts(api_deals: DataFrame, table: str = "deal_pages") -> DataFrame:
    """One row (table, 'failed_cast', n): non-NULL amounts that are not numbers
    plus non-NULL closing dates that are not YYYY-MM-DD dates."""
    bad_amount = F.col("Amount").isNotNull() & F.col("Amount").try_cast("decimal(18,2)").isNull()
    good_date = F.col("Closing_Date").rlike(ISO_DATE) & F.col("Closing_Date").try_cast("date").isNotNull()
    bad_date = F.col("Closing_Date").isNotNull() & ~F.coalesce(good_date, F.lit(False))
    agg = api_deals.agg((F.count_if(bad_amount) + F.count_if(bad_date)).alias("failed_cast"))
    return agg.select(
        F.lit(table).alias("table_name"), F.lit("failed_cast").alias("check_name"), F.col("failed_cast").alias("failures")
    )


def quality_report(
    leads: DataFrame,
    accounts: DataFrame,
    deals: DataFrame,
    projects: DataFrame,
    tasks: DataFrame,
    api_deals: DataFrame,
) -> DataFrame:
    """All checks of the entity chain as rows (table_name, check_name, failures)."""
    parts = [
        profile_table(leads, "crm_leads", "lead_id"),
        profile_table(accounts, "crm_accounts", "account_id"),
        profile_table(deals, "crm_deals", "deal_id"),
        profile_table(projects, "projects", "project_id"),
        profile_table(tasks, "tasks", "task_id"),
        orphans(deals, "lead_id", leads, "lead_id", "crm_deals"),
        orphans(projects, "deal_id", deals, "deal_id", "projects"),
        orphans(tasks, "project_id", projects, "project_id", "tasks"),
        failed_api_casts(api_deals),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def with_lineage(scanned: DataFrame, source_table: str, batch_id: str) -> DataFrame:
    """Add source_table, source_file (name of the file each row came from) and
    batch_id to rows fresh from a file scan (the scan's hidden ``_metadata``)."""
    return scanned.select(
        *scanned.columns,
        F.lit(source_table).alias("source_table"),
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(batch_id).alias("batch_id"),
    )


LINEAGE_COLUMNS = ("source_table", "source_file", "batch_id")


def without_lineage(df: DataFrame) -> DataFrame:
    """The data columns only, for whole-row comparisons that must ignore stamps."""
    return df.select(*[c for c in df.columns if c not in LINEAGE_COLUMNS])


def layer_audit(entries: Mapping[str, tuple[str, DataFrame, str | None]]) -> DataFrame:
    """Per table: (table_name, layer, row_count, money_total) from one global
    aggregate each, combined into one result (one Spark job).

    ``entries`` maps a table name to (layer, DataFrame, money column or None).
    Money totals skip NULLs and are 0 when there is nothing to add.
    """
    parts = []
    for name, (layer, df, money) in entries.items():
        total = F.sum(F.col(money)) if money else F.lit(None)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(total.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("money_total"),
            ).select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count", "money_total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
