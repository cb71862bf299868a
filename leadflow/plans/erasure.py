"""Erasing people from the stored CRM tables on request, without touching sales figures."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.rules import space_trim_lower
from leadflow.sources.sinks import read_if_exists, write_table

_LOG = "run_id string, table_name string, rows_changed bigint, clean_copy string, finished boolean"


def _addresses(df: DataFrame, email: str) -> DataFrame:
    """The requested addresses, trimmed and lower-cased; NULL and empty ones request nothing."""
    return df.select(space_trim_lower(email).alias("address")).filter("address != ''").distinct()


def erased_lead_ids(leads: DataFrame, requests: DataFrame, email: str = "contact_email") -> DataFrame:
    """The ids of which any row has a requested address."""
    rows = leads.select("lead_id", space_trim_lower("contact_email").alias("address"))
    return rows.join(_addresses(requests, email), "address", "left_semi").select("lead_id").distinct()


def without_leads(df: DataFrame, erased: DataFrame) -> DataFrame:
    """``df`` with ``lead_id`` set to NULL where that lead was erased; all rows stay."""
    gone = erased.select(F.col("lead_id").alias("gone"))
    joined = df.join(gone, df["lead_id"] == gone["gone"], "left")
    kept: Column = F.when(F.col("gone").isNull(), F.col("lead_id")).alias("lead_id")
    return joined.select(*(kept if c == "lead_id" else F.col(c) for c in df.columns))


def erase_contacts(spark: SparkSession, requests: DataFrame, tables: dict[str, str], log_dir: str,
                   email: str = "contact_email", leads_table: str = "crm_leads", fmt: str = "parquet") -> DataFrame:
    """Erase everyone behind the addresses in ``requests`` from the stored tables.

    ``tables`` maps catalog names to locations. All rows of an erased lead leave
    ``leads_table``; the other tables keep their rows but forget the lead's id.
    Each table is replaced where it is stored, so no older version with the
    erased data stays behind. A clean copy is written first, and a run that was
    stopped while it replaced a table is completed from it by the next one. The
    log under ``log_dir`` has the number of rows erased or changed per table and
    no personal data. Returns the remaining leads.
    """
    log_path = f"{log_dir.rstrip('/')}/erasure_log"

    def note(*row: object) -> None:
        spark.createDataFrame([row], _LOG).withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(log_path)

    def replace(run: str, name: str, changed: int, copy: str) -> None:
        write_table(spark.read.format(fmt).load(copy), name, tables[name], fmt)
        note(run, name, changed, copy, True)

    log = read_if_exists(spark, log_path)
    if log is not None:
        open_runs = log.groupBy("run_id", "table_name").agg(
            F.max("rows_changed"), F.max("clean_copy"), F.max("finished").alias("finished")
        )
        for row in open_runs.filter("NOT finished").collect():
            if row["table_name"] in tables:
                replace(*row[:4])

    run = uuid.uuid4().hex
    stored = {name: spark.read.format(fmt).load(path) for name, path in tables.items()}
    erased = erased_lead_ids(stored[leads_table], requests, email).checkpoint(eager=True)
    copies = {}
    for name, df in stored.items():
        changed = df.join(erased, "lead_id", "left_semi").count()
        if changed:
            clean = df.join(erased, "lead_id", "left_anti").select(*df.columns) if name == leads_table else without_leads(df, erased)
            copies[name] = (changed, f"{log_dir.rstrip('/')}/clean/{run}/{name}")
            clean.write.format(fmt).save(copies[name][1])
    # The leads go last: until then a repeated request still finds whom to erase.
    for name in sorted(copies, key=lambda n: n == leads_table):
        note(run, name, *copies[name], False)
    for name in sorted(copies, key=lambda n: n == leads_table):
        replace(run, name, *copies[name])
    return spark.read.format(fmt).load(tables[leads_table])
