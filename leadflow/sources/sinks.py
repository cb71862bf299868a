"""Table sinks: overwrite, recreate and publish as views.

Tables are catalog tables with an explicit location and a format parameter
(Parquet by default; any installed table format works the same way).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The catalog schema of the published views.
VIEW_SCHEMA = "reporting"

def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the contents of table ``name`` (stored at ``path``) with ``df``.

    An explicit location avoids the failure Spark raises when a folder exists
    that the catalog does not know. Overwriting a table that ``df`` reads from
    is rejected by Spark; write such results to a new location instead.
    """
    writer = df.write.mode("overwrite").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def recreate_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Drop table ``name`` if present, then write ``df`` to it, so its schema may change."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    write_table(df, name, path, fmt)


def write_observed(
    df: DataFrame,
    name: str,
    path: str,
    fmt: str = "parquet",
    money: str | None = None,
) -> dict[str, object]:
    """Write a table and collect its row count and money total during the write.

    The figures come from ``DataFrame.observe`` on the written rows, so no
    second pass over the data is needed. Returns ``{"row_count", "money_total"}``.
    """
    obs = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
    total = F.sum(F.col(money)) if money else F.sum(F.lit(0).cast("decimal(18,2)"))
    observed = df.observe(obs, F.count(F.lit(1)).alias("row_count"), total.alias("money_total"))
    write_table(observed, name, path, fmt)
    return obs.get


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions (table writes) from a few driver threads.

    Spark schedules jobs submitted from several threads side by side, so
    small writes overlap instead of leaving executors idle between them. The
    data work itself stays distributed. Results come back by task name; the
    first failure is raised.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def publish_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: str = VIEW_SCHEMA) -> None:
    """Create or replace the catalog view ``schema.name`` over the data at ``path``.

    Every session that shares the catalog can read it. Views live in a schema of
    their own, so none hides a stored table of the same name.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(f'{schema}.{name}')} AS SELECT * FROM {fmt}.`{path}`")


def publish_views(tables: dict[str, DataFrame], base: str, fmt: str = "parquet", schema: str = VIEW_SCHEMA) -> dict[str, DataFrame]:
    """Store each (name, DataFrame) in a new folder under ``base`` and publish it
    as a view; returns the stored tables.

    A view changes only once its new data is complete.
    """
    paths = {name: f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}" for name in tables}
    run_concurrently({
        name: (lambda df=df, path=paths[name]: df.write.format(fmt).save(path)) for name, df in tables.items()
    })
    for name, df in tables.items():
        publish_view(df.sparkSession, name, paths[name], fmt, schema)
    return {name: df.sparkSession.table(f"{schema}.{name}") for name, df in tables.items()}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table or published view by name."""
    return spark.table(name)


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make catalog table ``name`` read the data at ``path``.

    Used after a new version has been written completely to its own folder:
    readers of the table see the previous version until this switch.
    """
    q = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {q} USING {fmt} LOCATION '{path}'")


def write_version(df: DataFrame, name: str, base: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version folder of table ``name`` and switch the
    table to it once the write has committed. Returns the version's path.

    Every attempt writes its own new folder under ``version=<version>``, so
    a retry never removes what an earlier attempt wrote, and readers of the
    table keep the previous version until the switch.
    """
    path = f"{base.rstrip('/')}/version={version}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(path)
    point_table(df.sparkSession, name, path, fmt)
    return path


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The data at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class VersionLog:
    """Numbered versions of one table under ``base``, each in its own folder.

    A version is written completely before it is recorded in a small log
    table (``base/_versions``), so readers never see a half-written version.
    Every attempt at a version writes a new folder; a replay after a failure
    records the new folder and never removes files of the earlier attempt.

    With ``bucket_by=(n, key)`` every version is written bucketed by ``key``
    into ``n`` buckets and ``table`` is a catalog table with that bucket spec
    pointing at the latest version. Joins and merges on ``key`` then read the
    stored side without a shuffle; only the other side is shuffled into the
    same ``n`` partitions.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet",
                 table: str | None = None, bucket_by: tuple[int, str] | None = None):
        if bucket_by and not table:
            raise ValueError("a bucketed version log needs a table name")
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self.table = table
        self.bucket_by = bucket_by
        self.log_path = f"{self.base}/_versions"

    def path(self, version: int) -> str:
        """A new folder for one attempt at ``version``."""
        return f"{self.base}/version={version}/{uuid.uuid4().hex}"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.log_path)

    def _latest_entry(self, before: int | None = None):
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.filter(F.col("version") < before)
        # A replayed attempt records its version again; the latest record wins.
        return log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """The newest committed (version, path), optionally only versions below ``before``."""
        row = self._latest_entry(before)
        return None if row is None else (int(row["version"]), row["path"])

    def _schema_of(self, path: str) -> StructType:
        row = self._log().filter(F.col("path") == path).select("schema").first()
        return StructType.fromJson(json.loads(row["schema"]))

    def read(self, path: str) -> DataFrame:
        """One committed version, read with the schema recorded at commit (so a
        version without rows reads as an empty table); bucketed logs read it
        through the catalog table."""
        schema = self._schema_of(path)
        if not self.bucket_by:
            return self.spark.read.schema(schema).format(self.fmt).load(path)
        self._register(path, schema)
        return self.spark.table(self.table)

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        found = self.latest(before)
        return None if found is None else self.read(found[1])

    def _register(self, path: str, schema: StructType) -> None:
        """Point the bucketed catalog table at ``path`` (creating it if this
        session's catalog does not know it yet)."""
        n, key = self.bucket_by
        q = _quote(self.table)
        if self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.table)
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {q} ({cols}) USING {self.fmt} CLUSTERED BY (`{key}`) INTO {n} BUCKETS LOCATION '{path}'"
        )

    def commit(self, df: DataFrame, version: int, table: str | None = None) -> str:
        path = self.path(version)
        if self.bucket_by:
            n, key = self.bucket_by
            staging = f"{self.table}__staging"
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
            (df.write.mode("errorifexists").format(self.fmt).bucketBy(n, key).sortBy(key)
             .option("path", path).saveAsTable(staging))
        else:
            df.write.mode("errorifexists").format(self.fmt).save(path)
        entry = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
            F.lit(df.schema.json()).alias("schema"),
        )
        entry.write.mode("append").parquet(self.log_path)
        if self.bucket_by:
            self._register(path, df.schema)
        elif table:
            point_table(self.spark, table, path, self.fmt)
        return path
