"""The deal change feed as a stream: a current deals table plus refreshed gold.

Each micro-batch is reduced to the newest version per deal (highest
change_seq), merged with the latest committed deals version so a late, older
version loses and a repeated row changes nothing, and committed as version
``batch_id``. The deals table is stored bucketed by deal_id, so the merge (a
full outer join on deal_id) reads it without a shuffle. The sales pipeline and executive KPI tables are then
recomputed from the committed deals. Gold is recomputed rather than updated
in place because a deal that changes stage must leave its old group, which a
streaming aggregation over changes would double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.operators import gold
from leadflow.operators.changes import merge_newest
from leadflow.operators.silver import latest_by_key
from leadflow.sources.sinks import VersionLog, write_table
from leadflow.streaming.marketing import read_stream

DEAL_COLUMNS = ["deal_id", "lead_id", "stage", "value", "close_date", "account_name", "change_seq"]

DEAL_SCHEMA = ("deal_id STRING, lead_id STRING, stage STRING, value DECIMAL(18,2), close_date DATE, "
               "account_name STRING, change_seq BIGINT")

# Buckets of the current deals table. Each micro-batch reads the stored table
# bucket by bucket and shuffles only its own rows into the same buckets.
DEFAULT_BUCKETS = 64


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per deal_id: the highest change_seq (rows equal in it are copies)."""
    return latest_by_key(rows.select(*DEAL_COLUMNS), "deal_id", "change_seq")


def deal_change_stream(spark: SparkSession, path: str, out_dir: str, checkpoint: str, glob: str | None = None,
                       won_mode: str = "contains", fmt: str = "parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None, table: str = "current_deals",
                       buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start the stream; deals go to ``out_dir/current_deals`` (versioned,
    bucketed by deal_id, catalog table ``table``) and the two gold tables are
    overwritten under ``out_dir`` after each batch."""
    log = VersionLog(spark, f"{out_dir}/current_deals", fmt, table=table, bucket_by=(buckets, "deal_id"))
    changes = read_stream(spark, path, "deal_changes", glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Versions below batch_id: a replayed batch starts again from the version before it.
        previous = log.read_latest(before=batch_id)
        incoming = newest_versions(batch)
        current = incoming if previous is None else merge_newest(
            previous.select(*DEAL_COLUMNS), incoming, "deal_id", ["change_seq"]
        )
        deals = log.read(log.commit(current, batch_id))
        pipeline_path = f"{out_dir}/gold_sales_pipeline"
        write_table(gold.sales_pipeline(deals), "gold_sales_pipeline", pipeline_path, fmt)
        # The KPI row follows from the per-stage table just written: no second pass over the deals.
        pipeline = session.read.format(fmt).load(pipeline_path)
        write_table(gold.kpis_from_pipeline(pipeline, won_mode), "gold_executive_kpis",
                    f"{out_dir}/gold_executive_kpis", fmt)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_deals(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """The latest committed current-deals version of a stream's output folder."""
    latest = VersionLog(spark, f"{out_dir}/current_deals", fmt).read_latest()
    if latest is None:
        # Nothing has arrived yet: no deals.
        return spark.createDataFrame([], DEAL_SCHEMA)
    return latest.select(*DEAL_COLUMNS)
