"""Current deals kept in step with CRM API responses that land as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import gold, silver
from leadflow.schemas import DEAL_PAGES
from leadflow.sources.deal_pages import API_FIELDS
from leadflow.sources.keyed_store import KeyedStore, drain

#: The version fetched last wins; on one page, the last element.
FETCH_ORDER = ["fetched_at", "page_id", "position"]
#: Stands between the JSON documents of one file (as in RFC 7464), so each may spread over several lines.
RECORD_SEPARATOR = "\x1e"
_DEALS = ("deal_id STRING, deal_name STRING, stage STRING, value DECIMAL(18,2), close_date DATE, account_name STRING, "
          "fetched_at TIMESTAMP_NTZ, page_id BIGINT, position INT")


def fetched_deals(pages: DataFrame) -> DataFrame:
    """The deals of all pages, typed, with when and where each was fetched."""
    elements = pages.select("fetched_at", "page_id", F.posexplode("data").alias("position", "deal"))
    typed = silver.normalize_api_deals(elements.select(*FETCH_ORDER, *(F.col(f"deal.{c}").alias(c) for c in API_FIELDS)), FETCH_ORDER)
    return silver.latest_by_key(typed, "deal_id", FETCH_ORDER)


def sync_deals(spark: SparkSession, landed: str, state_dir: str, allow_empty: bool = False, won_mode: str = "contains",
               buckets: int = 32) -> KeyedStore:
    """Apply the JSON documents at ``landed`` that no earlier run has read.

    A file holds one document in UTF-8, or many with ``RECORD_SEPARATOR`` between
    them; where there are many pages, few large files are listed and read much faster.

    All new documents are parsed before anything is written, so a malformed one
    fails the run and leaves every table as it was; the next run reads them again.
    The returned store holds ``current_deals``, ``pages_without_data`` (run_id and
    page, to be fetched again), ``gold_sales_pipeline`` and ``gold_executive_kpis``.
    The gold tables aren't overwritten from zero deals unless ``allow_empty``.
    """
    store = KeyedStore(spark, state_dir, buckets)

    def apply(batch: DataFrame, notes: dict[str, object]) -> None:
        pages = batch.checkpoint(eager=True)
        fresh = fetched_deals(pages)
        touched = store.touched(fresh, "deal_id")
        known = store.read("current_deals", touched)
        deals = fresh if known is None else silver.latest_by_key(known.unionByName(fresh), "deal_id", FETCH_ORDER)
        failed = pages.filter("data IS NULL").select("run_id", "page").distinct()
        store.commit(
            {"pages_without_data": store.write(failed, "pages_without_data", "run_id")},
            {"current_deals": (*store.write(deals, "current_deals", "deal_id"), touched)}, notes,
        )

    reader = spark.readStream.schema(DEAL_PAGES).option("lineSep", RECORD_SEPARATOR).option("mode", "FAILFAST")
    drain(store, "deal_documents", reader.json(landed), apply).awaitTermination()
    deals = current_deals(store)
    if not allow_empty and deals.isEmpty():
        raise RuntimeError("no deals have been read; refusing to overwrite the gold tables")
    pipeline = gold.sales_pipeline(deals).checkpoint(eager=True)
    store.commit(replaced={
        "gold_sales_pipeline": (*store.write(pipeline, "gold_sales_pipeline", "stage"), None),
        "gold_executive_kpis": (*store.write(gold.kpis_from_pipeline(pipeline, won_mode), "gold_executive_kpis", "deals_won"), None),
    })
    return store


def current_deals(store: KeyedStore) -> DataFrame:
    """One row per deal: the version fetched last."""
    found = store.read("current_deals")
    deals = store.spark.createDataFrame([], _DEALS) if found is None else found
    return deals.drop("page_id", "position")
