"""Bronze -> silver: normalise the ad channels, type API deals, deduplicate.

Marketing rows of the three ad channels become one shape (date, channel,
campaign, impressions, clicks, cost, leads). Estimates are computed in exact
decimal arithmetic and truncated toward zero per row, before any sum.

Two deduplications exist side by side:

* ``distinct_rows`` compares whole projected rows (NULL equals NULL), so a key
  exported in two versions keeps both rows. Rows are shuffled before they are
  grouped, so a task's memory doesn't depend on how the input is split.
* ``latest_by_key`` keeps one row per key by a fixed, total order, so the
  survivor is reproducible regardless of input order or partitioning. It is a
  ``row_number() == 1`` window, which Spark turns into a partial
  ``WindowGroupLimit`` before the shuffle: a hot key sends at most one row per
  map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.schemas import ENTITY_KEYS, MONEY, SILVER_MARKETING

MARKETING_COLUMNS = [f.name for f in SILVER_MARKETING.fields]

SILVER_COLUMNS: dict[str, list[str]] = {
    "crm_leads": ["lead_id", "source", "status", "contact_email", "created_date"],
    "crm_deals": ["deal_id", "lead_id", "stage", "value", "close_date", "account_name"],
    "crm_accounts": ["account_id", "account_name", "industry", "revenue"],
    "projects": ["project_id", "deal_id", "project_name", "account_name", "status", "start_date", "end_date"],
    "tasks": ["task_id", "project_id", "assigned_to", "status", "time_logs_hours"],
}

LEAD_EXPORT_COLUMNS = ["lead_id", "lead_name", "company", "contact_email", "phone", "source", "status"]
API_DEAL_COLUMNS = ["deal_id", "deal_name", "stage", "value", "close_date", "account_name"]


def truncate_to_long(expr: Column) -> Column:
    """Cast an exact decimal to BIGINT, which truncates toward zero."""
    return expr.cast("bigint")


def percent_of(count: Column, rate_pct: Column) -> Column:
    """count * rate / 100 in exact decimal arithmetic, truncated toward zero."""
    return truncate_to_long(count * rate_pct / F.lit(100))


def _marketing(date: Column, channel: str, campaign: Column, impressions: Column,
               clicks: Column, cost: Column, leads: Column) -> list[Column]:
    return [
        date.alias("date"),
        F.lit(channel).alias("channel"),
        campaign.cast("string").alias("campaign"),
        impressions.cast("bigint").alias("impressions"),
        clicks.cast("bigint").alias("clicks"),
        cost.cast(MONEY).alias("cost"),
        leads.cast("bigint").alias("leads"),
    ]


def normalize_meta_ads(raw: DataFrame) -> DataFrame:
    """Social ads: clicks = impressions * ctr% truncated; cost = spend."""
    return raw.select(
        *_marketing(
            F.col("date"),
            "Meta Ads",
            F.col("campaign_name"),
            F.col("impressions"),
            percent_of(F.col("impressions"), F.col("ctr")),
            F.col("spend"),
            F.col("leads"),
        )
    )


def normalize_google_ads(raw: DataFrame) -> DataFrame:
    """Search ads: clicks and cost as exported; leads = conversions."""
    return raw.select(
        *_marketing(
            F.col("date"),
            "Google Ads",
            F.col("campaign_name"),
            F.col("impressions"),
            F.col("clicks"),
            F.col("cost"),
            F.col("conversions"),
        )
    )


def normalize_youtube(raw: DataFrame) -> DataFrame:
    """Video analytics: impressions = views, clicks = views * engagement% and
    leads = subscribers * 1.5, both truncated toward zero; cost is 0."""
    return raw.select(
        *_marketing(
            F.col("date"),
            "YouTube",
            F.col("video_name"),
            F.col("views"),
            percent_of(F.col("views"), F.col("engagement_rate")),
            F.lit(0),
            truncate_to_long(F.col("subscribers") * F.lit(1.5).cast("decimal(2,1)")),
        )
    )


def silver_marketing_leads(meta: DataFrame, google: DataFrame, youtube: DataFrame) -> DataFrame:
    """Bag union of the three normalised channels; repeats are kept."""
    return (
        normalize_meta_ads(meta)
        .unionByName(normalize_google_ads(google))
        .unionByName(normalize_youtube(youtube))
    )


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by a {from: to} map; columns not in the map keep their names."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_marketing_exports(meta: DataFrame, google: DataFrame, youtube: DataFrame,
                                headers: dict[str, dict[str, str]]) -> DataFrame:
    """Silver marketing rows from exports with spaced headers (same arithmetic)."""
    return silver_marketing_leads(
        rename_columns(meta, headers["meta_ads"]),
        rename_columns(google, headers["google_ads"]),
        rename_columns(youtube, headers["youtube_analytics"]),
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct whole rows over ``columns`` (NULL equals NULL, text exact)."""
    # Grouped only once dealt to tasks: a scan gives a large row group to one task, which would hold all its rows.
    return df.select(*columns).repartition(*columns).distinct()


def silver_table(raw: DataFrame, table: str) -> DataFrame:
    """The silver form of an entity table: distinct rows of its silver columns."""
    return distinct_rows(raw, SILVER_COLUMNS[table])


def normalize_lead_export(raw: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Export form of silver leads: renamed columns, exact repeats removed."""
    return distinct_rows(rename_columns(raw, headers), LEAD_EXPORT_COLUMNS)


def normalize_account_export(raw: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Export form of silver accounts: renamed columns, exact repeats removed."""
    return distinct_rows(rename_columns(raw, headers), SILVER_COLUMNS["crm_accounts"])


def parse_amount(text: Column) -> Column:
    """API amount text -> DECIMAL(18,2); NULL when empty or not a number."""
    return F.when(F.trim(text) != "", text.try_cast(MONEY))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text -> DATE; any other shape, or an impossible date, is NULL."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def normalize_api_deals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """API deal fields -> API form of silver deals; text is kept as sent, and so are the columns in ``keep``."""
    return raw.select(
        F.col("id").alias("deal_id"),
        F.col("Deal_Name").alias("deal_name"),
        F.col("Stage").alias("stage"),
        parse_amount(F.col("Amount")).alias("value"),
        parse_iso_date(F.col("Closing_Date")).alias("close_date"),
        F.col("Account_Name").alias("account_name"),
        *keep,
    )


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] | None = None,
                  tie_breakers: Sequence[str] | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by ``tie_breakers``
    (default: every other column in schema order), all descending, NULLs last.

    NULL keys form one key. The order is total over the compared columns, so
    the survivor does not depend on row order or partitioning.

    ``keep`` names the columns the caller needs besides the keys. Rows that
    tie on the order up to the last kept column agree on every kept column,
    so later tie-breakers are dropped and their columns are never read.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = [] if order_by is None else ([order_by] if isinstance(order_by, str) else list(order_by))
    rest = list(tie_breakers) if tie_breakers is not None else [
        c for c in df.columns if c not in keys and c not in first
    ]
    if keep is not None:
        compared = first + rest
        missing = [c for c in keep if c not in compared and c not in keys]
        if missing:
            raise ValueError(f"kept columns must be ordering columns: {missing}")
        last = max((compared.index(c) for c in keep if c in compared), default=-1)
        compared = compared[: last + 1]
        first, rest = [c for c in first if c in compared], [c for c in rest if c in compared]
        df = df.select(*keys, *compared)
    order = [F.col(c).desc_nulls_last() for c in first + rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_entities(raw: DataFrame, table: str, keep: Sequence[str] | None = None) -> DataFrame:
    """An entity table reduced to one row per business key (see ENTITY_KEYS).

    With ``keep``, only the key and the columns needed to decide the kept
    columns' values are read (see ``latest_by_key``).
    """
    key, date = ENTITY_KEYS[table]
    return latest_by_key(raw, key, date, keep=keep)


def dealt(raw: DataFrame, table: str) -> DataFrame:
    """An entity table's rows, dealt to tasks before they are sorted by key.

    A scan gives a large row group to one task, which would sort all its rows.
    One more column than the key keeps a key with very many versions from
    ending up in one task.
    """
    key, date = ENTITY_KEYS[table]
    return raw.repartition(key, date or next(c for c in raw.columns if c != key))
