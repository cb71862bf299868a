"""Fixed schemas, keys and header maps of the raw tables.

Every raw table is read with one declared schema, never inferred. Ids are
strings as the CRM exports them, money is DECIMAL(18,2), percentages are
DECIMAL(9,4) on a 0-100 scale.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
PCT = DecimalType(9, 4)
PROBABILITY = DecimalType(5, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


META_ADS = _struct(
    ("date", DateType()),
    ("campaign_name", StringType()),
    ("impressions", LongType()),
    ("ctr", PCT),
    ("spend", MONEY),
    ("leads", LongType()),
)

GOOGLE_ADS = _struct(
    ("date", DateType()),
    ("campaign_name", StringType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("cost", MONEY),
    ("conversions", LongType()),
)

YOUTUBE_ANALYTICS = _struct(
    ("date", DateType()),
    ("video_name", StringType()),
    ("views", LongType()),
    ("engagement_rate", PCT),
    ("subscribers", LongType()),
)

CRM_LEADS = _struct(
    ("lead_id", StringType()),
    ("lead_name", StringType()),
    ("company", StringType()),
    ("contact_email", StringType()),
    ("phone", StringType()),
    ("source", StringType()),
    ("status", StringType()),
    ("created_date", DateType()),
)

CRM_ACCOUNTS = _struct(
    ("account_id", StringType()),
    ("account_name", StringType()),
    ("industry", StringType()),
    ("revenue", MONEY),
)

CRM_DEALS = _struct(
    ("deal_id", StringType()),
    ("deal_name", StringType()),
    ("lead_id", StringType()),
    ("stage", StringType()),
    ("value", MONEY),
    ("close_date", DateType()),
    ("account_name", StringType()),
)

DEAL_CHANGES = _struct(
    ("deal_id", StringType()),
    ("lead_id", StringType()),
    ("stage", StringType()),
    ("value", MONEY),
    ("close_date", DateType()),
    ("account_name", StringType()),
    ("change_seq", LongType()),
    ("changed_at", TimestampNTZType()),
)

API_DEAL = _struct(
    ("id", StringType()),
    ("Deal_Name", StringType()),
    ("Stage", StringType()),
    ("Amount", StringType()),
    ("Closing_Date", StringType()),
    ("Account_Name", StringType()),
)

DEAL_PAGES = _struct(
    ("page_id", LongType()),
    ("run_id", LongType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("data", ArrayType(API_DEAL, True)),
    (
        "info",
        _struct(
            ("per_page", IntegerType()),
            ("count", IntegerType()),
            ("page", IntegerType()),
            ("more_records", BooleanType()),
        ),
    ),
)

PROJECTS = _struct(
    ("project_id", StringType()),
    ("deal_id", StringType()),
    ("project_name", StringType()),
    ("account_name", StringType()),
    ("status", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

TASKS = _struct(
    ("task_id", StringType()),
    ("project_id", StringType()),
    ("assigned_to", StringType()),
    ("status", StringType()),
    ("time_logs_hours", MONEY),
)

STAGES = _struct(
    ("stage_key", StringType()),
    ("stage_order", IntegerType()),
    ("probability", PROBABILITY),
)

PROJECT_PLANS = _struct(
    ("plan_id", LongType()),
    ("project_id", StringType()),
    ("planned_hours", MONEY),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "meta_ads": META_ADS,
    "google_ads": GOOGLE_ADS,
    "youtube_analytics": YOUTUBE_ANALYTICS,
    "crm_leads": CRM_LEADS,
    "crm_accounts": CRM_ACCOUNTS,
    "crm_deals": CRM_DEALS,
    "deal_changes": DEAL_CHANGES,
    "deal_pages": DEAL_PAGES,
    "projects": PROJECTS,
    "tasks": TASKS,
    "stages": STAGES,
    "project_plans": PROJECT_PLANS,
}

# Business key and the date that marks the newest version of an entity row.
# Ties on the date fall back to the other columns in table order.
ENTITY_KEYS: dict[str, tuple[str, str | None]] = {
    "crm_leads": ("lead_id", "created_date"),
    "crm_accounts": ("account_id", None),
    "crm_deals": ("deal_id", "close_date"),
    "projects": ("project_id", "start_date"),
    "tasks": ("task_id", None),
}

# Column headers of the CSV exports (spaced, as the tools export them) mapped
# to the raw column names.
EXPORT_HEADERS: dict[str, dict[str, str]] = {
    "meta_ads": {
        "Date": "date",
        "Campaign Name": "campaign_name",
        "Impressions": "impressions",
        "Ctr": "ctr",
        "Spend": "spend",
        "Leads": "leads",
    },
    "google_ads": {
        "Date": "date",
        "Campaign Name": "campaign_name",
        "Impressions": "impressions",
        "Clicks": "clicks",
        "Cost": "cost",
        "Conversions": "conversions",
    },
    "youtube_analytics": {
        "Date": "date",
        "Video Name": "video_name",
        "Views": "views",
        "Engagement Rate": "engagement_rate",
        "Subscribers": "subscribers",
    },
    "crm_leads": {
        "Record Id": "lead_id",
        "Lead Name": "lead_name",
        "Company": "company",
        "Email": "contact_email",
        "Phone": "phone",
        "Lead Source": "source",
        "Lead Status": "status",
        "Created Date": "created_date",
    },
    "crm_accounts": {
        "Account Id": "account_id",
        "Account Name": "account_name",
        "Industry": "industry",
        "Revenue": "revenue",
    },
}

SILVER_MARKETING = _struct(
    ("date", DateType()),
    ("channel", StringType()),
    ("campaign", StringType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("cost", MONEY),
    ("leads", LongType()),
)
