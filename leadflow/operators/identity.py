"""Identity resolution: leads that are the same person.

Two leads are linked when they share a normalised email or phone; clusters are
the connected components of these links. The links are never materialised as
pairs (a shared phone held by a third of all leads would make a quadratic
number of them): each lead is linked to the smallest lead that holds the same
key, which gives the same components with at most two links per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import space_trim_lower
from leadflow.operators.components import connected_components

MIN_PHONE_DIGITS = 7


def email_key(email: str | F.Column = "contact_email") -> F.Column:
    """Trimmed, lower-cased email; NULL when empty."""
    key = space_trim_lower(email)
    return F.when(key != "", key)


def phone_key(phone: str | F.Column = "phone", min_digits: int = MIN_PHONE_DIGITS) -> F.Column:
    """The digits of a phone number; NULL when fewer than ``min_digits``."""
    digits = F.regexp_replace(phone if isinstance(phone, F.Column) else F.col(phone), "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def identity_edges(leads: DataFrame, id_col: str = "lead_id") -> DataFrame:
    """(id, key) for each non-NULL email and phone key; keys are tagged by kind."""
    keys = F.array(
        F.concat(F.lit("e:"), email_key("contact_email")),
        F.concat(F.lit("p:"), phone_key("phone")),
    )
    return (
        leads.select(F.col(id_col).alias("node"), F.explode(keys).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def key_links(edges: DataFrame) -> DataFrame:
    """(a, b): each node of ``edges`` (node, key) with the smallest other node of each of its keys.

    Keys of one node alone link nothing and are left out, which are most. The
    smallest nodes are checkpointed before the join, so that a key which many
    leads share is split between tasks.
    """
    shared = edges.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b < last")
    first = shared.drop("last").checkpoint()
    return edges.join(first, "key").filter("node != b").select(F.col("node").alias("a"), "b")


def duplicate_lead_clusters(leads: DataFrame) -> DataFrame:
    """One row per lead: cluster_id (smallest lead_id of its cluster) and cluster_size.

    ``leads`` must be one row per lead_id. Leads without any key are clusters
    of one.
    """
    groups = connected_components(key_links(identity_edges(leads)))
    assigned = leads.select("lead_id").join(
        groups.withColumnRenamed("node", "lead_id"), "lead_id", "left"
    ).select("lead_id", F.coalesce(F.col("component"), F.col("lead_id")).alias("cluster_id")).checkpoint()
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return assigned.join(sizes, "cluster_id").select("lead_id", "cluster_id", "cluster_size")
