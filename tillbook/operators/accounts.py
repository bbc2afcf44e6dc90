"""Link customer accounts that share email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, sum_money
from tillbook.functions.text import normalize_text
from tillbook.operators.components import connected_components
from tillbook.operators.skew import join_salted
from tillbook.sources.scratch import materialize


def linked_accounts(lines_df: DataFrame, spend_df: DataFrame) -> DataFrame:
    """Each account with its group: all accounts that a chain of shared addresses leads to."""
    account_emails_df = materialize(
        lines_df.select(
            "customer_id", normalize_text("customer_email").alias("address")
        ).distinct()
    ).filter("customer_id IS NOT NULL")
    # Link accounts to the lowest customer ID per email rather than pairwise: n edges, not n^2.
    shared_emails_df = (
        account_emails_df.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("customer_id").alias("a"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges_df = join_salted(account_emails_df, shared_emails_df, ["address"]).selectExpr(
        "a", "customer_id AS b"
    )
    members_df = materialize(
        account_emails_df.select("customer_id")
        .distinct()
        .join(
            connected_components(edges_df).withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .join(spend_df, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_money(to_cents("total_spend_eur"), default=0.0).alias("group_spend_eur"),
    )
    return join_salted(members_df, groups_df, ["component"]).select(
        "customer_id", "group_id", "group_size", "group_spend_eur"
    )
