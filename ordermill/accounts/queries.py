"""Named account matching queries that read from the ``tables`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.accounts import linking, matching, similar_names
from ordermill.sources.tables import read_shop, read_table


def similar_customer_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find accounts in the same country whose names are identical or one edit apart."""
    return similar_names.find_similar_customer_names(
        read_table(spark, tables, "shop_customers")
    )


def linked_account_value(spark: SparkSession, tables: str) -> DataFrame:
    """Return each account's buyer, resolved transitively, and that buyer's lifetime spend."""
    links = read_table(spark, tables, "account_links")
    return linking.linked_account_value(links, *read_shop(spark, tables))


def match_duplicate_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Propose merges for duplicate accounts that staff have not linked yet."""
    customers = read_table(spark, tables, "shop_customers")
    return matching.propose_merges(
        customers, read_table(spark, tables, "account_links")
    )
