"""Graph analyses of linked customer accounts and demand flows between cities."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.graphs import connected_components, page_rank
from estate_analytics.operators.joins import lookup
from estate_analytics.operators.tallies import pre_aggregate, total_rows
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def linked_customer_accounts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or phone numbers.

    Each account is mapped to the lowest account id with the same contact value, which avoids
    generating all pairs for widely shared values. Only accounts that share both their email and
    their phone can bridge two such groups, so only those are passed to connected components.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = LinkedTables(spark, source).customers.select(
        "customer_id",
        _null_if_empty(email).alias("email"),
        _null_if_empty(phone).alias("phone"),
    )
    left_join = partial(lookup, how="left", row_id="customer_id")
    accounts = contacts
    for contact_col in ("email", "phone"):
        accounts = left_join(
            accounts,
            _min_account_per_shared_contact(contacts, contact_col),
            [contact_col],
            keys_like=contacts,
        )

    with ScratchDir(spark) as scratch:
        accounts = scratch.keep(accounts.drop("email", "phone"))
        edges = accounts.select("first_by_email", "first_by_phone").toDF("a", "b")
        labels = connected_components(
            edges.filter(F.col("a") != F.col("b")).distinct(), scratch
        )

        node_id = F.coalesce("first_by_email", "first_by_phone", "customer_id")
        joined = left_join(accounts.withColumn("node", node_id), labels, ["node"])
        labeled = joined.select(
            "customer_id", F.coalesce("label", "node").alias("label")
        )
        members = scratch.keep(labeled)
        groups = members.groupBy("label").agg(
            F.min("customer_id").alias("group_id"), count_rows("group_size")
        )
        linked_accounts = left_join(members, groups, ["label"]).drop("label")
        return Warehouse.at(spark, output).replace(
            "linked_customer_accounts", linked_accounts
        )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _min_account_per_shared_contact(contacts: DataFrame, contact_col: str) -> DataFrame:
    """Return the lowest account id for each contact value shared by multiple accounts."""
    return (
        contacts.filter(F.col(contact_col).isNotNull())
        .groupBy(contact_col)
        .agg(F.min("customer_id").alias(f"first_by_{contact_col}"), count_rows("users"))
        .filter(F.col("users") > 1)
        .drop("users")
    )


def city_demand_rank(
    spark: SparkSession, source: Source, output: Output = None, *, damping: float = 0.85
) -> DataFrame:
    """Score relocation demand per city using PageRank over home-to-preferred-city flows."""
    tables = LinkedTables(spark, source)
    home_city = F.col("city")
    preferred_city = F.col("preferred_city")
    flows = (
        pre_aggregate(tables.requests, ["customer_id", preferred_city])
        .join(tables.customers, "customer_id")
        .filter(
            (home_city != "") & (preferred_city != "") & (home_city != preferred_city)
        )
        .groupBy(home_city.alias("origin"), preferred_city.alias("target"))
        .agg(total_rows("weight"))
    )
    with ScratchDir(spark) as scratch:
        ranks = page_rank(flows, scratch, damping).withColumnRenamed("node", "city")
        return Warehouse.at(spark, output).replace("city_demand_rank", ranks)
