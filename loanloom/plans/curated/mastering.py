"""Entity resolution for duplicate customers and connected borrower groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.money import total_or_zero
from loanloom.functions.text import ascii_lower, is_full_match
from loanloom.operators.components import build_group_edges, with_component
from loanloom.operators.joins import lookup
from loanloom.operators.near_duplicates import build_one_edit_edges
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.suites import ACCOUNT_ID_PATTERN, CUSTOMER_ID_PATTERN
from loanloom.sources.scratch import materialize


def master_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common master code to customer codes that refer to the same company.

    Two customers match if they share a country and state and their names are within an edit
    distance of one, ignoring case, spaces, commas and periods. Matching is transitive, and the
    smallest code in each connected component becomes its master code.
    """
    customers = materialize(
        Feeds.open(spark, data_dir)
        .current(CUSTOMERS)
        .select(
            F.col("customer_id").alias("cust_code"),
            F.struct("customer_country_cd", "customer_state_cd").alias("place"),
            ascii_lower("customer_name", without=" ,.").alias("name"),
        )
    )
    named = customers.where(F.col("name") != "")
    distinct_names = named.groupBy("place", "name").agg(
        F.min("cust_code").alias("cust_code")
    )
    exact_edges = build_group_edges(named, ["place", "name"], "cust_code")
    fuzzy_edges = build_one_edit_edges(
        distinct_names, "cust_code", "name", block=["place"]
    )

    members = with_component(
        customers.select("cust_code"), "cust_code", exact_edges.unionByName(fuzzy_edges)
    )
    clusters = members.groupBy("component").agg(
        F.min("cust_code").alias("master_code"), F.count("*").alias("set_size")
    )
    return lookup(members, clusters, ["component"]).drop("component")


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared or transferred accounts, and sum each group's exposure.

    Connections are transitive across any number of accounts. Malformed IDs such as `UNKNOWN` do
    not create edges.
    """
    feeds = Feeds.open(spark, data_dir)
    is_valid_customer = is_full_match("customer_id", CUSTOMER_ID_PATTERN)
    customer_accounts = materialize(
        feeds.loan_rows()
        .select("customer_id", "account_id")
        .distinct()
        .where(is_valid_customer)
    )
    edges = build_group_edges(
        customer_accounts.where(is_full_match("account_id", ACCOUNT_ID_PATTERN)),
        ["account_id"],
        "customer_id",
    )
    borrowers = (
        feeds.current_loans()
        .where(is_valid_customer)
        .select("customer_id", "loan_amount")
        .unionByName(customer_accounts.select("customer_id"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(total_or_zero("loan_amount").alias("exposure"))
    )
    members = materialize(with_component(borrowers, "customer_id", edges))
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total_or_zero("exposure").alias("group_exposure"),
    )
    return lookup(members, groups, ["component"]).drop("component", "exposure")
