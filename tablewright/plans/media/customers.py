"""Customer purchase queries. ``purchases`` holds the orders that qualify as purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_buyer_keys(purchases: DataFrame) -> DataFrame:
    """Deduplicate buyer keys to avoid join skew from high-volume customers."""
    return purchases.select(F.col("o_custkey").alias("c_custkey")).distinct()


def buyers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return customers with at least one purchase."""
    return customers.join(_distinct_buyer_keys(purchases), "c_custkey", "left_semi")


def non_buyers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return customers with no purchases."""
    return customers.join(_distinct_buyer_keys(purchases), "c_custkey", "left_anti")


def get_country_states(nation: DataFrame, region: DataFrame, country: str) -> DataFrame:
    """Return the ``c_nationkey`` and ``state`` name of each state in ``country``."""
    countries = region.filter(F.col("r_name") == country)
    states = nation.join(
        countries, F.col("n_regionkey") == F.col("r_regionkey"), "left_semi"
    )
    return states.select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("state")
    )


def buyers_by_state(
    customers: DataFrame, purchases: DataFrame, states: DataFrame
) -> DataFrame:
    """Count buyers in each of the given ``states``, sorted by state and omitting those with none."""
    state_buyers = buyers(customers.join(states, "c_nationkey"), purchases)
    buyer_counts = state_buyers.groupBy("state").agg(
        F.count("*").alias("no_of_unique_customers")
    )
    return buyer_counts.orderBy("state")
