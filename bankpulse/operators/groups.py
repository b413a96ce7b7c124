"""Groups of records that belong together directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.operators.materialize import materialize
from bankpulse.sources.dimensions import Dimensions


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id it is connected to, for every id in links of (a, b).

    Rounds alternate between two steps: all larger neighbours of an id are linked to its
    smallest neighbour, then its smaller ones are, until only links to the smallest id of
    each group are left.  The number of rounds grows with the logarithm of the longest chain.
    An id with very many links costs one row per task and round before the shuffle.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
        outward = materialize(both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = materialize(outward.groupBy("high").agg(F.min("low").alias("least")))
        inward = outward.join(least, "high").where("low > least").select("low", "least")
        found = materialize(inward.union(least).toDF("high", "low").distinct())
        if found.exceptAll(edges).isEmpty() and edges.exceptAll(found).isEmpty():
            roots = found.select("low", "low").distinct()
            return found.union(roots).toDF("id", "group_id")
        edges = found


def linked_customers(dims: Dimensions) -> DataFrame:
    """Customers that share an email or an account with others, directly or through them.

    One row per customer id: its group's smallest id and number of ids.  Emails are
    compared trimmed and in lower case.  Owners that the customer table lacks link nobody.
    """
    known = dims.customer.where(F.col("customer_id").isNotNull())
    email = F.lower(F.trim("customer_email"))
    owned = dims.account.join(known.select("customer_id").distinct(), "customer_id", "left_semi")
    shared = known.where(email != "").select(F.lit("email").alias("kind"), email.alias("value"), "customer_id").union(
        owned.where(F.col("account_id").isNotNull()).select(F.lit("account"), F.col("account_id").cast("string"), "customer_id"))
    shared = materialize(shared.distinct())
    # Every customer is linked to the first one with the same value, so a value of many gives no pairs among them.
    first = materialize(shared.groupBy("kind", "value").agg(F.min("customer_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    groups = materialize(connected_groups(shared.join(first, ["kind", "value"]).select("a", F.col("customer_id").alias("b"))))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_customers"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), "group_id", "n_customers")
