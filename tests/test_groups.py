"""Customers linked through shared emails and accounts."""

import random

from pyspark.sql import functions as F

from bankpulse.operators.groups import connected_groups, linked_customers
from bankpulse.sources.dimensions import Dimensions


def smallest_reachable(links):
    least = {i: i for pair in links for i in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_a_chain_of_a_thousand_links_is_one_group(spark):
    order = list(range(1001))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame(list(zip(order[:-1], order[1:])), "a long, b long")
    assert connected_groups(links).agg(F.count("id"), F.max("group_id")).first() == (1001, 0)


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7)] + [(500, i) for i in range(40)]
    found = {row["id"]: row["group_id"] for row in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable([pair for pair in links if pair[0] != pair[1]])
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_customers_are_linked_by_email_and_account(spark):
    """Invented customers: 1-2 share an email, 2-3 an account, 4-5 only an owner that is not listed, 6 has no email like 7."""
    customers = [(1, "a", "X@example.com "), (2, "b", "x@example.com"), (2, "b", "old@example.com"), (3, "c", None), (4, "d", "d@example.com"),
                 (5, "e", "e@example.com"), (6, "f", ""), (7, "g", " "), (1, "a", "X@example.com ")]
    accounts = [(10, 2), (10, 3), (11, 4), (11, 99), (12, 5), (12, 99), (None, 6), (None, 7), (13, None)]
    dims = Dimensions(spark.createDataFrame(accounts, "account_id long, customer_id long"),
                      spark.createDataFrame(customers, "customer_id long, customer_name string, customer_email string"), None, None)
    assert sorted(map(tuple, linked_customers(dims).collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
