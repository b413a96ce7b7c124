"""Enrichment of valid transactions through four inner lookups.

Join strategy.  A lookup table is broadcast only after its row count has been
checked against ``broadcast_max_rows``; larger tables are joined by a shuffle
(sort-merge, with adaptive execution splitting skewed partitions of a hot key).
Customers are reached through accounts, so the account and customer tables are
joined to each other first: that dimension-side join is tiny next to the facts
and leaves the facts with a single account lookup instead of a second shuffle
on ``customer_id``.  Inner joins are associative, so the result is the same.

Null keys never match; a key stored on several dimension rows repeats the
transaction once per row (the reports then count it once per row).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.operators.materialize import materialize
from bankpulse.schemas import ENRICHED_COLUMNS, POSITION, TRANSACTION_FIELDS
from bankpulse.sources.dimensions import Dimensions

# Lookup tables up to this many rows are broadcast to every task; beyond it they
# are joined by a shuffle.  About 100 bytes per row keeps a broadcast under ~100 MB.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def bounded_counts(sides: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each side, measured in one job.

    A plain grouped count: every task counts its own rows and only one number
    per task is shuffled, so measuring a large table never funnels its rows
    into one task (a ``limit`` before the count would).
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("side"), "n")
        for name, df in sides.items()
    ]
    return {row["side"]: row["n"] for row in reduce(DataFrame.unionByName, parts).collect()}


def bounded_side(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when its measured row count is within the bound.

    Above the bound the table is returned unchanged and Spark plans a shuffle
    join (adaptive execution splits skewed partitions of a hot key).
    """
    return F.broadcast(df) if n_rows <= max_rows else df


DEFAULT_SALT_BUCKETS = 32


class Lookups:
    """The dimension tables prepared once for joining, with their sizes checked.

    ``hot_accounts`` (a DataFrame with an ``account_id`` column, such as the
    output of a heavy-hitter pass) names accounts that carry an outsized share
    of the records.  When the account lookup is too large to broadcast, those
    accounts are joined with salting: their records are spread over
    ``salt_buckets`` tasks and their lookup rows copied to each, so one hot
    account never lands in a single task.  Adaptive execution does the same
    for batch jobs; streaming micro-batches need the explicit form.
    """

    def __init__(self, dims: Dimensions, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                 hot_accounts: DataFrame | None = None, salt_buckets: int = DEFAULT_SALT_BUCKETS):
        self.dims = dims
        self.max_rows = broadcast_max_rows
        self.hot_accounts = hot_accounts
        self.salt_buckets = salt_buckets
        self._counts: dict[str, int] = {}

    @cached_property
    def _raw_sides(self) -> dict[str, DataFrame]:
        d = self.dims
        account = d.account.where(F.col("account_id").isNotNull())
        customer = d.customer.where(F.col("customer_id").isNotNull())
        owner = (
            account.where(F.col("customer_id").isNotNull())
            .join(customer, "customer_id", "inner")
            .select("account_id", "customer_id", "account_type", "account_open_date",
                    "customer_name", "customer_email")
        )
        return {
            "account": account,
            "customer": customer,
            "branch": d.branch.where(F.col("branch_id").isNotNull()),
            "channel": d.channel.where(F.col("channel_id").isNotNull()),
            "account_owner": owner,
        }

    def measure(self, *names: str) -> None:
        """Count the named tables in one job, unless that was done before."""
        new = {name: self._raw_sides[name] for name in names if name not in self._counts}
        if new:
            self._counts |= bounded_counts(new)

    def side(self, name: str) -> DataFrame:
        self.measure(name)
        return bounded_side(self._raw_sides[name], self._counts[name], self.max_rows)

    def is_broadcast(self, name: str) -> bool:
        self.measure(name)
        return self._counts[name] <= self.max_rows

    def key_set(self, name: str, key: str) -> DataFrame:
        """Distinct non-null keys of one side as column ``_k`` (broadcast when the side is).

        Keys joined by a shuffle are stored first: adaptive execution splits the
        records of a hot key only where both sides of the join come straight from a shuffle.
        """
        keys = self.side(name).select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        if self._counts[name] <= self.max_rows:
            return F.broadcast(keys)
        return materialize(keys)

    @property
    def account(self) -> DataFrame:
        return self.side("account")

    @property
    def customer(self) -> DataFrame:
        return self.side("customer")

    @property
    def branch(self) -> DataFrame:
        return self.side("branch")

    @property
    def channel(self) -> DataFrame:
        return self.side("channel")

    @property
    def account_owner(self) -> DataFrame:
        """Account rows joined to their owner's customer rows (dimension side only)."""
        return self.side("account_owner")


def _key_join(facts: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``; the fact key (int) is compared as bigint."""
    s = side.withColumnRenamed(key, "_k")
    return facts.join(s, facts[key].cast("bigint") == s["_k"], "inner").drop("_k")


def join_account(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Transactions with owner, type and opening date of every matching account row."""
    return _key_join(transactions, lookups.account, "account_id").select(
        *POSITION, *TRANSACTION_FIELDS, "customer_id", "account_type", "account_open_date"
    )


def join_branch(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Transactions with the name and city of every matching branch row."""
    return _key_join(transactions, lookups.branch, "branch_id").select(
        *POSITION, *TRANSACTION_FIELDS, "branch_name", "branch_city"
    )


def join_channel(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Transactions with the name of their channel."""
    return _key_join(transactions, lookups.channel, "channel_id").select(
        *POSITION, *TRANSACTION_FIELDS, "channel_name"
    )


def join_customer(with_accounts: DataFrame, lookups: Lookups) -> DataFrame:
    """Rows of :func:`join_account` with the name and email of each matching customer row."""
    c = lookups.customer.withColumnRenamed("customer_id", "_k")
    return with_accounts.join(c, with_accounts["customer_id"] == c["_k"], "inner").select(
        *POSITION, *TRANSACTION_FIELDS, "customer_id", "account_type", "account_open_date",
        "customer_name", "customer_email",
    )


#: Slots that hot keys are told apart by; the most rows of the list that is broadcast.
HOT_SLOTS = 1 << 16


def salted_key_join(facts: DataFrame, side: DataFrame, key: str, hot_keys: DataFrame,
                    buckets: int) -> DataFrame:
    """Inner equi-join on ``key`` with the ``hot_keys`` spread over ``buckets`` salts.

    A hot key's fact rows get a salt from a hash of their topic position; its
    lookup rows are copied once per salt.  Other keys keep salt 0.  Hot keys are
    told by their hash modulo ``HOT_SLOTS``, so the list that is broadcast stays
    small however many keys are named; the few keys that share a hot one's slot
    are salted too, which changes no result.
    """
    def slot(column):
        return F.pmod(F.xxhash64(column.cast("bigint")), F.lit(HOT_SLOTS))

    hot = F.broadcast(hot_keys.select(slot(F.col(key)).alias("_hk")).distinct().withColumn("_hot", F.lit(True)))
    f = facts.join(hot, slot(facts[key]) == hot["_hk"], "left").drop("_hk")
    f = f.withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64("partition", "offset"),
                                                          F.lit(buckets))).otherwise(F.lit(0)))
    s = side.join(hot, slot(side[key]) == hot["_hk"], "left").drop("_hk")
    s = s.withColumn("_salt", F.explode(
        F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    )).drop("_hot").withColumnRenamed(key, "_k")
    joined = f.drop("_hot").join(s, (f[key].cast("bigint") == s["_k"]) & (f["_salt"] == s["_salt"]))
    return joined.drop("_k", "_salt")


def _account_join(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    side = lookups.account_owner
    if lookups.hot_accounts is not None and not lookups.is_broadcast("account_owner"):
        return salted_key_join(transactions, side, "account_id", lookups.hot_accounts, lookups.salt_buckets)
    return _key_join(transactions, side, "account_id")


def enrich(transactions: DataFrame, lookups: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """All four lookups; a transaction failing any of them is dropped.  ``keep`` names further columns to carry on."""
    lookups.measure("account_owner", "branch", "channel")
    out = _account_join(transactions, lookups)
    out = _key_join(out, lookups.branch, "branch_id")
    out = _key_join(out, lookups.channel, "channel_id")
    return out.select(*ENRICHED_COLUMNS, *keep)


def known(rows: DataFrame, lookups: Lookups, *sides: str) -> DataFrame:
    """Rows whose key exists in every named side, each exactly once."""
    lookups.measure(*sides)
    for name in sides:
        key = "account_id" if name == "account_owner" else f"{name}_id"
        keys = lookups.key_set(name, key)
        rows = rows.join(keys, rows[key].cast("bigint") == keys["_k"], "left_semi")
    return rows


def enrichable(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Transactions that survive all four lookups, each exactly once.

    Semi joins test key presence without repeating a transaction for keys
    stored on several dimension rows, so jobs that only need the transaction
    columns avoid both the repetition and a later de-duplication shuffle.
    """
    return known(transactions, lookups, "account_owner", "branch", "channel")
