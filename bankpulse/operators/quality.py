"""Data-quality reports over the topic and the lookups.

They make visible what the KPI reports silently lose or multiply: records
that fail parsing or a lookup, accounts without owners, repeated keys,
re-sent messages, gaps in the consumed offsets and late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import total_amount
from bankpulse.operators.lookup import Lookups
from bankpulse.operators.materialize import materialize
from bankpulse.sources.dimensions import Dimensions


def _account_keys(lookups: Lookups) -> DataFrame:
    """Every account id once as ``_k``, flagged by whether any of its rows names a known owner.

    One join to it instead of two on the same key leaves a hot account's records splittable.
    """
    owned = lookups.key_set("account_owner", "account_id").withColumn("_has_owner", F.lit(True))
    known = lookups.key_set("account", "account_id").join(owned, "_k", "left")
    return F.broadcast(known) if lookups.is_broadcast("account") else materialize(known)


def unmatched_transactions(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Valid transactions the enrichment drops, with a flag per failed lookup."""
    lookups.measure("account", "account_owner", "branch", "channel")
    out = transactions
    for keys, key, flag in ((_account_keys(lookups), "account_id", "_has_account"),
                            (lookups.key_set("branch", "branch_id"), "branch_id", "_has_branch"),
                            (lookups.key_set("channel", "channel_id"), "channel_id", "_has_channel")):
        keys = keys.withColumn(flag, F.lit(True))
        out = out.join(keys, out[key].cast("bigint") == keys["_k"], "left").drop("_k")
    no_account, no_branch, no_channel = (
        F.col(flag).isNull() for flag in ("_has_account", "_has_branch", "_has_channel"))
    no_customer = ~no_account & F.col("_has_owner").isNull()
    return out.select(
        "partition", "offset", "account_id", "branch_id", "channel_id", "transaction_amount",
        no_account.alias("no_account"), no_branch.alias("no_branch"),
        no_channel.alias("no_channel"), no_customer.alias("no_customer"),
    ).where(F.col("no_account") | F.col("no_branch") | F.col("no_channel") | F.col("no_customer"))


def orphan_accounts(transactions: DataFrame, dims: Dimensions, lookups: Lookups) -> DataFrame:
    """Accounts none of whose rows names a known owner, with their transaction volume."""
    owned = lookups.key_set("account_owner", "account_id")
    orphans = (
        dims.account.select("account_id").where(F.col("account_id").isNotNull()).distinct()
        .join(owned, F.col("account_id") == owned["_k"], "left_anti")
    )
    # Stored, so that the join below can split the records of a busy account.
    orphans = F.broadcast(orphans) if lookups.is_broadcast("account") else materialize(orphans)
    facts = transactions.select(F.col("account_id").cast("bigint").alias("account_id"),
                                "transaction_amount")
    volume = (
        facts.join(orphans, "account_id", "left_semi")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_transactions"),
             total_amount(F.col("transaction_amount")).alias("amount_total"))
    )
    return orphans.join(volume, "account_id", "left").select(
        "account_id",
        F.coalesce(F.col("n_transactions"), F.lit(0)).cast("long").alias("n_transactions"),
        "amount_total",
    )


def key_conflicts(dims: Dimensions) -> DataFrame:
    """Ids of account and customer tables stored on several differing rows."""
    parts = []
    for name, df, key in (("account_dimension", dims.account, "account_id"),
                          ("customer_dimension", dims.customer, "customer_id")):
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            versions.groupBy(F.col(key).alias("id"))
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_versions"))
            .where(F.col("n_versions") > 1)
            .select(F.lit(name).alias("table_name"), "id", "n_rows", "n_versions")
        )
    return parts[0].unionByName(parts[1])


def key_issues(dims: Dimensions) -> DataFrame:
    """Every key problem that changes join results, one row per (table, id, issue)."""
    parts = []
    for name, df in dims.by_table().items():
        key = df.columns[0]
        parts.append(
            df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(name).alias("table_name"), "id", F.lit("duplicate_key").alias("issue"),
                    "n_rows")
        )
    customers = dims.customer.select(F.col("customer_id").alias("_c")).where(
        F.col("_c").isNotNull()).distinct()
    accounts = dims.account.select("account_id", "customer_id")
    unknown = (
        accounts.where(F.col("customer_id").isNotNull())
        .join(customers, F.col("customer_id") == customers["_c"], "left_anti")
        .groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("account_dimension").alias("table_name"), "id",
                F.lit("unknown_customer").alias("issue"), "n_rows")
    )
    null_owner = (
        accounts.where(F.col("customer_id").isNull())
        .groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("account_dimension").alias("table_name"), "id",
                F.lit("null_customer").alias("issue"), "n_rows")
    )
    out = parts[0]
    for p in [*parts[1:], unknown, null_owner]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("id").cast("bigint").alias("id"), "issue",
                      F.col("n_rows").cast("long").alias("n_rows"))


def dormant_accounts(transactions: DataFrame, dims: Dimensions) -> DataFrame:
    """Accounts no valid transaction names, with the smallest stated owner."""
    used = transactions.select(F.col("account_id").cast("bigint").alias("_k")).where(
        F.col("_k").isNotNull()).distinct()
    accounts = dims.account.groupBy("account_id").agg(F.min("customer_id").alias("customer_id"))
    return accounts.join(used, accounts["account_id"] == used["_k"], "left_anti").select(
        F.col("account_id").cast("bigint"), F.col("customer_id").cast("bigint"))


def shared_emails(dims: Dimensions) -> DataFrame:
    """Normalised emails held by two or more distinct customer ids."""
    pairs = (
        dims.customer.select(F.lower(F.trim(F.col("customer_email"))).alias("email"),
                             F.col("customer_id").cast("bigint").alias("customer_id"))
        .where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).cast("long").alias("n_customers"),
             F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("n_customers") > 1)
    )


def duplicate_messages(transactions_with_raw: DataFrame) -> DataFrame:
    """Transaction ids seen on two or more valid records.

    Input: valid transactions carrying ``value`` and ``timestamp``.  Distinct
    payloads are counted through a SHA-256 digest, so only 32 bytes per record
    are shuffled instead of the full message.
    """
    return (
        transactions_with_raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n_copies"),
             F.count_distinct(F.sha2(F.col("value"), 256)).alias("n_distinct_values"),
             F.min("timestamp").alias("first_offset_time"),
             F.max("timestamp").alias("last_offset_time"))
        .where(F.col("n_copies") > 1)
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, gaps, broker times, null keys."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("key").isNull()).alias("n_null_key"),
    ).select(
        "partition", "first_offset", "last_offset", "n_records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "first_time", "last_time", "n_null_key",
    )


def late_arrival(transactions_with_time: DataFrame) -> DataFrame:
    """Per event day, how many records arrived within a minute, an hour, a day, or later."""
    ts = F.col("transaction_timestamp")
    lag = F.unix_micros(F.col("timestamp")) - F.unix_micros(ts)
    minute, hour, day = 60 * tc.MICROS_PER_SECOND, tc.MICROS_PER_HOUR, tc.MICROS_PER_DAY
    d = transactions_with_time.where(ts.isNotNull()).select(
        tc.utc_date(ts).alias("event_day"), lag.alias("_lag"))
    lag_c = F.col("_lag")
    return d.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(lag_c < 0).alias("n_early"),
        F.count_if((lag_c >= 0) & (lag_c < minute)).alias("n_1m"),
        F.count_if((lag_c >= minute) & (lag_c < hour)).alias("n_1h"),
        F.count_if((lag_c >= hour) & (lag_c < day)).alias("n_1d"),
        F.count_if(lag_c >= day).alias("n_later"),
        (F.max(lag_c) / F.lit(float(tc.MICROS_PER_SECOND))).alias("max_lag_seconds"),
    )


def consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """End of each partition, the consumer's newest completed offset there, and what is unread.

    ``progress`` is reduced to one row per partition before it meets the topic.
    """
    done = progress.where(F.col("completed_at").isNotNull()).groupBy("partition").agg(
        F.max("last_offset").alias("_done"))
    unread = F.col("_done").isNull() | (F.col("offset") > F.col("_done"))
    end, consumed = F.max("offset") + 1, F.max("_done")
    return messages.join(F.broadcast(done), "partition", "left").groupBy("partition").agg(
        end.alias("end_offset"),
        consumed.alias("consumed_offset"),
        F.when(consumed.isNull(), end - F.min("offset"))
        .otherwise(F.greatest(end - consumed - 1, F.lit(0))).alias("lag"),
        F.count_if(unread).alias("n_unread"),
        F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread_time"),
    ).withColumn("partition", F.col("partition").cast("int"))
