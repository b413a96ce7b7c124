"""Seeded generators of invented dimension tables, as distributed Spark jobs.

Every value is drawn from a hash of (seed, draw tag, row id): the first eight
hex digits of an MD5 digest read as an unsigned 32-bit number.  A row's values
therefore depend only on the parameters, never on the partitioning or the
number of executors, and the tables can be generated at any size with
``spark.range``.  Names and cities are built from syllables by rule, so the
word lists stay short while the generated vocabulary is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEED = 42
ACCOUNT_TYPES = ("Savings", "Checking")
# Opening dates are drawn from this half-open range: 2020-12-31 never occurs.
OPEN_DATE_START = "2010-01-01"
OPEN_DATE_END = "2020-12-31"
# Fixed channel rows: id and name.
CHANNELS = ((1, "ATM"), (2, "Online"), (3, "Mobile"), (4, "In-Person"))
# Domains reserved for examples (RFC 2606).
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")
# Syllables combined into invented names and the endings of invented city names.
SYLLABLES = (
    "al", "an", "ar", "bel", "bri", "cor", "dan", "del", "dor", "el", "en", "fal", "fen", "gar",
    "hal", "is", "jen", "kel", "lan", "lor", "mar", "mel", "mor", "nan", "nor", "or", "pel",
    "quin", "ral", "ren", "ros", "sal", "sen", "tal", "ten", "tor", "ul", "val", "ven", "wyn",
)
CITY_ENDINGS = ("field", "ford", "haven", "mere", "port", "ridge", "stead", "ton", "vale", "wick")


def draw(seed: int, tag: str, id_col: Column) -> Column:
    """Uniform integer in [0, 2^32) fixed by (seed, tag, id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(values: tuple[str, ...], seed: int, tag: str, id_col: Column) -> Column:
    """One of ``values``, drawn uniformly by (seed, tag, id)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, tag, id_col) % len(values) + 1).cast("int"))


def word(seed: int, tag: str, id_col: Column, syllables: int) -> Column:
    """An invented capitalised word of ``syllables`` syllables."""
    parts = [pick(SYLLABLES, seed, f"{tag}.{k}", id_col) for k in range(syllables)]
    return F.initcap(F.concat(*parts))


def city(seed: int, tag: str, id_col: Column) -> Column:
    """An invented city name: two syllables and an ending."""
    return F.concat(word(seed, tag, id_col, 2), pick(CITY_ENDINGS, seed, f"{tag}.end", id_col))


def _conform(df: DataFrame, template: DataFrame | None) -> DataFrame:
    """Columns renamed, ordered and typed like ``template`` (by position)."""
    if template is None:
        return df
    fields = template.schema.fields
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)])


def generate_accounts(spark: SparkSession, n: int = 200, n_customers: int = 100,
                      seed: int = DEFAULT_SEED, template: DataFrame | None = None) -> DataFrame:
    """Accounts 1..n: uniform owner in 1..n_customers, even odds of type, uniform open date."""
    if n_customers < 1:
        raise ValueError("n_customers must be positive")
    i = F.col("id")
    days = F.datediff(F.lit(OPEN_DATE_END).cast("date"), F.lit(OPEN_DATE_START).cast("date"))
    opened = F.date_add(F.lit(OPEN_DATE_START).cast("date"), (draw(seed, "open", i) % days).cast("int"))
    df = spark.range(1, n + 1).select(
        i.alias("account_id"),
        (draw(seed, "owner", i) % n_customers + 1).alias("customer_id"),
        F.element_at(F.array(*[F.lit(t) for t in ACCOUNT_TYPES]),
                     (draw(seed, "type", i) % 2 + 1).cast("int")).alias("account_type"),
        F.date_format(opened, "yyyy-MM-dd").alias("account_open_date"),
    )
    return _conform(df, template)


def generate_customers(spark: SparkSession, n: int = 100, seed: int = DEFAULT_SEED,
                       template: DataFrame | None = None) -> DataFrame:
    """Customers 1..n with an invented two-word name and an unrelated example address."""
    i = F.col("id")
    name = F.concat_ws(" ", word(seed, "first", i, 2), word(seed, "last", i, 3))
    local = F.concat(F.lower(word(seed, "mail.a", i, 2)), F.lit("."),
                     F.lower(word(seed, "mail.b", i, 2)),
                     F.lpad((draw(seed, "mail.n", i) % 1000).cast("string"), 3, "0"))
    email = F.concat(local, F.lit("@"), pick(EMAIL_DOMAINS, seed, "mail.domain", i))
    df = spark.range(1, n + 1).select(i.alias("customer_id"), name.alias("customer_name"),
                                      email.alias("customer_email"))
    return _conform(df, template)


def generate_branches(spark: SparkSession, n: int = 20, seed: int = DEFAULT_SEED,
                      template: DataFrame | None = None) -> DataFrame:
    """Branches 1..n named '<city> Branch', with an independently drawn city."""
    i = F.col("id")
    df = spark.range(1, n + 1).select(
        i.alias("branch_id"),
        F.concat(city(seed, "name", i), F.lit(" Branch")).alias("branch_name"),
        city(seed, "city", i).alias("branch_city"),
    )
    return _conform(df, template)


def generate_channels(spark: SparkSession, template: DataFrame | None = None) -> DataFrame:
    """The four fixed channel rows."""
    values = ", ".join(f"({cid}, '{name}')" for cid, name in CHANNELS)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t(channel_id, channel_name)").select(
        F.col("channel_id").cast("bigint"), "channel_name")
    return _conform(df, template)
