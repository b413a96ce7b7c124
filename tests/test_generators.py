"""Generated dimensions: dense unique ids, valid domains, reproducible on any layout."""

from pyspark.sql import functions as F

from bankpulse.sources import synthetic


def test_accounts_rules(spark):
    df = synthetic.generate_accounts(spark, n=5000, n_customers=300, seed=7)
    s = df.agg(F.count("*").alias("n"), F.count_distinct("account_id").alias("u"),
               F.min("account_id").alias("lo"), F.max("account_id").alias("hi"),
               F.min("customer_id").alias("cmin"), F.max("customer_id").alias("cmax"),
               F.min("account_open_date").alias("dmin"), F.max("account_open_date").alias("dmax"),
               F.avg((F.col("account_type") == "Savings").cast("int")).alias("savings")).first()
    assert (s.n, s.u, s.lo, s.hi) == (5000, 5000, 1, 5000)
    assert 1 <= s.cmin and s.cmax <= 300
    assert "2010-01-01" <= s.dmin and s.dmax <= "2020-12-30"
    assert 0.46 < s.savings < 0.54
    assert set(r[0] for r in df.select("account_type").distinct().collect()) == {"Savings", "Checking"}


def test_open_dates_cover_range_uniformly(spark):
    df = synthetic.generate_accounts(spark, n=20000, seed=3)
    years = {r[0]: r[1] for r in df.groupBy(F.substring("account_open_date", 1, 4)).count().collect()}
    assert sorted(years) == [str(y) for y in range(2010, 2021)]
    assert max(years.values()) / min(years.values()) < 1.25


def test_same_rows_on_any_layout(spark):
    a = synthetic.generate_customers(spark, n=500, seed=11)
    b = synthetic.generate_customers(spark, n=500, seed=11).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = synthetic.generate_customers(spark, n=500, seed=12)
    assert sorted(a.collect()) != sorted(c.collect())


def test_customers_and_branches_text(spark):
    cust = synthetic.generate_customers(spark, n=300).collect()
    assert all(len(r.customer_name.split()) >= 2 for r in cust)
    assert all(r.customer_email.split("@")[1] in synthetic.EMAIL_DOMAINS for r in cust)
    br = synthetic.generate_branches(spark, n=200).collect()
    assert all(r.branch_name.endswith(" Branch") and r.branch_city for r in br)
    assert sum(r.branch_name[: -len(" Branch")] != r.branch_city for r in br) > 190


def test_channels(spark):
    rows = sorted(tuple(r) for r in synthetic.generate_channels(spark).collect())
    assert rows == [(1, "ATM"), (2, "Online"), (3, "Mobile"), (4, "In-Person")]


def test_template_types(spark):
    template = spark.createDataFrame([], "account_id bigint, customer_id bigint, account_type string, account_open_date string")
    df = synthetic.generate_accounts(spark, template=template)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in template.schema]
