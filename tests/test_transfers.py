"""Transfers between own accounts, against going through all pairs one by one."""

import datetime as dt
import random

from bankpulse.operators.transfers import own_account_transfers

START = dt.datetime(2025, 3, 1)


def one_by_one(rows, owners, gap):
    pairs = []
    for out in rows:
        for into in rows:
            if out[4] and into[4] and out[4] < 0 and into[4] == -out[4] and out[2] != into[2] and out[3] and into[3]:
                common = owners.get(out[2], set()) & owners.get(into[2], set())
                apart = abs((out[3] - into[3]).total_seconds())
                if common and apart <= gap:
                    pairs.append((apart, out[0], out[1], into[0], into[1], min(common), out, into))
    used, found = set(), []
    for _, *places, customer, out, into in sorted(pairs, key=lambda pair: pair[:5]):
        if not used & {tuple(places[:2]), tuple(places[2:])}:
            used |= {tuple(places[:2]), tuple(places[2:])}
            found.append((*places, customer, out[2], into[2], out[3], into[3], into[4]))
    return sorted(found)


def test_transfers(spark):
    rng = random.Random(6)
    owners = {account: {rng.randrange(6) for _ in range(rng.randint(1, 2))} for account in range(14)}
    rows = []
    for offset in range(500):  # invented transactions of few amounts, many at the same moment
        at = START + dt.timedelta(minutes=rng.choice([0, 1, 7, 30]) * rng.randrange(400))
        rows.append((offset % 3, offset, rng.choice([*range(14), 99, None]), rng.choice([at, at, at, None]), rng.choice([5.0, -5.0, 0.1, -0.1, 1e23, -1e23, 0.0, None])))
    table = spark.createDataFrame(rows, "partition int, offset long, account_id int, transaction_timestamp timestamp, transaction_amount double")
    accounts = [(account, owner) for account, own in owners.items() for owner in own] + [(3, None), (None, 1)]
    listed = spark.createDataFrame(accounts * 2, "account_id long, customer_id long")
    found = own_account_transfers(table, listed, 3600).collect()
    expected = one_by_one(rows, owners, 3600)
    assert len(expected) > 30
    assert sorted(map(tuple, found)) == expected
    assert own_account_transfers(table.where("false"), listed).count() == 0
