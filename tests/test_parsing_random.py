"""Random messages (made up for the test) against a plain-Python statement of the rules."""

import datetime as dt
import json
import random
import re

from bankpulse.functions.parsing import classify_messages

FIELDS = ["transaction_id", "account_id", "branch_id", "channel_id", "transaction_timestamp",
          "transaction_amount"]
TIME_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def _time_ok(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return abs(v) <= 9_223_372_036_854
    if not isinstance(v, str) or not TIME_TEXT.fullmatch(v):
        return False
    text = v if re.search(r"(Z|[+-]\d{2}:\d{2})$", v) else v + "Z"
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


def expected(text):
    """(reason, bad fields) under the stated rules."""
    if text is None:
        return "null_value", []
    try:
        obj = json.loads(text, object_pairs_hook=_no_repeats)
    except ValueError:
        return "not_json_object", []
    if not isinstance(obj, dict):
        return "not_json_object", []
    bad = []
    for f in FIELDS:
        if f not in obj or obj[f] is None:
            continue
        v = obj[f]
        if f == "transaction_id":
            ok = isinstance(v, str)
        elif f == "transaction_amount":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        elif f == "transaction_timestamp":
            ok = _time_ok(v)
        else:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        if not ok:
            bad.append(f)
    return ("bad_field", bad) if bad else (None, [])


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _value(rng: random.Random, field: str):
    kind = rng.choice(["str", "int", "bigint", "float", "bool", "null", "list", "obj", "time", "numstr"])
    if kind == "str":
        return rng.choice(["x", "", "t-1", "ünïcode", 'a"b'])
    if kind == "int":
        return rng.randint(-1000, 1000)
    if kind == "bigint":
        return rng.choice([2**31 - 1, 2**31, -2**31, -2**31 - 1, 2**40, 1740846924, 1740846924000])
    if kind == "float":
        return rng.choice([1.5, -0.25, 1.0, 1e3, 12345678.9])
    if kind == "bool":
        return rng.choice([True, False])
    if kind == "null":
        return None
    if kind == "list":
        return [1, 2]
    if kind == "obj":
        return {"a": 1}
    if kind == "numstr":
        return rng.choice(["12", "1.5", "-3"])
    return rng.choice([
        "2025-03-14T09:12:00Z", "2025-03-14 09:12:00", "2025-03-14T09:12:00.5+02:00",
        "2025-03-14T09:12:00.123456-05:30", "2025-03-14T09:12:00.1234567Z", "2025-02-30 10:00:00",
        "2025-03-14", "14/03/2025 09:12", "20250314", "2025-03-14T25:00:00Z", "2025-03-14t09:12:00z",
    ])


def _message(rng: random.Random) -> str | None:
    shape = rng.random()
    if shape < 0.03:
        return None
    if shape < 0.08:
        return rng.choice(["", "not json", "[1]", '"s"', "{", '{"account_id":1} x', " {}\n"])
    obj = {}
    for f in FIELDS:
        if rng.random() < 0.75:
            obj[f] = _value(rng, f) if rng.random() < 0.35 else _typical(rng, f)
    if rng.random() < 0.1:
        obj["Account_ID"] = "x"
    if rng.random() < 0.1:
        obj["memo"] = "m" * rng.randint(0, 3000)
    return json.dumps(obj, ensure_ascii=rng.random() < 0.5)


def _typical(rng: random.Random, f: str):
    return {
        "transaction_id": "id-%d" % rng.randint(0, 99),
        "account_id": rng.randint(1, 10**9),
        "branch_id": rng.randint(1, 200),
        "channel_id": rng.randint(0, 9),
        "transaction_timestamp": "2025-03-%02dT%02d:00:00Z" % (rng.randint(1, 31), rng.randint(0, 23)),
        "transaction_amount": round(rng.uniform(-500, 500), 2),
    }[f]


def test_random_messages_follow_the_rules(spark):
    rng = random.Random(20250314)
    texts = [_message(rng) for _ in range(600)]
    rows = [(0, i, None if t is None else bytearray(t.encode("utf-8"))) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r["offset"]: (r["reason"], list(r["bad_fields"])) for r in classify_messages(df).select("offset", "reason", "bad_fields").collect()}
    mismatches = [(texts[i], got[i], expected(texts[i])) for i in range(len(texts))
                  if got[i] != expected(texts[i])]
    assert not mismatches, mismatches[:5]
