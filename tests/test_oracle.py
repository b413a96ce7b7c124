"""Every batch plan that states its result as DuckDB SQL returns exactly those rows."""

import importlib

import pytest

from tests.compare import assert_same_rows

MODULES = ["ingest", "reports", "quality", "analytics", "dimensions"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"bankpulse.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{m}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_sf001(spark, sf01, fn, sql):
    assert_same_rows(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)
