"""Balances against SQL, over clean tables and over ones with nulls and repeated rows."""

import pytest

from bankpulse.plans import statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_balances(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(statements.account_statement_balance(spark, folder), folder, statements.ACCOUNT_STATEMENT_BALANCE_SQL)
