"""The monthly replay against its SQL statement."""

from __future__ import annotations

import pytest

from toxlens.plans import backtest
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(backtest.monthly_backtest(spark, d), duck(d), backtest.MONTHLY_BACKTEST_SQL)
