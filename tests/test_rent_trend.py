"""The monthly rent trend against its SQL, on plain and on odd tables."""

from __future__ import annotations

import pytest

from rentlens.jobs.analytics import MONTHLY_RENT_TREND_SQL, monthly_rent_trend_by_state
from rentlens.plans.oracles import with_listings
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_monthly_trend_equals_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(monthly_rent_trend_by_state(spark, tables_dir).collect(), duck_rows(tables_dir, with_listings(MONTHLY_RENT_TREND_SQL)))
