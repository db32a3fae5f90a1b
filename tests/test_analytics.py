"""Further reports and data-quality profiles against their DuckDB statements."""

from __future__ import annotations

import math

import pytest

from rentlens.jobs import analytics, quality
from rentlens.plans.oracles import ANALYTICS_ORACLES, QUALITY_ORACLES, with_listings
from tests.conftest import assert_same_rows, duck_rows

ORDERED = {"cheapest_states_named"}


@pytest.mark.parametrize("name", sorted(ANALYTICS_ORACLES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_analytics_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = getattr(analytics, name)(spark, tables)
    assert_same_rows(got.collect(), duck_rows(tables, ANALYTICS_ORACLES[name]), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(QUALITY_ORACLES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quality_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = getattr(quality, name)(spark, tables)
    assert_same_rows(got.collect(), duck_rows(tables, QUALITY_ORACLES[name]))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_price_changes_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = quality.price_changes_by_region(spark, tables)
    assert_same_rows(got.collect(), duck_rows(tables, quality.PRICE_CHANGES_BY_REGION_SQL))


def test_listing_lifetime_against_exact(spark, odd):
    history = duck_rows(
        odd,
        """SELECT arg_max_null(state, scraped_at), epoch_us(max(scraped_at)) - epoch_us(min(posted_at))
           FROM rental_posts GROUP BY id HAVING min(posted_at) IS NOT NULL""",
    )
    by_state = {}
    for state, micros in history:
        by_state.setdefault(state, []).append(micros / 86400e6)
    got = quality.listing_lifetime_by_state(spark, odd).collect()
    assert {r["state"] for r in got} == set(by_state)
    for r in got:
        days = sorted(by_state[r["state"]])
        n = len(days)
        assert r["n_listings"] == n
        assert abs(r["avg_lifetime_days"] - sum(days) / n) < 1e-6
        for value, fraction in ((r["median_lifetime_days"], 0.5), (r["p90_lifetime_days"], 0.9)):
            ranks = [i + 1 for i, d in enumerate(days) if abs(d - value) < 1e-9]
            assert any(abs(k - fraction * n) <= 0.01 * n + 1 for k in ranks)


def test_rent_outliers_against_exact_quartiles(spark, odd):
    rows = duck_rows(odd, with_listings("SELECT id, scraped_at, state, region_first, price FROM listings WHERE price IS NOT NULL"))
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[3]), []).append(r)
    expected = []
    for members in groups.values():
        prices = sorted(m[4] for m in members)
        n = len(prices)
        q1, q3 = prices[math.ceil(0.25 * n) - 1], prices[math.ceil(0.75 * n) - 1]
        for m in members:
            if m[4] < q1 - 3 * (q3 - q1) or m[4] > q3 + 3 * (q3 - q1):
                expected.append(tuple(m) + (q1, q3))
    got = analytics.rent_outliers_by_region(spark, odd).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_site_crawl_freshness_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = quality.site_crawl_freshness(spark, tables)
    assert_same_rows(got.collect(), duck_rows(tables, quality.SITE_CRAWL_FRESHNESS_SQL))
