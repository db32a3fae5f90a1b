"""Approximate queries against exact answers computed in DuckDB, within their stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from rentlens.jobs import analytics
from rentlens.plans.oracles import with_listings
from tests.conftest import duck_rows


def _prices_by(tables, key, where=""):
    rows = duck_rows(tables, with_listings(f"SELECT {key}, price FROM listings WHERE price IS NOT NULL {where}"))
    out = defaultdict(list)
    for k, p in rows:
        out[k].append(p)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, value, fraction):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - fraction * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_median_within_rank_bound(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    exact = _prices_by(sf01, "state")
    got = analytics.approx_median_price_by_state(spark, sf01).collect()
    assert {r["state"] for r in got} == set(exact)
    for r in got:
        assert r["n_priced"] == len(exact[r["state"]])
        assert _rank_ok(exact[r["state"]], r["approx_median_price"], 0.5)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_deciles_within_rank_bound(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    exact = _prices_by(sf01, "region_first", "AND state = 'ca'")
    got = analytics.approx_price_deciles_by_region_ca(spark, sf01).collect()
    assert {r["region_first"] for r in got} == set(exact)
    for r in got:
        deciles = r["price_deciles"]
        assert len(deciles) == 9 and deciles == sorted(deciles)
        for i, v in enumerate(deciles):
            assert _rank_ok(exact[r["region_first"]], v, (i + 1) / 10)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_regions_within_five_percent(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    exact = dict(duck_rows(sf01, with_listings("SELECT state, count(DISTINCT region_first) FROM listings GROUP BY state")))
    got = {r["state"]: r["approx_regions"] for r in analytics.approx_distinct_regions_by_state(spark, sf01).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert math.floor(n * 0.95) <= got[state] <= math.ceil(n * 1.05)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_listings_within_five_percent(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    exact = {
        s: (rows, ids)
        for s, rows, ids in duck_rows(
            sf01, "SELECT state, count(*), count(DISTINCT id) FROM rental_posts WHERE state IS NOT NULL GROUP BY state"
        )
    }
    got = analytics.approx_distinct_listings_by_state(spark, sf01).collect()
    assert {r["state"] for r in got} == set(exact)
    for r in got:
        rows, ids = exact[r["state"]]
        assert r["n_rows"] == rows
        assert abs(r["approx_listings"] - ids) <= 0.05 * ids


def test_heavy_regions_bounds(spark, odd):
    counts = {(s, k): c for s, k, c in duck_rows(odd, with_listings("SELECT state, region_first, count(*) FROM listings GROUP BY ALL"))}
    total = sum(counts.values())
    got = {(r["state"], r["region_first"]): r["approx_count"] for r in analytics.approx_heavy_regions(spark, odd).collect()}
    for pair, c in counts.items():
        if c >= 0.01 * total:
            assert pair in got
        if c < 0.005 * total:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - counts[pair]) <= 0.005 * total
