"""Price drop alerts from a stream: the same for every order of arrival, batch size and restart."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from rentlens.streaming.price_drops import GROUPS, read_price_drops, start_price_drops
from rentlens.streaming.reports import listing_row_stream

SCHEMA = "id long, price string, scraped_at timestamp"
START = dt.datetime(2026, 3, 1)


def made_up_sightings(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    prices = ["900", " 900 ", "1450.75", "1450", "call", None, "$1,395", "1e3", "-1"]
    rows = {(rng.randrange(12), START + dt.timedelta(hours=rng.randrange(200))): rng.choice(prices) for _ in range(150)}
    rows = [(i, price, at) for (i, at), price in rows.items()]
    return rows + rng.sample(rows, 20)  # copies


def expected(rows) -> list[tuple]:
    rents = {None: None, "call": None, "$1,395": None, "1450.75": 1450, "1e3": 1000}
    seen = defaultdict(dict)
    for i, price, at in rows:
        rent = rents[price] if price in rents else int(price)
        if rent is not None:
            seen[i][at] = rent
    found = []
    for i, by_time in seen.items():
        in_order = sorted(by_time.items())
        found += [(i, at, before, rent) for (_, before), (at, rent) in zip(in_order, in_order[1:]) if rent < before]
    return sorted(found)


@pytest.mark.parametrize("n_batches", [1, 7])
def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path, n_batches):
    rows = made_up_sightings(5)
    random.Random(n_batches).shuffle(rows)
    watch, target, checkpoint = (str(tmp_path / name) for name in ("in", "alerts", "checkpoint"))
    for n in range(n_batches):
        arrived = rows[n::n_batches]
        spark.createDataFrame(arrived, SCHEMA).coalesce(1).write.mode("append").parquet(watch)
        stream = listing_row_stream(spark, watch, spark.createDataFrame([], SCHEMA).schema)
        start_price_drops(stream, target, checkpoint, snapshot_every=3).awaitTermination()  # a restart each time
        so_far = [row for m in range(n + 1) for row in rows[m::n_batches]]
        assert sorted(map(tuple, read_price_drops(spark, target).collect())) == expected(so_far)
    assert len(expected(rows)) > 20


def test_state_has_few_rows_however_many_listings(spark, tmp_path):
    # Made-up sightings: each of 3,000 listings twice, every third with a lower rent the second time.
    watch, target, checkpoint = (str(tmp_path / name) for name in ("in", "alerts", "checkpoint"))
    rows = [(i, "900" if n and i % 3 == 0 else "1000", START + dt.timedelta(days=n)) for i in range(3000) for n in range(2)]
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(watch)
    query = start_price_drops(listing_row_stream(spark, watch, spark.createDataFrame([], SCHEMA).schema), target, checkpoint)
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= GROUPS
    assert sorted(map(tuple, read_price_drops(spark, target).collect())) == expected(rows)
