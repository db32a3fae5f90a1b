"""Values that are rare in a crawl but must not change results."""

from __future__ import annotations

import datetime as dt

from rentlens.functions.casts import lenient_int
from rentlens.operators.sketches import approx_distinct
from rentlens.plans.crawl_history import site_crawl_freshness


def test_long_fractions_are_truncated(spark):
    texts = ["0." + "9" * 28, "-7." + "9" * 60, "12." + "9" * 40 + "e1", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    assert [r[0] for r in df.select(lenient_int("price", df.schema["price"].dataType)).collect()] == [0, -7, 129, 5]


def test_the_empty_region_key_is_counted(spark):
    df = spark.createDataFrame([("ca", ""), ("ca", ""), ("fl", ""), ("fl", "bay")], "state string, region_first string")
    assert {tuple(r) for r in approx_distinct(df, "state", "region_first", "n").collect()} == {("ca", 1), ("fl", 2)}


def test_freshness_is_measured_against_the_whole_crawl(spark):
    day = dt.datetime(2026, 1, 1)
    posts = spark.createDataFrame([(1, "s", day), (2, None, day + dt.timedelta(days=3))], "id long, region_url string, scraped_at timestamp")
    sites = spark.createDataFrame([("s", "bay", "ca")], "region_url string, region string, state string")
    assert site_crawl_freshness(posts, sites).first()["days_behind"] == 3
