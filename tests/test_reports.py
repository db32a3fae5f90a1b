"""The cleaned table and the twelve reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from rentlens.jobs import reports as jobs
from rentlens.operators.cleaning import CLEAN_LISTINGS_SQL
from rentlens.plans.oracles import REPORT_ORACLES, with_listings
from rentlens.operators.cleaning import clean_listings
from rentlens.plans.reports import REPORTS, build_report
from tests.conftest import assert_same_rows, duck_rows


def test_clean_listings_matches_sql(spark, sf01):
    got = jobs.clean_listings(spark, sf01)
    assert got.columns[-1] == "region_first"
    assert_same_rows(got.collect(), duck_rows(sf01, CLEAN_LISTINGS_SQL))


@pytest.mark.parametrize("spec", REPORTS, ids=lambda s: s.name)
def test_report_matches_sql(spark, sf01, spec):
    got = getattr(jobs, spec.name)(spark, sf01)
    assert tuple(got.columns) == spec.columns
    ordered = spec.kind != "counts"
    assert_same_rows(got.collect(), duck_rows(sf01, REPORT_ORACLES[spec.name]), ordered=ordered)


@pytest.mark.parametrize("spec", REPORTS, ids=lambda s: s.name)
def test_report_on_odd_rows(spark, odd, spec):
    got = getattr(jobs, spec.name)(spark, odd)
    assert_same_rows(got.collect(), duck_rows(odd, REPORT_ORACLES[spec.name]), ordered=spec.kind != "counts")


@pytest.mark.parametrize("name", ["drop_unused_columns", "clean_listings_ca", "mean_price_by_state"])
def test_single_operator_queries(spark, odd, name):
    sql = getattr(jobs, f"{name.upper()}_SQL")
    if name != "drop_unused_columns":
        sql = with_listings(sql)
    assert_same_rows(getattr(jobs, name)(spark, odd).collect(), duck_rows(odd, sql))


def test_reports_do_not_depend_on_partitioning(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/rental_posts.parquet")
    for spec in REPORTS:
        one = [tuple(r) for r in build_report(clean_listings(raw.repartition(1)), spec).collect()]
        many = [tuple(r) for r in build_report(clean_listings(raw.repartition(7)), spec).collect()]
        if spec.kind == "counts":
            one, many = sorted(one), sorted(many)
        assert one == many, spec.name
