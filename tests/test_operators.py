"""Cleaning and report operators on small hand-built inputs with hand-computed answers.

The listing rows in tests/data/edge_listings.csv are made up for these tests: region
keys with and without spaces around '/', a key shared by two states, an exact copy, a
NULL in an unused kept column, an unparseable and a fractional price, a type variant,
flags of 2 and a leading '/'.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.aggregates import category_counts, flag_counts, group_mean
from rentlens.operators.cleaning import (
    add_region_first,
    cast_integers,
    clean_listings,
    drop_columns,
    drop_incomplete,
    filter_state,
)
from rentlens.operators.ranking import bottom_k, top_k, top_k_within
from rentlens.operators.shaping import project_columns, report_series
from rentlens.plans.batch import all_reports, compute_reports
from rentlens.plans.reports import REPORTS, build_report
from rentlens.sources.tables import read_listings

EDGE_CSV = os.path.join(os.path.dirname(__file__), "data", "edge_listings.csv")

EXPECTED = {
    "cheapest_regions": [("gulf", 600.0), ("springfield", 700.0), ("", 800.0), ("bay", 1500.0), ("bay ", 1500.0), ("keys", None)],
    "cheapest_states": [("fl", 500.0), ("CA", 800.0), ("ca", 1260.0)],
    "cheapest_regions_ca": [("springfield", 900.0), ("bay", 1500.0), ("bay ", 1500.0)],
    "cheapest_regions_fl": [("springfield", 300.0), ("gulf", 600.0), ("keys", None)],
    "type_counts_by_region_ca": [("bay", 0, 0, 0, 1), ("bay ", 1, 1, 0, 0), ("springfield", 0, 0, 2, 0)],
    "type_counts_by_state": [("CA", 1, 0, 0, 0), ("ca", 1, 1, 2, 1), ("fl", 1, 0, 0, 1)],
    "largest_homes_by_state": [("fl", 1000.0), ("ca", 740.0), ("CA", 400.0)],
    "largest_homes_by_region_ca": [("bay", 900.0), ("springfield", 800.0), ("bay ", 600.0)],
    "bedroom_counts_by_region_ca": [("bay", 0, 0, 1, 0, 0), ("bay ", 1, 1, 0, 0, 0), ("springfield", 0, 0, 0, 2, 0)],
    "bedroom_counts_by_state": [("CA", 0, 1, 0, 0, 0), ("ca", 1, 1, 1, 2, 0), ("fl", 0, 1, 1, 0, 1)],
    "pet_counts_by_state": [("CA", 0, 0, 0), ("ca", 1, 2, 4), ("fl", 1, 2, 3)],
    "pet_counts_by_region_ca": [("bay", 0, 0, 1), ("bay ", 1, 2, 1), ("springfield", 0, 0, 2)],
}


@pytest.fixture(scope="module")
def edge(spark):
    return read_listings(spark, EDGE_CSV)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_edge_cleaning_keeps_ten_rows(spark, edge, ansi):
    cleaned = clean_listings(edge)
    assert cleaned.count() == 10
    assert dict(cleaned.dtypes)["price"] == "int"
    assert dict(cleaned.dtypes)["baths"] == "int"
    by_id = {r["id"]: r for r in cleaned.collect()}
    assert by_id[2]["baths"] == 1 and by_id[9]["price"] == 1200 and by_id[7]["price"] is None
    assert by_id[10]["region_first"] == "" and by_id[1]["region_first"] == "bay "
    assert 6 not in by_id and 11 not in by_id


@pytest.mark.parametrize("spec", REPORTS, ids=lambda s: s.name)
def test_edge_reports(spark, edge, ansi, spec):
    got = [tuple(r) for r in build_report(clean_listings(edge), spec).collect()]
    if spec.kind == "counts":
        assert sorted(got) == sorted(EXPECTED[spec.name])
    else:
        assert got == EXPECTED[spec.name]


def test_reports_from_summary_equal_direct(spark, edge):
    listings = clean_listings(edge)
    reports, summary = compute_reports(listings)
    direct_reports = all_reports(listings)
    try:
        for spec in REPORTS:
            direct = [tuple(r) for r in direct_reports[spec.name].collect()]
            rolled = [tuple(r) for r in reports[spec.name].collect()]
            assert sorted(direct, key=str) == sorted(rolled, key=str), spec.name
    finally:
        summary.unpersist()


def test_region_counts_add_up_to_state_row(spark, edge):
    listings = clean_listings(edge)
    for region_report, state_report in (
        ("type_counts_by_region_ca", "type_counts_by_state"),
        ("bedroom_counts_by_region_ca", "bedroom_counts_by_state"),
        ("pet_counts_by_region_ca", "pet_counts_by_state"),
    ):
        spec_r = next(s for s in REPORTS if s.name == region_report)
        spec_s = next(s for s in REPORTS if s.name == state_report)
        regions = build_report(listings, spec_r).collect()
        ca = [r for r in build_report(listings, spec_s).collect() if r["state"] == "ca"][0]
        for c in spec_r.counts:
            assert sum(r[c] for r in regions) == ca[c]


def test_empty_input_gives_empty_reports_with_schema(spark, edge):
    empty = clean_listings(edge.limit(0))
    for spec in REPORTS:
        out = build_report(empty, spec)
        assert out.count() == 0
        assert tuple(out.columns) == spec.columns


def test_no_florida_rows_gives_empty_florida_ranking(spark, edge):
    spec = next(s for s in REPORTS if s.name == "cheapest_regions_fl")
    assert build_report(clean_listings(edge.where("state != 'fl'")), spec).count() == 0


def test_ties_break_by_key_under_any_partitioning(spark):
    rows = [(f"k{i:02d}", 5.0) for i in range(12)]
    df = spark.createDataFrame(rows, "key string, m double")
    for parts in (1, 3, 7):
        spread = df.repartition(parts)
        assert [r["key"] for r in bottom_k(spread, "m", "key").collect()] == [f"k{i:02d}" for i in range(10)]
        assert [r["key"] for r in top_k(spread, "m", "key").collect()] == [f"k{i:02d}" for i in range(10)]


def test_nan_row_goes_empty_text_stays(spark):
    schema = "region string, state string, type string, price string, sqfeet long, beds int, baths double, cats_allowed int, dogs_allowed int, extra string"
    df = spark.createDataFrame(
        [("a", "ca", "house", "100", 500, 1, float("nan"), 1, 1, "x"), ("a", "ca", "house", "100", 500, 1, 1.0, 1, 1, "")],
        schema,
    )
    out = clean_listings(df).collect()
    assert len(out) == 1 and out[0]["extra"] == ""


def test_out_of_range_values_become_null(spark, ansi):
    schema = "region string, state string, type string, price string, sqfeet long, beds int, baths double, cats_allowed int, dogs_allowed int"
    df = spark.createDataFrame(
        [("a", "ca", "house", "3000000000", 3_000_000_000, 1, 3e9, 1, 1), ("a", "ca", "house", " 1e4 ", 12, 2, -1.5, 0, 0)],
        schema,
    )
    rows = sorted(clean_listings(df).collect(), key=lambda r: r["beds"])
    assert rows[0]["price"] is None and rows[0]["sqfeet"] is None and rows[0]["baths"] is None
    assert rows[1]["price"] == 10000 and rows[1]["baths"] == -1


def test_missing_required_column_is_named(spark, edge):
    with pytest.raises(ValueError, match="baths"):
        clean_listings(edge.drop("baths"))


def test_steps_in_order(spark, edge):
    dropped = drop_columns(edge)
    assert "description" not in dropped.columns and "lat" not in dropped.columns
    with_key = add_region_first(dropped)
    assert with_key.where("id = 10").first()["region_first"] == ""
    complete = drop_incomplete(with_key)
    assert complete.count() == 10
    cast = cast_integers(complete)
    assert dict(cast.dtypes)["sqfeet"] == "int"
    assert filter_state(cast, "CA").count() == 1


def test_generic_aggregates(spark, edge):
    listings = clean_listings(edge)
    means = {r["state"]: r["avg_price"] for r in group_mean(listings, "state", "price").collect()}
    assert means == {"ca": 1260.0, "fl": 500.0, "CA": 800.0}
    counts = category_counts(listings, "state", "beds", {"four": 4}).collect()
    assert {r["state"]: r["four"] for r in counts} == {"ca": 0, "fl": 1, "CA": 0}
    flags = flag_counts(listings, "state", {"both": (F.col("cats_allowed") == 1) & (F.col("dogs_allowed") == 1)})
    assert {r["state"]: r["both"] for r in flags.collect()} == {"ca": 1, "fl": 2, "CA": 0}


def test_top_k_within_groups(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("a", "z", None), ("b", "x", 3.0)], "g string, k string, m double")
    got = [tuple(r) for r in top_k_within(df, "g", "m", "k", k=2).orderBy("g", "rank").select("g", "rank", "k").collect()]
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_shaping(spark, edge):
    spec = next(s for s in REPORTS if s.name == "type_counts_by_state")
    report = build_report(clean_listings(edge), spec)
    long = report_series(report, "state")
    assert long.count() == 4 * report.count()
    assert dict(long.dtypes) == {"category": "string", "series": "string", "value": "double"}
    renamed = project_columns(report, {"st": "state", "apartments": "apartment_count"})
    assert renamed.columns == ["st", "apartments"]


def test_csv_with_quoted_line_break(spark, scratch_dir):
    # Made-up rows: one field holds a line break, a comma and doubled quotes.
    path = os.path.join(scratch_dir, "quoted.csv")
    with open(path, "w") as f:
        f.write('id,n,txt,st\n1,10,"one\ntwo, ""q"" x",ca\n2,20,"",fl\n3,30,plain,tx\n')
    default = read_listings(spark, path)
    assert default.count() == 4
    assert all(t == "string" for _, t in default.dtypes)
    multi = read_listings(spark, path, multiLine=True, escape='"')
    assert multi.count() == 3
    assert dict(multi.dtypes)["id"] == "int"
    assert multi.where("id = 1").first()["txt"] == 'one\ntwo, "q" x'
    assert multi.where("id = 2").first()["txt"] is None


def test_explicit_schema_skips_inference(spark):
    schema = T.StructType([T.StructField("id", T.StringType())] + [T.StructField(c, T.StringType()) for c in ("region", "price")])
    df = read_listings(spark, EDGE_CSV, schema=schema)
    assert df.schema == schema
