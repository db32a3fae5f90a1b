"""The batch job's publishing, reruns, incremental refresh, partitioned storage and plans."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from rentlens.jobs import reports as jobs
from rentlens.operators.cleaning import clean_listings
from rentlens.plans.batch import compute_reports, publish_listing_reports, read_published_reports, reports_long
from rentlens.plans.incremental import committed_days, publish_committed, refresh_reports, utc_day, write_pending_partials
from rentlens.plans.reports import REPORT_NAMES, REPORTS
from rentlens.plans.storage import read_by_state, write_by_state
from rentlens.sources.sinks import write_report
from rentlens.sources.tables import read_table


def _long(df):
    return Counter(tuple(r) for r in df.collect())


def _expected_long(raw):
    reports, summary = compute_reports(clean_listings(raw))
    try:
        return _long(reports_long(reports))
    finally:
        summary.unpersist()


def test_rerun_replaces_outputs_and_leaves_siblings(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "rental_posts")
    out = os.path.join(scratch_dir, "reports")
    os.makedirs(os.path.join(out, "other_job"))
    with open(os.path.join(out, "other_job", "keep.txt"), "w") as f:
        f.write("untouched")
    stale = spark.createDataFrame([("zz", 1.0)], "state string, avg_price double")
    write_report(stale, out, "cheapest_states")
    publish_listing_reports(raw, out)
    first = _long(read_published_reports(spark, out))
    publish_listing_reports(raw, out)
    assert _long(read_published_reports(spark, out)) == first == _expected_long(raw)
    assert open(os.path.join(out, "other_job", "keep.txt")).read() == "untouched"
    assert sorted(d for d in os.listdir(out) if d != "other_job") == sorted(REPORT_NAMES)


def test_csv_output_keeps_key_spaces(spark, scratch_dir):
    df = spark.createDataFrame([("bay ", 1.0), (" bay", 2.0)], "region_first string, avg_price double")
    write_report(df, scratch_dir, "r", format="csv")
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(os.path.join(scratch_dir, "r"))
    assert sorted(r["region_first"] for r in back.collect()) == [" bay", "bay "]


def _assert_published_after(spark, out, raw, days, places):
    """The reports published for the days at `places` cover all rows up to each of them."""
    by_day = spark.read.parquet(os.path.join(out, "reports_by_day"))
    assert by_day.select("day").distinct().count() <= raw.select(utc_day()).distinct().count()
    for day in (days[i] for i in places):
        published = by_day.where(F.col("day") == day).select("report", "category", "series", "value")
        assert _long(published) == _expected_long(raw.where(utc_day() <= F.lit(day))), day


def test_incremental_prefixes_and_restart(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "rental_posts")
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    first = refresh_reports(raw, state, out, max_batches=20)
    assert first == sorted(first) and len(first) == 20
    day = F.date_from_unix_date(F.floor(F.unix_micros("scraped_at") / F.lit(86_400_000_000)).cast("int"))
    prefix = raw.where(day.isin(first))
    assert _long(read_published_reports(spark, out)) == _expected_long(prefix)
    # A run that stops after writing partials but before committing them counts nothing.
    stopped = list(write_pending_partials(raw, state, max_batches=15)[1])
    refresh_reports(raw, state, out, max_batches=0)
    assert _long(read_published_reports(spark, out)) == _expected_long(prefix)
    assert [r["day"] for r in committed_days(spark, state).orderBy("day").collect()] == first
    one_by_one = refresh_reports(raw, state, out, max_batches=2)
    assert one_by_one == stopped[:2]
    assert _long(read_published_reports(spark, out)) == _expected_long(raw.where(day.isin(first + one_by_one)))
    second = refresh_reports(raw, state, out)
    assert second[: len(stopped) - 2] == stopped[2:]
    assert refresh_reports(raw, state, out) == []
    assert _long(read_published_reports(spark, out)) == _expected_long(raw)
    _assert_published_after(spark, out, raw, first + one_by_one + second, [0, 1, 7, 19, 20, 21, 60, -1])


def test_rows_that_arrive_later_for_a_committed_day_count(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "rental_posts")
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    half = raw.where("id % 2 = 0")
    refresh_reports(half, state, out)
    assert _long(read_published_reports(spark, out)) == _expected_long(half)
    # A run that stops before its commit changes nothing, although it saw more rows of these days.
    write_pending_partials(raw, state)
    publish_committed(spark, state, out)
    assert _long(read_published_reports(spark, out)) == _expected_long(half)
    days = refresh_reports(raw, state, out)
    assert days
    assert _long(read_published_reports(spark, out)) == _expected_long(raw)
    _assert_published_after(spark, out, raw, days, [0, 5, -1])


def test_incremental_starts_with_a_batch_without_complete_rows(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "rental_posts")
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    refresh_reports(raw.where("price is null"), state, out)
    assert read_published_reports(spark, out).count() == 0
    refresh_reports(raw, state, out)
    assert _long(read_published_reports(spark, out)) == _expected_long(raw)


def test_partitioned_storage_round_trip_and_pruning(spark, odd, scratch_dir):
    listings = jobs.cleaned_listings(spark, odd)
    path = os.path.join(scratch_dir, "by_state")
    write_by_state(listings, path)
    write_by_state(listings, path)
    back = read_by_state(spark, path, listings.schema)
    assert back.dtypes == listings.dtypes
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in listings.collect())
    ca = back.where(F.col("state") == "ca")
    assert ca.count() == listings.where(F.col("state") == "ca").count()
    plan = ca._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "state#" in partition_filters and "= ca" in partition_filters


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf01):
    listings = jobs.cleaned_listings(spark, sf01)
    for spec in REPORTS:
        plan = _plan(jobs.__dict__[spec.name](spark, sf01))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        if spec.kind != "counts":
            assert "TakeOrderedAndProject" in plan
        if spec.state:
            assert f"PushedFilters: [IsNotNull(state), EqualTo(state,{spec.state})]" in plan
    assert "description" not in _plan(listings.select("price"))


def test_incremental_on_empty_input_publishes_empty_reports(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "rental_posts").limit(0)
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    assert refresh_reports(raw, state, out) == []
    published = read_published_reports(spark, out)
    assert published.count() == 0
    for spec in REPORTS:
        assert tuple(spark.read.parquet(os.path.join(out, spec.name)).columns) == spec.columns


def test_batch_reports_read_the_cached_summary_not_the_files(spark, sf01):
    reports, summary = compute_reports(jobs.cleaned_listings(spark, sf01))
    try:
        summary.count()
        for name, df in reports.items():
            plan = df._jdf.queryExecution().executedPlan()
            if plan.nodeName() == "AdaptiveSparkPlan":
                plan = plan.inputPlan()
            leaves = plan.collectLeaves()
            names = {leaves.apply(i).nodeName() for i in range(leaves.size())}
            assert names == {"InMemoryTableScan"}, (name, names)
    finally:
        summary.unpersist()


def test_single_report_is_one_scan_and_one_shuffle(spark, sf01):
    for spec in REPORTS:
        # The adaptive plan before it runs prints the initial physical plan, exchanges included.
        text = jobs.__dict__[spec.name](spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert text.count("Exchange hashpartitioning") == 1, spec.name
        assert text.count("FileScan parquet") == 1, spec.name
