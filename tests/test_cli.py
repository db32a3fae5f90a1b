"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

import os

import pytest

from rentlens.__main__ import available_jobs, main
from rentlens.jobs import quality, reports
from rentlens.plans.reports import REPORTS
from rentlens.sources.sinks import read_versions
from tests.test_operators import EDGE_CSV, EXPECTED


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert "cheapest_states" in jobs and "listing_reports_batch" in jobs and "raw_null_profile" in jobs


def test_main_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "cheapest")
    main(["cheapest_states", sf001, "--output", out])
    got = [tuple(r) for r in spark.read.parquet(out).orderBy("avg_price", "state").collect()]
    want = [tuple(r) for r in reports.cheapest_states(spark, sf001).collect()]
    assert got == want


def test_csv_file_in_and_twelve_named_reports_out(spark, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    main(["csv_file_reports", EDGE_CSV, "--publish", out])
    newest = read_versions(spark, out, {spec.name: spec.schema for spec in REPORTS})
    for spec in REPORTS:
        got = [tuple(r) for r in newest[spec.name].collect()]
        assert sorted(got, key=str) == sorted(EXPECTED[spec.name], key=str), spec.name


def test_publishing_folder_is_refused_for_jobs_that_publish_nothing(sf001, scratch_dir):
    with pytest.raises(SystemExit):
        main(["cheapest_states", sf001, "--publish", scratch_dir])


@pytest.mark.parametrize("job", [reports.listing_reports_batch, reports.store_clean_listings_by_state, quality.latest_sighting_per_listing])
def test_second_run_replaces_the_first(spark, sf001, job):
    first = job(spark, sf001)
    files, rows = set(first.inputFiles()), first.count()
    again = job(spark, sf001)
    assert again.count() == rows
    assert {os.path.dirname(f) for f in again.inputFiles()} == {os.path.dirname(f) for f in files}
    assert not any(os.path.exists(f.removeprefix("file://")) for f in files)
