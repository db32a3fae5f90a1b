"""Streaming jobs on small inputs landed as files over time, against the batch results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.operators.cleaning import clean_listings
from rentlens.plans.analytics import state_summary
from rentlens.plans.batch import compute_reports, read_published_reports, reports_long
from rentlens.sources.tables import read_listing_export, read_table
from rentlens.streaming.clean_append import start_clean_append
from rentlens.streaming.export_files import start_export_ingest
from rentlens.streaming.reports import listing_row_stream, publish_from_summary, start_report_stream, summary_reports
from rentlens.streaming.state import SMALL_STATE_PARTITIONS
from rentlens.streaming.upsert import merge_batch, newest_snapshot, read_current, start_latest_upsert
from rentlens.streaming.windowed import start_daily_posts


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The sf0.001 crawl split into three row-ordered parts, delivered one by one."""
    raw = read_table(spark, sf001, "rental_posts")
    base = str(tmp_path_factory.mktemp("landing"))
    staged = raw.withColumn("_seq", F.monotonically_increasing_id()).repartitionByRange(3, "_seq")
    staged = staged.withColumn("_part", F.spark_partition_id())
    staged.write.partitionBy("_part").parquet(f"{base}/staged")
    parts = sorted(r["_part"] for r in spark.read.parquet(f"{base}/staged").select("_part").distinct().collect())

    def land(i, watch):
        spark.read.parquet(f"{base}/staged").where(F.col("_part") == parts[i]).select(*raw.columns).write.mode(
            "append"
        ).parquet(watch)

    return raw, parts, land


def test_report_stream_with_restarts_equals_batch(spark, landed, tmp_path):
    raw, parts, land = landed
    watch, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    for i in range(len(parts)):
        land(i, watch)
        start_report_stream(listing_row_stream(spark, watch, raw.schema), cp, out).awaitTermination()
    # A further start with nothing new must not change anything.
    start_report_stream(listing_row_stream(spark, watch, raw.schema), cp, out).awaitTermination()
    reports, summary = compute_reports(clean_listings(raw))
    assert _counter(read_published_reports(spark, out)) == _counter(reports_long(reports))
    summary.unpersist()
    assert _counter(spark.read.parquet(f"{out}/state_summary")) == _counter(state_summary(clean_listings(raw)))


def test_clean_append_exactly_once(spark, landed, tmp_path):
    raw, parts, land = landed
    watch, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    for i in range(len(parts)):
        land(i, watch)
        start_clean_append(listing_row_stream(spark, watch, raw.schema), out, cp).awaitTermination()
        start_clean_append(listing_row_stream(spark, watch, raw.schema), out, cp).awaitTermination()
    cleaned = clean_listings(raw)
    assert _counter(spark.read.parquet(out).select(*cleaned.columns)) == _counter(cleaned)


def test_daily_posts_drop_rows_later_than_allowance(spark, tmp_path):
    schema = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "rental_posts").schema
    base = {f.name: None for f in schema.fields}
    base.update(id=1, region="bay", price="900", type="house", sqfeet=500, beds=1, baths=1.0, cats_allowed=1,
                dogs_allowed=1, smoking_allowed=0, wheelchair_access=0, electric_vehicle_charge=0,
                comes_furnished=0, laundry_options="none", parking_options="none", state="ca",
                url="https://listing.example.org/1")

    def row(posted, scraped):
        values = dict(base, posted_at=posted, scraped_at=scraped)
        return tuple(values[f.name] for f in schema.fields)

    day = dt.datetime(2026, 3, 1)
    # Made-up sightings: two on day 1, one on day 10, then a day-1 row arriving too late.
    batches = [
        [row(day, day), row(day + dt.timedelta(hours=5), day + dt.timedelta(hours=6))],
        [row(day + dt.timedelta(days=10), day + dt.timedelta(days=10))],
        [row(day + dt.timedelta(hours=1), day + dt.timedelta(days=11))],
        [row(day + dt.timedelta(days=20), day + dt.timedelta(days=20))],
    ]
    watch, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(watch)
        start_daily_posts(listing_row_stream(spark, watch, schema), out, cp, lateness="2 days").awaitTermination()
    got = {(r["state"], r["day_start"]): r["n_listings"] for r in spark.read.parquet(out).collect()}
    assert got == {("ca", day): 2, ("ca", day + dt.timedelta(days=10)): 1}


def test_upsert_replay_and_late_rows(spark, tmp_path):
    schema = "id bigint, price string, scraped_at timestamp"
    t = dt.datetime(2026, 5, 1)
    target = str(tmp_path / "current")
    # Made-up sightings of two listings.
    first = spark.createDataFrame([(1, "900", t), (2, "1500", t), (1, "950", t + dt.timedelta(days=1))], schema)
    merge_batch(first, 0, target)
    late = spark.createDataFrame([(1, "800", t - dt.timedelta(days=3)), (2, "1400", t + dt.timedelta(days=2))], schema)
    merge_batch(late, 1, target)
    merge_batch(late, 1, target)  # a replayed batch gives the same table
    got = sorted(tuple(r) for r in read_current(spark, target, first.schema).collect())
    assert got == [(1, "950", t + dt.timedelta(days=1)), (2, "1400", t + dt.timedelta(days=2))]


def test_upsert_writes_small_batches_and_reads_only_what_follows_a_snapshot(spark, tmp_path):
    schema = "id bigint, price string, scraped_at timestamp"
    t = dt.datetime(2026, 5, 1)
    target = str(tmp_path / "current")
    # Made-up sightings: a hundred listings, then one of them again, four times.
    merge_batch(spark.createDataFrame([(i, "900", t) for i in range(100)], schema), 0, target, snapshot_every=3)
    for n in range(1, 5):
        again = spark.createDataFrame([(7, str(n), t + dt.timedelta(days=n))], schema)
        merge_batch(again, n, target, snapshot_every=3)
        assert spark.read.parquet(f"{target}/changes/batch={n}").count() == 1
    assert newest_snapshot(spark, target) == 2
    merge_batch(spark.createDataFrame([(7, "2", t + dt.timedelta(days=2))], schema), 2, target, snapshot_every=3)
    current = read_current(spark, target, again.schema)
    assert current.count() == 100 and current.where("id = 7").first()["price"] == "4"
    for old in ("changes/batch=0", "changes/batch=1"):
        shutil.rmtree(f"{target}/{old}")
    assert read_current(spark, target, again.schema).count() == 100


def test_export_files_read_once_across_restarts(spark, sf01, tmp_path):
    lines = pq.read_table(f"{sf01}/export_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    watch, out, cp = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    watch.mkdir()
    for name, numbered in sorted(files.items()):
        (watch / name).write_text("\n".join(line for _, line in sorted(numbered)), encoding="utf-8")
        start_export_ingest(spark, str(watch), out, cp).awaitTermination()
        start_export_ingest(spark, str(watch), out, cp).awaitTermination()
    assert _counter(spark.read.parquet(out)) == _counter(read_listing_export(spark, str(watch)))


def test_files_that_landed_together_are_read_in_one_batch(spark, tmp_path):
    # Made-up rows in five files.
    watch, cp, target = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "current")
    rows = spark.range(100).select("id", F.current_timestamp().alias("scraped_at"))
    rows.repartition(5).write.parquet(watch)
    query = start_latest_upsert(listing_row_stream(spark, watch, rows.schema), target, cp)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [100]
    assert read_current(spark, target, rows.schema).count() == 100


def test_export_files_that_landed_together_are_read_in_one_batch(spark, tmp_path):
    # Made-up export files of one record each.
    watch, out, cp = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    watch.mkdir()
    for i in range(4):
        (watch / f"{i}.csv").write_text(f"id,url\n{i},https://listing.example.org/{i}\n", encoding="utf-8")
    query = start_export_ingest(spark, str(watch), out, cp)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == ["0", "1", "2", "3"]


def test_reports_are_rolled_up_from_one_partition(spark, tmp_path):
    partitions = []

    def build(summary):
        partitions.append(summary.rdd.getNumPartitions())
        return summary.groupBy("state").count()

    summary = spark.range(40).select((F.col("id") % 4).alias("state")).repartition(8)
    publish_from_summary(str(tmp_path), {"counts": build})(summary, 0)
    assert partitions == [1]
    assert _counter(spark.read.parquet(f"{tmp_path}/counts")) == Counter({(i, 10): 1 for i in range(4)})


def _state_partitions(query):
    return {state["numShufflePartitions"] for p in query.recentProgress for state in p["stateOperators"]}


def test_report_stream_keeps_its_small_state_in_few_partitions(spark, landed, tmp_path):
    raw, _, land = landed
    watch, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        land(0, watch)
        wanted = {"state_summary": summary_reports()["state_summary"]}
        query = start_report_stream(listing_row_stream(spark, watch, raw.schema), cp, out, wanted)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _state_partitions(query) == {SMALL_STATE_PARTITIONS}


def test_daily_posts_keep_their_open_days_in_few_partitions(spark, landed, tmp_path):
    raw, _, land = landed
    watch, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        land(0, watch)
        query = start_daily_posts(listing_row_stream(spark, watch, raw.schema), out, cp)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _state_partitions(query) == {SMALL_STATE_PARTITIONS}
