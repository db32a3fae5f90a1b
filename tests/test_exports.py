"""Export records rebuilt from numbered lines, against Python's csv module as a brute force."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.jobs import exports
from rentlens.operators.csv_records import assemble_records, field_count, parse_records
from rentlens.plans.batch import compute_reports, reports_long
from rentlens.plans.exports import export_records, read_well_formed
from rentlens.operators.cleaning import clean_export_records
from rentlens.sources.sinks import publish_versions, read_versions
from rentlens.sources.tables import EXPORT_SCHEMA, read_listing_export


def _brute_force(tables_dir):
    """Records and malformed (file, first line, fields) of the export files, via csv.reader."""
    lines = pq.read_table(f"{tables_dir}/export_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    records, malformed = [], []
    for name, numbered in files.items():
        numbered.sort()
        text = "\n".join(line for _, line in numbered)
        reader = csv.reader(io.StringIO(text, newline=""))
        header = next(reader)
        assert len(header) == 22
        read = reader.line_num
        for rec in reader:
            first, read = numbered[read][0], reader.line_num
            if not rec:
                continue
            if len(rec) != 22:
                malformed.append((name, first, len(rec)))
            rec = (rec + [""] * 22)[:22]
            records.append(tuple(None if v == "" else v for v in rec))
    return records, malformed


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf1"])
def test_records_match_csv_module(spark, request, scratch_dir, folder):
    tables = request.getfixturevalue(folder)
    expected, malformed = _brute_force(tables)
    got = [tuple(r) for r in exports.read_listing_export(spark, tables).collect()]
    assert Counter(got) == Counter(expected)
    bad = exports.export_malformed_records(spark, tables, scratch_dir).collect()
    assert Counter(tuple(r) for r in bad) == Counter(malformed)
    kept = Counter(tuple(r) for r in read_well_formed(spark, scratch_dir).collect())
    assert kept.total() == len(expected) - len(malformed) and kept <= Counter(expected)


def test_record_assembly_edge_cases(spark):
    # Made-up export lines: a quoted line break, an empty line inside and outside quotes,
    # doubled quotes, a short and a long record.
    lines = [
        ("f1", 1, "a,b,c"),
        ("f1", 2, '1,"x'),
        ("f1", 3, ""),
        ("f1", 4, 'y",z'),
        ("f1", 5, ""),
        ("f1", 6, '2,"say ""hi""",'),
        ("f1", 7, "3,only"),
        ("f1", 8, "4,p,q,r"),
        ("f2", 1, "a,b,c"),
        ("f2", 2, " 5 , , "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records = assemble_records(df)
    for block in (1, 2, 3):
        small = assemble_records(df, block_lines=block)
        assert Counter(tuple(r) for r in small.collect()) == Counter(tuple(r) for r in records.collect())
    schema = EXPORT_SCHEMA.__class__(EXPORT_SCHEMA.fields[:3])
    parsed = sorted(tuple(r) for r in parse_records(records, schema, keep=["file_name", "first_line_no"]).collect())
    assert parsed == [
        ("f1", 2, "1", "x\n\ny", "z"),
        ("f1", 6, "2", 'say "hi"', None),
        ("f1", 7, "3", "only", None),
        ("f1", 8, "4", "p", "q"),
        ("f2", 2, " 5 ", " ", " "),
    ]
    counts = dict(((r["file_name"], r["first_line_no"]), r["n"]) for r in records.select("file_name", "first_line_no", field_count(F.col("record")).alias("n")).collect())
    assert counts[("f1", 8)] == 4 and counts[("f1", 7)] == 2 and counts[("f1", 2)] == 3


@pytest.mark.parametrize("block_lines", [7, 64])
def test_small_blocks_match_csv_module(spark, sf01, block_lines):
    expected, _ = _brute_force(sf01)
    lines = spark.read.parquet(f"{sf01}/export_lines.parquet")
    records = parse_records(assemble_records(lines, block_lines=block_lines), EXPORT_SCHEMA)
    assert Counter(tuple(r) for r in records.collect()) == Counter(expected)


def test_file_reader_matches_line_assembly(spark, sf01, scratch_dir):
    lines = pq.read_table(f"{sf01}/export_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    for name, numbered in files.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(line for _, line in sorted(numbered)))
    from_files = Counter(tuple(r) for r in read_listing_export(spark, scratch_dir).collect())
    from_lines = Counter(tuple(r) for r in export_records(spark.read.parquet(f"{sf01}/export_lines.parquet")).collect())
    assert from_files == from_lines


def test_csv_reports_equal_reports_of_records(spark, sf01):
    got = Counter(tuple(r) for r in exports.csv_listing_reports(spark, sf01).collect())
    reports, summary = compute_reports(clean_export_records(exports.read_listing_export(spark, sf01)))
    want = Counter(tuple(r) for r in reports_long(reports).collect())
    summary.unpersist()
    assert got == want


def test_nan_text_counts_as_missing(spark):
    cols = [f.name for f in EXPORT_SCHEMA.fields]
    # Made-up export record with NaN written for a missing bathroom count.
    row = {c: "1" for c in cols}
    row.update(region="bay", state="ca", type="house", price="900", baths="NaN")
    df = spark.createDataFrame([tuple(row[c] for c in cols), tuple({**row, "baths": "2.5"}[c] for c in cols)], EXPORT_SCHEMA)
    out = clean_export_records(df).collect()
    assert len(out) == 1 and out[0]["baths"] == 2


def test_long_quoted_field_is_counted(spark):
    # A made-up record whose quoted description is about 60,000 characters with doubled quotes.
    long_text = 'word, ""quoted"" ' * 3500
    lines = [("f", 1, "a,b,c"), ("f", 2, f'1,"{long_text}",x'), ("f", 3, "2,y")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records = assemble_records(df)
    counts = sorted((r["first_line_no"], r["n"]) for r in records.select("first_line_no", field_count(F.col("record")).alias("n")).collect())
    assert counts == [(1, 3), (2, 3), (3, 2)]


def test_reports_stay_readable_while_a_later_run_replaces_them(spark, scratch_dir):
    out = f"{scratch_dir}/reports"
    (Path(out) / "notes").mkdir(parents=True)
    (Path(out) / "notes" / "kept.txt").write_text("kept")
    names = ["a", "b"]
    schema = T.StructType([T.StructField("run", T.LongType())])

    def publish(run: int):
        rows = spark.range(run * 50).select(F.lit(run).cast("long").alias("run"))
        return publish_versions(dict.fromkeys(names, rows), out)

    publish(1)
    done, seen = Event(), []

    def read_again_and_again():
        while not done.is_set() or len(seen) < 3:
            for report in read_versions(spark, out, dict.fromkeys(names, schema)).values():
                seen.append(sorted({row["run"] for row in report.collect()}, key=int))

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read_again_and_again)
        for run in (2, 3, 4):
            publish(run)
        done.set()
        reader.result(timeout=120)
    assert {1, 2, 3, 4} >= {run for runs in seen for run in runs} and all(len(runs) == 1 for runs in seen)

    # A run that stops part-way leaves the newest whole version in place.
    stopped = spark.range(10, numPartitions=1).select(F.when(F.col("id") < 9, F.lit(5)).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("run"))
    with pytest.raises(Exception, match="stopped"):
        publish_versions({"a": stopped}, out)
    newest = read_versions(spark, out, dict.fromkeys(names, schema))
    assert {name: report.count() for name, report in newest.items()} == {"a": 200, "b": 200}
    # An empty report replaces the one before it, too.
    publish_versions({"a": newest["a"].limit(0)}, out)
    assert read_versions(spark, out, {"a": schema})["a"].count() == 0
    assert (Path(out) / "notes" / "kept.txt").read_text() == "kept"


def test_csv_file_reports_follow_the_newest_run(spark, scratch_dir):
    header = ",".join(EXPORT_SCHEMA.names)
    # Made-up export records, two files with one state each.
    record = "{n},u,bay / x,r,{price},house,900,2,1.5,1,0,0,0,0,0,in unit,garage,i,\"a, \"\"b\"\"\nc\",1,2,{state}"
    for n, state in enumerate(["ca", "ny"]):
        Path(f"{scratch_dir}/in").mkdir(exist_ok=True)
        Path(f"{scratch_dir}/in/{state}.csv").write_text(f"{header}\n{record.format(n=n, price=1000 + n, state=state)}\n")
    exports.csv_file_reports(spark, f"{scratch_dir}/in/ny.csv", f"{scratch_dir}/out")
    both = exports.csv_file_reports(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    means = {row["category"]: row["value"] for row in both.where("report = 'cheapest_states'").collect()}
    assert means == {"ca": 1000.0, "ny": 1001.0}
    assert [row["value"] for row in both.where("report = 'cheapest_regions'").collect()] == [1000.5]
