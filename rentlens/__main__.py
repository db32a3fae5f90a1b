"""Run one job from the command line.

    python -m rentlens <job> <input> [--publish PATH] [--output PATH] [--show N]
    spark-submit --py-files rentlens.zip rentlens/__main__.py <job> <tables_dir> --output PATH

<job> is the name of a function in rentlens.jobs (for example cheapest_states or
listing_reports_batch). Jobs that publish tables do so below --publish, replacing those
of the run before. The result is written as Parquet to --output, or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rentlens.jobs import analytics, exports, market, quality, reports

JOB_MODULES = (reports, analytics, quality, exports, market)


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir or csv_path) and, if it publishes, out_dir."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] in (["spark", "tables_dir"], ["spark", "csv_path"]) and params[2:] in ([], ["out_dir"]):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="rentlens", description="Run a listings job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input", help="folder holding rental_posts.parquet and the other tables; CSV files for csv_file_reports")
    parser.add_argument("--publish", help="folder for the tables the job publishes")
    parser.add_argument("--output", help="write the result as Parquet here (replaced if present)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    if args.publish and "out_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} publishes no tables; use --output")
    # Under spark-submit this is the cluster's session; from plain Python, a local one.
    spark = SparkSession.builder.appName(f"rentlens-{args.job}").getOrCreate()
    result = job(spark, args.input, args.publish) if args.publish else job(spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
