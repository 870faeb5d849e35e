"""Run a named job from the command line and write its result.

    python -m series_lens list
    python -m series_lens run <job> <tables_dir> <output_dir> [--format parquet|csv|json]

The output is written as a new version below ``output_dir`` (see ``sources.versions``), so a
rerun publishes new results without deleting old ones.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from series_lens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="series_lens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from series_lens.sources.versions import write_version

    spark = SparkSession.builder.appName(f"series-lens {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    version = write_version(spark, args.output_dir, lambda target: (
        result.write.mode("errorifexists").option("header", True).format(args.format)
        .save(target)))
    print(f"{args.job}: wrote version {version} below {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
