"""Run one job from the command line.

    python -m calllists campaign_mailing s3://bucket/receivables --output s3://bucket/out/cm
    spark-submit -m calllists write_by_campaign /data/receivables --as-of 2025-02-03T08:00:00

The job's result is written as Parquet to ``--output`` when given, else its
first rows are shown. ``--as-of`` sets the run clock (``calllists.as_of``).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from calllists.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="calllists", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding {table}.parquet for each operational table")
    parser.add_argument("--as-of", help="run clock, ISO format (default: now)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"calllists-{args.job}").getOrCreate()
    spark.conf.set("calllists.as_of", args.as_of or datetime.now().isoformat(timespec="seconds"))
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
