"""Run one job from the command line.

    python -m strata --list
    python -m strata JOB SOURCE_DIR [--output PATH] [--show N] [--as-of "yyyy-MM-dd HH:mm:ss"]

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply; ``spark.checkpoint.dir`` must name a shared folder.  With ``--output`` the result is
written as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata import jobs
from strata.session import AS_OF_CONF


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--as-of", help="business clock, yyyy-MM-dd HH:mm:ss")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for name in names:
            print(f"{name:40s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"give a job ({', '.join(names)}) and a source folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
