"""Run one job from the command line.

    python -m logloom JOB DATA_DIR [--output PATH] [--show N] [--param k=v ...]
    spark-submit --py-files logloom.zip logloom/__main__.py JOB DATA_DIR ...

JOB is a function name from the plans modules (e.g. ``unique_visitors_by_month``
or ``prepare_monthly_logs``).  With ``--output`` the result is written as
Parquet (replacing earlier output); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from logloom.plans import inventory, light, logs, profiler, visits

MODULES = (visits, logs, profiler, inventory, light)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logloom", description="Run one logloom job over a folder of source tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value (Python literal)")
    args = parser.parse_args(argv)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = SparkSession.builder.appName(f"logloom-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
