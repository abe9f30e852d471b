"""Run one job from the command line.

    python -m airlake <job> <root> [--show N] [--out PATH] [--format parquet|csv|json]

``root`` is the folder holding the raw tables as ``<name>.parquet``. The
result is shown (first N rows) or written to ``--out``. Jobs that store
state need ``spark.checkpoint.dir`` set (for example with
``--conf spark.checkpoint.dir=...`` under spark-submit).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from airlake import jobs


def available() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    table = available()
    parser = argparse.ArgumentParser(prog="python -m airlake", description="Run one airlake job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"airlake-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = table[args.job](spark, args.root)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
