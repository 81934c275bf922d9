"""Run one job from the command line.

    python -m stockline JOB DATA_DIR [--output PATH] [--show N]

JOB is the name of a job in ``stockline.plans`` (for example
``shortage_report``); DATA_DIR holds the raw tables. With ``--output`` the
result is written as Parquet, otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockline.plans import allocation, cleaning, graph, guards, merges, publishing, quality, reports, sharing, stock, streams

JOB_MODULES = (reports, quality, allocation, graph, publishing, merges, sharing, stock, streams, cleaning, guards)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    # A batch run needs no web UI.
    spark = SparkSession.builder.appName(f"stockline {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
