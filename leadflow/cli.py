"""Command line: run one job over a folder of raw tables.

    python -m leadflow --list
    python -m leadflow gold_marketing_performance /data/raw --show 20
    python -m leadflow medallion_full_refresh /data/raw
    python -m leadflow sales_stage_rates /data/raw --out /data/reports/stage_rates --format parquet

Run it with ``spark-submit`` on a cluster; the session picks up the
submitted settings (``spark.checkpoint.dir`` must name a shared folder for
jobs that store tables, checkpoint or stream).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans import (
    api,
    changes,
    crm,
    delivery,
    history,
    incremental,
    insights,
    marketing,
    outlook,
    refresh,
    sales,
    streams,
)

JOB_MODULES = (marketing, sales, delivery, crm, insights, outlook, api, changes, history, refresh, incremental, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules: functions taking (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="leadflow", description="Run a leadflow job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result to this path")
    parser.add_argument("--format", default="parquet", help="format of --out (default parquet)")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode of --out: errorifexists (default), overwrite, append or ignore")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")

    session = spark or SparkSession.builder.appName(f"leadflow-{args.job}").getOrCreate()
    result = registry[args.job](session, args.folder)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
