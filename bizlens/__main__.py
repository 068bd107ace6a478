"""Run one job from the command line and store its result.

    python -m bizlens shop.revenue_by_category /data/shop --out /data/reports/revenue
    python -m bizlens tickets.ticket_sla_report /data/helpdesk --show 20
    python -m bizlens --list

A job is ``<area>.<name>`` where area is a module of ``bizlens.plans`` or
``bizlens.streaming``. The result is written as Parquet (or CSV with ``--csv``) to
``--out``, or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_AREAS = ("shop", "tickets", "experiments", "credit", "reviews", "models", "exchange")
STREAM_AREAS = ("tickets", "orders", "experiments", "applications")


def _jobs() -> dict:
    found = {}
    for package, areas in (("bizlens.plans", PLAN_AREAS), ("bizlens.streaming", STREAM_AREAS)):
        for area in areas:
            module = importlib.import_module(f"{package}.{area}")
            for name, fn in vars(module).items():
                if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    prefix = area if package.endswith("plans") else f"stream.{area}"
                    found[f"{prefix}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bizlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run, such as shop.revenue_by_category")
    parser.add_argument("root", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:45s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.root:
        parser.error("root folder is required")
    spark = SparkSession.builder.appName(f"bizlens {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        if args.csv:
            from bizlens.sources.csv import write_csv

            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
