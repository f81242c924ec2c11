"""Command line: run the whole load, or any packaged job.

    python -m stratum load --source DIR --warehouse DIR [--as-of ISO] [--run-id ID] [--audit-first]
    python -m stratum job NAME --source DIR [--warehouse DIR] [--output DIR] [--show N]
    python -m stratum jobs

``load`` prints the run's quality summary. ``job`` writes the job's result as
Parquet to ``--output`` (which must not exist yet) when given, otherwise shows
its first rows. With ``--warehouse``, reports on stored findings, summaries and the
stage log read that loaded warehouse and need no ``--source``; jobs that write use it.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from stratum.plans import jobs
from stratum.plans.pipeline import Pipeline
from stratum.sources import Warehouse, read_raw_tables
from stratum.streaming import jobs as stream_jobs


def _job_table() -> dict:
    table = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                table[name] = fn
    return table


def _as_of(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratum", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run the whole load into a warehouse folder")
    load.add_argument("--source", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--as-of")
    load.add_argument("--run-id")
    load.add_argument("--audit-first", action="store_true")
    job = sub.add_parser("job", help="run one packaged job")
    job.add_argument("name")
    job.add_argument("--source")
    job.add_argument("--warehouse")
    job.add_argument("--output")
    job.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list the packaged jobs")
    args = parser.parse_args(argv)

    table = _job_table()
    if args.command == "jobs":
        for name, fn in sorted(table.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = SparkSession.builder.appName(f"stratum-{args.command}").getOrCreate()
    if args.command == "load":
        pipeline = Pipeline(Warehouse(spark, args.warehouse), _as_of(args.as_of), args.run_id)
        pipeline.run(read_raw_tables(spark, args.source), audit_first=args.audit_first).show(truncate=False)
        return 0
    if args.name not in table:
        parser.error(f"unknown job {args.name}; see `python -m stratum jobs`")
    options = {}
    if args.warehouse:
        if "warehouse" not in inspect.signature(table[args.name]).parameters:
            parser.error(f"job {args.name} uses no warehouse")
        options["warehouse"] = Warehouse(spark, args.warehouse)
    elif not args.source:
        parser.error("a job needs --source or --warehouse")
    result = table[args.name](spark, args.source, **options)
    if args.output:
        # Never replace what already sits at a user-given path.
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
