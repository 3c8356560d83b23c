"""Command line: run one job over a folder of tables.

    python -m wattflow <job> <tables_dir> [--output PATH] [--show N]

The Spark session takes its settings from the environment (spark-defaults,
``PYSPARK_SUBMIT_ARGS``), as any PySpark program does.

``<job>`` is a job name such as ``zone_history_summary`` or ``archive_refresh``
(``--list`` prints them).  With ``--output`` the result is written as Parquet,
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "wattflow.operators.zone_stats", "wattflow.operators.source_mix", "wattflow.operators.series",
    "wattflow.operators.topic_stats", "wattflow.operators.flows", "wattflow.operators.imputation",
    "wattflow.operators.asof", "wattflow.operators.models", "wattflow.operators.fetch_stats",
    "wattflow.operators.delivery", "wattflow.operators.field_census", "wattflow.plans.settled",
    "wattflow.plans.archive", "wattflow.plans.keyed", "wattflow.plans.warehouse", "wattflow.plans.ingest",
    "wattflow.plans.quarantine", "wattflow.sources.manifest", "wattflow.sources.fetch",
    "wattflow.streaming.live", "wattflow.streaming.aggregates", "wattflow.streaming.records", "wattflow.streaming.ingest",
]


def jobs() -> dict:
    """Job name to its function of (spark, tables_dir)."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn) and len(inspect.signature(fn).parameters) == 2:
                found[attr[: -len("_job")]] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wattflow", description="Run one wattflow job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wattflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
