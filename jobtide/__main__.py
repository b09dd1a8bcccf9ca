"""Run one job from the command line.

    python -m jobtide JOB DATA_DIR [--output PATH] [--master URL] [--checkpoint-dir DIR]
    python -m jobtide --list

JOB is the name of a function of ``jobtide.plans`` taking ``(spark, data_dir)``,
e.g. ``address_report`` or ``daily_market_run``.  The result is written as
Parquet to ``--output`` or, without it, its first rows are printed.
``--checkpoint-dir`` names the shared folder for tables, topics and
checkpoints when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobtide.plans import cards, daily_run, history, ingest, messages, pages, snapshots, streams
from jobtide.session import build_session

_MODULES = (pages, cards, ingest, messages, streams, snapshots, history, daily_run)


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` function of the plan modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m jobtide", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--store", help="lasting folder of daily_market_run, which then ingests only new pages")
    parser.add_argument("--run-date", help="date of daily_market_run's report rows; today by default")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a data folder")

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"jobtide-{args.job}", master=args.master, conf=conf)
    daily = {"run_date": args.run_date, "store": args.store} if args.job == "daily_market_run" else {}
    result = jobs[args.job](spark, args.data_dir, **daily)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=60)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
