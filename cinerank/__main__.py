"""Run one job over a folder of tables and write its result.

    spark-submit --py-files cinerank.zip -m cinerank JOB TABLES_DIR OUTPUT [--format parquet]
    python -m cinerank --list

The job's result is written to OUTPUT (which must not exist yet).  Jobs that
store models, tables or stream checkpoints also write below the folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes (spark, tables folder), by name."""
    from cinerank.plans import batch, feedback
    from cinerank.streaming import jobs as streaming

    found = {}
    for module in (batch, feedback, streaming):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop"])
    parser.add_argument("--state", help="folder of the model and tables that later runs find again")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in available:
        parser.error(f"give JOB TABLES_DIR OUTPUT; JOB is one of: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"cinerank-{args.job}").getOrCreate()
    job, state = available[args.job], {"state_dir": args.state} if args.state else {}
    if state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")
    result = job(spark, args.tables_dir, **state)
    writer = result.write.format(args.format)
    if args.format == "noop":
        writer.mode("overwrite").save()
    else:
        writer.mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
