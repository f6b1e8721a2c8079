"""Command line: ``python -m crease <query> <data_dir> [--rows N] [--master URL]``.

Runs one job from ``crease.jobs`` and prints its first rows, for example
``python -m crease build_all_models /data/cricket`` for the full refresh or
``python -m crease mart_var /data/cricket --rows 20``.  ``--list`` prints
every job name.
"""

import argparse
import inspect

from crease import jobs


def job_names():
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "graph"
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description="Run one cricket analytics job on Spark.")
    parser.add_argument("query", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with matches_raw.parquet, deliveries_raw.parquet, ...")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(job_names()))
        return
    if args.query not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"crease-{args.query}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    getattr(jobs, args.query)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
