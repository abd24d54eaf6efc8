"""Run one job from the command line (also under spark-submit).

    python -m starmart JOB SOURCE_DIR [--output PATH] [--show N] [--target DIR] [--run-id ID]

Writes the job's result as Parquet to PATH, or prints its first N rows. Jobs that
keep tables or streams put them in DIR, and go on with the stopped run ID.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="starmart", description="Run a warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every source")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--target", dest="target_dir", help="folder of the tables or stream that the job keeps")
    parser.add_argument("--run-id", help="id of a stopped run to resume")
    args = parser.parse_args(argv)
    options = {k: v for k in ("target_dir", "run_id") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
