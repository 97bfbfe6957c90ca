"""Run one job from the command line.

    python -m tessella list
    python -m tessella <job> <tables_dir> [--output PATH] [--show N] [--master URL]
    python -m tessella letters-from-text <text_path> --output OUT_FOLDER
    python -m tessella top-pair-from-text <transactions_path> --output OUT_FOLDER

With ``--output`` the result is written as Parquet to a new folder (an
existing folder is never replaced); otherwise the first ``--show`` rows are
printed. Jobs that write their own outputs put them below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessella.plans import agreement_jobs, basket_jobs, coin_jobs, merge_jobs, perceptron_jobs, point_jobs, text_jobs
from tessella.session import build_session

MODULES = (text_jobs, basket_jobs, point_jobs, perceptron_jobs, agreement_jobs, coin_jobs, merge_jobs)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, base_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessella", description="Run a tessella job over a folder of Parquet tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    registry = jobs()
    on_files = {"letters-from-text": text_jobs.letter_count_job_on_text_files, "top-pair-from-text": basket_jobs.pair_job_on_text_files}
    if args.job in on_files:
        if not args.tables or not args.output:
            parser.error(f"{args.job} needs the input path and --output")
        spark = build_session(args.master, args.shuffle_partitions, app_name=f"tessella-{args.job}")
        on_files[args.job](spark, args.tables, args.output).show(args.show, truncate=False)
        spark.stop()
        return 0
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a job name from 'list' and the tables folder")
    spark = build_session(args.master, args.shuffle_partitions, app_name=f"tessella-{args.job}")
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
        print(f"wrote {args.output}")
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
