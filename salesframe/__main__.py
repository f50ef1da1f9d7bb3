"""Run one job from the command line.

    spark-submit --py-files salesframe.zip -m salesframe mart_region_year /data/tables \\
        --output /data/out/mart_region_year

Without ``--output`` the first rows are printed.  ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from salesframe import jobs
from salesframe.operators import slices
from salesframe.session import get_session

# Helpers in the jobs module that are building blocks, not jobs to run.
_HELPERS = {"extract", "lines", "labels", "targets", "change_feed", "current", "documents", "search_documents",
            "declared_schema", "stored_table_path", "related_share_path"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS)


def _function(name: str):
    module, _, attribute = name.partition(":")
    return getattr(importlib.import_module(module), attribute)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesframe", description="Run a salesframe job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. mart_region_year")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--year-from", type=int, help="first year of a dashboard slice")
    parser.add_argument("--year-to", type=int, help="last year of a dashboard slice")
    parser.add_argument("--region", help="region of a dashboard slice")
    parser.add_argument("--category", action="append", dest="categories", help="category of a slice; may be repeated")
    parser.add_argument("--encoder", type=_function, help="text encoder of a search job, as module:function; see operators.search")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    job = getattr(jobs, args.job)
    chosen = {name: value for name in ("year_from", "year_to", "region", "categories")
              if (value := getattr(args, name)) is not None}
    if args.encoder:
        chosen["encoder"] = args.encoder
    parameters = inspect.signature(job).parameters
    known = set(parameters)
    if any(p.kind is p.VAR_KEYWORD for p in parameters.values()):
        known |= inspect.signature(slices.slice_orders).parameters.keys()
    if unknown := chosen.keys() - known:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = get_session()
    result = job(spark, args.tables_dir, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
