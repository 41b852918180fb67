"""Command line: run a job over a folder of input tables.

    python -m allotment show allocation_report --data /path/to/tables
    python -m allotment ingest --data /path/to/tables --out /path/to/output
    python -m allotment allocate --data /path/to/tables --out /path/to/output
    python -m allotment summaries --data /path/to/tables --out /path/to/output
    python -m allotment registry --data /path/to/tables --out /path/to/registry
"""

from __future__ import annotations

import argparse
import inspect

from allotment.plans import allocation, changes, forecast, ingest, jobs, planning, scenarios, sketches, weekly
from allotment.session import build_session

_JOB_MODULES = [allocation, changes, forecast, ingest, planning, scenarios, sketches, weekly]


def job_table() -> dict:
    """Every public job of the plan modules that takes (spark, data_dir)."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="allotment")
    parser.add_argument("command", choices=["show", "ingest", "allocate", "summaries", "registry", "list"])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(job_table())))
        return
    spark = build_session(args.master)
    if args.command == "show":
        job_table()[args.job](spark, args.data).show(args.rows, truncate=False)
    elif args.command == "ingest":
        for table, folder in jobs.run_ingest(spark, args.data, args.out).items():
            print(f"{table}: {folder}")
    elif args.command == "allocate":
        print(jobs.run_allocation(spark, args.data, args.out))
    elif args.command == "summaries":
        for table, folder in jobs.run_summaries(spark, args.data, args.out).items():
            print(f"{table}: {folder}")
    elif args.command == "registry":
        jobs.merge_orders_into(spark, args.data, args.out).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
