"""Command line: `python -m sluice list`, or
`python -m sluice run JOB DATA_DIR [OUTPUT]` to run one job over the tables
in DATA_DIR and write its result as Parquet to OUTPUT (or show a sample).

`python -m sluice load DATA_DIR TABLES --run-date DATE [--jobs ...] [--days N]
[--cursor COLLECTION=TEXT ...]` runs the day's loading jobs on the tables kept
in the folder TABLES."""

from __future__ import annotations

import argparse

from sluice.catalog import JOBS
from sluice.operators.sinks import PublishedTables
from sluice.plans import loads
from sluice.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("output", nargs="?")
    load = sub.add_parser("load")
    load.add_argument("data_dir")
    load.add_argument("tables")
    load.add_argument("--run-date", required=True)
    load.add_argument("--jobs", nargs="+", choices=loads.JOBS, default=loads.DAILY_JOBS)
    load.add_argument("--days", type=int, default=3, help="look-back of the incremental load")
    load.add_argument("--cursor", action="append", default=[], metavar="COLLECTION=TEXT",
                      type=lambda x: tuple(x.split("=", 1)))
    for command in (run, load):
        command.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    if args.command == "load":
        spark = build_session("sluice-load", master=args.master)
        loads.run_jobs(PublishedTables(spark, args.tables), args.data_dir, args.run_date, args.jobs,
                       args.days, dict(args.cursor))
        return
    spark = build_session(f"sluice-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
