"""Command line: run one query over a folder of tables and write or show the result.

    python -m clinicflow list
    python -m clinicflow run no_shows_by_coverage /data/warehouse --out /data/reports/no_shows
    python -m clinicflow run monthly_demand /data/warehouse --show 20
"""

from __future__ import annotations

import argparse
import sys

from clinicflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    from clinicflow.plans.catalog import QUERIES

    parser = argparse.ArgumentParser(prog="clinicflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("folder", help="folder holding <table>.parquet for the twelve tables")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    df = QUERIES[args.query](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
