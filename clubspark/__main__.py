"""Command line: run one job over a folder of club tables.

    python -m clubspark <job> <tables_dir> [--show N] [--out DIR] [--master local[8]]

``<job>`` is the name of a job in ``clubspark.plans`` (for example
``expiring_memberships_report`` or ``admit_bookings``); ``--out`` writes
the result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from clubspark.plans import commands, lookups, quality, reports, views

MODULES = [reports, views, lookups, quality, commands]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clubspark")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    from clubspark.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
