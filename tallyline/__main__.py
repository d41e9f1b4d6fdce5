"""Command line: run one job over a folder of tables.

    python -m tallyline <job> <tables_dir> [--out PATH] [--show N]

Without ``--out`` the first rows are shown; with it the full result is written as Parquet.
Loads print the accounts and transactions of every accepted run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyline.plans import jobs
from tallyline.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    names = sorted(
        n
        for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    )
    parser = argparse.ArgumentParser(prog="python -m tallyline", description="Run a tallyline job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tallyline {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
