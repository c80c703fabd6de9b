"""Run one job from the command line.

    python -m subscriber_analytics JOB_NAME TABLES_DIR [OUTPUT_PATH] [--keep FOLDER]

Without an output path the first rows are shown; with one, the result is
written there as Parquet (the path must not exist yet).  Jobs that maintain
tables, such as the streams, store them in the folder given with --keep, and
the next run with the same folder goes on from there.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from subscriber_analytics import jobs
from subscriber_analytics.session import build_session


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="subscriber-analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--keep")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None:
        parser.error(f"there is no job {args.job}")
    if args.keep and "keep" not in signature(job).parameters:
        parser.error(f"{args.job} maintains no tables to keep")
    spark = build_session(f"subscriber-analytics-{args.job}")
    result = job(spark, args.tables_dir, **({"keep": args.keep} if args.keep else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(40, truncate=False)
    return 0


def main_cli() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main_cli())
