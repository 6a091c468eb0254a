"""Command line: ``python -m tally <analysis> <input folder> [--out PATH] [--show N]``.

Runs one analysis on the parquet tables in the input folder; writes the result as parquet when
``--out`` is given, otherwise prints the first rows.
"""

from __future__ import annotations

import argparse

from tally.jobs import all_jobs
from tally.session import build_session


def main(argv=None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="tally")
    parser.add_argument("analysis", choices=sorted(jobs))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.analysis](spark, args.folder)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
