"""Run one job from the command line.

    python -m wardbook JOB ROOT [--out PATH] [--format parquet|csv] [--show N] [--master URL]

JOB is a name from ``wardbook.jobs`` (``python -m wardbook --list`` prints them),
ROOT the warehouse folder of ``<table>.parquet`` datasets. The result is written to
``--out`` when given, else its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardbook import jobs
from wardbook.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--run", help="folder of a load to begin or continue")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.root, **({"run_dir": args.run} if args.run else {}))
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
