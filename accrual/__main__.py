"""Command line: run one report over a source folder and store or show its result.

    python -m accrual REPORT SOURCE_DIR [--output PATH] [--master URL]
    python -m accrual --list

``REPORT`` is the name of a job in :mod:`accrual.plans.jobs` (for example
``mart_mrr_by_use_case``). With ``--output`` the result is written as Parquet
to a new folder (an existing one is never overwritten); otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from accrual.plans import jobs
from accrual.session import build_session


def report_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m accrual", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return 0
    if not args.report or not args.source_dir or args.report not in report_names():
        parser.error("give a report name (see --list) and a source folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.report)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
