"""Run one job from the command line.

    python -m bazaarlens <job> <tables-folder> [--out PATH] [--format parquet|csv]
                         [--set NAME=VALUE ...] [--master local[8]] [--shuffle-partitions N]

Without ``--out`` the first rows are printed; with it the result is
written as Parquet or CSV with a header, replacing earlier output there.
``--set`` gives a parameter of the job, for example ``--set as_of=2023-12-31`` or
``--set target=/data/warehouse`` for the folder of a job that writes tables.
``python -m bazaarlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bazaarlens import jobs
from bazaarlens.config import build_session
from bazaarlens.sources.loads import write_table


def _summary(doc: str | None) -> str:
    if not doc:
        return ""
    first = doc.strip().split("\n\n")[0]
    return " ".join(part.strip() for part in first.splitlines())


def job_purpose(name: str) -> str:
    """The summary of what a job returns."""
    return _summary(getattr(jobs, name).__doc__)


def _parameter(text: str) -> tuple[str, str | int | float]:
    """``name=value`` as a name and a number, if it is one, or text."""
    name, _, value = text.partition("=")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bazaarlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: the launcher's")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        width = max(len(n) for n in names)
        for name in names:
            print(f"{name:<{width}}  {job_purpose(name)}")
        return 0
    if args.job not in names or not args.tables:
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and the tables folder")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.tables, **dict(args.set))
    if args.out:
        write_table(result, args.out, args.format)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
