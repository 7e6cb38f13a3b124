"""Run one job from the command line.

    python -m tidyrent JOB FOLDER [--out PATH] [--master URL] [--show N]

FOLDER holds the raw tables (`<name>.parquet`). The result is written as
Parquet to --out when given, else its first rows are printed. `--list` prints
the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidyrent import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidyrent", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", help="as for spark-submit, whose setting holds by default")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from tidyrent.session import build_session

    spark = build_session(args.master, f"tidyrent-{args.job}")
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
