"""Run one report from the command line.

    python -m hearth demand_prediction /data/landed
    python -m hearth headship_rates_by_county /data/landed --output /data/out/headship_county
    python -m hearth --list

Without ``--output`` the first rows are shown; with it the full result is
written as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hearth import jobs


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="report or check to run")
    parser.add_argument("data_dir", nargs="?", help="folder of landed <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return 0
    if args.job not in _job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from hearth.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
