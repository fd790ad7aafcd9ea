"""Command line: list the jobs, or run one on a data folder.

    python -m shelfwise list
    python -m shelfwise run rating_report /data/catalogue [--show 20] [--output /out/path]
    python -m shelfwise run product_lookup /data/catalogue --param key=B000KF36W0

``run`` prints the first rows of the result, and with ``--output`` also writes
the whole result as Parquet to that (new) folder. ``--param name=value`` passes
a keyword argument to the job; values are read as JSON when they parse (numbers,
lists), else as text.
"""

from __future__ import annotations

import argparse
import json
import sys

from shelfwise.jobs import BLOCKS, JOBS

ALL_JOBS = {**JOBS, **BLOCKS}


def _parse_param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(ALL_JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--master")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(ALL_JOBS):
            print(name)
        return 0

    from shelfwise.session import build_session

    params = dict(_parse_param(p) for p in args.param)
    spark = build_session(args.master)
    result = ALL_JOBS[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
