"""Command line: run one query over a folder of stored tables.

    python -m heartscope <query> <data_dir> [--output PATH] [--master local[8]] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing an earlier result at that path).
"""

from __future__ import annotations

import argparse
import inspect

from heartscope.plans import queries
from heartscope.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> None:
    names = available()
    parser = argparse.ArgumentParser(prog="heartscope", description="Run a heartscope query.")
    parser.add_argument("query", choices=sorted(names))
    parser.add_argument("data_dir", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(master=args.master, extra=extra)
    df = names[args.query](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
