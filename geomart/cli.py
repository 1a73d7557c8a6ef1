"""Command line: list the marketplace jobs, or run one over a data folder.

    python -m geomart list
    python -m geomart run <job> <data_dir> [--show N] [--out PATH]

``--out`` writes the result as Parquet to a new location; otherwise the first
rows are shown. The session comes from ``geomart.session.build_session`` with
the master and parallelism taken from ``--master``.
"""

from __future__ import annotations

import argparse
import inspect

from geomart.plans import (analytics, buyers, cleaning, extracts, geo_analytics, integrity, locations, maintenance,
                           modeling, planning, price_changes, profiles)
from geomart.streaming import jobs as streams


def _is_job(value, module) -> bool:
    """Whether a value is a function of ``module`` that makes a DataFrame from a session and a data folder."""
    if not inspect.isfunction(value) or value.__module__ != module.__name__ or value.__name__.startswith("_"):
        return False
    signature = inspect.signature(value)
    return list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"


# Every job by name.
JOBS = {name: value for module in (analytics, buyers, cleaning, extracts, geo_analytics, integrity, locations, maintenance,
                                   modeling, planning, price_changes, profiles, streams)
        for name, value in vars(module).items() if _is_job(value, module)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geomart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from geomart.session import build_session
    from geomart.sources.sinks import write_parquet
    spark = build_session(args.master, f"geomart-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
