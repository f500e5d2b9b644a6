"""Run one job over a folder of tables and write its result.

    python -m pipwise JOB FOLDER OUTPUT [--format parquet|csv|json] [--master local[*]]
    python -m pipwise --list

``JOB`` is a function of :mod:`pipwise.plans.jobs` taking ``(spark, folder)``. The
output folder must not exist yet; nothing already written is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pipwise.plans import jobs
from pipwise.session import build_session


def available() -> list[str]:
    """Jobs that take just a session and a folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        if len(params) == 2:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="pipwise", description="Run a pipwise job over a folder of tables.")
    ap.add_argument("job", nargs="?")
    ap.add_argument("folder", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.job and args.folder and args.output):
        ap.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in available():
        ap.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.folder)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
