"""Command line: list the jobs, or run one over a folder of source tables.

    python -m martforge list
    python -m martforge run value_tier_summary /data/dealer --output /data/out/value_tier_summary

Jobs are the ``run_<name>`` functions of the plan and streaming modules; each
reads the tables it needs from the given folder.  Jobs that store a mart refuse to
replace an existing one unless ``--overwrite`` is given.  The result is written as
Parquet to ``--output`` (which must not exist yet), or shown when no output
is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import martforge.plans
import martforge.streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name, found as ``run_<name>`` in the plan and streaming modules."""
    found: dict[str, Job] = {}
    for package in (martforge.plans, martforge.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                func = getattr(module, attr)
                if attr.startswith("run_") and callable(func) and func.__module__ == module.__name__:
                    found[attr.removeprefix("run_")] = func
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the source tables")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--overwrite", action="store_true", help="replace marts that the job has stored before")
    run.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, func in registry.items():
            summary = (func.__doc__ or "").strip().splitlines()
            topic = func.__module__.removeprefix("martforge.")
            print(f"{name:36s} {topic:28s} {summary[0] if summary else ''}".rstrip())
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'martforge list'")
    from martforge.session import build_session
    spark = build_session(args.master, app_name=f"martforge-{args.job}")
    job = registry[args.job]
    options = {"overwrite": args.overwrite} if "overwrite" in inspect.signature(job).parameters else {}
    result = job(spark, args.root, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0
