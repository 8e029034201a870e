"""Run one job from the command line.

    python -m smogline alerts /data/tables                 # print the result
    python -m smogline rank_cleanest_windowed /data/tables --set days=14 --set limit=5
    python -m smogline daily_measurements /data/tables --out /data/out/daily --format parquet
    python -m smogline --list

Under ``spark-submit`` the cluster's session settings apply; run locally,
a ``local[*]`` session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from smogline.plans import ingest, monitoring, reports, storage, upkeep
from smogline.streaming import runs


def jobs() -> dict:
    """Every job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    found = {}
    for module in (monitoring, ingest, storage, upkeep, reports, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def parameters(job, settings: list[str]) -> dict:
    """The job's keyword arguments from ``name=value`` texts, each read as its default's type."""
    optional = list(inspect.signature(job).parameters.values())[2:]
    types = {p.name: str if p.default is None else type(p.default) for p in optional}
    given = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in types:
            raise ValueError(f"{job.__name__} takes no setting {setting!r}; it takes {sorted(types) or 'none'}")
        given[name] = types[name](value)
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m smogline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the project's tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as days=14 (repeatable)")
    parser.add_argument("--limit", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        given = parameters(available[args.job], args.set)
    except ValueError as exc:
        parser.error(str(exc))

    from smogline.session import build_session

    spark = build_session(f"smogline-{args.job}", master=None if _submitted() else "local[*]")
    result = available[args.job](spark, args.tables_dir, **given)
    if args.out:
        if args.format == "csv":
            from smogline.sources.files import write_csv

            write_csv(result, args.out)
        else:
            getattr(result.write.mode("errorifexists"), args.format)(args.out)
    else:
        result.show(args.limit, truncate=False)
    return 0


def _submitted() -> bool:
    from pyspark import SparkConf

    return SparkConf().contains("spark.master")


if __name__ == "__main__":
    sys.exit(main())
