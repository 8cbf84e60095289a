"""Command-line runner: ``python -m fleetlens JOB BASE_DIR [--out PATH] [--param k=v ...]``.

Runs one job over the tables in BASE_DIR and either prints the first rows or
writes the full result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from fleetlens import plans
from fleetlens.session import build_session
from fleetlens.streaming import agreements as streams

MODULES = (*(importlib.import_module(f"{plans.__name__}.{m.name}") for m in pkgutil.iter_modules(plans.__path__)), streams)


def available_jobs() -> dict:
    """Every public job: functions whose first two parameters are (spark, base_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def _parse_value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if "," in text:
        return tuple(part.strip() for part in text.split(","))
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("base_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --param k=5 or --param class_code=EDMR,EDAR")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir",
                        help="shared folder for checkpoints and written tables (needed by "
                             "loads, merges, streams and dashboard snapshots)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(app_name=f"fleetlens-{args.job}", master=args.master, conf=conf)
    result = jobs[args.job](spark, args.base_dir, **{k: _parse_value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
