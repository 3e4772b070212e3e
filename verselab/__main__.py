"""Run one job from the command line and write its result as Parquet.

    python -m verselab JOB DATA_DIR OUTPUT [--preset small] [--bundle FOLDER]
    spark-submit --py-files verselab.zip verselab/__main__.py JOB DATA_DIR OUTPUT
    python -m verselab --list

JOB is the name of a job function in ``verselab.plans`` or ``verselab.streaming.jobs``
(for example ``class_distribution`` or ``train_and_evaluate``); DATA_DIR holds the input tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from verselab.plans import contributions, corpus, features, fetched, models, predictions, requests, sampling
from verselab.streaming import jobs as streams

MODULES = [corpus, sampling, contributions, fetched, predictions, features, models, requests, streams]


def available_jobs() -> dict:
    """Public functions whose first two parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", "DataFrame | None"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="verselab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--preset", help="model preset for model jobs (full or small)")
    parser.add_argument("--bundle", help="folder of the model bundle that a job saves or uses")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    fn = jobs[args.job]
    parameters = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in {"preset": args.preset, "bundle_path": args.bundle}.items() if v and k in parameters}
    needed = [k for k, p in list(parameters.items())[2:] if p.default is p.empty and k not in kwargs]
    if needed:
        parser.error(f"{args.job} needs {', '.join(needed)}; name a bundle with --bundle, or call the job from Python")
    spark = SparkSession.builder.appName(f"verselab-{args.job}").getOrCreate()
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
