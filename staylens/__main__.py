"""Run one job from the command line.

    python -m staylens JOB --tables DIR [--out DIR] [--format parquet|csv|json|text]
                       [--master URL] [name=value ...]

``JOB`` is any job in ``staylens.plans.review_reports``,
``staylens.plans.sentiment_jobs``, ``staylens.plans.feed_jobs``,
``staylens.plans.publishing`` or ``staylens.plans.score_jobs``; extra ``name=value`` pairs are passed as keyword arguments (numbers, true/false and
none are converted). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from staylens.plans import feed_jobs, publishing, review_reports, score_jobs, sentiment_jobs
from staylens.plans.tables import finish
from staylens.session import build_session

MODULES = (review_reports, sentiment_jobs, feed_jobs, publishing, score_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    lowered = text.lower()
    if lowered in ("none", "null"):
        return None
    if lowered in ("true", "false"):
        return lowered == "true"
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m staylens")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"], help="format of the result")
    parser.add_argument("--master", help="Spark master URL, for example local[8]")
    parser.add_argument("params", nargs="*", help="name=value job arguments")
    args = parser.parse_intermixed_args(argv)
    kwargs = {}
    for p in args.params:
        key, _, value = p.partition("=")
        kwargs[key] = parse_value(value)
    job = find_job(args.job)
    writes_itself = args.format == "parquet" and "out" in inspect.signature(job).parameters
    if args.out and writes_itself:
        kwargs["out"] = args.out
    spark = build_session(master=args.master)
    df = job(spark, args.tables, **kwargs)
    if args.out and not writes_itself:
        finish(df, args.out, args.format)
    if not args.out:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
