"""Command-line entry point for the batch jobs.

Usage::

    spark-submit socialframe/plans/cli.py JOB --input NAME=PATH ... --output PATH [--param NAME=VALUE ...]

for example::

    python -m socialframe.plans.cli mutual_friend_counts_job \
        --input friend_lines=/data/friend_lines.parquet --output /out/counts
"""

from __future__ import annotations

import argparse
import inspect
import sys

from socialframe.plans import jobs
from socialframe.session import build_session

JOBS = {
    name: fn for name, fn in vars(jobs).items()
    if callable(fn) and inspect.isfunction(fn) and fn.__module__ == jobs.__name__
}


def _pairs(values: list[str]) -> dict[str, str]:
    out = {}
    for item in values:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="socialframe")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", action="append", default=[], help="NAME=PATH of an input")
    parser.add_argument("--output", action="append", default=[], help="PATH, or NAME=PATH for chained jobs")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE of a parameter")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    fn = JOBS[args.job]
    kwargs: dict[str, object] = dict(_pairs(args.input))
    params = inspect.signature(fn).parameters
    for out in args.output:
        # Only a parameter of the job before the sign makes it NAME=PATH; paths may hold one too.
        if out.partition("=")[0] in params:
            kwargs.update(_pairs([out]))
        else:
            kwargs["output"] = out
    for name, value in _pairs(args.param).items():
        annotation = str(params[name].annotation)
        kwargs[name] = int(value) if "int" in annotation else float(value) if "float" in annotation else value
    spark = build_session(f"socialframe-{args.job}", args.master)
    fn(spark, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
