"""Run one named job and write its result as Parquet.

    python -m cinescope JOB TABLES_DIR OUTPUT_DIR [--master local[8]] [--set NAME=VALUE ...]
    python -m cinescope --list
"""

from __future__ import annotations

import argparse
import ast
import inspect

from cinescope.plans import erasure, messages, predictions, preparation, serving, streams, training
from cinescope.session import build_session

MODULES = (preparation, serving, training, predictions, messages, streams, erasure)


def jobs() -> dict:
    """Every job of the plans: public, taking ``(spark, tables_dir)`` and defaults only, returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional = (inspect.Parameter.VAR_POSITIONAL, inspect.Parameter.VAR_KEYWORD)
            runnable = [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty or p.kind in optional for p in params[2:])
            if runnable and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def job_options(job, given: list[str]) -> dict:
    """Keyword arguments of a job from ``NAME=VALUE`` texts; a value is read as a Python literal if it is one, else as text."""
    known = [p.name for p in list(inspect.signature(job).parameters.values())[2:] if p.kind is not inspect.Parameter.VAR_KEYWORD]
    options = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{text!r} is not NAME=VALUE with a name among {', '.join(known) or 'none'}")
        try:
            options[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            options[name] = value
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinescope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options", help="set a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.tables_dir or not args.output_dir:
        parser.error("give a job name (see --list), a tables folder and a new output folder")
    try:
        options = job_options(available[args.job], args.options)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"cinescope-{args.job}", master=args.master)
    available[args.job](spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
