"""Run one job from the command line.

    python -m textlattice JOB TABLES_DIR [--out FOLDER] [--set NAME=VALUE ...] [--show N]

JOB is any function of ``textlattice.plans.jobs`` or ``textlattice.plans.streams``
that takes (spark, tables_dir); ``--set`` passes its keyword parameters
(for example ``--set needle=cat --set n=20``).  Jobs that write files put
them under ``--out`` when given, else under the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs, streams
from .session import build_session


def _registry():
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = _registry()
    parser = argparse.ArgumentParser(prog="python -m textlattice")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    kwargs = dict(item.split("=", 1) for item in args.set)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    accepted = inspect.signature(fn).parameters
    if args.out:
        key = "out" if "out" in accepted else "work"
        kwargs[key] = args.out
    spark = build_session(f"textlattice-{args.job}", master=args.master)
    result = fn(spark, args.tables_dir, **kwargs)
    result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
