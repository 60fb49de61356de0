"""Run one job from the command line.

``job`` is any job of ``tablewright.plans`` (for example ``daily_refresh``,
``invoice_lookup``, ``train_evaluate_pass_fail``).  The result is written as Parquet
to ``--out`` (a new path) or, without it, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablewright.plans import drift, lookup, pricing, ranking, streams, training, workbooks

_MODULES = (drift, ranking, lookup, training, pricing, workbooks, streams)


def jobs() -> dict:
    """Every public plan function of the form job(spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tablewright", description="Run one tablewright job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    from tablewright.session import build_session

    spark = build_session(f"tablewright-{args.job}", args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
