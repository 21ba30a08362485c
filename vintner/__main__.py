"""Run a report or job over a data folder from the command line.

    python -m vintner best_child_run /data/tables --show 20
    python -m vintner release_cycle /data/tables --out /data/predictions

Reports come from ``vintner.plans.catalog`` (read-only) and
``vintner.plans.lifecycle`` (train or write).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from vintner.plans import catalog, lifecycle
from vintner.session import build_session
from vintner.sources.tables import overwrite_table


def runnable() -> dict:
    """Every public function of (spark, folder) in the catalog and lifecycle modules."""
    found = {}
    for module in (catalog, lifecycle):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "folder"] and returns_frame:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    options = runnable()
    parser = argparse.ArgumentParser(prog="vintner", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(options), help="report or job to run")
    parser.add_argument("folder", help="data folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session("vintner", master=args.master)
    result = options[args.name](spark, args.folder)
    if args.out:
        overwrite_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
