"""Run a caredq job from the command line.

    python -m caredq JOB WAREHOUSE_DIR [--out FOLDER] [--format parquet|csv|json] [--show N]
    python -m caredq --list

WAREHOUSE_DIR holds one ``<table>.parquet`` per table.  Without ``--out`` the first
rows of the result are printed.
"""

from __future__ import annotations

import argparse
import sys

from caredq.plans import audit, care, claims, delivery, quality, revenue, runlog, warehouse
from caredq.session import build_session

MODULES = (claims, quality, runlog, audit, warehouse, care, revenue, delivery)
SKIP = {"warehouse_catalog", "query_session", "claims_upsert", "start_claims_table",
        "split_warehouse"}


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in SKIP and name.islower()
                    and getattr(fn, "__module__", "") == mod.__name__ and not isinstance(fn, type)):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] in (("spark", "warehouse"), ("spark", "folder")):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m caredq", description="Run a caredq job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("warehouse", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(f"{n:34s} {(f.__doc__ or '').strip().splitlines()[0]}" for n, f in available.items()))
        return 0
    if args.job not in available or not args.warehouse:
        parser.error(f"unknown job {args.job!r} or missing warehouse folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.warehouse)
    if args.out:
        from caredq.sources.exports import write_csv
        from caredq.sources.tables import write_version
        if args.format == "csv":
            path = write_csv(result, args.out)
        else:
            path = write_version(result, args.out, lambda w, p: getattr(w, args.format)(p))
        print(f"written to {path}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
