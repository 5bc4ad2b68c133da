"""Command-line runner: ``python -m lograft REPORT BASE_DIR [--out PATH] [--show N]``.

Runs one named report over the tables under BASE_DIR (``{BASE_DIR}/{table}.parquet``)
and shows its first rows, or writes it as Parquet to PATH.  ``--list`` prints
the report names."""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("weblog", "forensics", "geo", "text", "payroll", "records", "custom", "streams", "traffic")


def reports() -> dict:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"lograft.plans.{name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            code = getattr(fn, "__code__", None)
            if (
                code is not None
                and not attr.startswith("_")
                and getattr(fn, "__module__", "") == mod.__name__
                and code.co_varnames[:2] == ("spark", "base_dir")
            ):
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m lograft")
    parser.add_argument("report", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    known = reports()
    if args.list or not args.report:
        print("\n".join(sorted(known)))
        return
    spark = SparkSession.builder.appName(f"lograft {args.report}").getOrCreate()
    df = known[args.report](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
