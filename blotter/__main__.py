"""Run one analysis over a folder of tables: ``python -m blotter NAME DATA_DIR``.

With ``--out PATH`` the result is written as Parquet; otherwise the first
rows are printed.  ``--list`` prints the available analyses.
``python -m blotter load CSV_PATH --out DATA_DIR`` turns export CSV files into
the report table of a new folder of tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter import queries
from blotter.sources.csv_files import read_reports_csv
from blotter.tables import REPORTS, table_path


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m blotter", description=__doc__)
    ap.add_argument("name", nargs="?", help="analysis to run")
    ap.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    ap.add_argument("--out", help="write the result as Parquet to this new path")
    ap.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    ap.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = ap.parse_args(argv)
    names = available()
    if args.name == "load":
        if not args.data_dir or not args.out:
            ap.error("load takes the path of the export files and --out")
        spark = SparkSession.builder.appName("blotter-load").getOrCreate()
        read_reports_csv(spark, args.data_dir).write.mode("errorifexists").parquet(table_path(args.out, REPORTS))
        return
    if args.list or not args.name:
        width = max(map(len, names))
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return
    if args.name not in names or not args.data_dir:
        ap.error(f"unknown analysis {args.name!r} or missing DATA_DIR")
    spark = SparkSession.builder.appName(f"blotter-{args.name}").getOrCreate()
    df = names[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
