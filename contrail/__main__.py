"""Command line: run a named job over a folder of Parquet tables.

    python -m contrail <job> <tables_dir> [--out <folder>]
    spark-submit --py-files contrail.zip contrail/__main__.py <job> <tables_dir> [--out <folder>]

Without ``--out`` the result is shown; with it the result is written as
Parquet. The whole model job writes its four tables (profile, model_report,
predictions, metrics) under ``--out``. ``--csv <folder>`` first lands on-time
CSV files as the flight records of ``<tables_dir>``, so one command leads from
files to a model:

    python -m contrail flight_delay_model <tables_dir> --csv <folder> --out <folder>
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from contrail.plans import cleaned, feed, files, flights, model, streams
from contrail.sources.csv_files import stage_flight_files


def jobs() -> dict:
    out = {}
    for module in (cleaned, feed, files, flights, model, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="contrail")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--csv", help="folder of on-time CSV files to land in tables_dir as flight_rows first")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    if args.csv:
        stage_flight_files(spark, args.csv, f"{args.tables_dir}/flight_rows.parquet")
    if args.job == "flight_delay_model" and args.out:
        model.run_flight_delay_model(spark, args.tables_dir, args.out)
        return
    result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
