"""Run one query from the command line.

    python -m bourse QUERY DATA_DIR [OUTPUT_DIR] [--checkpoint FOLDER]

Prints the first rows, or writes the full result as Parquet to OUTPUT_DIR.
``python -m bourse --list`` names the queries.

The three reports also run from delivered CSV files to a CSV report:

    python -m bourse yearly_stats_csv_report CSV_DIR REPORT_DIR

(likewise industry_csv_report and trend_groups_csv_report). Intermediate tables
go to --checkpoint, on a cluster a shared folder; a local run without it uses a
new temporary folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import tempfile

from bourse.plans import jobs, reports
from bourse.session import local_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "stage_table_name"
    }


CSV_REPORTS = {
    "yearly_stats_csv_report": reports.yearly_stats_csv_report,
    "industry_csv_report": reports.industry_csv_report,
    "trend_groups_csv_report": reports.trend_groups_csv_report,
}


def main(argv: list[str]) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="python -m bourse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", choices=[*queries, *CSV_REPORTS], metavar="QUERY")
    parser.add_argument("input", nargs="?", metavar="DATA_DIR")
    parser.add_argument("output", nargs="?", metavar="OUTPUT_DIR")
    parser.add_argument("--checkpoint", metavar="FOLDER")
    parser.add_argument("--list", action="store_true", help="name the queries")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted((queries | CSV_REPORTS).items()):
            print(f"{name}: {(fn.__doc__ or '').strip()}")
        return 0
    if not args.input or args.query in CSV_REPORTS and not args.output:
        parser.print_usage(sys.stderr)
        return 2
    spark = local_session()
    if args.checkpoint:
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    elif not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local"):
            parser.error("name a shared folder with --checkpoint")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bourse-"))
    if args.query in CSV_REPORTS:
        CSV_REPORTS[args.query](spark, args.input, args.output).show(20, truncate=False)
        return 0
    result = queries[args.query](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
