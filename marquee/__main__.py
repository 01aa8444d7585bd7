"""Command line: ``python -m marquee <command>`` (or through spark-submit).

Commands:

- ``suite K INPUT OUTPUT``: read ratings.dat, users.dat and movies.dat from
  INPUT and write the 24 report folders under OUTPUT (``--parquet`` reads
  ratings/users/movies.parquet instead; ``--encoding`` sets the text encoding;
  ``--strict`` parses every line with the delivery rules and writes rejected
  lines to OUTPUT/quarantine instead of letting the CSV reader pad or cut
  them).
- ``delivery TABLES OUTPUT``: parse the delivered lines of
  TABLES/landing_lines.parquet into typed tables and a quarantine under
  OUTPUT/tables, and write each delivery's 24 report folders under
  OUTPUT/reports/<folder>.
- ``query NAME TABLES OUTPUT``: run one named job over the Parquet tables in
  TABLES and write its result as Parquet to OUTPUT. ``--store`` names the
  folder for the job's own tables and files, or for the state from which a
  stream continues.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.plans import delivery, suite
from marquee.sources.delimited import read_dat_folder, read_lines
from marquee.sources.tables import load_tables, read_table


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    p_suite = sub.add_parser("suite", help="all six reports as 24 CSV folders")
    p_suite.add_argument("k", type=int, help="list length (genre lists keep ties)")
    p_suite.add_argument("input", help="folder with users.dat, movies.dat and ratings.dat")
    p_suite.add_argument("output", help="folder for the 24 report folders")
    p_suite.add_argument("--parquet", action="store_true", help="read ratings/users/movies.parquet instead")
    p_suite.add_argument("--encoding", default="UTF-8", help="text encoding of the .dat files")
    p_suite.add_argument("--strict", action="store_true", help="reject malformed lines into OUTPUT/quarantine")
    p_delivery = sub.add_parser("delivery", help="typed tables, quarantine and reports of delivered lines")
    p_delivery.add_argument("tables", help="folder with landing_lines.parquet")
    p_delivery.add_argument("output", help="folder for tables/ and reports/")
    p_query = sub.add_parser("query", help="run one job and write its result as Parquet")
    p_query.add_argument("name", choices=_job_names())
    p_query.add_argument("tables", help="folder with the Parquet tables")
    p_query.add_argument("output", help="Parquet output path")
    p_query.add_argument("--store", help="folder for what the job writes besides, or for a stream's state")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    if args.command == "suite":
        if args.parquet:
            ratings, users, movies = load_tables(spark, args.input)
        elif args.strict:
            lines = read_lines(spark, f"{args.input.rstrip('/')}/*.dat", args.encoding)
            ratings, users, movies = (
                delivery.load_delivered_ratings(lines).drop("path", "line_no"),
                delivery.load_delivered_users(lines).drop("path", "line_no"),
                delivery.load_delivered_movies(lines).drop("path", "line_no"),
            )
            delivery.quarantine_delivered_lines(lines).write.mode("overwrite").parquet(
                f"{args.output.rstrip('/')}/quarantine"
            )
        else:
            ratings, users, movies = read_dat_folder(spark, args.input, args.encoding)
        suite.run_report_suite(ratings, users, movies, args.output, args.k)
    elif args.command == "delivery":
        lines = read_table(spark, args.tables, "landing_lines")
        delivery.store_delivery(lines, f"{args.output.rstrip('/')}/tables")
        delivery.write_delivery_reports(delivery.report_suite_from_delivery(lines), f"{args.output.rstrip('/')}/reports")
    else:
        job = getattr(jobs, args.name)
        if args.store and "store" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} writes nothing besides its result")
        kept = {"store": args.store} if args.store else {}
        job(spark, args.tables, **kept).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
