"""Command line for the scheduled jobs.

    python -m orderloom export          --source DIR --output DIR [--enrichment DIR] [--unordered]
    python -m orderloom export-parquet  --source DIR --output DIR [--enrichment DIR]
    python -m orderloom daily-ingest    --source DIR --target DIR [--day YYYY-MM-DD]
    python -m orderloom stage-headers   --source DIR --output DIR
    python -m orderloom upsert-sales    --source DIR --target DIR
    python -m orderloom land-raw        --target DIR [--weather FILE] [--demographics FILE]
    python -m orderloom refresh-wide    --source DIR --target DIR

``--source`` is a folder of ``<table>.parquet`` source tables (any URI the cluster can
read). With ``--enrichment`` the weather comes from ``weather_daily.csv`` in that folder
(absent or unusable weather gives a warning and the 20-column table); without it, from
the ``weather_daily`` source table. ``land-raw`` copies the given CSV files into the raw
zone, under the names that ``--enrichment`` looks for. ``refresh-wide`` brings a stored wide
table up to date with its source tables. Without ``--day`` the daily ingest loads the day
before the run, as the daily schedule does. Spark settings come from ``spark-submit``
or the cluster defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from orderloom.plans import cleaned, warehouse, wide, wide_refresh
from orderloom.plans.weather import load_enrichment
from orderloom.session import build_session
from orderloom.sources.files import raw_zone_ingest
from orderloom.sources.parquet import BucketedTable
from orderloom.sources.tables import read_table
from orderloom.schemas import SALES_TRANSACTIONS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="orderloom", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    e = sub.add_parser("export", help="the whole batch job, written as a headed CSV folder")
    e.add_argument("--source", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--enrichment", default=None, help="folder with weather_daily.csv (optional)")
    e.add_argument("--unordered", action="store_true", help="skip the newest-first sort")
    ep = sub.add_parser("export-parquet", help="the whole batch job, written as Parquet by order day")
    ep.add_argument("--source", required=True)
    ep.add_argument("--output", required=True)
    ep.add_argument("--enrichment", default=None, help="folder with weather_daily.csv (optional)")
    d = sub.add_parser("daily-ingest", help="load one day of second-source sales")
    d.add_argument("--source", required=True)
    d.add_argument("--target", required=True)
    d.add_argument("--day", type=dt.date.fromisoformat, default=None)
    s = sub.add_parser("stage-headers", help="cleaned order headers into the staging zone")
    s.add_argument("--source", required=True)
    s.add_argument("--output", required=True)
    u = sub.add_parser("upsert-sales", help="merge second-source sales into the latest-version table")
    u.add_argument("--source", required=True)
    u.add_argument("--target", required=True)
    r = sub.add_parser("land-raw", help="copy the enrichment CSV files into the raw zone")
    r.add_argument("--target", required=True)
    r.add_argument("--weather", default=None)
    r.add_argument("--demographics", default=None)
    w = sub.add_parser("refresh-wide", help="bring the stored wide sales table up to date")
    w.add_argument("--source", required=True)
    w.add_argument("--target", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"orderloom-{args.command}")
    if args.command in ("export", "export-parquet") and args.enrichment:
        weather, _ = load_enrichment(spark, args.enrichment)
        table = wide.enrich_daily(wide.build_sales_wide(spark, args.source), weather)
    elif args.command in ("export", "export-parquet"):
        table = wide.build_analytics_ready(spark, args.source)
    if args.command == "export":
        wide.export_analytics_ready(table, args.output, ordered=not args.unordered)
    elif args.command == "export-parquet":
        wide.write_analytics_ready_parquet(table, args.output)
    elif args.command == "daily-ingest":
        day = args.day or warehouse.scheduled_run_day()
        warehouse.ingest_sales_days(read_table(spark, args.source, "sales_transactions"), args.target, day)
    elif args.command == "stage-headers":
        warehouse.load_staging_headers(spark, cleaned.cleaned_order_header(spark, args.source), args.output)
    elif args.command == "upsert-sales":
        target = BucketedTable(spark, args.target, SALES_TRANSACTIONS, "order_id")
        warehouse.merge_latest_versions(target, read_table(spark, args.source, "sales_transactions"),
                                        "order_id", "updated_at")
    elif args.command == "refresh-wide":
        wide_refresh.refresh_from_folder(spark, args.source, wide_refresh.wide_table(spark, args.target))
    elif args.command == "land-raw":
        for name, source in (("weather_daily", args.weather), ("demographics", args.demographics)):
            if source:
                raw_zone_ingest(spark, source, f"{args.target.rstrip('/')}/{name}.csv", multiline=True)


if __name__ == "__main__":
    main()
