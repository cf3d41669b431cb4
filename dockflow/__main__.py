"""Command line: list, run a query, or run a write job on a warehouse.

    python -m dockflow list
    python -m dockflow query NAME --base DIR [--now T] [--hours-back N] [--show N | --out PATH]
    python -m dockflow run JOB --base DIR [--source DIR] [--input PATH] [--url URL] [--now T] [--hours-back N]
    python -m dockflow stream-feed --landing DIR --base DIR --checkpoint DIR [--continuous]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dockflow import catalog
from dockflow.session import build_session


def _params(fn, args) -> dict:
    wanted = inspect.signature(fn).parameters
    out = {}
    for name, value in (("now", args.now), ("hours_back", args.hours_back), ("tz", args.tz),
                        ("match", args.match), ("days_ago", args.days_ago), ("closed", args.closed),
                        ("coordinate_precision", args.coordinate_precision), ("precision", args.coordinate_precision)):
        if value is not None and name in wanted:
            out[name] = value
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="dockflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    for cmd in ("query", "run"):
        s = sub.add_parser(cmd)
        s.add_argument("name")
        s.add_argument("--base", required=True, help="folder holding the tables")
        s.add_argument("--master", default=None)
        s.add_argument("--now", default=None, help="ISO time; default: the data's present")
        s.add_argument("--hours-back", type=int, default=None)
        s.add_argument("--days-ago", type=int, default=None)
        s.add_argument("--tz", default=None)
        s.add_argument("--match", default=None, choices=["date", "day_of_month"])
        s.add_argument("--closed", default=None, choices=["neither", "left"],
                       help="left: count readings stamped exactly on the hour mark")
        s.add_argument("--coordinate-precision", type=int, default=None,
                       help="digits of coordinates, 8 of them decimal places (11 for longitudes of 100 degrees or more)")
        if cmd == "query":
            s.add_argument("--show", type=int, default=20)
            s.add_argument("--out", default=None, help="write the result as Parquet here")
        else:
            s.add_argument("--source", default=None, help="folder of the tables to import or to rebuild from")
            s.add_argument("--input", default=None, help="landed polls or replies (Parquet)")
            s.add_argument("--url", default=None,
                           help="service URL template with {key}, for the lookup jobs")
            s.add_argument("--rate", type=float, default=1.0, help="lookup requests per second")
    st = sub.add_parser("stream-feed")
    st.add_argument("--landing", required=True, help="folder the feed files land in")
    st.add_argument("--base", required=True, help="warehouse folder")
    st.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    st.add_argument("--master", default=None)
    st.add_argument("--continuous", action="store_true", help="keep running (one batch a minute)")
    args = p.parse_args(argv)
    if args.cmd == "stream-feed":
        from dockflow.streaming.feed import start_landing_stream
        spark = build_session(args.master)
        q = start_landing_stream(spark, args.landing, args.base, args.checkpoint,
                                 available_now=not args.continuous)
        q.awaitTermination()
        return 0
    if args.cmd == "list":
        print("queries:", " ".join(sorted(catalog.QUERIES)))
        print("jobs:   ", " ".join(sorted(catalog.JOBS)))
        return 0
    spark = build_session(args.master)
    if args.cmd == "query":
        fn = catalog.QUERIES[args.name]
        df = fn(spark, args.base, **_params(fn, args))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    job = catalog.JOBS[args.name]
    kwargs = _params(job, args)
    if "now" in inspect.signature(job).parameters and "now" not in kwargs:
        p.error(f"job {args.name} needs --now")
    if "source" in inspect.signature(job).parameters:
        job(spark, args.source, args.base, **kwargs)
        return 0
    if "polls" in inspect.signature(job).parameters or "replies" in inspect.signature(job).parameters:
        key = "polls" if "polls" in inspect.signature(job).parameters else "replies"
        kwargs[key] = spark.read.parquet(args.input)
    if "fetch" in inspect.signature(job).parameters:
        from dockflow.operators.lookup import http_fetch
        if not args.url:
            p.error(f"job {args.name} needs --url")
        kwargs["fetch"] = http_fetch(args.url)
        kwargs["rate_per_second"] = args.rate
    job(spark, args.base, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
