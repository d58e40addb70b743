"""Command line: build the racing lake from a feed folder, or run one day.

    python -m paddock build FEEDS [--root DIR] [--namespace NAME]
    python -m paddock daily FEEDS YYYY-MM-DD [--root DIR] [--namespace NAME]

Tables go under ``--root`` (default: the session's ``spark.checkpoint.dir``)
in databases ``<namespace>_bronze``, ``_silver`` and ``_gold``.  Running the
same command again with the same root and namespace continues the lake.
"""

from __future__ import annotations

import argparse
import datetime as dt

from paddock.operators.tables import Lake
from paddock.plans.daily import build_racing_lake, daily_run
from paddock.plans.inputs import FeedFolder
from paddock.session import build_session, shared_root


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "daily"):
        p = sub.add_parser(name)
        p.add_argument("feeds", help="folder holding <feed>.parquet for the eight feeds")
        if name == "daily":
            p.add_argument("load_date", type=dt.date.fromisoformat)
        p.add_argument("--root", help="storage root for the lake's tables")
        p.add_argument("--namespace", default="racing")
        p.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    lake = Lake(spark, args.root or f"{shared_root(spark)}/paddock/{args.namespace}", args.namespace)
    if args.command == "build":
        build_racing_lake(lake, args.feeds)
    else:
        daily_run(lake, FeedFolder(spark, args.feeds, through=args.load_date), args.load_date).show()
    lake.read("gold", "driver_performance").orderBy("season", "driver_id").show(20)


if __name__ == "__main__":
    main()
