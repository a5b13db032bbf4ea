"""Command line: run an analysis, write a report, load or merge a drop.

Examples::

    python -m followlens.cli show top_pages --tables /data/social
    python -m followlens.cli report hobby_frequency --tables /data/social --out /reports/hobbies
    python -m followlens.cli report users_with_hobby --hobby Chess --tables /data/social --out /reports/chess
    python -m followlens.cli refresh --tables /data/social --store /data/social-store
    python -m followlens.cli load follows --tables /data/social --out /loads/follows --mode fail
    python -m followlens.cli merge profiles --tables /data/social --out /versions/profiles-2
    python -m followlens.cli stream page_visit_counts --source /incoming/visits --state /shared/visit-counts
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs, runs
from .schemas import FOLLOW_EDGES, PAGE_VISITS, RAW_LINES, UNFOLLOW_EVENTS
from .session import build_session
from .streaming import jobs as stream_jobs


def _analyses() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(runs) if n.startswith("run_"))


# Parameters of analyses, each taken by those whose function names it.
PARAMETERS = {"hobby": str, "k": int, "now": int, "window": int, "since": int, "target": int}


def _add_parameters(parser: argparse.ArgumentParser, required: bool = False) -> None:
    for name, kind in PARAMETERS.items():
        parser.add_argument(f"--{name}", type=kind, default=None, required=required)


def _parameters(parser: argparse.ArgumentParser, args) -> dict:
    """The parameters given, if the chosen analysis takes all of them."""
    given = {n: getattr(args, n) for n in PARAMETERS if getattr(args, n) is not None}
    unknown = given.keys() - inspect.signature(getattr(runs, f"run_{args.name}")).parameters.keys()
    if unknown:
        parser.error(f"{args.name} takes no {', '.join(sorted(unknown))}")
    return given


# Streaming jobs: the schema of their source rows and how to start them.
STREAMS = {
    "page_visit_counts": (PAGE_VISITS, stream_jobs.start_page_visit_counts),
    "follower_counts": (FOLLOW_EDGES, stream_jobs.start_follower_counts),
    "word_count": (RAW_LINES, stream_jobs.start_word_count),
    "last_seen": (PAGE_VISITS, stream_jobs.start_last_seen),
    "daily_visit_counts": (PAGE_VISITS, stream_jobs.start_daily_visit_counts),
    "follower_losses": (UNFOLLOW_EVENTS, stream_jobs.start_follower_losses),
    "dedup_visits": (PAGE_VISITS, stream_jobs.start_dedup_visits),
    "late_visits": (PAGE_VISITS, stream_jobs.start_late_visits),
}


def _stream(spark, args) -> None:
    schema, start = STREAMS[args.name]
    source = stream_jobs.read_stream(spark, args.source, schema)
    paths = stream_jobs.StreamPaths.under(args.state)
    started = start(source, paths, available_now=args.once)
    for query in started if isinstance(started, tuple) else (started,):
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="followlens")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    sub = parser.add_subparsers(dest="command", required=True)

    show = sub.add_parser("show", help="print the first rows of an analysis")
    show.add_argument("name", choices=_analyses())
    show.add_argument("--tables", required=True)
    show.add_argument("--rows", type=int, default=20)
    _add_parameters(show)

    report = sub.add_parser("report", help="write an analysis as text lines to a new folder")
    report.add_argument("name", choices=sorted(jobs.REPORTS))
    report.add_argument("--tables", default=None)
    report.add_argument("--out", required=True)
    report.add_argument("--lines", default=None, help="word_count only: raw text files to count")
    _add_parameters(report)

    reports = sub.add_parser("user-reports", help="write all reports that take parameters, each to a new folder")
    reports.add_argument("--tables", required=True)
    reports.add_argument("--out", required=True)
    _add_parameters(reports, required=True)

    refresh = sub.add_parser("refresh", help="load all three drops into a store, which is filled from the tables if it is new")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--store", required=True)

    stream = sub.add_parser("stream", help="run a streaming job until stopped")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder of Parquet files that new rows arrive in")
    stream.add_argument("--state", required=True, help="shared folder for the checkpoint and the result table")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")

    load = sub.add_parser("load", help="parse a raw drop into rows and a quarantine")
    load.add_argument("kind", choices=sorted(jobs.DROPS))
    load.add_argument("--tables", required=True)
    load.add_argument("--out", required=True)
    load.add_argument("--mode", choices=["drop", "fail"], default="drop")
    load.add_argument("--lines", default=None, help="raw text files instead of the stored lines table")

    merge = sub.add_parser("merge", help="merge a drop into its table as a new version")
    merge.add_argument("kind", choices=["profiles", "follows"])
    merge.add_argument("--tables", required=True)
    merge.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    parameters = _parameters(parser, args) if args.command in ("show", "report") else {}
    spark = build_session(args.master)
    if args.command == "show":
        getattr(runs, f"run_{args.name}")(spark, args.tables, **parameters).show(args.rows, truncate=False)
    elif args.command == "report":
        if args.tables is None and args.lines is None:
            parser.error("report needs --tables or --lines")
        jobs.write_report(spark, args.name, args.tables, args.out, args.lines, **parameters)
    elif args.command == "user-reports":
        jobs.write_user_reports(spark, args.tables, args.out, **{n: getattr(args, n) for n in PARAMETERS})
    elif args.command == "refresh":
        jobs.nightly_changes(spark, args.tables, args.store).show()
    elif args.command == "stream":
        _stream(spark, args)
    elif args.command == "load":
        jobs.load_drop(spark, args.kind, args.tables, args.out, args.mode, args.lines)
    elif args.kind == "profiles":
        jobs.merge_profiles(spark, args.tables, args.out)
    else:
        jobs.merge_follows(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
