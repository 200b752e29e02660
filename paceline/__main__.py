"""Command line: run one report or job over a folder of tables and write its output.

    python -m paceline list
    python -m paceline run best_marks --tables /data/team --out /data/out/best_marks
    python -m paceline run peaking_report --tables /data/team --out /data/out/races --format json

Reports are the functions of ``paceline.plans.reports``; jobs those of
``paceline.plans.jobs`` that take (spark, folder).  Jobs leave the input
folder untouched and keep their table store under ``spark.checkpoint.dir`` (or ``--checkpoints``), or,
to add to the same tables run after run, where ``--store`` says:

    python -m paceline run ingest_result_posts --tables /data/team --store /data/store --out /data/out/posts
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from paceline.plans import jobs, reports

_JOBS = [
    "create_tables_in_scratch", "ingest_athlete_posts", "ingest_target_posts", "ingest_result_posts",
    "ingest_practice_posts", "load_meet_sheets", "apply_deletion_requests", "append_nutrition", "update_store", "mark_percentiles",
    "clean_tables", "season_review",
    "export_athlete_profiles", "export_practice_documents", "peaking_report", "stream_submissions", "stream_meet_sheets",
    "stream_daily_training_load", "submission_activity", "live_personal_bests",
]


def available() -> dict:
    found = {
        name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    }
    found.update({name: getattr(jobs, name) for name in _JOBS})
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paceline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--store", help="lasting table store that ingest, sheet, nutrition and deletion jobs add to")
    run.add_argument("--checkpoints", help="folder for intermediate data, if the session's configuration names none")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    registry = available()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.name not in registry:
        parser.error(f"unknown report or job {args.name!r}; see 'python -m paceline list'")
    job = registry[args.name]
    if args.store and "store" not in inspect.signature(job).parameters:
        parser.error(f"{args.name} keeps no store")
    spark = SparkSession.builder.appName(f"paceline-{args.name}").getOrCreate()
    if args.checkpoints and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    result = job(spark, args.tables, **({"store": args.store} if args.store else {}))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
