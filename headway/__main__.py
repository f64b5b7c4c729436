"""Command line: run a query over a folder of tables, or one of the operational jobs.

    python -m headway --list
    python -m headway current_vehicles /data/tables
    python -m headway route_details /data/tables --param key=14 --out /data/out/route_14

    python -m headway ingest  --landing s3a://b/landing --store s3a://b/positions --batch-key 2027-01-04
    python -m headway stream  --landing s3a://b/landing --store s3a://b/positions --checkpoint s3a://b/ckpt/ingest
    python -m headway archive --store s3a://b/positions --archive s3a://b/vehicle_records --as-of 2027-01-04
    python -m headway refresh --schedule-dir s3a://b/gtfs/2027-01 --store s3a://b/positions --schedule s3a://b/schedule
"""

from __future__ import annotations

import argparse
import inspect
import sys

from headway import jobs

OPERATIONS = ("ingest", "stream", "archive", "refresh")


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def converted(fn, params: dict[str, str]) -> dict:
    """Command-line text as the types that the query's parameters declare; lists are comma-separated."""
    kinds = {n: str(p.annotation) for n, p in inspect.signature(fn).parameters.items()}
    values = {}
    for name, text in params.items():
        if name not in kinds:
            raise SystemExit(f"{fn.__name__} has no parameter {name}")
        kind = kinds[name]
        many = any(k in kind for k in ("Iterable", "Sequence", "list", "tuple"))
        values[name] = text.split(",") if many else int(text) if kind.startswith("int") else float(text) if kind.startswith("float") else text
    return values


def run_operation(spark, args) -> None:
    """Runs one operational job and prints its outcome."""
    if args.job == "ingest":
        from headway.plans.ingest import ingest_batch

        result = ingest_batch(spark, args.landing, args.store, args.batch_key)
        print(f"batch {result.batch_key}: {result.stored} rows stored")
    elif args.job == "stream":
        from headway.streaming.ingest import ingest_stream

        query = ingest_stream(
            spark, args.landing, args.store, args.checkpoint, interval=args.interval, available_now=args.available_now
        )
        query.awaitTermination()
    elif args.job == "archive":
        from headway.plans.archive import archive_expired

        archive_expired(spark, args.store, args.archive, args.as_of, args.weeks).show(truncate=False)
    elif args.job == "refresh":
        from headway.plans.schedule import refresh_schedule
        from headway.sources.store import PositionStore

        positions = PositionStore(spark, args.store).positions()
        refresh_schedule(spark, args.schedule_dir, positions, args.schedule).show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headway", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="query name (see --list) or one of: " + ", ".join(OPERATIONS))
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet inputs of a query")
    parser.add_argument("--param", action="append", default=[], help="query keyword argument as name=value")
    parser.add_argument("--out", help="write a query's result as Parquet to this folder instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--cores", type=int, help="total executor cores, to size partitions")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--landing", help="folder of landed feed files")
    parser.add_argument("--store", help="position store root")
    parser.add_argument("--batch-key", help="key of an ingest batch; rerunning a key stores nothing new")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--interval", default="60 seconds", help="stream trigger interval")
    parser.add_argument("--available-now", action="store_true", help="stream what has landed, then stop")
    parser.add_argument("--archive", help="archive root")
    parser.add_argument("--as-of", help="archive: date the retention counts back from")
    parser.add_argument("--weeks", type=int, default=2, help="archive: weeks kept hot before the week of --as-of")
    parser.add_argument("--schedule-dir", help="refresh: folder of schedule .txt files")
    parser.add_argument("--schedule", help="refresh: versioned schedule store root")
    args = parser.parse_args(argv)

    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:30s} {doc}")
        return 0

    needed = {
        "ingest": ["landing", "store", "batch_key"],
        "stream": ["landing", "store", "checkpoint"],
        "archive": ["store", "archive", "as_of"],
        "refresh": ["schedule_dir", "store", "schedule"],
    }
    if args.job in OPERATIONS:
        missing = [f"--{n.replace('_', '-')}" for n in needed[args.job] if getattr(args, n) is None]
        if missing:
            parser.error(f"{args.job} needs {', '.join(missing)}")
    elif args.job not in table or not args.tables_dir:
        parser.error("give a query name from --list and a tables folder, or one of: " + ", ".join(OPERATIONS))

    from headway.session import build_session

    spark = build_session(args.master, f"headway-{args.job}", total_cores=args.cores)
    if args.job in OPERATIONS:
        run_operation(spark, args)
        return 0
    kwargs = converted(table[args.job], dict(p.split("=", 1) for p in args.param))
    df = table[args.job](spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
