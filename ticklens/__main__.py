"""Command line: the hour-of-day summary job.

    python -m ticklens --input-path ticks/ --input-path old_ticks/ \\
        --output-path out/hourly.csv [--zone Australia/Sydney] [--preview] [--folder]

Reads every tick file under the input paths (any layout, merged by column
name), summarises traded value, quantity and price range per hour of day in
the given zone and writes one CSV file (or, with ``--folder``, a folder with
one part file, as object stores prefer).  Exit status 0 on success; an error
is raised to the caller, which exits non-zero.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from ticklens.plans.jobs import run_hourly_job
from ticklens.session import create_session
from ticklens.sources.ticks import TICK_SCHEMA


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ticklens", description="Hour-of-day summary of tick files.")
    p.add_argument("--input-path", action="append", required=True, help="tick file or folder; repeatable")
    p.add_argument("--output-path", required=True, help="CSV file to write (a folder with --folder)")
    p.add_argument("--zone", default="UTC", help="IANA zone for the hour of day (default UTC)")
    p.add_argument("--preview", action="store_true", help="print schemas, sample ticks and the summary first")
    p.add_argument("--folder", action="store_true", help="write a folder with one CSV part file")
    p.add_argument(
        "--declared-schema",
        action="store_true",
        help="read the known tick columns without merging file footers (faster over very many files)",
    )
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]; unset under spark-submit")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    spark = create_session(master=args.master)
    try:
        schema = TICK_SCHEMA if args.declared_schema else None
        rows = run_hourly_job(
            spark, args.input_path, args.output_path, args.zone, args.preview, args.folder, schema=schema
        )
        print(f"wrote {rows.count()} hour rows to {args.output_path}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
