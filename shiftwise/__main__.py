"""Command line for the layer jobs, for ``spark-submit`` or ``python -m shiftwise``.

Examples::

    spark-submit --module shiftwise refresh --raw s3://b/raw --staging s3://b/stg --analytics s3://b/an
    python -m shiftwise restart --raw /data/raw --staging /data/stg --analytics /data/an
    python -m shiftwise export --analytics /data/an --out /data/bi
    python -m shiftwise quarantine --raw /data/raw --out /data/quality
"""

from __future__ import annotations

import argparse
import sys

from shiftwise.operators.staging import DEFAULT_AS_OF


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftwise", description="Workforce analytics layer jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("refresh", "stage the raw extracts and rebuild all analytics tables"),
                       ("restart", "finish a refresh that stopped part-way, keeping finished tables")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--raw", required=True, help="folder holding <table>.parquet for the five extracts")
        p.add_argument("--staging", required=True, help="root of the staged tables")
        p.add_argument("--analytics", required=True, help="root of the analytics tables")
        p.add_argument("--as-of", default=str(DEFAULT_AS_OF), help="date tenure is measured to (yyyy-mm-dd)")
    p = sub.add_parser("stage", help="stage the raw extracts only")
    p.add_argument("--raw", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--as-of", default=str(DEFAULT_AS_OF))
    p = sub.add_parser("export", help="export the analytics tables as CSV for reporting tools")
    p.add_argument("--analytics", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("quarantine", help="publish the raw rows that break validity rules")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from shiftwise.plans import layers
    from shiftwise.session import build_session

    spark = build_session(app_name=f"shiftwise-{args.command}")
    if args.command == "refresh":
        result = layers.refresh_all(spark, args.raw, args.staging, args.analytics, args.as_of)
    elif args.command == "restart":
        result = layers.refresh_restart(spark, args.raw, args.staging, args.analytics, args.as_of)
    elif args.command == "stage":
        result = layers.build_staging_layer(spark, args.raw, args.staging, args.as_of)
    elif args.command == "export":
        result = layers.export_bi_csv(spark, args.analytics, args.out)
    else:
        result = layers.publish_quarantine(spark, args.raw, args.out)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
