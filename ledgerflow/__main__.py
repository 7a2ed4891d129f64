"""Run one named job: ``python -m ledgerflow <module>.<job> <data_dir> [--out PATH] [--show N]``.

``<module>`` is a module of ``ledgerflow.plans`` (gold, reports, versioning, ingest,
analytics) and ``<job>`` a function in it taking (spark, data_dir). The result is written
as Parquet to ``--out`` or, by default, its first rows are printed. Submit it with
``spark-submit -m``-style launchers or run it directly for a local session.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("job", help="e.g. gold.top_customers or reports.data_quality_summary")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerflow.plans.{module_name}"), func_name)
    spark = build_session(app_name=f"ledgerflow {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
