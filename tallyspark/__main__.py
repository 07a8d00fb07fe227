"""Run one job from the command line.

    python -m tallyspark JOB TABLES_DIR [--out PATH | --show N]
    python -m tallyspark return_run_with_options TABLES_DIR --supported flipkart,amazon --order-id ID --dry-run

JOB is any ``(spark, tables_dir)`` function of ``tallyspark.plans`` or
``tallyspark.streaming`` (for example ``top_percentile_users`` or
``process_returns``). With ``--out`` the result is written as Parquet to a new
folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tallyspark.plans import payments, returns, workbooks
from tallyspark.session import build_session
from tallyspark.streaming import payments as stream_payments, returns as stream_returns

MODULES = (payments, returns, workbooks, stream_payments, stream_returns)


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"] \
                    and inspect.signature(fn).return_annotation == "DataFrame" \
                    and all(p.default is not inspect.Parameter.empty
                            for p in list(inspect.signature(fn).parameters.values())[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description="Run one tallyspark job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding payments.parquet, return_sheet_rows.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--order-id", help="return jobs: process this order alone")
    parser.add_argument("--supported", type=lambda names: names.split(","), help="return jobs: platforms to handle, by comma")
    parser.add_argument("--dry-run", action="store_true", default=None, help="return jobs: compute the result, write nothing")
    args = parser.parse_args(argv)
    options = {k: v for k in ("order_id", "supported", "dry_run") if (v := getattr(args, k)) is not None}
    unknown = options.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = build_session()
    result = jobs[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
