"""Run one job over a folder of input tables and save its result.

    python -m tidelake JOB TABLES_DIR OUTPUT_DIR [--format parquet|csv|json]
                       [--folder LAKE] [--first DAY] [--last DAY]

JOB is any public job of ``tidelake.jobs`` (for example
``entry_latest_state``). Jobs that land files also need the session's
``spark.checkpoint.dir`` to name a folder shared by the whole cluster. Jobs
that publish or query a lake work on a standing one with ``--folder``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidelake import jobs


def job_names() -> list[str]:
    """Public functions of ``tidelake.jobs`` that take (spark, tables) alone and return a batch result."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name.startswith("replayed_"):
            continue
        params = inspect.signature(fn).parameters.values()
        required = [p.name for p in params if p.default is inspect.Parameter.empty]
        if required == ["spark", "tables"] and inspect.signature(fn).return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidelake", description="Run a lake job and save its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--folder", help="standing lake to publish into or query (default: a fresh one)")
    parser.add_argument("--first", help="first day of a day range, yyyy-mm-dd")
    parser.add_argument("--last", help="last day of a day range, yyyy-mm-dd")
    args = parser.parse_args(argv)
    chosen = {k: v for k in ("folder", "first", "last") if (v := getattr(args, k)) is not None}
    unknown = chosen.keys() - inspect.signature(getattr(jobs, args.job)).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"tidelake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **chosen)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
