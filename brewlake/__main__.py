"""Run a job from the command line, for example with spark-submit:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        --py-files brewlake.zip brewlake/__main__.py gold_by_state_type /data/feed \\
        --output /lake/reports/by_state_type

or, with PySpark installed locally, ``python -m brewlake gold_by_state_type /data/feed``.

The job reads its input tables from the data folder; its result is written
as Parquet to ``--output`` (or shown when no output is given).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brewlake.plans import entities, history, ingest, quality, refresh, reports, silver
from brewlake.streaming import jobs as streaming

MODULES = [ingest, silver, refresh, reports, history, quality, entities, streaming]


def jobs() -> dict:
    """Public functions of (spark, data_dir, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="brewlake", description="Run a brewlake job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding api_pages, fetch_runs and bronze_records")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--out-root", help="where jobs that publish data write their layers")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"brewlake-{args.job}").getOrCreate()
    fn = known[args.job]
    kwargs = {"out_root": args.out_root} if args.out_root and "out_root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
