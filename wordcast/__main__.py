"""Run one job from the command line.

    spark-submit --py-files wordcast.zip wordcast/__main__.py build_knowledge_base \\
        --tables-dir hdfs:///data/ngrams/tables --output-root hdfs:///data/ngrams/runs/r1

    python -m wordcast top_next_words --tables-dir DIR --param corpus=eng-books --param k=3 --show 20

``--write PATH`` stores the job's result as Parquet (refusing an existing
path); ``--show N`` prints N rows.  Parameters are given as name=value and
converted to the type of the job's default value.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from wordcast.catalog import jobs


def _convert(raw: str, default):
    if isinstance(default, bool):
        return raw.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(raw)
    if isinstance(default, float):
        return float(raw)
    if isinstance(default, datetime):
        return datetime.fromisoformat(raw)
    if isinstance(default, tuple):
        return tuple(x for x in raw.split(",") if x)
    return raw


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="wordcast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables-dir", required=True)
    parser.add_argument("--output-root")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--write", metavar="PATH")
    parser.add_argument("--show", type=int, default=0, metavar="N")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for item in args.param:
        name, _, raw = item.partition("=")
        if name not in params:
            parser.error(f"{args.job} has no parameter {name!r}")
        kwargs[name] = _convert(raw, params[name].default)
    if args.output_root:
        if "output_root" not in params:
            parser.error(f"{args.job} writes nothing under an output root")
        kwargs["output_root"] = args.output_root

    spark = SparkSession.builder.appName(f"wordcast {args.job}").getOrCreate()
    spark.conf.set("spark.sql.ansi.enabled", "true")
    result = fn(spark, args.tables_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
