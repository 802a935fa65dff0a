"""Run one batch job and store its result as Parquet.

    python -m quarry <job> <tables folder> <output folder>
    spark-submit --py-files quarry.zip quarry/__main__.py <job> <tables> <output>

``python -m quarry --list`` prints the job names. The session comes from the
environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import graph, housing, logs, movies, people, purchases, recommendations, text, weather


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job of the plans modules, by function name."""
    out = {}
    for module in (movies, recommendations, purchases, people, weather, text, graph, logs, housing):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in registry:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
