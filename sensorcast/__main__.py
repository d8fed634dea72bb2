"""Run one named job over a folder of stored tables and write its result.

    python -m sensorcast load_history /data/tables /data/out/history --master local[8]
    python -m sensorcast --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import history, ingest, models, nightly, readings, registry, serving, streams
from .session import build_session

MODULES = (history, ingest, readings, registry, serving, models, nightly, streams)


def jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the library, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (inspect.isfunction(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and _takes_spark_and_folder(fn)):
                found[name] = fn
    return found


def _takes_spark_and_folder(fn) -> bool:
    """True for jobs of (spark, data_dir) alone; jobs that write need target folders and are called from Python."""
    required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "data_dir"]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="sensorcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = build_session(args.master, app_name=f"sensorcast-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
