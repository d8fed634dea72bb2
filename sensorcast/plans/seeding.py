"""Setting up a readings table from real files: sensor log folders first, then daily exports for the gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cleaning
from ..sources import exports, logs, tables


def seed_readings(spark: SparkSession, logs_root: str, exports_root: str, folders: DataFrame, out_root: str) -> DataFrame:
    """Loads all log and export files into a new readings table and returns it.

    ``folders`` names the city of each log folder (``folder, city``); a folder
    that is not listed stands for a city of its own name.  Log files come first
    and give the clean daily history.  Exports then add the days that the table
    lacks; of several rows for one day the last row of the last file counts.
    The table is written to ``out_root/readings``.  Log files without a single
    whole line are skipped and reported in ``out_root/rejected``; an export file
    without a needed column stops the job before anything of the exports is written.
    """
    known = folders.select(F.col("folder").alias("city"), F.col("city").alias("named")).distinct()
    lines = logs.read_unnumbered(spark, logs_root).join(F.broadcast(known), "city", "left").select(
        F.coalesce("named", "city").alias("city"), "file_path", "line_no", "line")
    logs.rejected_files(lines).write.mode("append").parquet(f"{out_root}/rejected")
    readings = f"{out_root}/readings"
    tables.append_readings(spark, cleaning.clean_history(logs.value_lines(lines)), readings, f"{out_root}/staged-history")
    batch = exports.latest_per_key(exports.export_readings(exports.read_daily_csv(spark, exports_root), keep_origin=True))
    tables.append_readings(spark, batch, readings, f"{out_root}/staged-exports", on_conflict="ignore")
    return tables.read_current(spark, readings)
