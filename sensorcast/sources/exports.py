"""Daily export files (headed CSV backfills) as readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.parsing import strict_date_midnight
from ..schemas import READINGS_COLUMNS, SOURCE_EXPORT
from .logs import place_in_file, read_lines

EXPORT_COLUMNS = ["datetime", "temp", "humidity"]


def read_daily_csv(spark: SparkSession, path: str, city: str | None = None) -> DataFrame:
    """Rows of headed comma CSV exports, with their file path and the order of rows in each file.

    Columns go by the header of their own file, so files may order them
    differently; other columns are ignored.  A file without one of the columns
    used fails the job.  Quoted fields may hold commas but no line breaks.

    ``row_no`` grows with the line number but has gaps.  Large files are read in
    several splits, none of which needs to know the others' sizes.
    """
    lines = read_lines(spark, path, extension=".csv")
    first = lines.where("block_start = 0").groupBy("file_path").agg(F.min_by("line", "read_id").alias("header"), F.min("read_id").alias("header_id"))
    widest = first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    names = ", ".join(f"c{i} string" for i in range(widest))

    def fields(line: str) -> Column:
        parsed = F.from_csv(F.col(line), names, {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
        return F.array(*[parsed[f"c{i}"] for i in range(widest)])

    needed = EXPORT_COLUMNS if city is not None else [*EXPORT_COLUMNS, "city"]
    headers = first.withColumn("names", fields("header"))
    headers = headers.withColumns({f"at_{name}": F.array_position("names", name) for name in needed})
    lacking = headers.where(F.least(*[F.col(f"at_{name}") for name in needed]) == 0).select("file_path").limit(5).collect()
    if lacking:
        raise ValueError(f"daily exports need the columns {needed}; files without one: {[r['file_path'] for r in lacking]}")
    rows = lines.join(headers, "file_path").where((F.col("read_id") != F.col("header_id")) & (F.trim("line") != ""))
    values = rows.withColumn("values", fields("line"))
    named = {name: F.get("values", F.col(f"at_{name}").cast("int") - 1) for name in needed}
    if city is not None:
        named["city"] = F.lit(city)
    return values.select("file_path", place_in_file().alias("row_no"), named["city"].alias("city"), named["datetime"].alias("datetime"),
                         named["temp"].cast("double").alias("temp"), named["humidity"].cast("double").alias("humidity"))


def export_readings(rows: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Export rows as readings: the date at midnight, temperature and humidity as
    given (no masking or filling), null particulates, the export source label.

    A date that does not parse fails the job.
    """
    missing = [c for c in EXPORT_COLUMNS + ["city"] if c not in rows.columns]
    if missing:
        raise ValueError(f"daily export lacks required columns: {missing}")
    origin = [F.col("file_path"), F.col("row_no")] if keep_origin else []
    return rows.select(strict_date_midnight(F.col("datetime")).alias("timestamp"), F.col("city"),
                       F.col("temp").cast("double").alias("temperature"),
                       F.col("humidity").cast("double").alias("humidity"),
                       F.lit(None).cast("double").alias("pm2_5"), F.lit(None).cast("double").alias("pm10"),
                       F.lit(SOURCE_EXPORT).alias("source"), *origin)


def latest_per_key(batch: DataFrame) -> DataFrame:
    """One export reading per (city, timestamp): the greatest file path, then row number."""
    row = F.struct(*READINGS_COLUMNS)
    return (batch.groupBy("city", "timestamp")
            .agg(F.max_by(row, F.struct("file_path", "row_no")).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in READINGS_COLUMNS]))
