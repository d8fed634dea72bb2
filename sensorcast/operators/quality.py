"""Data-quality reports over raw logs, the readings table and landed observations.

All are aggregates with a map-side partial step, so a hot city or file only
adds rows to pre-aggregate, never a single oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import finite
from ..schemas import LOG_METRIC_NAMES, METRIC_RANGES
from ..sources import logs


def log_quality_report(lines: DataFrame) -> DataFrame:
    """Per selected file: lines, short lines, bad times, other metrics, bad values,
    repeated lines and single values outside the daily ranges.

    Defect flags are computed on each line where it is read.  Repeats are
    counted on a 128-bit fingerprint of the line text (two 64-bit hashes and
    the length), so the shuffle carries fixed-size keys instead of raw text.
    """
    parsed = logs.parse_fields(logs.field_counts(logs.select_history_files(lines)))
    accepted = F.col("value_type").isin(list(LOG_METRIC_NAMES))
    has_time = F.col("timestamp").isNotNull()
    v, vt = F.col("value"), F.col("value_type")
    t_lo, t_hi = METRIC_RANGES["temperature"]
    h_lo, h_hi = METRIC_RANGES["humidity"]
    outside = (((vt == "temperature") & ((v < t_lo) | (v > t_hi)))
               | ((vt == "humidity") & ((v < h_lo) | (v > h_hi)))
               | (vt.isin("P2", "P1") & (v < 0)))

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    flags = parsed.select(
        "city", "file_path",
        F.xxhash64("line").alias("h1"), F.xxhash64(F.concat(F.lit("\u0001"), "line")).alias("h2"),
        F.length("line").alias("len"),
        flag(F.col("n_fields") < logs.LOG_FIELDS).alias("short"),
        flag(~has_time).alias("bad_time"),
        flag(has_time & (vt.isNull() | ~accepted)).alias("other_metric"),
        flag(has_time & accepted & v.isNull()).alias("bad_value"),
        flag(has_time & accepted & v.isNotNull() & outside).alias("out_of_range"))
    cols = ["short", "bad_time", "other_metric", "bad_value", "out_of_range"]
    per_text = flags.groupBy("city", "file_path", "h1", "h2", "len").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols])
    return per_text.groupBy("city", "file_path").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("short").cast("bigint").alias("n_short"),
        F.sum("bad_time").cast("bigint").alias("n_bad_time"),
        F.sum("other_metric").cast("bigint").alias("n_other_metric"),
        F.sum("bad_value").cast("bigint").alias("n_bad_value"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.sum("out_of_range").cast("bigint").alias("n_out_of_range"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Each (file, line text) occurring more than once, with its count and first line."""
    return (lines.groupBy("city", "file_path", "line")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("n_copies") > 1))


def sensor_inventory(parsed: DataFrame) -> DataFrame:
    """Per city and sensor id: most frequent sensor type (ties: smallest), lines,
    distinct metric names and first and last time of the parseable lines."""
    timed = parsed.where(F.col("timestamp").isNotNull()).select(
        "city", F.get(F.col("f"), 0).alias("sensor_id"), F.get(F.col("f"), 1).alias("sensor_type"),
        "value_type", "timestamp")
    # First reduce to one row per sensor, type and metric: small, and skew-free.
    fine = timed.groupBy("city", "sensor_id", "sensor_type", "value_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    per_type = fine.groupBy("city", "sensor_id", "sensor_type").agg(F.sum("n").alias("n_type"))
    rank = Window.partitionBy("city", "sensor_id").orderBy(F.col("n_type").desc(), F.col("sensor_type").asc_nulls_last())
    top_type = (per_type.withColumn("r", F.row_number().over(rank)).where("r = 1")
                .select("city", "sensor_id", "sensor_type"))
    totals = fine.groupBy("city", "sensor_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count_distinct("value_type").cast("bigint").alias("n_metrics"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))
    return totals.join(top_type, ["city", "sensor_id"], "left").select(
        "city", "sensor_id", "sensor_type", "n_lines", "n_metrics", "first_time", "last_time")


def sensor_outages(parsed: DataFrame) -> DataFrame:
    """Every run of days without a line from a sensor inside its active span.

    Lines are first reduced to distinct (city, sensor, day): a partial
    aggregate, so a busy sensor adds no skew.  The window then runs over one
    row per sensor and day.
    """
    days = (parsed.where(F.col("timestamp").isNotNull())
            .select("city", F.get(F.col("f"), 0).alias("sensor_id"), F.to_date("timestamp").alias("day"))
            .distinct())
    w = Window.partitionBy("city", "sensor_id").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(w)).where(F.datediff("next_day", "day") > 1)
    return nxt.select("city", "sensor_id", F.date_add("day", 1).alias("gap_start"),
                      F.date_sub("next_day", 1).alias("gap_end"),
                      (F.datediff("next_day", "day") - 1).cast("int").alias("n_days"))


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per city and source: rows, null and out-of-range temperatures, null humidity, time range."""
    t = finite(F.col("temperature"))
    lo, hi = METRIC_RANGES["temperature"]
    return readings.groupBy("city", "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null_temperature"),
        F.count_if((t < lo) | (t > hi)).alias("n_out_of_range"),
        F.count_if(finite(F.col("humidity")).isNull()).alias("n_null_humidity"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def readings_gaps(readings: DataFrame) -> DataFrame:
    """Every maximal run of days without a temperature inside a city's observed span."""
    known = (readings.where(finite(F.col("temperature")).isNotNull())
             .select("city", F.to_date("timestamp").alias("day")).distinct())
    w = Window.partitionBy("city").orderBy("day")
    nxt = known.withColumn("next_day", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("next_day", "day") > 1)
    return gaps.select("city", F.date_add("day", 1).alias("gap_start"), F.date_sub("next_day", 1).alias("gap_end"),
                       (F.datediff("next_day", "day") - 1).cast("int").alias("n_days"))


def monthly_coverage(series: DataFrame) -> DataFrame:
    """Per city and month of the daily series: days, imputed days and value statistics."""
    return series.groupBy("city", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("is_imputed").alias("n_imputed"),
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def late_arrivals(payloads: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per city and day of receipt, deliveries that landed more than the threshold late."""
    # Wall-clock difference of the two local times, independent of any time zone.
    delay = F.expr("timestampdiff(MICROSECOND, received_at, landed_at)")
    late = payloads.where(F.col("city").isNotNull() & (delay > F.lit(threshold_seconds * 1_000_000)))
    return late.groupBy("city", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"))


def replayed_deliveries(payloads: DataFrame) -> DataFrame:
    """Keys delivered more than once, whether all copies agree, and their landing span."""
    rows = payloads.where(F.col("city").isNotNull())
    return (rows.groupBy("city", "received_at").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        (F.min("payload") == F.max("payload")).alias("same_payload"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
        .where(F.col("n_deliveries") > 1))
