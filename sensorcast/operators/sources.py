"""Daily values side by side: the three reading sources of a city, and its sensors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import finite
from ..schemas import LOG_METRIC_NAMES, METRICS, SOURCE_EXPORT, SOURCE_HISTORY, SOURCE_LIVE
from .cleaning import densify, fill_history

# Sources in order of trust: cleaned logs, then exports, then live observations.
SOURCES = [SOURCE_HISTORY, SOURCE_EXPORT, SOURCE_LIVE]


def by_source(history: DataFrame, exported: DataFrame, live: DataFrame) -> DataFrame:
    """One row per city and day with the daily value of each metric in each source, as ``<metric>_<source>``.

    ``history`` holds masked daily means, the others readings, whose daily means
    are taken as they are.  All sources go through one aggregate, without joins.
    """
    def named(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("city", "day", F.lit(source).alias("source"), *METRICS)

    def daily(readings: DataFrame) -> DataFrame:
        return readings.select("city", F.to_date("timestamp").alias("day"), *METRICS)

    rows = named(history, SOURCE_HISTORY).unionByName(named(daily(exported), SOURCE_EXPORT)).unionByName(named(daily(live), SOURCE_LIVE))
    return rows.groupBy("city", "day").agg(*[
        F.avg(F.when(F.col("source") == s, finite(F.col(m)))).alias(f"{m}_{s}") for m in METRICS for s in SOURCES])


def source_offsets(days: DataFrame, metrics=("temperature", "humidity")) -> DataFrame:
    """How far each two sources of a city differ on the days both cover."""
    pairs = [F.struct(F.lit(m).alias("metric"), F.lit(a).alias("source_a"), F.lit(b).alias("source_b"),
                      (F.col(f"{m}_{a}") - F.col(f"{m}_{b}")).alias("diff"))
             for m in metrics for a, b in combinations(sorted(SOURCES), 2)]
    shared = days.select("city", F.inline(F.array(*pairs))).where(F.col("diff").isNotNull())
    return shared.groupBy("city", "metric", "source_a", "source_b").agg(
        F.count("*").alias("n_days"), F.avg("diff").alias("mean_diff"), F.avg(F.abs("diff")).alias("mean_abs_diff"))


def merged_history(days: DataFrame) -> DataFrame:
    """One gap-free history per city in which each metric takes the most trusted source that measured it.

    Only then are gaps filled, so a filled value never replaces a measured one.
    ``temperature_source`` and ``humidity_source`` name the source, or 'filled'.
    """
    measured = {m: F.coalesce(*[F.col(f"{m}_{s}") for s in SOURCES]) for m in METRICS}
    known = F.greatest(*[v.isNotNull() for v in measured.values()])
    origins = {f"{m}_source": F.coalesce(*[F.when(F.col(f"{m}_{s}").isNotNull(), F.lit(s)) for s in SOURCES]) for m in ("temperature", "humidity")}
    found = days.where(known).select("city", "day", *[v.alias(m) for m, v in measured.items()], *[v.alias(n) for n, v in origins.items()])
    filled = fill_history(densify(found))
    # Measured days give their sources back; the join is on the key both sides are already dealt by.
    named = filled.join(found.select("city", "day", *origins), ["city", "day"], "left")
    return named.select("city", "day", *METRICS, *[
        F.coalesce(F.col(n), F.when(F.col(n.removesuffix("_source")).isNotNull(), F.lit("filled"))).alias(n) for n in origins])


def sensor_bias(lines: DataFrame) -> DataFrame:
    """How far each sensor's daily means lie from the mean of its city's other sensors.

    ``lines`` are parsed log lines.  The others' mean is the group's total less
    the sensor's own value, so sensors are never paired.
    """
    metric = F.create_map(*[F.lit(x) for kv in LOG_METRIC_NAMES.items() for x in kv])[F.col("value_type")]
    known = lines.where(F.col("value_type").isin(list(LOG_METRIC_NAMES)) & F.col("timestamp").isNotNull() & F.col("value").isNotNull())
    daily = known.groupBy("city", metric.alias("metric"), F.get("f", F.lit(0)).alias("sensor_id"), F.to_date("timestamp").alias("day")).agg(
        F.avg("value").alias("own"))
    group = Window.partitionBy("city", "metric", "day")
    others = F.count("*").over(group) - 1
    compared = daily.withColumn("diff", F.when(others > 0, F.col("own") - (F.sum("own").over(group) - F.col("own")) / others))
    return compared.groupBy("city", "metric", "sensor_id").agg(
        F.count("*").alias("n_days"), F.count("diff").alias("n_compared"), F.avg("diff").alias("mean_diff"), F.avg(F.abs("diff")).alias("mean_abs_diff"))
