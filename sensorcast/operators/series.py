"""Daily model series: daily means, unlimited time interpolation, extent and split.

The model input of a series is its daily mean temperature from its first to
its last observed day, with absent days interpolated on the straight line
between their neighbours.  Windows here run over one row per day, so even a
hot city is a short ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import finite
from ..schemas import KEYS, MIN_HISTORY_DAYS, METRICS, TRAIN_FRACTION


def interpolate_days(daily: DataFrame, keys=KEYS, value: str = "value") -> DataFrame:
    """Densifies ``(keys, day, value)`` and fills absent days linearly in time.

    Each observed day emits itself and the empty days up to the next observed
    day, whose value ``lead`` supplies: one ordered pass, no calendar join and
    no frames reaching to the end of the series.  ``is_imputed`` marks filled days.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    gap = F.coalesce(F.datediff(F.col("_next_day"), F.col("day")), F.lit(1))
    spread = (daily.withColumn("_next_day", F.lead("day").over(w))
              .withColumn("_next_value", F.lead(value).over(w))
              .withColumn("_k", F.explode(F.sequence(F.lit(0), gap - 1))))
    filled = F.when(F.col("_k") == 0, F.col(value)).otherwise(
        F.col(value) + (F.col("_next_value") - F.col(value)) * F.col("_k") / gap)
    return spread.select(*keys, F.date_add("day", F.col("_k")).alias("day"), filled.alias(value),
                         (F.col("_k") > 0).alias("is_imputed"))


def chronological_order(df: DataFrame, time_col: str = "timestamp", keys=KEYS) -> DataFrame:
    """Rows in series and time order inside each partition, with no shuffle.

    Used before writes, so each Parquet file holds narrow key and time
    ranges whose min/max statistics let later reads skip row groups; a total
    ``orderBy`` is left to final presentation.
    """
    return df.sortWithinPartitions(*keys, time_col)


def daily_temperature(readings: DataFrame, keys=KEYS) -> DataFrame:
    """Mean temperature per series and calendar day; every reading weighs the same."""
    known = readings.where(finite(F.col("temperature")).isNotNull())
    return known.groupBy(*keys, F.to_date("timestamp").alias("day")).agg(F.avg("temperature").alias("value"))


def daily_series(readings: DataFrame, keys=KEYS) -> DataFrame:
    """The gap-free daily temperature series of each city: ``(keys, day, value, is_imputed)``."""
    return interpolate_days(daily_temperature(readings, keys), keys)


def series_extent(series: DataFrame, keys=KEYS) -> DataFrame:
    """Length, first and last day and imputed-day count of each series."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_if("is_imputed").alias("n_imputed"))


def chronological_split(series: DataFrame, keys=KEYS, fraction: float = TRAIN_FRACTION,
                        min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Tags the first floor(fraction * n) days 'train' and the rest 'test'.

    Series shorter than ``min_days`` (imputed days count) give no rows.
    """
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("day")
    tagged = (series.withColumn("n_days", F.count(F.lit(1)).over(whole))
              .withColumn("_pos", F.row_number().over(w)))
    tagged = tagged.where(F.col("n_days") >= min_days)
    segment = F.when(F.col("_pos") <= F.floor(F.col("n_days") * F.lit(fraction)), F.lit("train")).otherwise(F.lit("test"))
    return tagged.select(*keys, "day", "value", "is_imputed", segment.alias("segment"), "n_days", "_pos")


def daily_readings(readings: DataFrame, keys=KEYS) -> DataFrame:
    """Daily mean of every metric per city straight from the readings table."""
    return readings.groupBy(*keys, F.to_date("timestamp").alias("day")).agg(
        *[F.avg(finite(F.col(m))).alias(m) for m in METRICS], F.count(F.lit(1)).alias("n_rows"))


def readings_since(readings: DataFrame, models: DataFrame, keys=KEYS, from_last_value: bool = False) -> DataFrame:
    """The daily temperature days each model has not seen yet.

    ``models`` holds ``(keys, model_name, version, last_day, last_value)``, one
    row for each series and model name.  Readings strictly after midnight of
    ``last_day`` count.  The oldest ``last_day`` is looked up first, so the scan
    skips what every model has seen.  The readings are reduced
    to daily sums first (skew-free partial aggregates); readings at exactly
    midnight are summed apart so the cutoff day can leave them out.  The
    cutoff day anchors the interpolation with its mean or, failing that, the
    model's ``last_value``; ``from_last_value`` always takes the latter, which is
    right where the model has already seen the whole cutoff day.  Only later days
    are returned, and a series with no later day gives none.  After the one join with the small model table,
    every step is a window over the series' daily rows.
    """
    t = finite(F.col("temperature"))
    at_midnight = F.col("timestamp") == F.to_date("timestamp").cast("timestamp_ntz")
    oldest = F.lit(models.agg(F.min("last_day")).first()[0]).cast("timestamp_ntz")
    daily = (readings.where((F.col("timestamp") >= oldest) & F.col("temperature").isNotNull() & t.isNotNull())
             .groupBy(*keys, F.to_date("timestamp").alias("day"))
             .agg(F.sum(t).alias("s"), F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(at_midnight, t).otherwise(F.lit(0.0))).alias("s0"),
                  F.count_if(at_midnight).alias("n0")))
    model = [*keys, "model_name", "version", "last_day"]
    cut = models.select(*model, "last_value")
    unseen = F.col("day") > F.col("last_day") if from_last_value else F.col("day") >= F.col("last_day")
    joined = daily.join(cut, keys).where(unseen)
    mean = (F.when(F.col("day") > F.col("last_day"), F.col("s") / F.col("n"))
            .when(F.col("n") > F.col("n0"), (F.col("s") - F.col("s0")) / (F.col("n") - F.col("n0"))))
    observed = (joined.select(*model, "day", mean.alias("value"), F.lit(False).alias("_anchor"))
                .where(F.col("value").isNotNull()))
    anchors = cut.select(*model, F.col("last_day").alias("day"),
                         F.col("last_value").alias("value"), F.lit(True).alias("_anchor"))
    whole = Window.partitionBy(*keys, "model_name")
    points = (observed.unionByName(anchors)
              .withColumn("_last", F.max("day").over(whole))
              .withColumn("_seen_cut", F.max(F.when(~F.col("_anchor") & (F.col("day") == F.col("last_day")), 1)).over(whole))
              .where((F.col("_last") > F.col("last_day")) & ~(F.col("_anchor") & F.col("_seen_cut").isNotNull())))
    filled = interpolate_days(points.select(*model, "day", "value"), model)
    return filled.where(F.col("day") > F.col("last_day")).select(
        *keys, "model_name", "version", "day", "value", "is_imputed")
