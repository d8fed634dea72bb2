"""Dashboard datasets and published-forecast checks.

Top-k per series uses ``row_number``/``rank`` filters, which Spark plans as
a group limit applied before the shuffle, so a hot series ships only its k
rows.  Forecast scoring joins forecasts to daily means that were reduced
from the readings first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import finite
from ..schemas import DASHBOARD_ROWS, FORECAST_STEPS, GATE_MAE, KEYS, RECENT_DAYS


def recent_readings(readings: DataFrame, n: int = DASHBOARD_ROWS, keys=KEYS) -> DataFrame:
    """Each series' ``n`` newest readings, nulls included; rank 1 is the newest."""
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc())
    ranked = readings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "timestamp", "temperature", "humidity", "source")


def latest_forecast_batch(forecasts: DataFrame) -> DataFrame:
    """All rows of each city's newest batch (rows without a city form one group)."""
    w = Window.partitionBy("city").orderBy(F.col("created_at").desc())
    latest = forecasts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    return latest.select("id", "city", "forecast_date", "predicted_temperature", "created_at", "version")


def headline_metrics(readings: DataFrame, latest_batch: DataFrame) -> DataFrame:
    """Per city: newest reading with its date and display text, and the first
    day of its latest forecast batch."""
    newest = readings.groupBy("city").agg(
        F.max_by(F.struct("timestamp", "temperature"), F.col("timestamp")).alias("_n"))
    t = F.col("_n.temperature")
    newest = newest.select(
        "city", F.col("_n.timestamp").alias("latest_timestamp"), t.alias("latest_temperature"),
        F.date_format(F.col("_n.timestamp"), "yyyy-MM-dd").alias("latest_date"),
        F.when(t.isNotNull(), F.format_string("%.1f°C", t)).alias("temperature_text"))
    nxt = (latest_batch.where(F.col("city").isNotNull()).groupBy("city")
           .agg(F.min_by(F.struct("forecast_date", "predicted_temperature"), F.struct("forecast_date", "id")).alias("_f"))
           .select("city", F.col("_f.forecast_date").alias("next_date"),
                   F.col("_f.predicted_temperature").alias("next_temperature")))
    return newest.join(nxt, "city", "left")


def history_forecast_timeline(recent: DataFrame, latest_batch: DataFrame) -> DataFrame:
    """Recent history and the latest forecast on one time axis per city."""
    hist = recent.select("city", F.col("timestamp").alias("time"), F.col("temperature").alias("value"),
                         F.lit("history").alias("kind"))
    fc = latest_batch.where(F.col("city").isNotNull()).select(
        "city", F.col("forecast_date").cast("timestamp_ntz").alias("time"),
        F.col("predicted_temperature").alias("value"), F.lit("forecast").alias("kind"))
    return hist.unionByName(fc)


def observed_daily_temperature(readings: DataFrame) -> DataFrame:
    """Mean of the non-null temperatures per city and day, any source, unfilled."""
    t = finite(F.col("temperature"))
    return (readings.where(t.isNotNull()).groupBy("city", F.to_date("timestamp").alias("forecast_date"))
            .agg(F.avg(t).alias("actual")))


def forecast_vs_actual(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Every published forecast with a city beside the observed mean of its date."""
    fc = forecasts.where(F.col("city").isNotNull())
    # Reduce the readings to daily means before joining: the join is then on
    # (city, day), which no hot city can skew.
    j = fc.join(observed_daily_temperature(readings), ["city", "forecast_date"], "left")
    return j.select("id", "city", "forecast_date",
                    F.datediff("forecast_date", F.to_date("created_at")).cast("int").alias("lead_days"),
                    "predicted_temperature", "actual",
                    (F.col("predicted_temperature") - F.col("actual")).alias("error"))


def forecast_accuracy(pairs: DataFrame) -> DataFrame:
    """Per city and lead time: forecasts, scored forecasts, MAE and bias."""
    return pairs.groupBy("city", "lead_days").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.count("actual").alias("n_scored"),
        F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))


def forecast_version_check(latest_batch: DataFrame, production: DataFrame) -> DataFrame:
    """Whether each city's latest forecast batch came from its Production version."""
    batch = (latest_batch.where(F.col("city").isNotNull()).groupBy("city")
             .agg(F.max("created_at").alias("batch_created_at"), F.max("version").alias("batch_version")))
    prod = production.select("city", F.col("version").alias("production_version"))
    j = batch.join(prod, "city", "full")
    current = F.coalesce(F.col("batch_version") == F.col("production_version"), F.lit(False))
    return j.select("city", "batch_created_at", "batch_version", "production_version", current.alias("is_current"))


def forecast_dates(production: DataFrame, since: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """The dates each model's next forecast covers: the days after its last data day."""
    last_new = since.groupBy("city", "model_name").agg(F.max("day").alias("_last_new"))
    j = production.join(last_new, ["city", "model_name"], "left").withColumn("last_data_day", F.coalesce("_last_new", "last_day"))
    j = j.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return j.select("city", "model_name", "version", F.col("step").cast("int").alias("step"), "last_data_day",
                    F.date_add("last_data_day", F.col("step")).alias("forecast_date"))


def forecast_skill(pairs: DataFrame, series_df: DataFrame) -> DataFrame:
    """Per city, published forecast error beside a persistence forecast's error.

    Persistence predicts every forecast date with the daily mean of the last
    observed day before the batch was created; interpolated days are passed
    over, since they draw on readings that came later.  Only rows with an actual and a
    persistence value are scored; ``skill`` is 1 - mae / persistence_mae
    (positive when the published forecasts beat persistence), null when the
    persistence error is zero or nothing is scored.
    """
    observed = F.last(F.when(~F.col("is_imputed"), F.col("value")), ignorenulls=True)
    base = series_df.select("city", F.col("day").alias("base_day"),
                            observed.over(Window.partitionBy("city").orderBy("day")).alias("persistence"))
    p = (pairs.where(F.col("actual").isNotNull())
         .withColumn("base_day", F.date_sub(F.col("forecast_date"), F.col("lead_days") + 1))
         .join(base, ["city", "base_day"]))
    scored = p.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs(F.col("persistence") - F.col("actual"))).alias("persistence_mae"))
    skill = F.when(F.col("persistence_mae") > 0, F.lit(1.0) - F.col("mae") / F.col("persistence_mae"))
    return scored.withColumn("skill", skill)


def forecast_alerts(daily: DataFrame, forecasts: DataFrame, threshold: float = GATE_MAE, days: int = RECENT_DAYS) -> DataFrame:
    """Days on which a city's latest ``days`` forecasts missed by more than ``threshold`` on average.

    ``daily`` holds ``(city, day, temperature)``.  A day's forecast is the newest
    one published before the day began.  Only days with both count, adjacent or not.
    """
    before = forecasts.where(F.col("city").isNotNull() & (F.col("created_at") < F.col("forecast_date").cast("timestamp_ntz")))
    newest = before.groupBy("city", F.col("forecast_date").alias("day")).agg(
        F.max_by("predicted_temperature", F.struct("created_at", "id")).alias("predicted_temperature"))
    scored = daily.where(F.col("temperature").isNotNull()).select("city", "day", F.col("temperature").alias("actual")).join(newest, ["city", "day"])
    latest = Window.partitionBy("city").orderBy("day").rowsBetween(1 - days, 0)
    miss = F.abs(F.col("predicted_temperature") - F.col("actual"))
    judged = scored.select("*", F.count("*").over(latest).alias("_n"), F.avg(miss).over(latest).alias("_mae"))
    # NaN and infinity are greater than any threshold.
    finite_mae = F.when(~F.isnan("_mae") & (F.col("_mae") < float("inf")), F.col("_mae"))
    return judged.where((F.col("_n") == days) & (F.col("_mae") > threshold)).select(
        "city", "day", "predicted_temperature", "actual", finite_mae.alias("recent_mae"))
