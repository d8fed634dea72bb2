"""Validation runs, model versions and promotions as tables.

The registry is three tables: ``validation_runs`` (one row per backtest),
``model_versions`` (one row per fitted model) and ``promotions`` (stage
transitions).  Stages are derived: the latest promotion of a (city, model
name) is Production, earlier promoted versions are Archived.  Latest-row
picks use ``max_by`` over a struct, an aggregate with a map-side partial
step, so a city with many runs never becomes one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import finite, order_text, parse_order_text
from ..schemas import KEYS, MODEL_NAME

RUN_COLUMNS = ["city", "run_id", "start_time", "quality_check", "check_mae", "winner",
               "best_order", "best_seasonal_order", "val_mae"]
VERSION_KEY = ["city", "model_name", "version"]


def _latest(df: DataFrame, by: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` struct per ``by`` group."""
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*by).agg(F.max_by(row, rank).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def latest_validation_run(runs: DataFrame, keys=KEYS) -> DataFrame:
    """Each series' newest run by start time, ties to the greatest run id."""
    return _latest(runs, keys, ["start_time", "run_id"], RUN_COLUMNS)


def approved_orders(runs: DataFrame, keys=KEYS) -> DataFrame:
    """Orders training may use, taken only from the latest run of each series."""
    latest = latest_validation_run(runs, keys)
    ok = F.col("best_order").isNotNull() & F.col("best_seasonal_order").isNotNull()
    return latest.select(*keys, "run_id", ok.alias("approved"),
                         F.when(ok, F.col("best_order")).alias("best_order"),
                         F.when(ok, F.col("best_seasonal_order")).alias("best_seasonal_order"))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (city, model_name, version); repeated rows are copies."""
    return versions.dropDuplicates(VERSION_KEY)


def production_pick(promotions: DataFrame) -> DataFrame:
    """Per (city, model_name) the version of the latest promotion (ties: higher version)."""
    return (promotions.groupBy("city", "model_name")
            .agg(F.max_by(F.struct("version", "promoted_at"), F.struct("promoted_at", "version")).alias("_p"))
            .select("city", "model_name", F.col("_p.version").alias("version"), F.col("_p.promoted_at").alias("promoted_at")))


def production_models(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each (city, model_name)'s Production model row with its promotion time."""
    pick = production_pick(promotions)
    return distinct_versions(versions).join(pick, VERSION_KEY).select(
        "city", "model_name", "version", "order", "seasonal_order", "params", "last_day", "last_value",
        "status", "promoted_at")


def with_variance(production: DataFrame, versions: DataFrame) -> DataFrame:
    """Production rows with the error variance ``sigma2`` of their version."""
    return production.join(distinct_versions(versions).select(*VERSION_KEY, "sigma2"), VERSION_KEY)


def model_stages(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Registry stage of every version: Production, Archived (promoted before) or None."""
    last = promotions.groupBy(*VERSION_KEY).agg(F.max("promoted_at").alias("last_promoted_at"))
    pick = production_pick(promotions).select(*VERSION_KEY, F.lit(True).alias("_prod"))
    v = distinct_versions(versions).select(*VERSION_KEY).join(last, VERSION_KEY, "left").join(pick, VERSION_KEY, "left")
    stage = (F.when(F.col("_prod"), F.lit("Production"))
             .when(F.col("last_promoted_at").isNotNull(), F.lit("Archived")).otherwise(F.lit("None")))
    return v.select(*VERSION_KEY, stage.alias("stage"), "last_promoted_at")


def next_versions(approved: DataFrame, versions: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """The next version number for each approved series under ``model_name``."""
    top = (versions.where(F.col("model_name") == model_name)
           .groupBy("city").agg(F.max("version").alias("_top")))
    cand = approved.where("approved").join(top, "city", "left")
    return cand.select("city", F.lit(model_name).alias("model_name"),
                       (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("version"),
                       F.col("best_order").alias("order"), F.col("best_seasonal_order").alias("seasonal_order"))


def model_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version beside the run that was latest when it was created (as-of join).

    Runs and versions are merged into one time line per city and the latest
    run so far is carried by a running ``last``: one ordered pass per city,
    never a pairing of every run with every version.
    """
    v = distinct_versions(versions)
    events = (runs.select("city", F.col("start_time").alias("t"), F.lit(0).alias("kind"), "run_id",
                          F.struct("run_id", "start_time", "quality_check", "best_order", "best_seasonal_order").alias("run"),
                          F.lit(None).cast("string").alias("model_name"), F.lit(None).cast("int").alias("version"),
                          F.lit(None).cast("array<int>").alias("order"), F.lit(None).cast("array<int>").alias("seasonal_order"))
              .unionByName(v.select("city", F.col("created_at").alias("t"), F.lit(1).alias("kind"),
                                    F.lit(None).cast("string").alias("run_id"),
                                    F.lit(None).cast("struct<run_id:string,start_time:timestamp_ntz,quality_check:string,"
                                                     "best_order:array<int>,best_seasonal_order:array<int>>").alias("run"),
                                    "model_name", "version", "order", "seasonal_order")))
    w = (Window.partitionBy("city").orderBy("t", "kind", "run_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = events.withColumn("_run", F.last("run", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    match = (F.coalesce(F.col("_run.best_order") == F.col("order"), F.lit(False))
             & F.coalesce(F.col("_run.best_seasonal_order") == F.col("seasonal_order"), F.lit(False)))
    return carried.select("city", "model_name", "version", F.col("_run.run_id").alias("run_id"),
                          F.col("_run.start_time").alias("start_time"),
                          F.col("_run.quality_check").alias("quality_check"), match.alias("orders_match"))


def blocked_cities(cities: DataFrame, runs: DataFrame, production: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Series whose training is blocked (no run, or a latest run without orders),
    with the Production version they keep serving."""
    latest = latest_validation_run(runs).select("city", F.col("run_id").alias("latest_run_id"), "best_order")
    prod = production.where(F.col("model_name") == model_name).select("city", F.col("version").alias("production_version"))
    c = cities.select("city").distinct().join(latest, "city", "left")
    reason = F.when(F.col("latest_run_id").isNull(), F.lit("no_run")).when(F.col("best_order").isNull(), F.lit("latest_run_failed"))
    return (c.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .join(prod, "city", "left").select("city", "reason", "latest_run_id", "production_version"))


def run_summary(runs: DataFrame, keys=KEYS) -> DataFrame:
    """Per series: runs, passes, runs without a check error, mean check error and time span."""
    return runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("quality_check") == "PASSED").alias("n_passed"),
        F.count_if(F.col("check_mae").isNull()).alias("n_null_check"), F.avg("check_mae").alias("mean_check_mae"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))


def order_codec(runs: DataFrame) -> DataFrame:
    """Orders written as text, e.g. '(1, 1, 1)', and whether they read back unchanged."""
    r = runs.where(F.col("best_order").isNotNull())
    r = r.select("run_id", "best_order", "best_seasonal_order",
                 order_text(F.col("best_order")).alias("order_text"),
                 order_text(F.col("best_seasonal_order")).alias("seasonal_text"))
    ok = (parse_order_text(F.col("order_text")).eqNullSafe(F.col("best_order"))
          & parse_order_text(F.col("seasonal_text")).eqNullSafe(F.col("best_seasonal_order")))
    return r.select("run_id", "order_text", "seasonal_text", ok.alias("round_trip"))


def model_status(readings: DataFrame, production: DataFrame) -> DataFrame:
    """Per city, whether a usable model serves it and how many days of readings that model has not seen.

    Of several Production models the one promoted last counts, then the first by name.
    """
    known = F.when(finite(F.col("temperature")).isNotNull(), F.to_date("timestamp"))
    cities = readings.groupBy("city").agg(F.max(known).alias("latest_day"))
    newest = production.groupBy("city").agg(F.min_by(
        F.struct("model_name", "version", "last_day", "status"),
        F.struct((-F.unix_micros(F.col("promoted_at").cast("timestamp"))).alias("t"), "model_name")).alias("m"))
    active = F.when(F.col("m.status") == "ready", F.lit("Active")).otherwise(F.lit("Inactive"))
    return cities.join(newest, "city", "left").select(
        "city", active.alias("status"), "m.model_name", "m.version", "m.last_day", "latest_day",
        F.datediff("latest_day", F.col("m.last_day")).alias("days_behind"))
