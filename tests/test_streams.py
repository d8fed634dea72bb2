"""Streams equal their batch jobs across several micro-batches and a restart."""

import os
import shutil
import time

import pytest
from pyspark.sql import Window, functions as F


def _land_in_parts(df, folder, n_parts, order_col):
    """Writes ``df`` as ``n_parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    for part in range(1, n_parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")


def _landing(spark, tmp_path, name, df, n_parts, order_col):
    staged = str(tmp_path / f"{name}-staged")
    _land_in_parts(df, staged, n_parts, order_col)
    return staged


def _copy_parts(spark, staged, landing, parts):
    """Lands each staged part as one file directly in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for p in parts:
        (data,) = [f for f in os.listdir(f"{staged}/part{p}") if f.endswith(".parquet")]
        shutil.copyfile(f"{staged}/part{p}/{data}", f"{landing}/part{p}.parquet")
        time.sleep(0.05)


def test_alerts_are_withdrawn_when_late_readings_mend_them(spark, tmp_path):
    import datetime as dt
    from sensorcast.streaming import alerts

    T, D = dt.datetime, dt.date
    forecasts = spark.createDataFrame(
        [(i, D(2024, 3, i), 20.0, T(2024, 3, 1) - dt.timedelta(days=1), "X") for i in range(1, 6)] + [(9, D(2024, 3, 2), 0.0, T(2024, 3, 2), "X")],
        "id bigint, forecast_date date, predicted_temperature double, created_at timestamp_ntz, city string")

    # Made-up weather payloads.
    def landed(day, hour, temp):
        return "X", T(2024, 3, day, hour), T(2024, 3, day, hour), '{"main":{"temp":%s,"humidity":50}}' % temp

    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    parts = [[landed(1, 9, 20), landed(2, 9, 22), landed(4, 9, 26)], [landed(4, 21, 18)]]
    for i, rows in enumerate(parts, start=1):
        spark.createDataFrame(rows, "city string, received_at timestamp_ntz, landed_at timestamp_ntz, payload string").coalesce(1).write.parquet(f"{staged}/part{i}")
    work, cp = str(tmp_path / "work"), str(tmp_path / "cp")
    _copy_parts(spark, staged, landing, [1])
    alerts.stream_alerts_to_table(spark, landing, forecasts, work, cp)
    assert [tuple(r) for r in alerts.current_alerts(spark, work).collect()] == [("X", D(2024, 3, 4), 20.0, 26.0, 8 / 3)]
    _copy_parts(spark, staged, landing, [2])
    alerts.stream_alerts_to_table(spark, landing, forecasts, work, cp)
    assert alerts.current_alerts(spark, work).collect() == []
