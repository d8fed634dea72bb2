"""Small hand-built inputs with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import evaluation, registry, serving, series
from sensorcast.sources import logs

D = dt.date
T = dt.datetime

# A made-up raw sensor log with deliberately broken lines (bad time, short line, n/a value).
LOG = """f0;f1;f2;f3;f4;timestamp;value_type;value
1;a;7;0;0;2024-03-01T06:00:00+00:00;temperature;20
2;a;7;0;0;2024-03-01T06:00:00+00:00;temperature;24
1;a;7;0;0;2024-03-01T18:00:00+00:00;temperature;30
1;a;7;0;0;2024-03-02T06:00:00+00:00;temperature;99
1;a;7;0;0;2024-03-02T06:00:00+00:00;humidity;40
3;b;7;0;0;2024-03-03T06:00:00+00:00;P2;12
3;b;7;0;0;2024-03-03T06:00:00+00:00;P0;5
1;a;7;0;0;not-a-time;temperature;25
1;a;7
1;a;7;0;0;2024-03-07T06:00:00+00:00;temperature;32
1;a;7;0;0;2024-03-07T06:00:00+00:00;humidity;50
1;a;7;0;0;2024-03-09T06:00:00+00:00;temperature;n/a"""


def _lines(spark, text, file_path="x/a.csv", city="X"):
    rows = [(city, file_path, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "city string, file_path string, line_no bigint, line string")


def test_comma_export_in_the_log_folder_is_rejected(spark):
    # A made-up comma export landed among the logs.
    lines = _lines(spark, "datetime,temp,humidity\n2024-03-08,31.5,44.0\n2024-03-09,55.0,41.0", "x/missing.csv")
    assert [r["n_lines"] for r in logs.rejected_files(lines).collect()] == [3]
    assert logs.extract_fields(lines).count() == 0


def test_file_selection_rules(spark):
    rows = [("X", p, 1, "1;a;7;0;0;2024-03-01T06:00:00;temperature;20") for p in
            ["x/a.csv", "x/b.CSV", "x/c.txt", "x/d.csv.bak", "x/archive/e.csv"]]
    lines = spark.createDataFrame(rows, "city string, file_path string, line_no bigint, line string")
    assert [r["file_path"] for r in logs.select_history_files(lines).collect()] == ["x/a.csv"]


def test_value_and_time_parsing(spark):
    # Made-up log lines covering the lenient parser's accepted and rejected forms.
    values = ["20", " 12.5", "-3", "1e2", "9.", "", "-", "n/a", "1d", "12,5", "nan", "NaN"]
    text = "\n".join(f"1;a;7;0;0;2024-03-01T06:00:{i:02d};temperature;{v}" for i, v in enumerate(values))
    text += "\n1;a;7;0;0;2024-03-01 07:00:00;temperature;1\n1;a;7;0;0;2024-03-01T08:00:00Z;temperature;1"
    text += "\n1;a;7;0;0;yesterday;temperature;1\n1;a;7;0;0;;temperature;1"
    got = logs.extract_fields(_lines(spark, text)).orderBy("line_no").collect()
    assert [r["value"] for r in got[:len(values)]] == [20.0, 12.5, -3.0, 100.0, 9.0] + [None] * 7
    assert [r["timestamp"] for r in got[len(values):]] == [T(2024, 3, 1, 7), T(2024, 3, 1, 8)]


def _series(spark, values, start=D(2024, 1, 1), city="X"):
    rows = [(city, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "city string, day date, value double")


@pytest.mark.parametrize("n,train,test", [(49, None, None), (50, 40, 10), (54, 43, 11)])
def test_split_sizes(spark, n, train, test):
    split = series.chronological_split(series.interpolate_days(_series(spark, range(n)))).collect()
    if train is None:
        assert split == []
    else:
        assert sum(r["segment"] == "train" for r in split) == train
        assert sum(r["segment"] == "test" for r in split) == test


def test_unlimited_interpolation(spark):
    got = [(r["value"], r["is_imputed"]) for r in
           series.interpolate_days(_series(spark, [26, None, None, None, None, None, 32])).orderBy("day").collect()]
    assert got == [(26.0, False)] + [(26.0 + k, True) for k in range(1, 6)] + [(32.0, False)]


@pytest.mark.parametrize("current,new,winner", [(None, 1.0, "New (Default)"), (1.0, 0.94, "New (New Params)"),
                                                (1.0, 0.95, "Current (Retain Old)")])
def test_winner_margin(spark, current, new, winner):
    df = spark.createDataFrame([(current, new)], "current double, new double")
    assert df.select(evaluation.winner(F.col("current"), F.col("new"))).first()[0] == winner


@pytest.mark.parametrize("errors,status", [([1, 2, 3], "PASSED"), ([1, 2, 3.3], "FAILED"), ([1, None, 1], "FAILED")])
def test_quality_gate_on_recent_errors(spark, errors, status):
    df = spark.createDataFrame([(float(e) if e is not None else None,) for e in errors], "e double")
    mae = df.agg(evaluation.strict_mae(F.col("e"), F.lit(True)).alias("m"))
    assert mae.select(evaluation.quality_gate(F.col("m"))).first()[0] == status


def test_unseen_days_and_forecast_dates(spark):
    readings = spark.createDataFrame(
        [(T(2024, 3, 7, 9), "X", 30.0), (T(2024, 3, 10, 9), "X", 36.0), (T(2024, 3, 7, 0), "X", 99.0)],
        "timestamp timestamp_ntz, city string, temperature double")
    models = spark.createDataFrame([("X", "m", 1, D(2024, 3, 7), 25.0)],
                                   "city string, model_name string, version int, last_day date, last_value double")
    since = series.readings_since(readings, models)
    assert [(r["day"], r["value"]) for r in since.orderBy("day").collect()] == [
        (D(2024, 3, 8), 32.0), (D(2024, 3, 9), 34.0), (D(2024, 3, 10), 36.0)]
    dates = serving.forecast_dates(models, since).orderBy("step").collect()
    assert [r["forecast_date"] for r in dates] == [D(2024, 3, 11), D(2024, 3, 12), D(2024, 3, 13)]


def test_each_model_of_a_city_has_its_own_unseen_days(spark):
    readings = spark.createDataFrame([(T(2024, 3, d, 9), "X", float(d)) for d in (7, 8, 10)],
                                     "timestamp timestamp_ntz, city string, temperature double")
    models = spark.createDataFrame([("X", "a", 1, D(2024, 3, 7), 7.0), ("X", "b", 4, D(2024, 3, 9), 0.0),
                                    ("X", "c", 2, D(2024, 3, 12), 0.0)],
                                   "city string, model_name string, version int, last_day date, last_value double")
    since = series.readings_since(readings, models)
    assert [(r["model_name"], r["day"].day, r["value"]) for r in since.orderBy("model_name", "day").collect()] == [
        ("a", 8, 8.0), ("a", 9, 9.0), ("a", 10, 10.0), ("b", 10, 10.0)]
    first = serving.forecast_dates(models, since).where("step = 1").orderBy("model_name").collect()
    assert [r["forecast_date"].day for r in first] == [11, 11, 13]


def test_short_lines_count_only_in_files_with_a_whole_line(spark):
    whole, short = "a;b;c;d;e;2024-03-01T00:00:00;temperature;1", "a;b;c;d;e;2024-03-01T00:00:00"
    lines = spark.createDataFrame([("X", "X/good.csv", 1, whole), ("X", "X/good.csv", 2, short), ("X", "X/good.csv", 3, None),
                                   ("X", "X/bad.csv", 1, short)], "city string, file_path string, line_no long, line string")
    assert [(r["file_path"], r["line_no"]) for r in logs.loadable_lines(lines).orderBy("line_no").collect()] == [
        ("X/good.csv", 1), ("X/good.csv", 2), ("X/good.csv", 3)]
    assert [r["line_no"] for r in logs.extract_fields(lines).orderBy("line_no").collect()] == [1, 2]


def test_latest_batch_keeps_only_the_newest(spark):
    rows = [(i, "X", D(2024, 1, i), float(i), T(2024, 1, 1 if i <= 3 else 2), 1) for i in range(1, 7)]
    df = spark.createDataFrame(rows, "id bigint, city string, forecast_date date, predicted_temperature double, "
                                     "created_at timestamp_ntz, version int")
    assert sorted(r["id"] for r in serving.latest_forecast_batch(df).collect()) == [4, 5, 6]


def test_latest_run_blocks_training_after_a_failure(spark):
    rows = [("X", "a" * 32, T(2024, 1, 1), "PASSED", 1.0, "New (Default)", [1, 1, 1], [1, 0, 1, 7], 1.0),
            ("X", "b" * 32, T(2024, 1, 2), "FAILED", 3.0, None, None, None, None)]
    runs = spark.createDataFrame(rows, "city string, run_id string, start_time timestamp_ntz, quality_check string, "
                                       "check_mae double, winner string, best_order array<int>, "
                                       "best_seasonal_order array<int>, val_mae double")
    r = registry.approved_orders(runs).first()
    assert r["approved"] is False and r["run_id"] == "b" * 32 and r["best_order"] is None


def test_order_text_round_trip(spark):
    rows = [("r1", [1, 1, 1], [1, 1, 1, 7]), ("r2", [0, 1, 0], None)]
    runs = spark.createDataFrame(rows, "run_id string, best_order array<int>, best_seasonal_order array<int>")
    got = {r["run_id"]: (r["order_text"], r["seasonal_text"], r["round_trip"]) for r in registry.order_codec(runs).collect()}
    assert got == {"r1": ("(1, 1, 1)", "(1, 1, 1, 7)", True), "r2": ("(0, 1, 0)", None, True)}


def test_nan_is_missing(spark):
    rows = [(T(2024, 1, 1, 1), "X", float("nan")), (T(2024, 1, 1, 2), "X", 20.0)]
    readings = spark.createDataFrame(rows, "timestamp timestamp_ntz, city string, temperature double")
    got = series.daily_series(readings).first()
    assert got["value"] == 20.0 and not math.isnan(got["value"])
