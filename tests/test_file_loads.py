"""Readings tables loaded from real log and export files that the tests write."""

import os

import pytest

from sensorcast.plans.seeding import seed_readings
from sensorcast.sources import exports, logs


def _write(root, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write(text)


def _log(day, value):
    return f"7;DHT22;1;0;0;{day}T06:00:00;temperature;{value}\n"


def test_columns_go_by_each_files_own_header(spark, tmp_path):
    _write(tmp_path, {"a.csv": "datetime,temp,humidity,city\n2024-01-01,20,50,X\n",
                      "b.csv": 'conditions,city,humidity,temp,datetime\n"Rain, partly",Y,60,,2024-01-02\n,Y,61,22.5,2024-01-03\n'})
    rows = exports.read_daily_csv(spark, str(tmp_path)).orderBy("file_path", "row_no").collect()
    assert [(r["file_path"], r["city"], r["datetime"], r["temp"], r["humidity"]) for r in rows] == [
        ("a.csv", "X", "2024-01-01", 20.0, 50.0), ("b.csv", "Y", "2024-01-02", None, 60.0), ("b.csv", "Y", "2024-01-03", 22.5, 61.0)]


def test_a_file_without_a_needed_column_fails_the_job(spark, tmp_path):
    _write(tmp_path, {"a.csv": "datetime,temp,humidity,city\n2024-01-01,20,50,X\n", "b.csv": "datetime,temp,city\n2024-01-01,20,X\n"})
    with pytest.raises(ValueError, match="b.csv"):
        exports.read_daily_csv(spark, str(tmp_path)).collect()


def test_logs_load_first_and_exports_fill_the_days_they_lack(spark, tmp_path):
    # Paths with spaces, non-ASCII letters and a folder named like its root.
    _write(tmp_path / "logs", {"São Tomé/jan 1.csv": _log("2024-01-01", ".5e2") + _log("2024-01-02", 30), "logs/a.csv": _log("2024-01-01", 21),
                               "logs/bad.csv": "no;log\n", "logs/deeper/b.csv": _log("2024-01-09", 21)})
    _write(tmp_path / "exports", {"1.csv": "datetime,temp,humidity,city\n2024-01-02,1,50,Tomé\n2024-01-03,2,50,Tomé\n2024-01-03,3,50,Tomé\n",
                                  "2.csv": "city,datetime,humidity,temp\nTomé,2024-01-04,50,4\n"})
    folders = spark.createDataFrame([("São Tomé", "Tomé")], "folder string, city string")
    table = seed_readings(spark, str(tmp_path / "logs"), str(tmp_path / "exports"), folders, str(tmp_path / "out"))
    got = sorted((r["city"], r["timestamp"].day, r["temperature"], r["source"]) for r in table.collect())
    assert got == [("Tomé", 1, 50.0, "csv_history"), ("Tomé", 2, 30.0, "csv_history"), ("Tomé", 3, 3.0, "visual_crossing"),
                   ("Tomé", 4, 4.0, "visual_crossing"), ("logs", 1, 21.0, "csv_history")]
    assert [r["file_path"] for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()] == ["logs/bad.csv"]


def test_seeding_reads_log_files_without_counting_their_lines(spark, tmp_path, monkeypatch):
    _write(tmp_path / "logs", {"X/a.csv": _log("2024-01-01", 20) + _log("2024-01-02", 21)})
    _write(tmp_path / "exports", {"1.csv": "datetime,temp,humidity,city\n2024-01-03,2,50,X\n"})
    lines = logs.read_unnumbered(spark, str(tmp_path / "logs"))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [_log("2024-01-01", 20).strip(), _log("2024-01-02", 21).strip()]
    # Numbering lines takes one more pass over every file.
    monkeypatch.setattr(logs, "read_landing_folder", None)
    folders = spark.createDataFrame([], "folder string, city string")
    table = seed_readings(spark, str(tmp_path / "logs"), str(tmp_path / "exports"), folders, str(tmp_path / "out"))
    assert sorted((r["timestamp"].day, r["temperature"]) for r in table.collect()) == [(1, 20.0), (2, 21.0), (3, 2.0)]
