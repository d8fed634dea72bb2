"""Readers of real landed files and table creation."""

import os

import pytest

from sensorcast.sources import exports, logs


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_landing_folder_lines_and_selection(spark, tmp_path):
    root = tmp_path / "landing"
    # Made-up landed files: a log, a log under other extensions and folders, a comma export.
    good = "h;h;h;h;h;timestamp;value_type;value\n1;a;7;0;0;2024-03-01T06:00:00;temperature;20\n"
    _write(str(root / "lumora" / "one.csv"), good)
    _write(str(root / "lumora" / "two.txt"), good)
    _write(str(root / "lumora" / "archive" / "old.csv"), good)
    _write(str(root / "lumora" / "export.csv"), "datetime,temp,humidity\n2024-03-08,31.5,44.0\n")
    lines = logs.read_landing_folder(spark, str(root))
    assert lines.count() == 8
    got = {(r["file_path"], r["line_no"]) for r in lines.where("line_no = 2").collect()}
    assert ("lumora/one.csv", 2) in got
    selected = {r["file_path"] for r in logs.select_history_files(lines).select("file_path").distinct().collect()}
    assert selected == {"lumora/one.csv", "lumora/export.csv"}
    assert [r["file_path"] for r in logs.rejected_files(lines).collect()] == ["lumora/export.csv"]
    assert logs.extract_fields(lines).count() == 1


def test_daily_csv_reader(spark, tmp_path):
    path = str(tmp_path / "exports" / "gap.csv")
    # A made-up daily export; 55.0 is an out-of-range day that must pass unmasked.
    _write(path, "datetime,temp,humidity,conditions\n2024-03-08,31.5,44.0,Clear\n2024-03-09,55.0,41.0,\n")
    rows = exports.read_daily_csv(spark, path, city="Lumora")
    readings = exports.export_readings(rows).orderBy("timestamp").collect()
    assert [(r["timestamp"].day, r["temperature"], r["humidity"], r["source"]) for r in readings] == [
        (8, 31.5, 44.0, "visual_crossing"), (9, 55.0, 41.0, "visual_crossing")]
    assert all(r["pm2_5"] is None and r["pm10"] is None for r in readings)


def test_daily_csv_missing_column_fails(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    _write(path, "datetime,temp\n2024-03-08,31.5\n")
    with pytest.raises(ValueError):
        exports.read_daily_csv(spark, path, city="Lumora")


def test_bad_export_date_fails_the_job(spark):
    rows = spark.createDataFrame([("f", 1, "X", "2024-13-45", 1.0, 1.0)],
                                 "file_path string, row_no bigint, city string, datetime string, temp double, humidity double")
    with pytest.raises(Exception):
        exports.export_readings(rows).collect()


def test_landing_folder_numbers_lines_across_splits(spark, tmp_path):
    root = tmp_path / "split_landing"
    # Made-up log files long enough to be read as many splits; lines differ in length.
    expected = {}
    for name, n in (("one.csv", 700), ("two.csv", 3), ("three.csv", 1)):
        text = "".join(f"{i};{'x' * (i % 17)}\n" for i in range(1, n + 1))
        _write(str(root / "lumora" / name), text)
        expected.update({(f"lumora/{name}", i): f"{i};{'x' * (i % 17)}" for i in range(1, n + 1)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = logs.read_landing_folder(spark, str(root))
        assert lines.rdd.getNumPartitions() > 10
        got = {(r["file_path"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_landing_paths_keep_folders_named_like_the_root(spark, tmp_path):
    from sensorcast.sources import logs
    for folder in ("straw", "new york", "a+b"):
        (tmp_path / "raw" / folder).mkdir(parents=True)
        (tmp_path / "raw" / folder / "one.csv").write_text("x;y\n")
    got = {(r.city, r.file_path) for r in logs.read_landing_folder(spark, str(tmp_path / "raw")).collect()}
    assert got == {(f, f"{f}/one.csv") for f in ("straw", "new york", "a+b")}


def test_exports_with_another_column_order_are_read_by_their_own_header(spark, tmp_path):
    from sensorcast.sources import exports
    (tmp_path / "a.csv").write_text("datetime,temp,humidity\n2024-01-01,20,50\n")
    (tmp_path / "b.csv").write_text("datetime,humidity,temp\n2024-01-02,60,21\n")
    rows = exports.read_daily_csv(spark, str(tmp_path), "c").orderBy("datetime").collect()
    assert [(r["temp"], r["humidity"]) for r in rows] == [(20.0, 50.0), (21.0, 60.0)]
