"""Jobs over landed exports and live observations, and key checks before appending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality, sources as compared
from ..operators.cleaning import union_all
from ..plans.history import load_history, mask_out_of_range, rejected_log_files
from ..schemas import READINGS_COLUMNS, read_table
from ..session import run_folder
from ..sources import exports, observations, tables


def load_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows as backfill readings, without masking or filling."""
    return exports.export_readings(read_table(spark, data_dir, "export_rows"))


def _export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.latest_per_key(exports.export_readings(read_table(spark, data_dir, "export_rows"), keep_origin=True))


def readings_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batch keys that are repeated or already stored: why a strict append fails."""
    return tables.key_conflicts(load_daily_export(spark, data_dir), read_table(spark, data_dir, "sensor_data"))


def append_new_readings(spark: SparkSession, data_dir: str, appended_root: str | None = None) -> DataFrame:
    """Appends the export rows that an ignore-mode backfill adds: one per key, only keys not stored yet.

    They go to ``appended_root``, by default a folder of this run, which readers
    take together with the stored table.  Keys already there are left out, so a rerun adds nothing.
    """
    root = appended_root or f"{run_folder(spark, 'append-new-readings')}/sensor_data"
    new = tables.new_rows(_export_batch(spark, data_dir), read_table(spark, data_dir, "sensor_data"))
    return tables.appended(tables.new_rows(new, tables.read_current(spark, root)), root)


def upsert_readings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The readings table after an update-mode backfill, written as a new snapshot beside ``table_root``.

    The batch replaces stored keys; the rows read stay as they are.
    """
    root = table_root or f"{run_folder(spark, 'upsert-readings')}/sensor_data"
    tables.write_snapshot(spark, tables.upserted(_export_batch(spark, data_dir), read_table(spark, data_dir, "sensor_data")), root)
    return tables.read_current(spark, root)


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.parse_observations(read_table(spark, data_dir, "observation_payloads"))


def load_observations(spark: SparkSession, data_dir: str, appended_root: str | None = None) -> DataFrame:
    """Appends the live readings of landed payloads, one per city and receipt time."""
    root = appended_root or f"{run_folder(spark, 'load-observations')}/sensor_data"
    return tables.appended(tables.new_rows(_observations(spark, data_dir), tables.read_current(spark, root)), root)


def quarantine_payloads(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Writes the landed rows that give no reading to a table of their own, with the reason."""
    root = quarantine_root or f"{run_folder(spark, 'quarantine-payloads')}/quarantine"
    return tables.appended(observations.quarantine(read_table(spark, data_dir, "observation_payloads")), root)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, export and live readings in one relation, duplicates kept."""
    return union_all([f(spark, data_dir).select(*READINGS_COLUMNS)
                      for f in (load_history, load_daily_export, _observations)])


def _daily_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return compared.by_source(mask_out_of_range(spark, data_dir), load_daily_export(spark, data_dir), _observations(spark, data_dir))


def source_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far history, exports and live readings of the same days differ per city."""
    return compared.source_offsets(_daily_by_source(spark, data_dir))


def merged_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One daily history per city from all three sources, written as a table beside the rejected log files."""
    root = out_root or run_folder(spark, "merged-history")
    rejected_log_files(spark, data_dir).write.parquet(f"{root}/rejected")
    compared.merged_history(_daily_by_source(spark, data_dir)).write.parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per city and day, observations that landed more than an hour after receipt."""
    return quality.late_arrivals(read_table(spark, data_dir, "observation_payloads"), threshold_seconds)


def replayed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys delivered more than once and whether the copies agree."""
    return quality.replayed_deliveries(read_table(spark, data_dir, "observation_payloads"))


def append_history(spark: SparkSession, data_dir: str, readings_root: str, staging: str,
                   on_conflict: str = "error", rejected_root: str | None = None) -> DataFrame:
    """Loads the raw logs' clean daily history into the readings table at ``readings_root``.

    ``error`` rejects the whole batch on any repeated or stored key, ``ignore``
    appends only new keys, ``update`` writes a snapshot where the batch wins.
    With ``rejected_root``, the files skipped for having no eight-field line
    are reported there first; they never stop the load.  Returns the batch
    rows written.
    """
    if rejected_root:
        rejected_log_files(spark, data_dir).write.mode("append").parquet(rejected_root)
    return tables.append_readings(spark, load_history(spark, data_dir), readings_root, staging, on_conflict)


def append_daily_export(spark: SparkSession, data_dir: str, readings_root: str, staging: str,
                        on_conflict: str = "error") -> DataFrame:
    """Backfills export rows into the readings table.

    In ``error`` mode the rows go in as they are, so a day repeated across
    files rejects the batch; ``ignore`` and ``update`` first keep one row per
    key (greatest file path, then row number).
    """
    batch = load_daily_export(spark, data_dir) if on_conflict == "error" else _export_batch(spark, data_dir)
    return tables.append_readings(spark, batch, readings_root, staging, on_conflict)


def append_observations(spark: SparkSession, data_dir: str, readings_root: str, staging: str,
                        on_conflict: str = "ignore", quarantine_root: str | None = None) -> DataFrame:
    """Appends parsed live observations; by default keys already stored are skipped.

    With ``quarantine_root``, landed rows that give no reading are appended
    there with their reason, apart from the readings.
    """
    if quarantine_root:
        quarantine_payloads(spark, data_dir, quarantine_root)
    return tables.append_readings(spark, _observations(spark, data_dir), readings_root, staging, on_conflict)
