"""Raw sensor log lines: file selection, rejection and field extraction.

A raw log is ';'-separated text; fields 5, 6 and 7 (0-based) hold the time,
the metric name and the value.  Lines are rows ``(city, file_path, line_no,
line)``, either from the landed-lines table or read from a landing folder.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.parsing import lenient_number, lenient_timestamp

LOG_FIELDS = 8
# Scheme and host of a path.
SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
# A history file sits directly in its city folder and ends in '.csv' (case-sensitive).
HISTORY_FILE = r"^[^/]+/[^/]+\.csv$"


def read_lines(spark: SparkSession, root: str, extension: str = "") -> DataFrame:
    """Every line of the text files anywhere under ``root``: its ``file_path`` below the root, its split and its place there.

    The lines of one split (``block_start`` is where it begins) have consecutive ``read_id``s.
    """
    base = re.sub(SCHEME, "", root).rstrip("/")
    if not base.startswith("/"):
        base = os.path.abspath(base)
    # Spark reports paths as encoded URLs; a plus sign stands for itself there.
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), SCHEME, "")
    # The id must be taken right at the scan, before any filter.
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{extension}").text(root)
            .select(F.col("value").alias("line"), F.substring(path, len(base) + 2, 1 << 30).alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("read_id")))


def place_in_file() -> Column:
    """A number for each line of ``read_lines`` that grows through its file."""
    # Splits of a file are numbered by where they start, lines by their place in the split.
    return F.col("block_start") * F.lit(2) + F.col("read_id") % F.lit(1 << 33)


def read_unnumbered(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``read_landing_folder``, except that ``line_no`` grows with the line number but has gaps.

    No split needs to know the others' sizes, so the files are not read to count their lines.
    """
    return read_lines(spark, root).select(
        F.substring_index("file_path", "/", 1).alias("city"), "file_path", place_in_file().alias("line_no"), "line")


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every text file under ``root/<city folder>/`` as raw lines.

    ``file_path`` is relative to ``root`` and the city is its first folder,
    so the history selection rules apply unchanged.  ``line_no`` is the
    1-based line number within the file.

    A large file is read as several splits, and numbering stays split
    parallel: each split counts its lines (one small row per split), a
    window over those counts gives each split the number of lines before
    it, and a line's number is that offset plus its position in the
    split.  No task ever holds a whole file.
    """
    raw = read_lines(spark, root)
    splits = (raw.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("read_id").alias("first_id")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", "first_id",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["file_path", "block_start"])
    return numbered.select(F.substring_index("file_path", "/", 1).alias("city"), "file_path",
                           (F.col("offset") + F.col("read_id") - F.col("first_id") + 1).cast("bigint").alias("line_no"),
                           "line")


def select_history_files(lines: DataFrame) -> DataFrame:
    """Lines of the files the history load reads: '.csv' directly in a city folder."""
    return lines.where(F.col("file_path").rlike(HISTORY_FILE))


def field_counts(lines: DataFrame) -> DataFrame:
    """Adds ``n_fields``, the number of ';'-separated fields of each line."""
    return lines.withColumn("n_fields", F.size(F.split("line", ";", -1)))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Selected files with no line of eight fields: the load skips and reports them."""
    per_file = (field_counts(select_history_files(lines))
                .groupBy("city", "file_path")
                .agg(F.max("n_fields").alias("max_fields"), F.count(F.lit(1)).alias("n_lines")))
    return per_file.where(F.col("max_fields") < LOG_FIELDS).select("city", "file_path", "n_lines")


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Selected lines of files that have at least one eight-field line.

    A line with eight fields proves its own file good, so only the shorter
    lines, few in a healthy log, are checked against the list of good files.
    """
    counted = field_counts(select_history_files(lines))
    whole = F.coalesce(F.col("n_fields") >= LOG_FIELDS, F.lit(False))
    good = counted.where(whole).select("file_path").distinct()
    short = counted.where(~whole).join(good, "file_path", "left_semi").select(counted.columns)
    return counted.where(whole).unionByName(short).drop("n_fields")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Adds ``f`` (the split fields), ``timestamp``, ``value_type`` and ``value``."""
    f = F.split("line", ";", -1)
    return (lines.withColumn("f", f)
            .withColumn("timestamp", lenient_timestamp(F.get(F.col("f"), 5)))
            .withColumn("value_type", F.get(F.col("f"), 6))
            .withColumn("value", lenient_number(F.get(F.col("f"), 7))))


def value_lines(lines: DataFrame) -> DataFrame:
    """Parsed selected lines that can carry a value (time parses, field 7 present).

    A line with a field 7 has eight fields, so its file is never rejected:
    the history load needs no per-file check, and reads the table once.
    """
    return parse_fields(select_history_files(lines))


def extract_fields(lines: DataFrame) -> DataFrame:
    """Long readings of the loaded files; lines whose time does not parse drop."""
    return (parse_fields(loadable_lines(lines))
            .where(F.col("timestamp").isNotNull())
            .select("city", "file_path", "line_no", "timestamp", "value_type", "value"))
