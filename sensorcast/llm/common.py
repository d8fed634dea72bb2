"""Helpers the corpus operators share: words of a text, scratch tables, free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.session import shared_dir

# White space between words: the space and the control characters from tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null and for blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared folder and reads it back.

    This cuts the lineage: later steps read files that survive lost
    executors instead of computing ``df`` again.  The folder is
    ``spark.checkpoint.dir``; tables stay there until its owner clears it.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_dir(spark)
    path = f"{folder.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def literal_table(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    """A small table of constants, made inside the plan."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
