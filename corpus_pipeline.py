"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame; ``run`` writes every result as Parquet and hands it to
the next step.  All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.common import read, stored
from sensorcast.llm.mixing import mix_sources, take_words
from sensorcast.llm.packing import pack_documents
from sensorcast.llm.queries import SOURCE_WEIGHT, TOXIC_FROM
from sensorcast.llm.simhash import near_duplicates
from sensorcast.llm.substrings import remove_repeats
from sensorcast.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the rejection threshold; the score learns from all labels."""
    scored = toxicity_scores(docs, read(spark, data_dir, "labels"))
    return scored.where(F.col("score") < TOXIC_FROM).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, null ids last.

    Different texts may share an id, so a row is known by its id and its text's hash.
    """
    tagged = docs.withColumn("__tag", F.xxhash64("text"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("__tag").alias("tag"))
    kept = near_duplicates(tagged.withColumn("__key", key), "__key").select("component_id.*").distinct().alias("k")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.id")) & (F.col("d.__tag") == F.col("k.tag"))
    return tagged.alias("d").join(kept, same, "left_semi").dropDuplicates(["doc_id", "__tag"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that already occur earlier; those with nothing left go."""
    cut = remove_repeats(docs)
    changed = F.size("spans") > 0
    return cut.where(~changed | (F.trim("kept_text") != "")).withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the source mix takes, repeated and cut as it says."""
    mixed = take_words(docs, mix_sources(docs, weight=SOURCE_WEIGHT))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the mixed documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed sequences."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
