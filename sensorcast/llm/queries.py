"""The corpus jobs over a folder of stored tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.common import literal_table, read
from sensorcast.llm.extraction import extract_text
from sensorcast.llm.licences import known_digests, scan_licences
from sensorcast.llm.mixing import mix_sources
from sensorcast.llm.neighbours import nearest_neighbours
from sensorcast.llm.packing import pack_documents
from sensorcast.llm.passages import remove_earlier_passages
from sensorcast.llm.quality import judge_by_host
from sensorcast.llm.simhash import near_duplicates
from sensorcast.llm.substrings import remove_repeats
from sensorcast.llm.toxicity import toxicity_scores
from sensorcast.llm.urls import LISTED_DOMAINS, judge_urls

# Documents that score at least this much count as toxic.
TOXIC_FROM = 0.7
# Sources weigh 1, 2 and 3 in turn.
SOURCE_WEIGHT = "place % 3 + 1"


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass."""
    return judge_by_host(read(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licences(read(spark, data_dir, "documents"), known_digests(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    listed = literal_table(spark, [(d,) for d in LISTED_DOMAINS], "key")
    return judge_urls(read(spark, data_dir, "pages"), listed)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with sources weighing 1, 2, 3 in turn."""
    return mix_sources(read(spark, data_dir, "documents"), weight=SOURCE_WEIGHT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document; a third of the ids is held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity_scores(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 1024 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 100-byte strings that occur earlier."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-word passages that an earlier document holds."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_earlier_passages(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
