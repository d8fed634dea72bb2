"""Near-duplicate documents by SimHash, compared on bit planes.

A fingerprint summarises a text's word shingles in 64 bits.  Fingerprints
that differ in few bits share most of their bytes, so candidates meet in
buckets keyed by the bytes they share; within a bucket, bit planes hold the
fingerprints vertically and a few whole-number operations update the
distances of all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm.common import stored, words
from sensorcast.llm.components import connected_components
from sensorcast.operators.modelling import ship_package

BLOCK = 4096


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(text.rlike("[^\\x00-\\x7F]"), exact).otherwise(F.lower(text))


def shingle_hashes(text: Column, length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words; shorter texts give one hash, texts without words none."""
    split = words(lower_ascii(F.coalesce(text, F.lit(""))))
    # The one-element array lets the words be computed once and used in every shingle.
    return F.flatten(F.transform(F.array(split), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))),
                    lambda i: F.xxhash64(F.array_join(F.slice(w, i, length), " "))))))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed number; 0 without hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.ascontiguousarray(hashes[at:at + 65536], np.int64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(hashed: DataFrame) -> DataFrame:
    """``(doc_id, fp)`` from ``(doc_id, hashes)``."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": [majority_bits(h) for h in batch["hashes"]]})

    schema = T.StructType([hashed.schema["doc_id"], T.StructField("fp", T.LongType())])
    return hashed.mapInPandas(summarise, schema)


def bit_planes(prints: np.ndarray) -> list[int]:
    """Plane b as one whole number: its bit i is bit b of fingerprint i."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def within_radius(planes: list[int], everyone: int, query: int, radius: int) -> int:
    """The members of ``everyone`` (a bit each) whose fingerprints differ from ``query`` in at most ``radius`` bits.

    The counters are vertical too: adding a plane of differences carries from
    one counter plane to the next.  A block is given up once all are too far.
    """
    counters = [0] * radius.bit_length()
    far = 0
    for b, plane in enumerate(planes):
        carry = plane ^ everyone if query >> b & 1 else plane
        if not carry:
            continue
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        # Counts above the radius that still fit the counters.
        over, equal = 0, everyone
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                over |= equal & counters[k]
                equal &= ~counters[k]
        far |= over
        if far & everyone == everyone:
            return 0
    return everyone & ~far


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` directly or through others: at most one per fingerprint.

    Each found fingerprint leaves the comparison, so a bucket of n close ones
    gives n - 1 links, not all pairs.
    """
    values = [int(v) for v in prints]
    unsigned = [v & 0xFFFFFFFFFFFFFFFF for v in values]
    blocks = [(at, bit_planes(prints[at:at + BLOCK])) for at in range(0, len(prints), BLOCK)]
    left = [(1 << len(prints[at:at + BLOCK])) - 1 for at, _ in blocks]
    full = list(left)
    links = []
    for start in range(len(values)):
        if not left[start // BLOCK] >> start % BLOCK & 1:
            continue
        left[start // BLOCK] ^= 1 << start % BLOCK
        reached = [start]
        while reached:
            i = reached.pop()
            for k, (at, planes) in enumerate(blocks):
                if not left[k]:
                    continue
                near = within_radius(planes, full[k], unsigned[i], radius) & left[k]
                left[k] ^= near
                while near:
                    low = near & -near
                    j = at + low.bit_length() - 1
                    links.append((values[start], values[j]))
                    reached.append(j)
                    near ^= low
    return links


@F.pandas_udf(T.ArrayType(T.StructType().add("a", "long").add("b", "long")))
def bucket_links(prints: pd.Series, radius: pd.Series) -> pd.Series:
    return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.array(sorted(p), np.int64), int(r))]
                      for p, r in zip(prints, radius)])


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (column ``fp``, distinct) at most ``radius`` bits apart.

    Of the eight bytes, at least ``8 - radius`` are equal in such a pair, so it
    meets in the bucket of those bytes.  A bucket leaves ``8 * radius`` bits
    free, which bounds its members however many documents look alike.
    """
    keys = []
    for free in combinations(range(8), radius):
        mask = 0xFFFFFFFFFFFFFFFF ^ sum(0xFF << 8 * byte for byte in free)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("bytes"), F.col("fp").bitwiseAND(F.lit(signed)).alias("rest")))
    # Small tables come in few partitions, and every row here becomes many.
    spread = prints.repartition(4 * prints.sparkSession.sparkContext.defaultParallelism, "fp")
    buckets = spread.select("fp", F.explode(F.array(*keys)).alias("key")).groupBy("key").agg(
        F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return buckets.select(F.explode(bucket_links("members", F.lit(radius))).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` (16 hex digits) and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links, itself
    included.  Null texts and texts without words have fingerprint zero and are
    linked like any other.  Repeated rows each get a row; null ids are ignored
    when the smallest id is chosen.
    """
    hashed = docs.select(F.col(id_col).alias("doc_id"), shingle_hashes(F.col(text_col), shingle_words).alias("hashes"))
    ship_package(docs.sparkSession)
    prints = stored(fingerprints(hashed), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct.select("fp"), radius))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
