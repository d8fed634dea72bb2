"""Packing documents into training sequences with their lexical neighbours.

Documents become token ids.  Whole windows of a long document are sequences of
their own; what remains of each document is packed.  The remainders are ordered
so that those with rare tokens in common stand together, and that order is cut
into shards with a BM25 inverted index each: for a seed document the index
returns unused neighbours, best first, and they fill the seed's window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored
from sensorcast.operators.modelling import ship_package

DOCUMENT_END = 0
K1, B = 1.2, 0.75
# How the vocabulary's texts are cut before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of all elements of many slices, slice by slice."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def load_vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """The byte strings of a byte-level BPE vocabulary and their ids, without special tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored_file = json.load(f)
    special = {t["content"] for t in stored_file.get("added_tokens", [])}
    # Such files write printable bytes as themselves and the others as characters from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    as_byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(as_byte[c] for c in token): i for token, i in stored_file["model"]["vocab"].items() if token not in special}


def byte_encoder(vocabulary: dict[bytes, int]):
    """Encodes texts with the vocabulary; special tokens in a text are ordinary text."""
    import tiktoken
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary


def tokenised(docs: DataFrame, tokenizer_file: str, window: int) -> DataFrame:
    """Pieces of at most ``window`` ids per document: ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit numbers.  Only a document's last piece is shorter than the window.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = byte_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = [np.array([*ids_of(t or ""), DOCUMENT_END], "<u4") for t in part["text"]]
                yield pd.DataFrame([(d, i, len(x[i:i + window]), len(x), x[i:i + window].tobytes())
                                    for d, x in zip(part["doc_id"], ids) for i in range(0, len(x), window)],
                                   columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def document_frequencies(pieces: DataFrame) -> dict[int, int]:
    """In how many pieces each token id occurs; at most one entry for each id of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([np.unique(np.frombuffer(x, "<u4")) for x in batch["ids"]] or [[]]).astype(np.int64))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        yield pd.DataFrame({"token": np.flatnonzero(total), "n": total[total > 0]})

    return dict(pieces.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect())


def marking_tokens(idf: np.ndarray, shared: np.ndarray, levels: int = 4):
    """A column function: for each text, ``levels`` of its tokens by weighted MinHash.

    Two texts get the same token at a level as often as their tokens agree,
    weighed by rarity.  Tokens that only one text has (not ``shared``) link nothing and come last.
    """
    draws = np.random.default_rng(7).standard_exponential((levels, len(idf)))
    ranks = np.where(shared, draws / np.maximum(idf, 1e-9) ** 2, np.inf)

    @F.pandas_udf("array<int>")
    def tokens(ids: pd.Series) -> pd.Series:
        texts = [np.frombuffer(x, "<u4") for x in ids]
        return pd.Series([t[ranks[:, t].argmin(axis=1)].astype(np.int32) for t in texts], dtype=object)

    return tokens


class InvertedIndex:
    """BM25 over one shard: postings by token with each document's weight."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        docs = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + docs, return_counts=True)
        self.tokens, self.docs = np.divmod(pairs, len(texts))
        lengths = np.array([len(t) for t in texts])[self.docs]
        self.weights = idf[self.tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))
        self.size = len(texts)

    def scores(self, text: np.ndarray) -> np.ndarray:
        """The score of every document of the shard for the distinct tokens of ``text``."""
        terms = np.unique(text).astype(np.int64)
        first, last = np.searchsorted(self.tokens, terms), np.searchsorted(self.tokens, terms, "right")
        at = ragged(first, last - first)
        return np.bincount(self.docs[at], self.weights[at], self.size)


def pack_shard(texts: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int,
               min_piece: int) -> list[tuple[int, int, int, int, int]]:
    """Fills windows: ``(document, from, to, sequence, offset)`` of every piece.

    The longest unused document seeds a window.  Its best neighbours that fit
    are added whole; then the best one left is cut to fill the rest, unless
    less than ``min_piece`` is free.  What is cut off stays available.
    """
    index = InvertedIndex(texts, idf, mean_length)
    ends = np.array([len(t) for t in texts])
    begins = np.zeros(len(texts), np.int64)
    out, sequence = [], 0
    while (left := ends - begins).any():
        seed = int(left.argmax())
        scores = index.scores(texts[seed][begins[seed]:])
        offset, chosen = 0, seed
        while True:
            take = int(min(left[chosen], window - offset))
            out.append((chosen, int(begins[chosen]), int(begins[chosen]) + take, sequence, offset))
            begins[chosen] += take
            left[chosen] -= take
            offset += take
            free = window - offset
            fitting = (left > 0) & (left <= free)
            if not fitting.any():
                fitting = (left > 0) & (free >= min_piece)
            if not free or not fitting.any():
                break
            chosen = int(np.where(fitting, scores, -1.0).argmax())
        sequence += 1
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024,
                   min_piece: int = 16, shard_docs: int = 512) -> DataFrame:
    """Pieces of all documents in sequences of at most ``window`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``:
    which ids of which document stand where in which sequence.  Every id of a
    document, and the id 0 that ends it, lies in exactly one piece.  Null texts
    are empty and give their end id alone.  Rows that repeat an id are packed
    as documents of their own.
    """
    ship_package(docs.sparkSession)
    pieces = stored(tokenised(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), tokenizer_file, window),
                    "token-pieces").withColumn("row", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == window).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("row") + F.lit(1 << 62)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < window)
    n, mean_length = rest.agg(F.count("*"), F.avg("length")).first()
    frequencies = document_frequencies(rest)
    idf = np.zeros(max(frequencies, default=0) + 1)
    for token, df in frequencies.items():
        idf[token] = np.log(1 + (n - df + 0.5) / (df + 0.5))
    shared = np.zeros(len(idf), bool)
    shared[[token for token, df in frequencies.items() if df > 1]] = True

    def pack_rows(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(x, "<u4") for x in rows["ids"]]
        placed = pack_shard(texts, idf, mean_length, window, min_piece)
        at = np.array([p[0] for p in placed])
        # A seed is used up by its sequence, so its row names the sequence.
        seeds = {p[3]: int(rows["row"].iloc[p[0]]) for p in placed if p[4] == 0}
        return pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[at].array, "start": rows["start"].to_numpy()[at] + [p[1] for p in placed],
            "length": [p[2] - p[1] for p in placed], "doc_tokens": rows["doc_tokens"].to_numpy()[at],
            "ids": [texts[d][a:b].tobytes() for d, a, b, _, _ in placed],
            "sequence_id": [seeds[p[3]] for p in placed], "offset": [p[4] for p in placed]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True) if len(waiting) else batch
            while len(waiting) >= 2 * shard_docs:
                yield pack_rows(waiting[:shard_docs])
                waiting = waiting[shard_docs:]
        # The last shards are cut evenly.
        for at in np.array_split(np.arange(len(waiting)), -(-len(waiting) // shard_docs) or 1):
            if len(at):
                yield pack_rows(waiting.iloc[at])

    # Several shards in each range; the row sets equal texts apart, so a frequent one spreads over ranges.
    ranges = int(max(1, min(n // (2 * shard_docs), max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // (64 * shard_docs)))))
    near = rest.withColumn("near", marking_tokens(idf, shared)("ids"))
    packed = near.repartitionByRange(ranges, "near", "row").sortWithinPartitions("near", "row").drop("near").mapInPandas(pack, whole.schema)
    return whole.unionByName(packed)
