"""Removal of long byte strings that already occur earlier in the corpus.

Every string of ``length`` bytes holds an anchor: its most unusual inner
substring by hash.  Equal strings have equal anchors, so strings need to be
compared only where anchors agree.  Adjacent strings with one anchor form a
context; equal contexts are settled at once, and contexts that share an anchor
but differ go into a suffix array, where equal strings stand side by side.
Where too many contexts share an anchor, each of their strings is settled by
its own hash instead, so no anchor has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored
from sensorcast.llm.suffixes import suffix_array
from sensorcast.llm.wordcodes import slices
from sensorcast.operators.modelling import ship_package

ANCHOR = 32
# Texts are worked on together up to about this many bytes.
CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15
PLACE = "doc_id {}, tag long, first long, n long"


class RollingHash:
    """Hashes of any substrings of a byte array, from running sums."""

    def __init__(self) -> None:
        rng = np.random.default_rng(11)
        self.symbols = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(n + 1, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self.grow(len(data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.symbols[data] * self.up[:len(data)])])

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * self.down[start]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def contexts(texts: list[bytes], length: int, hashing: RollingHash) -> pd.DataFrame:
    """Runs of adjacent strings of ``length`` bytes with one anchor.

    ``doc`` is the text, ``first`` and ``n`` the run, ``at`` the anchor's place
    after ``first``, ``key`` the anchor's hash and ``context`` that of all bytes the run covers.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return pd.DataFrame(columns=["doc", "first", "n", "at", "key", "context"], dtype=np.int64)
    sums = hashing.sums(data)
    places = np.arange(len(data) - ANCHOR + 1)
    keys = mixed(hashing.of(sums, places, places + ANCHOR))
    # The smallest hash in each string, the first of equals; the low bits hold its place.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    lowest, span, wanted = (keys >> bits << bits) | places.astype(np.uint64), 1, length - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[doc]
    starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])]))
    stops = np.append(starts[1:], len(anchor))
    starts, stops = starts[inside[starts]], stops[inside[starts]]
    at = anchor[starts] - starts
    context = mixed(hashing.of(sums, starts, stops + length - 1) + at.astype(np.uint64))
    return pd.DataFrame({"doc": doc[starts], "first": starts - (ends - sizes)[doc[starts]], "n": stops - starts, "at": at,
                         "key": keys[anchor[starts]].view(np.int64), "context": context.view(np.int64)})


def joined_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Adjacent runs of one document as one: ``doc_id, tag, first, n``."""
    if runs.empty:
        return runs
    runs = runs.sort_values(["doc_id", "tag", "first"], ignore_index=True)
    before = runs.shift()
    starts = np.flatnonzero(~(runs["tag"].eq(before["tag"]) & runs["first"].eq(before["first"] + before["n"])
                              & runs["doc_id"].eq(before["doc_id"])))
    return runs.iloc[starts].assign(n=np.add.reduceat(runs["n"].to_numpy(), starts))


def firsts_and_repeats(rows: pd.DataFrame, by: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Of the rows equal in ``by``, the first in document order, and those at other places.

    Rows of one place come from a document that was loaded repeatedly; they count once.
    """
    shared = rows[by].duplicated(keep=False).to_numpy()
    place = [by, "doc_id", "tag", "first"]
    among = rows[shared].drop_duplicates(place).sort_values(place)
    again = among[by].duplicated().to_numpy()
    return pd.concat([rows[~shared], among[~again]]), among[again]


def trimmed_to_mates(rows: pd.DataFrame, length: int, step: int = 10) -> pd.DataFrame:
    """Contexts without the strings that no other context can hold.

    A repeated string agrees with another context on both sides of the anchor.
    How far each side agrees with any other is found to within ``step`` bytes;
    strings that reach further are cut off, and contexts left without one go.
    """
    data, at = rows["data"].to_numpy(), rows["at"].to_numpy(np.int64)
    most = length - ANCHOR

    def reach(side) -> np.ndarray:
        far = np.full(len(data), min(step - 1, most))
        open_rows = np.arange(len(data))
        for extent in range(step, most + 1, step):
            parts = pd.Series([side(data[i], at[i], extent) for i in open_rows], dtype=object)
            open_rows = open_rows[(parts.notna() & parts.duplicated(keep=False)).to_numpy(bool)]
            far[open_rows] = min(extent + step - 1, most)
        return far

    left = reach(lambda d, a, extent: d[a - extent:a + ANCHOR] if a >= extent else None)
    right = reach(lambda d, a, extent: d[a:a + ANCHOR + extent] if len(d) >= a + ANCHOR + extent else None)
    begin = np.maximum(0, at - left)
    end = np.minimum(at + ANCHOR + right, [len(d) for d in data])
    rows = rows.assign(first=rows["first"] + begin, at=at - begin, n=end - begin - length + 1,
                       data=pd.Series([d[b:e] for d, b, e in zip(data, begin, end)], index=rows.index, dtype=object))
    return rows[rows["n"] > 0]


def repeated_strings(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of strings that occur in an earlier context, found in one suffix array of all contexts.

    ``rows`` are contexts with their bytes (``data``).  The anchor, which all
    contexts with a key share, is a single symbol there.
    """
    rows = rows.reset_index(drop=True)
    codes = pd.factorize(rows["key"])[0]
    text: list[int] = []
    owner, first = [], []
    for i, (data, at, n, code) in enumerate(zip(rows["data"], rows["at"], rows["n"], codes)):
        owner.append(np.full(n, i))
        first.append(np.arange(len(text), len(text) + n))
        text += data[:at]
        text.append(256 + int(code))
        text += data[at + ANCHOR:]
        text.append(-1)
    text.append(-2)
    symbols, owner, first = np.array(text), np.concatenate(owner), np.concatenate(first)
    window = np.full(len(text), -1)
    window[first] = np.arange(len(first))
    ranked = window[np.array(suffix_array(text))]
    ranked = ranked[ranked >= 0]
    # Neighbours in suffix order are equal strings if they agree in all symbols.
    a, b = first[ranked[:-1]], first[ranked[1:]]
    alike = np.ones(len(a), bool)
    for k in range(length - ANCHOR + 1):
        alike &= symbols[a + k] == symbols[b + k]
    string = np.empty(len(first), np.int64)
    string[ranked] = np.concatenate([[0], np.cumsum(~alike)])
    begins = np.concatenate([[0], np.cumsum(rows["n"])[:-1]])
    found = pd.DataFrame({"string": string, "doc_id": rows["doc_id"].array[owner], "tag": rows["tag"].to_numpy()[owner],
                          "first": rows["first"].to_numpy()[owner] + np.arange(len(owner)) - begins[owner], "n": 1})
    return joined_runs(firsts_and_repeats(found, "string")[1][["doc_id", "tag", "first", "n"]])


def earlier_strings(docs: DataFrame, length: int, anchor_rows: int) -> DataFrame:
    """``(doc_id, tag, first, n)``: runs of strings of ``length`` bytes that also start earlier.

    ``docs`` holds ``(doc_id, tag, text)``.  At most ``anchor_rows`` contexts of one anchor are compared in one place.
    """
    place = PLACE.format(docs.schema["doc_id"].dataType.simpleString())

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashing = RollingHash()
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            # A long text is cut into pieces that share all but one byte of a string, so each string lies in one piece.
            pieces = [(i, at) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - length + 1), CHUNK)]
            owner, offset = np.array(pieces, np.int64).reshape(-1, 2).T
            for begin, part in slices([texts[i][at:at + CHUNK + length - 1] for i, at in pieces], CHUNK):
                rows = contexts(part, length, hashing)
                piece = rows.pop("doc").to_numpy(np.int64) + begin
                rows["first"] += offset[piece]
                at = owner[piece]
                rows["doc_id"], rows["tag"] = batch["doc_id"].array[at], batch["tag"].to_numpy()[at]
                # Copies within the slice are settled here, so a frequent text sends few rows on.
                rows, again = firsts_and_repeats(rows, "context")
                known = joined_runs(again[["doc_id", "tag", "first", "n"]])
                yield rows[["doc_id", "tag", "first", "n", "at", "key", "context"]]
                yield known.assign(at=-1, key=mixed(known["first"].to_numpy(np.uint64)).view(np.int64), context=0)

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashing = RollingHash()
        for batch in batches:
            batch = batch.drop_duplicates(["doc_id", "tag"])
            found, size = [], 0
            for i, (doc_id, tag, text, runs) in enumerate(zip(batch["doc_id"], batch["tag"], batch["text"], batch["runs"]), 1):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                first = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in runs])
                string = mixed(hashing.of(hashing.sums(data), first, first + length)).view(np.int64)
                found.append(pd.DataFrame({"doc_id": doc_id, "tag": tag, "first": first, "n": 1, "at": 0, "key": string, "context": string}))
                size += len(first)
                if size > CHUNK or i == len(batch):
                    rows, again = firsts_and_repeats(pd.concat(found, ignore_index=True), "context")
                    yield rows
                    yield joined_runs(again[["doc_id", "tag", "first", "n"]]).assign(
                        at=-1, key=lambda x: mixed(x["first"].to_numpy(np.uint64)).view(np.int64), context=0)
                    found, size = [], 0

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        received = [*batches]
        if not received:
            return
        rows = pd.concat(received, ignore_index=True)
        known = rows["at"] < 0
        yield rows[known].drop(columns="context").drop_duplicates()
        rows, again = firsts_and_repeats(rows[~known], "context")
        yield joined_runs(again[["doc_id", "tag", "first", "n"]]).assign(at=-1, key=0)
        yield rows[rows["key"].duplicated(keep=False)].drop(columns="context")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["doc_id", "tag"])
            encoded = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            yield pd.DataFrame([(doc_id, tag, r["first"], r["n"], r["at"], r["key"],
                                 data[r["first"]:r["first"] + r["n"] + length - 1])
                                for doc_id, tag, data, runs in zip(batch["doc_id"], batch["tag"], encoded, batch["runs"]) for r in runs],
                               columns=["doc_id", "tag", "first", "n", "at", "key", "data"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        received = [*batches]
        if received:
            rows = pd.concat(received, ignore_index=True).drop_duplicates(["doc_id", "tag", "first"])
            rows = trimmed_to_mates(rows, length).sort_values("key", ignore_index=True)
            if rows.empty:
                return
            # Whole keys together, some thousand contexts in each suffix array.
            last = rows["key"].ne(rows["key"].shift(-1)).to_numpy()
            part = np.concatenate([[0], (np.arange(1, len(rows) + 1) // 5000)[:-1]])
            part = pd.Series(part).groupby(np.concatenate([[0], np.cumsum(last)[:-1]])).transform("first")
            for _, own in rows.groupby(part.to_numpy()):
                yield repeated_strings(own, length)

    # An explicit number of partitions, since adaptive merging sees bytes and not the sorting they cost.
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    schema = f"{place}, at long, key long, context long"
    found = stored(docs.mapInPandas(anchors, schema), "string-contexts")
    large = stored(found.where("at >= 0").groupBy("key").count().where(F.col("count") > anchor_rows).select("key"), "large-anchors")
    shared = (found["key"] == large["key"]) & (found["at"] >= 0)
    large_runs = found.join(large, shared, "left_semi").groupBy("doc_id", "tag").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    strings = docs.join(large_runs, docs["doc_id"].eqNullSafe(large_runs["doc_id"]) & (docs["tag"] == large_runs["tag"])).select(
        docs["doc_id"], docs["tag"], "text", "runs").mapInPandas(single, schema)
    settled = stored(found.join(large, shared, "left_anti").unionByName(strings).repartition(parts, "key").mapInPandas(
        settle, f"{place}, at long, key long"), "settled-contexts")
    open_runs = settled.where("at >= 0").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "n", "at", "key")).alias("runs"))
    same = docs["doc_id"].eqNullSafe(open_runs["doc_id"]) & (docs["tag"] == open_runs["tag"])
    data = docs.join(open_runs, same).select(docs["doc_id"], docs["tag"], "text", "runs").mapInPandas(
        cut, f"{place}, at long, key long, data binary")
    return settled.where("at < 0").select("doc_id", "tag", "first", "n").unionByName(
        data.repartition(parts, "key").mapInPandas(compare, place))


def covered_spans(runs: list, length: int) -> list[tuple[int, int]]:
    """The bytes that runs of strings cover, as maximal spans in order."""
    spans: list[tuple[int, int]] = []
    for first, end in sorted((r["first"], r["first"] + r["n"] + length - 1) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((first, end))
    return spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   anchor_rows: int = 2000) -> DataFrame:
    """Adds ``spans`` (removed byte ranges), ``kept`` (the remaining bytes) and ``kept_text`` to every row.

    ``kept_text`` leaves out characters that a span cuts in two.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller id, or earlier in the same one.  Strings are
    judged on the input and never cross documents.  Null texts are empty.  Rows
    that repeat an id and a text count as one document and get equal results;
    different texts under one id are ordered by their hash.
    """
    ship_package(docs.sparkSession)
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    # Only where different texts share an id does a row's tag have to tell them apart.
    tag = F.xxhash64(text)
    mixed_ids = stored(docs.groupBy(F.col(id_col).alias("id")).agg(F.min(tag).alias("low"), F.max(tag).alias("high")).where(
        "low <> high").select("id"), "mixed-ids").alias("m")
    rows = docs.alias("d").join(mixed_ids.withColumn("__mixed", F.lit(True)), F.col(f"d.{id_col}").eqNullSafe(F.col("m.id")), "left").select(
        "d.*", F.when(F.col("__mixed"), F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit("")))).otherwise(0).alias("__tag"))
    own = rows.select(F.col(id_col).alias("doc_id"), F.col("__tag").alias("tag"), text.alias("text"))
    runs = earlier_strings(own.where(F.octet_length("text") >= length), length, anchor_rows).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("first", "n")).alias("runs")).alias("r")

    @F.pandas_udf("struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary,kept_text:string>")
    def removal(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, r in zip(texts, found):
            if t is None:
                out.append((None, None, None))
                continue
            data, spans = t.encode("utf-8", "surrogatepass"), covered_spans(r, length)
            edges = [0, *[x for s in spans for x in s], len(data)]
            parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            out.append(([{"start": a, "end": b} for a, b in spans], b"".join(parts),
                        "".join(p.decode("utf-8", "ignore") for p in parts)))
        return pd.DataFrame(out, columns=["spans", "kept", "kept_text"])

    found = rows.alias("d").join(runs, F.col(f"d.{id_col}").eqNullSafe(F.col("r.doc_id")) & (F.col("d.__tag") == F.col("r.tag")), "left")
    # Only texts with repeats travel to Python.
    touched = F.col("r.runs").isNotNull()
    result = found.select(*[F.col(f"d.{c}") for c in docs.columns], removal(
        F.when(touched, F.col(f"d.{text_col}")), F.col("r.runs")).alias("__removal"))
    touched_after = F.col("__removal.kept_text").isNotNull()
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return result.withColumns({
        "spans": F.coalesce("__removal.spans", nothing),
        "kept": F.coalesce("__removal.kept", F.coalesce(F.col(text_col), F.lit("")).cast("binary")),
        "kept_text": F.when(touched_after, F.col("__removal.kept_text")).otherwise(F.col(text_col))}).drop("__removal")
