"""Removal of long passages that already occur in an earlier document.

Every window of 50 words has an anchor: its most unusual inner sequence of 25
words by hash.  Neighbouring windows with one anchor form a passage, and equal
windows have equal anchors, so only passages that share an anchor are compared.
They are dealt into reference shards by anchor.  Each shard feeds its passages
through a suffix automaton of those from earlier documents, and the spans that
match for 50 words or more go.  An automaton that held the whole corpus would
not fit a task; a shard's automaton does, and each passage meets just one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.automata import SuffixAutomaton
from sensorcast.llm.common import stored
from sensorcast.llm.wordcodes import slices, span_hashes, split_words
from sensorcast.operators.modelling import ship_package

# Windows of a long text are worked on this many at a time.
WINDOWS = 1 << 20
# Distinct passages in one automaton, on average.
SHARD_PASSAGES = 1000
PASSAGE = "key bigint, passage bigint, first bigint, n bigint"


def passages_of(texts: list[bytes], length: int, anchor: int) -> pd.DataFrame:
    """Runs of ``n`` neighbouring windows with one anchor, from word ``first`` of text ``doc`` on.

    ``key`` is the anchor's hash, ``passage`` that of all words the windows cover.
    """
    words = split_words(texts)
    sizes = np.diff(words.first)
    found = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("doc", "key", "passage", "first", "n")})]
    for begin in range(0, len(words.codes) - length + 1, WINDOWS):
        codes = words.codes[begin:begin + WINDOWS + length - 1]
        places = np.arange(len(codes) - anchor + 1)
        keys = span_hashes(codes, places, places + anchor)
        # The smallest hash in each window, the first of equals; the low bits hold its place.
        bits = np.uint64(len(codes).bit_length())
        lowest, span, wanted = (keys >> bits << bits) | places.astype(np.uint64), 1, length - anchor + 1
        while span < wanted:
            step = min(span, wanted - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        place = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        window = np.arange(begin, begin + len(place))
        doc = np.repeat(np.arange(len(texts)), sizes)[window]
        inside = window + length <= words.first[doc + 1]
        starts = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0) | np.diff(inside, prepend=~inside[0]))
        stops = np.append(starts[1:], len(place))
        starts, stops = starts[inside[starts]], stops[inside[starts]]
        found.append(pd.DataFrame({
            "doc": doc[starts], "key": keys[place[starts]].view(np.int64),
            "passage": span_hashes(codes, starts, stops + length - 1).view(np.int64),
            "first": window[starts] - words.first[doc[starts]], "n": stops - starts}))
    return pd.concat(found, ignore_index=True)


def join_unique(rows: DataFrame, table: DataFrame, keys: list[str], counts: DataFrame) -> DataFrame:
    """Inner join with a table that has each key once; ``counts`` holds the number of ``rows`` (``copies``) for each key.

    A key with more than a thousandth of the rows would fill one task.  Fewer than
    a thousand keys can have that many, so these are joined by broadcast.
    """
    frequent = F.broadcast(counts.where(F.col("copies") > F.lit(rows.count() / 1000)).select(keys))
    return rows.join(F.broadcast(table.join(frequent, keys)), keys).unionByName(rows.join(frequent, keys, "left_anti").join(table, keys))


def earlier_passages(docs: DataFrame, length: int, anchor: int, shard_passages: int) -> DataFrame:
    """``(place, tag, spans)``: the words of each document that an earlier one covers.

    ``docs`` holds ``(place, tag, text)``; a smaller place is earlier.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            for begin, part in slices(texts):
                rows = passages_of(part, length, anchor)
                own = batch[["place", "tag"]].iloc[rows["doc"] + begin].reset_index(drop=True)
                yield pd.concat([own, rows.drop(columns="doc")], axis=1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["place", "tag", "key", "passage", "first", "n", "common", "words"]
        for batch in batches:
            rows, size = [], 0
            for place, tag, text, runs in zip(batch["place"], batch["tag"], batch["text"], batch["runs"]):
                own = text.encode("utf-8", "surrogatepass").split()
                for run in runs:
                    first, n = run["first"], run["n"]
                    if run["common"]:
                        # Single windows, each with a key of its own.
                        for at in range(first, first + n):
                            window = b" ".join(own[at:at + length])
                            key = np.frombuffer(hashlib.blake2b(window, digest_size=16).digest(), np.int64)
                            rows.append((place, tag, int(key[0]), int(key[1]), at, 1, True, window))
                            size += len(window)
                    else:
                        rows.append((place, tag, run["key"], run["passage"], first, n, False, b" ".join(own[first:first + n + length - 1])))
                        size += len(rows[-1][-1])
                    if size > 1 << 22:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        automaton = SuffixAutomaton()
        shard = shard.sort_values(["place", "key", "passage"], ignore_index=True)
        split = [w.split() for w in shard["words"]]
        spans: list[list[dict]] = []
        for _, rows in groupby(range(len(shard)), key=shard["place"].tolist().__getitem__):
            same_place = [split[i] for i in rows]
            spans += [[{"start": a, "end": b} for a, b in automaton.spans(p, length)] for p in same_place]
            for passage in same_place:
                automaton.add(passage)
        return shard[["key", "passage", "place"]].assign(spans=spans)

    found = stored(docs.mapInPandas(find, f"place bigint, tag bigint, {PASSAGE}"), "passages")
    shared = stored(found.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b"), F.count("*").alias("copies"))
                    .where("a < b").select("key", "copies"), "shared-anchors")
    repeated = stored(join_unique(found, shared.select("key"), ["key"], shared), "shared-passages")
    # One document stands for all that hold the same passage: the earliest.
    owners = stored(repeated.groupBy("key", "passage").agg(
        F.min(F.struct("place", "tag", "first", "n")).alias("o"), F.count("*").alias("copies")), "distinct-passages")
    # An anchor with very many different passages is compared window by window, so that it need not fit one shard.
    common = owners.groupBy("key").count().where(F.col("count") > shard_passages).select("key", F.lit(True).alias("common"))
    common = stored(common, "common-anchors")
    run = F.struct("key", "passage", "first", "n", "common")
    wanted = (owners.select("o.*", "key", "passage").join(common, "key", "left_anti").withColumn("common", F.lit(False))
              .unionByName(repeated.join(common, "key")).groupBy("place", "tag").agg(F.collect_set(run).alias("runs")))
    passages = stored(docs.join(wanted, ["place", "tag"]).select("place", "tag", "text", "runs").mapInPandas(
        cut, f"place bigint, tag bigint, {PASSAGE}, common boolean, words binary"), "passage-words")
    distinct = passages.groupBy("key", "passage").agg(F.min(F.struct("place", "words")).alias("p")).select("key", "passage", "p.*")
    shards = 1 + passages.count() // shard_passages
    matched = distinct.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInPandas(
        match, "key bigint, passage bigint, place bigint, spans array<struct<start:bigint,end:bigint>>")
    matched = stored(matched.withColumnRenamed("place", "earliest"), "matched-passages")
    places = repeated.join(common, "key", "left_anti").unionByName(
        passages.where("common").select(repeated.columns))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), (F.col("n") + length - 1).alias("end")))
    copies = owners.select("key", "passage", "copies").unionByName(
        passages.where("common").groupBy("key", "passage").agg(F.count("*").alias("copies")))
    covered = join_unique(places, matched, ["key", "passage"], copies).select(
        "place", "tag", "first", F.explode(F.when(F.col("place") > F.col("earliest"), whole).otherwise(F.col("spans"))).alias("s"))
    return covered.groupBy("place", "tag").agg(F.collect_set(
        F.struct((F.col("first") + F.col("s.start")).alias("start"), (F.col("first") + F.col("s.end")).alias("end"))).alias("spans"))


def remove_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                            anchor: int = 25, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """Adds ``n_words``, ``removed`` and ``kept_text`` to every row; columns of these names are replaced.

    A word goes if ``length`` consecutive words around it also stand in a
    document with a smaller id.  Passages are judged on the input, not on what
    is left, and repeats inside one document stay.  ``removed`` lists the word
    spans that go, in order; ``kept_text`` joins the other words by single spaces.

    Ids are whole numbers.  Rows without an id come after all others and are not
    compared with each other, nor are rows that share an id.  Null and blank texts have no words.
    """
    ship_package(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = {"place": F.coalesce(F.col(id_col).cast("bigint"), last), "tag": F.xxhash64(text)}
    own = docs.select(*[c.alias(n) for n, c in keyed.items()], text.alias("text"))
    spans = earlier_passages(own, length, anchor, shard_passages)

    @F.pandas_udf("struct<n_words:bigint,removed:array<struct<start:bigint,end:bigint>>,kept_text:string>")
    def removal(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, known in zip(texts, found):
            own, gone = t.encode("utf-8", "surrogatepass").split(), []
            for start, end in sorted((s["start"], s["end"]) for s in (known if known is not None else ())):
                if gone and start <= gone[-1]["end"]:
                    gone[-1]["end"] = max(end, gone[-1]["end"])
                else:
                    gone.append({"start": start, "end": end})
            edges = [0, *[s[e] for s in gone for e in ("start", "end")], len(own)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in own[a:b]] if gone else own
            out.append((len(own), gone, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "removed", "kept_text"])

    rows = docs.withColumns({f"__{n}": c for n, c in keyed.items()})
    joined = rows.join(spans.select(F.col("place").alias("__place"), F.col("tag").alias("__tag"), F.col("spans").alias("__spans")),
                       ["__place", "__tag"], "left")
    result = joined.withColumn("__found", removal(text, F.col("__spans")))
    return result.withColumns({c: F.col(f"__found.{c}") for c in ("n_words", "removed", "kept_text")}).drop(
        "__place", "__tag", "__spans", "__found")
