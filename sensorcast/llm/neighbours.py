"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Every vector falls into one bucket of each hash table: random projections cut
into cells.  For a query, the chance that a near vector lies in a bucket
follows from the projections, so a table's buckets are visited from the
likeliest on until near vectors are covered.  The candidates of all tables are
merged and ranked by their exact inner product.

The index holds a copy of the vectors for each table, dealt by bucket, and a
query goes to the buckets it visits and to no others.  Tables get more buckets
as the vectors grow in number; a bucket above the bounded size is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from math import ceil, erf, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import stored
from sensorcast.operators.modelling import ship_package

# Cell borders of a projection, in widths; the outer cells are open.
CELLS = 4
# How many times the wanted neighbours the buckets visited for a query return at first, all together.
SHARES = 2
FOUND = "query_id long, vec_id long, score double, more boolean, bucket int, part int"


@dataclass(frozen=True)
class Hashing:
    """Parameters of the tables: how many, projections in each, cell width, and the recall to aim for."""
    tables: int = 3
    projections: int = 5
    width: float = 1.0
    recall: float = 0.92
    seed: int = 7

    def draw(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Projections from a 2-stable (normal) distribution, and the offsets of their cells."""
        rng = np.random.default_rng([self.seed, dims])
        return (rng.standard_normal((self.tables, self.projections, dims)),
                rng.uniform(-0.5, 0.5, (self.tables, self.projections)) * self.width)

    @property
    def buckets(self) -> int:
        """How many buckets each table has."""
        return CELLS ** self.projections


def buckets(points: np.ndarray, hashing: Hashing) -> np.ndarray:
    """The bucket of every point in every table, numbered through all tables."""
    directions, offsets = hashing.draw(points.shape[1])
    cells = np.floor((np.einsum("nd,tpd->ntp", points, directions) + offsets) / hashing.width).astype(int)
    inside = np.clip(cells + CELLS // 2, 0, CELLS - 1) @ (CELLS ** np.arange(hashing.projections)[::-1])
    return inside + hashing.buckets * np.arange(hashing.tables)


def probes(queries: np.ndarray, hashing: Hashing, nearness: float, sizes: np.ndarray, k: int) -> np.ndarray:
    """Which buckets to visit for each query: booleans by query and bucket, numbered through all tables.

    Points have length 1.  A point with inner product s to the query projects
    around s times the query's own projection, with variance 1 - s * s.
    ``sizes`` holds how many vectors each bucket has; a table is visited on
    until more than ``k`` vectors are found, whatever the chances say.
    """
    directions, offsets = hashing.draw(queries.shape[1])
    at = np.einsum("nd,tpd->ntp", queries, directions)
    borders = np.concatenate([[-np.inf], (np.arange(1, CELLS) - CELLS // 2) * hashing.width, [np.inf]])
    normal = np.vectorize(lambda z: 0.5 * (1 + erf(z / sqrt(2))), otypes=[float])
    enough = 1 - (1 - hashing.recall) ** (1 / hashing.tables)
    sizes = np.broadcast_to(sizes.reshape(hashing.tables, -1), (len(queries), hashing.tables, hashing.buckets))
    visit = np.zeros(sizes.shape, bool)
    # Nearer neighbours than expected concentrate elsewhere, so three degrees of nearness are covered.
    for s in (nearness, (1 + nearness) / 2, 0.98):
        edges = normal((borders - offsets[..., None] - s * at[..., None]) / sqrt(1 - min(s, 0.999) ** 2))
        chance = np.diff(edges, axis=-1)
        joint = np.ones((*chance.shape[:2], 1))
        for p in range(hashing.projections):
            joint = (joint[:, :, :, None] * chance[:, :, p, None, :]).reshape(*chance.shape[:2], -1)
        order = np.argsort(-joint, axis=-1, kind="stable")
        before = lambda x: np.cumsum(x, axis=-1) - x
        ranked, held = np.take_along_axis(joint, order, axis=-1), np.take_along_axis(sizes, order, axis=-1)
        found = np.zeros_like(visit)
        np.put_along_axis(found, order, (before(ranked) < enough) | (before(held) <= k), axis=-1)
        visit |= found
    return (visit & (sizes > 0)).reshape(len(queries), -1)


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled to length 1 at most, with one more component that makes it exactly 1.

    With it, the largest inner product is the smallest distance.
    """
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))])


def search_bucket(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int, wanted: np.ndarray, floors: np.ndarray) -> pd.DataFrame:
    """The best vectors of one bucket for each query: ``query_id, vec_id, score, more``.

    A query gets as many as ``wanted`` says, ``k`` at most, and none that scores
    below its floor.  ``more`` marks the last one if the bucket has others.

    One matrix product ranks all; whatever may be among the best despite its
    rounding is scored again, row by row, so that equal vectors get equal scores.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    longest = np.sqrt((vectors ** 2).sum(axis=1).max())
    found = []
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        rough = block @ vectors.T
        rough[query_ids[start:start + 256, None] == ids] = -np.inf
        last = max(0, len(ids) - k)
        block_wanted, block_floors = wanted[start:start + 256], floors[start:start + 256]
        slack = 1e-12 * longest * np.sqrt((block ** 2).sum(axis=1)) * len(block[0])
        least = np.maximum(np.partition(rough, last, axis=1)[:, last], block_floors) - slack
        for query_id, query, row, bound, most, floor in zip(query_ids[start:start + 256], block, rough, least, block_wanted, block_floors):
            at = np.flatnonzero((row >= bound) & (row > -np.inf))
            score = (vectors[at] * query).sum(axis=1)
            ranked = np.argsort(-score, kind="stable")[:k]
            best = ranked[:most][score[ranked[:most]] >= floor]
            more = (np.arange(len(best)) == most - 1) & (len(ranked) > most)
            found.append((np.full(len(best), query_id), ids[at[best]], score[best], more))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score", "more"), map(np.concatenate, zip(*found)))))


def by_length(batch: pd.Series, work: Callable[[int, np.ndarray], Iterable]) -> pd.Series:
    """Applies ``work(dims, points)`` to the vectors of each length; one result for each vector, in place."""
    lengths = batch.map(len).to_numpy()
    results: list = [None] * len(batch)
    for dims in np.unique(lengths):
        places = np.flatnonzero(lengths == dims)
        for at, result in zip(places, work(int(dims), np.stack(batch.iloc[places]))):
            results[at] = result
    return pd.Series(results, dtype=object)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, without null, empty, zero and non-finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))


def expected_nearness(sample: np.ndarray, longest: float, k: int, total: int) -> float:
    """How near the ``k``-th of ``total`` neighbours usually is, between vectors scaled to length 1 at most."""
    queries = sample[:200] / np.sqrt((sample[:200] ** 2).sum(axis=1))[:, None]
    products = np.sort(queries @ sample.T / longest, axis=1)[:, ::-1]
    rank = min(products.shape[1] - 1, ceil(k / total * len(sample)))
    return float(np.clip(np.quantile(products[:, rank], 0.2), 0.0, 0.95))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       hashing: Hashing = Hashing(), bucket_rows: int = 4096, sample_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest found, ties to the smaller id.

    ``is_query`` is a condition on ``vec_id``.  All rows but the query's own id
    are candidates.  Null, empty and zero vectors and those with null or
    non-finite components take no part; vectors are compared only with those
    of the same length.  Rows that repeat an id and a vector count once.  A
    query always gets ``k`` neighbours, or all candidates if there are fewer.

    Of equal vectors only the ``k + 1`` smallest ids can be an answer, so no
    more enter the index.  ``hashing.projections`` is the most a table uses:
    few vectors need few buckets.  At most ``sample_rows`` vectors, picked by
    hash, and the sizes of the buckets reach the driver to set how far to probe.
    """
    ship_package(vectors.sparkSession)
    rows = stored(usable(vectors, id_col, vector_col).distinct().withColumn("dims", F.size("vector")), "vectors")
    equals = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.withColumn("copy", F.row_number().over(equals)).where(F.col("copy") <= k + 1).drop("copy")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    facts = {r["dims"]: r for r in rows.groupBy("dims").agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()}
    nearness, tables = {}, {}
    for dims, fact in facts.items():
        sample = rows.where(F.col("dims") == dims).orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").collect()
        nearness[dims] = expected_nearness(np.array([r[0] for r in sample]), fact["longest"], k, fact["n"])
        needed = ceil(log(max(1, fact["n"] / bucket_rows), CELLS))
        # Vectors that fit into one bucket need one table.
        tables[dims] = replace(hashing, projections=min(hashing.projections, needed), tables=hashing.tables if needed else 1)

    @F.pandas_udf("array<int>")
    def homes(batch: pd.Series) -> pd.Series:
        return by_length(batch, lambda dims, points: buckets(on_sphere(points, facts[dims]["longest"]), tables[dims]))

    index = stored(index.withColumn("bucket", F.explode(homes("vector"))), "vector-buckets")
    sizes = {dims: np.zeros(t.tables * t.buckets, int) for dims, t in tables.items()}
    for r in index.groupBy("dims", "bucket").count().collect():
        sizes[r["dims"]][r["bucket"]] = r["count"]

    @F.pandas_udf("array<int>")
    def visited(batch: pd.Series) -> pd.Series:
        def visits(dims: int, points: np.ndarray) -> list[np.ndarray]:
            lengths = np.sqrt((points ** 2).sum(axis=1))[:, None]
            found = probes(on_sphere(points / lengths, 1.0), tables[dims], nearness[dims], sizes[dims], k)
            return [np.flatnonzero(f) for f in found]
        return by_length(batch, visits)

    asked = stored(rows.where(is_query).withColumn("visits", visited("vector")), "vector-queries").withColumn(
        "wanted", F.least(F.lit(k), F.ceil(SHARES * k / F.size("visits"))).cast("int")).withColumn("bucket", F.explode("visits")).drop("visits")
    # Buckets with many vectors or many queries are split, so that a group stays bounded.
    pieces = lambda df, name: df.groupBy("dims", "bucket").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias(name))
    cuts = stored(pieces(index, "parts").join(pieces(asked, "blocks"), ["dims", "bucket"]).coalesce(1), "vector-cuts")
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["dims", "bucket", "part", "block"]
    held = index.join(cuts, ["dims", "bucket"]).withColumn("part", dealt("parts")).withColumn("block", every("blocks"))
    sent = asked.join(cuts, ["dims", "bucket"]).withColumn("part", every("parts")).withColumn("block", dealt("blocks"))

    def search(key: tuple, own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})
        return search_bucket(own["vec_id"].to_numpy(), np.stack(own["vector"]), others["vec_id"].to_numpy(), np.stack(others["vector"]),
                             k, own["wanted"].to_numpy(), own["floor"].to_numpy()).assign(bucket=key[1], part=key[2])

    def searched(queries: DataFrame) -> DataFrame:
        return queries.select(*keys, "vec_id", "vector", "wanted", "floor").groupBy(keys).cogroup(
            held.select(*keys, "vec_id", "vector").groupBy(keys)).applyInPandas(search, FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        # Several tables may find the same vector.
        return found.select("query_id", "vec_id", "score").distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    # The answers are spread over the visited buckets, so each first returns its share of them.  The k-th best of these is a
    # floor for the rest: only buckets whose share ends above it are asked again.
    first = stored(searched(sent.withColumn("floor", F.lit(float("-inf")))), "vector-shares")
    floors = ranked(first).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    unfinished = first.where("more").join(floors, "query_id", "left").where("least IS NULL OR score >= least").select(
        F.col("query_id").alias("vec_id"), "bucket", "part", F.coalesce("least", F.lit(float("-inf"))).alias("floor")).distinct()
    again = searched(sent.withColumn("wanted", F.lit(k)).join(unfinished, ["vec_id", "bucket", "part"]))
    return ranked(first.unionByName(again)).select("query_id", "rank", "vec_id", "score")
