"""Mixing sources to target weights by Sainte-Lague apportionment.

Sizes are words.  Each source gets a target share of all words by weight, at
most ``max_repeats`` times its own size, the excess going to the others.
Documents are dealt into shards; in each shard equal blocks of words go to
sources by highest quotients, and a source's blocks are filled from its
documents in a seeded order.  No step sees more than one shard at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import stored, words


def source_targets(sizes: DataFrame, weight: str, max_repeats: int = 3) -> DataFrame:
    """Per source of ``(src, source_size)``: its target number of words.

    ``weight`` is an SQL expression over ``src`` and ``place``, the source's place
    by code point from 0, null last.  Targets share the total size by weight;
    a source stops at ``max_repeats`` times its size and the others share the
    excess by weight until none is above its limit.
    """
    # One row per source, so the windows below are small.
    by_name = Window.orderBy(F.col("src").asc_nulls_last())
    weighed = sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", F.expr(weight).cast("double"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    # Sources reach their limits in the order of limit per weight.
    order = Window.orderBy(limit / F.col("weight"), "place")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    # A running sum from the other end, since a frame that ends at the last row is summed anew for each row.
    after = Window.orderBy((limit / F.col("weight")).desc(), F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    level = weighed.withColumn("limit", limit).withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0)))
        / F.sum("weight").over(after)).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    # The first source below its limit fixes the level for all after it.
    shared = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(everything)
    return level.withColumn("shared", shared["level"]).select(
        "src", "source_size", "weight",
        F.when(F.col("shared").isNull(), F.col("limit"))
        .otherwise(F.least("limit", F.col("shared") * F.col("weight"))).alias("target"))


def shard_quotas(parts: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Blocks each source fills in each shard, by Sainte-Lague's highest quotients.

    ``parts`` holds ``(shard, src, part_size, part_target)``.  A shard has as
    many blocks as its targets hold together, and the next block always goes to
    the source with the highest ``part_target / (2 * blocks so far + 1)``.
    Seats that every outcome grants are given at once; only the few around each
    source's share are ranked.  No source gets more blocks than ``max_repeats``
    passes over its words fill.
    """
    shard = Window.partitionBy("shard")
    share = F.col("part_target") / F.lit(float(block_words))
    sized = parts.withColumn("share", share).withColumn(
        "blocks", F.round(F.sum("share").over(shard)).cast("long")).withColumn("rivals", F.count("*").over(shard))
    # The divisor that yields the right number of blocks lies within rivals / (2 * blocks) of block_words.
    slack = F.col("share") * F.col("rivals") / F.greatest(2 * F.col("blocks") - F.col("rivals"), F.lit(1)) + 1
    sure = F.least(F.greatest(F.floor(F.col("share") - slack), F.lit(0)), F.col("blocks"))
    ranged = sized.withColumn("sure", sure).withColumn(
        "most", F.least(F.ceil(F.col("share") + slack), F.floor(F.col("part_size") * max_repeats / block_words)))
    ranged = ranged.withColumn("sure", F.least("sure", "most"))
    seats = ranged.where("most > sure").select(
        "shard", "src", "blocks", "part_target", F.explode(F.sequence(F.col("sure"), F.col("most") - 1)).alias("seat"))
    left = ranged.groupBy("shard").agg((F.first("blocks") - F.sum("sure")).alias("open"))
    by_quotient = Window.partitionBy("shard").orderBy(
        (F.col("part_target") / (2 * F.col("seat") + 1)).desc(), F.col("src").asc_nulls_last())
    won = seats.withColumn("rank", F.row_number().over(by_quotient)).join(left, "shard").where("rank <= open").groupBy(
        "shard", "src").agg(F.count("*").alias("won"))
    return _same_part(ranged, won, "left").select(
        "a.shard", "a.src",
        ((F.col("sure") + F.coalesce("won", F.lit(0))) * block_words).alias("quota"))


def _same_part(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    """Joins two tables, named ``a`` and ``b``, on shard and source; a null source matches itself."""
    return a.alias("a").join(b.alias("b"), (F.col("a.shard") == F.col("b.shard"))
                             & F.col("a.src").eqNullSafe(F.col("b.src")), how)


def mix_sources(docs: DataFrame, weight: str, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: int = 3, block_words: int = 8, shard_docs: int = 20000,
                seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` is how many of the document's words the mix holds, repeats
    counted: whole passes over the document, and for at most one document of a
    source and shard a part of a pass.  Null texts and texts without words have
    size 0 and give nothing.  Repeated rows are separate documents.  Rows with
    a null source form a source of their own.  Equal input and seed give equal
    results.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("src"),
                               F.size(words(F.col(text_col))).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "mix-sizes")
    shards = max(1, -(-sized.count() // shard_docs))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(shards)))
    parts = stored(sized.groupBy("shard", "src").agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = source_targets(parts.groupBy("src").agg(F.sum("part_size").alias("source_size")), weight, max_repeats)
    of_source = parts.alias("p").join(targets.alias("t"), F.col("p.src").eqNullSafe(F.col("t.src"))).select(
        "shard", "p.src", "part_size", "source_size", "target")
    quotas = shard_quotas(of_source.where("source_size > 0").select(
        "shard", "src", "part_size", (F.col("target") * F.col("part_size") / F.col("source_size")).alias("part_target")),
        block_words, max_repeats)
    plan = _same_part(of_source, quotas, "left").select(
        "a.*", F.coalesce("quota", F.lit(0)).alias("quota"))
    seeded = Window.partitionBy("shard", "src").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(seeded), F.lit(0)))
    # Whole passes reach every document; the rest of the quota goes to the first ones in the seeded order.
    part = F.greatest(F.col("part_size"), F.lit(1))
    rest = F.pmod(F.col("quota"), part)
    taken = F.floor(F.col("quota") / part) * F.col("size") + F.greatest(
        F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return _same_part(placed, plan, "inner").select(
        "doc_id", F.col("a.src").alias("source"), "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_words(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them.

    A document taken in part gives its first words, separated by single
    spaces.  Rows that share an id share its words evenly.
    """
    plan = mix.groupBy("doc_id").agg(F.avg("taken").cast("long").alias("__taken")).alias("m")
    split = words(F.col(text_col))
    rows = docs.alias("d").join(plan, F.col(f"d.{id_col}").eqNullSafe(F.col("m.doc_id"))).where("__taken > 0").select(
        "d.*", "__taken", F.size(split).alias("__size"))
    # One entry per copy: the number of words it takes.
    copies = F.sequence(F.lit(0), F.ceil(F.col("__taken") / F.col("__size")) - 1)
    repeated = rows.where("__size > 0").withColumn("__copy", F.explode(copies)).withColumn(
        "__n", F.least("__size", F.col("__taken") - F.col("__copy") * F.col("__size")).cast("int"))
    return repeated.withColumn(text_col, F.when(F.col("__n") < F.col("__size"), F.array_join(F.slice(split, F.lit(1), F.col("__n")), " "))
                               .otherwise(F.col(text_col))).select(docs.columns)
