"""Periodic runs in texts: stretches of words that repeat with a fixed distance at least four times.

Blocks of words are compared with the text that follows them, at every block
size that is a power of two.  One convolution gives the sum of squared
differences of a block and all windows one to two block lengths later; where it
is zero, the block occurs again at that distance.  It is computed exactly, by a
number-theoretic transform modulo a prime.  A run with period q holds two
adjacent blocks of the size just below q, so distances that hold for two
adjacent blocks are extended to whole runs, word by word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.wordcodes import mixed, slices, split_words
from sensorcast.operators.modelling import ship_package

# 3 * 2^30 + 1 is prime, 5 generates its units, and products of residues fit 64 bits.
PRIME = 3221225473
GENERATOR = 5
# Convolutions hold about this many numbers at a time.
CELLS = 1 << 16
MIN_LENGTH = 6
MIN_REPEATS = 4
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def folded(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for ``x`` below twice the prime: a negative difference wraps to a large number."""
    return np.minimum(x, x - np.uint64(PRIME))


@lru_cache(maxsize=64)
def roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of one, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers[:, None]


def transform(x: np.ndarray) -> np.ndarray:
    """The transform of every column; its order is bit-reversed."""
    size, columns = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], pairs[:, 1]
        x = np.empty_like(pairs)
        x[:, 0] = folded(a + b)
        x[:, 1] = reduced(folded(a + np.uint64(PRIME) - b) * roots(2 * half, False))
        half //= 2
    return x.reshape(size, columns)


def inverse_transform(x: np.ndarray) -> np.ndarray:
    """The columns whose ``transform`` is ``x``."""
    size, columns = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], reduced(pairs[:, 1] * roots(2 * half, True))
        x = np.empty_like(pairs)
        x[:, 0] = folded(a + b)
        x[:, 1] = folded(a + np.uint64(PRIME) - b)
        half *= 2
    return reduced(x.reshape(size, columns) * np.uint64(pow(size, -1, PRIME)))


def recurring_blocks(symbols: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` symbols that occur again ``size`` to ``2 * size - 1`` places later: distances, block numbers."""
    blocks = len(symbols) // size
    padded = np.zeros((blocks + 3) * size, np.uint64)
    padded[:len(symbols)] = symbols
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(reduced(padded * padded))])
    per_pass = max(1, CELLS // (2 * size))
    distances, numbers = [], []
    for begin in range(0, blocks, per_pass):
        n = min(per_pass, blocks - begin)
        table = np.ascontiguousarray(padded[begin * size:(begin + n + 2) * size].reshape(-1, size).T)
        # Reversed, so that the product of the transforms is a correlation.
        block = np.zeros((2 * size, n), np.uint64)
        block[0], block[size + 1:] = table[0, :n], table[:0:-1, :n]
        following = np.concatenate([table[:, 1:n + 1], table[:, 2:n + 2]])
        products = inverse_transform(reduced(transform(block) * transform(following)))[:size]
        starts = (np.arange(begin, begin + n) * size)[None, :]
        later = starts + size + np.arange(size)[:, None]
        total = squares[starts + size] - squares[starts] + squares[later + size] - squares[later]
        lag, number = np.nonzero(reduced(total) == reduced(products + products))
        distances.append(lag + size)
        numbers.append(number + begin)
    return np.concatenate(distances), np.concatenate(numbers)


def equal_stretches(codes: np.ndarray, begin: int, end: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches between ``begin`` and ``end`` that equal the codes ``distance`` later."""
    begin, end = max(0, begin), min(end, len(codes) - distance)
    equal = codes[begin:end] == codes[begin + distance:end + distance]
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False)) + begin
    return edges[::2], edges[1::2]


def runs_in(codes: np.ndarray, reach: dict[int, int]) -> np.ndarray:
    """All runs of ``codes`` as rows (start, length, period).

    ``reach`` gives for each block size how far texts go that are long enough for it.
    """
    symbols = reduced(codes)
    runs = np.empty((0, 3), np.int64)
    for size, length in reach.items():
        distance, number = recurring_blocks(symbols[:length], size)
        if not len(distance):
            continue
        order = np.lexsort((number, distance))
        distance, number = distance[order], number[order]
        new = np.flatnonzero(np.diff(distance, prepend=-1) | (np.diff(number, prepend=-1) != 1))
        last = np.append(new[1:], len(number)) - 1
        wide = last > new
        distance, begin, end = distance[new][wide], number[new][wide] * size, (number[last][wide] + 1) * size
        # What lies inside a run found before has that run's shorter period.
        if len(runs) and len(begin):
            known = runs[np.argsort(runs[:, 0])]
            furthest = np.concatenate([[-1], np.maximum.accumulate(known[:, 0] + known[:, 1])])
            fresh = furthest[np.searchsorted(known[:, 0], begin, "right")] < end + distance
            distance, begin, end = distance[fresh], begin[fresh], end[fresh]
        found = {(int(a), int(b - a + d), int(d)) for d, s, e in zip(distance, begin, end)
                 for a, b in zip(*equal_stretches(codes, s - size, e + size, d))
                 if b - a + d >= max(MIN_LENGTH, MIN_REPEATS * d)}
        if found:
            runs = np.concatenate([runs, np.array(sorted(found), np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text, with starts counted from its first word."""
    words = split_words(texts)
    sizes = np.diff(words.first)
    # Longest texts first: each block size then works on a prefix.
    order = np.argsort(-sizes, kind="stable")
    # A code of its own behind every text keeps runs inside it.
    ends = np.cumsum(sizes[order] + 1)
    codes = mixed(np.arange(ends[-1], dtype=np.uint64) + np.uint64(1 << 63))
    for i, end in zip(order, ends):
        codes[end - 1 - sizes[i]:end - 1] = words.codes[words.first[i]:words.first[i + 1]]
    reach, size = {}, 1
    while long_enough := np.count_nonzero(sizes >= max(MIN_LENGTH, MIN_REPEATS * size)):
        reach[size] = int(ends[long_enough - 1])
        size *= 2
    runs = runs_in(codes, reach)
    text = np.searchsorted(ends, runs[:, 0], "right")
    result = [np.empty((0, 3), np.int64)] * len(texts)
    for t in np.unique(text):
        own = runs[text == t]
        own[:, 0] -= ends[t] - 1 - sizes[order[t]]
        result[order[t]] = own
    return result


def collapsed(text: bytes, runs: np.ndarray) -> str:
    """The words of a text joined by spaces, each run cut to its first period."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``runs`` and ``collapsed_text`` to every row; columns of these names are replaced.

    A run is a stretch of words with a smallest period q, at least 4 q and at
    least 6 words long, that cannot be extended.  ``runs`` lists start, length
    and period by start, then period; runs may overlap.  ``collapsed_text``
    joins the words by single spaces and keeps only the first q words of each
    run, unless another run drops them too.  Null and blank texts have no words,
    no runs and an empty ``collapsed_text``.  Each row is judged by itself, so
    repeated rows get equal results.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"struct<runs:{RUN_TYPE},collapsed_text:string>")
    def search(column: pd.Series) -> pd.DataFrame:
        texts = [t.encode("utf-8", "surrogatepass") for t in column]
        runs = [r for _, part in slices(texts) for r in runs_of_texts(part)]
        listed = [[dict(zip(("start", "length", "period"), map(int, r))) for r in own] for own in runs]
        return pd.DataFrame({"runs": listed, "collapsed_text": [collapsed(t, r) for t, r in zip(texts, runs)]})

    found = docs.withColumn("__found", search(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns({"runs": F.col("__found.runs"), "collapsed_text": F.col("__found.collapsed_text")}).drop("__found")
