"""Toxicity scores from a weighted finite-state pattern grammar.

Words are read as classes: insult, threat, target, negation, report, clause
end.  Small transducers follow one circumstance each (is this negated, is it
reported speech, is somebody addressed) and their composition reads a text
once, so an insult or threat counts by the clause it stands in, not by the
word alone.  What each kind of match weighs, and which words and word
beginnings are insults in the corpus's languages, is learned from labelled
documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.modelling import ship_package

OTHER, INSULT, THREAT, MARKED, TARGET, NEGATION, REPORT, END = range(8)
SCORED = (INSULT, THREAT, MARKED)

# Word lists of the grammar.
WORD_CLASSES = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown clowns",
    THREAT: "kill hurt destroy beat burn shoot strangle",
    TARGET: "you your yours du dein ihr tu ton vous tú usted vosotros",
    NEGATION: "not never no nicht nie kein pas jamais nunca",
    REPORT: "said says wrote writes quoted claimed sagte schrieb écrit dijo escribió",
}


def transducer(start, step, marks) -> tuple:
    """A machine: its first state, the next state for (state, class), and whether a state marks a match."""
    return start, step, marks


# A negation reaches three words ahead; a report and a target last to the end of their clause.
NEGATED = transducer(0, lambda s, c: 3 if c == NEGATION else 0 if c == END else max(0, s - 1), lambda s: s > 0)
REPORTED = transducer(False, lambda s, c: c != END and (s or c == REPORT), bool)
AIMED = transducer(False, lambda s, c: c != END and (s or c == TARGET), bool)


def compose(*machines: tuple) -> tuple[list[list[int]], list[int]]:
    """One machine that runs all of them: its next-state table and each state's marks as bits."""
    states = [tuple(start for start, _, _ in machines)]
    table = []
    for state in states:  # grows while new states turn up
        row = []
        for c in range(END + 1):
            following = tuple(step(s, c) for s, (_, step, _) in zip(state, machines))
            if following not in states:
                states.append(following)
            row.append(states.index(following))
        table.append(row)
    return table, [sum(marks(s) << i for i, (s, (_, _, marks)) in enumerate(zip(state, machines))) for state in states]


GRAMMAR = compose(NEGATED, REPORTED, AIMED)
# Matches by kind: insults, threats and learned words, each plain or negated, reported, aimed and so on.
N_KINDS = 24
PUNCTUATION = "\"'.,;:!?()[]{}<>*#$%&|-_~…«»“”„"


class WordClasses(dict):
    """Classes of words as they stand in texts, looked up once per spelling."""

    def __init__(self, beginnings: set[str]):
        super().__init__()
        self.listed = {w: c for c, line in WORD_CLASSES.items() for w in line.split()}
        self.beginnings = beginnings
        self.lengths = sorted({len(b) for b in beginnings})

    def __missing__(self, word: str) -> tuple[int, bool]:
        bare = word.lower().strip(PUNCTUATION)
        found = self.listed.get(bare, OTHER)
        if found == OTHER and any(bare[:n] in self.beginnings for n in self.lengths if len(bare) >= n):
            found = MARKED
        ends = word[-1] in ".,;:!?"
        if len(self) > 500_000:
            self.clear()
        self[word] = found, ends
        return found, ends


def match_features(text: str | None, classes: WordClasses) -> list[float]:
    """What the score weighs: matches of each kind, then insults and learned words per hundred words; logarithms."""
    counts = [0] * N_KINDS
    read = [classes[w] for w in (text or "").split()]
    if any(c in SCORED for c, _ in read):
        table, marks = GRAMMAR
        state = 0
        for c, ends in read:
            if c in SCORED:
                counts[marks[state] + 8 * SCORED.index(c)] += 1
            state = table[state][c]
            if ends:
                state = table[state][END]
    n = max(1, len(read)) / 100
    return [log1p(x) for x in (*counts, sum(counts[:16]), sum(counts[:8]) / n, sum(counts[16:]) / n)]


def frequent_beginnings(text: str | None, share: float = 0.01) -> list[str]:
    """Word beginnings of four to seven letters that start at least ``share`` of the text's words."""
    bare = [w.strip(PUNCTUATION) for w in (text or "").lower().split()]
    starts = Counter(w[:n] for w in bare for n in range(4, 8) if len(w) >= n)
    return [s for s, n in starts.items() if n >= share * len(bare)]


def learn_beginnings(labelled: DataFrame, min_evidence: float = 12.0) -> set[str]:
    """Word beginnings whose frequent use marks toxic texts, from ``(text, toxic)``.

    One is taken if at least three in four of the texts that use it often are
    toxic and chance explains that worse than ``exp(-min_evidence)``.
    """
    @F.pandas_udf("array<string>")
    def starts(texts: pd.Series) -> pd.Series:
        return texts.map(frequent_beginnings)

    share = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share or share == 1:
        return set()
    counts = labelled.select("toxic", F.explode(starts("text")).alias("start")).groupBy("start").agg(
        F.count("*").alias("n"), F.sum(F.col("toxic").cast("long")).alias("k"))
    rate = F.least(F.col("k") / F.col("n"), F.lit(1 - 1e-9))
    evidence = F.col("k") * F.log(F.greatest(rate, F.lit(1e-9)) / share) + (F.col("n") - F.col("k")) * F.log((1 - rate) / (1 - share))
    return {r["start"] for r in counts.where((F.col("k") >= 0.75 * F.col("n")) & (evidence >= min_evidence)).select("start").collect()}


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Logistic regression of the label; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge * len(x) ** 0.5)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - toxic) + penalty * w)
    return w


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_training_rows: int = 10_000) -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs``.

    ``labelled`` holds ``(doc_id, toxic)`` of the documents to learn from, at
    most ``max_training_rows`` of them, picked by a hash of the id; that bounds
    what reaches the driver.  Null labels are ignored.  Only texts are inputs of
    a score.  Null and empty texts match nothing and score lowest.  Without
    toxic and clean examples, any match of the built-in lists scores high.
    """
    ship_package(docs.sparkSession)
    labelled = labelled.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    # A stable bounded sample: the smallest hashes.
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    train = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    beginnings = learn_beginnings(train)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = WordClasses(beginnings)
        for batch in batches:
            yield pd.Series([match_features(t, classes) for t in batch])

    rows = train.select(features("text").alias("x"), "toxic").toPandas()
    if rows["toxic"].nunique() == 2:
        weights = fit_weights(np.array(rows["x"].tolist(), float), rows["toxic"].to_numpy(float))
    else:
        weights = np.array([0.0] * N_KINDS + [8.0, 0.0, 0.0, -3.0])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = WordClasses(beginnings)
        for batch in batches:
            x = np.array([match_features(t, classes) for t in batch], float).reshape(-1, len(weights) - 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return docs.withColumn("score", score(F.col(text_col)))
