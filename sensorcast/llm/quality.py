"""Quality rules with a verdict per host.

Each document is measured and judged by document-level rules.  Failures are
then counted per host, every host's failure rate is shrunk towards the rate
usual among hosts (a beta prior fitted to all hosts), and hosts whose shrunk
rate is too high lose all their documents.  Small hosts stay near the prior,
so a few bad pages cannot condemn a site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored, words


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: its id and host, and what the rules need to know of the whole text.

    ``word_chars`` counts code points in words; ``n_symbols`` the characters
    ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier
    line; ``n_repeat_words`` words inside three-word windows that occur twice
    or more in the text.  A null text counts as empty: all measures are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), words(F.col(text_col)).alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    # Sorting the windows' hashes with their positions puts repeated windows side by side.
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    hashed = split.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"))
    repeated = F.filter("windows", lambda x, i: (x["h"] == F.get("windows", i - 1)["h"])
                        | (x["h"] == F.get("windows", i + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return hashed.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         F.size(covered).cast("long").alias("n_repeat_words"))


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host of ``(host, failed)``: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the mean of the hosts' rates and its strength follows
    from their variance (method of moments), bounded to at least two
    documents so that a corpus with one host still has a proper prior.
    """
    hosts = failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"),
                    F.avg(1 / F.col("host_docs")).alias("noise")).first()
    mean = min(max(fit["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # The spread between hosts is what sampling noise leaves of the variance.
    spread = max((fit["var"] or 0.0) - mean * (1 - mean) * (fit["noise"] or 0.0), 1e-9)
    strength = min(max(mean * (1 - mean) / spread - 1, 2.0), 1e4)
    return hosts.withColumn("host_rate", (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength))


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_words: int = 50, max_repeated_pct: int = 50, max_symbols_per_word: float = 0.5,
                  max_dup_lines_pct: int = 50, max_host_rate: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, the host's figures and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeated.  A
    host's failures also count symbol-laden texts and texts of repeated
    lines.  A document is kept if it passes the base rules and its host's
    shrunk failure rate is at most ``max_host_rate``.  Documents without a
    host are judged by the base rules alone; repeated rows are judged and
    counted each; an empty table gives an empty result.
    """
    measured = stored(text_measures(docs, id_col, text_col, host_col).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > max_dup_lines_pct * F.col("n_lines"))),
        "quality-measures")
    rates = host_rates(measured)
    return measured.join(rates, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
        "host", "host_docs", "host_failures", "host_rate")
