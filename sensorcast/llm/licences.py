"""Licence scans by canonical digest.

A passage is normalised (case, punctuation, copyright lines, equivalent
spellings) and its digest is looked up among the digests of known licence
notices.  Matching is on entire passages: the whole document and each of its
lines, never on words inside running text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.common import literal_table

# Licence identifiers and the notices that grant them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Released under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# Spellings that mean the same in a licence: pattern over lower-case words, and what it becomes.
SPELLINGS = [
    ("\\blicence", "license"),
    ("\\blicensed\\b|\\breleased\\b|\\bdistributed\\b", "licensed"),
    ("\\b(this|the) (work|project|software|document|text) is licensed\\b", "licensed"),
    ("\\bunder the terms of\\b", "under"),
    ("\\bversion |\\bv(?=[0-9])|\\bv (?=[0-9])", ""),
    ("\\bcreative commons attribution\\b", "cc by"),
    ("\\bnon ?commercial\\b", "nc"),
    ("\\bshare ?alike\\b", "sa"),
    ("\\bgnu general public license\\b", "gpl"),
    ("\\bunder the\\b", "under"),
]


def canonical(text: Column) -> Column:
    """The text as licences are compared: without copyright lines, in lower-case words, in standard spellings."""
    out = F.regexp_replace(F.lower(text), "(?m)^[^\\p{L}\\n]*(copyright|\\(c\\)|©)[^\\n]*$", "")
    out = F.trim(F.regexp_replace(out, "[^\\p{L}\\p{N}]+", " "))

    def respelled(plain: Column) -> Column:
        spelled = plain
        for pattern, spelling in SPELLINGS:
            spelled = F.regexp_replace(spelled, pattern, spelling)
        # Only passages that grant something can become a notice by respelling.
        return F.when(plain.contains("licen") | plain.contains("released") | plain.contains("distributed"), spelled).otherwise(plain)

    # The one-element array lets the plain text be computed once.
    return F.transform(F.array(out), respelled)[0]


def known_digests(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(digest, licence)``, one row for each canonical notice."""
    known = literal_table(spark, notices, "licence", "notice")
    return known.groupBy(F.sha2(canonical(F.col("notice")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: ``doc_id``, its sorted ``licences``, and ``n_notices``.

    ``whole_text`` tells whether the entire document is a licence notice.
    Documents without any, and null or empty texts, get an empty list and 0.
    Rows that share an id give one result row that covers them all.
    ``known`` holds ``(digest, licence)`` and is joined on the digest; Spark
    broadcasts it only while it is small.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A single line is its own whole text, so the whole is added only to texts of several lines.
    passages = F.array_union(F.split(text, "\\n"), F.array(text))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("whole"), F.explode(passages).alias("passage")).where(
        F.col("passage") != "").select(
        "doc_id", (F.col("whole") == F.col("passage")).alias("is_whole"),
        F.sha2(canonical(F.col("passage")), 256).alias("digest")).join(known, "digest").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"), F.count("*").alias("n_notices"),
        F.max("is_whole").alias("whole_text"))
    ids = docs.select(F.col(id_col).alias("doc_id")).distinct().alias("d")
    return ids.join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left").select(
        "d.doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
