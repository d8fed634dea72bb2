"""Corpus operators on small rows that the tests build, against brute force and worked results."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorcast.llm import components, extraction, licences, mixing, neighbours, packing, quality, simhash, substrings, toxicity, urls
from sensorcast.llm.common import literal_table
from sensorcast.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, source string, doc string, size string"


def documents(spark, texts, sources=None):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, (sources or ["a"] * len(texts))[i], "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    # Invented words.
    vocabulary = ["lorem", "ipsum", "dolor", "éclair", "sit", "amet", "消費", "naïve", "x", "consectetur"]
    base = " ".join(rng.choice(vocabulary) for _ in range(120))
    return [None, "", "  \n\t ", base, base, base[:300] + " changed " + base[300:], "one", "a\n\nb\na\na \n", "é" * 150, "é" * 250,
            base.upper(), base[100:420] + base[100:420], "word " * 70]


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 40))] * rng.choice([1, 1, 3]) + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("anchor_rows", [2000, 1, 0])
def test_repeated_strings_match_brute_force(spark, odd_texts, anchor_rows):
    got = {r.doc_id: r for r in substrings.remove_repeats(documents(spark, odd_texts), anchor_rows=anchor_rows).collect()}
    seen = set()
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        covered = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        assert bytes(got[i].kept) == bytes(b for b, c in zip(data, covered) if not c), i
        assert sum(s.end - s.start for s in got[i].spans) == sum(covered)


def test_a_text_loaded_twice_keeps_one_copy_of_its_strings(spark):
    rng = random.Random(5)
    text, other = (" ".join(f"w{rng.random()}" for _ in range(30)) for _ in range(2))
    rows = [(1, text), (1, text), (2, other + text[:200]), (2, other + text[:200]), (None, other), (None, other)]
    for parts in (1, 6):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = {(r.doc_id, r.kept_text) for r in substrings.remove_repeats(docs).collect()}
        assert got == {(1, text), (2, other), (None, "")}


def test_a_common_phrase_is_not_compared_in_one_place(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: f"{rng.random():.12f}"
    phrase = " ".join(word() for _ in range(6))
    texts = [f"{word()} {word()} {word()} {word()} {phrase} {word()} {word()} {word()} {word()}" for _ in range(60)]
    crowded = spark.sparkContext.accumulator(0)
    original = substrings.repeated_strings

    def counting(rows, length):
        crowded.add(int((rows["key"].value_counts() > 20).sum()))
        return original(rows, length)

    monkeypatch.setattr(substrings, "repeated_strings", counting)
    rows = substrings.earlier_strings(documents(spark, texts).selectExpr("doc_id", "xxhash64(text) AS tag", "text"), 100, 20)
    assert rows.count() == 0 and crowded.value == 0


def test_fingerprint_groups_match_brute_force(spark, odd_texts):
    import xxhash
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, odd_texts)).collect()}
    prints = {}
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), seed=42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(got[i].fingerprint, 16) == prints[i]
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group


def test_one_row_of_each_group_stays_where_texts_share_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.random()}" for _ in range(40)) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (None, c), (None, d), (3, d), (None, a)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (0, c), (3, d)])


def test_bit_planes_find_exactly_the_near_prints():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.int64) | np.int64(-1 << 60))
    planes, everyone = simhash.bit_planes(prints), (1 << len(prints)) - 1
    for radius in (1, 2, 3, 4):
        near = simhash.within_radius(planes, everyone, int(prints[7]) & 0xFFFFFFFFFFFFFFFF, radius)
        assert near == sum(1 << i for i, p in enumerate(prints) if (int(p ^ prints[7]) & 0xFFFFFFFFFFFFFFFF).bit_count() <= radius)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {(r.node, r.root) for r in components.connected_components(links).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_quality_measures(spark, odd_texts):
    for r in quality.judge_by_host(documents(spark, odd_texts, [None, "b"] + ["a"] * 11)).collect():
        text = odd_texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_a_bad_host_loses_its_good_documents_but_small_hosts_do_not(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, ["short"] * 40 + [good] + [good] * 60 + ["short"], ["bad"] * 41 + ["fine"] * 60 + ["small"])
    kept = {r.doc_id: r.kept for r in quality.judge_by_host(docs).collect()}
    assert not kept[40] and kept[50]


def test_mix_follows_targets(spark):
    texts = ["w " * (5 + i % 50) for i in range(600)] + [None, ""]
    sources = ["a" if i % 3 else "b" if i % 2 else "c" for i in range(600)] + [None, "d"]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, weight="place % 3 + 1", shard_docs=200).collect()
    assert len(rows) == 602 and all(r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 40
    again = mixing.mix_sources(docs.repartition(7), weight="place % 3 + 1", shard_docs=200).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    taken = mixing.take_words(docs, mixing.mix_sources(docs, weight="place % 3 + 1")).collect()
    assert abs(sum(len(r.text.split()) for r in taken) - total) <= 100


def test_packing_holds_every_token_once(spark, odd_texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*odd_texts, "a  b \n c\u00a0 d's 12", "lorem " * 900]
    pieces = packing.pack_documents(documents(spark, texts), file, window=64, shard_docs=5).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 64


def test_windows_hold_related_texts_in_many_shards(spark):
    rng = random.Random(9)
    # Invented topics: each has words of its own among words that all share.
    common = [f"common{i}" for i in range(50)]
    topics = [[f"{rng.randrange(10 ** 6)}" for _ in range(12)] for _ in range(40)]
    texts = [" ".join(rng.choice(topics[i % 40]) if rng.random() < 0.5 else rng.choice(common) for _ in range(30)) for i in range(1600)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents(spark, texts), file, window=512, shard_docs=40).collect()
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p.doc_id % 40)
    same = [np.mean([t == w[0] for t in w[1:]]) for w in windows.values() if len(w) > 1]
    assert np.mean(same) > 0.5


def test_licence_notices_in_other_words(spark):
    texts = ["Some text.\nReleased under the MIT Licence", "SPDX-License-Identifier: MIT", "the MIT License is short",
             "Copyright (c) 2020 A. Nobody\nLICENSED under the Apache License, version 2.0", None, ""]
    got = {r.doc_id: r for r in licences.scan_licences(documents(spark, texts), licences.known_digests(spark)).collect()}
    assert [got[i].licences for i in range(6)] == [["MIT"], ["MIT"], [], ["Apache-2.0"], [], []]
    assert got[1].whole_text and not got[0].whole_text


def test_url_parts_rules_and_cascade(spark):
    cases = {"HTTP://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
             "https://example.org": ("example.org", "", None, "allow"), "x://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://www.bad.net/a#b": ("www.bad.net", "/a", None, "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = urls.judge_urls(pages, literal_table(spark, [("bad.net",)], "key")).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(cases.values())


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).selectExpr("concat('k', id) AS key")
    levels = urls.build_cascade(universe.where("hash(key) % 7 = 0"), universe)
    wrong = universe.where(urls.in_cascade(F.col("key"), levels) != F.expr("hash(key) % 7 = 0"))
    assert len(levels) > 1 and wrong.count() == 0


def test_page_text_without_its_surroundings(spark):
    # Invented pages.
    page = ("<html><head><title>t</title></head><body><nav><li>Menu</nav><div class='ad'>Buy {0}</div><article><h1>Head {0}</h1>"
            "<p>One &amp;  two<br>three<p>Only {0}<div class='comments'>Reply</div></article><script>var a='</p>';</script>"
            "<footer>Foot {0}</footer></body>")
    plain = "<body><div>Same on all</div><div><p>Text {0}</p><ul><li>a<li>b</ul></div></body>"
    rows = [(i, f"http://a.com/{i}", page.format(i)) for i in range(4)] + [(10 + i, "http://b.com/", plain.format(f"number {i} " * 9)) for i in range(4)]
    rows += [(20, None, None), (21, "http://c.com", ""), (22, "http://c.com", "just words")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Head 2\nOne & two three\nOnly 2"
    assert got[11] == "Text " + " ".join(["number 1"] * 9) + "\na\nb"
    assert (got[20], got[21], got[22]) == ("", "", "just words")


def test_only_whole_names_hide_elements():
    page = ('<body class="single no-sidebar"><div class="site-footer">Foot</div><article class="post comments-open"><p>One</p>'
            '<section class="share-price">Two</section><div class="cookie-banner">Cookies</div><div id="comments">Reply</div></article></body>')
    assert extraction.main_text(page, [], []) == "One\nTwo"


def test_neighbours_reach_recall_and_leave_out_bad_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] + [1.0] * 15)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"),
                                        F.col("vec_id") % 20 == 0, k=10, bucket_rows=60).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
    exact = vectors[::20] @ vectors.T
    exact[np.arange(45), np.arange(0, 900, 20)] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :10]
    assert np.mean([len(found[20 * i] & set(b.tolist())) / 10 for i, b in enumerate(best)]) >= 0.9
    assert len(found) == 45


def test_equal_vectors_answer_by_smallest_id(spark):
    rng = np.random.default_rng(12)
    hot = rng.standard_normal(8) * 9
    vectors = [hot if i % 3 == 0 else rng.standard_normal(8) for i in range(600)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 3, 300), k=5, bucket_rows=50).collect()
    answers = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 3, 300)}
    assert answers == {0: [3, 6, 9, 12, 15], 3: [0, 6, 9, 12, 15], 300: [0, 3, 6, 9, 12]}


def test_buckets_return_only_what_is_asked_of_them():
    vectors = np.array([[float(i)] for i in (1, 5, 3, 4, 2, 5)])
    found = neighbours.search_bucket(np.array([100, 101, 102, 103]), np.ones((4, 1)), np.arange(6), vectors, 4,
                                     np.array([2, 4, 4, 1]), np.array([-np.inf, 4.0, 6.0, 5.0]))
    assert list(found.itertuples(index=False, name=None)) == [
        (100, 1, 5.0, False), (100, 5, 5.0, True), (101, 1, 5.0, False), (101, 5, 5.0, False), (101, 3, 4.0, False), (103, 1, 5.0, True)]


def test_few_vectors_all_answer(spark):
    vectors = np.random.default_rng(10).standard_normal((15, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") < 5, k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(q, v) for q in range(5) for v in range(15) if v != q]


def test_toxicity_separates_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = toxicity.toxicity_scores(docs, labels.where("doc_id % 3 <> 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = scored.select("toxic", "score").collect()
    caught = [r.score >= 0.7 for r in rows if r.toxic]
    wrong = [r.score >= 0.7 for r in rows if not r.toxic]
    assert np.mean(caught) > 0.85 and np.mean(wrong) < 0.01


def test_grammar_tells_circumstances_apart():
    classes = toxicity.WordClasses(set())
    plain, negated, aimed = (toxicity.match_features(t, classes)[:8] for t in ("what an idiot", "not an idiot", "you idiot"))
    assert [f.index(max(f)) for f in (plain, negated, aimed)] == [0, 1, 4]


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (toxicity.toxicity_scores(docs, labels), quality.judge_by_host(docs), simhash.near_duplicates(docs),
                   substrings.remove_repeats(docs), mixing.mix_sources(docs, weight="1"), packing.pack_documents(docs, file),
                   licences.scan_licences(docs, licences.known_digests(spark)),
                   extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
                   urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), literal_table(spark, [("a.b",)], "key")),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0)):
        assert result.count() == 0
