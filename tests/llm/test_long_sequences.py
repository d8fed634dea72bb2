"""Periodic runs, passages of earlier documents and conversation tries against brute force, odd rows included."""

import hashlib
import random
from collections import defaultdict

import pytest

from sensorcast.llm.automata import SuffixAutomaton
from sensorcast.llm.conversation_trie import conversation_trie
from sensorcast.llm.passages import remove_earlier_passages
from sensorcast.llm.periodic import find_periodic_runs, inverse_transform, runs_of_texts, transform


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin < len(words) - period:
            end = begin
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - begin >= max(6, 4 * period):
                found.setdefault((begin, end + period - begin), period)
            begin = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_transform_can_be_undone():
    import numpy as np
    table = np.random.default_rng(1).integers(0, 1 << 31, (64, 5), dtype=np.uint64)
    assert (inverse_transform(transform(table)) == table).all()


def test_periodic_runs_match_their_definition(spark):
    rng = random.Random(7)
    texts = [None, "", " \t\n ", "one", "ha " * 6, "ha " * 5, "é ü " * 4000, "a b a b a b a b c c c c c c"]
    for _ in range(150):
        words = [rng.choice("abcdef"[:rng.choice([1, 2, 6])]) for _ in range(rng.randint(0, 80))]
        begin, period = rng.randint(0, len(words)), rng.randint(1, 12)
        words[begin:] = [words[begin:][i % period] if i % period < len(words) - begin else "z" for i in range(len(words) - begin)]
        texts.append("  ".join(words))
    # Extra columns with the names of the results.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts + texts)], "doc_id long, text string, runs string, collapsed_text int")
    for row in find_periodic_runs(docs).collect():
        words = (row.text or "").split()
        runs = runs_by_definition(words)
        assert [tuple(r) for r in row.runs] == runs, row.text
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_periods_among_many_different_words_are_found():
    rng = random.Random(3)
    texts = []
    for period in (37, 105, 130, 200, 240):
        words = [f"w{rng.randrange(5000)}" for _ in range(1000)]
        texts.append([w if i < 30 else words[30 + (i - 30) % period] for i, w in enumerate(words)])
    found = runs_of_texts([" ".join(words).encode() for words in texts])
    assert [[tuple(r) for r in runs] for runs in found] == [runs_by_definition(words) for words in texts]


def test_automaton_knows_exactly_the_sequences_it_was_given():
    rng = random.Random(2)
    for _ in range(200):
        given = [[rng.randint(0, 2) for _ in range(rng.randint(0, 12))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for passage in given:
            automaton.add(passage)
        known = {tuple(p[a:b]) for p in given for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
        asked = [rng.randint(0, 2) for _ in range(15)]
        covered = {i for a in range(15) for b in range(a + 3, 16) if tuple(asked[a:b]) in known for i in range(a, b)}
        spans = automaton.spans(asked, 3)
        assert {i for a, b in spans for i in range(a, b)} == covered
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


# With one passage to a shard, every anchor with several passages is compared window by window.
@pytest.mark.parametrize("shard_passages", [1000, 1])
def test_words_of_earlier_passages_go(spark, shard_passages):
    rng = random.Random(4)
    long = [f"w{rng.random()}" for _ in range(300)]
    common = [f"c{i}" for i in range(49)]
    texts = [None, "", "short text", " ".join(long), "\n".join(long[100:160] + ["new"] + long[:49]), " ".join(long[:50] + long[:50]),
             " ".join(common + ["a"]), " ".join(common + ["b"]), " ".join(["b"] + common), "same " * 120, "same " * 60]
    texts += [" ".join(common[:40] + [rng.choice("xyz") for _ in range(30)]) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3]), (None, texts[6] + " " + texts[6])]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, removed string, n_words int")
    got = remove_earlier_passages(docs, shard_passages=shard_passages).collect()
    assert len(got) == len(rows)
    windows = defaultdict(set)
    for i, t in rows:
        words = (t or "").split()
        for at in range(len(words) - 49):
            windows[tuple(words[at:at + 50])].add(float("inf") if i is None else i)
    for row in got:
        words, place = (row.text or "").split(), float("inf") if row.doc_id is None else row.doc_id
        gone = {k for at in range(len(words) - 49) if min(windows[tuple(words[at:at + 50])]) < place for k in range(at, at + 50)}
        assert row.n_words == len(words)
        assert {k for s in row.removed for k in range(s.start, s.end)} == gone
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def trie_by_definition(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, saved + sum(totals[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_conversation_trie_matches_its_definition(spark):
    # Invented chat turns.
    rng = random.Random(9)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hello there", "", "yes"])) for _ in range(rng.choice([1, 2, 3, 9]))]
                     for c in range(2, 60)}
    conversations[60] = [("user", f"turn {i}") for i in range(70)]
    conversations[61] = conversations[60][:40] + [("user", "bye now")]
    conversations[62] = []
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    assert sorted((tuple(r) for r in got), key=str) == trie_by_definition(conversations)


def test_no_conversations_give_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns).collect() == []


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_periodic_runs(docs).collect() == [] and remove_earlier_passages(docs).collect() == []


def test_strings_are_found_across_the_pieces_of_a_long_text(spark):
    from sensorcast.llm.substrings import remove_repeats
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh ", k=1_200_000))
    docs = spark.createDataFrame([(1, long), (2, long[524_000:525_000]), (3, "x" + long[1_048_500:1_048_650] + "y"), (4, long[:99])], "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in remove_repeats(docs).collect()}
    assert kept[1] == long and (kept[2], kept[3], kept[4]) == ("", "xy", long[:99])
