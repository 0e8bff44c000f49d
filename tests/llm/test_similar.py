"""Near copies and repeated lines against brute force on texts made up for the tests."""

import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import functions as F

from modelrank.llm import jaccard
from modelrank.llm.components import connected_components
from modelrank.llm.jaccard import one_of_each, signatures, similar_documents
from modelrank.llm.line_dedup import _describe, _pairs_by_rare_phrases, _sequences, dedup_lines

SCHEMA = "doc_id long, text string, id string, component string"


def edited(words, share, rng):
    return [w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in words]


def corpus():
    rng = random.Random(11)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    passage = [f"p{i}" for i in range(60)]
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 60, 150, 400]))]
        texts += [" ".join(edited(base, rng.choice([0, 0.005, 0.02, 0.04, 0.06]), rng)) for _ in range(6)]
        texts.append(" ".join(base + passage))
    return texts


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_linked(n, links):
    parent = list(range(n))
    for _ in range(n):
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_components_equal_brute_force(spark):
    texts = corpus()
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert len(links) > 50
    want = {i: (len(sets[i]), c) for i, c in enumerate(smallest_linked(len(texts), links))}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == want
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [1, 2, 3, 4, 5, 7, 8, 12, 20, 50, 99, 100, 133, 134, 400, 1500] * 6:
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        common = rng.permutation(a)[:max(1, -(-6 * len(a) // 7))]
        extra = (4 * len(common) - 3 * len(a)) // 3
        b = np.unique(np.append(common, rng.integers(0, 2**64, rng.integers(0, extra + 1), np.uint64)))
        if 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b)):
            assert set(signatures(a)) & set(signatures(b)), size


def test_shared_shingles_of_very_long_documents(monkeypatch):
    monkeypatch.setattr(jaccard, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    long, short = " ".join(f"w{i}" for i in range(70_004)), "five words in this text"
    batches = [pa.RecordBatch.from_arrays([pa.array([i, i + 1]), pa.array([long, f"{short} {i}"])], ["doc_id", "text"]) for i in (0, 2)]
    packs = pa.Table.from_batches(jaccard._pack(1)(iter(batches)))
    rows = jaccard._count_shared(packs.filter(pa.compute.equal(packs["range"], 0))).to_pylist()
    assert [dict(zip(r["places"], r["found"])) for r in rows] == [{0: 70_000, 1: 1}] * 2


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_documents_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text, "", ""), (2, None, "", "")], SCHEMA)
    rows = similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 26, 0), (1, 26, 1), (1, 26, 1), (2, 0, 2)]
    assert similar_documents(docs.limit(0)).count() == 0
    assert dedup_lines(docs.limit(0)).count() == 0
    assert dedup_lines(docs).where(F.col("text").isNull()).count() == 1


def test_lines_stay_once(spark):
    line = " ".join(a + b for a in "abcdefghij" for b in "klmnopqrst")
    near = line + " tail"
    texts = [f"{line}\nfirst words of one", f"other words here now\n{line}\nok\nok", f"{near}\nok", f"{line}\n{line}", "", None, "a b\na b"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("other words here now\nok\nok", 1), 2: ("ok", 1), 3: ("", 2), 4: ("", 0), 5: (None, 0), 6: ("a b\na b", 0)}


def test_lines_with_other_numbers_stay(spark):
    texts = ["12 345 678", "98 765 432", "1.5 2.5 3.5", "15 25 35", "Opens 10:30 on 2021-05-04", "opens 1030 on 2021-05-04.", "Opens 10:30, on 2021-05-04!"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in dedup_lines(docs).where("n_removed > 0").collect()} == {6}


def test_short_lines_repeat_exactly(spark):
    texts = ["Read more\nok", "read more.\nok", "Read most", "これは長い段落です。", "これは長い段落です。", "-----", "-----"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in dedup_lines(docs).where("n_removed > 0").collect()} == {1: "ok", 4: ""}


def test_clean_lines_stay(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(40)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert dedup_lines(docs).where("n_removed > 0").count() == 0


def test_large_groups_of_edited_lines_equal_brute_force(spark):
    """All lines share a word sequence with many others; only some pairs are alike."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    lines = [edited(base, rng.choice([0.01, 0.03, 0.05, 0.07]), rng) for _ in range(260)]
    _, _, letters = _describe("\n".join(map(" ".join, lines)), 1, 1)
    links = []
    for i, j in combinations(range(len(lines)), 2):
        if sum(a != b for a, b in zip(letters[i], letters[j])) <= 30:  # words are only replaced
            links.append((i, j))
    assert np.unique(_sequences(pa.array(letters), 0.9, 1)[0], return_counts=True)[1].max() > 50
    kept = set(smallest_linked(len(lines), links))
    docs = spark.createDataFrame([(i, " ".join(words), "", "") for i, words in enumerate(lines)], SCHEMA)
    assert {r.doc_id for r in dedup_lines(docs).where("n_removed = 0").collect()} == kept


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_alike_pair_is_found(spark):
    """Pairs of a line and one edited copy, with edits spread evenly or at random."""
    rng = random.Random(5)
    texts, want = [], {}
    for size in [8, 9, 10, 11, 12, 15, 19, 20, 21, 30, 41, 60, 90, 150, 300] * 8:
        base = [f"{rng.choice('abcdefghijkl')}{rng.choice('mnopqrst')}x{'abcdefghij'[rng.randrange(10)] * rng.randrange(1, 90)}" for _ in range(size)]
        edits = size // 10 + rng.choice([0, 0, 0, 1])
        even = [(k + 1) * size // (edits + 1) for k in range(edits)]
        copy = list(base)
        for at in sorted(rng.choice([even, rng.sample(range(size), edits)]), reverse=True):
            copy[at:at + 1] = rng.choice([["changed"], ["changed"], [], [copy[at], "added"]])
        want[len(texts) + 1] = edit_distance(base, copy) <= max(len(base), len(copy)) // 10
        texts += [" ".join(base), " ".join(copy)]
    assert 60 < sum(want.values()) < len(want)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in dedup_lines(docs).where("n_removed > 0").collect()} == {i for i, alike in want.items() if alike}


def test_line_descriptions_do_not_depend_on_the_place():
    long_word = "x" * 1_200_000  # longer than what is hashed at once
    lines = ["Stop 17, at (Main) street!", "| | | |", long_word + " and more words", "stop\t17 at main  street", "two words", "... ,,, !!!", "ÄRGER über 5 Züge"]
    numbers, hashes, letters = _describe("\n".join([*lines, "", *reversed(lines)]), 3, 10**7)
    assert numbers.tolist() == [0, 1, 2, 3, 6, 8, 11, 12, 13, 14]
    assert hashes[0] == hashes[3] and letters[0] == letters[3] and len(letters[0]) == 5
    assert len(set(hashes.tolist())) == 4
    assert hashes.tolist() == hashes.tolist()[::-1] and letters == letters[::-1]
    alone = _describe(lines[6].lower(), 3, 10**7)
    assert alone[1][0] == hashes[4] and alone[2][0] == letters[4]


def test_lines_of_common_words_are_paired_only_if_they_share_rare_phrases(spark):
    """Any two words follow each other in some 25 of these lines, yet hardly any lines are alike."""
    rng = random.Random(5)
    lines = ["".join(chr(0x80 + rng.randrange(40)) for _ in range(20)) for _ in range(2000)]
    changed = [line[:i % 20] + chr(0x700) + line[i % 20 + 1:] for i, line in enumerate(lines[:50])]
    items = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines + changed)], "id long, component long, letters string")
    pairs = {(r.a, r.b) for r in _pairs_by_rare_phrases(items, 0.9).collect()}
    assert {(i, 2000 + i) for i in range(50)} <= pairs
    assert len(pairs) < 5 * len(lines)


def test_lines_that_quote_the_same_passage_are_not_all_paired(spark):
    """Most words of these lines are the same passage, but the others are too many for an edit."""
    rng = random.Random(6)

    def letters(n):
        return "".join(chr(0x80 + rng.randrange(0x700)) for _ in range(n))

    passage = letters(60)
    lines = [letters(6) + passage + letters(rng.randrange(7, 10)) for _ in range(400)]
    changed = [line[:i] + letters(1) + line[i + 1:] for i, line in enumerate(lines[:50])]
    items = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines + changed)], "id long, component long, letters string")
    pairs = {(r.a, r.b) for r in _pairs_by_rare_phrases(items, 0.9).collect()}
    assert {(i, 400 + i) for i in range(50)} <= pairs
    assert len(pairs) < 5 * len(lines)
