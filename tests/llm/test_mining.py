"""Phrases, search and test-set passages against brute force on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelrank.llm.decontamination import find_passages
from modelrank.llm.lexical_search import search
from modelrank.llm.phrases import frequent_prefixes, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n, rng, words=("der", "Die", "das", "Été", "été", "x1", "und", "so", "of", "İt")):
    texts = [" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))) for _ in range(n)]
    texts = [t.replace(" so", rng.choice([", so", "\tso", "\nso", " so", " so"])) for t in texts]
    return [None, "", " \n.,", "the new York times", *texts, *texts[:5]]


def brute_phrases(rows, least, top):
    out = []
    for lang in {r[1] or "und" for r in rows}:
        counts, n = Counter(), 0
        for text in (t or "" for t, of in rows if (of or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i:i + k]] = max(inner[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if inner[p] < a:
                score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("filter_size", [10, 20])
def test_phrases_equal_brute_force(spark, filter_size):
    rng = random.Random(3)
    rows = [(t, rng.choice(["de", "xy", None])) for t in made_up_texts(120, rng)]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(3)
    got = mine_phrases(docs, top=60, least=4, filter_size=filter_size).collect()
    want = brute_phrases(rows, 4, 60)
    assert len(want) > 100 and sorted(map(tuple, got)) == want
    assert mine_phrases(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    row = docs.select(F.expr("(cast(1000 * 4000000000000000L as decimal(38, 0)) * cast(7000000000000000L as decimal(38, 0))) "
                             "div (cast(5000000000000000L as decimal(38, 0)) * cast(6000000000000001L as decimal(38, 0)))")).first()
    assert row[0] == 1000 * 4000000000000000 * 7000000000000000 // (5000000000000000 * 6000000000000001)


def test_quicksort_counts_prefixes():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(1, 4, (80, 5)).astype(np.uint64), axis=0)
    counts = rng.integers(1, 9, len(rows))
    want = Counter()
    for row, n in zip(rows.tolist(), counts.tolist()):
        for k in (3, 4, 5):
            want[tuple(row[:k])] += n
    got = {tuple(rows[i, :k].tolist()): n for i, k, n in frequent_prefixes(rows, counts, 12)}
    assert got == {p: n for p, n in want.items() if n >= 12}


def brute_search(docs, queries, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    bags = [(i, Counter(split(t))) for i, t in docs]
    n_docs, words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for name, text in queries:
        scored = []
        for doc_id, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in split(text))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(name, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("modelrank.llm.lexical_search._QUERIES", 7)  # several passes
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "A_b", "x-y", "İt"]
    docs = [(i * 3 % 500, t) for i, t in enumerate(made_up_texts(400, rng, words))] + [(None, "w1 w2")] * 2 + [(7, "w3 w3 w4")] * 30
    queries = [(i, t) for i, t in enumerate(made_up_texts(12, rng, words))]
    left = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    right = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id int, text string, rank int")
    got = search(left, right, k=6)
    assert dict(got.dtypes) == {"item_id": "int", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    want = brute_search(docs, queries, 6)
    assert len(want) > 80 and sorted(map(tuple, got.collect())) == want
    assert search(left.limit(0), right).count() == search(left, right.limit(0)).count() == 0


def brute_passages(docs, items, size, slack):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    passages = defaultdict(set)
    for name, text in items:
        words = split(text)
        for i in range(max(len(words) - size, 0) + 1 if words else 0):
            passages[tuple(words[i:i + size])] |= {name} - {None}
    out = []
    for doc_id, text in docs:
        words, hit, names = split(text), set(), set()
        for p, of in passages.items():
            for i in range(len(words) - len(p) + 1):
                if words[i:i + len(p)] == list(p):
                    hit |= set(range(i, i + len(p)))
                    names |= of
        out.append((doc_id, len(words), len(hit), sorted(map(str, names))))
    return sorted(out, key=repr)


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)] + ["Été", "été", "A_b", "İt"]
    texts = made_up_texts(80, rng, words)
    cut = lambda: " ".join((rng.choice(texts) or "q").split()[rng.randrange(4):][:rng.randrange(3, 12)])
    items = [(i % 30, cut()) for i in range(40)] + [(50, None), (51, " "), (None, texts[9]), (52, "w3"), (53, "nowhere w1 w2 w3 w4")]
    docs = [(i % 70, t) for i, t in enumerate(texts)] + [(None, texts[9])]
    left = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, items int").repartition(4)
    right = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    found = find_passages(left, right, size=4).withColumn("items", F.array_sort(F.array_distinct(F.flatten("matches.items"))))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)
    want = brute_passages(docs, items, 4, 0)
    assert sum(r[2] > 0 for r in want) > 20 and got == want
    assert find_passages(left.limit(0), right).count() == 0
    assert find_passages(left, right.limit(0)).where("n_hit > 0").count() == 0


def test_passages_with_words_out_of_place(spark):
    docs = spark.createDataFrame([(0, "x one two new three four y"), (1, "x two one three four"), (2, "four x x three x x two one"), (3, "two one")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    near = lambda slack: sorted(r.doc_id for r in find_passages(docs, items, size=4, slack=slack).where("size(matches) > 0").collect())
    assert (near(0), near(1)) == ([], [0, 1])
