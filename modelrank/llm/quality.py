"""Quality rules for documents, run as a short-circuit cascade.

Each rule's cost and the share of documents that it rejects are measured on a bounded
sample.  The rules then run in the order of rejections per cost, and a document that one
rule rejects skips those after it.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrank.llm.common import SPACES, packed, unpacked, whole_text

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


#: SQL conditions that reject a document, besides the base rules.  The limits lie well
#: outside ordinary prose of any language written in words.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * size(lines)",
    "word length": "word_chars NOT BETWEEN 2.5 * n_words AND 15 * n_words",
    "capitals": r"length(regexp_replace(text, r'[^\p{Lu}]+', '')) > 0.4 * word_chars",
    "few letters": r"length(regexp_replace(text, r'[^\p{L}]+', '')) < 0.5 * word_chars",
    "few different words": "size(array_distinct(words)) < 1.5 * sqrt(n_words)",
}


def _repeat_words(words: str) -> Column:
    """Words that lie in a 3-word window which occurs more than once in the text."""
    n = F.size(words)
    at = F.sequence(F.lit(0), n - 3)
    windows = F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            near = lambda j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
            return near(k - 1) | near(k + 1)

        starts = F.filter(ordered, twice)
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def counted(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # A one-element array gives the sorted pairs a name, so that they are sorted once.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            F.transform(F.array(pairs), covered)[0])

    return F.when(n < 3, 0).otherwise(F.transform(F.array(windows), counted)[0]).cast("long")


def _with_signals(rows: DataFrame) -> DataFrame:
    text = F.col("text")
    rows = rows.withColumn("words", F.array_remove(F.split(text, f"[{SPACES}]+"), ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    rows = rows.withColumn("lines", lines)
    signals = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"[{SPACES}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words("words").alias("n_repeat_words"))
    # Exploding one element keeps the optimizer from copying these expressions into each
    # later condition on them, where they would be computed again and again.
    return rows.withColumn("signals", F.explode(F.array(signals))).select("*", "signals.*")


def rule_order(docs: DataFrame, sample_rows: int = 1000, text: str = "text") -> list[str]:
    """Names of the rules by rejections per second, measured on ``sample_rows`` documents."""
    sample = _with_signals(docs.select(whole_text(text).alias("text")).limit(sample_rows)).persist()
    n = sample.count()
    worth = {}
    for name, rejects in RULES.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rejects))).first()[0]
        worth[name] = (rejected + 1) / (n + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(worth, key=worth.get, reverse=True)


def judge_quality(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Add the quality signals, ``base_failed`` and ``kept`` to each document.

    Words are runs of characters other than ASCII white space.  ``base_failed`` says that a
    text has under 50 words, or that over half of them lie in repeated 3-word windows.  A
    null text has no words and fails.  ``kept`` is true where neither the base rules nor any
    of ``RULES`` reject the text.  Repeated rows are judged alike.
    """
    rejected = F.lit(False)
    for name in reversed(rule_order(docs, sample_rows, text)):
        rejected = F.when(F.expr(RULES[name]), True).otherwise(rejected)
    rows = _with_signals(packed(docs, text=whole_text(text)))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = rows.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected))
    return unpacked(rows, docs.columns, [*SIGNALS, "base_failed", "kept"])
