"""Rank documents for queries by the words they share, scoring equal documents once.

Only the queries' words matter for a score.  What a document has of them, with its length factor,
is its bag.  Boilerplate, copies and short texts often have equal bags.  These are hashed, compared
and merged into one class, which is scored once; its documents then take their places in the
order of ``doc_id``.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import saved, whole_text

#: A-Z become lower case; what is neither a letter nor a digit becomes a space.
_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries answered in one pass over the documents, and classes scored together.
_QUERIES, _CLASSES = 250, 512


def terms(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8: letters and digits, and all characters beyond ASCII."""
    return (text or "").encode().translate(_TERMS).split()


def _bags(vocabulary: dict[bytes, int]):
    """Number of words of each document, and how often it has each word of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batches:
            sizes, bags = [], []
            for text in records.column(1).to_pylist():
                words = terms(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                bags.append(array("I", chain.from_iterable(sorted(found.items()))).tobytes())
            yield pa.RecordBatch.from_arrays([records.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])
    return count


def _document_counts(size: int):
    """In how many documents each word of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for records in batches:
            total += np.bincount(np.frombuffer(b"".join(records.column(0).to_pylist()), np.uint32)[::2], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "df"])
    return count


def _first_of_each(groups: np.ndarray, k: int) -> np.ndarray:
    """Whether a row is among the first ``k`` of its group; rows of a group follow each other."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))[:len(groups)]
    return np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups))) < k


def _score(weights: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` documents of a task for each query.

    ``queries`` counts the words of the vocabulary (rows) in each query (columns).
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * 3  # query, score and document
        least = np.zeros(queries.shape[1])
        for records in batches:
            for at in range(0, len(records), _CLASSES):
                part = records.slice(at, _CLASSES)
                bags = part.column(1).to_pylist()
                pairs = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64)
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                m = part.column(0).to_numpy()[row]
                used, column = np.unique(pairs[:, 0], return_inverse=True)
                shares = np.zeros((len(bags), len(used)), queries.dtype)
                shares[row, column] = weights[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 12 * m))
                scores = shares @ queries[used]
                of, query = np.nonzero((scores > 0) & (scores >= least))
                members = part.column(2).to_pylist()
                times = np.array([len(x) for x in members])[of]
                docs = np.array(list(chain.from_iterable(members[i] for i in of.tolist())), np.int64)
                new = np.repeat(query, times), np.repeat(scores[of, query].astype(np.int64), times), docs
                best = [np.concatenate(x) for x in zip(best, new)]
                order = np.lexsort((best[2], -best[1], best[0]))
                best = [x[order] for x in best]
                kept = _first_of_each(best[0], k)
                best = [x[kept] for x in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["query", "score", "doc_id"])
    return score


def _answer(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The best ``k`` documents for each of a bounded number of queries."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in terms(text)) for _, text in queries]
    bags = saved(docs.mapInArrow(_bags(vocabulary), "doc_id long, n long, bag binary"))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    df = dict(bags.select("bag").mapInArrow(_document_counts(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    # A term adds at most its weight times 10^6.  Doubles hold such sums exactly up to 2^53.
    exact = max([sum(c.values()) for c in asked], default=0) * int(weights.max(initial=0)) * 10**6 < 2**53
    matrix = np.zeros((len(vocabulary), len(queries)), np.float64 if exact else np.int64)
    for column, counts in enumerate(asked):
        matrix[list(counts), column] = list(counts.values())

    # More than the first k documents of a class can't be among the best k of a query.
    bags = bags.where("length(bag) > 0 and doc_id is not null").select(
        "doc_id", "bag", F.xxhash64("bag").alias("hash"), F.expr(f"75 + (25 * n * {total.docs}L) div {max(total.words, 1)}L").alias("m"))
    same = ["hash", "m", "bag"]
    first = bags.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))).where(F.col("place") <= k)
    classes = first.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    found = classes.select("m", "bag", "members").mapInArrow(_score(weights, matrix, k), "query long, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], "query long, item_id string")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", name: str = "item_id") -> DataFrame:
    """The ``k`` documents that fit each query best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A word counts the more, the fewer documents have it and the more often the document has it for
    its length; one that the query repeats counts each time.  Equal scores go by ``doc_id``.
    Documents that share no word with a query are not listed for it.  Null texts have no words.
    Documents without ``doc_id`` count in the statistics only.  Each row of ``queries`` is searched
    on its own, also when it repeats another; each repeated row of ``docs`` takes a place of its
    own.  An empty table on either side gives an empty result.  Queries are answered some hundreds
    at a time, so their number doesn't have to fit into memory.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(text).alias("text"))
    asked = queries.select(F.col(name).cast("string"), whole_text(text)).toLocalIterator()
    answers = None
    while block := [tuple(row) for row in islice(asked, _QUERIES)]:
        answer = _answer(docs, block, k)
        answers = answer if answers is None else answers.union(answer)
    if answers is None:
        answers = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    return answers.withColumn("item_id", F.col("item_id").cast(queries.schema[name].dataType))
