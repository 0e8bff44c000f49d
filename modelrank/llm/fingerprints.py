"""Document fingerprints from prefix polynomial hashes.

For each text an array holds the polynomial hash of every prefix, modulo two primes.  The
hash of any span follows from two of its entries, so spans are compared in constant time
and the longest common extension of two positions is found by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import saved, whole_text

#: Two primes below 2^31 and a base for each; products fit in 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1102935713, 1674209561)

_powers = [np.ones(1, np.int64) for _ in PRIMES]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers 0 to ``n`` at least of both bases; the tables grow by doubling."""
    for k, prime in enumerate(PRIMES):
        while len(_powers[k]) <= n:
            table = _powers[k]
            _powers[k] = np.concatenate([table, table * (int(table[-1]) * BASES[k] % prime) % prime])
    return _powers


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1


class PrefixHashes:
    """Hashes of all prefixes of one text."""

    def __init__(self, codes: np.ndarray, start: list[np.ndarray] | None = None):
        start = start or [np.zeros(1, np.int64) for _ in PRIMES]
        at = len(start[0]) - 1
        self.n = at + len(codes)
        self.sums = []
        for prime, powers, known in zip(PRIMES, _powers_to(self.n), start):
            terms = codes * powers[at:self.n] % prime
            self.sums.append(np.concatenate([known, (np.cumsum(terms) + known[-1]) % prime]))

    def replaced_end(self, keep: int, codes: np.ndarray) -> PrefixHashes:
        """Hashes of the first ``keep`` characters followed by ``codes``."""
        return PrefixHashes(codes, [s[:keep + 1] for s in self.sums])

    def fingerprint(self) -> str:
        """Length and hash of the whole text, in hexadecimal digits."""
        return f"{self.n:x}-" + "".join(f"{int(s[-1]):08x}" for s in self.sums)

    def same(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether the spans of ``length`` at ``i`` here and at ``j`` there are equal."""
        for a, b, powers, prime in zip(self.sums, other.sums, _powers, PRIMES):
            left = int(a[i + length] - a[i]) * int(powers[j])
            if (left - int(b[j + length] - b[j]) * int(powers[i])) % prime:
                return False
        return True

    def common(self, other: PrefixHashes, from_end: bool = False) -> int:
        """Length of the longest common start, or end, of the two texts."""
        def fits(length: int) -> bool:
            return self.same((self.n - length) * from_end, other, (other.n - length) * from_end, length)

        limit, low, step = min(self.n, other.n), 0, 1
        while low + step <= limit and fits(low + step):
            low, step = low + step, step * 2
        high = min(limit, low + step - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if fits(middle) else (low, middle - 1)
        return low

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text that lies in the common start and end; 1 for equal texts."""
        longer, shorter = max(self.n, other.n), min(self.n, other.n)
        start = self.common(other)
        if start < shorter:
            start += min(self.common(other, from_end=True), shorter - start)
        return start / longer if longer else 1.0


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_NAMES = [x.split()[0] for x in _RESULT.split(", ")]


def _compared(doc_id: int, text: str, hashes: PrefixHashes, next_text: str, next_hashes: PrefixHashes) -> tuple:
    cut = len(text) // 4
    keep = len(text) - cut
    edited = hashes.replaced_end(keep, _codes(next_text[:cut]))
    digest = hashlib.sha256((text[:keep] + next_text[:cut]).encode()).hexdigest()
    return (doc_id, len(text), digest, hashes.fingerprint(), edited.fingerprint(),
            hashes.likeness(edited), hashes.likeness(next_hashes))


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next one.

    The first and the last row are also returned with their texts, since their neighbours are
    in other partitions.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in _NAMES[2:5]],
                        ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())])
    part, before = TaskContext.get().partitionId(), None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    none = (None,) * 6
    for records in batches:
        rows = []
        for doc_id, text in zip(records.column(0).to_pylist(), records.column(1).to_pylist()):
            now = (doc_id, text, PrefixHashes(_codes(text)))
            rows.append((doc_id, *none, part, "first", text) if before is None else (*_compared(*before, *now[1:]), part, None, None))
            before = now
        yield batch(rows)
    if before:
        yield batch([(before[0], *none, part, "last", before[1])])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in batches:
        rows = [_compared(r["doc_id"], r["text"], PrefixHashes(_codes(r["text"])), r["next_text"], PrefixHashes(_codes(r["next_text"])))
                for r in records.to_pylist()]
        yield pa.RecordBatch.from_pydict({n: [r[k] for r in rows] for k, n in enumerate(_NAMES)}, pa.schema(
            [("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in _NAMES[2:5]],
             ("near_edited", pa.float64()), ("near_next", pa.float64())]))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and say how alike they are.

    The edited copy has the last quarter of its characters replaced by as many from the start
    of the next document by ``doc_id`` (after the last comes the first).  ``near_edited`` and
    ``near_next`` are the shares of the longer text that lie in the common start and end.
    A null text counts as empty, and two empty texts are alike.  Rows that share a
    ``doc_id`` are taken in the order of their texts.  Only the columns named here are
    returned; an empty table gives an empty table.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    # Saved, so that both uses below see the same partition borders.
    rows = saved(ordered.mapInArrow(_along, f"{_RESULT}, part int, edge string, text string"))
    inside = rows.where("edge is null").select(*_NAMES)
    first = rows.where("edge = 'first'").select("part", F.col("text").alias("next_text"))
    # One row for each partition, and no texts, so one task may order them.
    order = Window.orderBy("part")
    following = first.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next_part"))
    last = (rows.where("edge = 'last'").select("doc_id", "text", "part").join(following, "part")
            .join(first.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "text", "next_text"))
    return inside.unionByName(last.mapInArrow(_across, _RESULT))
