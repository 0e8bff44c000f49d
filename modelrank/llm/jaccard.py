"""Join of documents whose sets of word n-grams are similar, by PartEnum signatures.

Two sets with a Jaccard similarity of at least 3/4 differ in a bounded number ``k`` of
shingles.  If the domain of shingles is cut into more than ``k`` parts, the sets agree on at
least one part, so its content serves as a signature.  The bound depends on the size, so
signatures are made for bands of sizes.

Most documents resemble no other.  They are found first, exactly: at least 3/4 of a linked
document's shingles also occur in another document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import PieceCache, saved, whole_text
from modelrank.llm.components import linked_components

WORDS = 5


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


class Shingler:
    """Turns a text into the sorted hashes of its distinct shingles."""

    def __init__(self) -> None:
        self._words = PieceCache(_hash)

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()  # of bytes: only A-Z and ASCII white space count
        if len(words) < WORDS:
            return np.array([_hash(b" ".join(words))] if words else [], np.uint64)
        codes = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        n = len(words) - WORDS + 1
        total = codes[:n].copy()
        for i in range(1, WORDS):
            total = _mix(total) + codes[i:i + n]
        return np.unique(_mix(total))


_PACKED = pa.schema([("batch", pa.string()), ("range", pa.int32()), ("hashes", pa.binary()), ("owned", pa.binary()), ("common", pa.binary()),
                     ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("known", pa.list_(pa.int64())), ("digests", pa.list_(pa.string()))])
_FOUND = pa.schema([("batch", pa.string()), ("places", pa.list_(pa.int32())), ("found", pa.list_(pa.int64())),
                    *[_PACKED.field(name) for name in ("ids", "sizes", "known", "digests")]])


def _packed_bits(hashes: np.ndarray) -> bytes:
    """The low 24 bits of each hash."""
    return hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _pack(ranges: int):
    """Shingle hashes of up to 4096 documents at a time, one row for each range of hashes.

    A row holds 24 bits of every hash, document by document, and how many each document has.
    Equal bits of different shingles only let a document pass, which is found out later.  A
    shingle that several of the documents have is listed once as common, so a frequent one
    costs as many entries as there are batches.  A last row describes the documents.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, number = Shingler(), 0
        for records in batches:
            for at in range(0, len(records), 4096):
                part = records.slice(at, 4096)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                sizes = [len(x) for x in sets]
                hashes = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(hashes, kind="stable")
                same = hashes[order][1:] == hashes[order][:-1]
                several = np.zeros(len(hashes), bool)
                several[order[1:][same]] = several[order[:-1][same]] = True
                common = np.unique(hashes[several])
                alone, owners = hashes[~several], owner[~several]
                place = lambda x: ((x >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(place(alone), kind="stable")
                alone, owners = alone[order], owners[order]
                cuts = np.searchsorted(place(alone), np.arange(ranges + 1))
                common_cuts = np.searchsorted(place(common), np.arange(ranges + 1))
                # The same name if a lost executor's task runs again.
                name, number = f"{TaskContext.get().partitionId()}-{number}", number + 1
                rows = [{"batch": name, "range": r, "hashes": _packed_bits(alone[a:b]), "common": _packed_bits(common[c:d]),
                         "owned": np.bincount(owners[a:b], minlength=len(sets)).astype(np.uint32).tobytes()}
                        for r, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], common_cuts, common_cuts[1:])) if b > a or d > c]
                rows.append({"batch": name, "range": -1 - number % ranges, "ids": part.column(0).to_pylist(), "sizes": sizes,
                             "known": np.bincount(owner[several], minlength=len(sets)).tolist(),
                             "digests": [hashlib.blake2b(x.tobytes(), digest_size=16).hexdigest() for x in sets]})
                yield pa.RecordBatch.from_pylist(rows, _PACKED)
    return pack


def _count_shared(table: pa.Table) -> pa.Table:
    """For each document of each batch, how many of its shingles another batch has too."""
    rows = table.to_pylist()
    if rows[0]["range"] < 0:
        return pa.Table.from_pylist([{k: r.get(k) for k in _FOUND.names} for r in rows], _FOUND)
    blocks = [np.frombuffer(r[name], np.uint8).reshape(-1, 3) for name in ("hashes", "common") for r in rows]
    bits = np.concatenate(blocks).astype(np.uint32) @ np.array([1, 1 << 8, 1 << 16], np.uint32)
    shared = (np.bincount(bits, minlength=1 << 24) > 1)[bits] if len(bits) > 1 << 20 else np.isin(bits, _repeated(bits))
    out, at = [], 0
    for r in rows:
        owner = np.repeat(np.arange(len(r["owned"]) // 4), np.frombuffer(r["owned"], np.uint32))
        places, found = np.unique(owner[shared[at:at + len(owner)]], return_counts=True)
        at += len(owner)
        out.append({"batch": r["batch"], "places": places.tolist(), "found": found.tolist()})
    return pa.Table.from_pylist(out, _FOUND)


def _repeated(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _find_shared(docs: DataFrame) -> DataFrame:
    """For each document the size and digest of its set, and how much of it others may have."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = "ids array<long>, sizes array<long>, known array<long>, digests array<string>"
    packs = docs.mapInArrow(_pack(ranges), f"batch string, range int, hashes binary, owned binary, common binary, {kinds}")
    rows = saved(packs.groupBy("range").applyInArrow(_count_shared, f"batch string, places array<int>, found array<long>, {kinds}"))
    found = (rows.where("places is not null").select("batch", F.explode(F.arrays_zip("places", "found")).alias("x"))
             .groupBy("batch", F.col("x.places").alias("place")).agg(F.sum("x.found").alias("found")))
    own = rows.where("ids is not null").select("batch", F.posexplode(F.arrays_zip("ids", "sizes", "known", "digests")).alias("place", "x"))
    return own.join(found, ["batch", "place"], "left").select(
        F.col("x.ids").alias("doc_id"), F.col("x.sizes").alias("n_shingles"), F.col("x.digests").alias("digest"),
        (F.col("x.known") + F.coalesce("found", F.lit(0))).alias("n_shared"))


def band_edges(size: int) -> list[int]:
    """Lower ends of the size bands up to one beyond ``size``; each band spans a third."""
    edges = [1]
    while edges[-1] <= size:
        edges.append(edges[-1] * 4 // 3 + 1)
    return edges


def signatures(hashes: np.ndarray) -> np.ndarray:
    """Signatures of a set, given its sorted hashes; similar sets have one in common.

    For a pair, the band of the smaller set counts, so a set also takes part in the band of
    the smallest set that it can be similar to.  Of the parts of the domain, the fullest
    ``k + 1`` are used: sets that agree on all but ``k`` parts share one of them, as both
    rank them alike.
    """
    size, edges, out = len(hashes), band_edges(len(hashes)), []
    for band, (low, end) in enumerate(zip(edges, edges[1:])):
        if end <= -(-3 * size // 4):
            continue
        k = (end - 1) // 3
        parts = 3 * (k + 1) if end < 100 else (k + 1) * 5 // 4 + 1
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(part, minlength=parts)
        content = np.zeros(parts, np.uint64)
        content[count > 0] = np.add.reduceat(_mix(hashes), np.flatnonzero(np.append(True, part[1:] != part[:-1])))
        names = _mix(content + _mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        out.append(names[np.lexsort((names, -count))[:k + 1]])
    return np.concatenate(out)


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingler()
    for records in batches:
        for at in range(0, len(records), 1000):
            part = records.slice(at, 1000)
            sets = [shingles(t).view(np.int64) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def similar_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Number of shingles of each document and the component of similar documents it is in.

    A document's set holds its distinct 5-word shingles, A-Z in lower case; a text with fewer
    words is one shingle.  Documents link when their sets' Jaccard similarity is 0.75 or more.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable
    by links, for each row.  A null or blank text has no shingles and no links.  Rows that
    repeat a ``doc_id`` count as linked.  Other columns are not returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(text).alias("text"))
    counts = saved(_find_shared(docs))
    likely = counts.where("n_shingles > 0 and 4 * n_shared >= 3 * n_shingles and doc_id is not null")
    # Equal sets form a class, named after its smallest document.
    members_of = likely.groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = docs.join(members_of.select(F.col("id").alias("doc_id")).distinct(), "doc_id").select("doc_id", "text")
    classes = saved(first.mapInArrow(_with_shingles, "id long, shingles array<long>"))

    @F.arrow_udf("array<long>")
    def named(column: pa.Array) -> pa.Array:
        return pa.array([signatures(np.array(s, np.int64).view(np.uint64)).view(np.int64) for s in column.to_pylist()], pa.list_(pa.int64()))

    members = classes.select("id", F.explode(named("shingles")).alias("key"))

    def similar(pairs: DataFrame) -> DataFrame:
        side = lambda name: classes.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        joined = pairs.join(side("b"), "b").join(side("a"), "a").withColumn("both", both)
        return joined.where("100 * both >= 75 * (size(set_a) + size(set_b) - both)").select("a", "b")

    def open_pairs(items: DataFrame) -> DataFrame:
        """Pairs that can be similar, by their rarest shingles.

        With all shingles in one order, rarest first, two similar sets have one in common
        before either runs out of shingles that it may lack.  Edited copies of one text differ
        in rare shingles, so few of their pairs are left.
        """
        rows = items.select("id", "component").distinct().join(classes, "id").select(
            "id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
        known = rows.groupBy("shingle").agg(F.count("*").alias("sets"))
        place = F.row_number().over(Window.partitionBy("id").orderBy("sets", "shingle"))
        rows = rows.join(known, "shingle").withColumn("place", place).where("sets > 1 and place <= n - ceil(0.75 * n) + 1")
        rows = rows.select("shingle", "id", "component", "n", "place")
        least = F.ceil((F.col("n_a") + F.col("n_b")) * 3 / 7 - 1e-9)  # shingles that similar sets of these sizes share
        return (rows.toDF("shingle", "a", "of_a", "n_a", "place_a").join(rows.toDF("shingle", "b", "of_b", "n_b", "place_b"), "shingle")
                .where((F.col("of_a") < F.col("of_b")) & (F.col("place_a") <= F.col("n_a") - least + 1) & (F.col("place_b") <= F.col("n_b") - least + 1))
                .select("a", "b").distinct())

    found = linked_components(members, similar, open_pairs)
    named_classes = members_of.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    components = likely.select("doc_id", "digest").join(named_classes, "digest").groupBy("doc_id").agg(F.min("component").alias("component"))
    return counts.join(components, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each component."""
    found = similar_documents(docs, text)
    return docs.join(found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
