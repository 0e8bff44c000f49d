"""Remove lines that repeat, nearly or exactly, anywhere in the corpus.

Lines are compared as sequences of normalised words.  A few edits leave a run of words intact,
and the longer the lines are for their edits, the longer the run.  So each line is described by
short word sequences, picked so that every such run holds one that both lines picked.  Lines
with a sequence in common are compared by edit similarity.  Of each connected group the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.llm.common import SPACES, brief_shuffles, packed, saved, unpacked, whole_text
from modelrank.llm.components import linked_components

#: White space within a line counts as one kind, and punctuation is left out.
_ALIKE = bytes.maketrans(b"\t\v\f\r", b"    ")
_PUNCTUATION = b";!?\"'()[]"
#: These stay before a digit, where they belong to a number, a date or a time.
_POINTS = np.isin(np.arange(256), list(b".,:"))
#: Words in a sequence, unless alike lines may only share shorter ones.
_SEQUENCE = 5
#: Characters described together, and bytes hashed at once.
_CHUNK = 500_000
#: Bytes of a sequence's hash that are sent.  Its range tells the highest bits.
_SENT = slice(1, 6)
#: Successive words that form a phrase, by which lines of large groups are paired.  Phrases of two
#: words would be common in any large corpus.
_PHRASE = 3
#: Counters for phrases, which share them by their hash.
_COUNTERS = 1 << 20
#: Rows in which a task sends its counters.
_COUNTER_ROWS = 16
#: Lines of a large group that are compared with as many others in one go.
_BLOCK = 4096
#: Pairs compared at once.
_PAIRS = 1_000_000
#: Up to this many lines with a sequence in common, comparing all pairs is cheapest.
_SMALL_GROUP = 8


def _mix(values: np.ndarray, factor: int) -> np.ndarray:
    """Spread 64-bit numbers, so that each bit depends on all bits of the number."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(factor)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


#: A random number for each byte of a word; none for white space.
_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64), 0x9E3779B97F4A7C15) * (np.arange(256) > 32)
#: Bytes that start a letter or digit in UTF-8.
_IS_LETTER = np.array([b >= 0xC0 or b < 128 and chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word of ``data``, given where the words start."""
    base = 0x2545F4914F6CDD1D
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    first = 0
    while first < len(starts):
        after = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
        part = data[starts[first]:ends[after - 1]]
        size = _CHUNK if len(part) <= _CHUNK else len(part)  # one very long word
        places = starts[first:after] - starts[first]
        sums = np.add.reduceat(_BYTE_VALUES[part] * _powers(base, size)[:len(part)], places)
        # Dividing by the power of the first byte leaves a hash that no longer depends on the place.
        hashes[first:after] = sums * _powers(pow(base, -1, 1 << 64), size)[places]
        first = after
    return hashes


def _describe(text: str, min_words: int, min_letters: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Number, hash and edit string (one letter per word) of the lines of a text.

    Lines with fewer than ``min_words`` words and ``min_letters`` letters and digits are left out.
    """
    data = np.frombuffer(text.lower().encode().translate(_ALIKE, _PUNCTUATION), np.uint8)
    points = np.flatnonzero(_POINTS[data])
    following = data[np.minimum(points + 1, len(data) - 1)]
    data = np.delete(data, points[(following < ord("0")) | (following > ord("9"))])
    inside = data > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(data) and inside[0]:
        starts = np.insert(starts, 0, 0)
    breaks = np.flatnonzero(data == 10)
    sizes = np.diff(np.searchsorted(starts, breaks), prepend=0, append=len(starts))
    letters = np.diff(np.append(0, np.cumsum(_IS_LETTER[data]))[np.append(breaks, len(data))], prepend=0)
    known = (sizes >= min_words) | (letters >= min_letters)
    numbers = np.flatnonzero(known)
    if not len(numbers):
        return numbers, np.empty(0, np.int64), []
    hashes = _word_hashes(data, starts)
    wanted = np.repeat(known, sizes)
    hashes, sizes = hashes[wanted], sizes[numbers]
    starts = np.cumsum(sizes) - sizes
    places = np.arange(len(hashes)) - np.repeat(starts, sizes)
    turned = _mix(hashes * (places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)), 0xFF51AFD7ED558CCD)
    letters = (0x80 + (_mix(hashes, 0xC4CEB9FE1A85EC53) >> np.uint64(40)) % np.uint64(0x700)).astype("<u2")  # two bytes in UTF-8
    letters = letters.tobytes().decode("utf-16-le")
    return numbers, np.add.reduceat(turned, starts).view(np.int64), [letters[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())]


_LINE = "doc_id long, line int, hash long, letters string"
_SKETCH = "id long, component long, n int, s0 long, s1 long, s2 long, s3 long"


def _lines(min_words: int, min_letters: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _LINE.split(", ")]

        def described(ids: list[int], texts: list[str]) -> pa.RecordBatch:
            numbers, hashes, letters = _describe("\n".join(texts), min_words, min_letters)
            lines = np.array([t.count("\n") + 1 for t in texts])
            first = np.cumsum(lines) - lines
            of = np.searchsorted(first, numbers, "right") - 1
            columns = [pa.array(np.array(ids, np.int64)[of]), pa.array((numbers - first[of]).astype(np.int32)), pa.array(hashes), pa.array(letters, pa.string())]
            return pa.RecordBatch.from_arrays(columns, names)

        for records in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(records.column(0).to_pylist(), records.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > _CHUNK:
                    yield described(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield described(ids, texts)
    return split


def _ends(strings: pa.Array) -> np.ndarray:
    """Where each string starts in the array's bytes, and where the last one ends."""
    return np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]


def _codes(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all edit strings as numbers of 11 bits, and how many each string has."""
    ends = _ends(letters)
    utf8 = np.frombuffer(letters.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, 2).astype(np.uint64)
    return (utf8[:, 0] & np.uint64(0x1F)) << np.uint64(6) | utf8[:, 1] & np.uint64(0x3F), np.diff(ends) // 2


def _always_shared(similarity: float, most: int) -> int:
    """The number of successive words, ``most`` at most, that any two alike but unequal lines share."""
    return min(most, int(np.ceil(similarity**2 / max(1 - similarity**2, 1e-9) - 1e-9)))


def _sequences(letters: pa.Array, similarity: float, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the picked word sequences, and the place in ``letters`` of each one's line.

    Of two alike lines the longer one, of ``n`` words, has at most ``(1 - similarity) * n``
    edits.  The other words form at most one run more than that, so one run has the length
    ``run`` below.  From any ``window`` successive sequences the one with the lowest hash is
    picked, hence also the lowest of the whole run, in both lines.
    """
    codes, sizes = _codes(letters)
    sequence = _always_shared(similarity, _SEQUENCE)
    run = np.ceil(similarity * sizes / ((1 - similarity) * sizes + 1) - 1e-9).astype(np.int64)
    # Shorter lines are only alike if they are equal.
    window = np.where((sizes >= min_words) & ((1 - similarity) * sizes >= similarity - 1e-9), run - sequence + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = len(codes) - sequence + 1
    if n < 1:
        return np.empty(0, np.int64), owner[:0]
    grams = codes[:n].copy()
    for i in range(1, sequence):
        grams = grams << np.uint64(11) | codes[i:i + n]
    # Zero, lower than any other, where a sequence would go on in the next line.
    hashes = (_mix(grams, 0x94D049BB133111EB) | np.uint64(1)) * (owner[:n] == owner[sequence - 1:])
    owner, widest = owner[:n], int(window.max())
    padded, owners = np.pad(hashes, widest), np.pad(owner, widest, constant_values=-1)
    lowest_of = np.ones(n, np.int64)
    for step in (-1, 1):
        still = np.ones(n, bool)
        for k in range(1, widest):
            at = slice(widest + step * k, widest + step * k + n)
            still &= (padded[at] >= hashes if step < 0 else padded[at] > hashes) & (owners[at] == owner)
            lowest_of += still
    picked = np.flatnonzero((hashes > 0) & (window[owner] > 0) & (lowest_of >= window[owner]))
    return hashes[picked].view(np.int64), owner[picked]


_PACK = "range int, keys binary, ids binary, words binary"


def _pack(ranges: int, describe: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
    """What ``describe`` picks from lines, with their hashes and lengths, one row for each range of picked hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batches:
            if not len(records):
                continue
            ids = records.column(0).to_numpy()
            first = np.sort(np.unique(ids, return_index=True)[1])
            ids, letters = ids[first], records.column(1).take(pa.array(first)).cast(pa.string())
            ends, at = _ends(letters), 0
            while at < len(ids):
                after = max(at + 1, int(np.searchsorted(ends, ends[at] + 2 * _CHUNK, "right")) - 1)
                keys, owner = describe(letters.slice(at, after - at))
                place = ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                # Lines of more words than the number can hold are taken as equally long.
                words = np.minimum(np.diff(ends[at:after + 1]) // 2, 0xFFFF).astype(np.uint16)[owner[order]]
                sent = keys.view(np.uint8).reshape(-1, 8)[order, _SENT]
                keys, lines, cuts = sent, ids[at:after][owner[order]], np.searchsorted(place[order], np.arange(ranges + 1)).tolist()
                used = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                columns = [pa.array([x[a:b].tobytes() for _, a, b in used], pa.binary()) for x in (keys, lines, words)]
                yield pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in used], pa.int32()), *columns], ["range", "keys", "ids", "words"])
                at = after
    return pack


def _ranges(df: DataFrame) -> int:
    """Into how many ranges picked hashes are dealt."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_several_lines(similarity: float):
    """Groups (``key``) of lines that share a sequence and have lengths that alike lines can have.

    The key depends on the lines alone, so several sequences of the same lines give one group.
    """
    def find(table: pa.Table) -> pa.Table:
        sent, ids, words = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("keys", np.uint8), ("ids", np.int64), ("words", np.uint16)))
        keys = np.zeros((len(ids), 8), np.uint8)
        keys[:, _SENT] = sent.reshape(len(ids), -1)
        keys = keys.view(np.int64).ravel()
        order = np.lexsort((ids, words, keys))
        keys, ids, words = keys[order], ids[order], words[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        keys, ids, words = keys[new], ids[new], words[new]
        # No line before such a gap in length can be alike to one after it.
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (words[:-1] < similarity * words[1:] - 1e-9)))
        sizes = np.diff(starts, append=len(ids))
        groups = np.repeat(np.add.reduceat(_mix(ids.view(np.uint64), 0x94D049BB133111EB), starts), sizes)
        several = np.repeat(sizes > 1, sizes)
        return pa.table({"key": groups[several].view(np.int64), "id": ids[several]})
    return find


def _phrases(letters: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` words as numbers, each one's counter and line, and the words per line."""
    codes, sizes = _codes(letters.cast(pa.string()))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = max(0, len(codes) - size + 1)
    phrases = codes[:n].copy()
    for i in range(1, size):
        phrases = phrases << np.uint64(11) | codes[i:i + n]
    inside = owner[:n] == owner[len(owner) - n:]
    phrases = phrases[inside]
    return phrases.astype(np.int64), (_mix(phrases, 0x94D049BB133111EB) % np.uint64(_COUNTERS)).astype(np.int64), owner[:n][inside], sizes


def _count_phrases(size: int):
    """Counts of all phrases in a task's lines, as rows of many counters each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for records in batches:
            counts += np.bincount(_phrases(records.column(0), size)[1], minlength=_COUNTERS)
        parts = [(i, part) for i, part in enumerate(np.split(np.minimum(counts, 0xFFFF).astype(np.uint16), _COUNTER_ROWS)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([x.tobytes() for _, x in parts], pa.binary())], ["part", "counts"])
    return count


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(_COUNTERS // _COUNTER_ROWS, np.uint32)
    for counts in table["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.uint16)
    return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each line, and 256 bits that tell which words it has an odd number of times.

    An edit changes two of the bits at most.
    """
    for records in batches:
        if not len(records):
            continue
        codes, sizes = _codes(records.column(2).cast(pa.string()))
        bit = _mix(codes, 0xFF51AFD7ED558CCD) % np.uint64(256)
        starts = np.cumsum(sizes) - sizes
        bits = [np.bitwise_xor.reduceat((bit >> np.uint64(6) == i) * (np.uint64(1) << (bit & np.uint64(63))), starts).view(np.int64) for i in range(4)]
        yield pa.RecordBatch.from_arrays([records.column(0), records.column(1), pa.array(sizes.astype(np.int32)), *map(pa.array, bits)],
                                         ["id", "component", "n", "s0", "s1", "s2", "s3"])


def _in_same_group(similarity: float):
    """Pairs of lines in the same group (``key``) whose lengths and sketches alike lines can have."""
    def find(table: pa.Table) -> pa.Table:
        key, n = table["key"].to_numpy(), table["n"].to_numpy()
        order = np.lexsort((n, key))
        key, n, ids, component = key[order], n[order], table["id"].to_numpy()[order], table["component"].to_numpy()[order]
        sketch = [table[name].to_numpy()[order] for name in ("s0", "s1", "s2", "s3")]
        group = np.cumsum(np.append(0, key[1:] != key[:-1]))
        # Sorted by length, the lines that one can be alike to directly follow it.
        longest = np.floor(n / similarity + 1e-9).astype(np.int64)
        width = int(longest.max()) + 1
        following = np.searchsorted(group * width + n, group * width + longest, "right") - np.arange(len(n)) - 1
        lines, line = np.unique(ids, return_inverse=True)
        until, first, found = np.cumsum(following), 0, np.empty(0, np.int64)
        while first < len(n):
            after = max(first + 1, int(np.searchsorted(until, until[first] - following[first] + _PAIRS, "right")))
            count = following[first:after]
            a = np.repeat(np.arange(first, after), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            open_ = component[a] != component[b]
            a, b = a[open_], b[open_]
            differ = sum(np.bitwise_count((x[a] ^ x[b]).view(np.uint64)).astype(np.int64) for x in sketch)
            near = differ <= 2 * np.floor((1 - similarity) * n[b] + 1e-9)
            a, b = line[a[near]], line[b[near]]
            found = np.union1d(found, np.minimum(a, b) * len(lines) + np.maximum(a, b))
            first = after
        return pa.table({"a": lines[found // len(lines)], "b": lines[found % len(lines)]})
    return find


def _pairs_by_sketch(members: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``items`` that share a group and have nearly the same words.

    A large group is cut into blocks, and different tasks compare each two of them.  Alike lines
    share many groups.  These mostly have the same lowest line, by which they are dealt to tasks,
    so that a pair is not listed for each group.
    """
    groups = members.groupBy("key").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"), F.min("id").alias("low"))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.col("other")
    blocks = [F.least(own, other), F.greatest(own, other)]
    cut = (members.join(groups, "key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("id", F.xxhash64("key", *blocks).alias("key"), F.pmod(F.xxhash64("low", *blocks), F.lit(_ranges(items))).alias("range")))
    sketches = items.select("id", "component", "letters").mapInArrow(_sketches, _SKETCH)
    return cut.join(sketches, "id").groupBy("range").applyInArrow(_in_same_group(similarity), "a long, b long").distinct()


def _pairs_by_rare_phrases(items: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines that can be alike, by the phrases rarest among them.

    An edit changes as many phrases as a phrase has words.  A line with ``d`` edits therefore has
    one of its ``size * d + 1`` rarest in common with the other.  One that repeats in a line counts
    as several.  Phrases that share a counter are taken as equally common, which only changes their
    order.  However many lines there are, ``_COUNTERS`` bounds the counts that every task is sent.
    Lines that have such a phrase in common are paired if their words are nearly the same.
    """
    size, ranges = _always_shared(similarity, _PHRASE), _ranges(items)
    items = saved(items.select("id", "component", "letters"))
    counted = (items.select("letters").mapInArrow(_count_phrases(size), "part int, counts binary")
               .groupBy("part").applyInArrow(_add_counts, "part int, counts binary").toArrow())
    counts = np.zeros((_COUNTER_ROWS, _COUNTERS // _COUNTER_ROWS), np.uint32)
    for part, sums in zip(counted["part"].to_pylist(), counted["counts"].to_pylist()):
        counts[part] = np.frombuffer(sums, np.uint32)
    shared = items.sparkSession.sparkContext.broadcast(counts.ravel())

    def rarest(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        phrase, counter, owner, sizes = _phrases(letters, size)
        met = shared.value[counter]
        order = np.lexsort((phrase, met, owner))
        phrase, met, owner = phrase[order], met[order], owner[order]
        places = np.arange(len(phrase))
        new_line = np.append(True, owner[1:] != owner[:-1])[:len(phrase)]
        new_phrase = new_line | np.append(True, phrase[1:] != phrase[:-1])[:len(phrase)]
        place = places - np.maximum.accumulate(places * new_line)
        again = places - np.maximum.accumulate(places * new_phrase)
        # The other line may be longer by the factor 1 / similarity.
        most = size * np.floor(sizes * (1 - similarity) / similarity + 1e-9) + 1
        rare = (place < most[owner]) & (met > 1)
        return _mix(phrase[rare].view(np.uint64) ^ again[rare].astype(np.uint64) << np.uint64(40), 0x94D049BB133111EB).view(np.int64), owner[rare]

    packs = items.select("id", "letters").mapInArrow(_pack(ranges, rarest), _PACK)
    members = saved(packs.groupBy("range").applyInArrow(_in_several_lines(similarity), "key long, id long").distinct())
    return _pairs_by_sketch(members, items, similarity)


def _repeated_lines(docs: DataFrame, text: str, min_words: int, similarity: float, min_letters: int) -> DataFrame:
    """The numbers of the lines to remove (``removed``) of each ``doc_id`` that has any."""
    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(text).alias("text"))
    lines = saved(keyed.mapInArrow(_lines(min_words, min_letters), _LINE))
    place = F.struct("doc_id", "line")
    distinct = saved(lines.groupBy(F.col("hash").alias("id")).agg(F.min(place).alias("first"), F.max(place).alias("last")))
    packs = lines.select("hash", "letters").mapInArrow(_pack(_ranges(docs), lambda letters: _sequences(letters, similarity, min_words)), _PACK)
    members = saved(packs.groupBy("range").applyInArrow(_in_several_lines(similarity), "key long, id long").distinct())
    shared = saved(members.groupBy("key").agg(F.count("*").alias("lines")))
    # A line with few edits shares more sequences with its copies, so it is compared with them first.
    weights = members.join(shared, "key").groupBy("id").agg(F.sum("lines").alias("weight"), F.collect_list("key").alias("keys"))
    members = saved(weights.select("id", "weight", F.explode("keys").alias("key")))
    # Only lines that share a sequence with another are compared.
    compared = saved(lines.select(F.col("hash").alias("id"), "letters").join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))

    def alike(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(compared.toDF("b", "letters_b"), "b").join(compared.toDF("a", "letters_a"), "a")
        most = f"int({1 - similarity:.6f} * greatest(length(letters_a), length(letters_b)) + 1e-9)"
        return joined.where(f"levenshtein(letters_a, letters_b, {most}) >= 0").select("a", "b")

    def open_pairs(items: DataFrame) -> DataFrame:
        """Pairs that share a sequence, and in large groups also a rare phrase, if their words are nearly the same."""
        items = items.join(shared, "key")
        small, large = items.where(f"lines <= {_SMALL_GROUP}"), items.where(f"lines > {_SMALL_GROUP}")

        def described(part: DataFrame) -> DataFrame:
            return part.select("id", "component").distinct().join(compared, "id")

        return _pairs_by_sketch(small.select("key", "id"), described(small), similarity).union(_pairs_by_rare_phrases(described(large), similarity)).distinct()

    groups = linked_components(members, alike, open_pairs)
    of = distinct.select("id", "first", "last").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Groups of one line that occurs once have nothing to remove.
    kept = of.groupBy("component").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept <> last")
    repeated = of.join(kept.select("component", "kept"), "component").select(F.col("id").alias("hash"), "kept")
    removed = (lines.select("doc_id", "line", "hash").join(repeated, "hash").where(place != F.col("kept"))
               .groupBy("doc_id").agg(F.collect_set("line").alias("removed")))
    return saved(removed)


def dedup_lines(docs: DataFrame, text: str = "text", min_words: int = 3, similarity: float = 0.9, min_letters: int = 4) -> DataFrame:
    """Remove every line that a document before it, or a line before it, already has.

    Two lines are alike when their edit distance in words is at most ``1 - similarity`` of
    the longer one; exact repeats always are.  Documents are taken in the order of
    ``doc_id``.  Case and punctuation make no difference, numbers do.  Lines under
    ``min_words`` words are removed only as exact repeats, and stay if they also have fewer than
    ``min_letters`` letters and digits.  Adds ``n_removed``, the number of lines removed.  A document may be left with an empty text.  Null texts and documents
    without ``doc_id`` stay as they are; rows that repeat a ``doc_id`` count as one document.
    """
    with brief_shuffles(docs.sparkSession):
        removed = _repeated_lines(docs, text, min_words, similarity, min_letters)
    rows = packed(docs, doc_id=F.col("doc_id").cast("long")).join(removed, "doc_id", "left").withColumn("text", F.col("row").getField(text))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    rows = rows.withColumn(text, F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    rows = rows.withColumn("n_removed", F.coalesce(F.size("removed"), F.lit(0)))
    return unpacked(rows, docs.columns, [text, "n_removed"]).select(*docs.columns, *["n_removed"] * ("n_removed" not in docs.columns))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines; those that had nothing else are left out."""
    rows = dedup_lines(docs).where(f"n_removed = 0 or text rlike '[^{SPACES}]'".replace("\\", "\\\\"))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
