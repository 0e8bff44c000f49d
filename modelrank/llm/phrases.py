"""Mine phrases: word sequences that occur together more often than their parts suggest.

Every place where a word starts is a pointer to the suffix that begins there.  Suffixes are cut
where their words stop forming frequent pairs, merged where they are equal, and sent to one task
for each range of leading words.  There a multikey three-way quicksort arranges them word by word.
The suffixes equal to the pivot in all words so far are the occurrences of a phrase, so the size
of that part is its count.  Parts that hold too few suffixes are abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import saved, whole_text
from modelrank.llm.words import byte_values, mix, word_hashes

#: Most words in a phrase.
LONGEST = 5
#: Bytes of text looked at together.
_BLOCK = 12_000_000
_END, _SPACE = 10, 32
#: A-Z become lower case, what ends a piece becomes a line break, and a tab a space.
_ALIKE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_VALUES = byte_values(b"\n ")


class _Words:
    """The words of some texts: a code for each, and whether the next one belongs to the same piece.

    The same word has another code in another language.
    """

    def __init__(self, texts: list[str], langs: list[str]):
        parts = [t.encode().translate(_ALIKE) for t in texts]
        self.data = b"\n".join(parts)
        data = np.frombuffer(self.data, np.uint8)
        inside = (data != _END) & (data != _SPACE)
        self.starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
        self.ends = np.flatnonzero(inside & np.append(~inside[1:], True)) + 1
        ended = np.flatnonzero(data == _END)
        names, of_text = np.unique(np.array(langs, object), return_inverse=True)
        self.names = names.tolist()
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.names], np.uint64)
        first = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        self.lang = of_text[np.searchsorted(first, self.starts, "right") - 1]
        self.codes = mix(word_hashes(data, self.starts, _VALUES) + seeds[self.lang]) | np.uint64(1)
        piece = np.searchsorted(ended, self.starts)
        self.joined = piece[1:] == piece[:-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for records in batches:
        texts, langs, size = [], [], 0
        for text, lang in zip(records.column(0).to_pylist(), records.column(1).to_pylist()):
            texts.append(text)
            langs.append(lang)
            size += len(text)
            if size > _BLOCK:
                yield _Words(texts, langs)
                texts, langs, size = [], [], 0
        if texts:
            yield _Words(texts, langs)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _blocks(batches):
        codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
        names = [words.data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        langs = [words.names[i] for i in words.lang[first].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(n)],
                                         ["code", "lang", "word", "n"])


class HashFilter:
    """A bit for each hash range that may hold something frequent; of a fixed size."""

    def __init__(self, bits: dict[int, bytes], log_size: int, ranges: int):
        self.shift, width = np.uint64(64 - log_size), (1 << log_size) // ranges
        self.bits = np.zeros((1 << log_size) // 8, np.uint8)
        for r, part in bits.items():
            self.bits[r * width // 8:(r + 1) * width // 8] = np.frombuffer(part, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _filter(packs: DataFrame, least: int, log_size: int, ranges: int) -> HashFilter:
    """The hash ranges in which counts add up to ``least``, from rows of packed places and counts."""
    width = (1 << log_size) // ranges

    def add(table: pa.Table) -> pa.Table:
        places, n = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint32) for name in ("places", "n"))
        total = np.bincount(places, n, width)
        return pa.table({"range": table["range"].slice(0, 1), "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    rows = packs.groupBy("range").applyInArrow(add, "range int, bits binary").collect()
    return HashFilter({r["range"]: bytes(r["bits"]) for r in rows}, log_size, ranges)


def _packed_counts(hashes: np.ndarray, counts: np.ndarray | None, log_size: int, ranges: int) -> pa.RecordBatch:
    """How often each hash range of the filter occurs, in a row for each part of the filter."""
    places = hashes >> np.uint64(64 - log_size)
    if counts is None:
        places, counts = np.unique(places, return_counts=True)
    else:
        order = np.argsort(places)
        places, counts = places[order], counts[order]
    width = (1 << log_size) // ranges
    cuts = np.searchsorted(places, np.arange(ranges + 1) * width).tolist()
    used = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in used], pa.int32()),
                                       pa.array([(places[a:b] - np.uint64(r * width)).astype(np.uint32).tobytes() for r, a, b in used], pa.binary()),
                                       pa.array([np.minimum(counts[a:b], 2**32 - 1).astype(np.uint32).tobytes() for r, a, b in used], pa.binary())], ["range", "places", "n"])


def _pairs(codes: np.ndarray) -> np.ndarray:
    return mix(codes[:-1] * np.uint64(3) + mix(codes[1:]))


def _suffixes(words: _Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes, padded with zeros, and how often each occurs.

    ``frequent`` says which words form a frequent pair with the next one.  A pair's own occurrences
    are counted in a suffix of just two words.  Longer ones then need not meet in the same task.
    """
    at = np.flatnonzero(frequent)
    rows = np.zeros((len(at), LONGEST), np.uint64)
    rows[:, 0], rows[:, 1] = words.codes[at], words.codes[at + 1]
    going = np.ones(len(at), bool)
    follows = np.append(frequent, np.zeros(LONGEST, bool))
    codes = np.append(words.codes, np.zeros(LONGEST, np.uint64))
    for k in range(2, LONGEST):
        going &= follows[at + k - 1]
        rows[:, k] = codes[at + k] * going
    pairs = rows.copy()
    pairs[:, 2:] = 0
    rows = np.concatenate([pairs, rows[rows[:, 2] > 0]])
    name = rows[:, 0].copy()
    for k in range(1, LONGEST):
        name = mix(name) + rows[:, k]
    rows = rows[np.argsort(name)]
    # Suffixes of equal names are only merged if their words are equal.
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))[:len(rows)]
    return rows[new], np.diff(new, append=len(rows))


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Row, number of words and count of each phrase that begins ``least`` suffixes or more.

    A multikey three-way quicksort: suffixes are parted by one word into lower, equal and higher
    ones, and only the equal ones go on with the next word.
    """
    open_parts = [(np.arange(len(suffixes)), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if counts[rows].sum() < least:
            continue
        words = suffixes[rows, depth]
        pivot = words[len(words) // 2]
        open_parts += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        total = int(counts[equal].sum())
        if total < least:
            continue
        if depth >= 2:
            if pivot:
                yield int(equal[0]), depth + 1, total
            elif depth == 2:
                yield int(equal[0]), 2, total
        if pivot and depth + 1 < suffixes.shape[1]:
            open_parts.append((equal, depth + 1))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100,
                     filter_size: int = 27) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count all frequent phrases of 2 to ``LONGEST`` words.

    Returns the phrases (``codes`` of their words, ``n``), the frequent words (``code``, ``lang``,
    ``word``, ``n``) and the number of words of each language (``lang``, ``n``).  Filters of
    2^``filter_size`` bits, whatever the size of the corpus, keep out most of what is rare; what
    passes them by chance is found out by the exact counts.
    """
    ranges = 64
    texts = docs.select(whole_text(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counted = saved(texts.mapInArrow(_count_words, "code long, lang string, word string, n long").groupBy("lang", "word")
                    .agg(F.min("code").alias("code"), F.sum("n").alias("n")))
    words = counted.where(F.col("n") >= least)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batches:
            yield _packed_counts(records.column(0).to_numpy().view(np.uint64), records.column(1).to_numpy(), filter_size, ranges)

    packs = "range int, places binary, n binary"
    context = docs.sparkSession.sparkContext
    frequent_words = context.broadcast(_filter(words.select("code", "n").mapInArrow(known, packs), least, filter_size, ranges))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            fine = frequent_words.value(block.codes)
            yield _packed_counts(_pairs(block.codes)[fine[1:] & fine[:-1] & block.joined], None, filter_size, ranges)

    frequent_pairs = context.broadcast(_filter(texts.mapInArrow(count_pairs, packs), least, filter_size, ranges))
    routes = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            fine = frequent_words.value(block.codes)
            suffixes, n = _suffixes(block, fine[1:] & fine[:-1] & block.joined & frequent_pairs.value(_pairs(block.codes)))
            to = (mix(mix(mix(suffixes[:, 0]) + suffixes[:, 1]) + suffixes[:, 2]) % np.uint64(routes)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(routes + 1)).tolist()
            used = [(r, order[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in used], pa.int32()), pa.array([suffixes[x].tobytes() for _, x in used], pa.binary()),
                                              pa.array([n[x].astype(np.int64).tobytes() for _, x in used], pa.binary())], ["route", "suffixes", "n"])

    def sort(table: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(b"".join(table["suffixes"].to_pylist()), np.uint64).reshape(-1, LONGEST)
        found = list(frequent_prefixes(suffixes, np.frombuffer(b"".join(table["n"].to_pylist()), np.int64), least))
        return pa.table({"codes": pa.array([suffixes[row, :size].view(np.int64) for row, size, _ in found], pa.list_(pa.int64())),
                         "n": pa.array([n for *_, n in found], pa.int64())})

    phrases = texts.mapInArrow(route, "route int, suffixes binary, n binary").groupBy("route").applyInArrow(sort, "codes array<long>, n long")
    return saved(phrases), words, totals


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 100, text: str = "text", lang: str = "lang", filter_size: int = 27) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than expected.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and those into words at spaces and
    tabs; A-Z count as lower case.  A phrase has 2 to 5 words and occurs ``least`` times or more.
    Cut in two, its parts occur ``l`` and ``r`` times; its score is floor(1000 * a * n / (l * r))
    for ``a`` occurrences among ``n`` words, for the cut that gives the lowest.  A phrase that
    always stands inside a longer one is left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.  A null text has no words and a null language is ``und``.
    Repeated rows count each time, an empty table gives an empty one, and other columns play no part.
    """
    phrases, words, totals = frequent_phrases(docs, text, lang, least, filter_size)
    size = F.size("codes")

    # The same count in a longer phrase means that this one never stands alone.
    inner = F.expr("explode(flatten(transform(sequence(2, size(codes) - 1), k -> transform(sequence(1, size(codes) - k + 1), i -> slice(codes, i, k)))))")
    within = phrases.where(size > 2).select(inner.alias("codes"), "n").groupBy("codes").agg(F.max("n").alias("longer"))
    own = phrases.join(within, "codes", "left").where("longer is null or longer < n").select("codes", F.col("n").alias("a"))

    counts = phrases.union(words.select(F.array("code"), "n"))
    cuts = own.select("codes", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("slice(codes, 1, cut)"), "rest": F.expr("slice(codes, cut + 1, size(codes) - cut)")})
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest").select("codes", "a", "cut", "l", "r")

    spelt = own.select("codes", F.posexplode("codes").alias("place", "code")).join(words.select("code", "lang", "word"), "code")
    spelt = spelt.groupBy("codes").agg(F.first("lang").alias("lang"), F.expr("array_join(transform(sort_array(collect_list(struct(place, word))), x -> x.word), ' ')").alias("phrase"))

    exact = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.join(spelt, "codes").join(totals, "lang").withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
