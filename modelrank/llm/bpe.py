"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The words that occur most often in the corpus are compiled, together with their token
ids, into a minimal acyclic transducer: words share prefixes and suffixes, and the numbers
on the arcs of a word's path add up to its place in a packed table of ids.  Every executor
maps that file into memory.  Words outside the lexicon are merged exactly, so the lexicon
only saves time and never changes a result.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import struct
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrank.llm.common import PieceCache, packed, unpacked, whole_text

#: The published split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Common marks at the end of a word.  One alone is a word and a token of its own.
MARKS = frozenset(".,;:!?")
_ID_BITS = 24
#: Higher than the place of any merge.
NO_MERGE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BytePairs:
    """Vocabulary and merge rules of a tokenizer file (JSON, model type BPE)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, symbols = spec["model"], byte_symbols()
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.inner = [self.vocab[s] for s in symbols]
        self.last = [self.vocab[s + self.suffix] for s in symbols]
        self.pairs = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Joining two symbols keeps a word end only at the right.
            self.pairs[self.vocab[left], self.vocab[right]] = rank << _ID_BITS | self.vocab[left + right]
        self._bytes = {s: b for b, s in enumerate(symbols)}
        names = sorted(self.added, key=len, reverse=True)
        self._added_split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def token_bytes(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        plain = {i: bytes(self._bytes[c] for c in name.removesuffix(self.suffix)) for name, i in self.vocab.items()}
        return plain | {i: name.encode() for name, i in self.added.items()}

    def parts(self, text: str) -> list[str]:
        """``text`` cut around the added tokens that it spells out."""
        return [p for p in self._added_split.split(text) if p] if self._added_split else [text]

    def merger(self) -> Callable[[str], list[int]]:
        """The fastest exact way to merge the bytes of a word.

        Where ids follow the order of the merges, as they do in byte-level vocabularies, that is a
        compiled one that needs no list of merges.
        """
        made = [merge & (1 << _ID_BITS) - 1 for merge in self.pairs.values()]
        if self.suffix or made != sorted(made) or max(self.inner) > min(made, default=1 << _ID_BITS):
            return self.merge
        ranks = {data: i for i, data in self.token_bytes().items() if i not in self.added.values()}
        return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def merge(self, text: str) -> list[int]:
        """Token ids of one word: always the lowest-ranked merge first, leftmost on ties."""
        word = text.encode()
        ids = [self.inner[b] for b in word[:-1]]
        ids.append(self.last[word[-1]])
        return self.merge_ids(ids)

    def merge_ids(self, ids: list[int]) -> list[int]:
        if len(ids) > 200:
            return self._merge_long(ids)
        get = self.pairs.get
        keys = [get(p, NO_MERGE) for p in zip(ids, ids[1:])]
        while keys:
            key = min(keys)
            if key == NO_MERGE:
                break
            i = keys.index(key)
            ids[i] = key & (1 << _ID_BITS) - 1
            del ids[i + 1], keys[i]
            if i < len(keys):
                keys[i] = get((ids[i], ids[i + 1]), NO_MERGE)
            if i:
                keys[i - 1] = get((ids[i - 1], ids[i]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for very long words, with a heap and linked neighbours."""
        n, get = len(ids), self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(key, i) for i, p in enumerate(zip(ids, ids[1:])) if (key := get(p, NO_MERGE)) != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            key, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or get((ids[i], ids[j])) != key:
                continue
            ids[i], ids[j], after[i] = key & (1 << _ID_BITS) - 1, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (key := get((ids[a], ids[after[a]]), NO_MERGE)) != NO_MERGE:
                    heapq.heappush(heap, (key, a))
        return [x for x in ids if x >= 0]


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Compile words and their packed ids into a minimal acyclic transducer.

    Words are added in sorted order.  A state that can no longer change is replaced by an
    equal one when there is one, so suffixes are shared.  An arc carries the number of words
    that sort before those behind it.
    """
    root: list = [False, []]
    path, register, previous = [root], {}, b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            key = (node[0], tuple((label, id(child)) for label, child in node[1]))
            path[-1][1][-1] = (path[-1][1][-1][0], register.setdefault(key, node))

    words = sorted(entries)
    for word in words:
        shared = len(os.path.commonprefix((previous, word)))
        settle(shared)
        for label in word[shared:]:
            node = [False, []]
            path[-1][1].append((label, node))
            path.append(node)
        path[-1][0] = True
        previous = word
    settle(0)

    # A state is in the register after all states behind it.
    states = [*register.values(), root]
    number = {id(node): k for k, node in enumerate(states)}
    behind: dict[int, int] = {}
    first, labels, targets, outputs = array("I", [0]), bytearray(), array("I"), array("I")
    for node in states:
        count = int(node[0])
        for label, child in node[1]:
            labels.append(label)
            targets.append(number[id(child)])
            outputs.append(count)
            count += behind[id(child)]
        behind[id(node)] = count
        first.append(len(labels))
    starts = array("I", [0])
    for word in words:
        starts.append(starts[-1] + len(entries[word]))
    final = bytes(node[0] for node in states)
    sections = [bytes(x) for x in (first, targets, outputs, starts)] + [b"".join(entries[w] for w in words), final, bytes(labels)]
    return struct.pack("<7I", *map(len, sections)) + b"".join(sections)


class Lexicon:
    """A compiled lexicon file, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view, at, parts = memoryview(self._map), 28, []
        for size in struct.unpack("<7I", self._map[:28]):
            parts.append((at, at + size))
            at += size
        self.first, self.targets, self.outputs, self.starts = (view[a:b].cast("I") for a, b in parts[:4])
        self.ids, self.final = (view[a:b] for a, b in parts[4:6])
        self._labels = parts[6][0]

    def get(self, word: bytes) -> bytes | None:
        """The packed ids of ``word``, or None when it is not in the lexicon."""
        state, place = len(self.final) - 1, 0
        for i in range(len(word)):
            lo, hi = self.first[state] + self._labels, self.first[state + 1] + self._labels
            arc = self._map.find(word[i:i + 1], lo, hi) - self._labels
            if arc < 0:
                return None
            place += self.outputs[arc]
            state = self.targets[arc]
        return bytes(self.ids[self.starts[place]:self.starts[place + 1]]) if self.final[state] else None


class Encoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit integers)."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon | None = None):
        self.pairs, self.lexicon = pairs, lexicon
        self._split = regex.compile(WORD_PATTERN)
        self._bytes = pairs.token_bytes()
        merge = pairs.merger()
        self._words = PieceCache(lambda w: array("I", merge(w)).tobytes(), 20_000)
        self._pieces = PieceCache(self._after_space, 250_000)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        No token spans the border between a word and the space after it, so the text is cut
        there and each piece looked up.  A piece that ends in white space depends on what
        follows; a text with such a piece is split as a whole.
        """
        start, *rest = text.split(" ")
        try:
            return self._piece(start) + b"".join(map(self._pieces.__getitem__, rest))
        except TypeError:
            return self.exact(text)

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for."""
        return b"".join(map(self._bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")

    def exact(self, text: str) -> bytes:
        """Ids of a text by splitting and merging it word by word."""
        out = []
        for part in self.pairs.parts(text):
            if part in self.pairs.added:
                out.append(struct.pack("<I", self.pairs.added[part]))
            else:
                out.extend(map(self._words.__getitem__, self._split.findall(part)))
        return b"".join(out)

    def _after_space(self, piece: str) -> bytes | None:
        if piece[-1:] in MARKS and piece[:-1].isalpha():
            return self._pieces[piece[:-1]] + self._words[piece[-1]]
        return self._piece(" " + piece)

    def _piece(self, piece: str) -> bytes | None:
        if piece[-1:].isspace():
            return None
        found = self.lexicon.get(piece.encode()) if self.lexicon and piece else None
        return self.exact(piece) if found is None else found


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, lexicon: str | None) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share what it has met."""
    return Encoder(BytePairs(tokenizer_json), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)


def frequent_words(docs: DataFrame, size: int, text: str = "text") -> list[str]:
    """The ``size`` words (cut at spaces, with the space before them) that are most frequent.

    Every text is counted.  A task that has met many distinct words forgets its rarest ones,
    which can only misjudge words too rare to matter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # what an earlier task of this worker has left
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(value.split(" ")[1:])
                if len(seen) > 10 * size:
                    seen = Counter(dict(seen.most_common(2 * size)))
        top = [(w, n) for w, n in seen.most_common(size) if w and n > 1 and len(w) <= 64 and not w[-1].isspace()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    counted = docs.select(whole_text(text).alias("text")).mapInArrow(count, "word string, n long")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()
    return [" " + r.word for r in rows]


def _shared_lexicon(docs: DataFrame, pairs: BytePairs, words: list[str]) -> str | None:
    """Compile ``words`` and hand the file to all executors, later ones included."""
    encoder = Encoder(pairs)
    entries = {w.encode(): encoder.exact(w) for w in words}
    if not entries:
        return None
    name = f"lexicon-{uuid.uuid4().hex}"
    # Spark's own folder for such files, which it removes when the application ends.
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    with open(os.path.join(folder, name), "wb") as file:
        file.write(compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", lexicon_size: int = 50_000, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``n_tokens``.

    With ``decoded``, also ``decoded_text``, what the ids stand for: in the same pass over the texts.

    Ids equal those of the tokenizer's own library without added special tokens; strings
    that spell a special token in a text become that token.  A null or empty text has no
    tokens.  Repeated rows are encoded alike, and an empty table gives an empty table.
    ``lexicon_size`` is the number of words compiled into the transducer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    lexicon = _shared_lexicon(docs, BytePairs(spec), frequent_words(docs, lexicon_size, text))
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    kinds = {"token_ids": "binary", "n_tokens": "long"} | ({"decoded_text": "string"} if decoded else {})

    @F.arrow_udf("struct<" + ", ".join(f"{name}: {kind}" for name, kind in kinds.items()) + ">")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value, lexicon)
        for batch in batches:
            ids = [encoder.encode(t) for t in batch.to_pylist()]
            columns = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if decoded:
                columns.append(pa.array(map(encoder.decode, ids), pa.string()))
            yield pa.StructArray.from_arrays(columns, list(kinds))

    # The struct's name can't clash with a column of the input.
    rows = packed(docs, encoded=encode(whole_text(text)))
    return unpacked(rows.select("row", "encoded.*"), docs.columns, list(kinds))


def decoded_text(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> Column:
    """The text that packed ids stand for, special tokens spelt out; null for null ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value, None)
        for batch in batches:
            yield pa.array([None if x is None else encoder.decode(x) for x in batch.to_pylist()], pa.string())

    return decode(ids)


def decode_documents(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the text that packed ids stand for; null for null ids.

    Empty ids give an empty text, repeated rows are decoded alike, and a column of this name is replaced.
    """
    return docs.withColumn("decoded_text", decoded_text(docs, tokenizer_file, ids))
