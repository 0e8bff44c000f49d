"""Find secrets in texts: known formats, and strings that do not compress in their context.

A random key shares nothing with the words around it.  For each candidate near a word such
as "key", zstandard tells how many bytes it adds to its surroundings, with the corpus'
frequent words as dictionary.  Names and words add few bytes, random strings nearly as many
as they are long.  The lines of a long key follow each other directly, so their surroundings are
what stands before the first and after the last of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.llm.bpe import frequent_words
from modelrank.llm.common import whole_text

KINDS = ["assign", "access", "hex", "novel"]
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"key|secret|token|passw|passphrase|pwd|auth|bearer|credential|private|signature|certificate", re.IGNORECASE)
_WORD = re.compile(r"\w")
#: Characters on either side of a candidate, or of several in a row, that count as context.
CONTEXT = 200


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of the strings in known formats."""
    found = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


class NoveltyScanner:
    """Measures what candidates add to their compressed context."""

    def __init__(self, words: list[str], threshold: float):
        content = " ".join(words).encode()
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) > 8 else None
        self._zstd = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False)
        self.threshold = threshold

    def _size(self, text: str) -> int:
        return len(self._zstd.compress(text.encode()))

    def spans(self, text: str, known: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Incompressible strings near a sensitive word that no known format covers."""
        rows: list[list[tuple[int, int]]] = []
        for m in _CANDIDATE.finditer(text):
            if rows and not _WORD.search(text, rows[-1][-1][1], m.start()):
                rows[-1].append(m.span())
            else:
                rows.append([m.span()])
        found = []
        for row in rows:
            first, last = row[0][0], row[-1][1]
            low = max(0, first - CONTEXT)
            sensitive = [m.span() for m in _SENSITIVE.finditer(text, low, last + CONTEXT)]
            # A word inside the candidate itself does not count.
            near = [(a, b) for a, b in row if sensitive and (sensitive[0][0] < a or sensitive[-1][1] > b)
                    and not any(start < b and a < end for start, _, end in known)]
            if near:
                around = text[low:first] + text[last:last + CONTEXT]
                size = self._size(around)
                found += [(a, "novel", b) for a, b in near if self._size(around + text[a:b]) - size >= self.threshold * (b - a)]
        return found


def find_secrets(docs: DataFrame, text: str = "text", dictionary_words: int = 5000, threshold: float = 0.8) -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive, in characters) of each secret.

    They are ordered by start, then by kind as in ``KINDS``.  A span reported as ``novel``
    adds at least ``threshold`` bytes per character to its compressed context.  A null or
    empty text has none.
    """
    words = docs.sparkSession.sparkContext.broadcast([w for w in frequent_words(docs, dictionary_words, text) if len(w) > 4])
    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoveltyScanner(words.value, threshold)
        for batch in batches:
            out = []
            for value in batch.to_pylist():
                spans = known_spans(value)
                spans += scanner.spans(value, spans)
                spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
                out.append([{"kind": kind, "start": start, "end": end} for start, kind, end in spans])
            yield pa.array(out, schema)

    return docs.withColumn("secrets", scan(whole_text(text)))
