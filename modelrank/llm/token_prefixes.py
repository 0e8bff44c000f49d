"""Exact token counts at every prefix of a text.

A prefix dynamic program finds, for each prefix of a word, the one last token that may
follow the tokens before it.  Its count is then one more than that of the shorter prefix.
The counts are stored as steps between neighbouring positions, so that truncation and budget
questions are answered later without encoding again.  A text's steps take one byte each, after a
first byte that says so; where one is too large for that, all of them take four.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.llm.bpe import MARKS, NO_MERGE, BytePairs
from modelrank.llm.common import PieceCache, packed, unpacked, whole_text

#: The published split pattern of vocabularies that mark word ends.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def normalised(text: str) -> str:
    """Composed, lower-cased letter by letter (a word-final sigma is not special)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PrefixCounter:
    """Counts tokens at all prefixes of texts, for a vocabulary that marks word ends."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        names = pairs.token_bytes()
        ends = {i for name, i in pairs.vocab.items() if name.endswith(pairs.suffix)}
        # All tokens that end at a position of a word, each with its id inside a word and at its end.
        forms: dict[bytes, list[int]] = {}
        for token in pairs.vocab.values():
            forms.setdefault(names[token], [-1, -1])[token in ends] = token
        self._tokens = ahocorasick.Automaton()
        for data, ids in forms.items():
            self._tokens.add_word(data.decode("latin-1"), (len(data), *ids))
        self._tokens.make_automaton()
        self._ends, self._names = ends, names
        # The merge that makes each token, and the two tokens that it joins.
        self._made: dict[int, tuple[int, int, int]] = {}
        for (left, right), merge in pairs.pairs.items():
            self._made.setdefault(merge & (1 << 24) - 1, (merge, left, right))
        self._split = regex.compile(WORD_PATTERN)
        self._fits = PieceCache(self._check, 250_000)
        self._words = PieceCache(self._word, 20_000)
        self._pieces = PieceCache(self._piece, 300_000)

    def steps(self, text: str) -> bytes:
        """For each character, by how much it changes the token count, after the size of a step."""
        pieces = text.split(" ")
        try:
            return b"\1" + b"\0".join(map(self._pieces.__getitem__, pieces))
        except OverflowError:  # many combining marks on one letter
            wide = array("i", self._steps(pieces[0]))
            for piece in pieces[1:]:
                wide.append(0)
                wide.extend(self._steps(piece))
            return b"\4" + wide.tobytes()

    def _symbols(self, token: int) -> list[int]:
        ids = [self.pairs.inner[b] for b in self._names[token]]
        if token in self._ends:
            ids[-1] = self.pairs.last[self._names[token][-1]]
        return ids

    def _check(self, key: int) -> bool:
        """Whether encoding the bytes of two neighbours gives just these two tokens.

        Both are taken apart again, the merge that came last first.  They stay apart if the tokens on
        either side of the border never had an earlier merge with each other.
        """
        left, right = (key >> 24) - 1, key & (1 << 24) - 1
        if left < 0:
            return self.pairs.merge_ids(self._symbols(right)) == [right]
        if not self._fits[right]:
            return False
        get, made, byte, before = self.pairs.pairs.get, self._made.get, (-1, -1, -1), NO_MERGE
        while get((left, right), NO_MERGE) >= before:
            of_left, of_right = made(left, byte), made(right, byte)
            if of_left[0] > of_right[0]:
                before, _, left = of_left
            elif of_right[0] >= 0:
                # Of equal merges the left one comes first, here the one across the border.
                before, right = of_right[0] + 1, of_right[1]
            else:
                return True
        return False

    def _word(self, word: str) -> list[int]:
        """Token count of every prefix of a word, each taken as a whole word.

        For each prefix inside a word, only one last token fits the tokens before it, whatever
        follows, so the results for shorter prefixes decide.
        """
        data, fits = word.encode(), self._fits
        last, count, whole = [-1] * (len(data) + 1), [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end, (size, inner, final) in self._tokens.iter(data.decode("latin-1")):
            end += 1
            start = end - size
            if start and last[start] < 0:
                continue
            before = last[start] + 1 << 24
            if final >= 0 and not whole[end] and fits[before | final]:
                whole[end] = count[start] + 1
            if inner >= 0 and last[end] < 0 and fits[before | inner]:
                last[end], count[end] = inner, count[start] + 1
        if len(data) == len(word):
            return whole[1:]
        return [whole[end] for end in accumulate(len(c.encode()) for c in word)]

    def _counts(self, text: str) -> list[int]:
        """Counts at the prefixes of a normalised text without added tokens."""
        out, total, at = [], 0, 0
        for m in self._split.finditer(text):
            out += [total] * (m.start() - at)
            word, at = m.group(), m.end()
            counts = self._words[word]
            if word in ("'re", "'ve", "'ll"):  # unfinished, these are two words
                counts = [counts[0], counts[0] + self._words[word[1]][0], counts[2]]
            out += [total + c for c in counts]
            total = out[-1]
        return out + [total] * (len(text) - at)

    def _piece(self, piece: str) -> bytes:
        # Most pieces are a word, or one with a capital letter or a mark at its end, which is a token of its own.
        if piece[-1:] in MARKS and piece[:-1].isalpha():
            return self._pieces[piece[:-1]] + b"\1"
        if piece.isascii() and piece.isalpha() and not piece.islower():
            return self._pieces[piece.lower()]
        return array("b", self._steps(piece)).tobytes()

    def _steps(self, piece: str) -> list[int]:
        if piece.isalpha() and len(word := normalised(piece)) == len(piece) and unicodedata.is_normalized("NFC", piece):
            counts = self._word(word)
            return [b - a for a, b in zip([0, *counts], counts)]
        out: list[int] = []
        base, plain = 0, ""  # tokens up to the last added token, and the text since then
        for part in self.pairs.parts(piece):
            counts = self._raw_counts(plain + part)[len(plain):]
            if part in self.pairs.added:  # until it is complete, an added token is ordinary text
                counts[-1] = (out[-1] - base if plain else 0) + 1
            out += [base + c for c in counts]
            plain = part
            if part in self.pairs.added:
                base, plain = out[-1], ""
        return [b - a for a, b in zip([0, *out], out)]

    def _raw_counts(self, part: str) -> list[int]:
        """Counts at the prefixes of the text as written.

        Where composing or lower-casing changes the number of characters, a prefix that ends
        inside such a group counts the whole group.
        """
        clean = normalised(part)
        counts = self._counts(clean)
        if len(clean) == len(part) and unicodedata.is_normalized("NFC", part):
            return counts
        groups: list[str] = []
        for char in part:
            if groups and (unicodedata.combining(char) or len(normalised(groups[-1] + char)) < len(normalised(groups[-1])) + len(normalised(char))):
                groups[-1] += char
            else:
                groups.append(char)
        out, end = [], 0
        for group in groups:
            end = min(end + len(normalised(group)), len(counts))
            out += [counts[end - 1]] * len(group)
        out[-1] = counts[-1]
        return out


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> PrefixCounter:
    """One counter for all tasks of a worker process, so that they share what it has learnt."""
    return PrefixCounter(BytePairs(tokenizer_json))


def add_prefix_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_steps``, the changes of the token count by character.

    The count of the first k characters is the sum of the first k steps.  It equals what the
    tokenizer's own library gives for that prefix without added special tokens.  A null or
    empty text has no steps and no tokens; an empty table gives an empty table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<token_steps: binary, n_tokens: long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for batch in batches:
            steps = [counter.steps(t) for t in batch.to_pylist()]
            totals = [int(_numbers(s).sum(dtype=np.int64)) for s in steps]
            yield pa.StructArray.from_arrays([pa.array(steps, pa.binary()), pa.array(totals, pa.int64())], ["token_steps", "n_tokens"])

    # The struct's name can't clash with a column of the input.
    rows = packed(docs, counted=count(whole_text(text)))
    return unpacked(rows.select("row", "counted.*"), docs.columns, ["token_steps", "n_tokens"])


def _numbers(steps: bytes) -> np.ndarray:
    return np.frombuffer(steps, f"<i{steps[0]}", offset=1)


def tokens_in_prefix(steps: str, n_chars: int | None = None):
    """Column: tokens in the first ``n_chars`` characters (all, by default), from the steps."""
    @F.arrow_udf("long")
    def total(column: pa.Array) -> pa.Array:
        return pa.array([None if s is None else int(_numbers(s)[:n_chars].sum(dtype=np.int64)) for s in column.to_pylist()], pa.int64())

    return total(steps)


def chars_within_budget(steps: str, budget: int):
    """Column: length of the longest prefix with at most ``budget`` tokens, from the steps."""
    @F.arrow_udf("long")
    def longest(column: pa.Array) -> pa.Array:
        out = []
        for s in column.to_pylist():
            if s is not None:
                fits = np.flatnonzero(np.cumsum(_numbers(s), dtype=np.int64) <= budget)
                s = int(fits[-1]) + 1 if len(fits) else 0
            out.append(s)
        return pa.array(out, pa.int64())

    return longest(steps)
