"""The registered corpus jobs on a small folder of made-up tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelrank.llm import queries

SPACES = r"\x20\x09-\x0D"
# Made up for the test, with odd rows: no text, blanks only, repeated lines and words, very short ones.
TEXTS = [None, "", " \n\t", "one # two | three", "same line\nsame line\nother\n\nsame line", "a b c a b c a b c", "日本語 テキスト\x0bé", "x\x1cy z",
         " ".join(f"word{i}" for i in range(80)), " ".join(["again and again"] * 30), "\n".join(f"item {i} of the list" for i in range(40)) + " <b> $5 & 10%"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 2}", len(t or "")) for i, t in enumerate(TEXTS * 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def signals(text: str | None) -> tuple:
    split = lambda t: re.findall(f"[^{SPACES}]+", t)
    words, lines = split(text or ""), [x for x in (text or "").split("\n") if split(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_signals_equal_brute_force(spark, folder):
    rows = queries.quality_verdicts(spark, folder).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: signals(t) for i, t in enumerate(TEXTS * 3)}
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_shards_hold_every_document_once(spark, folder):
    placed = queries.curve_shards(spark, folder).collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(r.doc_id for r in placed) == list(range(33)) and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 24
    for r in placed:
        data = (TEXTS[r.doc_id % len(TEXTS)] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_mix_takes_each_document_once_an_epoch(spark, folder):
    taken = queries.source_mix(spark, folder).collect()
    assert taken and max(Counter((r.doc_id, r.epoch) for r in taken).values()) == 1 and {r.epoch for r in taken} <= {0, 1}


def test_columns(spark, folder):
    types = lambda df: {k: v for k, v in df.dtypes}
    assert types(queries.curve_shards(spark, folder)).items() >= {"doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"}.items()
    assert types(queries.quality_verdicts(spark, folder)).items() >= {"n_words": "bigint", "word_chars": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean"}.items()
    assert types(queries.secret_spans(spark, folder).where(F.lit(True))).items() >= {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string"}.items()
