"""BPE encoding and prefix counts against the tokenizers library."""

import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelrank.llm.bpe import BytePairs, Lexicon, compile_lexicon, decode_documents, encode_documents
from modelrank.llm.common import tokenizer_path
from modelrank.llm.token_prefixes import PrefixCounter, _numbers, add_prefix_counts, chars_within_budget, tokens_in_prefix

BYTE_FILE, WORD_FILE = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
TEXTS = [None, "", " ", "the the the", "  two  spaces \n\n and\tlines \n", "don't we'll 're 'r ''ll", "x<|endoftext|> y <|endoftext",
         "ΣΑΣ été İx 日本語 ½", "a" * 3000, "word " * 2000, "the the the"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n_tokens int")


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    library = Tokenizer.from_file(BYTE_FILE)
    rows = decode_documents(encode_documents(docs, BYTE_FILE, lexicon_size=3), BYTE_FILE).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert array("I", row.token_ids).tolist() == library.encode(text, add_special_tokens=False).ids
        assert (row.decoded_text, row.n_tokens, row.row) == (text, len(row.token_ids) // 4, "kept")


def test_empty_table(docs):
    assert encode_documents(docs.limit(0), BYTE_FILE).count() == 0
    assert add_prefix_counts(docs.limit(0), WORD_FILE).count() == 0


def test_merging_words_in_both_ways():
    pairs = BytePairs(open(BYTE_FILE, encoding="utf-8").read())
    fast, rng = pairs.merger(), random.Random(2)
    assert fast != pairs.merge
    for _ in range(2000):
        word = "".join(rng.choices([*"aehnorst é日", "th", "tion", "ing"], k=rng.randrange(1, 12)))
        assert fast(word) == pairs.merge(word)
    words = BytePairs(open(WORD_FILE, encoding="utf-8").read())
    assert words.merger() == words.merge


def test_lexicon_finds_its_words_only():
    entries = {w: bytes([i, 0, 0, 0]) * i for i, w in enumerate([b"a", b"sing", b"singing", b"ring", b"ringing", b"zing"])}
    data = compile_lexicon(entries)
    assert len(data) < len(compile_lexicon(entries | {b"qwertyuiop": b""}))
    import tempfile
    with tempfile.NamedTemporaryFile() as file:
        file.write(data)
        file.flush()
        lexicon = Lexicon(file.name)
        assert {w: lexicon.get(w) for w in entries} == entries
        assert [lexicon.get(w) for w in (b"", b"sin", b"ringings", b"x")] == [None] * 4


def test_counts_at_every_prefix_equal_the_library():
    library = Tokenizer.from_file(WORD_FILE)
    counter = PrefixCounter(BytePairs(open(WORD_FILE, encoding="utf-8").read()))
    random.seed(5)
    words = ["".join(random.choices(["th", "in", "er", "on", "an", "re", "tion", "a", "e", "s", "th", "ou", "x"], k=8)) for _ in range(150)]
    pieces = [*"ab 'stre\n!.1é<|>Σ", "'ll", "<|endoftext|>", "  ", "th"]
    for text in ["".join(random.choices(pieces, k=12)) for _ in range(300)] + words + ["aaaaaaaaa", "hahahahaha", "ohohohohoh" * 3]:
        counts = np.cumsum(_numbers(counter.steps(text)), dtype=int).tolist()
        assert counts == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]


def test_budget_questions_from_stored_steps(docs):
    library = Tokenizer.from_file(WORD_FILE)
    counted = add_prefix_counts(docs, WORD_FILE)
    for row in counted.withColumns({"ten": tokens_in_prefix("token_steps", 10), "fits": chars_within_budget("token_steps", 5)}).collect():
        text = TEXTS[row.doc_id] or ""
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        assert (row.n_tokens, row.ten) == (count(text), count(text[:10]))
        assert count(text[:row.fits]) <= 5
        assert row.fits == len(text) or count(text[:row.fits + 1]) > 5
    assert counted.where(F.col("text").isNull()).first().n_tokens == 0


def test_many_combining_marks_on_one_letter(spark):
    library = Tokenizer.from_file(WORD_FILE)
    texts = ["one a" + "\u0301" * n + " and more" for n in (64, 1000)]
    rows = add_prefix_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), WORD_FILE)
    for row in rows.withColumn("three", tokens_in_prefix("token_steps", 3)).collect():
        assert (row.n_tokens, row.three) == (len(library.encode(texts[row.doc_id], add_special_tokens=False).ids), 1)
