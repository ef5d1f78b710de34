"""Token files: exact round trips, and tokenizing chunk by chunk against tokenizing whole texts."""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linkrank.llm import token_files as T
from linkrank.llm import tokenizers_by_chunk
from linkrank.llm.tokenizers_by_chunk import SPACED_WORDS, WORDS, ChunkTokenizer, encode_chunks

#: Made up to try every kind of white space and sign.
ODD_TEXTS = [
    "", " ", "\n", "a", "Two  spaces \n\n new\nline\t\ttab ", "<|endoftext|>a <|endoftext|> b", "it's we'LL 'S don' t a' 's",
    "a\x1cb !\x1c!  x\x85y\x00", "　　x  y​ z﻿", "é ́x ΑΣ Σ ßİ", "1234 5,6 [x](y) ...", "Word, word's, WORD WORDʼs e\u0301, e, x² 3², ǅ! no-one's 'll",
    "word " * 30_000,
]


def word_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(("name", "pattern", "plain"), [("word_bpe_49k.json", WORDS, False), ("byte_bpe_50k.json", SPACED_WORDS, True)])
def test_chunks_get_the_ids_of_whole_texts(name, pattern, plain):
    tokenizer = ChunkTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), pattern, plain, lower=not plain)
    whole = [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in ODD_TEXTS]
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(ODD_TEXTS)] == whole


def test_a_long_list_of_texts_does_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(tokenizers_by_chunk, "REMEMBERED", 100)
    texts = [" ".join(f"{chr(97 + a)}{chr(97 + b)}{chr(97 + c)}" for c in range(10)) for a in range(20) for b in range(10)]
    tokenizer = ChunkTokenizer(word_path(), WORDS, lower=True)
    assert tokenizer.encode(texts) == [tokenizer.encode([text])[0] for text in texts]
    tokenizer.encode(texts)
    assert len(tokenizer.known) <= 110


@pytest.mark.parametrize("ids", [1, 2, 300, 49_000])
def test_coder_gives_back_every_block(ids):
    draw = np.random.default_rng(ids)
    blocks = [np.minimum(draw.geometric(0.01, size) - 1, ids - 1) for size in (1, 31, 32, 33, 16_384, 16_385, 70_000)]
    coder = T.Coder(T.scaled(np.bincount(np.concatenate(blocks), minlength=ids)))
    coded = coder.encode(blocks)
    for own, found in zip(blocks, coder.decode([(len(b), *c) for b, c in zip(blocks, coded, strict=True)]), strict=True):
        assert np.array_equal(own, found)


def test_frequencies_keep_rare_ids_and_add_up():
    found = T.scaled([10**12, 0, 1, 5])
    assert found.sum() == 1 << T.BITS and found[1] == 0 and min(found[2], found[3]) == 1


def test_files_give_back_all_documents_in_order(spark, scratch, monkeypatch):
    rows = [(7 * i % 1000 - 5, text) for i, text in enumerate(ODD_TEXTS * 20)] + [(None, "no id"), (3, None), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("own column")).repartition(5)
    T.write_texts(docs, partial(encode_chunks, path=word_path(), pattern=WORDS), scratch, end=2)
    found = sorted(T.read(spark, scratch).collect(), key=lambda r: r["start"])
    tokenizer = ChunkTokenizer(word_path(), WORDS)
    expected = [(i, tokenizer.encode([t or ""])[0] + b"\2\0\0\0") for i, t in rows]
    assert [(r["doc_id"], bytes(r["ids"])) for r in found] == sorted(expected, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    starts = np.cumsum([0, *(len(r["ids"]) // 4 for r in found)])
    assert [r["start"] for r in found] == starts[:-1].tolist()


def test_ids_take_half_the_room_while_they_are_sorted(spark, scratch):
    ids = [[], [1, 65_535], [5, 65_536, 7]]
    wide = [np.array(own, "<u4").tobytes() for own in ids]
    narrow = [T.narrowed(own) for own in wide]
    assert [len(own) for own in narrow] == [1, 5, 13] and [own.tolist() for own in T.widened(narrow)] == ids
    T.write(spark.createDataFrame(list(enumerate(wide)), "doc_id long, ids binary"), scratch)
    assert [bytes(r["ids"]) for r in T.read(spark, scratch).orderBy("doc_id").collect()] == wide


def test_words_of_latin_letters_get_the_ids_of_the_whole_tokenizer():
    for name, pattern, plain in (("word_bpe_49k.json", WORDS, False), ("byte_bpe_50k.json", SPACED_WORDS, True)):
        tokenizer = ChunkTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), pattern, plain, lower=not plain)
        letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
        words = [*letters, *(a + b for a in letters for b in "aZé"), "<|ENDOFTEXT|>", "<|EndOfText|>x"]
        words += [" " + word for word in words] if plain else []
        whole = [e.ids for e in tokenizer.tokenizer.encode_batch(words, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(words)] == whole
        assert len(tokenizer.known.letters) > 400  # they did take the short way


def test_a_damaged_block_is_an_error(spark, scratch):
    docs = spark.createDataFrame([(1, "some words"), (2, "and more")], "doc_id long, text string")
    T.write_texts(docs, partial(encode_chunks, path=word_path(), pattern=WORDS), f"{scratch}/whole")
    blocks = spark.read.parquet(f"{scratch}/whole/blocks").withColumn("crc32", F.lit(zlib.crc32(b"other")).cast("long"))
    blocks.write.parquet(f"{scratch}/spoilt/blocks")
    for table in ("frequencies", "parts"):
        spark.read.parquet(f"{scratch}/whole/{table}").write.parquet(f"{scratch}/spoilt/{table}")
    with pytest.raises(PythonException, match="damaged"):
        T.read(spark, f"{scratch}/spoilt").collect()


def test_an_empty_table_gives_empty_files(spark, scratch):
    T.write_texts(spark.createDataFrame([], "doc_id long, text string"), partial(encode_chunks, path=word_path(), pattern=WORDS), scratch, end=2)
    assert T.read(spark, scratch).count() == 0
