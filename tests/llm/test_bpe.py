"""Byte-level BPE against the tokenizers library, and the round trip of whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aurum.llm.bpe import byte_bpe, decode_documents, encode_documents, encoded_documents
from aurum.llm.packing import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
# Made-up fragments that are hard to split: contractions, white space of all kinds, special tokens, marks.
PARTS = ["'", "s", "re", "ll", "d", "A", " ", "  ", "\n", "\t", " ", "　", "\x1c", "1", "½", "é", "字", "!", ".",
         "<|endoftext|>", "<|endof", "text|>", "\U0001F600", "́", "the", "ing", "ſ"]


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=30)), max_size=8))
def test_same_ids_as_the_library(texts):
    bpe = byte_bpe(PATH)
    for text, ids in zip(texts, bpe.encode(pa.array(texts, pa.string())), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(text)
        assert bpe.decode(ids) == text


def test_every_token_of_the_vocabulary():
    bpe = byte_bpe(PATH)
    texts = [x.decode() for x in bpe.token_ids if x.decode("utf-8", "ignore").encode() == x]
    assert len(texts) > 45_000
    for text, ids in zip(texts, bpe.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(text)


def test_odd_rows(spark):
    texts = [None, "", " ", "a", "a", "long" * 50_000, "word " * 50_000, "<|endoftext|>"]
    df = spark.createDataFrame([(None if i == 3 else i, x, 7) for i, x in enumerate(texts)], "doc_id long, text string, ids int")
    rows = decode_documents(encode_documents(df, PATH), PATH).collect()
    want = sorted((np.array(library_ids(x), "<u4").tobytes(), x or "") for x in texts)
    assert sorted((bytes(r.ids), r.text) for r in rows) == want
    assert encode_documents(df.limit(0), PATH).count() == 0
    assert decode_documents(spark.createDataFrame([(1, None)], "doc_id long, ids binary"), PATH).first().text == ""


def test_whole_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = encoded_documents(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library_ids(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
