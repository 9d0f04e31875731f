"""Packing against whole-text tokenisation; the cutting plan against its lower bound."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from aurum.llm.packing import cutting_plan, pack_documents, packed_documents, tokenizer_path


def test_cutting_plan_places_all_and_wastes_little():
    rng = np.random.default_rng(1)
    for high in (3, 5000):
        demand = np.append(0, rng.integers(0, high, 64))
        plan = cutting_plan(demand)
        assert (sum(count * pattern for count, pattern in plan) == demand).all()
        assert all((pattern * np.arange(65)).sum() <= 64 for _, pattern in plan)
        least = (demand * np.arange(65)).sum() / 64
        assert sum(count for count, _ in plan) <= 1.02 * least + 3
    assert cutting_plan(np.zeros(65, np.int64)) == []


def check(texts: dict, rows: list) -> float:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
    return sum(r.length for r in rows) / (4096 * len(sequences))


def test_odd_rows(spark):
    # Made-up texts: contractions, special strings, capitals, marks, rare white space and letters.
    texts = dict(enumerate([None, "", " ", "It's, we'll. A.B, ,, ,a .", "<|endoftext|> <|ENDOFTEXT|>, x<|startoftext|>.",
                            "ÉCOLE, İi ΣΑΣ. é, ́ x", "tab\tand\x1cfs nbsp\r\n12,5. ½.", "long " * 50_000]))
    df = spark.createDataFrame([(k, v, 3) for k, v in texts.items()], "doc_id long, text string, size int")
    check(texts, pack_documents(df, tokenizer_path()).collect())
    ids = pack_documents(df, tokenizer_path(), keep_ids=True).collect()
    assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 for r in ids)
    assert pack_documents(df.limit(0), tokenizer_path()).count() == 0


def test_whole_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert check(texts, packed_documents(spark, path).collect()) > 0.95


def test_short_texts_fill_their_sequences(spark):
    for words in (7, 19, 32):
        df = spark.range(6000).selectExpr("id AS doc_id", f"repeat('the ', {words}) AS text")
        rows = pack_documents(df, tokenizer_path()).collect()
        assert {r.length for r in rows} == {words + 1} and len(rows) == 6000
        assert sum(r.length for r in rows) > 0.95 * 4096 * len({r.sequence_id for r in rows})
