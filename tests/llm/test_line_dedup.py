"""Frequent lines against a plain count."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from aurum.llm.line_dedup import deduplicated_lines, drop_frequent_lines
from aurum.llm.perfect_hash import build_index, probe_index

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows: list[tuple], min_docs: int) -> list[tuple]:
    held = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")})
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < min_docs]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_perfect_hash_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    counts = np.arange(1, len(keys) + 1)
    index = build_index(keys, counts)
    assert (probe_index(index, keys) == counts).all()
    assert not probe_index(index, keys + np.uint64(1 << 63)).any()
    assert not probe_index(build_index(keys[:0], counts[:0]), keys).any()


def test_small_table_with_odd_rows(spark):
    # Made-up texts: shared footers in several spellings, blanks, nulls, repeated ids.
    rows = [(i, f"own line {i}\n  Shared FOOTER\t\n\nÉcole\n x") for i in range(4)]
    rows += [(4, None), (5, ""), (6, "shared footer"), (6, "shared footer\nshared footer\nécole"), (None, "a\r\nb")]
    rows += [(None, "école\r\nSHARED footer "), (8, "x " * 50_000 + "\nshared footer")]
    df = spark.createDataFrame([(*r, "k", "in", 7, 1) for r in rows],
                               "doc_id long, text string, frequent string, frequent_in string, digest int, n_lines int")
    out = drop_frequent_lines(df, 4).collect()
    assert {(r.frequent, r.frequent_in, r.digest) for r in out} == {("k", "in", 7)}
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out]
    assert sorted(got, key=str) == sorted(plain(rows, 4), key=str)
    assert drop_frequent_lines(df.limit(0)).count() == 0


def test_many_rows_without_id(spark):
    rows = [(None, f"own {i % 1500}\nfooter {i % 3}") for i in range(3000)]
    got = drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert sorted(r.text for r in got) == sorted(f"own {i % 1500}" for i in range(3000))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_whole_table(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = {(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, n, m, t in plain(rows, 10)}
    assert {tuple(r) for r in deduplicated_lines(spark, path).collect()} == want
    assert any(m for _, _, m, _ in want)
