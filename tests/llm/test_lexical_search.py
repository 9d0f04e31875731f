"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from aurum.llm import lexical_search
from aurum.llm.lexical_search import documents_for_benchmark, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({x: x + 32 for x in range(65, 91)})


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain(docs: list[tuple], queries: list[tuple], k: int = 10) -> list[tuple]:
    docs = [(doc_id, counted(text)) for doc_id, text in docs]
    n_docs, length = sum(1 for _, x in docs if x), sum(x.total() for _, x in docs)
    held, out = Counter(t for _, x in docs for t in x), []
    for item_id, text in queries:
        found = []
        for doc_id, terms in docs:
            m = 25 + 75 * terms.total() * n_docs // max(length, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) *
                        (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t, n in counted(text).items() if t in terms)
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, x[2], -x[0]) for rank, x in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def test_odd_rows(spark, monkeypatch):
    docs = [(i, "same words here") for i in range(30, 0, -1)] + [(None, "same words here"), (None, None), (99, ""), (98, "!?"),
            (50, "Ñandú 12 ñandú"), (51, "rare"), (51, "rare"), (52, "rare " * 50_000), (53, "rare words " * 3)]
    queries = [(1, "same WORDS, words"), (1, "rare"), (2, None), (3, "unknown"), (None, "ñandú 12"), (4, "rare"), (4, "rare")]
    df = spark.createDataFrame([(*x, 5) for x in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*x, 5) for x in queries], "item_id long, text string, rank int")
    want = plain(docs, queries)
    assert sorted(map(tuple, ranked_search(df, asked).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    assert sorted(map(tuple, ranked_search(df.repartition(4), asked).collect()), key=str) == want
    assert ranked_search(df.limit(0), asked).count() == ranked_search(df, asked.limit(0)).count() == 0


def test_whole_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(i, "text").collect()]
                     for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, documents_for_benchmark(spark, path).collect()), key=str) == plain(docs, queries)
