"""Source divergence against exact arithmetic with Python's integers."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from aurum.llm import source_audit
from aurum.llm.source_audit import documents_by_source, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({x: x + 32 for x in range(65, 91)})


def plain(rows: list[tuple], min_docs: int, top: int) -> set:
    times, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        times[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, held in docs.items():
        kept = sorted(x for x, n in held.items() if n >= min_docs)
        sources = sorted(s for a, s in times if a == lang)

        def shares(count):
            total = sum(count[x] for x in kept) + 5 * len(kept)
            return [1 + 10**9 * (count[x] + 5) // total for x in kept]

        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        own = {s: shares(times[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(own[s], own[x])), x.encode()) for x in sources if x != s]
            terms = [(q - p, x.encode()) for x, p, q in zip(kept, own[s], whole) if p > q and times[lang, s][x]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, x.decode(), -value, rank) for rank, (value, x) in enumerate(found, 1)}
    return out


def test_odd_rows(spark, monkeypatch):
    rows = [("Wind wind, rain.", "en", "a"), ("wind Ñandú ñandú", "en", "b"), ("rain rain rain", "en", "c"), ("sun wind", "en", "c"),
            (None, "en", "d"), ("", None, None), ("sun", None, "x"), ("12 _", "fr", "a"), ("", "fr", "b"), ("wind " * 50_000, "en", "a")] * 2
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, term string")
    want = plain(rows, 3, 2)
    assert {tuple(r) for r in source_divergence(df, 3, 2).collect()} == want
    monkeypatch.setattr(source_audit, "PAIR_CELLS", 6)  # few sources at a time
    assert {tuple(r) for r in source_divergence(df.repartition(3), 3, 2).collect()} == want
    assert source_divergence(df.limit(0)).count() == 0


def test_whole_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("text", "lang", "source").collect()]
    found = documents_by_source(spark, path).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, 30, 50)
