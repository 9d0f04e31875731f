"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from aurum.llm.ngram_join import near_duplicate_classes


def shingles(text: str | None) -> frozenset:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain(rows: list[tuple]) -> set[tuple]:
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i
    holders = defaultdict(list)
    for i, one in enumerate(sets):
        for x in one:
            holders[x].append(i)
    for a, b in {(a, b) for held in holders.values() for a in held for b in held if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            parent[top(b)] = top(a)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows)}


def test_edited_copies_and_odd_rows(spark):
    # Made-up word salad: families of edited copies, a shared passage, short and empty texts.
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rnd.choices(words, k=60))
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three", "É a b c d", "é a b c d", "a b c d e", "A b c d e"]
    for _ in range(25):
        base = rnd.choices(words, k=rnd.randint(6, 400))
        for _ in range(rnd.randint(1, 9)):
            copy = list(base)
            for _ in range(rnd.randint(0, len(copy) // 25)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy) + rnd.choice(["", " ", f" {passage}"]))
    texts.append("long " * 200_000)
    rows = list(zip(rnd.sample(range(10_000), len(texts)), texts))
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, node int")
    assert {tuple(r) for r in near_duplicate_classes(df).collect()} == plain(rows)
    assert near_duplicate_classes(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_whole_table(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_duplicate_classes(docs).collect()} == plain(rows)
