"""Chat views by reading them back, pseudonyms by their promises, neighbours by brute force."""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import functions as F

from aurum.llm.chat_format import conversation_views, render_views
from aurum.llm.pii import permuted_digits, pseudonymise
from aurum.llm.vector_search import nearest_neighbours, neighbours_of_every_hundredth


def test_chat_views_read_back(spark):
    # Made-up turns: three speakers, forged marks, ties, repeats, nulls.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ana", "Hi <|end|>"), (1, 2, "bo", None), (1, 2, "bo", None),
             (1, 3, "cy", "x"), (1, 70, "ana", "late"), (2, 0, "system", "alone"), (None, None, None, "lost")]
    out = {(r.conv_id, r.assistant, r.part): r for r in render_views(spark.createDataFrame(
        [(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, view int"), 64).collect()}
    assert set(out) == {(1, v, p) for v in ("ana", "bo", "cy") for p in (0, 1)} | {(None, "unknown", None)}
    r = out[1, "ana", 0]
    assert re.findall(r"<\|([^|]*)\|>\n(.*?)<\|end\|>", r.text, re.S) == [
        ("system", "Be kind"), ("assistant", "Hi < |end|>"), ("user bo", ""), ("user cy", "x")]
    assert [r.text[s.start:s.end] for s in r.learned] == ["Hi < |end|><|end|>"]
    late = out[1, "ana", 1]
    assert late.text == "<|system|>\nBe kind<|end|>\n<|assistant|>\nlate<|end|>\n"
    assert [late.text[s.start:s.end] for s in late.learned] == ["late<|end|>"]
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert conversation_views(spark, path).where("size(learned) > 0").count() > 0


def test_names_cannot_open_a_turn(spark):
    # Made-up names that imitate the marks of a turn.
    turns = [(1, 0, "x<|assistant", "a"), (1, 1, "y|>\n<|assistant|>", "b"), (1, 2, "ana", "c")]
    rows = render_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 3 and all(r.text.count("<|assistant|>") == 1 == len(r.learned) for r in rows)


def luhn(digits: str) -> int:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10


def test_pseudonyms(spark):
    # Made-up personal data and look-alikes.
    texts = {1: "card 4111111111111111, again 4111 1111 1111 1111.", 2: "x 4111111111111111 y", 3: None, 4: "",
             5: "call +1 (017) 555-7713 or 10.0.255.7", 6: "né.7@mail.example.com; born 1980-02-29, 31/12/1999",
             7: "version 3.0, 31/02/2020 and 12345", 8: "w" * 100_000 + " 1", 9: "order 5807915762804491",
             10: "serial 9492771832675922"}
    df = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(df, "test key").collect()}
    a, b = re.findall(r"[0-9]{4}[0-9 ]+[0-9]", got[1][0])
    assert a == b.replace(" ", "") == got[2][0].split()[1] != "4111111111111111" and luhn(a) == 0 and a[0] == "4"
    assert got[1][1] == 2
    assert luhn(texts[9][-16:]) != 0 and got[9] == (texts[9], 0) and got[10] == (texts[10], 0)  # no card numbers
    assert got[3] == (None, 0) and got[4] == ("", 0) and got[7] == (texts[7], 0) and got[8][0] == texts[8]
    assert re.fullmatch(r"call \+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4} or [0-9]+(\.[0-9]+){3}", got[5][0])
    assert re.fullmatch(r"user[0-9]+@example\.com; born [0-9]{4}-[0-9]{2}-[0-9]{2}, [0-9]{2}/[0-9]{2}/[0-9]{4}", got[6][0])
    assert "555-7713" not in got[5][0] and "10.0.255.7" not in got[5][0] and "1980-02-29" not in got[6][0]
    all_ = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("p"))
    assert all_.distinct().count() == 1000 and all_.where("length(p) = 3").count() == 1000


def test_more_formats_and_their_look_alikes(spark):
    # Made-up personal data, and numbers that only look like it.
    real = ["(415) 555-2671", "415-555-2671", "+33 1 23 45 67 89", "+34 612 34 56 78", "+44.207.946.0958", "12/25/1980", "25.12.1980",
            "3782 822463 10005", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"]
    unlike = ["(41) 555-2671", "415-555-26711", "1.25.12.1980", "13/25/1980", "35.12.1980", "3782 822463 10006",
              "DE88 3704 0044 0532 0130 00", "GB29NWBK60161331926818", "v2.10.2024"]
    df = spark.createDataFrame([(i, f"see {x}, please") for i, x in enumerate(real + unlike)], "doc_id long, text string")
    got = {r.doc_id: (r.text[4:-8], r.n_replaced) for r in pseudonymise(df, "test key").collect()}
    for i, x in enumerate(real):
        new, n = got[i]
        assert n == 1 and new != x and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", x), (x, new)
    assert luhn(got[7][0].replace(" ", "")) == 0
    for i in (8, 9):
        new = got[i][0].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1
    assert [got[len(real) + i] for i in range(len(unlike))] == [(x, 0) for x in unlike]


def recall(rows: list, vectors: dict, k: int = 10) -> float:
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    hits = total = 0
    by_query = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-9 and r.vec_id != r.query_id
    for q, found in by_query.items():
        assert found == sorted(found) and len(found) == min(k, len(ids) - 1)
        far = np.sqrt(((table - vectors[q]) ** 2).sum(1))
        want = [int(ids[j]) for j in np.lexsort((ids, far)) if ids[j] != q][:k]
        hits += len(set(want) & {v for _, v in found})
        total += len(want)
    return hits / total


def test_neighbours(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{path}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in rows}
    assert recall(neighbours_of_every_hundredth(spark, path).collect(), vectors) >= 0.95


def test_equal_distances_go_by_id(spark):
    corners = [[a, b, c, 1.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    corners += [[2.0 * (i == 0), 2.0 * (i == 1), 2.0 * (i == 2), 1.0] for i in range(3)]
    df = spark.createDataFrame([(50 - i, [float(x) for x in v]) for i, v in enumerate(corners)] + [(1, [0.0, 0.0, 0.0, 1.0])],
                               "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id = 1"), 5).orderBy("rank").collect()
    by_hand = sorted((float(np.sqrt(((np.array(v) - [0, 0, 0, 1]) ** 2).sum())), 50 - i) for i, v in enumerate(corners))[:5]
    assert [(r.score, r.vec_id) for r in found] == by_hand


def test_neighbours_of_odd_rows(spark):
    good = {i: [float(i // 3), 1.0] for i in range(1, 31)} | {i: [5.0, 5.0] for i in range(100, 140)}
    bad = [(200, None), (201, []), (202, [0.0, 0.0]), (203, [None, 1.0]), (204, [float("nan"), 1.0]), (205, [float("inf"), 1.0])]
    df = spark.createDataFrame([*good.items(), *bad], "vec_id long, embedding array<float>").withColumn("size", F.lit("x"))
    out = nearest_neighbours(df, df).collect()
    assert {r.query_id for r in out} == set(good)
    assert recall(out, {k: np.array(v) for k, v in good.items()}) == 1.0
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
