"""Verdicts on labelled findings held out from training, and on planted tokens."""

from __future__ import annotations

import os

import pytest

from aurum.llm.labelled_findings import known_findings, labelled_findings
from aurum.llm.secret_scan import candidates, scan_secrets, secrets_in_documents


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_candidates():
    # Made-up credentials, none of them real.
    for text, value in (('password: "Tr0ub4dor&3"', "Tr0ub4dor&3"), ("API_KEY=9f8e7d6c5b4a39281706f5e4", "9f8e7d6c5b4a39281706f5e4"),
                        ("https://feed:Shlo-71@ledger.example/x", "Shlo-71"), ("see ?token=abcdEFGH now", "abcdEFGH"),
                        ("é sign in with Np7BD34vRoUy today", "Np7BD34vRoUy"), ("passphrase is 'two words'", "two words")):
        assert value in [text[a:b] for a, b in candidates(text)]
    assert candidates("Nothing but ordinary words, 12 of them.") == []


def test_no_overlaps_however_many_candidates():
    line = 'password = "two abcd1234 words"\n'  # made up, no real credential
    (start, end), = candidates(line)
    assert candidates(line * 120) == [(start + i * len(line), end + i * len(line)) for i in range(120)]


def test_majority_of_verdicts(spark):
    notes = spark.createDataFrame([(1, "é abc def"), (2, None), (3, "x")], "doc_id long, text string")
    verdicts = [(1, 2, 5, " Secret"), (1, 2, 5, "secret"), (1, 2, 5, "false alarm"), (1, 6, 9, "secret"), (1, 6, 9, "FALSE ALARM\n"),
                (1, 0, 1, "unsure"), (1, 0, 2, None), (1, 6, 10, "secret"), (1, 5, 5, "secret"), (1, -1, 3, "secret"),
                (2, 0, 1, "secret"), (3, 0, 1, "false alarm"), (9, 0, 1, "secret")]
    rows = known_findings(notes, spark.createDataFrame(verdicts, "doc_id long, start long, end long, label string")).collect()
    assert sorted(tuple(r)[:6] for r in rows) == [(1, 2, 5, "abc", True, 3), (3, 0, 1, "x", False, 1)]


def test_held_out_findings(spark, folder):
    known = labelled_findings(spark, folder).cache()
    values = {(r.value, r.split) for r in known.collect()}
    assert len({v for v, _ in values}) == len(values)
    notes = spark.read.parquet(f"{folder}/work_notes.parquet")
    judged = scan_secrets(notes, notes, known.where("split = 'train'"))
    held_out = known.where("split = 'test'").join(judged, ["doc_id", "start", "end"], "left").collect()
    found = [r for r in held_out if r.secret is not None]
    assert len(found) > 0.9 * len(held_out) > 50
    assert sum(r.secret == r.is_secret for r in found) > 0.9 * len(found)


def test_planted_tokens(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    planted = {(i, at + 9) for i, x in texts.items() for at in [(x or "").find('token = "')] if at >= 0}
    secrets = {(r.doc_id, r.start) for r in secrets_in_documents(spark, folder).where("secret").collect()}
    assert planted <= secrets
    assert len(secrets - planted) <= len(planted) // 5


def test_odd_rows(spark):
    notes = spark.createDataFrame([(1, "password = abcd1234"), (2, "checksum 12ab34cd56")], "doc_id long, text string")
    known = spark.createDataFrame([(1, 11, 19, True), (2, 9, 19, False)], "doc_id long, start long, end long, is_secret boolean")
    docs = spark.createDataFrame([(None, "password = abcd1234", 1.0), (5, None, 1.0), (5, "", 1.0), (6, "a1" * 100_000, 1.0)] * 2,
                                 "doc_id long, text string, length double")
    assert scan_secrets(docs, notes, known).count() == 4
    assert scan_secrets(docs.limit(0), notes, known).count() == 0
    assert scan_secrets(docs, notes, known.limit(0)).where("secret").count() == 0
