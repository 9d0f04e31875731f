"""Find credentials in texts, with a random forest to weed out false alarms.

Patterns find candidates: what follows a name such as "password", what stands before the
"@" of an address, and runs of characters that look like keys.  Most are harmless, so each
is described by its length, its changes between kinds of characters, the share that words
of the corpus cover, the marks of a path, and the words around it.  A forest trained on
findings that reviewers have labelled decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.labelled_findings import labelled_findings
from aurum.llm.source_audit import term_stripes
from aurum.session import saved, saved_model

TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 50_000
NAME = r"(?:pass(?:word|phrase|wd|code)?|pwd?|secret|token|credential|(?:api|access|private|secret)[ _-]?key)s?"
CANDIDATES = [re.compile(x) for x in (
    rf"(?i)(?<![a-z]){NAME}[\"']?\s{{0,3}}(?:[=:]|\bis\b)\s{{0,3}}(?:\"([^\"\n]{{4,200}})\"|'([^'\n]{{4,200}})'|([^\s\"']{{4,}}))",
    r"://[^\s/:@]{1,100}:([^\s/@]{4,100})@",
    # letters and digits, or capitals within a long run; what stands beside an "@" is an address
    r"(?<![A-Za-z0-9+/_.@-])((?=[A-Za-z+/_.-]*+\d)(?=[\d+/_.-]*+[A-Za-z])[A-Za-z0-9+/_.-]{8,}+={0,2})(?!@)",
    r"(?<![A-Za-z0-9+/_.@-])((?=[A-Z+/_.-]*+[a-z+/_.-]++[A-Z])[A-Za-z0-9+/_.-]{16,}+={0,2})(?!@)")]
NAMED = re.compile(rf"(?i){NAME}\W*(?:is\W*)?$")
WORD = re.compile(r"[^\W\d_]+")
FEATURES = ("length", "changes", "digits", "in_dictionary", "path_marks", "named", "assigned", "quoted",
            "words_before", "words_after")


def candidates(text: str) -> list[tuple[int, int]]:
    """Where possible secrets stand; where patterns overlap, the earlier pattern counts."""
    spans, taken = [], bytearray(len(text))
    for pattern in CANDIDATES:
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex)
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                spans.append((start, end))
    return sorted(spans)


def around(text: str, start: int, end: int) -> tuple[list[str], list[str]]:
    """The three words before a stretch and the one after it, on its line."""
    before = text[max(0, start - 60):start].rpartition("\n")[2]
    after = text[end:end + 30].partition("\n")[0]
    return [x.lower() for x in WORD.findall(before)[-3:]], [x.lower() for x in WORD.findall(after)[:1]]


def covered(value: str, dictionary: set[str]) -> int:
    """How many characters words of the dictionary cover, the longest word first from the left."""
    total = 0
    for run in WORD.findall(value.lower()):
        at = 0
        while at < len(run) - 3:
            size = next((n for n in range(min(len(run) - at, 20), 3, -1) if run[at:at + n] in dictionary), 0)
            total, at = total + size, at + max(size, 1)
    return total


def describe(text: str, start: int, end: int, dictionary: set[str], worth: dict[str, float]) -> tuple:
    """The values of ``FEATURES`` for one candidate; ``worth`` tells how much a word near it speaks for a secret."""
    value, lead = text[start:end], text[max(0, start - 40):start]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "m" for c in value]
    n, (before, after) = len(value), around(text, start, end)

    def strongest(words: list[str]) -> float:
        return max((worth.get(x, 0.0) for x in words), key=abs, default=0.0)

    return (float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count("d") / n,
            covered(value[:1000], dictionary) / min(n, 1000), (value.count("/") + value.count(".")) / n,
            float(bool(NAMED.search(lead))), float(lead.rstrip(" \"'")[-1:] in ("=", ":")),
            float(lead[-1:] in ("'", '"') and text[end:end + 1] == lead[-1:]),
            strongest(before), strongest(after))


def corpus_words(texts: DataFrame, min_docs: int = 3) -> set[str]:
    """The ``DICTIONARY_WORDS`` words of four letters or more that most of the texts hold."""
    counted = term_stripes(texts.select("text", F.lit("").alias("lang"), F.lit("").alias("source")), min_docs)
    top = counted.where(F.length("term") >= 4).orderBy(F.desc("docs"), "term").limit(DICTIONARY_WORDS)
    return {r.term for r in top.select("term").collect()}


def word_worth(known: list) -> dict[str, float]:
    """For words near labelled findings, the logarithm of how much more often they stand near secrets."""
    near = {True: Counter(), False: Counter()}
    for r in known:
        before, after = around(r.text, r.start, r.end)
        near[r.is_secret].update({*before, *after})
    both = near[True] + near[False]
    return {x: math.log((near[True][x] + 2) / (near[False][x] + 2)) for x, n in both.items() if n >= 10}


def _find(dictionary: set[str], worth: dict[str, float]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, found = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for span in candidates(text or ""):
                    rows.append(row)
                    spans.append(span)
                    found.append(describe(text, *span, dictionary, worth))
            arrays = [batch["doc_id"].take(pa.array(rows, pa.int64()))]
            arrays += [pa.array([s[k] for s in spans], pa.int64()) for k in range(2)]
            arrays += [pa.array([f[k] for f in found], pa.float64()) for k in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "end", *FEATURES])
    return find


def scan_secrets(docs: DataFrame, notes: DataFrame, findings: DataFrame, seed: int = 3) -> DataFrame:
    """Per candidate: doc_id, start and end (characters of the text), probability, secret.

    ``docs`` needs ``doc_id`` and ``text``.  ``findings`` are labelled stretches (doc_id, start, end,
    is_secret) of the texts in ``notes`` (doc_id, text); other columns are ignored.  The forest is trained
    on about ``TRAINING_ROWS`` of them at most; all candidates are judged.  Null and empty texts have none,
    and repeated rows repeat theirs.  Where the labels are all alike, that label holds for every candidate,
    and without labels none is a secret.
    """
    docs, notes = docs.select("doc_id", "text"), notes.select("doc_id", "text")
    share = min(1.0, TRAINING_ROWS / max(1, findings.count()))
    begin = F.greatest(F.col("start") - 60, F.lit(0))  # only what stands around a finding goes to the driver
    snippet = F.substring("text", (begin + 1).cast("int"), (F.col("end") - begin + 30).cast("int"))
    known = (findings.select("doc_id", "start", "end", "is_secret").sample(share, seed)
             .join(notes, "doc_id").orderBy("doc_id", "start", "end")
             .select((F.col("start") - begin).alias("start"), (F.col("end") - begin).alias("end"), "is_secret", snippet.alias("text"))
             .collect())
    dictionary, worth = corpus_words(docs.select("text").unionAll(notes.select("text"))), word_worth(known)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(_find(dictionary, worth), ", ".join(
        [f"doc_id {kind}", "start long", "end long", *(f"{x} double" for x in FEATURES)]))
    labels = {r.is_secret for r in known}
    if len(labels) < 2:
        return found.select("doc_id", "start", "end", F.lit(float(True in labels)).alias("probability"), F.lit(True in labels).alias("secret"))
    rows = [(*describe(r.text, r.start, r.end, dictionary, worth), float(r.is_secret)) for r in known]
    training = docs.sparkSession.createDataFrame(rows, ", ".join(f"{x} double" for x in (*FEATURES, "label")))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="0.7", seed=seed, labelCol="label")
    model = saved_model(docs.sparkSession, forest.fit(vectors.transform(training)))
    judged = model.transform(vectors.transform(saved(found, "findings")))
    probability = vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "end", probability.alias("probability"), (probability > 0.5).alias("secret"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in ``documents`` with the verdict of a forest trained on the staff's reviewed notes."""
    docs, notes = (spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "work_notes"))
    return scan_secrets(docs, notes, labelled_findings(spark, data_dir))
