"""Reject documents that look like junk, asking the cheapest telling rule first.

Every rule reads whole texts and either rejects a document or not; a document is
kept when no rule rejects it, so the order of the rules cannot change the result.
It decides the cost: a rejected document is not shown to later rules.  The job
times each rule on a sample of ``SAMPLE_DOCS`` documents, counts what it rejects,
and runs the rules by rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.text_arrays import Block, blocks, mix, span_hashes

SAMPLE_DOCS = 2000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars)).astype(np.int64)


_SPACE = _table(b" \t\n\x0b\x0c\r")
_CHAR_IN_WORD = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64) * (1 - _SPACE)
_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_LETTER = _UPPER + _table(bytes(range(97, 123))) + _table(bytes(range(0xC2, 0xF5)))  # the latter begin letters outside ASCII
_END = _table(b".!?")


def _repeats(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every entry, how many entries of its document have its key."""
    both = mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, counts = np.unique(both, return_inverse=True, return_counts=True)
    return counts[inverse]


def repeated_words(block: Block) -> np.ndarray:
    """Per document, the words inside three-word windows that its text holds twice or more."""
    starts, ends, first = block.words()
    words = span_hashes(block.data, starts, ends)
    doc = np.repeat(np.arange(block.n_docs), np.diff(first))
    at = np.flatnonzero(doc[:-2] == doc[2:]) if len(doc) > 2 else np.zeros(0, np.int64)
    windows = words[at] * np.uint64(3) + mix(words[at + 1]) * np.uint64(5) + mix(mix(words[at + 2]))
    at = at[_repeats(windows, doc[at]) > 1]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[at + k] = True
    return np.bincount(doc[covered], minlength=block.n_docs)


def duplicate_lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the lines with a word, and those of them equal to an earlier line."""
    starts, ends, first = block.lines()
    solid = np.concatenate([[0], np.cumsum(_CHAR_IN_WORD[block.data])])
    doc = np.repeat(np.arange(block.n_docs), np.diff(first))
    full = solid[ends] > solid[starts]
    keys, doc = span_hashes(block.data, starts, ends)[full], doc[full]
    both = mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, lead = np.unique(both, return_index=True)
    lines = np.bincount(doc, minlength=block.n_docs)
    return lines, lines - np.bincount(doc[lead], minlength=block.n_docs)


def measures(block: Block) -> dict[str, np.ndarray]:
    """The basic counts of every document, by the names in ``MEASURES``."""
    return {"n_words": np.diff(block.words()[2]), "word_chars": block.counts(_CHAR_IN_WORD),
            "n_symbols": block.counts(_SYMBOL), "n_dup_lines": duplicate_lines(block)[1],
            "n_repeat_words": repeated_words(block)}


def _word_length(block: Block) -> np.ndarray:
    n_words, chars = np.diff(block.words()[2]), block.counts(_CHAR_IN_WORD)
    return (chars < 2 * n_words) | (chars > 15 * n_words)


def _copied_lines(block: Block) -> np.ndarray:
    lines, copies = duplicate_lines(block)
    return (copies >= 3) & (10 * copies > 6 * lines)


#: What each rule rejects.
RULES: dict[str, Callable[[Block], np.ndarray]] = {
    # more than one symbol for ten words: markup, tables, garbled text
    "symbols": lambda b: 10 * b.counts(_SYMBOL) > np.diff(b.words()[2]),
    # more than three letters in ten are capitals
    "capitals": lambda b: 10 * b.counts(_UPPER) > 3 * b.counts(_LETTER) + 20,
    # words of under 2 or over 15 characters on average
    "word length": _word_length,
    # more than six lines in ten repeat an earlier one
    "copied lines": _copied_lines,
    # more than one full stop, exclamation or question mark for each word
    "marks": lambda b: b.counts(_END) > np.diff(b.words()[2]),
}


def _some(block: Block, keep: np.ndarray) -> Block:
    """The documents of a block that ``keep`` marks."""
    sizes = np.diff(block.offsets)
    return Block(0, block.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            for name, rejects in RULES.items():
                began = time.perf_counter()
                n = int(rejects(block).sum())
                yield pa.RecordBatch.from_pylist([{"rule": name, "rejected": n, "cost": time.perf_counter() - began}])


def rule_order(docs: DataFrame, seed: int = 1) -> list[str]:
    """The rules by rejections per second on a sample of about ``SAMPLE_DOCS`` documents."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    found = (docs.select("text").sample(share, seed).mapInArrow(_profile, "rule string, rejected long, cost double")
             .groupBy("rule").agg((F.sum("rejected") / F.sum("cost")).alias("worth")).collect())
    worth = {r.rule: r.worth for r in found}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def _judge(order: list[str], min_words: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in (*MEASURES, "base_failed", "kept")}
            for block in blocks(batch["text"]):
                found = measures(block)
                failed = (found["n_words"] < min_words) | (2 * found["n_repeat_words"] > found["n_words"])
                open_ = np.flatnonzero(~failed)
                for name in order:
                    if len(open_):
                        mask = np.zeros(block.n_docs, dtype=bool)
                        mask[open_] = True
                        open_ = open_[~RULES[name](_some(block, mask))]
                found |= {"base_failed": failed, "kept": np.isin(np.arange(block.n_docs), open_)}
                for name, values in found.items():
                    columns[name].append(values)
            arrays = [pa.array(np.concatenate(x)) if x else pa.array([], pa.int64() if k in MEASURES else pa.bool_())
                      for k, x in columns.items()]
            names = [x for x in batch.schema.names if x not in columns]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), *arrays], [*names, *columns])
    return judge


def judge_documents(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the counts of ``MEASURES``, ``base_failed`` and ``kept``.

    Needs a column ``text``; others pass through, save those with the names added.
    ``base_failed``: under ``min_words`` words, or over half of the words lie in
    three-word windows that occur twice.  ``kept``: neither that nor rejected by a
    rule.  A null or empty text has no words and fails.  An empty table gives an
    empty table.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        *(f"{name} long" for name in MEASURES), "base_failed boolean", "kept boolean"])
    return docs.mapInArrow(_judge(rule_order(docs), min_words), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document in ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).drop("text")
