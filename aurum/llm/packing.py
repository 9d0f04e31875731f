"""Pack token sequences of fixed length with little padding.

Documents are tokenised and cut where they exceed the sequence length.  What is
left is a cutting-stock problem: fill as few sequences as possible with pieces of
given lengths.  Only the histogram of lengths matters for that, in ``CLASSES``
steps, so the problem has the same small size for any corpus.  Pieces of fewer than
``SHORT`` steps are first joined into bundles of nearly whole steps, which are then
placed like pieces, so rounding a length up to the next step wastes little.

* a linear program over patterns (how many pieces of each length class share a
  sequence) gives the number of sequences per pattern;
* its columns are generated: a knapsack over the dual prices finds the pattern that
  helps most, until the plan is within ``GAP`` of a lower bound or
  ``STALL`` more patterns improve it by less than a fifth of that;
* counts are rounded down, and the few pieces left over are packed largest first.

Every bundle has a rank among the bundles of its length class, from counts per task,
and the rank tells its pattern, its sequence and its place there.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.text_arrays import Block, blocks, span_strings
from aurum.llm.word_ids import WordIds
from aurum.session import saved

CLASSES = 128
SHORT = 16
GAP = 0.005
STALL = 200
JOINED_WORDS = 2000
KEPT_WORDS = 700_000
BLOCK_BYTES = 1 << 22


@cache
def _tokenizer(path: str) -> tuple:
    """The tokenizer, and for every id whether it ends a word."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    last = np.zeros(tokenizer.get_vocab_size() + 1, dtype=bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, last


def _encode(path: str, words: list[str]) -> Iterator[bytes]:
    """Ids of words (little-endian, 32 bits): many at once where they are all letters, which makes one word of each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, last = _tokenizer(path)
    known, single = {}, [x for x in words if not x.isalpha()]
    letters = [x for x in words if x.isalpha()]
    for i in range(0, len(letters), JOINED_WORDS):
        part = letters[i:i + JOINED_WORDS]
        ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(last[ids]) + 1)).tolist()
        if len(ends) == len(part):
            raw = ids.tobytes()
            known.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends))))
        else:  # a letter that falls apart in lower case
            single += part
    for word, found in zip(single, tokenizer.encode_batch_fast(single, add_special_tokens=False)):
        known[word] = np.array(found.ids, "<u4").tobytes()
    return map(known.__getitem__, words)


@cache
def _ids_of_words(path: str) -> WordIds:
    return WordIds(partial(_encode, path), KEPT_WORDS)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and per text the index of its first.

    A comma or full stop that ends a word after a plain letter counts as a word of its own: it
    always has its own token, and so fewer different words are left to encode.
    """
    starts, ends, first = block.words()
    letter, mark = block.data[ends - 2] | 32, block.data[ends - 1]
    split = np.flatnonzero((ends - starts > 1) & (letter >= 97) & (letter <= 122) & ((mark == 44) | (mark == 46)))
    cuts = ends[split] - 1
    return np.insert(starts, split + 1, cuts), np.insert(ends, split, cuts), first + np.searchsorted(split, first)


def token_ids(texts: pa.Array, path: str) -> Iterator[bytes]:
    """The ids of every text.  White space always ends a token, so words are looked up one by one."""
    for block in blocks(texts, BLOCK_BYTES):
        if b"<|" not in block.data.tobytes():  # special tokens are the only ones to mind case
            block = block.lowered()
        starts, ends, first = _words(block)
        ids, counts = _ids_of_words(path)(span_strings(block.data, starts, ends))
        borders = np.append(0, np.cumsum(counts))[first].tolist()
        for a, b in zip(borders, borders[1:]):
            yield ids[a:b].tobytes()


def _bundles(lengths: list[int], step: int) -> list[list[int]]:
    """Pieces to pack as one: short ones together, so that their total comes close to a multiple of ``step``.

    The least size goes round from half of ``SHORT`` steps to one and a half, so that bundles of
    equal pieces still come in different sizes, which fill a sequence better.
    """
    done, opened, total = [], [], 0
    for i, length in enumerate(lengths):
        if length >= SHORT * step:
            done.append([i])
            continue
        if total + length > 4 * SHORT * step:
            done.append(opened)
            opened, total = [], 0
        opened.append(i)
        total += length
        least = SHORT * step * (2 + len(done) % 5) // 4
        if total >= least and -total % step <= step // 16:
            done.append(opened)
            opened, total = [], 0
    return [*done, opened] if opened else done


def _cut(path: str, capacity: int, end_id: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, step = TaskContext.get().partitionId(), capacity // CLASSES
        used = np.zeros(CLASSES + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, columns = [], {k: [] for k in ("start", "length", "ids_crc32", "doc_tokens", "ids")}
            for row, ids in enumerate(token_ids(batch["text"], path)):
                ids += end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append(row)
                    for name, value in zip(columns, (start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                                     piece if keep_ids else None)):
                        columns[name].append(value)
            size, rank, place = np.zeros((3, len(rows)), np.int64)
            for bundle in _bundles(columns["length"], step):
                total = -(-sum(columns["length"][i] for i in bundle) // step)
                size[bundle], rank[bundle], place[bundle] = total, used[total], range(len(bundle))
                used[total] += 1
            arrays = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array([chunk] * len(rows), pa.int64()),
                      *map(pa.array, (size, rank, place))]
            arrays += [pa.array(x, pa.binary() if k == "ids" else pa.int64()) for k, x in columns.items()]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "chunk", "size", "rank", "place", *columns])
    return cut


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of pieces that fits ``capacity`` and has the greatest total price."""
    worth, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        worth[room] = worth[room - 1]
        if len(fits):
            totals = worth[room - sizes[fits]] + prices[fits]
            k = int(totals.argmax())
            if totals[k] > worth[room]:
                worth[room], taken[room] = totals[k], fits[k]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(worth[capacity]), pattern


def cutting_plan(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How many sequences to fill with which pattern; index i counts pieces of size i.

    ``demand`` has one entry for each size from 0 to the capacity.  All pieces are placed.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    left = demand[sizes].astype(np.int64)
    plan: list[tuple[int, np.ndarray]] = []
    if len(sizes):
        basis = np.diag((capacity // sizes).astype(float))
        amounts = np.linalg.solve(basis, left)
        bound, needed = float(left @ sizes) / capacity, []
        while True:
            worth, pattern = best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
            needed.append(float(amounts.sum()))
            bound = max(bound, needed[-1] / max(worth, 1.0))
            settled = len(needed) > STALL and needed[-STALL] - needed[-1] < GAP / 5 * needed[-1]
            if needed[-1] <= (1 + GAP) * bound or worth <= 1 + 1e-9 or settled:
                break
            change = np.linalg.solve(basis, pattern)
            ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
            basis[:, int(ratio.argmin())] = pattern
            amounts = np.linalg.solve(basis, left)
        for amount, pattern in zip(amounts, basis.T.round().astype(np.int64)):
            used = pattern > 0
            count = min(int(max(amount, 0)), int((left[used] // pattern[used]).min()))
            if count:
                plan.append((count, pattern))
                left = left - count * pattern
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        count = int((left[used] // pattern[used]).min())
        plan.append((count, pattern))
        left = left - count * pattern
    full = []
    for count, pattern in plan:
        row = np.zeros(capacity + 1, np.int64)
        row[sizes] = pattern
        full.append((count, row))
    return full


def _slots(plan: list[tuple[int, np.ndarray]]) -> list[tuple]:
    """(size, from_rank, to_rank, first sequence, pieces per sequence, first slot) for each use of a size."""
    out, sequence, used = [], 0, np.zeros(CLASSES + 1, np.int64)
    for count, pattern in plan:
        slot = 0
        for size in np.flatnonzero(pattern)[::-1].tolist():
            each = int(pattern[size])
            out.append((size, int(used[size]), int(used[size]) + count * each, sequence, each, slot))
            used[size] += count * each
            slot += each
        sequence += count
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Per piece of a document, where it stands in which sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is
    the path of a tokenizer file whose tokens end at white space and ignore case, readable
    on every machine.  Every document ends with ``end_id``, so a null or empty text is one
    token.  ``capacity`` is a multiple of ``CLASSES``.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset; with
    ``keep_ids`` also those ids (binary).  An empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ("size", "rank", "place", "start", "length", "ids_crc32", "doc_tokens")
    pieces = saved(docs.mapInArrow(_cut(tokenizer, capacity, end_id, keep_ids), ", ".join(
        [f"doc_id {kind}", "chunk long", *(f"{x} long" for x in names), "ids binary"])), "pieces")
    bundles = pieces.where("place = 0")
    counts = bundles.groupBy("size", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("size").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    demand = np.zeros(CLASSES + 1, np.int64)
    for row in bundles.groupBy("size").count().collect():  # at most CLASSES rows
        demand[row["size"]] = row["count"]
    slots = docs.sparkSession.createDataFrame(
        _slots(cutting_plan(demand)), "size long, low long, high long, first long, each long, slot long")
    ranked = pieces.join(counts, ["size", "chunk"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = (ranked.join(F.broadcast(slots), "size").where("rank >= low and rank < high")
              .withColumns({"sequence_id": F.expr("first + (rank - low) div each"),
                            "slot": F.expr("slot + (rank - low) % each")}))
    so_far = Window.partitionBy("sequence_id").orderBy("slot", "place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(so_far), F.lit(0)).alias("offset"),
                         *(["ids"] if keep_ids else []))


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_path() -> str:
    """The word tokenizer."""
    return tokenizer_file("word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path())
