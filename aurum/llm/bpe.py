"""Byte-level BPE encoding and decoding of whole corpora.

A text is cut into words by character class, as the tokenizer's own splitting does.
Distinct words are encoded together:

* they are put into a trie, so a beginning that many words share is one path;
* a depth-first walk gives every node one state, the last token of the encoding of the
  bytes from the root.  The state needs only the states above: it is the longest token
  that ends at the node and stays apart from the last token before it;
* a word's ids are read backwards from its node, one state per token.

So the encoding of a shared beginning is computed once, however many words follow.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.packing import tokenizer_file
from aurum.llm.text_arrays import Block, blocks, gathered
from aurum.llm.word_ids import WordIds

BLOCK_BYTES = 1 << 21
KEPT_WORDS = 150_000
KEPT_PAIRS = 300_000
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
_BYTES = [bytes([x]) for x in range(256)]
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")  # letters that form a word with an apostrophe before them


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it can be printed, else one from 256 on."""
    plain = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


class ByteBpe:
    """One tokenizer file: its vocabulary as bytes, its merges and its way to split texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        model = json.loads(tokenizer.to_str())["model"]
        letters = _byte_letters()
        self.special = {token.content.encode(): i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.token_ids = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()
                          if token.encode() not in self.special}
        self.merges, self.parts, self.made = {}, {}, dict.fromkeys(self.token_ids.values(), -1)
        self.never = len(model["merges"])
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (model["vocab"][a], model["vocab"][b]), model["vocab"][a + b]
            self.merges[pair], self.parts[whole], self.made[whole] = rank, pair, rank
        sizes: dict[bytes, set] = {}  # how long the tokens are that end with these three bytes
        for token in self.token_ids:
            if len(token) >= 3:
                sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        spelled = {i: x for x, i in (self.token_ids | self.special).items()}
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.spelled))]
        self.bytes_of = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.lengths = np.array([len(x) for x in self.spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.apart: dict[tuple[int, int], bool] = {}
        self.ids_of_words = WordIds(self.encode_words, KEPT_WORDS)

    # ------------------------------------------------------------------ words
    def _kind(self, char: str) -> int:
        """Letter, number, white space or other, as the tokenizer's splitting sees it."""
        if self.split("a" + char)[0][1] == (0, 2):
            return LETTER
        if self.split("1" + char)[0][1] == (0, 2):
            return NUMBER
        return OTHER if self.split("!" + char)[0][1] == (0, 2) else SPACE

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        for code in np.unique(codes[self.kinds[codes] == UNKNOWN]).tolist():
            self.kinds[code] = self._kind(chr(code))
        return self.kinds[codes]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        high = data >= 0x80
        kinds = self._kinds_of(np.arange(128))[data & 0x7F]
        lead = np.flatnonzero(high & (data >= 0xC0))
        first = data[lead]
        size = 2 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        codes = first.astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            codes[more] = codes[more] << 6 | data[lead[more] + k] & 0x3F
        found = self._kinds_of(codes)
        for k in range(4):
            kinds[lead[size > k] + k] = found[size > k]
        return kinds

    def _specials(self, block: Block) -> list[tuple[int, int]]:
        """Where special tokens stand in full inside one text."""
        text, found = block.data.tobytes(), []
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                doc = np.searchsorted(block.offsets, at, side="right")
                inside = at + len(token) <= block.offsets[doc]
                if inside:
                    found.append((at, at + len(token)))
                at = text.find(token, at + (len(token) if inside else 1))
        return found

    def word_starts(self, block: Block) -> np.ndarray:
        """Where each word begins; a word ends where the next one begins."""
        data, n = block.data, len(block.data)
        specials = self._specials(block)
        edge = np.zeros(n + 1, dtype=bool)
        edge[block.offsets] = True
        edge[[x for span in specials for x in span]] = True
        kinds = self._byte_kinds(data)
        begins = edge.copy()
        begins[1:n] |= kinds[1:] != kinds[:-1]
        runs = np.flatnonzero(begins)
        start, end = runs[:-1], runs[1:]
        # White space before a word: its last character stands alone, or joins the word if it is a plain space.
        ends = end[(kinds[start] == SPACE) & ~edge[end]]
        last = ends - 1
        while (inner := data[last] & 0xC0 == 0x80).any():
            last = last - inner
        begins[last] = True
        begins[ends[data[last] == 32]] = False
        # An apostrophe that begins a word takes one of the short endings with it.
        alone = start[(data[start] == 39) & (end - start == 1) & begins[start] & ~edge[end]]
        for at in alone[kinds[alone + 1] == LETTER].tolist():
            tail = data[at + 1:at + 3].tobytes()
            size = next((len(x) for x in ENDINGS if tail.startswith(x) and not edge[at + 2:at + 1 + len(x)].any()), 0)
            if size:
                begins[at + 1], begins[at + 1 + size] = False, True
        for a, b in specials:
            begins[a + 1:b] = False
        return np.flatnonzero(begins[:n])

    # --------------------------------------------------------------- encoding
    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether ``token`` directly after ``before`` stays a token of its own.

        It does unless, at some moment of the merging, a part that ends ``before`` and a part
        that begins ``token`` stand side by side and may merge earlier than either is used up.
        """
        left, used_left = before, self.never
        while True:
            right, used_right = token, self.never
            while True:
                rank = self.merges.get((left, right), self.never)
                if rank < used_left and rank <= used_right and rank < self.never:
                    if self.made[left] < used_right and self.made[right] < used_left:
                        return False
                if right not in self.parts:
                    break
                right, used_right = self.parts[right][0], self.made[right]
            if left not in self.parts:
                return True
            left, used_left = self.parts[left][1], self.made[left]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        if len(self.apart) > KEPT_PAIRS:
            self.apart.clear()
        gc.disable()  # the trie has a dictionary for each node and no cycles
        try:
            return self._walk(words)
        finally:
            gc.enable()

    def _walk(self, words: list[bytes]) -> list[bytes]:
        trie: dict = {}
        for i, word in enumerate(words):
            node = trie
            for byte in word:
                node = node.setdefault(byte, {})
            node[None] = i
        out = [b""] * len(words)
        token_ids, sizes, apart, spelled, packed = self.token_ids, self.sizes, self.apart, self.spelled, self.packed
        longest = len(max(token_ids, key=len)) - 1
        last = [-1]  # per depth of the current path, the last token of the bytes up to there
        stack = [(0, b"", trie)]
        while stack:
            depth, text, node = stack.pop()  # text: the last bytes of the path, as many as a token can have
            if depth:
                del last[depth:]
                for size in sizes.get(text[-3:], (2, 1)):
                    token = token_ids.get(text[-size:]) if size <= depth else None
                    if token is None:
                        continue
                    pair = last[depth - size], token
                    stays = apart.get(pair)
                    if stays is None:
                        stays = apart[pair] = pair[0] < 0 or self._stays_apart(*pair)
                    if stays:
                        last.append(token)
                        break
                else:
                    raise ValueError(f"no token of the vocabulary ends {text!r}")
            for key, child in node.items():
                if key is not None:
                    stack.append((depth + 1, text[-longest:] + _BYTES[key], child))
                elif words[child] in self.special:
                    out[child] = packed[self.special[words[child]]]
                else:
                    ids, at = [], depth
                    while at:
                        ids.append(packed[last[at]])
                        at -= len(spelled[last[at]])
                    ids.reverse()
                    out[child] = b"".join(ids)
        return out

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text; a null text has none."""
        for block in blocks(texts, BLOCK_BYTES):
            starts = self.word_starts(block)
            borders = np.append(starts, len(block.data)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(block.data)])
            ids, counts = self.ids_of_words(words)
            ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, block.offsets)].tolist()
            for a, b in zip(ends, ends[1:]):
                yield ids[a:b].tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4")
        return gathered(self.bytes_of, self.starts[numbers], self.lengths[numbers]).tobytes().decode("utf-8", "replace")


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer in ``path``, loaded once by each worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its ``doc_id`` and ``ids``: token ids as little-endian 32-bit numbers in one binary value.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, readable on every machine.
    A null or empty text has no ids.  Special tokens in a text become their own ids.  Repeated
    rows stay repeated, columns other than ``doc_id`` and ``text`` are ignored, and an empty
    table gives an empty table.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(byte_bpe(tokenizer).encode(batch["text"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; null ids read as none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((byte_bpe(tokenizer).decode(x or b"") for x in batch["ids"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens, and the SHA-256 of its ids and of the text they decode to."""
    decoded = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` after encoding and decoding."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
