"""Token ids of whole text columns, looked up once per distinct word.

Tokenizers treat every word by itself, so a block of texts needs each distinct word
encoded once; the ids of all its texts are then gathered with a few NumPy passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aurum.llm.text_arrays import gathered



class WordIds:
    """Ids by word, remembered from block to block.

    ``encode`` gives the ids of new words as little-endian 32-bit numbers.  Words that did not
    occur among the last ``kept`` different ones may be forgotten.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], kept: int):
        self.kept = kept
        self.encode = encode
        self.recent: dict = {}
        self.older: dict = {}

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        coded = pc.dictionary_encode(words)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.recent) > self.kept:
            self.recent, self.older = {}, self.recent
        ids = list(map(self.recent.get, distinct))
        missing = [i for i, x in enumerate(ids) if x is None]
        for i in missing:
            ids[i] = self.older.get(distinct[i])
        new = [i for i in missing if ids[i] is None]
        for i, found in zip(new, self.encode([distinct[i] for i in new]), strict=True):
            ids[i] = found
        self.recent.update((distinct[i], ids[i]) for i in missing)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = coded.indices.to_numpy()
        counts = lengths[which]
        return gathered(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(lengths) - lengths)[which], counts), counts
