"""Token ids of whole texts, with the ids of each word remembered.

The vocabulary's splitting rules never join characters across white space, so
a text's ids are its words' ids in a row. Most words of a corpus repeat, and
looking a word up is many times cheaper than encoding it again.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

VOCABULARY = "word_bpe_49k.json"
#: str.split() treats these as white space; the vocabulary does not.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
#: Stands between words that are encoded together. No such word contains it.
BETWEEN = "\x1c"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordIds:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    Remembers about ``limit`` words at most and starts afresh beyond that,
    which bounds memory without changing any result."""

    def __init__(self, path: str, limit: int = 1 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.limit = limit
        self.between, = self._ids(BETWEEN)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words in one call and cut the ids apart again."""
        ids = self._ids(f" {BETWEEN} ".join(words))
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, [*(4 * np.flatnonzero(ids == self.between)).tolist(), len(packed)], strict=True):
            self.known[word] = packed[start:end]
            start = end + 4

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, packed."""
        if SEPARATOR_CONTROLS.search(text):
            return self._ids(text).tobytes()
        words = text.split()
        if unknown := set(words).difference(self.known):
            if len(self.known) > self.limit:
                self.known.clear()
                unknown = set(words)
            self._learn(list(unknown))
        return b"".join(map(self.known.__getitem__, words))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One per Python worker and vocabulary."""
    return WordIds(path)
