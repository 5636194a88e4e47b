"""Token ids of whole texts, encoded word by word with a cache.

The tokenizer splits texts at white space before anything else, so a text's
ids are its words' ids in a row. Frequent words are encoded once per worker.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_000_000
LETTERS_AND_STOP = re.compile(rb"([A-Za-z\x80-\xff]*[A-Za-z])([.,])")


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        words = (text or "").encode("utf-8").split()
        missing = set(words).difference(self.known)
        if missing:
            self._learn(missing)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        return ids

    def _learn(self, missing: set[bytes]) -> None:
        """Words that differ in ASCII case or in a final stop share one encoding."""
        parts = {}
        for word in missing:
            split = LETTERS_AND_STOP.fullmatch(word)
            stem, stop = split.groups() if split else (word, b"")
            parts[word] = (stem if b"<" in stem else stem.lower(), stop)
        new = list({p for pair in parts.values() for p in pair if p and p not in self.known})
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)
        for word, encoding in zip(new, found):
            self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        for word, (stem, stop) in parts.items():
            self.known[word] = self.known[stem] + (self.known[stop] if stop else b"")
