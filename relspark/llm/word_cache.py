"""Token ids of whole texts from a bounded cache of the ids of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: Words that a worker remembers; the cache starts afresh beyond.
CACHED_WORDS = 500_000
#: Longer words aren't remembered, so an entry takes a few hundred bytes at most. Texts without blanks have paragraphs
#: for words, which hardly ever come again.
LONGEST = 40


def packed(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordCache:
    """Remembers the ids of words, packed as little-endian 32-bit integers.

    ``encode`` turns a list of unseen words into their packed ids. Words repeat far more
    often than texts do, so most of a text is put together from what is already known.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = CACHED_WORDS):
        self.encode, self.limit, self.known = encode, limit, {}

    def ids(self, words: list[str]) -> np.ndarray:
        return self.ids_of([words])[0]

    def ids_of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of some texts' words; what none of them had before is encoded together."""
        words = set().union(*texts)
        unseen = list(words.difference(self.known))
        if unseen:
            if len(self.known) + len(unseen) > self.limit:
                self.known.clear()
                unseen = list(words)
            self.known.update(zip(unseen, self.encode(unseen)))
        known = self.known.__getitem__
        found = [np.frombuffer(b"".join(map(known, text)), "<u4") for text in texts]
        for word in unseen:
            if len(word) > LONGEST:
                del self.known[word]
        return found
