"""A bounded memory of results per word, kept by a Python worker across batches."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[word]`` computes a word's result once and keeps the most recent ones.

    At most ``2 * size`` results are held: when ``size`` new ones have gathered, the generation
    before them is dropped, so frequent words stay. Words of more than ``LONGEST`` characters, such as
    whole lines of scripts without blanks, seldom recur and are never held, which also bounds the bytes.
    """

    LONGEST = 48

    def __init__(self, compute: Callable, size: int = 300_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.LONGEST:
            self[word] = value
        return value
