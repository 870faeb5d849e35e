"""Remembered results stay within bounds."""

from __future__ import annotations

from series_lens.llm.memo import Memo


def test_long_words_are_computed_but_not_held():
    memo = Memo(lambda word: word * 2, size=10)
    lines = [f"{i:04d}" * 500 for i in range(100)]  # made-up lines without blanks
    assert [memo[x] for x in lines] == [x * 2 for x in lines]
    words = [str(i) for i in range(95)]
    assert [memo[x] for x in words] == [x * 2 for x in words]
    assert len(memo) + len(memo.older) <= 20 and all(len(x) <= Memo.LONGEST for x in [*memo, *memo.older])
