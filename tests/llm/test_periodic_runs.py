"""Periodic runs against a plain search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from series_lens.llm.periodic_runs import SHORTEST, collapse_runs


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(SHORTEST, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(i + 1, j)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t ", "one", "same " * 11, "same " * 12, "Ä b\nc\td " * 40]
    for _ in range(150):
        letters = "abcd"[:rng.randint(2, 4)]
        words: list[str] = []
        while len(words) < rng.randint(10, 250):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 7))] * rng.randint(1, 15)
            if rng.random() < 0.4:
                words = words[-rng.randint(1, len(words)):] * rng.randint(1, 3)
        texts.append(" ".join(words[:450]))
    # A long period whose content itself is periodic, and a very long text.
    texts.append(" ".join((["x", "y"] * 60 + ["x"]) * 2))
    long = [f"w{rng.randrange(3000)}" for _ in range(9000)]
    texts.append(" ".join(long[:2000] + long[1000:1900] * 3 + long[2000:]))
    return texts


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = _texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = _runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == _collapsed(words, runs)
    assert [r.period for r in got[len(texts) - 1].runs if r.length >= 2700] == [900]


@pytest.mark.parametrize("rows", [[], [(1, "a b " * 9, "kept", None), (1, "a b " * 9, "kept", None)]])
def test_empty_tables_repeated_rows_and_clashing_columns(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs string")
    got = collapse_runs(df).collect()
    assert [tuple(r.runs[0]) for r in got] == [(0, 18, 2)] * len(rows)
    assert [r.collapsed for r in got] == ["a b"] * len(rows)
