"""Near duplicates among texts that were made up from one template."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from series_lens.llm.ngram_join import group_documents, ngram_commonness, ngram_sets, proposals


def _template_texts(count: int) -> list[str]:
    """Texts that share a third of their words; every tenth is a near copy of the one before."""
    rng = random.Random(count)
    frame = [f"frame{k}" for k in range(40)]
    texts: list[str] = []
    for i in range(count):
        if i % 10 == 9:
            words = texts[-1].split()
            words[rng.randrange(40, len(words))] = "changed"
        else:
            words = frame + [f"w{rng.randrange(50_000)}" for _ in range(80)]
        texts.append(" ".join(words))
    return texts


def _groups(texts: list[str], words: int, percent: int) -> dict[int, int]:
    """The smallest linked position of each text, comparing all pairs."""
    sets = [{tuple(t.split()[k:k + words]) for k in range(max(1, len(t.split()) - words + 1))} for t in texts]
    group = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a in range(b):
            if 100 * len(sets[a] & right) >= percent * len(sets[a] | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_template_texts_are_grouped_as_by_all_pairs(spark, words, percent):
    texts = _template_texts(200)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in group_documents(rows, words, percent).collect()}
    assert found == _groups(texts, words, percent)
    assert len(set(found.values())) == 180


@pytest.mark.parametrize("count", [500, 2000])
def test_a_shared_template_gathers_nobody(spark, count):
    texts = _template_texts(count)
    common = ngram_commonness(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), 4)
    proposed = Counter(int(n) for s in ngram_sets(pa.array(texts), 4) for n in proposals(s, common, 85))
    assert max(proposed.values()) == 2


def test_similar_sets_propose_a_common_ngram_in_any_order():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(1, 60))
        whole = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        part = whole[rng.random(len(whole)) < rng.choice([0.85, 0.9, 1])]
        if 100 * len(part) >= 85 * len(whole):
            common = rng.integers(0, 4, 2**22).astype(np.uint8)
            assert np.intersect1d(proposals(whole, common, 85), proposals(part, common, 85)).size
