"""The line field's probabilities, against all labellings of short documents."""

from __future__ import annotations

from itertools import product

import numpy as np

from series_lens.llm.quality_classifier import forward_backward


def test_probabilities_equal_those_over_all_labellings():
    rng = np.random.default_rng(4)
    n_lines = np.array([3, 1, 5, 2, 5])
    odds, links = rng.normal(0, 3, n_lines.sum()), rng.normal(size=(2, 2))
    good, pairs = [], np.zeros((2, 2))
    for own in np.split(odds, np.cumsum(n_lines)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(own))))
        weight = np.exp([x @ own + links[x[:-1], x[1:]].sum() for x in labellings])
        weight /= weight.sum()
        good += list(weight @ labellings)
        for x, w in zip(labellings, weight, strict=True):
            np.add.at(pairs, (x[:-1], x[1:]), w)
    found_good, found_pairs = forward_backward(odds, n_lines, links)
    assert np.allclose(found_good, good)
    assert np.allclose(found_pairs, pairs)


def test_no_lines():
    good, pairs = forward_backward(np.empty(0), np.empty(0, np.int64), np.zeros((2, 2)))
    assert not len(good)
    assert not pairs.any()
