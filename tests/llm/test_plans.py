"""Planners that run on small summaries, against exhaustive search."""

from __future__ import annotations

import random
from collections import Counter

from series_lens.llm.best_fit_packing import plan_sequences
from series_lens.llm.sharding import rebalance


def _fewest(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(k: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(items):
            best = len(bins)
            return
        for i in {left: i for i, left in enumerate(bins) if left >= items[k]}.values():
            bins[i] -= items[k]
            place(k + 1, bins)
            bins[i] += items[k]
        place(k + 1, [*bins, capacity - items[k]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_plans_use_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.randint(5, 30)
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        plan = plan_sequences(Counter(items), capacity)
        used = Counter()
        for content, times in plan:
            assert sum(content) <= capacity
            used.update({x: n * times for x, n in Counter(content).items()})
        assert used == Counter(items)
        assert sum(times for _, times in plan) == _fewest(items, capacity)
    assert plan_sequences({}, 10) == []


def test_many_small_pieces_fill_sequences():
    counts = {1: 5000, 3: 4001, 7: 900, 1500: 3}
    plan = plan_sequences(counts, 2048)
    assert sum(times for _, times in plan) == -(-sum(x * n for x, n in counts.items()) // 2048)


def test_rebalancing_evens_sizes_and_moves_few_slots():
    rng = random.Random(7)
    sizes = [rng.randint(0, 1000) for _ in range(512)]
    even = rebalance(sizes, [k % 8 for k in range(512)], 8)
    loads = [sum(s for s, shard in zip(sizes, even, strict=True) if shard == k) for k in range(8)]
    assert max(loads) - min(loads) <= 2
    grown = rebalance(sizes, even, 9)
    assert sum(a != b for a, b in zip(even, grown, strict=True)) < 200
