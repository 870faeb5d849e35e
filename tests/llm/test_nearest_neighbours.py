"""Neighbour search over several cells, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from series_lens.llm import nearest_neighbours
from series_lens.llm.nearest_neighbours import nearest, search_block


def _clusters(count: int, size: int, length: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = np.repeat(rng.standard_normal((count, length)), size, axis=0)
    return centres + 0.05 * rng.standard_normal(centres.shape)


def _brute_force(vectors: np.ndarray, query: int, count: int) -> list[int]:
    distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    return [int(i) for i in np.lexsort((np.arange(len(vectors)), distance)) if i != query][:count]


def _table(spark, vectors: np.ndarray, extra: tuple = ()):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(extra), "row long, embedding array<double>, cell string")


def test_few_clustered_vectors_are_verified():
    vectors = _clusters(100, 40, 32)
    queries = np.arange(0, 4000, 100)
    found, verified = search_block(np.arange(4000), vectors, vectors[queries], np.full(40, np.inf), 11)
    assert verified < 0.1 * 4000 * len(queries)
    right = sum(len(set(_brute_force(vectors, q, 10)) & set(ids.tolist())) for q, (ids, _) in zip(queries, found, strict=True))
    assert right >= 0.95 * 10 * len(queries)


def test_neighbours_in_several_cells(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "CELL_VECTORS", 128)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 5)
    spread = np.random.default_rng(3).standard_normal((800, 16))
    for vectors in (_clusters(40, 30, 16), spread):
        rows = nearest(_table(spark, vectors), "row", "embedding", F.col("id") % 40 == 0, 10).collect()
        right = 0
        for q in range(0, len(vectors), 40):
            own = {r["rank"]: r for r in rows if r.query_id == q}
            assert sorted(own) == list(range(1, 11))
            right += len({r.id for r in own.values()} & set(_brute_force(vectors, q, 10)))
        assert right >= 0.9 * 10 * len(range(0, len(vectors), 40))


def test_many_copies_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "CELL_VECTORS", 64)
    vectors = np.random.default_rng(4).standard_normal((600, 8))
    vectors[100:400] = vectors[100]
    repeated = [(200, vectors[200].tolist(), "x")] * 20
    rows = nearest(_table(spark, vectors, repeated), "row", "embedding", F.col("id") % 100 == 0, 5).collect()
    found = {q: [r.id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 600, 100)}
    assert found[100] == [101, 102, 103, 104, 105]
    assert found[200] == found[300] == [100, 101, 102, 103, 104]
    assert all(len(ids) == 5 for ids in found.values())


def test_fewer_vectors_than_wanted(spark):
    vectors = np.eye(3)
    rows = nearest(_table(spark, vectors), "row", "embedding", F.col("id") == 0, 10).collect()
    assert [(r["rank"], r.id) for r in rows] == [(1, 1), (2, 2)]
    assert nearest(_table(spark, vectors).limit(0), "row", "embedding", F.col("id") == 0, 10).count() == 0
