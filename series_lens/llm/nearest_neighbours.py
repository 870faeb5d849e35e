"""Nearest neighbours by collision-counting hashing.

Each vector is projected on random lines. The first few lines also deal the vectors into cells, by
the side of each line's middle they lie on, so that clusters stay together. Within a cell the
projections of every line are kept sorted. A query opens a window around its own projection on each
line and widens all windows in steps (virtual rehashing); vectors that lie in enough windows are
verified by their distance.

A query first searches its own cell. The distances found there say how wide its windows ever need to
be, and only cells that these windows touch are searched after that. Clustered vectors thus leave
nearly all cells untouched; vectors spread evenly in many dimensions have no near neighbours to
speak of, and nearly every cell is searched.

Of equal vectors only the smallest ids can be among the nearest, so only those are searched, and
equal queries are searched once. Vectors that are null, zero, of another length than most, or that
hold null or non-finite components take no part. Rows repeated with one id and vector count once.
Ties go to the smaller id. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lens.llm.storage import stored

LINES = 24
COLLISIONS = 0.75
WIDEN = 1.5
# Windows reach this many times the distance of the farthest neighbour wanted: within a cell, and between cells.
REACH, CELL_REACH = 1.6, 2.0
# A cell holds about CELL_VECTORS as long as the lines that deal them suffice. Larger cells are searched in blocks.
CELL_VECTORS, MAX_CELL_LINES = 4096, 12
BLOCK_VECTORS, BLOCK_QUERIES = 32768, 8192
# Vectors that the middles of the dealing lines are taken from.
SAMPLE_VECTORS = 2048


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` and ``vector_key`` (equal for equal vectors) of the rows that take part."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    return (vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<float>" if single else "array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(~bad & F.exists("vector", lambda x: x != 0))
            .withColumn("vector_key", F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def project(vectors: np.ndarray, lines: int = LINES) -> np.ndarray:
    """Places of the vectors on the first random lines."""
    return vectors @ np.random.Generator(np.random.PCG64(9)).standard_normal((LINES, vectors.shape[1]))[:lines].T


def search_block(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, bounds: np.ndarray,
                 count: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """For each query the ids and distances of the ``count`` nearest vectors found, nearest first.

    ``bounds`` holds distances within which each query already has enough neighbours, or infinity.
    Also returns how many distances were computed.
    """
    points, asked = project(vectors).T, project(queries).T
    order = np.argsort(points, axis=1)
    ranked = np.take_along_axis(points, order, 1)
    spread = max(float(points.std()), 1e-9)
    reach = np.where(np.isfinite(bounds), REACH * bounds + 1e-9 * spread, spread / 4)
    enough = int(np.ceil(COLLISIONS * LINES))
    found = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    verified, searching = 0, np.arange(len(queries))
    while len(searching):
        centre, around = asked[:, searching], reach[searching]
        low = np.array([np.searchsorted(r, c - around, "left") for r, c in zip(ranked, centre, strict=True)]).T
        high = np.array([np.searchsorted(r, c + around, "right") for r, c in zip(ranked, centre, strict=True)]).T
        unfinished = []
        for query, starts, ends in zip(searching, low, high, strict=True):
            inside = np.concatenate([line[a:b] for line, a, b in zip(order, starts, ends, strict=True)])
            near = np.flatnonzero(np.bincount(inside, minlength=len(ids)) >= enough)
            distance = np.sqrt(((vectors[near] - queries[query]) ** 2).sum(1))
            verified += len(near)
            best = np.lexsort((ids[near], distance))[:count]
            found[query] = ids[near][best], distance[best]
            farthest = distance[best[-1]] if len(best) == count else np.inf
            if reach[query] < REACH * min(farthest, bounds[query]) and (ends - starts).min() < len(ids):
                unfinished.append(query)
        searching = np.array(unfinished, int)
        reach[searching] *= WIDEN
    return found, verified


def search_cells(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``vector_key``, ``id`` and ``score`` of the nearest vectors found for each query in the cells it asks.

    Cells number at most 2 ** MAX_CELL_LINES, which bounds what is broadcast. Vectors of cells that
    no query asks are not shuffled.
    """
    def blocks(of: int) -> Column:
        return F.ceil(F.count("*") / of).cast("int")

    asked = queries.select("vector_key", "vector", "bound", F.explode("cells").alias("cell"))
    plan = F.broadcast(vectors.groupBy("cell").agg(blocks(BLOCK_VECTORS).alias("blocks")).join(
        asked.groupBy("cell").agg(blocks(BLOCK_QUERIES).alias("query_blocks")), "cell"))

    def dealt(key: str, parts: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    searched = vectors.join(plan, "cell").select(
        "cell", dealt("id", "blocks").alias("block"), every("query_blocks").alias("query_block"), "id", "vector",
        F.lit(None).cast("string").alias("vector_key"), F.lit(None).cast("double").alias("bound"))
    asking = asked.join(plan, "cell").select(
        "cell", every("blocks").alias("block"), dealt("vector_key", "query_blocks").alias("query_block"),
        F.lit(None).cast("long").alias("id"), "vector", "vector_key", "bound")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["vector_key"].notna().to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"vector_key": [], "id": [], "score": []})
        values = matrix(group["vector"])
        found, _ = search_block(group["id"].to_numpy()[~asks].astype(np.int64), values[~asks], values[asks],
                                group["bound"].to_numpy(float)[asks], count)
        return pd.DataFrame({"vector_key": np.repeat(group["vector_key"].to_numpy()[asks], [len(ids) for ids, _ in found]),
                             "id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found])})

    return searched.unionByName(asking).groupBy("cell", "block", "query_block").applyInPandas(
        search, "vector_key string, id long, score double")


def first_rows(rows: DataFrame, count: int, group: str, *order: str) -> DataFrame:
    """The first ``count`` rows of each group, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, count: int) -> DataFrame:
    """The ``count`` nearest other vectors of every query: query_id, rank, id, score (distance).

    ``is_query`` is a condition on ``id``.
    """
    rows = usable(vectors, id_column, vector_column)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0))
    lines = min(MAX_CELL_LINES, max(0, int(np.ceil(np.log2(size["count"] / CELL_VECTORS))))) if size else 0
    middles = np.zeros(0)
    if lines:
        sample = rows.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toPandas()
        middles = np.median(project(np.unique(matrix(sample["vector"]), axis=0), lines), axis=0)
    bits = 1 << np.arange(lines)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=(project(matrix(batch["vector"]), lines) > middles) @ bits)

    def touched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lines of which a query's window keeps to one side, and those where that is the upper side."""
        for batch in batches:
            if len(batch):
                places = project(matrix(batch["vector"]), lines) - middles
                window = CELL_REACH * batch["bound"].to_numpy(float)[:, None] + 1e-9
                yield batch.assign(one_sided=(np.abs(places) > window) @ bits, upper=(places > window) @ bits)

    # One more than asked for, as a query finds itself too.
    wanted = count + 1
    by_id = F.dense_rank().over(Window.partitionBy("vector_key").orderBy("id"))
    kept = rows.withColumn("copy", by_id).where(F.col("copy") <= wanted).dropDuplicates(["vector_key", "id"])
    vector_type = rows.schema["vector"].dataType.simpleString()
    kept = stored(kept.select("id", "vector").mapInPandas(deal, f"id long, vector {vector_type}, cell long"), "vector-cells")

    asked = rows.where(is_query)
    questions = stored(asked.select("vector_key", "vector").dropDuplicates(["vector_key"]).mapInPandas(
        deal, f"vector_key string, vector {vector_type}, cell long"), "vector-queries")
    home = stored(first_rows(search_cells(
        kept, questions.select("vector_key", "vector", F.lit(float("inf")).alias("bound"), F.array("cell").alias("cells")),
        wanted), wanted, "vector_key", "score", "id").drop("rank"), "own-cell-neighbours")
    found = home
    if lines:
        bounds = home.groupBy("vector_key").agg(
            F.when(F.count("*") == wanted, F.max("score")).otherwise(float("inf")).alias("bound"))
        bounded = questions.join(bounds, "vector_key", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        routed = bounded.select("vector_key", "vector", "cell", "bound").mapInPandas(
            touched, f"vector_key string, vector {vector_type}, cell long, bound double, one_sided long, upper long")
        cells = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << lines) - 1).cast("long")),
                         lambda c: (c.bitwiseAND(F.col("one_sided")) == F.col("upper")) & (c != F.col("cell")))
        away = stored(routed.select("vector_key", "vector", "bound", cells.alias("cells")), "vector-routes")
        found = first_rows(home.unionByName(search_cells(kept, away, wanted)), wanted, "vector_key", "score", "id").drop("rank")

    # Many queries may share one vector; salts spread them over tasks.
    salts = 16
    answers = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    askers = asked.select(F.col("id").alias("query_id"), "vector_key").distinct().withColumn(
        "salt", F.pmod(F.xxhash64("query_id"), F.lit(salts)).cast("int"))
    others = askers.join(answers, ["vector_key", "salt"]).where(F.col("query_id") != F.col("id"))
    return first_rows(others, count, "query_id", "score", "id").select("query_id", "rank", "id", "score")
