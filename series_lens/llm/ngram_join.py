"""Documents linked by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form one node. All n-grams are ordered from rare to common, and each
set proposes only its first ones, as many as its size demands: two sets that are similar enough share
one of those, whatever the order. Text that many documents have in common comes last in the order and
so gathers nobody, unless it makes up most of a document.

Nodes that share a proposed n-gram form chains. Within a chain, those that share a band of MinHash
values are gathered in blocks: a few common words or one common passage join nobody that way. Two sets
exactly at a required similarity of 0.85 share no band with a probability of 6e-11, at 0.8 with one of
5e-8, and more similar sets even less.

Each block multiplies its sparse document by n-gram matrix with itself, some columns at a time. That
gives exact overlap counts; pairs below the overlap that their sizes demand are discarded. A block with
many documents is cut into tiles of bounded size that meet in pairs, and a tile returns no more links
than it has documents, enough to keep its documents connected.

Null and empty texts have no n-grams and are linked with nothing. Repeated rows belong to one group.
Rows without a doc_id take part, but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.llm.components import components
from series_lens.llm.storage import stored
from series_lens.llm.words import hash_runs, hash_words, mix, slices, text_bytes, word_spans

WORDS = 4
PERCENT = 85
BANDS, ROWS = 32, 4
# N-grams are counted in this many cells of one table; those that share a cell count as equally common.
CELL_BITS, CHUNK_BITS = 22, 12
TILE_DOCUMENTS, TILE_NGRAMS = 1024, 4_000_000
BLOCK_COLUMNS = 4096
# Proposals that a task compares among themselves before it passes them on.
HELD_PROPOSALS = 2_000_000
_NO_ID = -(2**63)
_draw = np.random.Generator(np.random.PCG64(6)).integers(1, 2**63, (2, BANDS * ROWS)).astype(np.uint64)
_FACTORS, _SHIFTS = _draw[0] | np.uint64(1), _draw[1]
_BAND = np.arange(BANDS, dtype=np.uint64)


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text makes one n-gram."""
    body, offsets = text_bytes(texts)
    starts, ends, before = word_spans(body, offsets)
    hashes = hash_words(body, starts, ends, lower=True)
    grams = hash_runs(hashes, words)
    out = []
    for first, end in zip(before[:-1], before[1:], strict=True):
        n = end - first
        if n >= words:
            out.append(np.unique(grams[first:end - words + 1]))
        else:
            out.append(hash_runs(hashes[first:end], int(n)) if n else np.empty(0, np.uint64))
    return out


def set_digest(ngrams: np.ndarray) -> bytes:
    """A 128-bit name of an n-gram set."""
    return xxhash.xxh3_128_digest(ngrams.tobytes())


def bands(ngrams: np.ndarray) -> np.ndarray:
    """One hash per band of MinHash values; similar sets share some."""
    lowest = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for k in range(0, len(ngrams), 2048):
        lowest = np.minimum(lowest, (ngrams[k:k + 2048, None] * _FACTORS ^ _SHIFTS).min(0))
    return mix(hash_rows(lowest.reshape(BANDS, ROWS)) + _BAND)


def hash_rows(values: np.ndarray) -> np.ndarray:
    """A hash of each row."""
    total = np.zeros(len(values), np.uint64)
    for column in values.T:
        total = mix(total ^ column)
    return total


def cells(ngrams: np.ndarray) -> np.ndarray:
    """The cell of the count table that each n-gram falls into."""
    return (ngrams & np.uint64(2**CELL_BITS - 1)).astype(np.int64)


def proposals(ngrams: np.ndarray, commonness: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, of which every set at least ``percent`` % similar proposes one too.

    Such a set shares at least ``percent`` % of these n-grams, so it can't miss more than the rest.
    """
    if not len(ngrams):
        return ngrams
    order = np.argsort(commonness[cells(ngrams)], kind="stable")
    return ngrams[order[:len(ngrams) + 1 + -len(ngrams) * percent // 100]]


def _count_cells(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition hold n-grams of each cell, up to 255, by chunks of cells."""
    counts = np.zeros(2**CELL_BITS, np.int64)
    for batch in batches:
        for part in slices(batch):
            held = np.concatenate([np.empty(0, np.uint64), *ngram_sets(part.column("text"), words)])
            counts += np.bincount(cells(held), minlength=len(counts))
    chunks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 2**CHUNK_BITS)
    used = np.flatnonzero(chunks.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([chunks[k].tobytes() for k in used], pa.binary())],
                                     names=["chunk", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The commonness of each cell, eight steps to a doubling of its count."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
            total = totals.setdefault(chunk, np.zeros(2**CHUNK_BITS, np.int64))
            total += np.frombuffer(counts.as_buffer(), np.uint8)
    steps = [np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(steps, pa.binary())], names=["chunk", "steps"])


def ngram_commonness(texts: DataFrame, words: int) -> np.ndarray:
    """How common the n-grams of each cell are in all texts, a table of fixed size."""
    counts = texts.select("text").mapInArrow(partial(_count_cells, words=words), "chunk long, counts binary")
    table = np.zeros((2**(CELL_BITS - CHUNK_BITS), 2**CHUNK_BITS), np.uint8)
    for row in counts.repartition("chunk").mapInArrow(_add_counts, "chunk long, steps binary").collect():
        table[row.chunk] = np.frombuffer(row.steps, np.uint8)
    return table.reshape(-1)


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int, commonness: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = ngram_sets(part.column("text"), words)
            rarest = [proposals(s, commonness, percent) for s in sets]
            cuts = np.cumsum([0, *map(len, rarest)]).astype(np.int32)
            keys = np.concatenate([np.empty(0, np.uint64), *rarest])
            banded = [bands(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_digest(s) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.view(np.int64))),
                 pa.array(banded, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "node", "rarest", "bands"])


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set to the first one at hand that proposes the same n-gram; the first is linked to itself.

    So an n-gram reaches the shuffle once per ``HELD_PROPOSALS``, however many documents propose it.
    """
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        lists = pa.chunked_array([part.column("rarest") for part in parts]).combine_chunks()
        sets = np.concatenate([part.column("set_key").to_numpy() for part in parts])
        ngram, holder = lists.flatten().to_numpy(), np.repeat(sets, lists.value_lengths().to_numpy())
        order = np.lexsort((holder, ngram))
        ngram, holder = ngram[order], holder[order]
        first = np.append(True, ngram[1:] != ngram[:-1])[:len(ngram)]
        lowest = holder[first][np.cumsum(first) - 1]
        kept = first | (holder != lowest)
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (ngram, holder, lowest)], names=["ngram", "a", "b"])

    parts, held = [], 0
    for batch in batches:
        parts.append(batch)
        held += len(batch.column("rarest").flatten())
        if held >= HELD_PROPOSALS:
            yield links(parts)
            parts, held = [], 0
    if parts:
        yield links(parts)


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index among the sets it is connected with, by exact overlaps."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int(shared.sum()), BLOCK_COLUMNS):
        low, high = np.searchsorted(column, (k, k + BLOCK_COLUMNS))
        block = np.zeros((len(sets), min(BLOCK_COLUMNS, int(shared.sum()) - k)), np.float32)
        block[owner[low:high], column[low:high] - k] = 1
        overlap += block @ block.T
    linked = (100 + percent) * overlap.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(1)
        if (lower == label).all():
            return label
        label = lower


def _link_tiles(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile of a partition whose rows are sorted by tile."""
    def links(texts: list[pa.Array]) -> pa.RecordBatch:
        sets = {set_digest(s): s for part in texts for s in ngram_sets(part, words)}
        names = list(sets)
        label = links_within(list(sets.values()), percent)
        far = np.flatnonzero(label != np.arange(len(names)))
        return pa.RecordBatch.from_arrays([pa.array([names[i] for i in far], pa.binary()),
                                           pa.array([names[label[i]] for i in far], pa.binary())], names=["a", "b"])

    key, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("block_key", "tile")], 1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)], strict=True):
            if start == end:
                continue
            if held and key != tuple(keys[start]):
                yield links(held)
                held = []
            key = tuple(keys[start])
            held.append(batch.column("text").slice(start, end - start))
    if held:
        yield links(held)


def group_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, per row.

    Two documents are linked if they share at least ``percent`` % of their distinct runs of ``words`` words.
    """
    keyed = documents.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(keyed.select("doc_id", "text", "text_key").mapInArrow(
        partial(_describe, words=words, percent=percent, commonness=ngram_commonness(documents, words)),
        f"doc_id {kind}, text_key long, n_shingles long, node binary, rarest array<long>, bands array<long>"), "ngram-sets")

    # One row per distinct set, with the row whose text stands for it.
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc")
    nodes = stored(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct(doc, "text_key")).alias("text_row"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "ngram-nodes")
    # Candidates go by short keys; two sets with one key would only share a block.
    set_key = F.xxhash64("node").alias("set_key")
    holders = rows.where("n_shingles > 0").select(set_key, "rarest").mapInArrow(_first_holders, "ngram long, a long, b long")
    across = holders.where("a = b").select("a", F.min("a").over(Window.partitionBy("ngram")).alias("b"))
    near = components(holders.where("a != b").select("a", "b").unionByName(across))

    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    candidates = stored(near.select(F.col("node").alias("set_key"), F.col("component").alias("chain"))
                        .join(nodes.withColumn("set_key", set_key), "set_key").drop("set_key", "first_id"), "candidates")

    # Within such a chain of sets, only those that also share MinHash values belong to one block.
    banded = candidates.select("node", "chain", F.explode("bands").alias("band"))
    shared = banded.groupBy("chain", "band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    blocks = components(banded.join(shared, ["chain", "band"]).select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())
    members = stored(members.join(candidates, "node").select("node", "component", "n_shingles", "text_row.*"), "block-members")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / TILE_DOCUMENTS), F.ceil(F.sum("n_shingles") / TILE_NGRAMS)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))
    # With several parts every tile holds two of them; with one part there is one tile.
    tiles = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(others, lambda k: k != F.col("part")),
        lambda k: F.least(k, F.col("part")) * F.col("parts") + F.greatest(k, F.col("part"))))
    placed = (members.join(sizes, "component").withColumn("part", part)
              .select("doc", "text_key", F.xxhash64("component").alias("block_key"), F.explode(tiles).alias("tile")))
    # The members grow with the documents, so they are never broadcast, however few they are.
    texts = (keyed.select("doc", "text_key", "text").join(placed.hint("merge"), ["doc", "text_key"])
             .select("block_key", "tile", "text").repartition("block_key", "tile")
             .sortWithinPartitions("block_key", "tile"))
    groups = components(texts.mapInArrow(partial(_link_tiles, words=words, percent=percent), "a binary, b binary"))

    named = nodes.select("node", "first_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(named.join(firsts, "component").select("node", "component_id"), "ngram-groups")
    return rows.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))).alias("component_id"))
