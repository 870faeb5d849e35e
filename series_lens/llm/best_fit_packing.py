"""Packing of token pieces into sequences of a fixed capacity, by bin completion.

Documents become token pieces no longer than a sequence. Only the number of pieces of each length,
at most one number per possible length, goes to the planner. It fills sequences around the largest
piece left: it lists fillings that no other filling dominates, takes the tightest as often as the
counts allow, and so reaches a best-fit plan. While a plan with fewer sequences could exist, it
backtracks and prunes every branch whose waste rules out an improvement. The plan then gives each
piece its sequence and offset from its rank among pieces of its length.

Null texts count as empty; an empty text is one piece holding only the separator. Repeated rows are
packed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.llm.memo import Memo
from series_lens.llm.words import slices

MAX_FILLINGS = 8
MAX_TRIALS = 400
MAX_NODES = 4000


def _dominated(filling: tuple[int, ...], waste: int, others: int) -> bool:
    """Whether one unused piece could replace part of the filling and leave less or simpler rest.

    ``others`` has a bit for each length with unused pieces. A piece dominates several that sum to
    its length or less, and a single smaller one, if the filling still fits.
    """
    one = many = 0
    for x in filling:
        many |= (many | one) << x
        one |= 1 << x
    spread, width = (one | many) << 1 if waste else 0, 1
    while width < waste:
        step = min(width, waste - width)
        spread |= spread << step
        width += step
    return bool((spread | many) & others)


def undominated_fillings(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` from the available lengths (ascending), tightest first.

    The first filling takes the largest piece that fits, again and again. The search for tighter ones
    stops after ``MAX_TRIALS`` steps or ``MAX_FILLINGS`` fillings without waste.
    """
    left, at, largest_first = room, bisect_right(lengths, room) - 1, ()
    while at >= 0:
        taken = min(counts[lengths[at]], left // lengths[at])
        largest_first += (lengths[at],) * taken
        left -= taken * lengths[at]
        at = min(at, bisect_right(lengths, left)) - 1
    found = [(left, largest_first)]
    stack = [(room, bisect_right(lengths, room) - 1, ())]
    tight = 0
    for _ in range(MAX_TRIALS):
        if not stack or tight >= MAX_FILLINGS:
            break
        left, at, chosen = stack.pop()
        while at >= 0 and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at -= 1
        if at < 0:
            found.append((left, chosen))
            tight += left == 0
            continue
        x = lengths[at]
        exact = bisect_left(lengths, left - x, 0, at + 1)
        if at:
            stack.append((left, at - 1, chosen))
        stack.append((left - x, min(at, bisect_right(lengths, left - x) - 1), (*chosen, x)))
        if x < left and exact <= at and lengths[exact] == left - x and \
                (*chosen, x).count(left - x) < counts[left - x]:
            found.append((0, (*chosen, x, left - x)))
            tight += 1
            stack.pop()
    found.sort(key=lambda f: (f[0], len(f[1])))
    bits = sum(1 << x for x in lengths)
    kept = []
    for waste, filling in dict.fromkeys(found):
        used = Counter(filling)
        others = bits - sum(1 << x for x, n in used.items() if n >= counts[x])
        if not _dominated(filling, waste, others):
            kept.append(filling)
    return kept[:MAX_FILLINGS] or [found[0][1]]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences and how many sequences have them, in as few sequences as are found.

    After the first complete plan, at most ``MAX_NODES`` further steps look for a better one.
    """
    counts = {x: n for x, n in counts.items() if n > 0}
    lengths = sorted(counts)
    total = sum(x * n for x, n in counts.items())
    least = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    best_bins = float("inf")
    path: list[tuple[tuple[int, ...], int]] = []
    bins, nodes = 0, 0

    def options() -> Iterator[tuple[tuple[int, ...], int]]:
        largest = lengths[-1]
        counts[largest] -= 1
        fillings = undominated_fillings(lengths if counts[largest] else lengths[:-1], counts, capacity - largest)
        counts[largest] += 1
        most = []
        for filling in fillings:
            content = (largest, *filling)
            most.append((content, min(counts[x] // n for x, n in Counter(content).items())))
        yield from most
        for content, times in most:
            while times > 1:
                times //= 2
                yield content, times

    def change(content: tuple[int, ...], times: int) -> None:
        """Take pieces out of the counts, or put them back if ``times`` is negative."""
        nonlocal total, bins
        for x, n in Counter(content).items():
            had = counts[x]
            counts[x] = had - n * times
            if not counts[x]:
                lengths.pop(bisect_left(lengths, x))
            elif not had:
                insort(lengths, x)
        total -= sum(content) * times
        bins += times

    frames = [options()] if lengths else []
    while frames and best_bins > least and (not best or nodes < MAX_NODES):
        nodes += bool(best)
        step = next(frames[-1], None) if bins + -(-total // capacity) < best_bins else None
        if step is None:
            frames.pop()
            if path:
                content, times = path.pop()
                change(content, -times)
            continue
        change(*step)
        path.append(step)
        if lengths:
            frames.append(options())
            continue
        if bins < best_bins:
            best, best_bins = list(path), bins
        content, times = path.pop()
        change(content, -times)
    return best


def pack(pieces: DataFrame, capacity: int, *order: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell rows apart; rows equal in all of them may change places.
    ``pieces`` is read twice, so it should be a stored table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots: list[tuple[int, int, int, int, int]] = []
    used: Counter[int] = Counter()
    bins = 0
    for content, times in plan_sequences(counts, capacity):
        offset = 0
        for x, n in Counter(content).items():
            slots.append((x, used[x], bins, n, offset))
            used[x] += n * times
            offset += n * x
        bins += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("length", "rank_group").count()
              .select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank")))
    ranked = (grouped.withColumn("piece_rank", F.row_number().over(
                  Window.partitionBy("length", "rank_group").orderBy(*order)) - 1)
              .join(starts, ["length", "rank_group"])
              .select(*pieces.columns, (F.col("first_rank") + F.col("piece_rank")).alias("piece_rank")))
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("piece_rank").to_numpy(zero_copy_only=False).astype(np.int64)
            x, first, sequence, n, offset = table[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            turn = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence + turn // n), pa.array(offset + turn % n * x)],
                names=[*names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(run, schema)


@cache
def _tokenizer(definition: str) -> Memo:
    """Ids of a text between blanks, as unsigned 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return Memo(lambda word: np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes())


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, separator: int = 0) -> DataFrame:
    """Token ids of each whole text and a separator, cut into pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, and ids (binary,
    unsigned 32-bit little-endian). The tokenizer must drop white space, so that a text's ids are
    those of its parts between blanks and line breaks, which are remembered.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(definition)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                    rows += [(doc_id, i, i * capacity, len(cut) // 4, cut) for i, cut in enumerate(
                        ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity))]
                kinds = (part.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    if rows else [pa.array([], kind) for kind in kinds],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")
