"""Detection of periodic runs: stretches of text in which a group of words repeats itself.

A run is a longest stretch of consecutive words with smallest period q, at least two periods and
``SHORTEST`` words long. Periods up to ``SHORT_PERIODS`` are found by comparing each word with the
one q places on. Longer ones come from string synchronising sets. For each scale t, a position
belongs to the set if a hash chosen from the t-word phrases around it falls on either end of its
neighbourhood. That depends only on the 2t words that follow, so equal passages have the same
positions, and two positions with equal contexts, 3t to 6t words apart, propose their distance as a
period. Phrases with a period up to t / 3 stay out of the sets, as their positions would lie too close;
where two such regions of one period meet, their shifts supply the periods that the sets leave out.
Every proposed period is confirmed word by word.

Null and empty texts have no words and no runs. Repeated rows give equal results. Other columns are
kept; input columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.llm.words import hash_words, mix, slices, text_bytes, word_spans

SHORTEST = 12
SHORT_PERIODS = 8
FIRST_SCALE = 3
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(2**64 - 1)
_STEP = 64


def _extend(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest run around ``at`` in which words one period apart are equal: its start and end."""
    last, size = at, _STEP
    while True:
        later = words[last + period:last + period + size]
        differ = np.flatnonzero(words[last:last + len(later)] != later)
        if len(differ) or len(later) < size:
            last += int(differ[0]) if len(differ) else len(later)
            break
        last, size = last + size, size * 2
    first, size = at, _STEP
    while first:
        start = max(first - size, 0)
        differ = np.flatnonzero(words[start:first] != words[start + period:first + period])
        if len(differ):
            first = start + int(differ[-1]) + 1
            break
        first, size = start, size * 2
    return first, last + period


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    """Stretches of at least two periods, for each short period: rows of start, end, period."""
    found = []
    for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, bool)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= 2 * period
        found.append(np.stack([starts[long], ends[long], np.full(long.sum(), period)], 1))
    return found


def _synchronising(phrases: np.ndarray, scale: int, runs: np.ndarray, size: int) -> np.ndarray:
    """Positions of the synchronising set of a scale, from hashes of its phrases."""
    ids = phrases.copy()
    # Phrases inside runs of small periods.
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(len(ids) + 1, np.int32)
    np.add.at(change, periodic[:, 0], 1)
    np.add.at(change, periodic[:, 1] - scale + 1, -1)
    ids[np.cumsum(change[:-1]) > 0] = _NEVER
    least, width = ids, 1
    while 2 * width <= scale + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = scale + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    least = least[:max(size - 2 * scale + 1, 0)]
    ends = np.minimum(ids[:len(least)], ids[scale:scale + len(least)])
    return np.flatnonzero((least == ends) & (least != _NEVER))


def _confirm(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Stretches of two periods or more around the proposed places."""
    size = len(words)
    keys = np.unique(periods * size + places)
    found, k = [], 0
    while k < len(keys):
        period, at = divmod(int(keys[k]), size)
        start, end = _extend(words, at, period)
        if end - start >= 2 * period:
            found.append((start, end, period))
        # Later proposals inside this stretch would find it again.
        k = max(k + 1, int(np.searchsorted(keys, period * size + end - period)))
    return np.array(found, np.int64).reshape(-1, 3)


def _meeting_regions(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs around places where two stretches of one small period meet out of step."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 3 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    near = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    found = []
    for (l1, r1, p), (l2, r2, _) in zip(runs[near].tolist(), runs[near + 1].tolist(), strict=True):
        root, turned = words[l2:l2 + p], words[l1:l1 + 2 * p]
        shift = next((s for s in np.flatnonzero(turned[:p] == root[0]).tolist()
                      if np.array_equal(turned[s:s + p], root)), None)
        if shift is None:
            continue
        periods = np.arange((l2 - l1 - shift) % p or p, min(r1 - l1, r2 - l2) + 1, p)
        inner = (periods < l2 - l1) & (periods < r2 - r1)
        found.append(np.stack([l2 - periods, r1 + periods, periods], 1)[inner])
        for period in periods[~inner].tolist():
            start, end = _extend(words, max(l1, l2 - period), period)
            if end - start >= 2 * period:
                found.append(np.array([[start, end, period]]))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word hashes: rows of start, end and period, by start and period.

    No run is longer than ``longest``, so larger scales are left out.
    """
    found = _short_periods(words)
    size, scale = len(words), FIRST_SCALE
    phrases = mix(words[:-2] * _FACTOR * _FACTOR + words[1:-1] * _FACTOR + words[2:]) if size > 2 else words[:0]
    while 6 * scale <= longest:
        contexts = mix(phrases[:-scale] * _FACTOR + phrases[scale:])
        places = _synchronising(phrases, scale, np.concatenate(found), size)
        near, step, proposed = contexts[places], 1, []
        while step < len(places):
            apart = places[step:] - places[:-step]
            if apart.min() >= 6 * scale:
                break
            chosen = (near[step:] == near[:-step]) & (apart >= 3 * scale) & (apart < 6 * scale)
            proposed.append((places[:-step][chosen], apart[chosen]))
            step += 1
        if proposed:
            found.append(_confirm(words, *(np.concatenate(x) for x in zip(*proposed, strict=True))))
        phrases, scale = contexts, scale * 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = np.concatenate([runs, _meeting_regions(words, runs)])
    # The same stretch is found for multiples of its period; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[first & (length >= SHORTEST) & (length >= 2 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of every text, and the text of each. ``before`` counts the words before each text.

    Texts of about the same length are searched together, apart from each other by marks that occur once.
    """
    n_words = np.diff(before)
    classes = np.frexp(n_words)[1]
    runs, texts = [np.empty((0, 3), np.int64)], [np.empty(0, np.int64)]
    for size_class in np.unique(classes[n_words >= SHORTEST]).tolist():
        members = np.flatnonzero((classes == size_class) & (n_words >= SHORTEST))
        starts = np.cumsum(n_words[members] + 1) - n_words[members] - 1
        total = int(starts[-1] + n_words[members[-1]] + 1)
        owner = np.repeat(np.arange(len(members)), n_words[members] + 1)
        source = np.arange(total) - starts[owner] + before[members][owner]
        marks = starts + n_words[members]
        source[marks] = 0
        words = hashes[source]
        words[marks] = mix(np.arange(1, len(members) + 1, dtype=np.uint64) * _FACTOR)
        found = find_runs(words, int(n_words[members].max()))
        holder = owner[found[:, 0]]
        found[:, :2] -= starts[holder, None]
        runs.append(found)
        texts.append(members[holder])
    order = np.argsort(np.concatenate(texts), kind="stable")
    return np.concatenate(runs)[order], np.concatenate(texts)[order]


def _joined(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray, before: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.concatenate([[0], np.cumsum(keep)])[before]
    starts, size = starts[keep], (ends - starts)[keep] + 1
    size[kept[1:][kept[1:] > kept[:-1]] - 1] -= 1  # no space after a text's last word
    upto = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(upto[-1]) + np.repeat(starts - upto[:-1], size)
    out = body[np.minimum(source, max(len(body) - 1, 0))]
    spaced = np.ones(len(size), bool)
    spaced[kept[1:][kept[1:] > kept[:-1]] - 1] = False
    out[upto[1:][spaced] - 1] = 32
    return pa.LargeStringArray.from_buffers(len(kept) - 1, pa.py_buffer(upto[kept].astype(np.int64)), pa.py_buffer(out))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            body, offsets = text_bytes(part.column("text"))
            starts, ends, before = word_spans(body, offsets)
            runs, texts = runs_of_texts(hash_words(body, starts, ends), before)
            first, end, period = runs.T
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, before[texts] + first + period, 1)
            np.add.at(change, before[texts] + end, -1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(texts, np.arange(part.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(first), pa.array(end - first), pa.array(period)],
                                           names=["start", "length", "period"]))
            text = _joined(body, starts, ends, np.cumsum(change[:-1]) == 0, before)
            yield pa.RecordBatch.from_arrays([*part.columns, lists, text.cast(pa.string())],
                                             names=[*part.schema.names, "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start and period) and ``collapsed`` to rows with ``text``.

    ``collapsed`` holds the text's words joined by one space, without those that any run contains after
    its first period.
    """
    plain = documents.drop("runs", "collapsed")
    schema = plain.select("*", F.lit(None).cast(RUNS_TYPE).alias("runs"), F.lit("").alias("collapsed")).schema
    return plain.mapInArrow(_search, schema)
