"""Document quality from a linear-chain conditional random field over lines.

The field labels each line good or bad from features of the line and its two neighbours and from the
label of the line before. Its forward-backward marginals, weighted by line length, give the score of
the document. In training, lines carry their document's label; at most ``MAX_TRAINING_DOCUMENTS``
labelled documents are used, the same ones in every run, and the fit needs no more memory than their
features.

Null and empty texts are one empty line and get a score too. Repeated rows score alike. All other
columns are kept. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.llm.words import hash_words, mix, slices, text_bytes, word_spans

MAX_TRAINING_DOCUMENTS = 20_000
STEPS, RATE, PENALTY = 200, 0.1, 1e-4
GOOD_FROM = 0.3

_UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_STOP[[ord(c) for c in ".,;:?'-"]] = True
_SPACE[[32, 9, 11, 12, 13]] = True
_SYMBOL[33:127] = True
_SYMBOL &= ~(_STOP | _DIGIT)
_SYMBOL[65:91] = _SYMBOL[97:123] = False
FEATURES = 9


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, each line's bytes, and the number of lines per text."""
    body, offsets = text_bytes(texts)
    breaks = np.flatnonzero(body == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    n_lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    size = ends - starts

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[body], dtype=np.int64)])
        return (total[ends] - total[starts]) / np.maximum(size, 1)

    word_starts, word_ends, _ = word_spans(body, offsets)
    line = np.searchsorted(starts, word_starts, "right") - 1
    hashes = hash_words(body, word_starts, word_ends)
    n_words = np.bincount(line, minlength=len(starts))
    distinct = np.unique(mix(line.astype(np.uint64)) ^ hashes, return_index=True)[1]
    n_distinct = np.bincount(line[distinct], minlength=len(starts))
    again = np.zeros(len(line), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    words = np.maximum(n_words, 1)
    features = np.stack([
        np.log1p(size) / 5, share(_UPPER), share(_DIGIT), share(_STOP), share(_SYMBOL), share(_SPACE),
        size / words / 10, n_distinct / words, np.bincount(line, again, len(starts)) / words], 1)
    return np.minimum(features, 5).astype(np.float32), size, n_lines


def with_neighbours(features: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after in its document, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    ends = np.cumsum(n_lines)
    before[ends - n_lines] = 0
    after[ends - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], 1)


def forward_backward(odds: np.ndarray, n_lines: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of label pairs.

    ``odds`` are a line's log odds of being good; ``links`` the 2 x 2 log weights of a label after
    another. All documents advance by one line at a time, longest first, so that the lines of one
    step lie together.
    """
    order = np.argsort(-n_lines, kind="stable")
    starts = (np.cumsum(n_lines) - n_lines)[order]
    lengths = n_lines[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left").tolist()
    steps = [slice(end - n, end) for n, end in zip(active, np.cumsum(active, dtype=np.int64).tolist(), strict=True)]
    place = np.concatenate([np.empty(0, np.int64), *(starts[:n] + t for t, n in enumerate(active))])
    good = np.exp(odds.clip(-60, 60) / 2)[place]
    bad = 1 / good
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(links).tolist()
    ahead_bad, ahead_good = np.empty_like(good), np.empty_like(good)
    back_bad, back_good = np.ones_like(good), np.ones_like(good)
    for t, (n, at) in enumerate(zip(active, steps, strict=True)):
        if t:
            before = slice(steps[t - 1].start, steps[t - 1].start + n)
            b, g = ahead_bad[before], ahead_good[before]
            reached_bad = bad[at] * (b * bad_bad + g * good_bad)
            reached_good = good[at] * (b * bad_good + g * good_good)
        else:
            reached_bad, reached_good = bad[at], good[at]
        total = reached_bad + reached_good
        ahead_bad[at], ahead_good[at] = reached_bad / total, reached_good / total
        # The way back needs the weights over the step's total.
        bad[at] /= total
        good[at] /= total
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at, before = steps[t], slice(steps[t - 1].start, steps[t - 1].start + active[t])
        later_bad, later_good = bad[at] * back_bad[at], good[at] * back_good[at]
        b, g = ahead_bad[before], ahead_good[before]
        pairs += [[b @ later_bad * bad_bad, b @ later_good * bad_good],
                  [g @ later_bad * good_bad, g @ later_good * good_good]]
        back_bad[before] = later_bad * bad_bad + later_good * bad_good
        back_good[before] = later_bad * good_bad + later_good * good_good
    marginals = np.empty_like(good)
    marginals[place] = ahead_good * back_good
    return marginals, pairs


@dataclass
class LineField:
    """Weights of the field."""

    weights: np.ndarray
    links: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The length-weighted share of good lines of each text."""
        features, size, n_lines = line_features(texts)
        good = forward_backward(with_neighbours(features, n_lines) @ self.weights, n_lines, self.links)[0]
        starts = np.cumsum(n_lines) - n_lines
        weight = np.maximum(size, 1).astype(float)
        return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def fit_field(features: np.ndarray, n_lines: np.ndarray, good: np.ndarray) -> LineField:
    """Maximise the likelihood of line labels by gradient steps with momentum.

    ``features`` as from ``line_features``, ``good`` the label of each document.
    """
    size = 3 * FEATURES + 1
    values = np.zeros(size + 4)
    if not len(good):
        return LineField(values[:size], np.zeros((2, 2)))
    inputs = with_neighbours(features, n_lines)
    scale = np.maximum(inputs.std(0), 1e-3)
    scale[-1] = 1
    inputs = inputs / scale
    label = np.repeat(good.astype(float), n_lines)
    observed = np.diag([((n_lines - 1) * (1 - good)).sum(), ((n_lines - 1) * good).sum()])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, STEPS + 1):
        odds = (inputs @ values[:size].astype(np.float32)).astype(float)
        marginals, pairs = forward_backward(odds, n_lines, values[size:].reshape(2, 2))
        missing = (label - marginals).astype(np.float32)
        slope = np.concatenate([inputs.T @ missing, (observed - pairs).ravel()]) / len(label)
        slope -= PENALTY * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        values = values + RATE * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.999 ** k)) + 1e-8)
    return LineField(values[:size] / scale, values[size:].reshape(2, 2))


def train(documents: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field to ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text)."""
    # At most MAX_TRAINING_DOCUMENTS rows, drawn by a hash of the id.
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
              .limit(MAX_TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, _, n_lines = line_features(part.column("text"))
                cuts = np.split(features, np.cumsum(n_lines)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality").cast(pa.int32()),
                     pa.array([x.tobytes() for x in cuts], pa.binary())], names=["doc_id", "quality", "features"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "text")
            .mapInArrow(run, "doc_id long, quality int, features binary").toArrow().sort_by("doc_id"))
    blocks = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows.column("features").to_pylist()]
    return fit_field(np.concatenate(blocks) if blocks else np.empty((0, FEATURES), np.float32),
                     np.array([len(b) for b in blocks], np.int64), rows.column("quality").to_numpy())


def score_documents(documents: DataFrame, field: LineField) -> DataFrame:
    """Add ``score``, 0 to 1, higher for better documents, to rows with ``text``."""
    plain = documents.drop("score")
    names = plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if part.num_rows:
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(field.scores(part.column("text")))],
                                                     names=[*names, "score"])

    return plain.mapInArrow(run, plain.select("*", F.lit(0.0).alias("score")).schema)
