"""Log probabilities of documents under a causal self-attention model over subword ids.

Every lower-cased word becomes SentencePiece ids. Each next id is predicted by a few experts: tables of
which class of ids follows which, counted over all learning documents that belong to the expert's topic.
Self-attention over the ids so far weighs the experts. It sees each id as the evidence that it gives for
every topic. Ids too rare for a class of their own share one and are told apart by their
frequency. Texts are cut into blocks of ``BLOCK`` ids that also attend to the block before, so that windows
overlap and every id is scored once, in batches with a causal mask.

A word-frequency baseline is scored beside it. Counts, topics and attention are all learnt from every id of every
learning document. Topics start at single documents and are fitted in ``ROUNDS`` passes. Attention is trained in
numpy where the ids lie, each task going through all of its own, and the tasks' weights are averaged.

Null and empty texts hold only the end token. Repeated rows score alike. Without learning documents all ids
are equally likely. Other columns are kept; input columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.llm.storage import stored
from series_lens.llm.words import hash_words, slices, text_bytes, word_spans

TOPICS, CLASSES = 8, 1024
ROUNDS = 6
#: Topics start at some of so many documents' openings of so many ids.
_STARTS, _OPENING = 256, 512
BLOCK = 16
#: Tasks with few ids go through them again until they have made so many steps.
STEPS, BATCH, RATE = 300, 256, 0.03
DISCOUNT = 0.6
#: A word with a larger share of all tokens is looked up in every task; there are at most as many as its inverse.
FREQUENT = 2.0 ** -19
_END_KEY = 1
_BLOCKS_AT_ONCE = 256
_IDS_AT_ONCE = 200_000
#: Bytes of text worked on at once; taking words apart needs over twenty times as much memory.
_TEXT_AT_ONCE = 2_000_000
#: Words whose counts a task adds up before it hands them on.
_WORDS_AT_ONCE = 500_000
_ADDED = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class PieceIds:
    """Subword ids of words."""

    def __init__(self, model_bytes: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.size = self.library.vocab_size()
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()

    def encode(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        lengths = ends - starts + 1
        spaced = body.take(_ranges(starts, lengths), mode="clip")
        spaced[np.cumsum(lengths) - 1] = ord(" ")
        found = self.library.encode(spaced[:-1].tobytes().lower().decode("utf-8", "replace").split(" "), num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes


@cache
def _piece_ids(model_bytes: bytes) -> PieceIds:
    return PieceIds(model_bytes)


@dataclass
class Tokens:
    """Words and subword ids of some texts; every text ends with the end id.

    ``words`` are hashes of distinct words, and ``kind`` tells which of them stands at each place.
    """

    words: np.ndarray
    before: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    kind: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as each length says."""
    upto = np.cumsum(lengths)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + lengths, lengths)


def _distinct_words(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words, and which of them stands at each place."""
    return np.unique(hash_words(body, starts, ends, lower=True), return_inverse=True)


def tokens_of(texts: pa.Array, pieces: PieceIds) -> Tokens:
    """Word hashes and subword ids of every text."""
    body, offsets = text_bytes(texts)
    starts, ends, before = word_spans(body, offsets)
    words, kind = _distinct_words(body, starts, ends)
    place = np.empty(len(words), np.int64)
    place[kind] = np.arange(len(kind))
    flat, sizes = pieces.encode(body, starts[place], ends[place])
    per_word = sizes[kind]
    upto = np.concatenate([[0], np.cumsum(per_word)])[before]
    first = upto + np.arange(len(upto))
    ids = np.full(first[-1], pieces.end, np.int32)
    inside = np.ones(len(ids), bool)
    inside[first[1:] - 1] = False
    ids[inside] = flat[_ranges((np.cumsum(sizes) - sizes)[kind], per_word)]
    return Tokens(words, before, ids, first, kind)


def _previous(ids: np.ndarray, first: np.ndarray, begin: int) -> np.ndarray:
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[first[:-1]] = begin
    return before


def first_topics(openings: list[np.ndarray], size: int) -> np.ndarray:
    """Log probabilities of ids in each topic, each taken from one document's opening.

    Each topic starts at the one of a few openings that explains most of what the topics so far don't.
    """
    if not openings:
        return np.zeros((size, TOPICS), np.float32)
    used, column = np.unique(np.concatenate(openings), return_inverse=True)
    row = np.repeat(np.arange(len(openings)), [len(x) for x in openings])
    counts = np.zeros((len(openings), len(used)), np.float32)
    np.add.at(counts, (row, column), 1)
    overall = counts.sum(0) + 0.5
    overall /= overall.sum()
    rate, fit = np.empty((len(used), 0)), counts @ np.log(overall)
    draw = np.random.default_rng(5)
    for _ in range(TOPICS):
        seeds = counts[draw.integers(0, len(counts), 32)] + 20 * overall
        seeds = np.log(seeds / seeds.sum(1, keepdims=True)).T
        fits = np.maximum(counts @ seeds, fit[:, None])
        best = fits.sum(0).argmax()
        rate, fit = np.concatenate([rate, seeds[:, best:best + 1]], 1), fits[:, best]
    out = np.full((size, TOPICS), np.log(0.5 / counts.sum()), np.float32)
    out[used] = rate
    return out


def _id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of stored texts and where each text starts, about ``_IDS_AT_ONCE`` at a time or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("ids").cast(pa.large_binary())
        upto = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] // 4
        ids = np.frombuffer(texts.buffers()[2], np.int32, upto[-1])
        cuts = np.unique(np.append(np.searchsorted(upto, np.arange(upto[0], upto[-1], _IDS_AT_ONCE)), len(texts)))
        for a, b in pairwise(cuts.tolist()):
            yield ids[upto[a]:upto[b]], upto[a:b + 1] - upto[a]


def _topic_of(ids: np.ndarray, first: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """The topic that explains each text best."""
    return np.stack([np.add.reduceat(rate[ids], first[:-1]) for rate in np.ascontiguousarray(topics.T)]).argmax(0)


def fit_topics(texts: DataFrame, size: int) -> np.ndarray:
    """Log probabilities of ids in each topic, when every text belongs to the topic that explains it best."""
    openings = (texts.select(F.xxhash64("ids").alias("draw"), F.substring("ids", 1, 4 * _OPENING).alias("ids"))
                .orderBy("draw", "ids").limit(_STARTS).toArrow())
    topics = first_topics([np.frombuffer(x, np.int32) for x in openings.column("ids").to_pylist()], size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * TOPICS, np.int64)
        for ids, first in _id_slices(batches):
            topic = np.repeat(_topic_of(ids, first, topics), np.diff(first))
            seen += np.bincount(ids * TOPICS + topic, minlength=len(seen))
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen[place])], names=["place", "n"])

    for _ in range(ROUNDS if openings.num_rows else 0):
        # At most one row per id and topic.
        rows = texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        seen = np.zeros(size * TOPICS)
        seen[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
        seen = seen.reshape(size, TOPICS)
        overall = seen.sum(1, keepdims=True) + 0.5
        rate = seen + 20 * overall / overall.sum()
        topics = np.log(rate / rate.sum(0)).astype(np.float32)
    return topics


@dataclass
class Attention:
    """Weights of the attention over topic evidence."""

    query: np.ndarray
    key: np.ndarray
    seen: np.ndarray
    last: np.ndarray

    @classmethod
    def start(cls) -> Attention:
        square = np.eye(TOPICS, dtype=np.float32)
        return cls(np.zeros((TOPICS + 1, TOPICS), np.float32), 0.3 * square, 8 * square,
                   np.zeros((TOPICS + 1, TOPICS), np.float32))


_CAUSAL = np.concatenate([np.ones((BLOCK, BLOCK)), np.tril(np.ones((BLOCK, BLOCK)))], 1).astype(np.float32)


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id at every place of every block, which of them exist, and which blocks start a text."""
    lengths = np.diff(first)
    count = -(-lengths // BLOCK)
    starts = np.repeat(first[:-1] - BLOCK * (np.cumsum(count) - count), count) + BLOCK * np.arange(count.sum())
    place = starts[:, None] + np.arange(BLOCK)
    real = place < np.repeat(first[1:], count)[:, None]
    opening = np.zeros(len(starts), bool)
    opening[np.cumsum(count) - count] = True
    return np.minimum(place, max(first[-1] - 1, 0)), real, opening


def _turned(values: np.ndarray) -> np.ndarray:
    """Each block's matrix transposed; products with a copy in order are faster."""
    return np.ascontiguousarray(values.transpose(0, 2, 1))


def _attend(query: np.ndarray, key: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Attention of each id in a block to itself and those before it, as far back as the last block; not yet shares."""
    weight = query @ _turned(key)
    np.clip(weight, -60, 60, out=weight)
    np.exp(weight, out=weight)
    weight *= _CAUSAL
    weight[opening, :, :BLOCK] = 0
    return weight


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis in every place of it; a product is faster than a sum over so few values."""
    return (values.reshape(-1, TOPICS) @ np.ones((TOPICS, TOPICS), np.float32)).reshape(values.shape)


def _with_block_before(values: np.ndarray) -> np.ndarray:
    before = np.zeros_like(values)
    before[1:] = values[:-1]
    return np.concatenate([before, values], 1)


class Training:
    """Maximises the mixed probability of the next ids by gradient steps with momentum."""

    def __init__(self, experts: Experts, begin: int):
        self.experts, self.begin = experts, begin
        # The last column adds up the attention and holds the weights that don't depend on evidence.
        self.evidence = np.concatenate([experts.evidence, np.ones((len(experts.evidence), 1), np.float32)], 1)
        self.model, self.steps, self.blocks = Attention.start(), 0, 0
        self.values = [self.model.query, self.model.key, self.model.seen, self.model.last]
        self.mean, self.spread = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values]
        self.draw = np.random.default_rng(7)

    def learn(self, ids: np.ndarray, first: np.ndarray) -> None:
        """Go through all blocks of some texts once, in any order."""
        place, real, opening = _blocks(first)
        read, kind = _previous(ids, first, self.begin), self.experts.kind
        pair, follows = kind[read] * CLASSES + kind[ids], self.experts.follows.reshape(-1, TOPICS)
        for at in np.array_split(self.draw.permutation(len(place)), -(-len(place) // BATCH)):
            own = place[at]
            # What lies before an opening block belongs to another text, and is not attended to.
            near = self.evidence.take(read[np.concatenate([place[at - 1], own], 1)], 0)
            self.step(near, follows.take(pair[own], 0), real[at][:, :, None].astype(np.float32), opening[at])
        self.blocks += len(place)

    def step(self, near: np.ndarray, likely: np.ndarray, there: np.ndarray, opening: np.ndarray) -> None:
        """One step on blocks with the evidence of the ids attended to, the last of which are their own, and every expert's
        probability of the id after each."""
        model, own = self.model, np.ascontiguousarray(near[:, BLOCK:])

        def times(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return (x.reshape(-1, x.shape[2]) @ y).reshape(*x.shape[:2], -1)

        query, key = times(own, model.query), times(near, np.pad(model.key, ((0, 1), (0, 0))))
        weight = _attend(query, key, opening)
        seen = weight @ near
        total = np.repeat(seen[:, :, -1], TOPICS).reshape(*seen.shape[:2], TOPICS)
        seen = seen[:, :, :-1] / total
        gate = np.exp(np.clip(times(seen, model.seen) + times(own, model.last), -60, 60))
        gate /= _sums(gate)
        joint = gate * likely
        slope = (joint / _sums(joint) - gate) * (there / float(there.sum()))
        back = times(slope, model.seen.T) / total
        through = np.concatenate([back, -_sums(back * seen)[:, :, :1]], 2) @ _turned(near)
        through *= weight

        def outer(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return x.reshape(-1, x.shape[2]).T @ y.reshape(-1, y.shape[2])

        slopes = [outer(own, through @ key), outer(near, through.transpose(0, 2, 1) @ query)[:-1],
                  outer(seen, slope), outer(own, slope)]
        self.steps += 1
        rate = RATE * min(1, (STEPS / self.steps) ** 0.5)
        for i, s in enumerate(slopes):
            self.mean[i] = 0.9 * self.mean[i] + 0.1 * s
            self.spread[i] = 0.99 * self.spread[i] + 0.01 * s ** 2
            self.values[i] += (rate * (self.mean[i] / (1 - 0.9 ** self.steps))
                               / (np.sqrt(self.spread[i] / (1 - 0.99 ** self.steps)) + 1e-8))


def fit_attention(texts: DataFrame, experts: Broadcast[Experts], begin: int) -> Attention:
    """Train on every stored text: each task on its own texts, then their weights are averaged by numbers of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, again = Training(experts.value, begin), []
        for ids, first in _id_slices(batches):
            if training.steps < STEPS:
                again.append((ids.copy(), first))
            training.learn(ids, first)
        blocks = training.blocks
        while again and training.steps < STEPS:
            for ids, first in again:
                training.learn(ids, first)
        if blocks:
            values = np.concatenate([v.ravel() for v in training.values]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * blocks),
                                              pa.array(np.full(len(values), blocks))], names=["place", "value", "blocks"])

    rows = (texts.mapInArrow(run, "place long, value double, blocks long").groupBy("place")
            .agg((F.sum("value") / F.sum("blocks")).alias("value")).toArrow().sort_by("place"))
    model = Attention.start()
    if rows.num_rows:
        values, upto = rows.column("value").to_numpy().astype(np.float32), 0
        for weights in (model.query, model.key, model.seen, model.last):
            weights[:] = values[upto:upto + weights.size].reshape(weights.shape)
            upto += weights.size
    return model


def _discounted(counts: np.ndarray, backing: np.ndarray) -> np.ndarray:
    """Shares of what follows, with ``DISCOUNT`` of every count given to the backing shares."""
    seen = counts.sum(1, keepdims=True)
    spared = DISCOUNT * (counts > 0).sum(1, keepdims=True)
    return np.where(seen > 0, (np.maximum(counts - DISCOUNT, 0) + spared * backing) / np.maximum(seen, 1),
                    backing).astype(np.float32)


@dataclass
class Experts:
    """What follows what in each topic: probabilities of the next class, and of an id in its class."""

    kind: np.ndarray
    follows: np.ndarray
    inside: np.ndarray
    evidence: np.ndarray

    @classmethod
    def count(cls, id_counts: np.ndarray, topic: np.ndarray, before: np.ndarray, after: np.ndarray, n: np.ndarray,
              kind: np.ndarray) -> Experts:
        """From the counts of every id in each topic and of every pair of classes."""
        pairs = np.zeros((CLASSES, CLASSES, TOPICS), np.float32)
        pairs[before, after, topic] = n
        total = id_counts.sum(1)
        inside = total + 0.5
        members = np.bincount(kind, inside, CLASSES)
        single = members / members.sum()
        whole = _discounted(pairs.sum(2), single)
        pairs = _discounted(pairs, whole[:, :, None])
        rate = id_counts + 20 * (inside / inside.sum())[:, None]
        evidence = np.log(rate / rate.sum(0))
        evidence -= evidence.mean(1, keepdims=True)
        return cls(kind, pairs, np.log10(inside / members[kind]).astype(np.float32),
                   np.clip(evidence, -4, 4).astype(np.float32))


def _classes(id_counts: np.ndarray) -> np.ndarray:
    """A class for each of the most frequent ids, and one for all others."""
    kind = np.full(len(id_counts), CLASSES - 1, np.int32)
    kind[np.argsort(-id_counts.sum(1), kind="stable")[:CLASSES - 1]] = np.arange(min(CLASSES - 1, len(id_counts)))
    return kind


def score_texts(tokens: Tokens, experts: Experts, model: Attention, begin: int) -> np.ndarray:
    """The log10 probability of each text's ids."""
    place, real, opening = _blocks(tokens.first)
    read, following = _previous(tokens.ids, tokens.first, begin), tokens.ids
    query = experts.evidence @ model.query[:-1] + model.query[-1]
    last = experts.evidence @ model.last[:-1] + model.last[-1]
    key = experts.evidence @ model.key
    seen = np.concatenate([experts.evidence @ model.seen, np.ones((len(key), 1), np.float32)], 1)
    follows, rows, every = experts.follows.reshape(-1, TOPICS), experts.kind * CLASSES, np.ones(TOPICS, np.float32)
    log = np.empty(len(following), np.float32)
    for start in range(0, len(place), _BLOCKS_AT_ONCE):
        chunk = slice(start, start + _BLOCKS_AT_ONCE)
        own = read[place[chunk]]
        context = _with_block_before(own)
        if start:
            context[0, :BLOCK] = read[place[start - 1]]
        gate = _attend(query.take(own, 0), key.take(context, 0), opening[chunk]) @ seen.take(context, 0)
        gate = gate[:, :, :-1] / gate[:, :, -1:] + last.take(own, 0)
        gate = np.exp(np.clip(gate, -60, 60))
        after = following[place[chunk]]
        likely = follows.take(rows[own] + experts.kind[after], 0)
        mixed = np.log10(np.einsum("bik,bik->bi", gate, likely) / (gate @ every)) + experts.inside[after]
        there = real[chunk]
        log[place[chunk][there]] = mixed[there]
    return np.add.reduceat(log.astype(float), tokens.first[:-1]) if len(log) else np.zeros(0)


def _corpus_tokens(documents: DataFrame, learn: Column, model_bytes: bytes) -> DataFrame:
    """Occurrences of words in some learning documents and in some of all, and, in other rows, the ids of each
    document, with ``learnt`` 1 for learning ones."""

    names = ["key", "learnt", "seen", "ids", "text_key"]

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        """Each word of some slices once; most of them stand in several."""
        key, learnt, seen = np.concatenate(found, 1)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        none = pa.nulls(len(first), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(np.add.reduceat(learnt[order], first)),
                                           pa.array(np.add.reduceat(seen[order], first)), none, none], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held, size = _piece_ids(model_bytes), [], 0
        for batch in batches:
            for part in slices(batch, limit=_TEXT_AT_ONCE):
                if not part.num_rows:
                    continue
                found = tokens_of(part.column("text"), pieces)
                learnt = part.column("learn").to_numpy(zero_copy_only=False)
                words, kind = found.words, found.kind
                inside = np.repeat(learnt, np.diff(found.before))
                texts = pa.array([found.ids[a:b].tobytes() for a, b in pairwise(found.first.tolist())], pa.binary())
                held.append(np.stack([
                    np.append(words.view(np.int64), _END_KEY),
                    np.append(np.bincount(kind, inside, len(words)), learnt.sum()).astype(np.int64),
                    np.append(np.bincount(kind, minlength=len(words)), len(learnt))]))
                size += len(words)
                if size > _WORDS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
                none = pa.nulls(len(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([none, pa.array(learnt.astype(np.int64)), none, texts, part.column("text_key").cast(
                    pa.binary())], names=names)
        if held:
            yield counted(held)

    rows = documents.select("text", "text_key", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, "key long, learnt long, seen long, ids binary, text_key binary")


def _text_scores(texts: DataFrame, experts: Broadcast[Experts], model: Attention, begin: int) -> DataFrame:
    """The score of each distinct text, by its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            scores = [score_texts(Tokens(none, none, ids, first), experts.value, model, begin)
                      for ids, first in _id_slices(iter([batch]))]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(np.concatenate(scores))],
                                                 names=["text_key", "score"])

    return texts.select("text_key", "ids").mapInArrow(run, "text_key binary, score double").groupBy("text_key").agg(
        F.max("score").alias("score"))


def _pair_counts(texts: DataFrame, topics: np.ndarray, size: int, begin: int) -> DataFrame:
    """How often each id follows each other one in the texts of every topic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, first in _id_slices(batches):
            topic = np.repeat(_topic_of(ids, first, topics), np.diff(first))
            pairs, n = np.unique((topic * size + _previous(ids, first, begin)) * size + ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["key", "learnt"])

    return texts.mapInArrow(run, "key long, learnt long").groupBy("key").agg(F.sum("learnt").alias("learnt"))


def _experts(pairs: DataFrame, size: int) -> Experts:
    """Pair counts, at most one per topic and pair of classes, as tables."""
    split = pairs.select((F.col("key") / size ** 2).cast("int").alias("topic"),
                         (F.floor(F.col("key") / size) % size).cast("int").alias("before"),
                         (F.col("key") % size).cast("int").alias("after"), "learnt")
    single = split.groupBy("topic", "after").agg(F.sum("learnt").alias("n")).toArrow()
    id_counts = np.zeros((size, TOPICS))
    id_counts[single.column("after").to_numpy(), single.column("topic").to_numpy()] = single.column("n").to_numpy()
    kind = _classes(id_counts)
    named = F.broadcast(pairs.sparkSession.createDataFrame(pa.table({"id": np.arange(size), "kind": kind})))
    rows = (split.join(named.select(F.col("id").alias("before"), F.col("kind").alias("a")), "before")
            .join(named.select(F.col("id").alias("after"), F.col("kind").alias("b")), "after")
            .groupBy("topic", "a", "b").agg(F.sum("learnt").alias("n")).toArrow())
    return Experts.count(id_counts, *(rows.column(c).to_numpy() for c in ("topic", "a", "b", "n")), kind)


def score_documents(documents: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """Add ``score``, the log10 probability of the text, to rows of ``doc_id, text``, learning from rows that ``learn`` marks.

    Also adds ``n_tokens`` (words and one end), ``n_known`` (those of learning documents), ``train_tokens`` (all tokens
    there) and ``base_score``, the log10 probability by smoothed word frequencies.
    """
    names = documents.drop(*_ADDED).columns
    # Equal texts score alike, so scores are brought back to the rows by a digest of the text.
    plain = documents.drop(*_ADDED).withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    with open(model_file, "rb") as f:
        model_bytes = f.read()
    pieces = _piece_ids(model_bytes)
    tokens = stored(_corpus_tokens(plain, learn, model_bytes), "corpus-tokens")
    words = stored(tokens.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.sum("learnt").alias("learnt"), F.sum("seen").alias("seen")), "corpus-words")
    every = tokens.where(F.col("ids").isNotNull())
    texts = every.where(F.col("learnt") == 1).select("ids")
    topics = fit_topics(texts, pieces.size)
    # Tasks share one copy of the tables; as part of their functions each worker would hold them twice.
    experts = documents.sparkSession.sparkContext.broadcast(
        _experts(stored(_pair_counts(texts, topics, pieces.size, pieces.begin), "pair-counts"), pieces.size))
    model = fit_attention(texts, experts, pieces.begin)

    learnt, distinct, seen = words.agg(F.sum("learnt"), F.count_if(F.col("learnt") > 0), F.sum("seen")).first()
    learnt, seen = learnt or 0, seen or 0
    scale = float(np.log10(learnt + 0.5 * (distinct + 1)))
    # At most 1 / FREQUENT words.
    frequent = words.where(F.col("seen") >= seen * FREQUENT).select("key", "learnt").toArrow().sort_by("key")
    keys, times = frequent.column("key").to_numpy(), frequent.column("learnt").to_numpy()
    kept_names = [n for n in plain.columns if n != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_times = times[np.searchsorted(keys, _END_KEY)]
        for batch in batches:
            for part in slices(batch, limit=_TEXT_AT_ONCE):
                if not part.num_rows:
                    continue
                body, offsets = text_bytes(part.column("text"))
                starts, ends, before = word_spans(body, offsets)
                words, kind = _distinct_words(body, starts, ends)
                words = words.view(np.int64)
                at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                listed = keys[at] == words
                value = np.where(listed, np.log10(times[at] + 0.5), 0)[kind]
                known = (listed & (times[at] > 0))[kind]
                upto = np.concatenate([[0], np.cumsum(value)])[before]
                n_known = np.concatenate([[0], np.cumsum(known)])[before]
                rare = ~listed[kind]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(rare)])[before], pa.int32()),
                    pa.array(words[kind[rare]]))
                n_tokens = np.diff(before) + 1
                yield pa.RecordBatch.from_arrays([
                    *(part.column(n) for n in kept_names), pa.array(n_tokens), pa.array(np.diff(n_known) + (end_times > 0)),
                    pa.array(np.diff(upto) + np.log10(end_times + 0.5) - n_tokens * scale), lists],
                    names=[*kept_names, "n_tokens", "n_known", "base_score", "rare"])

    zero = F.lit(0).cast("long")
    schema = plain.drop("text").select("*", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"),
                                       F.array(zero).alias("rare")).schema
    scored = stored(plain.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "learnt"), "key")
            .groupBy("row").agg(F.sum(F.log10(F.col("learnt") + 0.5)).alias("more"), F.count_if(F.col("learnt") > 0).alias("n")))
    scores = _text_scores(every, experts, model, pieces.begin)
    return scored.drop("rare").join(rare, "row", "left").join(scores, "text_key").select(
        *(n for n in names if n != "text"), "n_tokens", (F.col("n_known") + F.coalesce("n", zero)).alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
