"""Removal of long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. A window whose words also start in a document with a
smaller doc_id is removed, judged on the input as a whole. The work goes to what recurs:

1. Every window names one of its phrases of ``PHRASE`` words, the one with the smallest hash. Equal
   windows name equal phrases, and neighbouring windows mostly the same one. Only phrases named in
   two documents go on.
2. Each shard of documents compiles its recurring phrases into an Aho-Corasick automaton over word
   symbols and streams its documents through it. The occurrences confirm, word by word, where a
   passage may recur. Windows around one occurrence form a run.
3. Runs that equal a run of an earlier document go as a whole. Where an occurrence has different
   surroundings, its windows are compared one by one.

All comparisons aggregate the smallest doc_id per hash before rows meet, so a passage in very many
documents gathers nowhere. Words are runs of characters other than white space, kept unchanged.

Null and empty texts have no words. A null doc_id counts as smaller than all others. Rows that share
a doc_id count as one document and keep what they have in common. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.llm.storage import stored
from series_lens.llm.words import hash_runs, hash_words, mix, slices, text_bytes, word_spans

WINDOW, PHRASE = 50, 25
_NO_ID = -(2**63)
_NONE = np.uint64(2**64 - 1)
# Word symbols are code points from the private area up, clear of surrogates.
_FIRST_SYMBOL, _SYMBOLS = 0xE000, 0x110000 - 0xE000


def _row_key() -> list[Column]:
    """What ties results to their row: the document and a hash that tells its texts apart."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
            F.hash(F.coalesce("text", F.lit(""))).alias("text_key")]


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words before each text."""
    body, offsets = text_bytes(texts)
    starts, ends, before = word_spans(body, offsets)
    return hash_words(body, starts, ends), before


def _lowest_phrase(phrases: np.ndarray, windows: int) -> np.ndarray:
    """For each window the place of its phrase with the smallest hash, the first among equals."""
    lowest, place = phrases[:windows].copy(), np.zeros(windows, np.int64)
    for k in range(1, WINDOW - PHRASE + 1):
        other = phrases[k:k + windows]
        less = other < lowest
        lowest[less] = other[less]
        place[less] = k
    return place + np.arange(windows)


def _inside(before: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each window start, and whether the window ends in the same text."""
    text = np.searchsorted(before, np.arange(windows), "right") - 1
    return text, np.arange(windows) + WINDOW <= before[text + 1]


def _named_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, before = _text_words(part.column("text"))
            phrases = hash_runs(hashes, PHRASE)
            windows = max(0, len(hashes) - WINDOW + 1)
            named = np.unique(_lowest_phrase(phrases, windows)[_inside(before, windows)[1]])
            text = np.searchsorted(before, named, "right") - 1
            _, once = np.unique(mix(text.astype(np.uint64)) ^ phrases[named], return_index=True)
            named, text = named[once], text[once]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases[named].view(np.int64)), part.column("doc").take(rows), part.column("text_key").take(rows),
                 pa.array((named - before[text]).astype(np.int32))], names=["phrase", "doc", "text_key", "at"])


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of phrases that two documents name, from rows sorted by phrase and document.

    The first and last phrase of a batch may go on in another batch and always stay.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        phrase, doc = batch.column("phrase").to_numpy(), batch.column("doc").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
        ends = np.concatenate([starts[1:], [len(phrase)]])
        several = doc[starts] != doc[ends - 1]
        several[[0, -1]] = True
        yield batch.select(["doc", "text_key", "at"]).filter(pa.array(np.repeat(several, ends - starts)))


def locate_phrases(hashes: np.ndarray, before: np.ndarray, listed: list[np.ndarray]) -> np.ndarray:
    """Places of all occurrences, in any of the texts, of the phrases that start at the listed places.

    ``listed`` holds places by text, counted in words.
    """
    symbols = (hashes % np.uint64(_SYMBOLS) + np.uint64(_FIRST_SYMBOL)).astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, places in zip(before[:-1].tolist(), listed, strict=True):
        for at in places:
            automaton.add_word(symbols[start + at:start + at + PHRASE])
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    found = [start + end - PHRASE + 1 for start, stop in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)
             for end, _ in automaton.iter(symbols[start:stop])]
    return np.array(found, np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows around one occurrence of a recurring phrase, with a hash of every window."""
    for batch in batches:
        for part in slices(batch):
            hashes, before = _text_words(part.column("text"))
            windows = len(hashes) - WINDOW + 1
            if windows < 1:
                continue
            places = locate_phrases(hashes, before, part.column("places").to_pylist())
            phrases = np.full(len(hashes), _NONE)
            phrases[places] = hash_runs(hashes, PHRASE)[places]
            chosen = _lowest_phrase(phrases, windows)
            text, inside = _inside(before, windows)
            starts = np.flatnonzero(inside & (phrases[chosen] != _NONE))
            if not len(starts):
                continue
            keys = hash_runs(hashes, WINDOW)
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(starts) != 1) | (np.diff(chosen[starts]) != 0)
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(starts)))
            at = starts[first]
            # Two different sums over the windows' hashes, mixed with their order, name the run.
            order = (np.arange(len(starts)) - np.repeat(first, length)).astype(np.uint64)
            run = np.add.reduceat(mix(keys[starts] + mix(order)), first)
            rows = pa.array(text[at])
            bytes_of = keys[starts].astype("<u8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases[chosen[at]].view(np.int64)), pa.array(mix(run).view(np.int64)),
                 part.column("doc").take(rows), part.column("text_key").take(rows),
                 pa.array((at - before[text[at]]).astype(np.int32)), pa.array(length.astype(np.int32)),
                 pa.array([bytes_of[8 * a:8 * (a + n)] for a, n in zip(first.tolist(), length.tolist(), strict=True)], pa.binary())],
                names=["phrase", "run", "doc", "text_key", "at", "n_windows", "windows"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of the given runs."""
    for batch in batches:
        length = batch.column("n_windows").to_numpy()
        rows = np.repeat(np.arange(len(length)), length)
        step = np.arange(len(rows)) - np.repeat(np.cumsum(length) - length, length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(b"".join(batch.column("windows").to_pylist()), "<i8")),
             batch.column("doc").take(pa.array(rows)), batch.column("text_key").take(pa.array(rows)),
             pa.array((batch.column("at").to_numpy()[rows] + step).astype(np.int32))],
            names=["window", "doc", "text_key", "at"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Per document and text the spans of words to remove: doc, text_key, ``spans`` of (start, end)."""
    keyed = documents.select("text", *_row_key())
    named = keyed.mapInArrow(_named_phrases, "phrase long, doc long, text_key int, at int")
    places = (named.repartitionByRange("phrase", "doc", "text_key").sortWithinPartitions("phrase", "doc")
              .mapInArrow(_recurring, "doc long, text_key int, at int")
              .groupBy("doc", "text_key").agg(F.collect_list("at").alias("places")))
    runs = stored(keyed.join(places, ["doc", "text_key"]).mapInArrow(
        _runs, "phrase long, run long, doc long, text_key int, at int, n_windows int, windows binary"), "passage-runs")

    distinct = runs.groupBy("phrase", "run").agg(F.min("doc").alias("first_doc"))
    varied = distinct.groupBy("phrase").agg((F.count("*") > 1).alias("varied"))
    judged = runs.join(stored(distinct.join(varied, "phrase"), "distinct-runs"), ["phrase", "run"])
    later = F.col("doc") > F.col("first_doc")
    whole = judged.where(later).select("doc", "text_key", F.col("at").alias("start"),
                                       (F.col("at") + F.col("n_windows") + WINDOW - 1).alias("end"))
    single = stored(judged.where(~later & F.col("varied")).select("doc", "text_key", "at", "n_windows", "windows")
                    .mapInArrow(_windows, "window long, doc long, text_key int, at int"), "passage-windows")
    # A window of a later run may have its first document elsewhere, so runs' first documents suffice.
    firsts = single.groupBy("window").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where(
        "first_doc < last_doc").drop("last_doc")
    parts = single.join(firsts, "window").where(later).select(
        "doc", "text_key", F.col("at").alias("start"), (F.col("at") + WINDOW).alias("end"))
    return whole.unionByName(parts).groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Add ``kept_text`` (the words that stay, joined by one space), ``n_words`` and ``n_removed``."""
    plain = documents.drop("kept_text", "n_words", "n_removed")
    names = plain.columns
    joined = plain.select(F.struct(*names).alias("row"), "text", *_row_key()).join(
        repeated_spans(plain), ["doc", "text_key"], "left").select("row", "spans.start", "spans.end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            kept, totals, removed = [], [], []
            for text, starts, ends in zip(row.field("text"), batch.column("start"), batch.column("end"), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.subtract.at(change, ends.values.to_numpy(), 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*(row.field(n) for n in names), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, "kept_text", "n_words", "n_removed"])

    zero = F.lit(0).cast("long")
    schema = plain.select("*", F.lit("").alias("kept_text"), zero.alias("n_words"), zero.alias("n_removed")).schema
    return joined.mapInArrow(run, schema)
