"""Document likelihoods: exact word statistics, and probabilities that add up. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from series_lens.llm import attention_scoring as scoring

WORDS = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    topics = [("the cat sat on a mat with its hat", "and"), ("der hund lief in den garten zum haus", "und")]
    out = [None, "", "Unseen WORDS Ä 😀", "w" * 5000]
    for i in range(160):
        words, link = topics[i % 2]
        out.append(" ".join(rng.choice([*words.split(), link, link.upper()]) for _ in range(rng.randint(1, 90))))
    return dict(enumerate(out))


def test_word_statistics_are_exact_and_context_helps(spark, texts):
    rows = [(i, t, 1.0) for i, t in texts.items()]
    df = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, score double")
    got = scoring.score_documents(df, F.col("doc_id") % 4 != 2, _model()).collect()
    assert len(got) == len(rows) + 1
    words = {i: [*WORDS.findall((t or "").translate(LOWER)), ""] for i, t in texts.items()}
    counts = Counter(w for i in [*texts, 7] if i % 4 != 2 for w in words[i])
    total, distinct = counts.total(), len(counts)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    held_out = [r for r in got if r.doc_id % 4 == 2 and r.doc_id > 3]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_next_id_probabilities_add_up_to_one():
    draw = np.random.default_rng(3)
    size = 1500
    id_counts = draw.integers(0, 5, (size, scoring.TOPICS)).astype(float)
    kind = scoring._classes(id_counts)
    n = 4000
    experts = scoring.Experts.count(
        id_counts, *(draw.integers(0, top, n) for top in (scoring.TOPICS, scoring.CLASSES, scoring.CLASSES)),
        draw.integers(1, 9, n), kind)
    model = scoring.Attention.start()
    context = draw.integers(0, size, 40)
    ids = np.concatenate([np.append(context, k) for k in range(size)]).astype(np.int32)
    first = np.arange(size + 1) * 41
    whole = scoring.score_texts(scoring.Tokens(np.empty(0), np.empty(0), ids, first), experts, model, 1)
    start = scoring.score_texts(scoring.Tokens(np.empty(0), np.empty(0), context.astype(np.int32), np.array([0, 40])),
                                experts, model, 1)
    assert (10 ** (whole - start[0])).sum() == pytest.approx(1, abs=1e-3)


def test_ids_are_those_of_each_lower_cased_word():
    pieces = scoring.PieceIds(open(_model(), "rb").read())
    text = "The  Ümlaut\nthe THE x"
    found = scoring.tokens_of(pa.array([text, None, text]), pieces)
    want = [i for w in text.translate(LOWER).split() for i in pieces.library.encode(w)] + [pieces.end]
    assert found.ids.tolist() == [*want, pieces.end, *want]


def test_distinct_words_are_encoded_without_a_call_for_each():
    pieces = scoring.PieceIds(open(_model(), "rb").read())
    body = np.frombuffer("Ümlaut the \u00a0x 😀".encode(), np.uint8)
    starts, ends, _ = scoring.word_spans(body, np.array([0, len(body)]))
    ids, sizes = pieces.encode(body, starts, ends)
    want = [pieces.library.encode(w) for w in ("Ümlaut", "the", "\u00a0x", "😀")]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]


def test_an_empty_table_and_one_without_learning_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = scoring.score_documents(df, F.lit(False), _model()).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0.0)] * 2
    assert scoring.score_documents(df.where("false"), F.lit(True), _model()).collect() == []


def test_topics_and_attention_learn_from_every_id_of_every_text(spark):
    size, common = 4000, 3
    texts = [np.array([common] * 700 + [100 + i], np.int32) for i in range(3200)]
    stored = spark.createDataFrame([(x.tobytes(),) for x in texts], "ids binary")
    topics = scoring.fit_topics(stored, size)
    # Each of these ids stands once, at the end of one text.
    assert topics[100:3300].max(1).min() > topics[3300:].max()
    id_counts = np.ones((size, scoring.TOPICS))
    none = np.zeros(0, int)
    experts = scoring.Experts.count(id_counts, none, none, none, none, scoring._classes(id_counts))
    training = scoring.Training(experts, 1)
    ids, first = np.concatenate(texts[:50]), np.arange(51) * 701
    training.learn(ids, first)
    assert training.blocks == 50 * math.ceil(701 / scoring.BLOCK)
    assert training.steps == math.ceil(training.blocks / scoring.BATCH)


def test_workers_get_the_probability_tables_apart_from_their_functions(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a b"), (2, "b a")], "doc_id long, text string")
    sizes, plain = [], type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda rows, run, *rest: (
        sizes.append(len(cloudpickle.dumps(run))), plain(rows, run, *rest))[1])
    scoring.score_documents(df, F.lit(True), _model())
    table = 4 * scoring.TOPICS * scoring.CLASSES ** 2
    assert sizes and max(sizes) < table / 4
