"""Whole queries over small tables, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from series_lens.llm import queries

WORDS = "[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Ümlaut", "x" * 90, "co-op,", "it's"]
    long = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(12)]
    near = long[0].split()
    near[5] = "changed"
    return [None, "", " \n\t", "one", "one two three", long[0], long[0], " ".join(near), "\n".join(long[1:4]),
            "A Shared Line of text\nother", "  a shared line OF text\t\nA Shared Line of text", long[4] + " " + long[5],
            "own start " + long[5][:900] + " own end", "same " * 200, "same " * 120, "<s> a  b ▁   é é 😀",
            *long[6:], " ".join(rng.choices(words, k=6000))]


@pytest.fixture(scope="module")
def texts():
    return {3 * i + 1: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = list(texts.items())
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{out}/documents.parquet")
    return out


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for name, columns in {"documents": "doc_id long, text string", "labels": "doc_id long, quality int",
                          "pages": "page_id long, url string", "embeddings": "vec_id long, embedding array<float>"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{out}/{name}.parquet")
    return out


def _by_id(df) -> dict:
    rows = [r.asDict() for r in df.collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [
    queries.pack_documents, queries.dedupe_lines, queries.remove_passages, queries.fingerprint_documents,
    queries.encode_pieces, queries.group_near_duplicates, queries.judge_pages, queries.shard_documents,
    queries.search_embeddings, queries.score_quality])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_lines_of_earlier_documents_go(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    first = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    found = _by_id(queries.dedupe_lines(spark, folder))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept_sha256"]) == \
            (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))


def test_passages_of_earlier_documents_go(spark, folder, texts):
    words = {i: re.findall(WORDS, t or "") for i, t in texts.items()}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k:k + 50]), i)
    found = _by_id(queries.remove_passages(spark, folder))
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(50)}
        kept = [w for k, w in enumerate(own) if k not in gone]
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_sha256"]) == \
            (len(own), len(gone), _sha(" ".join(kept)))


def test_near_duplicates_are_grouped(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        own = re.findall(WORDS, (text or "").lower())
        sets[i] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(queries.group_near_duplicates(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == \
        {i: (len(sets[i]), group[i]) for i in sets}


def test_pieces_equal_the_library(spark, folder, texts):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = _by_id(queries.encode_pieces(spark, folder))
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (found[i]["n_tokens"], found[i]["ids_sha256"], found[i]["decoded_sha256"]) == \
            (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), _sha(library.decode(ids)))


def test_packed_pieces_hold_all_tokens(spark, folder, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.pack_documents(spark, folder).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    expected = []
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()))
                     for k in range(0, len(ids), 2048)]
    assert got == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_fingerprints_estimate_common_word_runs(spark, folder, texts):
    def runs(text):
        own = re.findall(WORDS, text)
        return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))}
    found, ids = _by_id(queries.fingerprint_documents(spark, folder)), list(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, nxt, r = texts[i] or "", texts[following] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + nxt[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), _sha(edited))
        for other, near in ((edited, r["near_edited"]), (nxt, r["near_next"])):
            assert abs(near - len(runs(text) & runs(other)) / len(runs(text) | runs(other))) < 0.2
    assert found[16]["fingerprint"] == found[19]["fingerprint"]


def test_fingerprints_of_missing_and_repeated_ids(spark, scratch):
    rows = [(None, "no id " * 9), (1, "first one"), (2, "twice the same"), (2, "twice the same"), (2, "twice the same"), (3, "last of all")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = queries.fingerprint_documents(spark, scratch).collect()
    edited = []
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]], strict=True):
        half = len(text) // 2
        edited.append((i or 0, len(text), _sha(text[:len(text) - half] + following[:half])))
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in found) == sorted(edited)


def test_shards_have_near_equal_sizes_and_gapless_places(spark, folder, texts):
    rows = queries.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == \
        {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_rules_and_odd_urls(spark, scratch):
    urls = {0: "http://A.org/x?y", 1: "https://sub.example.org/en/12#t", 2: "http://example.org/es/", 3: None, 4: "no scheme",
            5: "http://a.com/fr/1", 6: "http://a.com/de/1", 7: "http://borg/x", 8: "http://x.net", 9: "http://a.org"}
    spark.createDataFrame(list(urls.items()), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    rows = {r.page_id: r for r in queries.judge_pages(spark, scratch).collect()}
    assert {i: r.rule for i, r in rows.items()} == {
        0: "org/", 1: "example.org/en/1", 2: "example.org/es/", 3: None, 4: None, 5: "com/fr/", 6: "com/de/", 7: None, 8: None, 9: None}
    assert [rows[i].verdict for i in (0, 1, 2, 5, 6)] == ["allow", "block", "block", "allow", "block"]
    assert {r.verdict for r in rows.values()} == {"allow", "block"}
    assert (rows[0].host, rows[0].path, rows[3].host, rows[4].path, rows[8].path) == ("a.org", "/x", "", "", "")


def test_neighbours_are_found(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[50:80] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (1400, [1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.search_embeddings(spark, scratch).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        near = [int(i) for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]], rtol=1e-12)
        hits += len({r.vec_id for r in own} & set(near))
        if q == 0:
            assert [r.vec_id for r in own] == list(range(50, 60))
    assert len(found) == 60 and hits >= 54


def test_quality_on_held_out_documents(spark, root):
    tables = f"{root}/sf0.01"
    rows = queries.score_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
