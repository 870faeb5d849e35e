"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in rows], COLUMNS).repartition(3)


def _words(start: int, count: int) -> str:
    return " ".join(f"w{k}" for k in range(start, start + count))


def test_a_copy_with_a_fifth_more_words_is_a_near_duplicate(spark, scratch):
    docs = _documents(spark, [(1, _words(0, 200)), (2, _words(0, 240)), (3, _words(1000, 200)), (4, _words(1000, 260))])
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch):
    copied, repeated, unnamed = _words(0, 100), _words(1000, 100), _words(2000, 100)
    docs = _documents(spark, [
        (1, copied), (2, copied), (2, _words(3000, 100)),
        (3, repeated), (3, repeated), (3, repeated),
        (None, unnamed), (None, unnamed), (None, copied),
        (4, ""), (4, ""), (None, None)])
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([
        (1, copied), (2, _words(3000, 100)), (3, repeated), (0, unnamed), (4, ""), (4, ""), (0, "")])


def test_stages_keep_other_columns_and_drop_emptied_documents(spark, scratch):
    names = ["score", "n_lines", "n_dropped", "kept_text", "n_words", "n_removed", "row", "text_key", "rest"]
    rows = [(1, "shared line of text\nown line of one"), (2, "shared line of text\n"), (3, " "), (4, None),
            (5, _words(0, 80)), (6, _words(0, 60)), (7, _words(0, 60) + " tail")]
    docs = _documents(spark, rows)
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    want = {corpus_pipeline.drop_repeated_lines: {1: rows[0][1], 3: " ", 4: None, **dict(rows[4:])},
            corpus_pipeline.keep_one_near_duplicate: {**dict(rows[:5]), 6: _words(0, 60)},
            corpus_pipeline.remove_repeated_passages: {**dict(rows[:5]), 7: "tail"}}
    for stage, texts in want.items():
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert {r.doc_id: r.text or None for r in found} == texts, stage
        assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)
        assert all(r.n_chars == len(r.text or "") for r in found if r.text is not None)


def test_the_whole_pipeline_packs_what_is_left(spark, tmp_path):
    good = ["\n".join(_words(1000 * i + 20 * k, 20).capitalize() + "." for k in range(6)) for i in range(40)]
    bad = [" ".join("$%&/" for _ in range(90)) + str(i) for i in range(40)]
    rows = [*enumerate(good), *enumerate(bad, 40), (90, good[0]), (91, None)]
    _documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert set(range(40)) <= {r.doc_id for r in packed} and not {r.doc_id for r in packed} & {*range(40, 80), 90}
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048


def test_an_empty_table_goes_through_every_text_stage(spark, scratch):
    docs = _documents(spark, [])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_near_duplicate,
                  corpus_pipeline.remove_repeated_passages, corpus_pipeline.pack_sequences):
        assert stage(spark, docs, scratch).collect() == []
