"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), where ``docs`` holds what
the step before kept, and all but the last return the columns of the documents table. ``run`` applies
them to ``<tables_dir>/documents.parquet``, writing and rereading the result of each.

Empty tables give empty results, and repeated rows are documents of their own. Columns besides ``doc_id`` and
``text`` come back as they were, whatever their names; only ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.llm import line_dedup, ngram_join, quality_classifier, queries, substring_dedup
from series_lens.llm.storage import stored

# Near duplicates share at least so many percent of their distinct runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _carrying(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other values in ``rest``, out of the way of columns that operators add."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the new text and its length."""
    def value(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.length("text").cast(docs.schema["n_chars"].dataType).alias(name)
        return F.col("rest").getField(name).alias(name)

    return found.select(*map(value, docs.columns))


def _has_words() -> Column:
    return F.col("text").rlike(r"[^\x20\x09-\x0D]")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    field = queries.quality_field(spark, tables_dir)
    scored = quality_classifier.score_documents(_carrying(docs), field)
    return _unpacked(scored.where(F.col("score") >= quality_classifier.GOOD_FROM), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which no word is left."""
    found = line_dedup.drop_repeated_lines(_carrying(docs))
    return _unpacked(found.where((F.col("n_dropped") == 0) | _has_words()), docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the first by id; rows without an id come last.

    Rows are told apart by a number of their own, so repeated and missing ids are judged like others.
    Texts without words are in no group and stay.
    """
    rows = stored(_carrying(docs).withColumn("row", F.monotonically_increasing_id())
                  .withColumn("text_key", F.xxhash64("text")), "numbered-documents")
    groups = ngram_join.group_documents(rows.select(F.col("row").alias("doc_id"), "text"), NEAR_WORDS, NEAR_PERCENT)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "row")
    firsts = (groups.select(F.col("doc_id").alias("row"), "component_id")
              .join(rows.select("row", "doc_id", "text_key"), "row")
              .groupBy("component_id").agg(F.min(order)["row"].alias("row")))
    return _unpacked(rows.join(firsts, "row", "left_semi"), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove long passages that an earlier document holds, and documents of which no word is left.

    Texts without such passages keep their line breaks.
    """
    found = substring_dedup.remove_repeated_passages(_carrying(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _unpacked(found.withColumn("text", text).where((F.col("n_removed") == 0) | _has_words()), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
