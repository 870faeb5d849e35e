"""The operators applied to whole tables, each query a function of (spark, tables_dir).

Tables are read from ``<tables_dir>/<table>.parquet``. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_lens.llm import (attention_scoring, best_fit_packing, fingerprints, line_dedup, nearest_neighbours, ngram_join,
                             piece_encoding, quality_classifier, sharding, substring_dedup, url_filter)
from series_lens.llm.storage import stored
from series_lens.workspace import new_run_dir

SEQUENCE_LENGTH = 2048
SHARDS = 16
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text_digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 ids."""
    return packed_pieces(_table(spark, tables_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pieces of the given documents, identified by a checksum of their ids, and their places."""
    pieces = best_fit_packing.token_pieces(documents, _tokenizer_file("word_bpe_49k.json"), SEQUENCE_LENGTH)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return best_fit_packing.pack(pieces, SEQUENCE_LENGTH, "doc_id", "piece", "start", "ids_crc32")


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those an earlier document holds, and a digest of the rest."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", _text_digest("text").alias("kept_sha256"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and a digest of the decoded text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode_and_decode(documents, _tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), _text_digest("decoded").alias("decoded_sha256"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that fits, and the verdict."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place there, for shards of nearly equal size in bytes."""
    text = F.coalesce("text", F.lit(""))
    records = stored(_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.slot_of(F.col("doc_id"), text).alias("virtual_slot")), "shard-records")
    path = f"{new_run_dir(spark, 'slot-map')}/slots"
    even = [slot % SHARDS for slot in range(sharding.SLOTS)]
    sharding.store_map(spark, path, 0, even)
    sharding.store_map(spark, path, 1, sharding.rebalance(sharding.slot_sizes(records), even, SHARDS))
    placed = sharding.place_records(records, sharding.load_map(spark, path, 1), "doc_id", "text_crc32", "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def _held_out() -> Column:
    """Whether a document belongs to the fifth that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_field(spark: SparkSession, tables_dir: str) -> quality_classifier.LineField:
    """The quality classifier, fitted to the labelled documents that are not held out."""
    return quality_classifier.train(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "labels").where(~_held_out()))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score, from a classifier that never saw the held-out fifth."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_classifier.score_documents(documents, quality_field(spark, tables_dir)).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= quality_classifier.GOOD_FROM).cast("int").alias("predicted"))


def score_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability by a model that never saw the held-out fifth, and by word frequencies."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return attention_scoring.score_documents(documents, ~held_out, _tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by Euclidean distance."""
    return nearest_neighbours.nearest(
        _table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 100 == 0, 10
    ).withColumnRenamed("id", "vec_id")


def _with_next(prints: DataFrame) -> DataFrame:
    """Add ``next_row`` and ``next_print``, those of the following document; after the last, the first.

    Documents follow each other by id, those without one first, and under one id by a hash of the text.
    They are dealt by ranges of that order. Each range finds followers inside, and only the first
    document of each range, one row per partition, is compared across ranges.
    """
    order = ["doc_id", "text_key", "row"]
    ranged = stored(prints.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "print-ranges")
    this = F.struct(*order, "print")
    heads = ranged.groupBy("part").agg(F.min(this).alias("head"))
    whole = Window.orderBy("part")
    after = heads.select("part", F.coalesce(
        F.lead("head").over(whole),
        F.first("head").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("head"))
    following = F.coalesce(F.lead(this).over(Window.partitionBy("part").orderBy(*order)), F.col("head"))
    return (ranged.join(F.broadcast(after), "part").withColumn("following", following)
            .select("row", "doc_id", "n_chars", "print", F.col("following.row").alias("next_row"),
                    F.col("following.print").alias("next_print")))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited text and of the next document.

    The edited text has its last half replaced by the start of the next document. Each row of the table
    is a document of its own, also without an id or with another's.
    """
    # The place in the table's files names a row alike in every scan, so the texts need no numbering pass.
    row = F.struct(F.col("_metadata.row_index").alias("place"), F.xxhash64("_metadata.file_path").alias("file"))
    documents = _table(spark, tables_dir, "documents").select(
        row.alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = stored(_with_next(stored(documents.select(
        "row", "doc_id", F.xxhash64("text").alias("text_key"), F.length("text").cast("long").alias("n_chars"),
        fingerprints.fingerprint("text").alias("print")), "prints")), "next-documents")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # Both joins read the texts dealt by row in the same way, so they are shuffled once.
    texts = documents.select("row", "text")
    followed = links.withColumnRenamed("row", "before_row").withColumnRenamed("next_row", "row")
    insertions = texts.join(followed, "row").select(
        F.col("before_row").alias("row"), "doc_id", "n_chars", "print", "next_print",
        F.substring("text", F.lit(1), half).alias("inserted"))
    edited = texts.join(insertions, "row").withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), "inserted"))
    return (edited.select("doc_id", "n_chars", "print", "next_print", _text_digest("edited").alias("edited_sha256"),
                          fingerprints.fingerprint("edited").alias("edited_print"))
            .select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text("print").alias("fingerprint"),
                    fingerprints.as_text("edited_print").alias("edited_fingerprint"),
                    fingerprints.likeness("print", "edited_print").alias("near_edited"),
                    fingerprints.likeness("print", "next_print").alias("near_next")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of 4-word n-grams and the first document of its near-duplicate group."""
    return ngram_join.group_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in passages of an earlier document, and a digest of the rest."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", _text_digest("kept_text").alias("kept_sha256"))
