"""Removal of lines that an earlier document already holds.

Hashes of line keys are range-partitioned and sorted by document and position, so each task streams
its part and knows a line's first document from the first row of its hash. A very common line may
fill many partitions: each reports its last hash, and the few first rows that this leaves open are
settled from those reports. The result is one compressed bitmap per document with lines to drop,
and the texts move once, when the bitmaps are applied.

A line's key is the line without white space at both ends, with A-Z lower-cased; keys shorter than
``MIN_CHARACTERS`` code points are never dropped. Null texts count as empty: one empty line. A null
doc_id counts as smaller than all others. Rows that share a doc_id count as one document, so they
keep the lines they have in common; each row keeps its other columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.llm.storage import stored

MIN_CHARACTERS = 10
_NO_ID = -(2**63)
DROP, OPEN, LAST = 0, 1, 2


def _row_key() -> list[Column]:
    """What ties a bitmap to its row: the document and its text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")]


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared."""
    return line.strip(b" \t\n\v\f\r").lower()


def _long_enough(key: bytes) -> bool:
    return len(key) >= MIN_CHARACTERS and (len(key) >= 4 * MIN_CHARACTERS or len(key.decode()) >= MIN_CHARACTERS)


def line_hashes(documents: DataFrame) -> DataFrame:
    """One row per comparable line: two 64-bit hashes of its key, doc, text_key and line number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, numbers = [], [], []
            for row, text in enumerate(batch.column("text")):
                for number, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line_key(line)
                    if _long_enough(key):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        numbers.append(number)
            pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            picked = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), batch.column("doc").take(picked),
                 batch.column("text_key").take(picked), pa.array(numbers, pa.int32())],
                names=["hash_a", "hash_b", "doc", "text_key", "line"])

    return documents.select("text", *_row_key()).mapInArrow(
        run, "hash_a long, hash_b long, doc long, text_key long, line int")


def _stream_first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark rows of a sorted partition whose hash an earlier document has.

    Rows of the partition's first hash and document stay OPEN, as an earlier partition may hold the
    same hash; a LAST row reports the hash with which the partition ends and its first document here.
    """
    names = ["hash_a", "hash_b", "doc", "text_key", "line"]
    last, opening = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch.column(c).to_numpy() for c in names[:3])
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        if last is None:
            opening = (a[0], b[0], doc[0])
        elif last[:2] == (a[0], b[0]):
            new[0] = False
        group = np.maximum.accumulate(np.where(new, np.arange(len(a)), -1))
        first = np.where(group < 0, last[2] if last else 0, doc[group])
        kinds = np.where(doc != first, DROP, np.where((a == opening[0]) & (b == opening[1]), OPEN, -1))
        last = (a[-1], b[-1], first[-1])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(kinds.astype(np.int32))],
                                         names=[*names, "kind"]).filter(pa.array(kinds >= 0))
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x], pa.int64()) for x in last), pa.array([0], pa.int64()), pa.array([0], pa.int32()),
             pa.array([LAST], pa.int32())], names=[*names, "kind"])


def drop_bitmaps(documents: DataFrame) -> DataFrame:
    """Per document and text with lines to drop: doc, text_key and ``keep``, a compressed bitmap.

    Bit k of ``keep``, from the highest bit of the first byte, is 1 if line k stays. Lines beyond the
    bitmap stay.
    """
    order = ["hash_a", "hash_b", "doc", "text_key", "line"]
    marks = stored(line_hashes(documents).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _stream_first_occurrences, "hash_a long, hash_b long, doc long, text_key long, line int, kind int"),
        "line-marks")
    # One row per partition at most.
    ends = marks.where(F.col("kind") == LAST).select("hash_a", "hash_b", F.col("doc").alias("first_doc"))
    opened = marks.where(F.col("kind") == OPEN).alias("o").join(
        F.broadcast(ends).alias("e"),
        (F.col("o.hash_a") == F.col("e.hash_a")) & (F.col("o.hash_b") == F.col("e.hash_b"))
        & (F.col("e.first_doc") < F.col("o.doc")), "left_semi")
    dropped = marks.where(F.col("kind") == DROP).unionByName(opened)

    @F.pandas_udf("binary")
    def bitmap(lines: pd.Series) -> pd.Series:
        def one(numbers: np.ndarray) -> bytes:
            keep = np.ones((int(max(numbers)) // 8 + 1) * 8, np.uint8)
            keep[np.asarray(numbers, np.int64)] = 0
            return zlib.compress(np.packbits(keep).tobytes())
        return lines.map(one)

    return dropped.groupBy("doc", "text_key").agg(F.collect_list("line").alias("lines")).select(
        "doc", "text_key", bitmap("lines").alias("keep"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents with ``text`` reduced to the lines that stay, and ``n_lines`` and ``n_dropped``."""
    plain = documents.drop("n_lines", "n_dropped")
    names = plain.columns
    row = plain.select(F.struct(*names).alias("row"), *_row_key())
    joined = row.join(drop_bitmaps(plain), ["doc", "text_key"], "left").select(
        F.coalesce("row.text", F.lit("")).alias("text"), "keep", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, drops = [], [], []
            for text, keep in zip(batch.column("text"), batch.column("keep"), strict=True):
                text, keep = text.as_py(), keep.as_py()
                if keep is None:
                    texts.append(text)
                    totals.append(text.count("\n") + 1)
                    drops.append(0)
                    continue
                lines = text.split("\n")
                stays = np.ones(len(lines), bool)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                stays[:len(bits)] = bits
                texts.append("\n".join(line for line, stay in zip(lines, stays, strict=True) if stay))
                totals.append(len(lines))
                drops.append(len(lines) - int(stays.sum()))
            row = batch.column("row")
            columns = [pa.array(texts, pa.string()) if n == "text" else row.field(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
                                             names=[*names, "n_lines", "n_dropped"])

    schema = plain.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return joined.mapInArrow(run, schema)
