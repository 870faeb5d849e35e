"""SentencePiece encoding and decoding for vocabularies built by merging pairs.

The encoder keeps an agenda of adjacent symbol pairs ordered by score. No piece holds a word mark
after another character, nor a line break, so merges never cross a word's start or a line's end,
and each word is encoded on its own and remembered. The sentencepiece library checks every new
word, and every decoded text, batch by batch; a word on which it disagrees is an error.

Null texts count as empty; an empty text has only the begin and end ids. Repeated rows are encoded
alike, and all other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.llm.memo import Memo
from series_lens.llm.words import slices

MARK = "▁"
_WORDS = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a model file."""

    def __init__(self, model_bytes: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        ids = range(self.library.vocab_size())
        names = [self.library.id_to_piece(i) for i in ids]
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        plain = [i for i in ids if i not in special and not self.library.is_byte(i)]
        if any(re.search(f"[^{MARK}]{MARK}|\n", names[i]) for i in plain):
            raise ValueError("pieces that cross words or lines are not supported")
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: self.library.get_score(i) for i in plain}
        self.bytes_of = [b"" if i in special else names[i].replace(MARK, " ").encode() for i in ids]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.unchecked: list[tuple[str, list[int]]] = []
        self.words = Memo(self._encode_word)

    def merge(self, word: str) -> list[int]:
        """Merge the best-scored adjacent pair, the leftmost among equals, until none is a piece."""
        symbols: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        scores, agenda = self.scores, []

        def propose(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            if joined in scores:
                heappush(agenda, (-scores[joined], left, right, joined))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, joined = heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, None
            after[left] = nxt = after[right]
            if nxt < len(word):
                before[nxt] = left
                propose(left, nxt)
            if before[left] >= 0:
                propose(before[left], left)
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif symbol is not None:
                ids += [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def _encode_word(self, word: str) -> bytes:
        ids = self.merge(word)
        self.unchecked.append((word, ids))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end included, as little-endian unsigned 32-bit integers."""
        words = _WORDS.findall(self.library.normalize(text))
        return b"".join([np.array([self.begin], "<u4").tobytes(), *map(self.words.__getitem__, words),
                         np.array([self.end], "<u4").tobytes()])

    def check_words(self) -> None:
        """Compare the words encoded since the last call with the library's ids."""
        new, self.unchecked = self.unchecked, []
        lead = len(self.library.encode("\n"))
        said = self.library.encode(["\n" + w.replace(MARK, " ") for w, _ in new], num_threads=1)
        for (word, ids), theirs in zip(new, said, strict=True):
            if ids != theirs[lead:]:
                raise ValueError(f"ids differ from the library's for {word[:80]!r}")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; the space before the first word is an addition of the encoder."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def _codec(model_bytes: bytes) -> PieceCodec:
    return PieceCodec(model_bytes)


def encode_and_decode(texts: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` (binary, unsigned 32-bit little-endian) and ``decoded`` to rows with ``text``."""
    with open(model_file, "rb") as f:
        model = f.read()
    schema = texts.drop("piece_ids", "decoded")
    names = schema.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                codec.check_words()
                lists = [np.frombuffer(x, "<u4").tolist() for x in ids]
                decoded = [codec.decode(x) for x in lists]
                if decoded != codec.library.decode(lists, num_threads=1):
                    raise ValueError("a decoded text differs from the library's")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=[*names, "piece_ids", "decoded"])

    out = schema.select("*", F.lit(b"").alias("piece_ids"), F.lit("").alias("decoded")).schema
    return schema.mapInArrow(run, out)
