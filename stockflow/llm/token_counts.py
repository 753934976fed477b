"""Count the tokens of whole texts, however long, with a sentencepiece model.

A huge text is encoded in overlapping chunks with character offsets. Two
neighbouring chunks are spliced where both begin a token at the same space after a
word. No piece of the vocabulary reaches across such a place, so no merge does
either, and both sides are exactly what the whole text gives. If an overlap holds no
such place, it is widened, in the end to the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS, OVERLAP_CHARS = 20_000, 200
_MODELS: dict[str, TokenCounter] = {}


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.spliceable = not any(re.search("[^▁]▁", piece) for piece in pieces)

    def count(self, texts: list[str]) -> list[int]:
        long = [len(t) > self.chunk and self.spliceable for t in texts]
        short = iter(self.model.encode([t for t, is_long in zip(texts, long, strict=True) if not is_long],
                                       num_threads=1, return_type="numpy"))
        return [self.count_long(t) if is_long else len(next(short)) for t, is_long in zip(texts, long, strict=True)]

    def _begins(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of the chunk begins in the text."""
        found = self.model.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return start + np.fromiter((begin for begin, _ in found), np.int64, len(found))

    def count_long(self, text: str) -> int:
        total = start = counted = 0
        end = min(len(text), self.chunk)
        left = self._begins(text, start, end)
        while end < len(text):
            width, place = self.overlap, None
            while place is None and width < 2 * (end - counted):
                start = max(counted, end - width)
                stop = min(len(text), start + max(self.chunk, 2 * width))
                right = self._begins(text, start, stop)
                place = self._common(text, left, right, start, end)
                width *= 2
            if place is None:
                end = min(len(text), end + 2 * (end - counted))
                left = self._begins(text, min(counted, start), end)
                continue
            total += int(((left >= counted) & (left < place)).sum())
            left, counted, end = right, place, stop
        return total + int((left >= counted).sum())

    @staticmethod
    def _common(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
        """The first place in the overlap where both begin a token with a space after a word."""
        for p in np.intersect1d(left[left > start], right[right < end]).tolist():
            if text[p] == " " and text[p - 1] not in " ▁":
                return p
        return None


def _counter(path: str) -> TokenCounter:
    if path not in _MODELS:
        _MODELS[path] = TokenCounter(path)
    return _MODELS[path]


def count_tokens(docs: DataFrame, model: str, limit: int) -> DataFrame:
    """Bytes and tokens of each of ``docs`` (doc_id, text), and whether it has over ``limit`` tokens.

    Counts have no begin, end or added tokens. A null text is empty; repeated rows
    are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts: list[int] = []
            for k in range(0, len(texts), 200):
                counts += _counter(model).count(texts.slice(k, 200).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
