"""Token ids of text columns, encoded inside Arrow batches by the ``tokenizers`` library.

Many vocabularies drop white space before they merge symbols, so a text's ids are
its words' ids in order. For these, each worker process encodes a word once and
looks it up afterwards; that gives the same ids several times faster. Other
vocabularies encode whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from stockflow.llm import text as tx

#: Words that a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
SLICE_BYTES = 2 << 20
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_ENCODERS: dict[tuple[str, int], TokenEncoder] = {}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``values`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class TokenEncoder:
    """Encodes texts and appends ``end_id`` to each.

    Special strings inside a text get their special ids, as the library does by
    default; nothing is truncated or padded.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.by_word = self._ids("Ab. cd") == self._ids("Ab.") + self._ids("cd") and not self._ids(" \n\t\v\f\r")
        self.letters = self._letters_only() if self.by_word else None
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters_only(self) -> Tokenizer | None:
        """The same merges for lower-case words of letters, without the steps such words do not need.

        None unless the vocabulary lower-cases, splits letters from a full stop or
        comma and marks the last symbol of a word.
        """
        full, suffix = self.tokenizer, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if full.normalizer is None or full.pre_tokenizer is None or not suffix:
            return None
        pieces = [p for p, _ in full.pre_tokenizer.pre_tokenize_str(full.normalizer.normalize_str("Ab.cd, \u00c9f"))]
        if pieces != ["ab", ".", "cd", ",", "\u00c3\u00a9f"]:
            return None
        self.ends_word = np.zeros(full.get_vocab_size(), bool)
        self.ends_word[[i for token, i in full.get_vocab().items() if token.endswith(suffix)]] = True
        plain = Tokenizer(full.model)
        plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return plain

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([self.end_id], np.int32)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.ones(1, np.int64)

    def _encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many each word has."""
        lower = [w.lower() for w in found] if self.letters else []
        plain = np.zeros(len(found), bool)
        plain[:len(lower)] = [w.isalpha() and (w.isascii() or max(w) < "\u0240") for w in lower]
        lengths, parts = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        chosen, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        flat = np.zeros(0, np.int32)
        if len(chosen):
            lines = [" ".join([lower[i] for i in chosen[k:k + 1000].tolist()]) for k in range(0, len(chosen), 1000)]
            flat = np.concatenate([np.array(e.ids, np.int32)
                                   for e in self.letters.encode_batch_fast(lines, add_special_tokens=False)])
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            lengths[chosen] = np.diff(ends, prepend=0)
            parts[chosen] = ends - lengths[chosen]
        if len(rest):
            each = [e.ids for e in self.tokenizer.encode_batch_fast([found[i] for i in rest.tolist()],
                                                                    add_special_tokens=False)]
            lengths[rest] = [len(ids) for ids in each]
            parts[rest] = len(flat) + np.cumsum(lengths[rest]) - lengths[rest]
            flat = np.concatenate([flat, np.fromiter((x for ids in each for x in ids), np.int32)])
        return gather(flat, parts, lengths), lengths

    def _remember(self, raw: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        flat, lengths = self._encode_words([raw[a:b].decode("utf-8", "replace")
                                            for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        first = len(self.lengths)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.known.update(zip(hashes.tolist(), range(first, first + len(lengths)), strict=True))

    def _units(self, texts: tx.Texts) -> tuple[np.ndarray, tx.Words]:
        """Spans that are encoded apart: words, and a full stop or comma after a letter or digit.

        ASCII letters come back in lower case, except in words that may hold a
        special string or a combining mark, where case matters.
        """
        found, data = tx.words(texts), texts.data
        if self.letters is None or not len(found.starts):
            return data, found
        last, before = data[found.ends - 1], data[np.maximum(found.ends - 2, 0)]
        split = np.flatnonzero(((last == 0x2E) | (last == 0x2C)) & LETTER_OR_DIGIT[before]
                               & (found.ends - found.starts > 1))
        lowered = tx.LOWER[data]
        special = np.flatnonzero((data >= 0xC9) | (data == 0x3C))
        for k in np.unique(np.searchsorted(found.starts, special, "right") - 1).tolist():
            lowered[found.starts[k]:found.ends[k]] = data[found.starts[k]:found.ends[k]]
        cut = found.ends[split] - 1
        return lowered, tx.Words(np.insert(found.starts, split + 1, cut), np.insert(found.ends, split, cut),
                                 found.offsets + np.searchsorted(split, found.offsets))

    def _by_word(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        data, found = self._units(texts)
        hashes = tx.span_hashes(tx.prefix_hashes(data), found.starts, found.ends)
        codes, distinct = pd.factorize(hashes)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        entries = np.fromiter((self.known.get(h, 0) for h in distinct.tolist()), np.int64, len(distinct))
        if (missing := np.flatnonzero(entries == 0)).size:
            at = np.zeros(len(distinct), np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            at = at[missing]
            entries[missing] = len(self.lengths) + np.arange(len(missing))
            self._remember(data.tobytes(), distinct[missing], found.starts[at], found.ends[at])
        per_word = np.insert(entries[codes] if len(codes) else np.zeros(0, np.int64), found.offsets[1:], 0)
        lengths = self.lengths[per_word]
        ends = np.cumsum(lengths)
        last = found.offsets[1:] + np.arange(texts.count)
        return gather(self.ids, self.starts[per_word], lengths), np.concatenate([[0], ends[last]])

    def _whole(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        raw = texts.data.tobytes()
        found = self.tokenizer.encode_batch_fast(
            [raw[a:b].decode("utf-8", "replace") for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)],
            add_special_tokens=False)
        each = [np.array([*e.ids, self.end_id], np.int32) for e in found]
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of documents: the first one's row, all their ids, and where each document starts."""
        for texts in tx.slices(column, SLICE_BYTES):
            yield texts.first, *(self._by_word if self.by_word else self._whole)(texts)


def encoder(path: str, end_id: int) -> TokenEncoder:
    """The worker process's own encoder, kept for its later tasks."""
    if (path, end_id) not in _ENCODERS:
        _ENCODERS[path, end_id] = TokenEncoder(path, end_id)
    return _ENCODERS[path, end_id]
