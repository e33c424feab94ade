"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinicflow.llm.text import WHITE_SPACE, kept_in_worker

MEMO_WORDS = 1_500_000
"""Words a worker remembers before it starts afresh; bounds its memory to about 300 MB."""

SLICE_BYTES = 4 << 20
"""Texts are encoded together up to this size, a longer one alone; bounds the memory for places of words and ids."""

BLANKS = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WIDE_BLANKS = [int.from_bytes(c.encode()) for c in map(chr, range(128, 1 << 14)) if re.match(f"[{WHITE_SPACE}]", c)]
"""White space outside ASCII, each as the number that its two or three bytes make."""

LATIN = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
"""A blank and Latin letters, without the dotted capital I, whose lower case is not a letter alone."""


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of texts that follow each other; the white space before a word belongs to it.

    Words are parted at ASCII white space, unless other white space stands right before it.
    """
    blank = BLANKS[data]
    first = np.append(False, blank[1:] > blank[:-1])
    starts = np.flatnonzero(first)
    wide = np.flatnonzero(data[starts - 1] >= 128)
    last = data[starts[wide, None] - [3, 2, 1]].astype(np.int64) @ [1 << 16, 1 << 8, 1]
    joined = np.isin(last, WIDE_BLANKS) | np.isin(last & 0xFFFF, WIDE_BLANKS)
    first[starts[wide[joined]]] = False
    first[text_starts] = True
    return np.flatnonzero(first)


class Spelling(dict):
    """How a tokenizer writes a blank and Latin letters for its model, by code point; for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalizer, letter = self._tokenizer.normalizer, chr(code)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter)
        self[code] = "".join(piece for piece, _ in pieces)
        return self[code]


class TokenIds:
    """Encodes texts as the tokenizers library does, without added begin or end tokens.

    Word-level and byte-level BPE never join a word with the white space after
    it, so a text's ids are the ids of its words (each with the white space
    before it) one after the other.  The library encodes every new word; known
    words are looked up, each once for all texts of a slice.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model, self._spelling = self.tokenizer.model, Spelling(self.tokenizer)
        self._memo: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Remember words; a comma or full stop after a letter is a token of its own, so one entry serves both forms.

        The letter counts as the library reads it, in lower case: a dotted capital I ends in a mark that joins the comma.
        """
        memo = self._memo
        ended = {c for c in new if c[-1] in ",." and c[-2:-1].isalpha() and c[-2].lower()[-1].isalpha()}
        words = {c for c in {*(c[:-1] if c in ended else c for c in new), ",", "."} if c not in memo}
        # Latin letters after a blank are one piece, which the model reads without the library's search for pieces.
        latin = set(filter(LATIN.fullmatch, words))
        for word in latin:
            memo[word] = array("I", [t.id for t in self._model.tokenize(word.translate(self._spelling))]).tobytes()
        others = list(words - latin)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            memo[word] = array("I", found.ids).tobytes()
        for word in ended:
            memo[word] = memo[word[:-1]] + memo[word[-1]]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        found = list(map(self._memo.get, words))
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if len(self._memo) + len(new) > MEMO_WORDS:
            self._memo.clear()
            new = words
        if new:
            self._learn(new)
            found = [self._memo[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return found

    def _encode_slice(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many there are up to the end of each text."""
        _, offsets, buffer = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin, end = bounds[0], bounds[-1]
        if begin == end:
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        starts = begin + word_starts(np.frombuffer(buffer, np.uint8)[begin:end], bounds[:-1][bounds[:-1] < end] - begin)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, end)), buffer]).dictionary_encode()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        nth = words.indices.to_numpy()
        ends = np.cumsum(sizes[nth])
        at = np.repeat(np.cumsum(sizes)[nth] - ends, sizes[nth])
        ids = np.frombuffer(b"".join(found), "<u4")[at + np.arange(len(at))]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds[1:])]

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if not len(texts):
            return
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
            ids, ends = self._encode_slice(texts[first:after])
            yield from np.split(ids, ends[:-1])
            first = after

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return next(self.encode_all(pa.array([text]))).tobytes()


def token_ids(path: str) -> TokenIds:
    """One encoder per file and Python worker, kept from task to task."""
    return kept_in_worker(TokenIds, path)
