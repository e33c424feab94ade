"""Token counts by byte-pair merging that never builds the tokens.

A word's token count is its number of symbols minus the merges that apply.  The
merges are found with a heap of adjacent pairs by rank over a linked list of
symbols: the lowest pair is popped, its symbols are joined, and the two new
neighbour pairs are pushed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm.text import CHUNKS, kept_in_worker, whole_text

MEMO_WORDS = 1_000_000
"""Words a worker remembers before it starts afresh."""


class MergeCounter:
    """Counts what a byte-pair vocabulary file of the tokenizers library makes of a text.

    The file's own normaliser and splitting are used; only the merging is done
    here.  Special strings within a text count as one token each, as the
    library has it.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError(f"{path} holds no plain byte-pair model")
        special = [t["content"] for t in spec["added_tokens"]]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that depend on what stands around them")
        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._end = model.get("end_of_word_suffix") or ""
        self._symbols = {token: number for number, token in enumerate(model["vocab"])}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._merges = {(self._symbols[a], self._symbols[b]): (rank, self._symbols[a + b])
                        for rank, (a, b) in enumerate(merges)}
        self._words: dict[str, int] = {}
        self._chunks: dict[str, int] = {}

    def merged_length(self, word: str) -> int:
        """Symbols of one split word, less the merges that apply to it."""
        if not word:
            return 0
        letters = [*word[:-1], word[-1] + self._end]
        symbol = [self._symbols[x] for x in letters if x in self._symbols]
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        merges = self._merges
        heap = [(*merges[pair], at, *pair) for at, pair in enumerate(zip(symbol, symbol[1:])) if pair in merges]
        heapify(heap)
        count = end = len(symbol)
        while heap:
            _, joined, at, left, right = heappop(heap)
            other = after[at]
            if symbol[at] != left or other == end or symbol[other] != right:
                continue  # one of the two was merged meanwhile
            symbol[at], symbol[other] = joined, -1
            after[at] = following = after[other]
            count -= 1
            if following != end:
                before[following] = at
                if found := merges.get((joined, symbol[following])):
                    heappush(heap, (*found, at, joined, symbol[following]))
            if (previous := before[at]) >= 0 and (found := merges.get((symbol[previous], joined))):
                heappush(heap, (*found, previous, symbol[previous], joined))
        return count

    def _plain(self, text: str) -> int:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        total = 0
        for word, _ in self._splitter.pre_tokenize_str(text):
            length = self._words.get(word)
            if length is None:
                length = self._words[word] = self.merged_length(word)
            total += length
        return total

    def _chunk(self, chunk: str) -> int:
        if not self._special or not (found := self._special.findall(chunk)):
            return self._plain(chunk)
        return len(found) + sum(self._plain(part) for part in self._special.split(chunk) if part)

    def count(self, text: str) -> int:
        memo = self._chunks
        chunks = CHUNKS.findall(text)
        new = {c for c in chunks if c not in memo}
        if len(memo) + len(new) > MEMO_WORDS:
            memo.clear()
            self._words.clear()
            new = set(chunks)
        for chunk in new:
            memo[chunk] = self._chunk(chunk)
        return sum(map(memo.__getitem__, chunks))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each document, and whether its tokens exceed ``limit``.

    ``tokenizer`` is the path of a byte-pair vocabulary file that every
    executor can read.  Each input row gives one row; null and empty texts have
    0 bytes and 0 tokens, and a null id stays null.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(MergeCounter, tokenizer)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = whole_text(docs, text_column)
    rows = docs.select(docs[id_column].alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = dict(rows.dtypes)["id"]
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
