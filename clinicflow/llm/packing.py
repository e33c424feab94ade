"""Packs tokenized documents into training sequences of a fixed length.

The lengths of a block of documents form a histogram.  Every way to fill a
sequence with a few lengths is a column of a matrix; non-negative least squares
finds how often to use each so that the histogram is used up.  The rounded
counts are laid out, and the documents left over are cut to fill what gaps
remain and then packed one after the other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text
from clinicflow.llm.token_ids import token_ids

BINS, PARTS = 64, 4
"""Lengths are counted in 64 bins; a combination has at most 4 of them."""
BLOCK_TOKENS = 16_000_000
"""Documents are packed in blocks of about so many tokens; bounds a task's memory to some 150 MB."""


@functools.cache
def combinations(bins: int = BINS, parts: int = PARTS) -> np.ndarray:
    """Each column tells how often each length bin stands in one way to fill a sequence."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int, most: int) -> None:
        if not left:
            found.append(chosen)
        elif len(chosen) < parts:
            for size in range(min(left, most), 0, -1):
                if size * (parts - len(chosen)) >= left:
                    extend([*chosen, size], left - size, size)

    extend([], bins, bins)
    return np.stack([np.bincount(sizes, minlength=bins + 1)[1:] for sizes in found], axis=1).astype(float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, target = a.T @ a, a.T @ b
    tolerance = 1e-8 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, target - gram @ x)
        if slope.max(initial=-np.inf) <= tolerance:
            break
        active[slope.argmax()] = True
        while active.any():
            at = np.flatnonzero(active)
            best = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - best[low], 1e-300))
            x[at] += step * (best - x[at])
            active[at[low & (x[at] <= 1e-9)]] = False
            x[~active] = 0
    return x


def _repeats(counts: np.ndarray) -> np.ndarray:
    """How often to use each combination, in whole numbers that the histogram can serve."""
    patterns = combinations()
    usable = np.flatnonzero(~(patterns[counts == 0] > 0).any(axis=0))
    repeats = np.zeros(patterns.shape[1], np.int64)
    if usable.size:
        repeats[usable] = non_negative_least_squares(patterns[:, usable], counts.astype(float)).astype(np.int64)
    for at in np.argsort(repeats):  # a fit may ask for more of a length than there is
        while repeats[at] and (patterns @ repeats > counts).any() and (patterns[:, at] @ (patterns @ repeats > counts)):
            repeats[at] -= 1
    return repeats


def pack_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Lay out documents of these lengths; returns rows of (document, start, length, sequence, offset).

    Every token lies in exactly one piece, and sequences are filled without gaps
    from offset 0.  Only what remains at the end is not a full window; it is laid
    out in sequences whose lengths are powers of two, which need no padding.
    """
    full = lengths // window
    whole = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    sequence = np.arange(len(whole))
    pieces = [np.stack([whole, nth * window, np.full(len(whole), window), sequence, np.zeros(len(whole), np.int64)], 1)]
    used = len(whole)

    rest = lengths - full * window
    bins = -(-rest * BINS // window)
    counts = np.bincount(bins, minlength=BINS + 1)[1:]
    members = [list(np.flatnonzero(bins == size)) for size in range(1, BINS + 1)]
    repeats = _repeats(counts)
    filled: list[list[int]] = []
    for at in np.flatnonzero(repeats):
        sizes = np.repeat(np.arange(BINS), combinations()[:, at].astype(int))
        filled += [[members[size].pop() for size in sizes] for _ in range(repeats[at])]
    over = np.array([d for left in members[::-1] for d in left], np.int64)
    gaps = window - np.array([rest[group].sum() for group in filled], np.int64)
    # Where too little is left over to fill the gaps, the loosest sequences are taken apart again.
    order, spare = np.argsort(gaps), rest[over].sum()
    tight = len(order)
    while tight and gaps[order[:tight]].sum() > spare:
        tight -= 1
        spare += window - gaps[order[tight]]
    over = np.concatenate([over, *[np.array(filled[k], np.int64) for k in order[tight:]]]).astype(np.int64)
    for group in (filled[k] for k in order[:tight]):
        size = rest[group]
        pieces.append(np.stack([np.array(group), full[group] * window, size, np.full(len(group), used),
                                np.cumsum(size) - size], 1))
        used += 1

    # What is left over forms one stream of tokens; the gaps and then new sequences form one stream of places.
    gaps = gaps[order[:tight]]
    left = int(rest[over].sum() - gaps.sum())
    tail = [1 << k for k in range(window.bit_length(), -1, -1) if (left % window) >> k & 1]
    room = np.concatenate([gaps, np.full(left // window, window), np.array(tail, np.int64)]).astype(np.int64)
    offset = np.concatenate([window - gaps, np.zeros(len(room) - len(gaps), np.int64)])
    first = used - len(gaps)
    ends, places = np.cumsum(rest[over]), np.cumsum(room)
    cuts = np.union1d(ends, places)
    cuts = cuts[cuts > 0]
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    source, place = np.searchsorted(ends, begins, "right"), np.searchsorted(places, begins, "right")
    document = over[source]
    pieces.append(np.stack([document, full[document] * window + begins - (ends - rest[over])[source], cuts - begins,
                            first + place, offset[place] + begins - (places - room)[place]], 1))
    return np.concatenate(pieces)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Sequences of at most ``window`` tokens, one row per piece of a document.

    A document is its tokens and ``end_id``, so null and empty texts give one
    token.  ``ids`` holds a piece's tokens as little-endian unsigned 32-bit
    integers, ``start`` the document's tokens before it, ``sequence_id`` and
    ``offset`` its place.  Each task packs its own input, block by block, so
    nothing is shuffled and memory stays bounded; rows that repeat an id are
    packed one by one.  Other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_column]
    layout = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def laid_out(keys: list, texts: list[bytes], base: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) // 4 for t in texts], np.int64)
        pieces = pack_lengths(lengths, window)
        for part in np.array_split(pieces, 1 + len(pieces) // 2000):
            document, start, length, sequence, offset = part.T
            ids = [texts[d][4 * s: 4 * (s + n)] for d, s, n in zip(*part[:, :3].T.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in document], keys_type[0]),
                 *map(pa.array, (start, length, lengths[document], sequence + base, offset)), pa.array(ids, pa.binary())],
                ["id", *layout, "ids"])

    keys_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        keys, texts, size, base = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            keys_type[:] = [batch["id"].type]
            for key, ids in zip(batch["id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                keys.append(key)
                texts.append(ids.tobytes() + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield from laid_out(keys, texts, base)
                    base += size
                    keys, texts, size = [], [], 0
        if keys:
            yield from laid_out(keys, texts, base)

    rows = docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).alias("text"))
    packed = rows.mapInArrow(run, f"id {kind}, {', '.join(f'{c} long' for c in layout)}, ids binary")
    return packed.select(F.col("id").alias(id_column), *layout, "ids")
