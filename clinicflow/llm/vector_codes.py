"""Compresses vectors to one byte for each of their parts, by product quantisation in whole numbers.

A vector is scaled to integers and cut into parts; each part is replaced by the
number of its nearest codebook entry.  To find it, the space of a part is laid out
in coarse grid cells.  An entry that is farther from every point of a cell than
another entry can never be the nearest there.  The other entries are worked out once
per cell and remembered, and only they are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
"""Steps per unit of a component, parts of a vector, codebook entries of a part, and rounds of training."""
LARGEST = 1 << 15
"""Components must be smaller than this, so that distances are exact in 64 bits."""
CELL_BITS = 9
"""Cells are two to this power steps wide, about the spread of a component of 64-dimensional unit vectors."""
MEMO_CELLS = 200_000
"""Cells remembered for each part before a task starts afresh."""


class NearestEntry:
    """Looks up the nearest entry of one part's codebook; of equally near ones, the first."""

    def __init__(self, book: np.ndarray) -> None:
        self.book = book
        self._mix = np.random.default_rng(0).integers(1, 1 << 62, book.shape[1], np.int64) | 1
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.int64)
        self._cells = np.zeros((0, self.book.shape[1]), np.int64)
        self._able = np.zeros((0, len(self.book)), bool)

    def _able_entries(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be the nearest somewhere in each cell: those whose least distance to the cell
        doesn't exceed the greatest distance of any other."""
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        least = (np.clip(self.book, low, high) - self.book) ** 2
        greatest = np.maximum(abs(self.book - low), abs(self.book - high)) ** 2
        return least.sum(axis=2) <= greatest.sum(axis=2).min(axis=1, keepdims=True)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each row."""
        cells = values >> CELL_BITS
        keys = (cells * self._mix).sum(axis=1)
        found, first = np.unique(keys, return_index=True)
        new = first[~np.isin(found, self._keys, assume_unique=True)]
        if len(new) + len(self._keys) > MEMO_CELLS:
            self._forget()
            new = first
        if len(new):
            every = np.concatenate([self._keys, keys[new]])
            order = np.argsort(every)
            self._keys = every[order]
            self._cells = np.concatenate([self._cells, cells[new]])[order]
            self._able = np.concatenate([self._able, self._able_entries(cells[new])])[order]
        at = np.searchsorted(self._keys, keys)
        # Of cells that share a hash one is remembered; rows of the others are measured against all entries.
        able = self._able[at] | (self._cells[at] != cells).any(axis=1)[:, None]
        row, entry = np.nonzero(able)
        distance = ((values[row] - self.book[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * ENTRIES + entry, np.flatnonzero(np.diff(row, prepend=-1)))
        return best % ENTRIES, best // ENTRIES


def _scaled(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as whole numbers, by vector, part and component."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), PARTS, -1)


def usable(vector: Column) -> Column:
    """Whether a vector can be encoded: neither it nor any component is null, infinite, no number or too large."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))), F.lit(False))


def train_codebooks(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> np.ndarray:
    """Codebooks by part, entry and component; empty if no vector is usable.

    They start as the parts of the vectors with the smallest ids (null last; equal ids by vector)
    and move to the middle of the parts assigned to them in each round.  The vectors must
    have one length, which the number of parts divides.
    """
    kept = rows.where(usable(rows[vector_column])).select(rows[id_column].alias("id"), rows[vector_column].alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    books = _scaled(first).transpose(1, 0, 2)
    width = books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        sums = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = _scaled(batch["vector"])
                for part in range(PARTS):
                    entry, _ = nearest[part].find(values[:, part])
                    np.add.at(sums[part], entry, np.pad(values[:, part], ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "sums"])

    for _ in range(ROUNDS):
        added = kept.select("vector").mapInArrow(add_up, "part int, entry int, sums array<long>")
        totals = added.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)]).alias("sums"))
        books = books.copy()
        for part, entry, total in totals.collect():  # one row for each entry of each codebook
            books[part, entry] = np.array(total[:-1]) // total[-1]
    return books


def encode(rows: DataFrame, books: np.ndarray, vector_column: str = "embedding") -> DataFrame:
    """The usable rows with ``code`` in place of the vector, two hexadecimal digits for each part, and ``error``,
    the squared distance to what the code stands for.  Columns of ``rows`` with these names are replaced."""
    kept = rows.where(usable(rows[vector_column]))
    others = kept.withColumn("vector_", rows[vector_column]).drop(vector_column, "code", "error")
    packed = others.select(F.struct(*[F.col(f"`{c}`") for c in others.columns[:-1]]).alias("row"), F.col("vector_").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                values = _scaled(batch["vector"])
                entries, errors = zip(*(nearest[part].find(values[:, part]) for part in range(PARTS)))
                codes = np.stack(entries, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array([code.tobytes().hex() for code in codes]), pa.array(sum(errors))], ["row", "code", "error"])

    kinds = StructType([packed.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    return packed.mapInArrow(run, kinds).select("row.*", "code", "error")
