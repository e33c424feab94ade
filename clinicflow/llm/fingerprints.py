"""Finds near copies by their SimHash fingerprints, without comparing all pairs.

A fingerprint's 64 bits are cut into 2-bit segments, and each segment is
reduced to its number of set bits.  The Manhattan distance of two such count
vectors never exceeds the number of bits in which the fingerprints differ.

The segments form three bands.  Fingerprints that differ in at most four bits have a
band whose counts lie at most one apart, so they meet in a grid over the counts of
that band: each fingerprint is filed under its own cell, and those with an odd
total also under the neighbouring cells.  What meets is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.text import whole_text
from clinicflow.session import fresh_dir

WORDS, SEED = 4, 42
"""Words per shingle, and the seed of their hashes."""
BITS = 4
"""Linked fingerprints differ in at most so many bits."""
BANDS = ((0, 11), (11, 22), (22, 32))
"""First and last 2-bit segment of each band; one more than half of ``BITS``, so that one band differs by less than two."""
HASHED_AT_ONCE = 1 << 16
SMALL_CELL = 256


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[k:len(words) - size + 1 + k] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - size + 1)
    votes = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for part in np.split(hashes, range(HASHED_AT_ONCE, len(hashes), HASHED_AT_ONCE)))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The number of set bits in each 2-bit segment, itself written in two bits."""
    low = np.uint64(0x5555555555555555)
    return (prints & low) + (prints >> np.uint64(1) & low)


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprint (by row) is filed under which cell of the count grid."""
    counts, rows, cells = segment_counts(prints), [], []
    for band, (begin, end) in enumerate(BANDS):
        own = counts >> np.uint64(2 * begin) & np.uint64((1 << 2 * (end - begin)) - 1)
        odd = np.flatnonzero(np.bitwise_count(own & np.uint64(0x5555555555555555)) % 2)
        rows.append(np.arange(len(prints)))
        cells.append(own << np.uint64(2) | np.uint64(band))
        for segment in range(end - begin):
            one, here = np.uint64(1 << 2 * segment), own[odd] >> np.uint64(2 * segment) & np.uint64(3)
            for near, at in ((own[odd] + one, here < 2), (own[odd] - one, here > 0)):
                rows.append(odd[at])
                cells.append(near[at] << np.uint64(2) | np.uint64(band))
    return np.concatenate(rows), np.concatenate(cells)


def link(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within reach of each other, at most one for each.

    A connected group is walked from its first member; each member is compared only with those
    not reached yet, so large groups of copies take little more time than their size.
    """
    ends: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    if len(prints) <= SMALL_CELL:
        linked = np.bitwise_count(prints[:, None] ^ prints) <= BITS
        prints = prints[linked.sum(axis=1) > 1]
    while len(prints):
        first, waiting, prints = prints[:1], [prints[0]], prints[1:]
        while waiting and len(prints):
            near = np.bitwise_count(prints ^ waiting.pop()) <= BITS
            if near.any():
                ends.append(prints[near])
                starts.append(np.repeat(first, len(ends[-1])))
                waiting += list(prints[near])
                prints = prints[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each cell; the rows of a cell follow one another."""

    def linked(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(cells)) + 1
        found = [link(group) for group in np.split(prints, bounds) if len(group) > 1]
        none = np.zeros(0, np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([none, *(f[side] for f in found)]).view(np.int64)) for side in (0, 1)], ["u", "v"])

    held_cells, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        cells = np.concatenate([held_cells, batch["cell"].to_numpy()])
        prints = np.concatenate([held, batch["print"].to_numpy().view(np.uint64)])
        # The last cell may go on in the next batch.
        last = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        if last:
            yield linked(cells[:last], prints[:last])
        held_cells, held = cells[last:], prints[last:]
    if len(held):
        yield linked(held_cells, held)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document its ``fingerprint`` and ``component_id``, the smallest id it is linked with directly or through others.

    Words are split at ASCII white space, with A-Z read as a-z; a text of fewer than four
    words is one shingle.  Null, empty and blank texts have the fingerprint zero and are
    linked like any other.  Each input row gives one row, repeated and null ids
    too; a null id is never the smallest.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "fingerprints")
    rows = docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "print"])

    def file_in_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            for part in np.split(prints, range(4096, len(prints), 4096)):
                owner, cells = grid_cells(part)
                yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(part[owner].view(np.int64))], ["cell", "print"])

    rows.mapInArrow(describe, f"id {dict(rows.dtypes)['id']}, print long").write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    filed = described.select("print").distinct().mapInArrow(file_in_grid, "cell long, print long")
    links = filed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells, "u long, v long")
    roots = connected_components(links).select(F.col("u").alias("print"), F.col("v").alias("root"))

    members = described.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = members.groupBy("root").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "root").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("smallest").alias("component_id"))
