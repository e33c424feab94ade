"""Exact deduplication of whole texts by Grace hashing.

Rows are dealt out by a hash of their text.  A task that receives more than fits
its memory spreads its rows over spill files by further bits of the hash, again
and again, until each bucket fits an open-addressing table, where complete
texts are compared.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text

FANOUT_BITS = 4
"""Each round of spilling spreads rows over 2 to this power files."""


def _fold(table: pa.Table) -> pa.Table:
    """One row per distinct text: the one with the largest id, with the copies of all."""
    texts, hashes = table["text"].to_pylist(), table["hash"].to_numpy().view("u8")
    ids, copies = table["id"].to_pylist(), table["copies"].to_numpy()
    size = 1 << max(3, (2 * len(texts)).bit_length())
    slots = [-1] * size  # each holds the row that stands for its text
    total = np.zeros(len(texts), np.int64)
    # The low bits chose the task and the spill files, so the table is addressed by the high ones.
    for row, at in enumerate((hashes >> np.uint64(64 - size.bit_length() + 1)).tolist()):
        while (held := slots[at]) >= 0 and texts[held] != texts[row]:
            at = (at + 1) % size
        if held < 0:
            slots[at] = row
        elif ids[row] is not None and (ids[held] is None or ids[row] > ids[held]):
            slots[at] = row
            total[row] = total[held]
        total[slots[at]] += copies[row]
    keep = np.sort([row for row in slots if row >= 0])
    folded = table.take(pa.array(keep, pa.int64()))
    at = folded.schema.get_field_index("copies")
    return folded.set_column(at, folded.schema.field(at), pa.array(total[keep]))


def _read(path: str) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as file, pa.ipc.open_stream(file) as stream:
        yield from stream


def grace_fold(batches: Iterable[pa.RecordBatch], memory: int, depth: int = 0) -> Iterator[pa.Table]:
    """Fold equal texts, in spill files by ``depth`` hash bits where they exceed ``memory`` bytes.

    The files lie in the task's scratch folder, like Spark's own spills, and are
    gone when it ends; a lost task starts again from its input.
    """
    batches, held, size = iter(batches), [], 0
    deepest = depth * FANOUT_BITS >= 32
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > memory and not deepest:
            folded = _fold(pa.Table.from_batches(held))
            held, size = folded.combine_chunks().to_batches(), folded.nbytes
            if size > memory // 2 and folded.num_rows > 1:
                break
    else:
        if held:
            yield _fold(pa.Table.from_batches(held))
        return
    with tempfile.TemporaryDirectory() as folder:
        paths = [f"{folder}/{k}" for k in range(1 << FANOUT_BITS)]
        files = [pa.OSFile(path, "wb") for path in paths]
        writers = [pa.ipc.new_stream(file, held[0].schema) for file in files]
        for source in (held, batches):
            for batch in source:
                bucket = (batch["hash"].to_numpy() >> (depth * FANOUT_BITS)) & ((1 << FANOUT_BITS) - 1)
                for k in np.unique(bucket):
                    writers[k].write_batch(batch.filter(pa.array(bucket == k)))
        held.clear()
        for writer, file in zip(writers, files, strict=True):
            writer.close()
            file.close()
        for path in paths:
            yield from grace_fold(_read(path), memory, depth + 1)


def distinct_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   memory: int = 96 << 20) -> DataFrame:
    """One row per distinct text: ``text``, ``copies`` and ``row``, the other columns of the row that stays.

    Of equal texts the row with the largest id stays; null ids come last, and
    ties give any one of the tied rows.  Null counts as the empty text.  Every
    task first folds the copies within its own input, so that a text which fills
    a third of the table reaches its bucket once per task.  ``memory`` is what a
    task may hold before it spills.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grace_fold(batches, memory):
            yield from table.combine_chunks().to_batches(max_chunksize=4096)

    text = whole_text(docs, text_column)
    rest = [docs[f"`{c}`"].alias(c) for c in docs.columns if c != text_column]
    rows = docs.select(F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"), docs[id_column].alias("id"),
                       F.lit(1).cast("long").alias("copies"), F.struct(*rest).alias("row"))
    return (rows.mapInArrow(fold, rows.schema).repartition("hash").mapInArrow(fold, rows.schema)
            .select(F.col("text").cast("string").alias("text"), "id", "copies", "row"))


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies, in their own columns; a kept null text returns as empty."""
    kept = distinct_texts(docs, id_column, text_column)
    return kept.select(*[(F.col("text") if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the one that stays of its group of equal texts, and the group's size.

    Each input row gives one row.  Rows that repeat both id and text of the row
    that stays are all marked as kept; :func:`deduplicate` returns one of them.
    """
    digest = lambda text: F.unhex(F.sha2(text, 256))
    groups = distinct_texts(docs.select(id_column, text_column), id_column, text_column).select(
        digest(F.col("text")).alias("digest"), F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    members = docs.select(docs[id_column].alias("id"), digest(whole_text(docs, text_column)).alias("digest"))
    return members.join(groups, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
