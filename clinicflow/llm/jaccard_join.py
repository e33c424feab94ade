"""Links documents whose word shingles overlap, exactly and without comparing all pairs.

1. Shingles that occur in one text only cannot be shared.  A text whose other
   shingles are too few to reach the similarity is left out.
2. Of the rest, each text posts its rarest shared shingles, as many as it takes
   for any two linked texts to have one of them in common.  Texts connected by such
   postings form blocks, and links exist only within a block.
3. Within a block, shingles are hashed into groups and each text becomes a point of
   group counts in an R-tree.  The summed smaller coordinates of two points bound
   their overlap; the pairs that pass are compared shingle by shingle.

Texts with equal shingles are one node throughout.  Between steps, tasks exchange
whole arrays instead of one row per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.text import whole_text, window_hashes, word_hashes
from clinicflow.session import fresh_dir

WORDS, PERCENT = 5, 75
"""Words per shingle, and the least intersection in percent of the union."""
BLOCK_SHINGLES = 2_000_000
"""Texts are sent on in blocks of about so many shingles."""
GROUP_NODES = 20_000
"""Blocks with more nodes are searched as pairs of parts, each pair in a task of its own."""
LEAF = 32

RUN = np.dtype([("node", "<i8"), ("size", "<u4"), ("count", "<u4")])
"""A text's node, how many shingles it has, and how many of them follow in this row."""
KEY_BYTES = 5
"""Of a shingle's hash travel its top 40 bits; the task it is sent to tells the rest."""


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(WORDS, len(words)))) if len(words) else np.zeros(0, np.uint64)


def node_of(found: np.ndarray) -> int:
    """The same number for equal sets of shingles."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _runs(nodes: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> bytes:
    """Describe which text each shingle belongs to; ``owner`` is sorted."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    runs = np.empty(len(first), RUN)
    runs["node"], runs["size"] = nodes[owner[first]], sizes[owner[first]]
    runs["count"] = np.diff(first, append=len(owner))
    return runs.tobytes()


def _dealt(part: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order by part that keeps the order within it, and where each part lies in it."""
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    return order, [(k, b, e) for k, (b, e) in enumerate(zip([0, *ends[:-1]], ends)) if e > b]


def _key_bytes(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _keys(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return wide.view("<u8").ravel()


def _send_shingles(parts: int):
    """Deal each text's shingles out by their hash."""

    def send(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        nodes, sizes = np.fromiter(held, np.int64), np.array([len(x) for x in held.values()], np.int64)
        owner, hashes = np.repeat(np.arange(len(nodes)), sizes), np.concatenate(list(held.values()))
        order, places = _dealt((hashes % np.uint64(parts)).astype(np.int64), parts)
        owner, hashes = owner[order], hashes[order] >> np.uint64(24)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in places], pa.int32()), pa.array([_runs(nodes, sizes, owner[b:e]) for _, b, e in places]),
             pa.array([_key_bytes(hashes[b:e]) for _, b, e in places])], ["part", "runs", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text.as_py())
                if len(found) and (node := node_of(found)) not in held:
                    held[node] = found
                    size += len(found)
                if size >= BLOCK_SHINGLES:
                    yield from send(held)
                    held, size = {}, 0
        if held:
            yield from send(held)

    return run


def _find_shared(parts: int):
    """Keep the shingles that several texts have, with in how many, and deal them out by text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, keys, seen, part = [], [], set(), 0
        for batch in batches:
            for number, its_runs, its_keys in zip(*(batch[c].to_pylist() for c in ("part", "runs", "keys")), strict=True):
                part, its_runs, its_keys = number, np.frombuffer(its_runs, RUN), _keys(its_keys)
                new = np.array([node not in seen for node in its_runs["node"].tolist()])
                seen.update(its_runs["node"].tolist())
                runs.append(its_runs[new])
                keys.append(its_keys[np.repeat(new, its_runs["count"])])
        if not runs:
            return
        runs, keys = np.concatenate(runs), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=np.uint64(1 << 63)))
        times = np.empty(len(keys), np.uint32)
        times[order] = np.repeat(np.diff(first, append=len(keys)), np.diff(first, append=len(keys)))
        shared = np.flatnonzero(times > 1)
        owner = np.repeat(np.arange(len(runs)), runs["count"])[shared]
        order, places = _dealt(runs["node"][owner] % parts, parts)
        owner, shared = owner[order], shared[order]
        for k, b, e in places:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([part], pa.int32()), pa.array([_runs(runs["node"], runs["size"], owner[b:e])]),
                 pa.array([_key_bytes(keys[shared[b:e]])]), pa.array([np.minimum(times[shared[b:e]], 255).astype(np.uint8).tobytes()])],
                ["part", "source", "runs", "keys", "times"])

    return run


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that share enough shingles to be linked at all, with those shingles and the rarest of them."""
    runs, keys, times = [], [], []
    for batch in batches:
        for source, its_runs, its_keys, its_times in zip(*(batch[c].to_pylist() for c in ("source", "runs", "keys", "times")), strict=True):
            runs.append(np.frombuffer(its_runs, RUN))
            keys.append(_keys(its_keys) | np.uint64(source << 8 * KEY_BYTES))
            times.append(np.frombuffer(its_times, np.uint8))
    if not runs:
        return
    runs, keys, times = np.concatenate(runs), np.concatenate(keys), np.concatenate(times)
    node, size = np.repeat(runs["node"], runs["count"]), np.repeat(runs["size"], runs["count"])
    order = np.lexsort((keys, times, node))
    node, size, keys = node[order], size[order].astype(np.int64), keys[order]
    first = np.flatnonzero(np.diff(node, prepend=node[:1] - 1)) if len(node) else np.zeros(0, np.int64)
    count = np.diff(first, append=len(node))
    least = -(-size[first] * PERCENT // 100)
    for rows in np.array_split(chosen := np.flatnonzero(count >= least), 1 + len(chosen) // 2000):
        spans = [(first[k], first[k] + count[k], first[k] + count[k] - least[k] + 1) for k in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[first[rows]]), pa.array(size[first[rows]]), pa.array([np.sort(keys[b:e]).tobytes() for b, e, _ in spans], pa.binary()),
             pa.array([keys[b:p].view(np.int64) for b, _, p in spans], pa.list_(pa.int64()))], ["node", "size", "keys", "rarest"])


class CountTree:
    """An R-tree over group counts: each part of the points knows its largest coordinates and smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.points, self.sizes = points, sizes
        self._root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        corner, smallest = self.points[rows].max(axis=0), self.sizes[rows].min()
        if len(rows) <= LEAF:
            return corner, smallest, rows, None
        wide = np.ptp(self.points[rows], axis=0).argmax()
        order = rows[np.argsort(self.points[rows, wide], kind="stable")]
        return corner, smallest, None, (self._build(order[:len(rows) // 2]), self._build(order[len(rows) // 2:]))

    def search(self, row: int) -> np.ndarray:
        """Rows whose overlap with this one can reach the similarity, by the summed smaller coordinates."""
        point, size, found, stack = self.points[row], self.sizes[row], [np.zeros(0, np.int64)], [self._root]
        while stack:
            corner, smallest, rows, parts = stack.pop()
            if reaches(np.minimum(point, corner).sum(), size, smallest):
                if parts:
                    stack += parts
                else:
                    found.append(rows[reaches(np.minimum(point, self.points[rows]).sum(axis=1), size, self.sizes[rows])])
        return np.concatenate(found)


def reaches(overlap, size, other):
    """Whether an overlap makes two sets of these sizes similar enough."""
    return overlap * (100 + PERCENT) >= PERCENT * (size + other)


def link(keys: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set the first row of the sets it is linked with, directly or through others."""
    groups = 1 << int(np.clip(np.log2(max(1.0, sizes.mean() / 8)), 3, 8))
    points = np.stack([np.bincount((k % np.uint64(groups)).astype(np.int64), minlength=groups) for k in keys])
    tree, label = CountTree(points, sizes), np.arange(len(keys))
    for row in range(len(keys)):
        if (label == label[row]).all():
            break
        apart = tree.search(row)
        apart = apart[apart > row]
        while len(apart := apart[label[apart] != label[row]]):
            other, apart = apart[0], apart[1:]
            if reaches(len(np.intersect1d(keys[row], keys[other], assume_unique=True)), sizes[row], sizes[other]):
                low, high = sorted((label[row], label[other]))
                label[label == high] = low
    return label


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of each block; the rows of a block follow one another."""

    def linked(rows: list[tuple]) -> pa.RecordBatch:
        nodes = np.array([r[1] for r in rows])
        label = link([np.frombuffer(r[3], "<u8") for r in rows], np.array([r[2] for r in rows], np.int64))
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["u", "v"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("block", "node", "size", "keys")), strict=True):
            if held and held[0][0] != row[0]:
                yield linked(held)
                held = []
            held.append(row)
    if held:
        yield linked(held)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document ``n_shingles`` and ``component_id``, the smallest id it is linked with directly or through others.

    Words are split at ASCII white space, with A-Z read as a-z.  Documents link
    when their common shingles are at least 75 percent of all their shingles.
    Null and empty texts have no shingles and stand alone.  Each input row gives one
    row; other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "similar-documents")
    rows = docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([node_of(f) if len(f) else None for f in found], pa.int64()),
                                              pa.array([len(f) for f in found], pa.int64())], ["id", "node", "n_shingles"])

    rows.mapInArrow(describe, f"id {dict(rows.dtypes)['id']}, node long, n_shingles long").write.parquet(f"{folder}/documents")
    shared = (rows.select("text").mapInArrow(_send_shingles(parts), "part int, runs binary, keys binary")
              .repartitionById(parts, F.col("part"))
              .mapInArrow(_find_shared(parts), "part int, source int, runs binary, keys binary, times binary")
              .repartitionById(parts, F.col("part")))
    shared.mapInArrow(_find_candidates, "node long, size long, keys binary, rarest array<long>").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    posted = candidates.select("node", F.explode("rarest").alias("key"))
    first = posted.groupBy("key").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v != last")
    blocks = connected_components(posted.join(first, "key").select(F.col("node").alias("u"), "v").distinct())
    blocks = blocks.union(blocks.select("v", "v").distinct())
    sizes = blocks.groupBy("v").agg(F.ceil(2 * F.count("*") / GROUP_NODES).alias("cuts"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("cuts") > 2, F.col("cuts")).otherwise(1))
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("cuts") > 2, F.col("cuts")).otherwise(1) - 1))
    placed = (blocks.join(sizes, "v").select(F.col("u").alias("node"), "v", own.alias("own"), "cuts").withColumn("other", pairs)
              .select("node", F.xxhash64("v", F.least("own", "other"), F.greatest("own", "other")).alias("block")))
    links = (candidates.select("node", "size", "keys").join(placed, "node").repartition("block").sortWithinPartitions("block")
             .select("block", "node", "size", "keys").mapInArrow(_link_blocks, "u long, v long"))
    roots = connected_components(links).select(F.col("u").alias("node"), F.col("v").alias("root"))

    members = spark.read.parquet(f"{folder}/documents").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each linked group the one with the smallest id stays, in its own columns.

    Rows that repeat this id all stay, and so do rows without an id.
    """
    found = similar_documents(docs, id_column, text_column)
    copies = found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("copy")).distinct()
    return docs.join(copies, docs[id_column] == copies["copy"], "left_anti")
