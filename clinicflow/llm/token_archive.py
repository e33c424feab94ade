"""Token ids of documents in compact binary files that give fast access to single documents.

An archive is a folder with a zstandard dictionary, numbered shards and a
manifest table.  A shard holds each document's ids compressed on their own with
the shared dictionary, so that even short documents compress well and any one
of them can be read alone:

    magic, the dictionary's SHA-256 (32 bytes), the bytes per id (1 byte)
    one zstandard frame per document, in ascending order of the document ids
    the index: for each document its id, whether that is null, where its frame ends, and its number of ids
    the number of documents and the position of the index (two 64-bit integers)

All integers are little-endian.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text
from clinicflow.llm.token_ids import token_ids

MAGIC = b"TOKIDS1\n"
INDEX = np.dtype([("id", "<i8"), ("null", "u1"), ("end", "<u8"), ("tokens", "<u8")])
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 6000, 64 << 10
"""The dictionary is trained on a passage from each of so many documents; it affects only the files' size."""


def arrow_uri(path: str) -> str:
    """A local path or a URI as Spark writes them, such as file:/x or s3a://bucket/x, in the form that Arrow reads."""
    for theirs, ours in (("file:/+", "file:///"), ("s3[an]:", "s3:"), ("dbfs:/+", "file:///dbfs/")):
        path = re.sub(f"^{theirs}", ours, path)
    return path


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized ids; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@functools.lru_cache(maxsize=4)
def _dictionary(path: str) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    system, at = _open(path)
    with system.open_input_stream(at) as file:
        data = file.read()
    return hashlib.sha256(data).digest(), zstandard.ZstdCompressionDict(data) if data else None


class Shard:
    """Reads documents of one shard."""

    def __init__(self, folder: str, name: str) -> None:
        system, at = _open(f"{folder}/{name}")
        self._file = system.open_input_file(at)
        size = self._file.size()
        count, begin = np.frombuffer(self._file.read_at(16, size - 16), "<u8").tolist()
        self.index = np.frombuffer(self._file.read_at(count * INDEX.itemsize, begin), INDEX)
        head = self._file.read_at(len(MAGIC) + 33, 0)
        digest, words = _dictionary(f"{folder}/dictionary")
        if head[:len(MAGIC)] != MAGIC or head[len(MAGIC):-1] != digest:
            raise ValueError(f"{name} was not written with the dictionary of {folder}")
        self._first, self._width = len(head), head[-1]
        self._frames = zstandard.ZstdDecompressor(dict_data=words)

    def document(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index."""
        begin = int(self.index["end"][row - 1]) if row else self._first
        frame = self._file.read_at(int(self.index["end"][row]) - begin, begin)
        return np.frombuffer(self._frames.decompress(frame), f"<u{self._width}").astype("<u4")

    def find(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this id."""
        first = int(self.index["null"].sum())
        known = self.index["id"][first:]
        row = int(np.searchsorted(known, key))
        return self.document(first + row) if row < len(known) and known[row] == key else None

    def close(self) -> None:
        self._file.close()


def _sample(docs: DataFrame, tokenizer: str, width: int) -> list[bytes]:
    """Serialized ids of one passage of each sampled document."""
    order = F.xxhash64("id")
    size = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    passage = F.substring(F.col("text"), (F.pmod(order, size) + 1).cast("int"), F.lit(SAMPLE_CHARACTERS))
    # Hashes are spread evenly, so this bound leaves about twice the documents wanted, however many there are.
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    passages = (docs.where(order.cast("double") <= (2 * share - 1) * 2.0 ** 63).select(passage.alias("text"))
                .limit(SAMPLE_DOCUMENTS).collect())
    encoder = token_ids(tokenizer)
    return [np.frombuffer(encoder.encode(row["text"]), "<u4").astype(f"<u{width}").tobytes() for row in passages]


def write_archive(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                  text_column: str = "text") -> None:
    """Write the ids of every document, each followed by ``end_id``, to a new archive.

    Documents are ordered by their integer id, null ids first; rows that repeat
    an id are all kept, ordered by a hash of their text.  Null and empty texts
    hold ``end_id`` alone.  Only the shards that the manifest names count: a task
    that is run again writes a file of its own.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    largest = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), end_id])
    width = 2 if largest < 1 << 16 else 4
    rows = docs.select(docs[id_column].cast("long").alias("id"), whole_text(docs, text_column).alias("text"))
    words = train_dictionary(_sample(rows, tokenizer, width))
    system, at = _open(folder)
    system.create_dir(at)
    with system.open_output_stream(f"{at}/dictionary") as file:
        file.write(words)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, shared = _dictionary(f"{folder}/dictionary")
        encoder, end = token_ids(tokenizer), np.array([end_id], f"<u{width}").tobytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        system, at = _open(folder)
        name, index = f"{uuid.uuid4().hex}.ids", []
        with system.open_output_stream(f"{at}/{name}") as file:
            head = MAGIC + digest + bytes([width])
            file.write(head)
            place = len(head)
            for batch in batches:
                for key, found in zip(batch["id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                    ids = found.astype(f"<u{width}").tobytes() + end
                    frame = packer.compress(ids)
                    file.write(frame)
                    place += len(frame)
                    index.append((key or 0, key is None, place, len(ids) // width))
            table = np.array(index, INDEX)
            file.write(table.tobytes() + np.array([len(index), place], "<u8").tobytes())
        if index:
            first = None if index[0][1] else index[0][0]
            yield pa.RecordBatch.from_pydict({"shard": [name], "first_null": [first is None], "first_id": [first],
                                              "documents": [len(index)], "tokens": [int(table["tokens"].sum())]},
                                             schema=pa.schema([("shard", pa.string()), ("first_null", pa.bool_()),
                                                               ("first_id", pa.int64()), ("documents", pa.int64()),
                                                               ("tokens", pa.int64())]))

    order = F.struct("id", F.xxhash64("text"))
    (rows.withColumn("order", order).repartitionByRange("order").sortWithinPartitions("order").drop("order")
     .mapInArrow(write, "shard string, first_null boolean, first_id long, documents long, tokens long")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/manifest"))


def read_archive(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of an archive: its id, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist(), strict=True):
                shard = Shard(folder, name)
                index = shard.index
                starts = start + np.cumsum(index["tokens"]).astype("i8") - index["tokens"].astype("i8")
                for rows in np.array_split(np.arange(len(index)), 1 + len(index) // 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(index["id"][rows], mask=index["null"][rows].astype(bool)), pa.array(starts[rows]),
                         pa.array(index["tokens"][rows].astype("i8")),
                         pa.array([shard.document(row).tobytes() for row in rows.tolist()], pa.binary())],
                        ["id", "start", "n_tokens", "ids"])
                shard.close()

    shards = spark.read.parquet(f"{folder}/manifest")  # one row per shard
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", F.coalesce(before, F.lit(0)).alias("start"))
    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (spread.mapInArrow(read, "id long, start long, n_tokens long, ids binary")
            .select(F.col("id").alias(id_column), "start", "n_tokens", "ids"))
