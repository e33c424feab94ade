"""Removes passages that an earlier document already has, by super-k-mers.

Each window of consecutive words has a minimiser, the smallest hash of the short
word sequences in it.  Neighbouring windows with the same minimiser travel
together as one packed string to that minimiser's task, where sorting brings
equal windows together, word for word.  Windows whose minimiser occurs in one
document only cannot repeat and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text, window_hashes, word_hashes

WINDOW, GRAM = 50, 8
"""Words of a window, and of the sequences that its minimiser is chosen from."""
SEEN_STRINGS = 200_000
"""Packed strings that a task remembers, so that of many copies in its input one is sent."""
HELD_WORDS = 2_000_000
"""Words that a task compares at a time, whole minimisers always together."""


def minimisers(words: list[bytes], window: int = WINDOW) -> np.ndarray:
    """The minimiser of each window."""
    grams = window_hashes(word_hashes(words), min(GRAM, window)).view(np.int64)
    width, reach = window - min(GRAM, window) + 1, 1
    while 2 * reach <= width:
        grams = np.minimum(grams[:-reach], grams[reach:]) if len(grams) > reach else grams[:0]
        reach *= 2
    if width > reach:
        more = width - reach
        grams = np.minimum(grams[:-more], grams[more:]) if len(grams) > more else grams[:0]
    return grams


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of equal values begins and ends."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return first, np.append(first[1:], len(values))[:len(first)]


def equal_windows(words: np.ndarray, window: int) -> np.ndarray:
    """The same number for equal windows of word numbers, by sorting windows of doubled length again and again."""
    rank, reach = words, 1
    while reach < window:
        step = min(reach, window - reach)
        pairs = rank[:-step] * (np.int64(rank.max(initial=0)) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        reach += step
    return rank


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                   held_words: int = HELD_WORDS) -> DataFrame:
    """The documents without the words of windows that also start in a document with a smaller id.

    Returns ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    one space, for each input row.  Words are split at ASCII white space.  All
    windows are judged on the input.  Null and empty texts have no words.  A null
    id is neither earlier nor later than any other, and of rows that repeat an id none
    is earlier than the other.  Other columns are ignored.

    Spark sorts each task's strings by minimiser, on disk where they are many, so a task
    holds ``held_words`` words and the rest of one minimiser's strings at a time.
    """
    kind = dict(docs.dtypes)[id_column]
    text = whole_text(docs, text_column)
    # Rows with one id are told apart by their texts.
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(minimisers(text.as_py().split(), window)) for text in batch["text"]]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)])).cast(pa.int64()),
                                              batch["id"].take(pa.array(owner)), batch["print"].take(pa.array(owner))],
                                             ["minimiser", "id", "print"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for batch in batches:
            out: list[tuple] = []
            for key, own, text, wanted in zip(batch["id"].to_pylist(), batch["print"].to_pylist(), batch["text"], batch["wanted"], strict=True):
                if not wanted.is_valid:
                    continue
                words = text.as_py().split()
                values = minimisers(words, window)
                first, last = runs_of(values)
                for begin, end in zip(*(x[np.isin(values[first], wanted.values.to_numpy())].tolist() for x in (first, last)), strict=True):
                    packed = b" ".join(words[begin:end + window - 1])
                    known = seen.get(digest := xxhash.xxh3_64_intdigest(packed))
                    if known and known[1] == packed and known[0] < key:
                        out.append((hash(key), key, own, begin, end, None))
                        continue
                    if len(seen) >= SEEN_STRINGS:
                        seen.clear()
                    seen[digest] = (key, packed)
                    out.append((int(values[begin]), key, own, begin, end, packed))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], batch["id"].type), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64()), pa.array(columns[5], pa.binary())],
                ["minimiser", "id", "print", "begin", "end", "packed"])

    def repeats(held: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        """The stretches of words that windows of smaller ids have too, within strings of the same minimisers."""
        ids, prints, begins, words = zip(*held)
        sizes = np.array([len(w) for w in words])
        start = np.cumsum(sizes) - sizes
        count = sizes - window + 1
        owner = np.repeat(np.arange(len(ids)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        same = equal_windows(np.concatenate(words), window)[start[owner] + within]
        order, place = np.unique(np.array(ids), return_inverse=True)
        least = np.full(same.max() + 1, len(order))
        np.minimum.at(least, same, place[owner])
        removed = np.flatnonzero(least[same] < place[owner])
        first, last = runs_of(removed - np.arange(len(removed)) + owner[removed] * len(same))
        at, to = removed[first], removed[last - 1]
        begin = np.array(begins)[owner[at]]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[k] for k in owner[at]], kind), pa.array(np.array(prints)[owner[at]]), pa.array(begin + within[at]),
             pa.array(begin + within[to] + window)], ["id", "print", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        numbers: dict[bytes, int] = {}
        size, last = 0, None
        for batch in batches:
            known = batch.filter(batch["packed"].is_null())
            if known.num_rows:
                yield pa.RecordBatch.from_arrays([known["id"], known["print"], known["begin"], pa.array(known["end"].to_numpy() + window - 1)],
                                                 ["id", "print", "begin", "end"])
            for minimiser, key, own, begin, packed in zip(*(batch[c].to_pylist() for c in ("minimiser", "id", "print", "begin", "packed")), strict=True):
                if packed is None:
                    continue
                if size >= held_words and minimiser != last:
                    yield repeats(held, batch["id"].type)
                    held, numbers, size = [], {}, 0
                split = packed.split(b" ")
                held.append((key, own, begin, np.fromiter((numbers.setdefault(w, len(numbers)) for w in split), np.int64, len(split))))
                size, last = size + len(split), minimiser
        if held:
            yield repeats(held, batch["id"].type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, texts = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                words = text.as_py().split()
                total.append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [s["begin"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                gone.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary())],
                                             ["id", "n_words", "n_removed", "text"])

    row = ["id", "print"]
    chosen = rows.where("id is not null").mapInArrow(choose, f"minimiser long, id {kind}, print long").repartition("minimiser")
    shared = chosen.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("minimiser")
    wanted = chosen.join(shared, "minimiser").groupBy(*row).agg(F.collect_list("minimiser").alias("wanted"))
    # Both joins keep every document, so that they can share one exchange of the texts.
    sent = rows.join(wanted, row, "left").select(*row, "text", "wanted").mapInArrow(
        send, f"minimiser long, id {kind}, print long, begin long, end long, packed binary")
    spans = sent.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(compare, f"id {kind}, print long, begin long, end long")
    spans = spans.groupBy(*row).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kept = rows.join(spans, row, "left").select("id", "text", "spans").mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, text binary")
    return kept.select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("text").cast("string").alias("text"))
