"""Grades documents with an ordinal cumulative-link regression on hashed text.

One weight per hashed feature is shared by all grades; ordered thresholds turn a
document's score into the probability of reaching each grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clinicflow.llm.text import whole_text

BUCKETS = 1 << 16
TRAINING_DOCUMENTS = 8000
"""At most so many rated documents are fitted, chosen by a hash of their id."""
STEPS, RATE, RIDGE = 150, 0.3, 1e-5

_SHAPE = re.compile(r"(.)\1+", re.S)


def features(word: str) -> tuple[int, int]:
    """Buckets of a word and of its shape, in which letters, capitals and digits each stand for their kind."""
    shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return (xxhash.xxh3_64_intdigest(word.lower()) % (BUCKETS // 2),
            BUCKETS // 2 + xxhash.xxh3_64_intdigest(_SHAPE.sub(r"\1", shape)) % (BUCKETS // 2))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Weights by feature bucket, the thresholds between grades, and the grades in order."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The probability of more than each grade but the last; one column per threshold."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(document: np.ndarray, bucket: np.ndarray, value: np.ndarray, ratings: np.ndarray) -> OrdinalModel:
    """Fit by gradient steps (Adam) on the mean log-likelihood of sparse features (document, bucket, value).

    Without any ratings, or with one grade only, every document gets that grade.
    """
    grades, level = np.unique(ratings, return_inverse=True)
    weights, count = np.zeros(BUCKETS), max(1, len(ratings))
    if len(grades) < 2:
        return OrdinalModel(weights, np.zeros(0), grades if len(grades) else np.zeros(1))
    above = np.array([(level > k).mean() for k in range(len(grades) - 1)])
    first = np.log((1 - above) / above)
    # Thresholds are a first value and the logarithms of the steps between them, so that they stay in order.
    free = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    moments = [np.zeros(BUCKETS + len(free)), np.zeros(BUCKETS + len(free))]
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        scores = np.bincount(document, weights[bucket] * value, minlength=len(ratings))
        low = np.concatenate([[-np.inf], thresholds])[level] - scores
        high = np.concatenate([thresholds, [np.inf]])[level] - scores
        at_low, at_high = _sigmoid(low), _sigmoid(high)
        chance = np.maximum(at_high - at_low, 1e-12)
        d_high, d_low = at_high * (1 - at_high) / chance, at_low * (1 - at_low) / chance
        by_score = (d_high - d_low) / count
        by_threshold = np.zeros(len(free))
        np.add.at(by_threshold, level[level < len(free)], -d_high[level < len(free)] / count)
        np.add.at(by_threshold, level[level > 0] - 1, d_low[level > 0] / count)
        after = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(bucket, by_score[document] * value, minlength=BUCKETS) + RIDGE * weights,
                                after[:1], after[1:] * np.exp(free[1:])])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = RATE * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, free = weights - move[:BUCKETS], free - move[BUCKETS:]
    return OrdinalModel(weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])), grades)


def train(docs: DataFrame, ratings: DataFrame, rating_column: str, id_column: str = "doc_id",
          text_column: str = "text") -> OrdinalModel:
    """Fit on at most ``TRAINING_DOCUMENTS`` rated documents; null ratings and texts without words are left out."""
    chosen = (ratings.select(ratings[id_column].alias("id"), ratings[rating_column].cast("double").alias("rating"))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, values = [], []
            for text in batch["text"]:
                words = text.as_py().split()
                found, times = np.unique(np.array([features(w) for w in words], np.int32).ravel(), return_counts=True)
                buckets.append(found)
                values.append(times / max(1, len(words)))
            yield pa.RecordBatch.from_arrays([batch["rating"], pa.array(buckets, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float64()))], ["rating", "buckets", "values"])

    rows = (docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).alias("text"))
            .join(F.broadcast(chosen), "id").select("rating", "text"))
    found = rows.mapInArrow(counts, "rating double, buckets array<int>, values array<double>").where("size(buckets) > 0").toArrow()
    sizes = np.array([len(x) for x in found["buckets"]], np.int64)
    flat = lambda name: found[name].combine_chunks().flatten().to_numpy()
    return fit_ordinal(np.repeat(np.arange(len(sizes)), sizes), flat("buckets"), flat("values"), found["rating"].to_numpy())


def _with_chances(docs: DataFrame, model: OrdinalModel, least_grade: float) -> DataFrame:
    """Each document as ``row``, with its ``expected`` grade and the chance (``tail``) of ``least_grade`` or better."""
    text = whole_text(docs)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memo = shared.value, {}
        tail = int(np.searchsorted(model.grades, least_grade))
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, value in enumerate(batch["text_"]):
                words = value.as_py().split()
                if len(memo) > 1_000_000:
                    memo.clear()
                for word in {w for w in words if w not in memo}:
                    memo[word] = float(sum(model.weights[k] for k in features(word)))
                scores[row] = sum(map(memo.__getitem__, words)) / max(1, len(words))
            tails = model.tails(scores)
            expected = model.grades[0] + tails @ np.diff(model.grades)
            chance = np.ones(len(scores)) if tail == 0 else tails[:, tail - 1] if tail <= tails.shape[1] else np.zeros(len(scores))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(expected), pa.array(chance)], ["row", "expected", "tail"])

    rows = docs.select(F.struct("*").alias("row"), text.alias("text_"))
    kinds = StructType([rows.schema["row"], StructField("expected", DoubleType()), StructField("tail", DoubleType())])
    return rows.mapInArrow(run, kinds)


def grade(docs: DataFrame, model: OrdinalModel, least_grade: float, least_chance: float = 0.3) -> DataFrame:
    """The documents with ``expected_grade``, ``tail_probability`` (of ``least_grade`` or better) and ``kept``.

    Expects columns doc_id and text; all columns stay, and one of the new names
    replaces a column of that name.  Null and empty texts score 0, so they get
    the grades that a document without any evidence has.  Repeated rows are graded alike.
    """
    new = {"expected_grade": F.col("expected"), "tail_probability": F.col("tail"), "kept": F.col("tail") >= least_chance}
    return _with_chances(docs.drop(*new), model, least_grade).select("row.*", *[x.alias(c) for c, x in new.items()])


def keep_good(docs: DataFrame, model: OrdinalModel, least_grade: float, least_chance: float = 0.3) -> DataFrame:
    """The documents that are of ``least_grade`` or better with at least this chance, in their own columns."""
    return _with_chances(docs, model, least_grade).where(F.col("tail") >= least_chance).select("row.*")
