"""Scores documents for toxicity with gradient-boosted trees over a few dense features.

A lexicon is learned from labelled documents.  Its density, whether its words
stand near a second person, capitals, punctuation and disguised spellings feed
the trees; isotonic regression on other labelled documents turns their output
into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text

TRAINING_DOCUMENTS = 20_000
"""At most so many labelled documents are fitted, chosen by a hash of their id."""
LEXICON_WORDS, LEAST_DOCUMENTS, LEAST_RATIO = 300, 5, 5.0
"""The lexicon's bound, and in how many toxic documents and how much oftener than elsewhere its words occur."""
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi vous votre du dich dir sie euch usted ustedes ti".split())
NEAR = 5
"""Words between a lexicon word and a second person that still count as near."""
FEATURES = ("density", "hits", "distinct", "near", "disguised", "capitals", "punctuation", "exclamation", "stretched")

_EDGE = ".,;:!?\"'()[]{}<>|*#$%&-_~"
_DISGUISE = str.maketrans("013457@$!|", "oieastasil")
_LETTERS = re.compile(r"[^a-z]")
_STRETCH = re.compile(r"([a-z])\1{2,}")


def word_codes(lexicon: frozenset[str]) -> type[dict]:
    """A dict that codes words on first sight: 1 lexicon, 2 the same in disguise, 4 second person, 8 stretched."""

    class Codes(dict):
        def __missing__(self, word: str) -> int:
            bare = word.lower().strip(_EDGE)
            if bare in lexicon:
                code = 1
            else:
                plain = _LETTERS.sub("", word.lower().strip(".,;:?\"'()").translate(_DISGUISE))
                stretched = _STRETCH.search(bare) is not None
                disguised = not bare.isalpha() or stretched
                hidden = disguised and (plain in lexicon or _STRETCH.sub(r"\1", plain) in lexicon)
                code = 3 * hidden | 4 * (bare in SECOND_PERSON) | 8 * stretched
            self[word] = code
            return code

    return Codes


def describe(text: str, codes: dict[str, int]) -> list[float]:
    """The values of FEATURES for a text; all 0 without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    code = np.frombuffer(bytes(map(codes.__getitem__, words)), np.uint8)
    hits = np.flatnonzero(code & 1)
    persons = np.flatnonzero(code & 4)
    near = 0
    if len(hits) and len(persons):
        after = np.searchsorted(persons, hits)
        gap = np.minimum(np.abs(persons[np.minimum(after, len(persons) - 1)] - hits), np.abs(persons[np.maximum(after - 1, 0)] - hits))
        near = np.count_nonzero(gap <= NEAR)
    n, letters = len(words), np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = letters.sum()
    marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
    return [len(hits) / n, float(len(hits)), float(len({words[k].lower().strip(_EDGE) for k in hits})), near / n,
            np.count_nonzero(code & 2) / n, letters[65:91].sum() / size, marks / size, letters[33] / size,
            np.count_nonzero(code & 8) / n]


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def _described(rows: DataFrame, lexicon: frozenset[str], kept: str) -> DataFrame:
    """``rows`` with their text replaced by its features; ``kept`` names and types the other columns."""
    names = [part.split()[0] for part in kept.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(lexicon)()
        for batch in batches:
            if len(codes) > 1_000_000:
                codes.clear()
            values = np.array([describe(text.as_py(), codes) for text in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *(pa.array(v) for v in values.T)], [*names, *FEATURES])

    found = rows.mapInArrow(run, f"{kept}, {', '.join(f'{c} double' for c in FEATURES)}")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def train(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
          text_column: str = "text") -> ToxicityModel:
    """Fit lexicon and trees on four fifths of the labelled documents and calibrate on the rest.

    Null labels are left out.  Where one of the two labels is missing, every
    document later gets the share of toxic labels as its score.
    """
    chosen = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))
    rows = (docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).alias("text")).join(F.broadcast(chosen), "id")
            .select("text", "label", (F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(5)) == 0).alias("held")).persist())
    count = {r["label"]: r["n"] for r in rows.where("not held").groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = count.get(1.0, 0), count.get(0.0, 0)
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel(frozenset(), None, None, float(toxic > 0))
    words = F.explode(F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(_EDGE)))))
    ratio = ((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean)
    lexicon = frozenset(r["word"] for r in (
        rows.where("not held").select(words.alias("word"), "label").groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO) & (F.length("word") > 1))
        .orderBy((F.col("toxic") * F.log(ratio)).desc(), "word").limit(LEXICON_WORDS).collect()))
    described = _described(rows, lexicon, "label double, held boolean").persist()
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=7,
                          checkpointInterval=-1).fit(described.where("not held"))
    other = _chances(trees, described.where("held"))
    calibration = IsotonicRegression(featuresCol="chance").fit(other) if other.take(1) else None
    described.unpersist()
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration, toxic / (toxic + clean))


def _chances(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    found = trees.transform(described).withColumn("chance", vector_to_array("probability")[1])
    return found.drop("prediction", "rawPrediction", "probability", "features")


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A toxicity ``score`` from 0 to 1 for each document; null and empty texts score as having no words.

    Calibration maps a range of outputs to one probability; a thousandth of the
    trees' own output keeps documents in order within it.
    """
    rows = docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).alias("text"))
    if not model.trees:
        return rows.select(F.col("id").alias(id_column), F.lit(model.rate).alias("score"))
    found = _chances(model.trees, _described(rows, model.lexicon, f"id {dict(rows.dtypes)['id']}"))
    level = F.col("chance")
    if model.calibration:
        found, level = model.calibration.transform(found), F.col("prediction")
    mixed = 0.999 * F.least(F.greatest(level, F.lit(0.0)), F.lit(1.0)) + 0.001 * F.col("chance")
    return found.select(F.col("id").alias(id_column), mixed.alias("score"))
