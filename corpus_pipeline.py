"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept, and its result is stored
before the next one starts, so that a failed run can be taken up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from clinicflow.llm.queries import END_ID
from clinicflow.llm.text import read_table, tokenizer_path
from clinicflow.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the ratings in ``labels``, finds good enough."""
    model = quality.train(docs, read_table(spark, folder, "labels"), "quality")
    return quality.keep_good(docs, model, least_grade=1)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without questions of ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of 4096."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=END_ID)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; results lie below ``spark.checkpoint.dir``."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
