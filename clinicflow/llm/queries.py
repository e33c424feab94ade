"""The operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import (
    decontamination,
    exact_dedup,
    fingerprints,
    jaccard_join,
    merkle_manifest,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_archive,
    token_counts,
    toxicity,
    vector_codes,
)
from clinicflow.llm.text import read_table, tokenizer_path
from clinicflow.session import fresh_dir

END_ID = 2
"""Marks the end of a document in token files and packed sequences."""


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids to a new archive and return each one's place and checksum, as read back."""
    archive = fresh_dir(spark, "token-archive")
    token_archive.write_archive(read_table(spark, folder, "documents"), archive, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return token_archive.read_archive(spark, archive).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by form, a digest of those found by form, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORM_KINDS],
        F.sha2(joined(of_kind(*secret_scan.FORM_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, one row for each of both."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"), "quality")
    return quality.grade(docs.select("doc_id", "text"), model, least_grade=1).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents, by a checksum of their id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out), "toxic")
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of what is left."""
    return substring_dedup.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the group of documents with nearly the same one."""
    return fingerprints.near_copies(read_table(spark, folder, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of each embedding, the error of all with its label, and a digest of the codebooks."""
    rows, stored = read_table(spark, folder, "embeddings"), fresh_dir(spark, "vector-codes")
    books = vector_codes.train_codebooks(rows)
    vector_codes.encode(rows.select("vec_id", "label", "embedding"), books).write.parquet(stored)
    coded = spark.read.parquet(stored)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof for each document that it belongs to the dataset's root, checked on documents of which some have a changed length."""
    docs = read_table(spark, folder, "documents")
    leaf = lambda n_chars: merkle_manifest.leaf_digest(docs["doc_id"], docs["source"], docs["lang"], n_chars, docs["text"])
    changed = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", F.when(changed, leaf(docs["n_chars"] + 1)).alias("changed_leaf"), leaf(docs["n_chars"]).alias("own_leaf"))
    listed = merkle_manifest.manifest(rows, F.col("own_leaf"))
    folded = merkle_manifest.fold(F.coalesce("changed_leaf", "leaf"), F.col("steps"))
    return (listed.withColumn("proof_sha256", merkle_manifest.proof_digest(F.col("steps"))).withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
