"""Codebooks and codes against plain k-means in whole numbers, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from clinicflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row string"


def plain_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Final codebooks, entries and distances of vectors in the order of their ids."""
    values = np.floor(4096 * vectors.astype(np.float64)).astype(np.int64).reshape(len(vectors), 8, -1)
    books = values[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        far = ((values[:, :, None] - books) ** 2).sum(axis=3)
        nearest = far.argmin(axis=2)
        for part, entry in np.ndindex(8, books.shape[1]):
            chosen = values[nearest[:, part] == entry, part]
            if turn < 6 and len(chosen):
                books[part, entry] = chosen.sum(axis=0) // len(chosen)
    return books, nearest, far.min(axis=2)


@pytest.mark.parametrize("size", [3, 16, 900])
def test_codes_equal_plain_quantisation(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(0, 0.125, (size, 32)).astype(np.float32)
    vectors[size // 2:size // 2 + size // 4] = vectors[0]  # a group of equal vectors
    rows = [(2 * k, v.tolist(), k % 3, "old", None) for k, v in enumerate(vectors)]
    bad = [(-1, None), (-3, [None] * 32), (-5, [float("nan")] * 32), (-7, [float("inf")] * 32), (-9, [1e9] * 32)]
    table = spark.createDataFrame(rows + [(k, v, None, None, None) for k, v in bad], SCHEMA).repartition(3)
    books, nearest, far = plain_codes(vectors)
    trained = vector_codes.train_codebooks(table)
    assert np.array_equal(trained, books)
    coded = vector_codes.encode(table, trained)
    assert coded.columns == ["vec_id", "label", "row", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {
        2 * k: (bytes(nearest[k].astype(np.uint8)).hex(), far[k].sum()) for k in range(size)}


def test_cells_never_hide_the_nearest_entry():
    rng = np.random.default_rng(9)
    book = rng.integers(-3000, 3000, (16, 4))
    book[5] = book[2]  # of equally near entries the first counts
    values = rng.integers(-5000, 5000, (5000, 4))
    far = ((values[:, None] - book) ** 2).sum(axis=2)
    nearest = vector_codes.NearestEntry(book)
    for part in np.split(values, 5):
        nearest.find(part)
    entry, distance = nearest.find(values)
    assert np.array_equal(entry, far.argmin(axis=1)) and np.array_equal(distance, far.min(axis=1))
    assert nearest._able.mean() < 0.7


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 2, None, None)], SCHEMA)
    books = vector_codes.train_codebooks(table)
    assert books.size == 0 and vector_codes.encode(table, books).count() == 0
