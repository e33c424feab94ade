"""Hash trees against a plain one built level by level, on rows made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clinicflow.llm import merkle_manifest as merkle


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the leaf up."""
    place, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            siblings[leaf] += nodes[at ^ 1:(at ^ 1) + 1]
            place[leaf] = at // 2
        nodes = [sha(*nodes[at:at + 2]) for at in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "de": 1, "en": 2}, {"": 5, "en": 2049, "fr": 1024, "é": 1025, None: 7}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(k, lang, f"text {k}", "kept") for lang, size in sizes.items() for k in range(len(lang or "") * 10_000, len(lang or "") * 10_000 + size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(3)
    got = merkle.manifest(docs, merkle.leaf_digest(docs["doc_id"], docs["text"]))
    got = got.withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps"))).withColumn("proof", merkle.proof_digest(F.col("steps")))
    groups = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        ids = sorted(r[0] for r in rows if r[1] == lang)
        leaves = [sha(f"{len(str(k))}:{k}", f"{len(f'text {k}')}:text {k}") for k in ids]
        groups[lang] = (ids, leaves, *plain_tree(leaves))
    root, above = plain_tree([g[2] for g in groups.values()])
    want = {(lang, k): (leaf, subroot, root, root, sha(*way, *further))
            for (lang, (ids, leaves, subroot, ways)), further in zip(groups.items(), above) for k, leaf, way in zip(ids, leaves, ways)}
    assert {(r.lang, r.doc_id): (r.leaf, r.subroot, r.root, r.folded, r.proof) for r in got.collect()} == want


def test_root_depends_on_rows_alone(spark):
    rows = [(1, "a", "x"), (1, "a", "y"), (1, "a", "y"), (None, "a", None), (None, None, ""), (2, None, None)]
    roots = set()
    for parts, order in ((1, 1), (4, -1)):
        docs = spark.createDataFrame(rows[::order], "doc_id int, lang string, text string").repartition(parts)
        found = merkle.manifest(docs, merkle.leaf_digest(docs["doc_id"], docs["text"])).collect()
        assert len(found) == len(rows)
        roots |= {r.root for r in found}
    assert len(roots) == 1
    assert merkle.manifest(docs.limit(0), merkle.leaf_digest(docs["text"])).count() == 0


def test_changed_rows_lead_elsewhere(spark):
    docs = spark.createDataFrame([(k, "en", f"text {k}") for k in range(9)], "doc_id long, lang string, text string")
    listed = merkle.manifest(docs, merkle.leaf_digest(docs["text"]))
    changed = merkle.leaf_digest(F.when(F.col("doc_id") == 8, F.lit("other")).otherwise(F.col("text")))
    assert [r.doc_id for r in listed.where(merkle.fold(changed, F.col("steps")) != F.col("root")).collect()] == [8]
