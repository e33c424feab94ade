"""Fingerprints and their links against a version that compares all pairs, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from clinicflow.llm import fingerprints

SCHEMA = "doc_id long, text string, id string, print string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[at:at + size]), 42) for at in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each id is linked with, by walking all links from small ids to large ones."""
    found: dict[int, int] = {}
    for start in sorted(prints):
        waiting = [start] if start not in found else []
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = start
                waiting += [k for k, p in prints.items() if k not in found and (p ^ prints[at]).bit_count() <= 4]
    return found


def test_documents_link_as_by_brute_force(spark):
    pick = random.Random(3)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n ", 4: "one", 5: "ONE", 6: "One two", 7: "É é", 8: "\x85 \xa0"}
    for base in range(30):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([3, 5, 400, 1500]))]
        for copy in range(8):
            texts[100 * base + 10 + copy] = " ".join(words)
            words[pick.randrange(len(words))] = f"new{copy}"
    texts[9000] = " ".join(f"w{pick.randrange(90)}" for _ in range(80_000))
    docs = spark.createDataFrame([(k, t, "x", None) for k, t in texts.items()], SCHEMA).repartition(3)
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    roots = smallest_linked(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.near_copies(docs).collect()}
    assert got == {k: (f"{prints[k]:016x}", roots[k]) for k in texts}
    assert len(set(roots.values())) < len(texts) - 50


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (7, "other words here"), (None, "a b"), (None, "alone")], "doc_id int, text string")
    got = [(r.doc_id, r.component_id) for r in fingerprints.near_copies(docs).collect()]
    assert sorted(got, key=repr) == [(7, 7), (7, 7), (7, 7), (None, 7), (None, None)]
    assert fingerprints.near_copies(docs.limit(0)).count() == 0


def test_grid_brings_all_close_fingerprints_together():
    rng = np.random.default_rng(1)
    some = rng.integers(0, 1 << 63, 400, np.uint64)
    moved = some.copy()
    for k in range(len(moved)):
        for bit in rng.choice(64, 1 + k % 4, replace=False):
            moved[k] ^= np.uint64(1 << int(bit))
    owner, cells = fingerprints.grid_cells(np.concatenate([some, moved]))
    filed: dict[int, set] = {}
    for row, cell in zip(owner.tolist(), cells.tolist()):
        filed.setdefault(row, set()).add(cell)
    assert all(filed[k] & filed[k + len(some)] for k in range(len(some)))


def test_large_cells_are_linked_like_small_ones():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 5, np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a) | 1 << int(b)) for c in centres for a, b in rng.integers(0, 63, (200, 2))])
    assert len(prints) > fingerprints.SMALL_CELL
    starts, ends = fingerprints.link(prints)
    assert len(ends) == len(prints) - 5 and len(set(starts.tolist())) == 5
    assert len(fingerprints.link(prints[:200])[1]) == 200 - len({min(range(5), key=lambda k: int(p ^ centres[k]).bit_count()) for p in prints[:200]})
