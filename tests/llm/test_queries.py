"""The production settings of each query, and the whole pipeline, on a small corpus made up here."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clinicflow.llm import queries
from clinicflow.llm.text import tokenizer_path
from tests.llm.test_operators import prose

QUESTION = "which of the three old mills by the river was the first one that burned down in the great fire of that year"
# Credentials made up for the test, some too short and some side by side.
SECRETS = ("API_KEY: 'abc.def=' token=12345 Secret  = \"x/y+z_0\" AKIA" + "Z9" * 8 + " AKIASHORT " + "0a1b2c" * 4 + "g" + "f" * 23
           + " apikey=" + "ab12" * 7 + " é\U0001f600 paſsword=abcdefg passwd:secret=hunter22")
COPY, NEAR, LEAK, PASSAGE, LONG, CREDENTIALS = range(900, 906)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Documents 0 to 299, of which every third is bad (shouting) and every fourth toxic, and some with a purpose."""
    found: dict[int, str | None] = {}
    for k in range(300):
        words = prose(k, 60).split()
        if k % 3 == 0:
            words[:40] = [w + "!!" for w in words[:40]]
        found[k] = " ".join(words + ["you dolt"] * 3 * (k % 4 == 0))
    near = found[2].split()
    near[-1] = "changed"
    return found | {COPY: found[1], NEAR: " ".join(near), LEAK: f"{prose(900, 60)} {QUESTION} {prose(901, 60)}",
                    PASSAGE: f"{prose(902, 200)} {found[5]} {prose(903, 200)}", LONG: prose(904, 9000), CREDENTIALS: f"{prose(905, 60)} {SECRETS}",
                    1000: None, 1001: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = [(k, t, "xx", "made up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{out}/documents.parquet")
    labels = [(k, int(k % 3 > 0), int(k % 4 == 0)) for k in range(300) if k % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def token_ids(name: str, texts: dict[int, str | None]) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(tokenizer_path(name))
    return {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, queries.END_ID], "<u4") for k, t in texts.items()}


def check_packed(rows: list, ids: dict[int, np.ndarray]) -> None:
    """Every token lies in one piece, sequences are gapless, and padding them, but for lengths of a power of two, takes less than one."""
    at, end = dict.fromkeys(ids, 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (at[r.doc_id], len(ids[r.doc_id]))
        at[r.doc_id] += r.length
    assert at == {k: len(v) for k, v in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096 and sum(4096 - size for size in end.values() if size & (size - 1)) < 4096


def test_token_files(spark, folder, texts):
    start, want = 0, {}
    for key, ids in sorted(token_ids("byte_bpe_50k.json", texts).items()):
        want[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:4] for r in queries.token_files(spark, folder).collect()} == want


def test_packed_sequences(spark, folder, texts):
    ids = token_ids("word_bpe_49k.json", texts)
    rows = queries.packed_sequences(spark, folder).collect()
    check_packed(rows, ids)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in rows)


def test_document_tokens(spark, folder, texts):
    sizes = {k: len(ids) - 1 for k, ids in token_ids("word_bpe_49k.json", texts).items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_tokens(spark, folder).collect()} == {
        k: (len((t or "").encode()), sizes[k], sizes[k] > 2048) for k, t in texts.items()}


def test_secrets_by_form(spark, folder, texts):
    forms = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": ("(AKIA[A-Z0-9]+)", 20), "hex": ("([0-9a-f]+)", 24)}
    want = {}
    for key, text in texts.items():
        found = [(m.start(), place, m.end(), kind) for place, (kind, (form, least)) in enumerate(forms.items())
                 for m in re.finditer(form, text or "") if len(m[1]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        want[key] = (*[sum(f[3] == kind for f in found) for kind in forms], hashlib.sha256(joined.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:5] for r in queries.secrets(spark, folder).collect()} == want
    assert min(want[CREDENTIALS][:3]) > 0


def test_exact_copies(spark, folder, texts):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(text or "", []).append(key)
    assert {r.doc_id: tuple(r)[1:5] for r in queries.exact_copies(spark, folder).collect()} == {
        k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}


def test_similar_documents_and_passages(spark, folder, texts):
    links = {r.doc_id: r.component_id for r in queries.similar_documents(spark, folder).collect()}
    assert links == {k: {COPY: 1, NEAR: 2}.get(k, k) for k in texts}
    passages = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, folder).collect()}
    split = {k: (t or "").split() for k, t in texts.items()}
    left = split | {COPY: [], NEAR: ["changed"], PASSAGE: split[PASSAGE][:200] + split[PASSAGE][-200:]}
    assert passages == {k: (len(w), len(w) - len(left[k]), hashlib.sha256(" ".join(left[k]).encode()).hexdigest()) for k, w in split.items()}


def test_leaks_grades_and_toxicity(spark, folder, texts):
    assert {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()} == {LEAK}
    graded = {r.doc_id: r.kept for r in queries.document_quality(spark, folder).collect()}
    assert graded.keys() == texts.keys() and [graded[k] for k in range(300)] == [k % 3 > 0 for k in range(300)]
    toxic = {r.doc_id: r for r in queries.document_toxicity(spark, folder).collect()}
    assert toxic.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for k, r in toxic.items())
    unseen = [k for k in range(300) if toxic[k].held_out]
    assert np.mean([toxic[k].predicted == (k % 4 == 0) for k in unseen]) > 0.9


def test_pipeline_keeps_one_clean_document_of_each(spark, folder, texts):
    kept = {k for k in texts if k >= 300 or k % 3} - {1, NEAR, LEAK, 1000, 1001}
    rows = corpus_pipeline.run(spark, folder).collect()
    # Of the two empty documents, one stays if the classifier, which learns nothing from them, lets them pass.
    assert {r.doc_id for r in rows} - {1000, 1001} == kept
    check_packed(rows, token_ids("word_bpe_49k.json", {r.doc_id: texts[r.doc_id] for r in rows}))
