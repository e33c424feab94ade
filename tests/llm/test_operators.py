"""Each operator against the plain library or a brute-force version, on small rows made up here, odd ones included."""

from __future__ import annotations

import base64
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinicflow.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_archive,
    token_counts,
    token_ids,
    toxicity,
)
from clinicflow.llm.text import tokenizer_path
from clinicflow.llm.token_ids import TokenIds

SCHEMA = "doc_id long, text string, id string, row string"
WORDS = [a + b for a in ("ba", "to", "ri", "sun", "Mel", "gro") for b in ("ka", "ven", "lo", "t", "rish", "é")]


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 300)
    near = long.split()
    near[40] = "changed"
    return {1: None, 2: "", 3: " \n\t ", 4: "one", 5: long, 6: long, 7: " ".join(near), 8: prose(2, 200) + " " + long[:900],
            9: "It's 12 o'clock\x1c <|endoftext|> á ΣΣ \U0001f600  \n x", 10: prose(3, 5000), 11: "ONE", 12: "one"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", None) for k, t in texts.items()], SCHEMA).repartition(3)


def encoded(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer_path(name)).collect()}
        assert got == {k: (len((t or "").encode()), len(encoded(name, t))) for k, t in texts.items()}


def test_archive_returns_every_id(spark, docs, texts, tmp_path):
    folder = f"{tmp_path}/archive"
    token_archive.write_archive(docs, folder, tokenizer_path("byte_bpe_50k.json"), 2)
    got = sorted(token_archive.read_archive(spark, folder).collect())
    start = 0
    for row in got:
        ids = [*encoded("byte_bpe_50k.json", texts[row.doc_id]), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert [r.doc_id for r in got] == sorted(texts)
    shards = [token_archive.Shard(folder, r.shard) for r in spark.read.parquet(f"{folder}/manifest").collect()]
    assert [x.tolist() for s in shards if (x := s.find(4)) is not None] == [[*encoded("byte_bpe_50k.json", "one"), 2]]


def test_packing_places_each_token_once(docs, texts):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), window=64).collect()
    for key, text in texts.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == key)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*encoded("word_bpe_49k.json", text), 2]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end == 64 or end & (end - 1) == 0


def test_exact_copies_keep_the_largest_id(docs, texts):
    groups = {k: [j for j, other in texts.items() if (other or "") == (t or "")] for k, t in texts.items()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect()}
    assert got == {k: (max(g), len(g), k == max(g)) for k, g in groups.items()}
    assert sorted(r.doc_id for r in exact_dedup.deduplicate(docs).collect()) == sorted({max(g) for g in groups.values()})


def test_spilled_buckets_fold_like_one_table():
    pick = random.Random(5)
    rows = [(f"text {pick.randrange(400)} ".encode() * 20, k) for k in range(3000)]
    batches = [pa.RecordBatch.from_pydict({"hash": [hash(t) for t, _ in part], "text": [t for t, _ in part],
                                           "id": [k for _, k in part], "copies": [1] * len(part)})
               for part in (rows[at:at + 250] for at in range(0, 3000, 250))]
    found = [r for table in exact_dedup.grace_fold(batches, 20_000) for r in table.to_pylist()]
    assert len(found) == len({t for t, _ in rows}) and sum(r["copies"] for r in found) == 3000
    assert {r["text"]: r["id"] for r in found} == dict(rows)


def test_linked_documents_equal_brute_force(docs, texts):
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").encode().lower().split()) else set()
            for k, t in texts.items()}
    smallest = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = smallest[b], smallest[a]
                smallest = {k: min(old, new) if v in (old, new) else v for k, v in smallest.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), smallest[k]) for k in texts}


@pytest.mark.parametrize("held_words", [1, substring_dedup.HELD_WORDS])
def test_repeated_windows_are_cut(docs, texts, held_words):
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first: dict[tuple, int] = {}
    for key in sorted(words):
        for at in range(len(words[key]) - 49):
            first.setdefault(tuple(words[key][at:at + 50]), key)
    got = {r.doc_id: r.text.encode() for r in substring_dedup.remove_repeats(docs, held_words=held_words).collect()}
    for key, own in words.items():
        gone = {at + k for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < key for k in range(50)}
        assert got[key] == b" ".join(w for at, w in enumerate(own) if at not in gone)


def test_secrets_need_their_structure():
    def item(tag: int, body: bytes) -> bytes:
        return bytes([tag, len(body)]) + body

    # All credentials here are made up for the test.
    key = base64.b64encode(item(0x30, item(2, b"\0") + b"".join(item(2, bytes([k] * 12)) for k in range(1, 9)))).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    text = f"é Token = 'abcdef' {key} and {token} AKIA{'A' * 16} pwd {'0af' * 9} password: ab"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.scan(text)]
    assert found == [("assign", "Token = 'abcdef"), ("private_key", key), ("signed_token", token),
                     ("access", f"AKIA{'A' * 16}"), ("hex", "0af" * 9)]
    assert secret_scan.scan(key[:-12]) == [] and secret_scan.scan("") == []


def test_private_keys_in_strings_and_over_lines():
    def item(tag: int, body: bytes) -> bytes:
        size = len(body)
        return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body

    # All keys here are made up for the test.
    number = lambda k: item(2, bytes([k] * 40))
    rsa = item(0x30, item(2, b"\0") + b"".join(map(number, range(1, 9))))
    dsa = item(0x30, item(2, b"\0") + b"".join(map(number, range(1, 6))))
    locked = item(0x30, item(0x30, item(6, bytes.fromhex("2a864886f70d01050d")) + item(0x30, b"")) + item(4, b"x" * 90))
    string = lambda body: len(body).to_bytes(4, "big") + body
    ssh = b"openssh-key-v1\0" + string(b"none") + string(b"none") + string(b"") + b"\0\0\0\1" + string(b"p" * 51) + string(b"s" * 136)
    found = lambda text: [text[a:b] for kind, a, b in secret_scan.scan(text) if kind == "private_key"]
    for key in (rsa, dsa, locked, ssh):
        code = base64.b64encode(key).decode()
        lines = [code[at:at + 64] for at in range(0, len(code), 64)]
        body = "\n".join(lines)
        pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        assert found(f"a {code} b") == [code] and found(f"a\n{body}\nand more") == [body] and found(pem) == [pem]
        for quoted in (json.dumps(pem)[1:-1], json.dumps(json.dumps(pem))[3:-3], json.dumps(pem)[1:-1].replace("/", "\\/"),
                       pem.replace("\n", '\\n" +\n  "')):
            assert found(f'{{"key": "{quoted}\\n"}}') == [quoted]
        assert found(json.dumps(f"a\n{body}\nand more")) == [json.dumps(body)[1:-1]]
        assert found("\n".join(lines[:-1])) == [] and found("\n".join(lines[1:])) == []


def test_reworded_questions_are_found(spark):
    question = "a train leaves the old station at 9 km from Paris and reaches Rome after 12 hours of slow travel in total"
    swapped = question.replace("Paris", "Oslo").replace("12", "15").replace("Rome", "Bern")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(4, 60)} {question} {prose(5, 60)}"), (2, f"see {swapped}"), (3, prose(6, 300)), (4, None)],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.exchanged) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1, False), (2, 1, True)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [3, 4]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def leaks(spark, pairs: list[tuple[str, str]]) -> dict[int, bool]:
    """The pairs of an item and a text that are found, by their place in the list, and whether values were exchanged."""
    items = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(pairs)], "item_id long, text string")
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(pairs)], "doc_id long, text string")
    return {r.doc_id: r.exchanged for r in decontamination.find_leaks(docs, items).collect() if r.doc_id == r.item_id}


def test_names_at_sentence_starts_can_be_exchanged(spark):
    question = ("Anna has 12 apples and gives 5 to Ben. Anna then buys 3 more at the shop. "
                "How many apples does Anna have now?")
    assert leaks(spark, [(question, question.replace("Anna", "Clara").replace("12", "17")), (question, f"by Ben {question}")]) == {0: True, 1: False}


def test_names_of_more_words_can_be_exchanged(spark):
    question = "how long does the fast train that leaves from the port of Paris at noon need to reach the northern coast"
    assert leaks(spark, [(question, question.replace("Paris", "New York")), (question, question.replace("Paris", "J. R. Smith"))]) == {0: True, 1: True}


def test_values_need_one_replacement_each(spark):
    short = "if a farmer has 3 cows and buys 4 goats how many legs do the animals have"
    long = f"{short} when each of them has lost one leg in a fight with 3 wolves that came down from the hills"
    again = "a box holds 3 red and 3 blue balls so how many are there"
    assert leaks(spark, [(short, short.replace("3", "5").replace("4", "5")), (long, long.replace("3 wolves", "8 wolves")),
                         (again, again.replace("3 blue", "7 blue"))]) == {0: True, 1: True}


def test_copies_without_a_template_are_found(spark):
    items = ["Sort 8 3 5 1 9 2 7 4", "The Old Man And The Sea Was Written By Whom", "NAME THE LARGEST PLANET OF ALL", "Define osmosis briefly",
             "小明有12个苹果，给了小红5个，还剩几个？", "日本の首都はどこですか"]
    assert leaks(spark, [(item, f"{prose(7, 30)} {item} {prose(8, 30)}") for item in items]) == dict.fromkeys(range(len(items)), False)


def test_grades_and_toxicity_on_unseen_documents(spark):
    # Made-up documents: the more "!!" words the worse, and "dolt" marks the toxic ones.
    rows = []
    for k in range(600):
        words = prose(k, 40).split()
        words[:k % 3 * 12] = [w + "!!" for w in words[:k % 3 * 12]]
        rows.append((k, " ".join([*words, *["you dolt"] * (k % 4 == 0)]), 2 - k % 3, int(k % 4 == 0)))
    rows.append((1000, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rating int, toxic int").persist()
    model = quality.train(docs, docs.where("doc_id < 400"), "rating")
    graded = quality.grade(docs, model, least_grade=1).where("doc_id between 400 and 599").collect()
    assert np.mean([round(r.expected_grade) == r.rating for r in graded]) > 0.9
    assert np.all(np.diff(model.thresholds) > 0)
    toxic = toxicity.score(docs, toxicity.train(docs, docs.where("doc_id < 400"), "toxic")).join(docs, "doc_id").collect()
    assert len(toxic) == 601 and all(0 <= r.score <= 1 for r in toxic)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in toxic if 400 <= r.doc_id < 600]) > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = tokenizer_path("word_bpe_49k.json")
    for result in (token_counts.count_tokens(docs, path), packing.pack(docs, path), exact_dedup.copy_groups(docs),
                   jaccard_join.similar_documents(docs), substring_dedup.remove_repeats(docs), secret_scan.find_secrets(docs)):
        assert result.count() == 0


def test_ids_of_words_that_lower_case_changes():
    pick = random.Random(8)
    parts = ["İ", "I", "ı", "ß", "é", "e\u0301", "ΑΣ", "ﬁ", "a", "Ω", "\u0307", ",", ".", "'s", " ", "  ", "\n", "<|endoftext|>", "[UNK]", "7"]
    texts = ["BELEDİYESİ, ve İ."] + ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 12))) for _ in range(4000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder, library = TokenIds(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_ids_of_many_texts_at_once(monkeypatch):
    monkeypatch.setattr(token_ids, "SLICE_BYTES", 200)
    pick = random.Random(9)
    parts = [" ", " ", "\n", "\t ", "\xa0", "\x85", "\u2003", "\u3000", "\x1c", "a", "Été", "łódź", "слово", "字", "don't", "x,", "7.", "\U0001f600", "<|endoftext|>"]
    texts = ["", *("".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(2000)), ""]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder, library = TokenIds(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for text, ids in zip(texts, encoder.encode_all(pa.array(["before", *texts])[1:]), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert not list(encoder.encode_all(pa.array([], pa.string())))


def test_words_of_many_texts_are_looked_up_once():
    class Counted(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return super().get(key)

    encoder = TokenIds(tokenizer_path("byte_bpe_50k.json"))
    encoder._memo = Counted()
    assert len(list(encoder.encode_all(pa.array([" one two three"] * 1000)))) == 1000
    assert encoder._memo.asked == 3


def test_linked_groups_are_found_by_the_tree():
    # Made-up sets: one group of 300 near copies, 60 smaller groups and sets that share less than is needed.
    rng = np.random.default_rng(4)
    keys = []
    for group in [300, *[5] * 60]:
        base = rng.integers(0, 1 << 63, 60, np.uint64)
        keys += [np.unique(np.concatenate([base[rng.permutation(60)[:54]], rng.integers(0, 1 << 63, 3, np.uint64)])) for _ in range(group)]
        keys.append(np.unique(np.concatenate([base[:25], rng.integers(0, 1 << 63, 35, np.uint64)])))
    sizes = np.array([len(k) for k in keys])
    label = jaccard_join.link(keys, sizes)
    plain = np.arange(len(keys))
    sets = [set(k.tolist()) for k in keys]
    for a in range(len(sets)):
        for b in range(a):
            if plain[a] != plain[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                plain[plain == max(plain[a], plain[b])] = min(plain[a], plain[b])
    assert label.tolist() == plain.tolist() and len(set(plain)) > 100


def test_rows_that_repeat_an_id_keep_their_words(spark):
    first, second = prose(11, 120), prose(12, 160)
    rows = [(1, "short"), (1, f"{prose(13, 70)} {first}"), (2, first), (2, second), (3, f"x {second}"), (3, second), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == sorted([(1, 1, 0), (1, 190, 0), (2, 120, 120), (2, 160, 0), (3, 161, 160), (3, 160, 160), (0, 120, 0)])


def test_columns_of_any_name_return_unchanged(spark):
    names = ["doc_id", "text", "copy", "leaked", "kept", "source-url", "a.b", "row", "id", "expected", "tail", "u", "v", "node"]
    question = "which of the three old mills by the river was the first one that burned down in the great fire"
    rows = [(k, text, *[f"{k} {c}" for c in names[2:]]) for k, text in enumerate([prose(20, 80), prose(20, 80), prose(21, 80), question])]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in names))
    plain = lambda df: sorted(tuple(r) for r in df.collect())
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    model = quality.train(docs.selectExpr("doc_id", "text"), docs.selectExpr("doc_id", "doc_id % 2 as rating"), "rating")
    assert plain(quality.keep_good(docs, model, least_grade=0)) == rows
    assert plain(jaccard_join.one_of_each(docs)) == [rows[0], *rows[2:]]
    assert plain(decontamination.without_leaks(docs, items)) == rows[:3]
    assert plain(exact_dedup.deduplicate(docs)) == rows[1:]


def test_items_that_say_nothing_of_their_own(spark):
    assert leaks(spark, [("What is it?", "so what is it then"), ("Define osmosis briefly", "define osmosis briefly, please")]) == {1: False}


def test_archives_open_where_spark_writes():
    assert {p: token_archive.arrow_uri(p) for p in ("s3a://bucket/x", "dbfs:/mnt/x", "file:/tmp/x", "hdfs://host/x", "/tmp/x")} == {
        "s3a://bucket/x": "s3://bucket/x", "dbfs:/mnt/x": "file:///dbfs/mnt/x", "file:/tmp/x": "file:///tmp/x", "hdfs://host/x": "hdfs://host/x",
        "/tmp/x": "/tmp/x"}
