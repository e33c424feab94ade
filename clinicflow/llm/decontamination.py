"""Finds benchmark questions in documents, also with their numbers, names and units exchanged.

Texts are turned into templates: numbers, names and units become typed
placeholders.  Windows of template words are joined by their hash, and matches
count together only if each placeholder value of the question has one and the
same replacement in all of them.  Windows of the words
themselves are joined too: they find copies of questions that are too short or
have too few words besides names and numbers for a template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import kept_in_worker, whole_text, window_hashes

WINDOW, SHORTEST = 13, 5
"""Words per window; shorter items have windows of all words but one, and those below the shortest must occur whole."""
LEAST_CHARACTERS = 15
"""Letters and marks that such a short item must have; with fewer it says nothing of its own."""
FILTER_BITS = 22
"""Documents are screened by this many bits of the benchmark's hashes: a fixed 4 million flags at most."""
UNITS = frozenset("mm cm m km in ft mi mg g kg t lb oz ml l s sec min h hr hours hour minutes seconds days years day year "
                  "percent usd eur dollars dollar euros euro cents miles meters metres km/h mph".split())
"""Words that are read as a unit after a number."""

NUMBER, NAME, UNIT = 1, 2, 3
_NUMERIC = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*%?$")
_UPPER, _NUM, _UNIT, _STOP = 1, 2, 4, 8
_SHORTENED = re.compile(r"(?:[^\W\d_]|mr|mrs|ms|dr|st|prof|jr|sr)\.$", re.I)
"""Initials and titles, whose full stop does not end a name."""
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\uff01-\uff0f\uff1a-\uff9f\U00020000-\U0003ffff])")
"""Characters of scripts written without spaces, such as Chinese, Japanese and Thai."""


class _Words(dict):
    """Hash of a word's letters and what may make it a placeholder; starts afresh when full."""

    def __missing__(self, word: str) -> tuple[int, int]:
        bare = word.strip(".,;:!?\"'()[]«»")
        flags = (_UPPER * bare[:1].isupper() | _NUM * bool(_NUMERIC.match(bare)) | _UNIT * (bare.lower() in UNITS)
                 | _STOP * (not word[-1].isalnum() and not _SHORTENED.match(word)))
        found = self[word] = (xxhash.xxh3_64_intdigest(bare.lower()), flags)
        return found


def split_words(text: str) -> list[str]:
    """The words between white space; where a script has no spaces, each character is a word."""
    return (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).split()


def template(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, and for each part of the template its hash, its kind of placeholder or 0, and the hash of its value.

    Capitalised words in a row are one name, up to a punctuation mark, so names of
    any number of words can stand for each other.
    """
    memo = kept_in_worker(_Words)
    if len(memo) > 1_000_000:
        memo.clear()
    known = list(map(memo.__getitem__, words))
    literal = np.fromiter((x[0] for x in known), np.uint64, len(known))
    flags = np.fromiter((x[1] for x in known), np.uint8, len(known))
    before = np.concatenate([[0], flags[:-1]]) if len(flags) else flags
    kind = np.where(flags & _NUM, NUMBER, np.where((flags & _UNIT > 0) & (before & _NUM > 0), UNIT, np.where(flags & _UPPER, NAME, 0)))
    goes_on = np.zeros(len(kind), bool)
    goes_on[1:] = (kind[1:] == NAME) & (kind[:-1] == NAME) & (flags[:-1] & _STOP == 0)
    value = literal
    if goes_on.any():
        starts = np.flatnonzero(~goes_on)
        nth = np.arange(len(kind)) - np.repeat(starts, np.diff(starts, append=len(kind)))
        value, kind = np.add.reduceat(literal * (2 * nth + 1).astype(np.uint64), starts), kind[starts]
    return literal, np.where(kind > 0, kind.astype(np.uint64), value), kind, value


def _sizes(count: int, literal: bool) -> list[int]:
    """Words per window of an item of so many words."""
    if count >= SHORTEST:
        return [min(WINDOW, max(SHORTEST, count - 1))]
    return [count] if literal and count else []


def _windows(rows: DataFrame, sizes: dict[bool, list[int]], wanted: np.ndarray | None, kind: str) -> DataFrame:
    """Windows of each text, of its words (literal) and of its template, with where they start and what their placeholders hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"id": [], "literal": [], "window": [], "size": [], "at": [], "slots": [], "total": []}
            for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                own_words = split_words(text.as_py())
                if wanted is None and len(own_words) < SHORTEST and sum(map(len, own_words)) < LEAST_CHARACTERS:
                    continue
                words, parts, kinds, values = template(own_words)
                for literal, own in ((True, words), (False, parts)):
                    for size in sizes.get(literal, []) if wanted is not None else _sizes(len(own), literal):
                        if size > len(own):
                            continue
                        hashes = window_hashes(own, size)
                        at = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes >> np.uint64(64 - FILTER_BITS)])
                        if size < SHORTEST:  # a whole item, which may be a common word: one place is enough
                            at = at[np.unique(hashes[at], return_index=True)[1]]
                        for start in at.tolist():
                            slots = kinds[start:start + (0 if literal else size)]
                            if 2 * np.count_nonzero(slots) > size:
                                continue  # hardly any words of its own: such a template matches anything
                            out["id"].append(key)
                            out["literal"].append(literal)
                            out["window"].append(int(hashes[start].view(np.int64)))
                            out["size"].append(size)
                            out["at"].append(start)
                            out["slots"].append(values[start:start + len(slots)][slots > 0].view(np.int64).tolist())
                            out["total"].append(len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["id"], batch["id"].type), pa.array(out["literal"], pa.bool_()), pa.array(out["window"], pa.int64()),
                 pa.array(out["size"], pa.int64()), pa.array(out["at"], pa.int64()), pa.array(out["slots"], pa.list_(pa.int64())),
                 pa.array(out["total"], pa.int64())], list(out))

    return rows.mapInArrow(run, f"id {kind}, literal boolean, window long, size long, at long, slots array<long>, total long")


def longest_series(hits: list[dict]) -> int:
    """Most matching windows in a row, by ``item_at``, in which each value of the item has one replacement."""
    best, first, places = 0, 0, []
    kept: list[dict[int, int]] = []
    replacement: dict[int, int] = {}
    uses: Counter[int] = Counter()
    for hit in hits:
        own = dict(zip(hit["item_slots"], hit["slots"]))
        if any(own[a] != b for a, b in zip(hit["item_slots"], hit["slots"])):
            continue
        while any(uses[a] and replacement[a] != b for a, b in own.items()):
            uses.subtract(kept[first].keys())
            first += 1
        replacement.update(own)
        uses.update(own.keys())
        kept.append(own)
        places.append(places[-1] + (hit["item_at"] != last) if places else 0)
        last = hit["item_at"]
        best = max(best, places[-1] - places[first] + 1)
    return best


def _judged(places: DataFrame) -> DataFrame:
    """Each place with the length of its longest series as ``matched``, and whether any value differs from the item's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch["hits"].to_pylist()
            matched = pa.array([longest_series(x) for x in hits], pa.int64())
            exchanged = pa.array([any(hit["item_slots"] != hit["slots"] for hit in x) for x in hits], pa.bool_())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), matched, exchanged], [*kept, "matched", "exchanged"])

    kept = ["id", "item", "literal", "item_windows"]
    kinds = dict(places.dtypes)
    return places.select(*kept, "hits").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in kept) + ", matched long, exchanged boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_windows: int = 3, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A pair needs ``least_windows`` matching windows in one place, or all but two
    windows of a shorter item, that are unchanged or replace each value of the
    item by one value; two values may have the same replacement.  Every
    capitalised word counts as a name, also at the start of a sentence, where
    people are often named.  An item of up to four words is found wherever all of
    them stand in order; one of under ``LEAST_CHARACTERS`` letters and marks, such as "What is
    it?", is never found, since any text may say the same.  Where a script has no
    spaces, characters are taken for words.  ``matched`` counts the windows, ``share``
    is their part of the item, and ``exchanged`` tells whether any value differs from
    the item's.  Null and empty texts, and an empty benchmark, give no pairs; rows that
    repeat an id count as one document or item; other columns are ignored.
    """
    rows = lambda df, key: df.select(df[key].alias("id"), whole_text(df, text_column).alias("text"))
    items = _windows(rows(benchmark, item_column), {}, None, dict(benchmark.dtypes)[item_column])
    flags = items.select("literal", "size", F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("flag")).distinct().toPandas()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[flags["flag"].to_numpy(np.int64)] = True
    sizes = {literal: sorted(set(flags["size"][flags["literal"] == literal].tolist())) for literal in (True, False)}
    found = _windows(rows(docs, id_column), sizes, wanted, dict(docs.dtypes)[id_column])
    items = items.select(F.col("id").alias("item"), "literal", "window", F.col("at").alias("item_at"),
                         F.col("slots").alias("item_slots"), F.col("total").alias("item_windows"))
    places = found.join(items, ["literal", "window"]).groupBy("id", "item", "literal", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.max("item_windows").alias("item_windows"), F.sort_array(F.collect_set(F.struct("item_at", "item_slots", "slots"))).alias("hits"))
    needed = F.least(F.lit(least_windows), F.greatest(F.lit(1), F.col("item_windows") - 2))
    best = F.max(F.struct((F.col("matched") / F.col("item_windows")).alias("share"), "matched"))
    # Part of an item's words says nothing of the rest; all of them tell a copy even where a name before it joins its first word.
    telling = F.when(~F.col("literal") | (F.col("matched") == F.col("item_windows")), F.col("exchanged"))
    return (_judged(places.where(F.size("hits") >= needed)).where(F.col("matched") >= needed)
            .groupBy("id", "item").agg(best.alias("best"), F.coalesce(F.min(telling), F.lit(False)).alias("exchanged"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.matched", "best.share", "exchanged"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, in their own columns."""
    leaked = find_leaks(docs, benchmark, id_column=id_column, text_column=text_column).select(F.col(id_column).alias("leaked")).distinct()
    return docs.join(leaked, docs[id_column].eqNullSafe(leaked["leaked"]), "left_anti")
