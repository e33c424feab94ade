"""Finds credentials in documents, confirming encoded ones by their structure.

Assignments, access keys and long hexadecimal strings are reported by their
form.  Private keys and signed tokens are reported only when the candidate
decodes and its parts parse: nested lengths that fill the key exactly, or a
token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import whole_text

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
"""The kinds of findings; the first three go by form alone."""
FORM_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")
_BREAK = r"""(?:[\s"'`,]|\\++[nrt\s]|(?<=["'`\s])[+.](?=["'`\s]))"""
"""What parts the lines of a key, also in JSON and in strings of source code, where line breaks are written as backslash-n."""
_BREAKS = re.compile(_BREAK + "++")
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:" + _BREAK + r"|[A-Za-z0-9+/=]|\\++/)++)-----END [A-Z0-9 ]*PRIVATE KEY-----")
_KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nrt].))(?:(?<=M)[A-P]|(?<=b)3BlbnNzaC1rZXkt)(?=[A-Za-z0-9+/_-]{10})")
"""How base64 of a DER sequence or an OpenSSH key starts."""
_LINE = re.compile(r"(?:[A-Za-z0-9+/_-]++|\\++/)++")
_SIGNED = re.compile(r"ey[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
"""Object ids of encryption by a password start with these: PKCS#5 and PKCS#12."""
_OPENSSH = b"openssh-key-v1\0"


def decode64(text: str) -> bytes:
    """Bytes of standard or URL-safe base64 with or without padding; empty if it is neither."""
    text = re.sub(r"\s", "", text).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether these bytes are an RSA, DSA, elliptic-curve, wrapped, encrypted or OpenSSH private key."""
    if data.startswith(_OPENSSH):
        at, strings = len(_OPENSSH), 0
        while at + 4 <= len(data):
            if strings == 3:  # after cipher, derivation and its options comes the number of keys
                at += 4
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            strings += 1
        return at == len(data) and strings >= 5
    if not data.startswith(b"\x30") or not (outer := der_items(data)) or len(outer) != 1:
        return False
    items = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in items]
    if tags == [SEQUENCE, OCTETS]:
        return bool(inner := der_items(items[0][1])) and inner[0][0] == OBJECT_ID and inner[0][1].startswith(_PASSWORD_BASED)
    if tags[:1] != [INTEGER] or items[0][1] not in (b"\0", b"\1"):
        return False
    if (len(tags) >= 9 or len(tags) == 6) and set(tags[:9]) == {INTEGER}:
        return True
    if tags[1:3] == [SEQUENCE, OCTETS]:
        return bool(inner := der_items(items[1][1])) and inner[0][0] == OBJECT_ID
    return tags[1:2] == [OCTETS] and items[0][1] == b"\1" and len(items[1][1]) >= 20


def key_size(data: bytes) -> int | None:
    """Bytes that a key starting like this says it has; None if that takes more bytes to tell.

    Lengths of more than two bytes, 64 kB, are no key's and give 0.
    """
    if data[:1] == b"\x30":
        width = data[1] & 0x7F if data[1] & 0x80 else 0
        return 0 if width > 2 else 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1])
    at = len(_OPENSSH)
    for string in range(5):
        at += 4 * (string == 3)
        if at + 4 > len(data):
            return None
        length = int.from_bytes(data[at:at + 4], "big")
        if length >> 16:
            return 0
        at += 4 + length
    return at


def encoded_key_end(text: str, start: int) -> int | None:
    """Where the base64 key that starts here ends, if it is one; it may go on over several lines."""
    encoded, at, size = "", start, None
    while line := _LINE.match(text, at):
        encoded += line[0].replace("\\", "")
        at = line.end()
        if size is None:
            size = key_size(decode64(encoded[:len(encoded) // 4 * 4]))
        whole = -(-(size or 0) * 4 // 3)
        if size == 0 or size and len(encoded) >= whole:
            fits = size and len(encoded) == whole and is_private_key(decode64(encoded))
            return at + len(re.match("={0,2}", text[at:at + 2])[0]) if fits else None
        gap = _BREAKS.match(text, at)
        if not gap or not re.search(r"[\n\r\\]", gap[0]):
            return None
        at = gap.end()
    return None


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON header with an algorithm, the second a JSON object."""
    try:
        header, payload = (json.loads(decode64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def scan(text: str) -> list[tuple[str, int, int]]:
    """All findings of a text as kind, start and end, by start and then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    keys = [m.span() for m in _PEM.finditer(text) if is_private_key(decode64(_BREAKS.sub("", m[1]).replace("\\", "")))]
    inside = lambda m: any(start <= m.start() < end for start, end in keys)
    keys += [m.span() for m in _ANY_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    for m in _KEY_START.finditer(text):
        if not inside(m) and (end := encoded_key_end(text, m.start())):
            keys.append((m.start(), end))
    found += [("private_key", *span) for span in keys]
    if "ey" in text and "." in text:
        found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document its findings: an array of kind, start and end in characters, end exclusive.

    Findings of one kind do not overlap, those of different kinds may.  Each
    input row gives one row; null and empty texts have an empty array.  Other
    columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in scan(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, spans)], ["id", "spans"])

    rows = docs.select(docs[id_column].alias("id"), whole_text(docs, text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return (rows.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>")
            .select(F.col("id").alias(id_column), "spans"))
