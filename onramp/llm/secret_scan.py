"""Secrets in texts: assigned passwords and tokens, access keys, long hex strings,
and encoded keys whose structure proves them.

The first three kinds are patterns. Strings that only look like base64 or hex
are reported only after they are decoded and parsed: a private key must be a DER
sequence whose nested lengths add up and start with a version number, or an
OpenSSH key of length-prefixed fields; a signed token must have a JSON header
that names its algorithm and a JSON payload.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN_LENGTH = 6
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
# Line ends within an encoded key, also when written as \\n.
LINE_END = rb"(?:\r?\n|(?:\\r)?\\n)"
# A DER sequence of up to 64 KB starts with M and a letter from A to P. Any line can be its first.
DER_BASE64 = re.compile(rb"(?:(?<![A-Za-z0-9+/])|(?<=\\n))M[A-P][A-Za-z0-9+/]{30}")
DER_HEX = re.compile(rb"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
ENCODED_LINE = re.compile(rb"([A-Za-z0-9+/]+)" + LINE_END + rb"?")
# The base64 text of the format's name, openssh-key-v1; another one begins another key.
SSH_KEY = re.compile(rb"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]+(?:" + LINE_END + rb"(?!b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]+)*")
SIGNED_TOKEN = re.compile(rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
REPLACEMENT = "[secret]"


def _decode(text: bytes) -> bytes:
    """Whole groups of four base64 characters, line ends left out."""
    text = re.sub(LINE_END, b"", text)
    return binascii.a2b_base64(text[: len(text) // 4 * 4])


def _der_header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER value at `at`."""
    if at + 2 > len(data):
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length >= 128:
        size = length - 128
        if not 1 <= size <= 3 or at + size > len(data):
            return None
        length, at = int.from_bytes(data[at : at + size]), at + size
    return tag, at, at + length


def _der_key_length(data: bytes) -> int | None:
    """Bytes of the private key that `data` starts with: a sequence of a small
    version number and further values that fill it exactly."""
    outer = _der_header(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] > len(data) + 2:
        return None
    at, tags = outer[1], []
    while at < min(outer[2], len(data)):
        inner = _der_header(data, at)
        if inner is None or inner[2] > outer[2]:
            return None
        if not tags and (inner[0] != 2 or inner[2] - inner[1] != 1 or data[inner[1]] > 3):
            return None
        tags.append(inner[0])
        at = inner[2]
    return outer[2] if len(tags) >= 3 and at == outer[2] else None


def _is_ssh_key(data: bytes) -> bool:
    """Cipher, derivation and its options as length-prefixed fields after the name."""
    at = len(b"openssh-key-v1\0")
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4])
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16


def _is_signed_token(text: bytes) -> bool:
    try:
        header, payload = (json.loads(base64.urlsafe_b64decode(p + b"=" * (-len(p) % 4))) for p in text.split(b".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _base64_key_end(text: bytes, start: int) -> int | None:
    """Where the base64 private key that starts here ends. Its header says how long it
    is, so neither later lines nor a key after it are taken for a part of it."""
    outer = _der_header(_decode(text[start : start + 32]), 0)
    if outer is None or outer[0] != 0x30:
        return None
    left, at, parts = -(-outer[2] * 4 // 3), start, []
    while left and (line := ENCODED_LINE.match(text, at)):
        parts.append(line[1][:left])
        left -= len(parts[-1])
        end, at = line.start() + len(parts[-1]), line.end()
    body = b"".join(parts)
    if left or not _der_key_length(binascii.a2b_base64(body + b"=" * (-len(body) % 4))):
        return None
    return end + len(re.match(rb"={0,2}", text[end : end + 2])[0])


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in UTF-8 `text`, in characters, end
    exclusive, by start and then in the order of KINDS."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    last = 0
    for m in DER_BASE64.finditer(text):
        if m.start() >= last and (end := _base64_key_end(text, m.start())):
            found.append((m.start(), 3, end))
            last = end
    for m in DER_HEX.finditer(text):
        if length := _der_key_length(bytes.fromhex(m[0][: len(m[0]) // 2 * 2].decode())):
            found.append((m.start(), 3, min(m.end(), m.start() + 2 * length)))
    found += [(m.start(), 4, m.end()) for m in SSH_KEY.finditer(text) if _is_ssh_key(_decode(m[0]))]
    found += [(m.start(), 5, m.end()) for m in SIGNED_TOKEN.finditer(text) if _is_signed_token(m[0])]
    found.sort()
    characters, at, count = {}, 0, 0
    for place in sorted({p for a, _, b in found for p in (a, b)}):
        count += len(text[at:place].decode())
        characters[place], at = count, place
    return [(KINDS[k], characters[a], characters[b]) for a, k, b in found]


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of `docs(doc_id, text)`; spans is an array of
    (kind, start, end). A null text is empty. Other columns aren't read."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_buffer().to_pybytes() if t.is_valid else b"")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def redact(text: str | None) -> str | None:
    """`text` with every secret, or run of overlapping ones, replaced."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text.encode()):
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(text: Column) -> Column:
    """The text column without its secrets; null stays null."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return run(text)
