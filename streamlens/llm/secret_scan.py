"""Finding leaked credentials in texts, with structural confirmation.

Patterns find assignments of passwords and tokens, cloud access keys and long hex strings.
Beyond these, every longer run of base64 or hex is decoded, and is reported only when the
decoded bytes have the structure of a secret: a signed token whose header is a JSON object
naming an algorithm, a DER key whose nested lengths fit exactly, or an OpenSSH private key.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "openssh_key", "pem_key")

#: Looks ahead only, so that a token is also tried when a dotted name stands right before it.
_SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=([A-Za-z0-9_-]{8,}+)\.[A-Za-z0-9_-]{2,}+\.([A-Za-z0-9_-]*+))")
#: Where an encoded key can start: "M" and a letter up to "P" stand for the tag of a DER sequence.
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?=[A-Za-z0-9+/]{40})(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
#: Line ends, also as written out in JSON and in settings, and the next line's indent.
_LINE_END = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
_PADDING = re.compile(r"={0,2}")
_HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----")
_OPENSSH = b"openssh-key-v1\x00"

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern alone; matches of one kind never overlap."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def _decoded(chars: str) -> bytes | None:
    """The bytes of a base64 or URL-safe base64 string whose padding may be missing and whose
    line ends may be written out."""
    chars = re.sub(r"\\+[nr]|[\\\s=]", "", chars).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(chars + "=" * (-len(chars) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the content of the DER item at ``at``, if it fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return (tag, start, start + size) if start + size <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence, filled exactly by nested items, that starts like
    a private key: a small version number, then a number, an algorithm or a key string."""
    outer = _der_item(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    items, at = [], outer[1]
    while at < outer[2]:
        item = _der_item(data[: outer[2]], at)
        if not item:
            return False
        items.append(item)
        at = item[2]
    if len(items) < 3 or items[0][0] != 0x02 or items[0][2] - items[0][1] != 1 or data[items[0][1]] > 3:
        return False
    return items[1][0] in (0x02, 0x04, 0x30)


def is_signed_token(header: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names an algorithm."""
    data = _decoded(header)
    if not data or data[:1] != b"{":
        return False
    try:
        fields = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _key_kind(data: bytes | None) -> str | None:
    if data and data.startswith(_OPENSSH):
        return "openssh_key"
    return "der_key" if data and is_der_key(data) else None


def _der_key_size(head: bytes) -> int | None:
    """How many bytes the DER key that starts with ``head`` has, or None if none starts so."""
    n = head[1] & 0x7F if head[1] & 0x80 else 0
    if head[1] == 0x80 or n > 4 or head[2 + n : 4 + n] != b"\x02\x01":
        return None
    return 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])


def _openssh_key_size(data: bytes) -> int:
    """How many bytes of ``data`` the OpenSSH key at its start has; all if it is cut off."""
    at, strings = len(_OPENSSH), 3
    for part in range(2):  # cipher, key derivation and its options; public keys and the private part
        for _ in range(strings):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            if at + 4 > len(data) + 4 * part:
                return len(data)
        if part == 0:
            strings, at = int.from_bytes(data[at : at + 4], "big") + 1, at + 4
    return at


def _encoded_key(text: str, start: int) -> Span | None:
    """The base64 key that starts at ``start``. The length it states itself tells how many of the
    following lines belong to it; the span ends with the last of these."""
    head = base64.b64decode(text[start : start + 20])
    openssh = head.startswith(_OPENSSH)
    size = None if openssh else _der_key_size(head)
    if not openssh and size is None:
        return None
    lines, ends, have, at = [], [], 0, start
    while line := _LINE.match(text, at):
        have += len(line[0])
        lines.append(line[0])
        ends.append((have, line.end()))
        after = _LINE_END.match(text, line.end())
        if not after or size is not None and have * 3 >= size * 4:
            break
        at = after.end()
    data = _decoded("".join(lines)[: have - (have % 4 == 1)])  # one character alone holds no byte
    size = _openssh_key_size(data) if openssh else size
    kind = _key_kind(data[:size]) if size <= len(data) else None
    end = next((end for n, end in ends if n * 3 >= size * 4), ends[-1][1])
    return (start, _PADDING.match(text, end).end(), kind) if kind else None


def confirmed_spans(text: str) -> list[Span]:
    """Spans of encoded strings whose decoded bytes have the structure of a secret."""
    found = [(m.start(), m.end(2), "signed_token") for m in _SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    for m in _PEM.finditer(text) if "PRIVATE KEY" in text else ():
        if _key_kind(_decoded(m[2])):
            found.append((m.start(), m.end(), "pem_key"))
    known = 0
    for m in _ENCODED.finditer(text):
        if m.start() >= known and (key := _encoded_key(text, m.start())):
            found.append(key)
            known = key[1]
    for m in _HEX_RUN.finditer(text):
        if kind := _key_kind(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), kind))
    return found


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text as (start, end, kind), in code points with the end exclusive,
    ordered by start and then as in ``KINDS``. A null text has none."""
    found = pattern_spans(text) + confirmed_spans(text) if text else []
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redacted(text: str | None) -> str | None:
    """The text with each run of touching secret spans replaced by ``[secret]``."""
    out, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def with_secret_spans(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with each text's secrets as an array of (start, end, kind)."""
    ship_to_executors(docs.sparkSession)

    @F.udf("array<struct<start:int,end:int,kind:string>>", useArrow=True)
    def spans(value):
        return secret_spans(value)

    return docs.withColumn(out, spans(F.col(text)))


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``."""
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets each pattern found, a digest of those, and all spans
    including the structurally confirmed ones."""
    docs = with_secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return docs.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
