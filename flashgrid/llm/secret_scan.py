"""Secrets in text: credential patterns, and keys and tokens confirmed by their structure.

Base64 and hexadecimal candidates are decoded and parsed before they are reported: the
nested lengths of DER private keys, the length-prefixed fields of OpenSSH keys, and the
JSON header of signed tokens.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_KEY = re.compile(r"(?<![0-9A-Za-z])30[0-9A-Fa-f]{46,}")
#: The first line of a key: Base64 of a DER sequence or of OpenSSH's mark, also after a written-out line end.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-P]|b3BlbnNz)[A-Za-z0-9+/]{40,}")
#: A further line, after white space or line ends written as \n or \r\n, in strings within strings as \\n.
_BASE64_LINE = re.compile(r"(?:\\+[nrt]|\s)+([A-Za-z0-9+/]+)")
_PADDING = re.compile("={0,2}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,})\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]*)")
_OPENSSH = b"openssh-key-v1\0"


def _field(data: bytes, at: int, end: int) -> tuple[int, int, int]:
    """Tag, start and end of the DER value at ``at``; raises ValueError if it doesn't fit."""
    if at + 2 > end:
        raise ValueError("no room for a header")
    tag, size = data[at], data[at + 1]
    at += 2
    if size >= 128:
        more = size - 128
        if not 1 <= more <= 4 or at + more > end:
            raise ValueError("bad length")
        size = int.from_bytes(data[at : at + more], "big")
        at += more
    if at + size > end:
        raise ValueError("the value is longer than its container")
    return tag, at, at + size


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` starts with a private key: PKCS#8, PKCS#1, SEC 1 or OpenSSH."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            size = int.from_bytes(data[at : at + 4], "big")
            at += 4 + size
            if at > len(data):
                return False
        return at + 4 <= len(data)
    try:
        tag, at, end = _field(data, 0, len(data))
        version, start, stop = _field(data, at, end)
        if tag != 0x30 or version != 2 or stop - start != 1 or data[start] > 1:
            return False
        tags = []
        at = stop
        while at < end:
            tag, start, at = _field(data, at, end)
            if tag == 0x30 and not tags:
                _field(data, start, at)  # the algorithm's own first field
            tags.append(tag)
    except ValueError:
        return False
    return tags[:2] == [0x30, 4] or tags[:8] == [2] * 8 or tags[:1] == [4]


def _needed(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, as far as it tells; 0 for other data."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for size in (0, 0, 0, 4, 0):  # cipher, key derivation, its options, number of keys and public part, private part
            at += size
            if at + 4 > len(data):
                return at + 4
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at
    try:
        tag, at, end = _field(data, 0, 1 << 40)
        version, start, stop = _field(data, at, end)
    except ValueError:
        return 0
    return end if tag == 0x30 and version == 2 and stop - start == 1 and data[start] <= 1 else 0


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each Base64 private key, however its lines are parted."""
    at = 0
    while first := _BASE64_KEY.search(text, at):
        at = end = first.end()
        lines, size, needed = [first[0]], len(first[0]), 0
        while needed < (needed := _needed(_decoded("".join(lines)))):
            while 3 * size < 4 * needed and (line := _BASE64_LINE.match(text, end)):
                lines.append(line[1])
                size += len(line[1])
                end = line.end()
        if needed and is_private_key(_decoded("".join(lines))):
            at = _PADDING.match(text, end).end()
            yield first.start(), at


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names its algorithm."""
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _decoded(text: str) -> bytes:
    if len(text) % 4 == 1:
        text = text[:-1]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret in ``text``, in code points, by start and kind."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(word in low for word in ("password", "passwd", "secret", "token", "api")):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= 16:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
        for m in _HEX_KEY.finditer(text):
            if is_private_key(binascii.unhexlify(m[0][: len(m[0]) & ~1])):
                spans.append(("private_key", *m.span()))
        spans += [("private_key", *span) for span in _base64_keys(text)]
        spans += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: str = "text"):
    """A column with the secrets of a text column: an array of ``kind, start, end``.

    Null and empty texts have none.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts]
            yield pa.array(found, kind)

    return scan(text)


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are.

    Overlapping secrets become one mask.  ``n_chars``, where there is one, follows the text.
    """

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_redacted(t.as_py(), mask) for t in texts], pa.string())

    columns = {"text": redact("text")}
    out = docs.withColumns(columns)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(kind))
    return out


def _redacted(text: str | None, mask: str) -> str | None:
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
