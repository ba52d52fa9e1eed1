"""Search for credentials in texts, with structural checks of encoded ones.

Assignments, cloud access keys and long hexadecimal runs are found by their
form. Base64 and hexadecimal runs are decoded too: those that hold a private
key, whose nested lengths must fit exactly, or a signed token, whose header must
name its algorithm, are reported as well. What only looks encoded is not.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORM_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("token", "key")
KINDS = FORM_KINDS + STRUCTURE_KINDS

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){1,3}")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(.*?)-----END \1-----", re.DOTALL)
ENCODED_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{43,}={0,2}")
# Base64 over one or more lines, whose breaks may be written out as in JSON.
LINE_BREAK = re.compile(r"[ \t]*(?:\r|\\+r)?(?:\n|\\+n)[ \t]*")
ENCODED_LINES = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{43,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]+)*={{0,2}}")
# What three dashes become in base64; five always hold three that are encoded together.
ENCODED_DASHES = "LS0t"
HEX_ONLY = re.compile(r"(?:[0-9a-fA-F]{2})+")

OPENSSH_MARK = b"openssh-key-v1\0"
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
MIN_ASSIGNED = 8
MAX_DEPTH = 8

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def decoded(run: str) -> bytes:
    """Bytes of a base64 run in either alphabet, padded or not; empty if it is none."""
    plain = "".join(run.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements, or None unless they fill the data exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def nested(data: bytes, depth: int = 0) -> bool:
    """Whether all constructed elements fit into one another."""
    parts = elements(data)
    return parts is not None and depth < MAX_DEPTH and all(not tag & 0x20 or nested(part, depth + 1) for tag, part in parts)


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: OpenSSH's form, or a DER sequence.

    That holds a version and key parts or, for an encrypted key, the algorithm and the
    encrypted octets. The algorithm has parameters of its own, unlike that of a digest.
    """
    if data.startswith(OPENSSH_MARK):
        # Length-prefixed cipher, key derivation and its options follow the mark.
        at = len(OPENSSH_MARK)
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    if data[:1] != bytes((SEQUENCE,)) or not (outer := elements(data)) or len(outer) != 1:
        return False
    inner = elements(outer[0][1]) or []
    if [tag for tag, _ in inner] == [SEQUENCE, OCTETS]:
        return [tag for tag, _ in elements(inner[0][1]) or []] == [OBJECT_ID, SEQUENCE] and nested(inner[0][1])
    return len(inner) >= 3 and inner[0][0] == INTEGER and inner[0][1] in (b"\0", b"\1") and nested(outer[0][1])


def is_signed_token(token: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names an algorithm."""
    try:
        header = json.loads(decoded(token.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_in_text(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as its place in ``KINDS``) and end of every secret, in order.

    Positions count characters. Matches of one kind don't overlap, others may.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    blocks = []
    if "PRIVATE KEY-----" in text:
        blocks = [m.span() for m in KEY_BLOCK.finditer(text) if holds_key(m[2])]
        found += [(start, 4, end) for start, end in blocks]
    for m in ENCODED_RUN.finditer(text):
        data = bytes.fromhex(m[0]) if HEX_ONLY.fullmatch(m[0]) else decoded(m[0])
        if is_private_key(data) and not any(start <= m.start() < end for start, end in blocks):
            found.append((m.start(), 4, m.end()))
    if ENCODED_DASHES in text:
        found += [(m.start(), 4, m.start() + size) for m in ENCODED_LINES.finditer(text) if (size := encoded_block(m[0]))]
    return sorted(found)


def encoded_block(run: str) -> int:
    """Length of encoded lines up to the end of the last key block in them; zero if they hold none."""
    plain = LINE_BREAK.sub("", run)
    # A word on the next line may have been taken for a part of the run.
    data = (decoded(plain) or decoded(plain.rstrip("=")[:-1])).decode("latin-1")
    left = max((-(-m.end() * 4 // 3) for m in KEY_BLOCK.finditer(data) if holds_key(m[2])), default=0)
    if not left:
        return 0
    start = 0
    for line in LINE_BREAK.finditer(run):
        left -= line.start() - start
        if left <= 0:
            return line.start()
        start = line.end()
    return len(run)


def holds_key(body: str) -> bool:
    """Whether the body of a key block decodes to a key; header lines of encrypted ones are passed over."""
    body = LINE_BREAK.sub("\n", body)
    *headers, encoded = body.strip("\n").split("\n\n")
    data = decoded(encoded if headers and ":" in headers[0] else body)
    return is_private_key(data) or bool(headers and "ENCRYPTED" in headers[0] and data)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end of each one, by start and kind.

    Null and empty texts have none. Every row is searched, repeated ones too; a
    column named ``secrets`` is replaced, all others are kept.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_in_text(value.as_py() or "")]
                for value in texts
            ),
            _ARROW_SPANS,
        )

    # Called non-deterministic, it runs once, however many columns use the spans.
    return docs.withColumn("secrets", spans.asNondeterministic()(F.col(text)))


def redact_secrets(found: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Put ``[kind]`` in place of each secret that ``find_secrets`` found.

    Secrets that overlap give one mark, named for the first. Texts without any,
    null ones among them, stay as they are.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_redact(t.as_py(), s.as_py() or []) for t, s in zip(texts, spans, strict=True)), pa.string())

    return found.withColumn(text, F.when(F.size(secrets) > 0, redacted(F.col(text), F.col(secrets))).otherwise(F.col(text)))


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]
