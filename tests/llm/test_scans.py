"""Benchmark passages and secrets in texts, against plain searches."""

from __future__ import annotations

import base64
import json
import random
import re

from baaki.llm import decontamination, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, int, list[str]]:
    """Every window of every item, tried at every word."""
    words = words_of(text)
    hit, ids = set(), set()
    for item_id, content in items:
        theirs = words_of(content)
        size = min(10, len(theirs))
        windows = [theirs[i : i + size] for i in range(len(theirs) - size + 1)] if size else []
        for start in range(len(words) - size + 1):
            if words[start : start + size] in windows:
                hit.update(range(start, start + size))
                ids.add(item_id)
    return len(words), len(hit), sorted(ids - {None})


def test_benchmark_hits_equal_plain_search(spark):
    rng = random.Random(3)

    def prose(n: int, vocabulary: int = 60) -> str:
        return " ".join(rng.choice(["w", "É", "x1-"]) + str(rng.randrange(vocabulary)) for _ in range(n))

    items = [(str(i), prose(rng.randint(10, 40))) for i in range(12)]
    items += [("12", "one two three"), ("13", "Solo"), ("2", prose(15)), (None, prose(12)), ("14", None), ("15", " .. ")]
    items += [("16", "a a a a a a a a a a a a a a"), ("17", items[0][1])]
    texts = [None, "", " ,.", "solo", "one TWO, three one two three", "a " * 40, items[3][1]]
    for _ in range(150):
        source = words_of(rng.choice(items)[1]) or ["none"]
        start = rng.randrange(len(source))
        passage = " ".join(source[start : start + rng.randint(5, 30)]).upper()
        texts.append(f"{prose(rng.randint(0, 30))}. {passage}\n{prose(rng.randint(0, 30))} {rng.choice(['', 'solo', passage])}")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (decontamination.MAX_BLOCK_BYTES, 600):
        rows = decontamination.benchmark_hits(docs, benchmark, max_block_bytes=block_bytes).collect()
        for row in rows:
            n_hit = sum(span.end - span.start for span in row.hits.spans)
            assert (row.hits.n_words, n_hit, row.hits.item_ids) == plain_hits(row.text, items), row.text
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("size(hits.spans) > 0").count() == 0
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i}" for i in range(3000)).encode()
    whole = decontamination.WordHasher().words(text)
    monkeypatch.setattr(decontamination, "PART_BYTES", 100)
    assert (decontamination.WordHasher().words(text) == whole).all() and len(whole) == 3000


def part(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    size = bytes((len(body),)) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes((tag,)) + size + body


# All keys, tokens and passwords below are made up for these tests.
KEY = part(0x30, part(2, b"\0"), part(0x30, part(6, b"\x2a\x86\x48")), part(4, part(0x30, part(2, b"\1"), part(4, bytes(range(200))))))
TOKEN = ".".join(
    base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"sub": "nobody"})
) + ".c2lnbmF0dXJl"


def spans(text: str) -> list[tuple[str, str]]:
    return [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.find_in_text(text)]


def test_forms():
    assert spans("é PassWord = 'abcdefgh' x") == [("assign", "PassWord = 'abcdefgh")]
    assert spans("password=a.token: abcdefgh") == []
    assert spans("paſſword=abcdefgh toKen=abcdefgh") == []
    assert spans("AKIAABCDEFGHIJK AKIAABCDEFGHIJKL") == [("access", "AKIAABCDEFGHIJKL")]
    assert spans("F" + "0a" * 16 + "G " + "0" * 31) == [("hex", "0a" * 16)]


def test_structures():
    encoded = base64.b64encode(KEY).decode()
    assert spans(f"key {encoded} end") == [("key", encoded)]
    assert spans(f"PRIVATE_KEY={encoded}\nsigning_key={KEY.hex().upper()}") == [("key", encoded), ("key", KEY.hex().upper())]
    assert spans(f"key {KEY.hex().upper()} end") == [("key", KEY.hex().upper())]
    assert spans(f"x {base64.b64encode(KEY[:-3] + b'abcdef').decode()}") == []
    block = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", encoded)) + "\n-----END PRIVATE KEY-----"
    assert spans(f"a {block} b") == [("key", block)]
    assert spans(block.replace(encoded[:20], "not a key here at al")) == []
    assert spans(f"see {TOKEN}.") == [("token", TOKEN)]
    assert spans("eyJhbGciOiJ.bm90IGpzb24.abc") == []


def test_wrapped_and_encrypted_keys():
    def block(key: bytes, kind: str = "PRIVATE KEY") -> str:
        return f"-----BEGIN {kind}-----\n{base64.encodebytes(key).decode()}-----END {kind}-----\n"

    written = json.dumps(block(KEY))[1:-3]
    assert spans(f'{{"key": "{written}"}}') == [("key", written)]
    derivation = part(0x30, part(6, b"\x2a\x86\x48"), part(0x30, part(4, b"saltsalt"), part(2, b"\x08\0")))
    encrypted = part(0x30, derivation, part(4, bytes(range(160))))
    digest = part(0x30, part(0x30, part(6, b"\x60\x86\x48"), part(5)), part(4, bytes(range(32))))
    locked = block(encrypted, "ENCRYPTED PRIVATE KEY").strip()
    assert spans(f"a {locked} b") == [("key", locked)]
    assert spans(f"a {base64.b64encode(digest).decode()} b") == []
    for text in (block(KEY), "comment\n" + block(KEY), locked):
        once = base64.b64encode(text.encode()).decode()
        assert spans(f"tls.key: {once} end") == [("key", once)]
        lines = base64.encodebytes(text.strip().encode()).decode().strip()
        assert spans(f"key: {lines}\nThanks a lot") == [("key", lines)]
    assert spans(base64.b64encode(b"-----BEGIN PRIVATE KEY-----\nnone\n-----END PRIVATE KEY-----").decode()) == []


def test_columns_and_redaction(spark):
    texts = [None, "", "plain", f"token={'q' * 9} and AKIA{'A' * 12}", "token=AKIA" + "A" * 12, "z" * 200_000]
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id long, text string, secrets string")
    found = secret_scan.redact_secrets(secret_scan.find_secrets(docs)).collect()
    assert [r.text for r in found] == [None, "", "plain", "[assign] and [access]", "[assign]", texts[-1]]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
