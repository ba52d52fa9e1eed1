"""Encoding, decoding and counting of tokens against the public tokenizer libraries."""

from __future__ import annotations

import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from baaki.llm import byte_bpe
from baaki.llm.text import tokenizer_file
from baaki.llm.token_counts import token_counts

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n \n  x",
    "a  b   c\t\td \n e",
    "It's they'll 'sd ''t",
    "naïve façade 漢字かな 🤖🏽 é",
    "x" * 9000,
    "ab" * 5000 + "the" * 3000,
    " <|endoftext|> inside<|endoftext|>text <|ENDOFTEXT|>",
    "repeated row",
    "repeated row",
    "Σίσυφος ΟΔΟΣ  Ⅷ ½ \x1c    end",
]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_library_on_random_texts(ranks_path, library):
    with open(ranks_path, "rb") as file:
        encoder = byte_bpe.TextEncoder(byte_bpe.parse_ranks(file.read()))
    tokens = list(encoder.transducer.ranks)
    rng = random.Random(5)
    for turn in range(3000):
        if turn % 2:
            text = "".join(rng.choice("abcdeth ersinü€漢 \n\t'12") for _ in range(rng.randint(0, 60)))
        else:
            text = b"".join(rng.choices(tokens, k=rng.randint(1, 8))).decode("utf-8", "ignore")
        packed = encoder.encode(text)
        assert list(memoryview(packed).cast("I")) == library.encode_ordinary(text)
        assert "".join(byte_bpe.decode_stream(packed, encoder.transducer.tokens, 2)) == text


def test_encode_and_decode_columns(spark, ranks_path, library):
    docs = spark.createDataFrame(
        [(i, text, "kept", -1) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string, note string, n_tokens int"
    )
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = row.text or ""
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == library.encode_ordinary(text)
        assert (row.decoded, row.n_tokens, row.note) == (text, len(library.encode_ordinary(text)), "kept")
    assert byte_bpe.encode(docs.limit(0), ranks_path).count() == 0


def test_broken_characters_become_replacement_marks(ranks_path):
    tokens = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"a"}
    assert "".join(byte_bpe.decode_stream(byte_bpe.pack([2, 0, 1, 0, 2]), tokens, 1)) == "aé�a"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_library_and_fill_the_cache(spark, work_dir, name):
    path, cache = tokenizer_file(name), f"{work_dir}/counts"
    expected = {i: len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(ODD_TEXTS)}
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string, digest int")
    for _ in range(2):
        rows = token_counts(docs, path, cache).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == expected
        assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() < len(ODD_TEXTS)
    more = spark.createDataFrame([(None, "a new text"), (None, "repeated row")], "doc_id long, text string")
    assert token_counts(more, path, cache).count() == 2
    assert spark.read.parquet(cache).count() == stored.count() + 1
    assert token_counts(docs.limit(0), path, cache).count() == 0


def test_counts_of_a_piece_model(spark, work_dir):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    rows = token_counts(docs, path, f"{work_dir}/counts").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
