"""Byte-level BPE as a finite-state transducer, and its streaming decoder.

A BPE encoding is the only token sequence in which no merge would have crossed
the border between two neighbours. So the last token of every prefix of a piece
is unique, and it depends only on the positions from which a token may still be
growing: which token ended there, and the bytes since. These are the
transducer's state, and each step puts out the last token of the prefix read.
Tokens before the point where the ways back from all those positions meet are
certain; as tokens have a bounded length, that point follows closely. States
and transitions are made when a text first needs them, and dropped together
when they are many.
"""

from __future__ import annotations

import base64
import codecs
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the published vocabulary's tokenizer cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACED_SPACE = regex.compile(r"\s \s")

NEVER = 1 << 62
MAX_STATES = 250_000
MAX_STRETCHES = 100_000
MAX_CACHED = 64
ROWS_AT_ONCE = 512
DECODE_CHUNK = 1 << 16
LOOKAHEAD = 4096
_BYTES = [bytes((value,)) for value in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from the lines ``base64(token) rank`` of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def read_ranks_file(spark: SparkSession, path: str) -> bytes:
    """Content of a vocabulary file, from any store that Spark reads or a local path."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


class State(dict):
    """The next state for each byte; those that no text needed yet are made on demand."""

    __slots__ = ("live", "made_by", "token")

    def __init__(self, made_by: Transducer, live: tuple, token: int):
        # Positions from which a token may still grow: the token that ended there and the
        # bytes since. The last one is where the prefix read ends, after ``token``.
        self.made_by, self.live, self.token = made_by, live, token

    def __missing__(self, byte: int) -> State:
        state = self[byte] = self.made_by.step(self, byte)
        return state


class Transducer:
    """Encodes pieces of bytes into token ids, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        # Beginnings of longer tokens: only from there can a token still grow.
        self._prefixes = frozenset(token[:n] for token in ranks for n in range(1, len(token)))
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._forget()

    def _forget(self) -> None:
        live = ((-1, b""),)
        self._start = State(self, live, -1)
        self._states = {live: self._start}

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece; of a long one, only the uncertain end is held in steps."""
        if len(self._states) > MAX_STATES:
            self._forget()
        state, last, ready = self._start, [], []
        for start in range(0, len(piece), LOOKAHEAD):
            last += [(state := state[byte]).token for byte in piece[start : start + LOOKAHEAD]]
            if len(last) >= LOOKAHEAD:
                certain = self._meeting(last, state.live)
                ready += self._back(last, certain)
                del last[:certain]
        return ready + self._back(last, len(last))

    def _back(self, last: list[int], end: int) -> list[int]:
        """The tokens up to a position, found from the last one back."""
        found, lengths = [], self._lengths
        while end:
            token = last[end - 1]
            found.append(token)
            end -= lengths[token]
        found.reverse()
        return found

    def _meeting(self, last: list[int], live: tuple) -> int:
        """The position where the ways back from all live positions meet."""
        places = [len(last) - len(tail) for _, tail in live]
        while len(set(places)) > 1:
            furthest = max(places)
            places = [at - self._lengths[last[at - 1]] if at == furthest else at for at in places]
        return places[0]

    def step(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        live, last = [], -1
        for token, tail in state.live:
            tail += _BYTES[byte]
            if tail in self._prefixes:
                live.append((token, tail))
            if last < 0 and (found := self.ranks.get(tail)) is not None and self._may_follow(token, found):
                last = found
        key = (*live, (last, b""))
        if key not in self._states:
            self._states[key] = State(self, key, last)
        return self._states[key]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens apart when they stand side by side."""
        if left < 0:
            return True
        ending, starting = self._edge(left, True), self._edge(right, False)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ending[i], starting[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, at_end: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one end of a token while it is merged, smallest
        first, each with the rank of the merge that takes it up."""
        key = (token, at_end)
        if key not in self._edges:
            whole = self.tokens[token]
            parts, until = [], NEVER
            while True:
                parts.append((whole, until))
                if len(whole) == 1:
                    break
                until = self.ranks[whole]
                whole = self._halves(whole)[at_end]
            self._edges[key] = parts[::-1]
        return self._edges[key]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge completes a token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]


class TextEncoder(dict):
    """Packed ids of whole texts; a dictionary of the short stretches met so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(ranks)
        self._pieces = regex.compile(pattern).findall
        self._cut_at_spaces = pattern == SPLIT_PATTERN

    def __missing__(self, stretch: str) -> bytes:
        pieces = self._split(stretch) if self._cut_at_spaces else [stretch]
        if len(pieces) == 1:
            packed = pack(self.transducer.encode(stretch.encode("utf-8")))
        else:
            packed = b"".join([self[piece] for piece in pieces])
        if len(stretch) <= MAX_CACHED:
            self[stretch] = packed
        return packed

    def _split(self, stretch: str) -> list[str]:
        """The pieces of a stretch; most are a word, with or without a mark after it."""
        word = stretch[1:] if stretch[:1] == " " else stretch
        if word.isalpha():
            return [stretch]
        if word[:-1].isalpha() and word[-1] in ".,":
            return [stretch[:-1], word[-1]]
        return self._pieces(stretch)

    def encode(self, text: str) -> bytes:
        if len(self) > MAX_STRETCHES:
            self.clear()
        # A single space always begins a piece of the known pattern, unless white
        # space stands on both sides of it; so words can be looked up one by one.
        if self._cut_at_spaces and not SPACED_SPACE.search(text):
            first, *rest = text.split(" ")
            return self[first] + b"".join([self[" " + word] for word in rest])
        return b"".join([self[piece] for piece in self._pieces(text)])


def pack(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def decode_stream(ids: bytes, tokens: dict[int, bytes], chunk: int = DECODE_CHUNK) -> Iterator[str]:
    """Text of packed ids, a chunk of tokens at a time.

    A character may be spread over several tokens, so the UTF-8 state is carried
    from chunk to chunk. Bytes that are no UTF-8 become U+FFFD.
    """
    utf8_state = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = memoryview(ids).cast("I")
    for start in range(0, len(numbers), chunk):
        yield utf8_state.decode(b"".join(map(tokens.__getitem__, numbers[start : start + chunk])))
    yield utf8_state.decode(b"", True)


# The vocabulary stays in each Python worker; what an encoder learns from texts
# goes with its task, as idle workers would otherwise hold it through later stages.
@lru_cache(maxsize=1)
def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    return parse_ranks(ranks_file)


@lru_cache(maxsize=1)
def _tokens(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(ranks_file).items()}


def encode(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (packed little-endian 32-bit ids) and ``n_tokens``.

    Null and empty texts have no tokens. Repeated rows are encoded each; columns
    that have the names of the new ones are replaced, all others are kept.
    """
    ranks_file = read_ranks_file(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(_ranks(ranks_file), pattern)
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                part = texts[start : start + ROWS_AT_ONCE]
                yield pa.array((encoder.encode(value.as_py() or "") for value in part), pa.binary())

    # Called non-deterministic, it runs once, however many columns use the ids.
    return docs.withColumn("token_ids", ids.asNondeterministic()(F.col(text))).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of packed token ids; null ids give an empty text.

    A column named ``decoded`` is replaced, all others are kept.
    """
    ranks_file = read_ranks_file(encoded.sparkSession, ranks_path)

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        tokens = _tokens(ranks_file)
        return pa.array(("".join(decode_stream(value.as_py() or b"", tokens)) for value in packed), pa.string())

    return encoded.withColumn("decoded", texts(F.col(ids)))
