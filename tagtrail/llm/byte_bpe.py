"""Byte-level BPE as a finite-state transducer that is built while it runs.

BPE merges a piece's bytes by rank.  Its result has a local test: a sequence of tokens is the encoding
exactly when every two neighbours, encoded on their own, stay these two tokens.  (This holds for vocabularies in the
order of their training, where a token ranks after its parts.)  Encoding thus is a walk from left to right.  At every byte there is one way to end a token there, and some ways to be inside
a token that a later byte may complete.  The set of these ways is a state of the transducer; tokens that
all of them share are certain and are written at once, at most one token's length behind the input.

States and transitions are made when a text first needs them and are kept.  Decoding joins token bytes and reads them through an
incremental UTF-8 decoder, which holds back the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from tagtrail.llm.texts import map_texts, read_documents
from tagtrail.llm.vocabulary import SPLIT_PATTERN, default_rank_file, read_ranks

#: Entries that the tables of transitions and of pieces hold before they start anew.
MAX_TRANSITIONS = 400_000
MAX_PIECES = 400_000
#: Tokens that are decoded at a time.
DECODE_TOKENS = 65_536


_NEVER = float("inf")


def merge_next(parts: list[bytes], ranks: dict[bytes, int]) -> bool:
    """One step of BPE by its definition: join the neighbours that form the token of the lowest rank."""
    best = min(range(len(parts) - 1), key=lambda k: ranks.get(parts[k] + parts[k + 1], _NEVER))
    if parts[best] + parts[best + 1] not in ranks:
        return False
    parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return True


class Transducer:
    """Encodes pieces of text to token ids, packed as little-endian 32-bit integers.

    A way to read the input is (tokens not written yet, last token, bytes of an unfinished token).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.unfinished = {token[:k] for token in ranks for k in range(1, len(token))}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._restart()

    def _restart(self) -> None:
        self.numbers = {((b"", b"", b""),): 0}
        self.states = list(self.numbers)
        self.steps: dict[int, tuple[int, bytes]] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that BPE makes at one edge of a token (0 left, -1 right), each with the rank that ends it.

        The parts come in the order in which they are made, the token itself last.  The list is empty
        for a token that BPE never makes from its bytes.
        """
        known = self.edges.get((token, side))
        if known is None:
            known, parts = [], [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 1:
                edge = parts[side]
                if not merge_next(parts, self.ranks):
                    break
                if parts[side] != edge:
                    known.append((edge, self.ranks[parts[side]]))
            known = [*known, (token, _NEVER)] if len(parts) == 1 else []
            self.edges[token, side] = known
        return known

    def _may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether BPE keeps these two tokens apart, and both whole; ``last`` is empty at the start.

        The merges inside both tokens are replayed by rank.  The tokens stay apart if no two parts
        that meet at their border ever form a token that comes before the next merge on either side.
        """
        ours = self._edge(token, 0)
        theirs = self._edge(last, -1) if last else []
        if not ours or not last:
            return bool(ours)
        i = j = 0
        while True:
            (left, left_end), (right, right_end) = theirs[i], ours[j]
            joined = self.ranks.get(left + right)
            if joined is not None and joined < left_end and joined <= right_end:
                return False
            if left_end == right_end == _NEVER:
                return True
            if left_end <= right_end:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Make the transition from a state over a byte: the next state and what is written."""
        ways = []
        for waiting, last, part in self.states[state]:
            part += bytes([byte])
            if part in self.ranks and self._may_follow(last, part):
                ways.append((waiting + self.ranks[part].to_bytes(4, "little"), part, b""))
            if part in self.unfinished:
                ways.append((waiting, last, part))
        common = min(len(waiting) for waiting, _, _ in ways)
        while any(waiting[:common] != ways[0][0][:common] for waiting, _, _ in ways):
            common -= 4
        written = ways[0][0][:common]
        following = tuple(sorted((waiting[common:], last, part) for waiting, last, part in ways))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.steps[state << 8 | byte] = number, written
        return number, written

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece.  A piece that is itself a token is that token."""
        if piece in self.ranks:
            return self.ranks[piece].to_bytes(4, "little")
        if len(self.steps) > MAX_TRANSITIONS:
            self._restart()
        state, written = 0, []
        for byte in piece:
            state, output = self.steps.get(state << 8 | byte) or self._step(state, byte)
            if output:
                written.append(output)
        written += [waiting for waiting, _, part in self.states[state] if not part]
        return b"".join(written)


class Codec(dict):
    """Encodes and decodes whole texts; as a dictionary, it holds the ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        if len(self) > MAX_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), "<u4")

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of a stream of id arrays, as far as each array completes it."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for some in ids:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, some.tolist())))
        yield decoder.decode(b"", final=True)


_CODECS: dict[str, Codec] = {}


def shared_codec(ranks: dict[bytes, int], key: str) -> Codec:
    """The codec of this process for a vocabulary, so that later tasks find its tables filled."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(ranks)
    return _CODECS[key]


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, its token ids (little-endian 32-bit) and the text they decode to.

    No special tokens are added or recognised.  A null text has no tokens and decodes to an empty one.
    """
    ranks = read_ranks(rank_file or default_rank_file())
    return map_texts(documents, _coder(ranks, lambda ids, text: (ids.tobytes(), text)), {"ids": "binary", "decoded": "string"})


def _coder(ranks: dict[bytes, int], result: Callable[[np.ndarray, str], tuple]) -> Callable[[], Callable[[bytes], tuple]]:
    """Encode and decode a text and return what ``result`` makes of its ids and decoded text."""
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def build() -> Callable[[bytes], tuple]:
        codec = shared_codec(ranks, key)

        def measure(body: bytes) -> tuple:
            ids = codec.encode(body.decode())
            parts = (ids[k : k + DECODE_TOKENS] for k in range(0, len(ids), DECODE_TOKENS))
            return result(ids, "".join(codec.decode(parts)))

        return measure

    return build


def digest_tokens(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, and the SHA-256 of its ids and of its decoded text.

    The same as hashing the columns of ``encode_documents``, without moving ids and texts out of Python.
    """

    def digest(ids: np.ndarray, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    columns = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(documents, _coder(read_ranks(rank_file or default_rank_file()), digest), columns)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document of a data folder."""
    return digest_tokens(read_documents(spark, data_dir))
