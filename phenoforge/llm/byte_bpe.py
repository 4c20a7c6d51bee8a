"""Byte-level BPE by backtracking over the longest vocabulary matches.

The merges of a text are those of no other division: a row of tokens is the merged form exactly if
every two neighbours, merged on their own, stay as they are. So the encoder finds all tokens that
begin at each byte with one pass of an Aho-Corasick automaton (bytes written as Latin-1 letters),
takes the longest that is compatible with its neighbour, and steps back where none is. Dead ends and
compatible neighbours are remembered, so the work stays linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import regex
from pyspark.sql import DataFrame

from phenoforge.llm.tables import kept_in_process, map_texts

# How the rank files divide a text before merging; \s as the Unicode property White_Space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
# A space begins the next word, except before more white space and at the end of a text.
LOOSE_SPACE = regex.compile(r" (?=\p{White_Space}|$)")
MEMO_WORDS = 600_000
MEMO_PAIRS = 1_000_000


class PieceMemo(dict):
    """Memo from a piece of the split to its packed ids: words with different marks around them share pieces."""

    def __init__(self, encode_piece: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode_piece(piece.encode("utf-8"))).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class BytePairEncoder(dict):
    """Memo from a word, without the space before it, to the packed ids of space and word."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces = PieceMemo(self.encode_piece)

    def merged(self, data: bytes) -> list[int]:
        """The merges carried out one by one, lowest rank first; for short input only."""
        parts = [data[k : k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, len(self.tokens)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) > MEMO_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - match[0]].append(match)  # shorter ones come first
        at, chosen, tried = 0, [], [len(starting[0])]
        dead = bytearray(n + 1)
        while at < n:
            k = tried[-1] - 1
            while k >= 0:
                length, token = starting[at][k]
                if not dead[at + length] and (not chosen or self.compatible(chosen[-1], token)):
                    break
                k -= 1
            tried[-1] = k
            if k >= 0:
                chosen.append(token)
                at += length
                tried.append(len(starting[at]) if at < n else 0)
            else:
                dead[at] = 1
                tried.pop()
                at -= len(self.tokens[chosen.pop()])
        return chosen

    def packed(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def __missing__(self, word: str) -> bytes:
        ids = self.packed(" " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, packed as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if len(self.pieces) > MEMO_WORDS:
            self.pieces.clear()
        if LOOSE_SPACE.search(text):
            return self.packed(text)
        if len(self) > MEMO_WORDS:
            self.clear()
        first, *words = text.split(" ")
        return self.packed(first) + b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def read_ranks(content: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


def byte_pair_encoder(content: str) -> BytePairEncoder:
    """The encoder of this Python process, kept from task to task."""
    return kept_in_process("byte pair encoder".ljust(40) + content, lambda: BytePairEncoder(read_ranks(content)))


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids`` (packed little-endian unsigned 32-bit integers) for every whole text."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        encoder = byte_pair_encoder(ranks)
        for doc_id, text in rows:
            yield doc_id, encoder.encode(text)

    return map_texts(documents, rows_of, "doc_id long, ids binary")


def token_round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids and of what they decode to.

    A null or empty text has no tokens. Repeated rows come out as often as they came in.
    """

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        encoder = byte_pair_encoder(ranks)
        for doc_id, text in rows:
            ids = encoder.encode(text)
            yield doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return map_texts(documents, rows_of, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
