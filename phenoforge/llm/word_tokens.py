"""Token ids of a word-level BPE tokenizer file, with a bounded memo of words already seen.

The tokenizer drops white space and never merges across it, so a text's ids are those of its words
in turn. Natural text repeats its words, and looking one up costs far less than encoding it.
"""

from __future__ import annotations

import array
import os

import regex

from phenoforge.llm.tables import kept_in_process

MEMO_WORDS = 600_000
# What the tokenizer file splits words into, after lower-casing.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Latin text: already in normal form C, and lower-cased letter by letter alike everywhere.
PLAIN = regex.compile(r"[\x00-įı-ɏ]*")


def byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies, as a table for translate()."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {byte: chr(byte if byte in shown else next(rest)) for byte in range(256)}


class PieceMemo(dict):
    """Memo from a lower-cased piece to its packed ids: words that differ in case or marks share pieces."""

    def __init__(self, model) -> None:
        super().__init__()
        self.model = model
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
        packed = array.array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class WordTokenizer(dict):
    """Memo from a word to its packed ids (little-endian unsigned 32-bit integers)."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.pieces = PieceMemo(self.whole.model)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null counts as empty."""
        if len(self) > MEMO_WORDS:
            self.clear()
        if len(self.pieces) > MEMO_WORDS:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            packed = self.pieces[word.lower()]
        elif word.isascii() or PLAIN.fullmatch(word):
            packed = b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))
        else:
            packed = array.array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            self[word] = packed
        return packed


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept from task to task."""
    return kept_in_process("word tokenizer".ljust(40) + definition, lambda: WordTokenizer(definition))
