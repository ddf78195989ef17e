"""Encode texts with a byte-level BPE tokenizer, each distinct word once."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Places where a text can be cut without changing its tokens: before a space between two other characters.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: Printable bytes stand for themselves in a byte-level vocabulary, and letters from U+0100 on for the others.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: ASCII marks that a byte-level tokenizer parts from the letters before them; an apostrophe may stay with some.
MARKS = "".join(c for c in string.punctuation if c != "'")
#: Words to remember in each process, and the characters of the longest; they take about 200 MB.
REMEMBERED, LONGEST = 1 << 20, 40


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def read_model(path: str) -> str:
    """The tokenizer file as text, to send to tasks that can't read the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Words(dict):
    """Ids of words, found when first asked for."""

    def __init__(self, encode: Callable[[str], bytes | None]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Spelling(dict):
    """Characters as a byte-level vocabulary writes their UTF-8 bytes."""

    def __missing__(self, char: str) -> str:
        self[char] = spelled = "".join(BYTE_LETTERS.get(byte, chr(byte)) for byte in char.encode())
        return spelled


SPELLED = Spelling()


class WordEncoder:
    """Token ids of whole texts, put together from the ids of their words.

    The tokenizer splits a text into words before it merges bytes, so pieces cut between
    words have the tokens that they have in the text. Ids come as little-endian unsigned
    32-bit integers.
    """

    kept: dict[str, WordEncoder] = {}

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.merge = self.tokenizer.model.tokenize
        self.byte_level = type(self.tokenizer.pre_tokenizer) is ByteLevel and self.tokenizer.normalizer is None
        self.alone = Words(lambda word: self._word("", word))
        self.after_space = Words(lambda word: self._word(" ", word))
        self.newline = self.encode("\n")

    @classmethod
    def of(cls, model: str) -> WordEncoder:
        """One encoder for each process and model, so that tasks share what it remembers."""
        if model not in cls.kept:
            cls.kept[model] = cls(model)
        return cls.kept[model]

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, lead: str, word: str) -> bytes | None:
        """Ids of a word; None if it is next to more white space, where no cut is."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        letters = word.rstrip(MARKS)
        if not (self.byte_level and letters.isalpha()):
            return self.encode(lead + word)
        # letters are one pre-token, which the model takes as it is, and the marks after them another
        spelled = letters if letters.isascii() else "".join(map(SPELLED.__getitem__, letters))
        ids = packed([piece.id for piece in self.merge(SPELLED[lead] + spelled)])
        return ids if len(letters) == len(word) else ids + self.alone[word[len(letters) :]]

    def ids(self, text: str) -> bytes:
        """Ids of a whole text."""
        alone, after_space, out = self.alone, self.after_space, []
        try:
            for line in text.split("\n"):
                first, *words = line.split(" ")
                # line feeds side by side have ids of their own
                out += (self.newline, alone[first] if first else b"" if words else None)
                out += map(after_space.__getitem__, words)
            return b"".join(out[1:])
        except TypeError:  # white space beside white space: no word there has ids of its own
            return b"".join((after_space[p[1:]] if p[0] == " " else None) or self.encode(p) for p in CUT.split(text) if p)
