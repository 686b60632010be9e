"""Encode whole texts with a byte-level BPE tokenizer, quickly, on texts whose words repeat.

Such a tokenizer splits a text into words before it looks for tokens, and always
splits before a blank that follows something else. So a text's token IDs are those of
its blank-separated pieces, one after another, and pieces seen before need no second
encoding. Two kinds of splitting are supported, told apart by the tokenizer's own
settings: blanks begin the next word, or blanks are dropped.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

#: Pieces that a worker remembers; beyond that it starts afresh.
REMEMBERED = 700_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
WORD_AND_MARKS = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")
_LINES = re.compile(r"(.*[^\s])\n([^\s'].*)", re.DOTALL)
_BROKEN = re.compile(r"\s (?:\s|$)")

#: The visible character that stands for each byte in the vocabularies of byte-level tokenizers.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHOWN = {b: b for b in _VISIBLE} | {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_STANDS_FOR = {chr(shown): b for b, shown in _SHOWN.items()}


def entry_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for; a control token's name stands for itself."""
    if all(c in _STANDS_FOR for c in entry):
        return bytes(map(_STANDS_FOR.__getitem__, entry))
    return entry.encode()


def tokenizer_json(path: str) -> str:
    """The settings of the tokenizer in ``path``, to be handed to ``Encoder``."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Maps pieces of text to their token IDs as bytes, four for each ID, low byte first.

    A control token's name in a text gives that token, as it does in the tokenizer's own
    call, or is read as ordinary text if ``literal``.
    """

    def __init__(self, settings: str, literal: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = literal
        self.controls = [] if literal else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.keeps_blanks = self.tokenizer.normalizer is None
        self.blank = " " if self.keeps_blanks else ""

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Encode a piece as it stands after a blank."""
        if simple := WORD_AND_MARKS.fullmatch(piece):
            word, marks = simple.groups()
            ids = self[word] + self.marks(marks) if marks else self.word(self.blank + word)
        elif self.keeps_blanks and (lines := _LINES.fullmatch(piece)):
            return self[lines[1]] + self.marks("\n") + self.first(lines[2])
        elif not self.keeps_blanks and "\n" in piece:
            return b"".join(map(self.__getitem__, piece.split("\n")))
        else:
            ids = self.whole(self.blank + piece)
        self[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Encode letters, perhaps after a blank, which the tokenizer never splits."""
        shown = (word if self.keeps_blanks else word.lower()).encode().decode("latin-1").translate(_SHOWN)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def marks(self, marks: str) -> bytes:
        """Encode punctuation that follows a word; kept under a key that no piece has."""
        key = " " + marks
        if key not in self:
            self[key] = self.whole(marks)
        return self[key]

    def first(self, piece: str) -> bytes:
        """Encode a piece as it stands at the beginning of a line; kept under a key that no piece has."""
        if not self.keeps_blanks:
            return self[piece]
        simple = WORD_AND_MARKS.fullmatch(piece)
        if not simple:
            return self.whole(piece)
        key = "  " + simple[1]
        if key not in self:
            self[key] = self.word(simple[1])
        return self[key] + (self.marks(simple[2]) if simple[2] else b"")

    def encode(self, text: str) -> bytes:
        """The text's token IDs, exactly as the tokenizer gives them for the whole text."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
        if any(name in text for name in self.controls):
            return self.whole(text)
        if self.keeps_blanks:
            if _BROKEN.search(text):  # longer runs of white space: split before words only
                first, *rest = re.split(r"(?<=\S) (?=\S)", text)
            else:
                first, *rest = text.split(" ")
            return self.first(first) + b"".join(map(self.__getitem__, rest))
        return b"".join(map(self.__getitem__, text.split(" ")))


@functools.lru_cache(maxsize=1)
def encoder(settings: str, literal: bool = False) -> Encoder:
    """The worker's encoder for these settings, with all it remembers."""
    return Encoder(settings, literal)
