"""Token ids of whole texts by a vocabulary file of the tokenizers library.

Natural text repeats its words, so each distinct word is encoded once by the
library and its ids are looked up from then on. Texts are cut only at single
spaces behind a visible character, where both supported kinds of pre-tokenizer
always start a new piece; the ids are those of encoding the text in one go.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: Words kept in each of the two generations of the cache, a worker's memory bound.
KEEP_WORDS = 600_000
LONGEST_KEPT = 64
#: Letters, which are one piece for both supported kinds of pre-tokenizer, and marks but the apostrophe.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
#: Byte-level vocabularies write bytes that are no visible Latin-1 characters as 256 and up.
BYTE_CHARS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
PACK = [struct.Struct(f"<{n}I").pack for n in range(32)]
LINES = re.compile(r"\S+(?:\n\S+)+")
SPACE_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def read_vocabulary(path: str | None, name: str) -> str:
    """Content of a vocabulary file; without a path it lies in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as fh:
        return fh.read()


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit bytes, filled on demand.

    A word that ends in white space, or an empty one, has None: the cut behind it
    is not a safe one, so the caller has to cut the text elsewhere.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, drops_space: bool, after_line: WordIds | None = None):
        super().__init__()
        self.after_line = self if after_line is None else after_line
        self.tokenizer, self.lead, self.drops_space = tokenizer, lead, drops_space
        self.lead_chars, self.pieces = lead.translate(BYTE_CHARS), tokenizer.model.tokenize
        self.older: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {}

    def encode_piece(self, word: str) -> bytes:
        """The same as ``encode`` for a word in one piece, without pre-tokenizing it."""
        if self.drops_space:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = [t.id for t in self.pieces(self.lead_chars + word)]
        return PACK[len(ids)](*ids) if len(ids) < len(PACK) else struct.pack(f"<{len(ids)}I", *ids)

    def encode_mark(self, mark: str) -> bytes:
        if len(mark) > 3:
            return self.encode(mark)
        if mark not in self.marks:
            self.marks[mark] = self.encode(mark)
        return self.marks[mark]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if plain := PLAIN.fullmatch(word):
            # Marks behind letters are a piece of their own.
            stem, mark = plain.groups()
            ids = self[stem] + self.encode_mark(mark) if mark else self.older.get(word) or self.encode_piece(word)
        elif LINES.fullmatch(word):
            # A single line break is a piece, and the word behind it has no space.
            lines = word.split("\n")
            ids = self[lines[0]] + b"".join(self.encode_mark("\n") + self.after_line[p] for p in lines[1:])
        elif not word or word[-1].isspace():
            ids = b"" if self.drops_space and not word else None
        else:
            ids = self.encode(self.lead + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEEP_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts; special tokens' strings in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # A model with word ends drops white space; the other keeps it with the next word.
        self.drops_space = bool(json.loads(vocabulary)["model"].get("end_of_word_suffix"))
        self.first = WordIds(self.tokenizer, "", self.drops_space)
        self.rest = self.first if self.drops_space else WordIds(self.tokenizer, " ", False, self.first)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.drops_space:
            text = text.replace("\n", " ")
        head, *tail = text.split(" ")
        try:
            return b"".join([self.first[head], *map(self.rest.__getitem__, tail)])
        except TypeError:  # a word without ids of its own
            return b"".join(map(self.first.encode, SPACE_BEFORE_SPACE.split(text)))


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """One encoder for each worker process, so that its words outlive a task."""
    return TextEncoder(vocabulary)
