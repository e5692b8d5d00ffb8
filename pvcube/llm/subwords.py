"""Subword ids of whole texts, with the ids of repeated words looked up instead of encoded again.

A tokenizer of the ``tokenizers`` library splits a text into pieces that never
reach from a word into the space behind it.  So a text's ids are those of its
space-separated units, one after the other, and a unit is encoded only once
while a Python worker remembers it.  Only runs of several spaces can form a
piece of their own; texts that have them are encoded whole where spaces matter.

Most new units are words of letters alone.  Such a word is one piece, so it goes
straight to the vocabulary's merges, which takes a fraction of the time that the
search for pieces and their places in the text takes.
"""

from __future__ import annotations

import codecs
import functools
import struct
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: Units remembered per worker; at half of it, those not met since the last time are forgotten.
REMEMBERED = 350_000
MARKS = ".,;:!?*#$%&"
_UNPRINTED = [*range(33), *range(127, 161), 173]
#: The characters that stand for the bytes 0 to 255 of a text in byte-level vocabularies.
BYTE_SIGNS = "".join(chr(256 + _UNPRINTED.index(byte) if byte in _UNPRINTED else byte) for byte in range(256))


class SubwordEncoder(dict):
    """Maps a unit (a word with the space before it) to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.spaced = self.encode_whole(" a") != self.encode_whole("a")
        self.merge, self.normalizer = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("AZ") == "az"
        # Vocabularies that treat words in another way get every unit whole.
        words = ["house", "House", "Été", "straße", "ЖУК"] + [" año", " Año"] * self.spaced
        self.direct = all(self.encode_letters(word) == self.encode_whole(word) for word in words)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_letters(self, word: str) -> bytes:
        """Ids of a word of letters alone, perhaps with a space before it."""
        if self.normalizer:
            if self.lowers and word.isascii():
                word = word.lower()
            elif not (self.lowers and word.islower() and unicodedata.is_normalized("NFC", word)):
                word = self.normalizer.normalize_str(word)
            if not word.isalpha():
                return self.encode_whole(word)
        ids = [token.id for token in self.merge(codecs.charmap_decode(word.encode(), "strict", BYTE_SIGNS)[0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, unit: str) -> bytes:
        if unit in self.earlier:
            self[unit] = ids = self.earlier.pop(unit)
            return ids
        if self.direct and (unit[1:] if unit[:1] == " " else unit).isalpha():
            self[unit] = ids = self.encode_letters(unit)
            return ids
        line, _, rest = unit.partition("\n")
        if rest and line and not (line[-1].isspace() or rest[0].isspace()):
            # A single line end between words is a piece of its own, or none.  Such pairs are too rare to remember.
            return self[line] + self["\n"] + self[rest]
        stem = unit.rstrip(MARKS)
        if len(stem) < len(unit) and stem[-1:].lower().isalpha():
            # Letters and the marks behind them are separate pieces, unless lower-casing adds an accent as in a dotted capital I.
            new, ids = stem not in self and stem not in self.earlier, self[stem] + self[unit[len(stem):]]
            if new:
                # Most words are met once, and take one place then instead of two.
                return ids
        else:
            ids = self.encode_whole(unit)
        self[unit] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > REMEMBERED // 2:
            self.earlier = dict(self)
            self.clear()
        if not self.spaced:
            return b"".join(map(self.__getitem__, text.split(" ")))
        if "  " in text:
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + unit] for unit in rest])


@functools.cache
def encoder(path: str) -> SubwordEncoder:
    """The encoder of a vocabulary file, kept for all tasks of a Python worker."""
    return SubwordEncoder(path)
