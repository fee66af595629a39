"""Whole texts encoded with a public byte-level BPE tokenizer.

A byte-level BPE splits a text before it merges, and a space that follows a
non-space always starts a new part. So a text may be cut there and each
distinct word encoded once: the ids are those of the whole text, for a
fraction of the merges.
"""

from __future__ import annotations

import string
import struct
from functools import cache
from itertools import islice

import numpy as np

#: Distinct words remembered by a worker process; about 55 MB.
_REMEMBERED = 250_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(0x100 + k) for k, b in enumerate(hidden)}


_LETTERS = _byte_letters()
_MARKS = string.punctuation.replace("'", "")


class _Words(dict):
    """The ids of " word" for every word asked for, or None where a word can't
    be encoded apart from what follows it."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.packed = [struct.pack("<I", k) for k in range(tokenizer.get_vocab_size())]
        self.tokens = tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes | None:
        if "\n" in word:
            return self._lines(word)
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and (letters.isascii() or max(letters) < "ɐ"):  # one part of letters, then one of marks or none
            if marks := word[len(letters) :]:
                ids = self[letters] + self._part(marks)
            else:
                ids = self._merged(f" {letters}")
        elif not word or word[-1].isspace():
            ids = None
        else:
            ids = encoded(self.tokenizer, [f" {word}"])[0]
        self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        """The ids of letters that are one part, after a space or not."""
        if letters.isascii():
            shown = letters.replace(" ", _LETTERS[0x20])
        else:
            shown = letters.encode().decode("latin-1").translate(_LETTERS)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.tokens(shown)])

    def _part(self, part: str) -> bytes:
        """The ids of what stands without a space before it."""
        if part not in self.parts:
            letters = part.rstrip(_MARKS)
            if letters.isalpha() and (letters.isascii() or max(letters) < "ɐ"):
                self.parts[part] = self._merged(letters) + (self._part(part[len(letters) :]) if letters != part else b"")
            else:
                self.parts[part] = encoded(self.tokenizer, [part])[0]
        return self.parts[part]

    def _lines(self, word: str) -> bytes | None:
        """The ids of words that only line ends part. A line end between other
        characters is a part of its own; one beside white space isn't. The
        whole is not remembered, since its like is seldom seen again."""
        lines = word.split("\n")
        if any(not line or line[0].isspace() or line[-1].isspace() for line in lines):
            return None
        return self[lines[0]] + b"".join([self._part("\n") + self._part(line) for line in lines[1:]])


def encoded(tokenizer, texts: list[str]) -> list[bytes]:
    """The texts' ids as little-endian unsigned 32-bit integers."""
    return [np.array(x.ids, dtype="<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit id arrays, as the
    tokenizer does by default: the string of a special token gives its id."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) + len(self.words.parts) > _REMEMBERED:
            self.words.clear()
            self.words.parts.clear()
        firsts = [text.partition(" ")[0] for text in texts]
        out = []
        for text, first, head in zip(texts, firsts, encoded(self.tokenizer, firsts), strict=True):
            try:
                if first[-1:].isspace() or any(token in text for token in self.special):
                    raise TypeError
                out.append(head + b"".join(map(self.words.__getitem__, islice(text.split(" "), 1, None))))
            except TypeError:  # white space in a row and special tokens belong together
                out.append(encoded(self.tokenizer, [text])[0])
        return out


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return TextEncoder(path)
