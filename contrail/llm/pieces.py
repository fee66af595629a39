"""Texts encoded with a SentencePiece BPE vocabulary, by a table of prefixes.

BPE merges depend on all characters around them, yet its result has a simple
shape: a row of pieces is the encoding of its text if every two neighbours
are, and each prefix of a text has exactly one last piece. So a text is
encoded in one pass. An automaton names the pieces that end at each character;
the one that goes with the last piece of what stands before it is the prefix's
last piece. The encoding is then read backwards from the end of the table.
"""

from __future__ import annotations

import re
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SPACE = "▁"
#: Words, and pairs of pieces, remembered by a worker process: about 150 MB in all.
_REMEMBERED = 600_000
#: Longer words are rarely seen twice.
_LONGEST = 40
#: Rows turned into Python lists at a time.
_ROWS = 200
#: The score of a merge that the vocabulary doesn't have.
_NEVER = -float("inf")


class PieceEncoder:
    """Encodes texts as a SentencePiece BPE model does, without sampling.

    Characters that no piece has become byte pieces, or the unknown piece if
    the model has none."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.plain = {model.id_to_piece(k): k for k in ids
                      if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))}
        self.scores = {piece: model.get_score(k) for piece, k in self.plain.items()}
        self.bytes = {int(model.id_to_piece(k)[3:5], 16): k for k in ids if model.is_byte(k)}
        self.inside = {piece[k : k + 2] for piece in self.plain for k in range(len(piece) - 1)}
        self.automaton = ahocorasick.Automaton()
        for piece in {*self.plain, *chain.from_iterable(self.plain)}:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Some characters stand in no longer piece, and no piece goes on with a
        # space after another character, so words can be encoded apart.
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if not any(c in pair for pair in self.inside))
        apart = not any(pair[1] == _SPACE != pair[0] for pair in self.inside)
        self.units = re.compile(f"{_SPACE}*[^{_SPACE}{alone}]+|{_SPACE}+|[{alone}]" if apart and alone else r"(?s:.+)")
        known = "".join(re.escape(c) for c in {*chain.from_iterable(self.plain)} if c.isalpha())
        self.letters = re.compile(f"{_SPACE}?[{known}]+" if known else r"(?!)")
        self.words: dict[str, tuple[int, ...]] = {}
        self.histories = cache(self._histories)
        self.compatible = lru_cache(_REMEMBERED)(self._compatible)

    def _histories(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How a piece comes about by merging neighbours, best score first and
        then leftmost: before each merge, its score and the part that then is
        the first, and the same with the last part."""
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, _NEVER), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == _NEVER:
                break  # a piece that its own text doesn't give
            first.append((score, parts[0]))
            last.append((score, parts[-1]))
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        end = _NEVER if len(parts) == 1 else float("inf")
        return [*first, (end, parts[0])], [*last, (end, parts[-1])]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is encoded:
        at no time is a merge across the border the best one."""
        ends, starts = self.histories(left)[1], self.histories(right)[0]
        i = j = 0
        while True:
            (left_score, end), (right_score, start) = ends[i], starts[j]
            if left_score > 0 or right_score > 0:
                return False
            across = self.scores.get(end + start, _NEVER)
            if across > left_score and across >= right_score and across != _NEVER:
                return False
            if left_score == right_score == _NEVER:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def prefix_table(self, text: str) -> list[str]:
        """The last piece of the prefix that ends with each character."""
        last, compatible, done = [""] * len(text), self.compatible, -1
        for end, piece in self.automaton.iter(text):  # at each character the longest piece first
            if end != done:
                before = end - len(piece)
                if before < 0 or compatible(last[before], piece):
                    last[end] = piece
                    done = end
        return last

    def _ids(self, piece: str) -> tuple[int, ...]:
        if piece in self.plain:
            return (self.plain[piece],)
        return tuple(self.bytes[b] for b in piece.encode()) if self.bytes else (self.model.unk_id(),)

    def _part(self, text: str) -> tuple[int, ...]:
        """The ids of characters that all may stand side by side in pieces."""
        if text in self.words:
            return self.words[text]
        if len(text) == 1:
            ids = self._ids(text)
        else:
            last, end, found = self.prefix_table(text), len(text) - 1, []
            while end >= 0:
                found.append(self._ids(last[end]))
                end -= len(last[end])
            ids = tuple(chain.from_iterable(reversed(found)))
        if len(text) <= _LONGEST:
            self.words[text] = ids
        return ids

    def _word(self, word: str) -> tuple[int, ...]:
        """The ids of a word, cut after its first letters where no piece holds
        both neighbours."""
        letters = self.letters.match(word)
        first = letters.end() if letters else 1
        cuts = [0, *[k for k in range(first, len(word)) if word[k - 1 : k + 1] not in self.inside], len(word)]
        if len(cuts) == 2:
            return self._part(word)
        ids = tuple(chain.from_iterable([self._part(word[a:b]) for a, b in zip(cuts, cuts[1:])]))
        if len(word) <= _LONGEST:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text, without begin or end ids."""
        if len(self.words) > _REMEMBERED:
            self.words.clear()
        known, out = self.words, []
        for word in self.units.findall(self.model.normalize(text)):
            out += known.get(word) or self._word(word)
        return out


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per worker process."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids of every row of docs (doc_id, text): the whole text's ids
    with the end id after them. A null text is empty and an empty one has the
    end id only; repeated rows are encoded each; other columns are ignored.
    Tasks read the model from model_file, a path that all machines share."""

    def encoded(batches):
        encoder = piece_encoder(model_file)
        end = encoder.model.eos_id()
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                ids = [np.array([*encoder.encode(text), end] if text else [end], np.int32) for text in part.column(1).to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "ids": lists})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """encode_documents' rows with the text that the model reads from the ids:
    the original, but for the model's own sign for a space, which comes back
    as one. Null ids give an empty text."""

    def decoded(batches):
        decode = piece_encoder(model_file).model.decode
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                # Numbers of one flat array become Python ints far faster than those of nested lists.
                texts = [decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
