"""Passages that documents repeat from one another, by partitioned suffix trees.

The suffixes of all documents don't fit one tree. They are split by short
prefixes into groups small enough for a task, and each group's part of the
tree is built on its own, as deep as the shortest passage of interest: suffixes
that still share a node there repeat each other.

Neighbouring suffixes are kept together to save shuffling. Of the prefixes
that begin within a window, the one with the smallest hash names the window's
group; it stays the same for several windows in a row, which then travel as
one piece of text. Equal windows always have equal pieces at the same place,
so they meet in one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import Words, row_blocks, split_words

WINDOW_WORDS = 13
_PREFIX_WORDS = 3
#: Bytes of text in a group; its tree takes about thirty times as much memory.
_GROUP_BYTES = 12_000_000
_PIECES = "group int, ids binary, places binary, windows binary, words binary"


def _cut(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, prefix hash and content hash of each piece."""
    inside = np.flatnonzero(words.whole(WINDOW_WORDS))
    if not len(inside):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    prefixes = words.runs(hashes, _PREFIX_WORDS)
    choices = np.lib.stride_tricks.sliding_window_view(prefixes, WINDOW_WORDS - _PREFIX_WORDS + 1)
    anchors = choices.argmin(axis=1)[inside] + inside
    starts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1] + 1)]))
    counts = np.diff(np.concatenate([starts, [len(inside)]]))
    windows = words.runs(hashes, WINDOW_WORDS)[inside]
    return inside[starts], counts, prefixes[anchors[starts]], np.add.reduceat(windows, starts) * np.uint64(31) + windows[starts]


def _piece_text(words: Words, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes of the given pieces with one blank after each."""
    begin, end = words.starts[first], words.ends[first + counts + WINDOW_WORDS - 2]
    size = end - begin + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
    text = words.data[np.minimum(place, len(words.data) - 1)]
    text[np.cumsum(size) - 1] = 0x20
    return text


def _pieces(groups: int):
    def cut(batches):
        import zstandard

        compressor = zstandard.ZstdCompressor(level=3)
        echo = -1 - TaskContext.get().partitionId()
        for batch in batches:
            for low, high in row_blocks(batch.column(1)):
                words = split_words(batch.column(1).slice(low, high - low))
                first, counts, prefix, content = _cut(words, words.hashes())
                if not len(first):
                    continue
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                ids, places = batch.column(0).slice(low, high - low).to_numpy()[owner], first - words.bounds[owner]
                # Of equal pieces only those of the smallest id travel on; the others repeat it for certain.
                order = np.lexsort((ids, content))
                fresh = np.concatenate([[True], content[order[1:]] != content[order[:-1]]])
                smallest = ids[order[np.flatnonzero(fresh)]][np.cumsum(fresh) - 1]
                repeats = np.zeros(len(ids), dtype=bool)
                repeats[order] = ids[order] > smallest
                group = (prefix % np.uint64(groups)).astype(np.int64)
                group[repeats] = -1
                order = np.argsort(group, kind="stable")
                names, cuts = np.unique(group[order], return_index=True)
                for name, part in zip(names.tolist(), np.split(order, cuts[1:]), strict=True):
                    text = b"" if name < 0 else compressor.compress(_piece_text(words, first[part], counts[part]).tobytes())
                    yield pa.RecordBatch.from_pydict({
                        "group": pa.array([echo if name < 0 else name], pa.int32()),
                        "ids": [ids[part].astype(np.int64).tobytes()], "places": [places[part].astype(np.int32).tobytes()],
                        "windows": [counts[part].astype(np.int32).tobytes()], "words": pa.array([text], pa.binary())})

    return cut


def _nodes(hashes: np.ndarray) -> np.ndarray:
    """The node at depth WINDOW_WORDS of the suffix that starts at each word.

    The tree is built level by level: a node of double depth is a pair of
    nodes, and two nodes that overlap reach the depth in between."""
    names = np.unique(hashes, return_inverse=True)[1]
    depth = 1
    while depth < WINDOW_WORDS:
        step = min(depth, WINDOW_WORDS - depth)
        below = names[: len(names) - step] * np.int64(len(names) + 1) + names[step:]
        names = np.unique(below, return_inverse=True)[1]
        depth += step
    return names


def _repeated(table: pa.Table) -> pa.Table:
    import zstandard

    ids, places, windows = (np.concatenate([np.frombuffer(x, dtype=kind) for x in table.column(name).to_pylist()])
                            for name, kind in (("ids", np.int64), ("places", np.int32), ("windows", np.int32)))
    if table.column("group")[0].as_py() < 0:
        return _ranges(ids, places, places + windows + WINDOW_WORDS - 1)
    decompressor = zstandard.ZstdDecompressor()
    words = split_words(pa.array([b"".join(map(decompressor.decompress, table.column("words").to_pylist()))], pa.large_binary()))
    nodes = _nodes(words.hashes())
    sizes = windows + WINDOW_WORDS - 1
    piece = np.repeat(np.arange(len(ids)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    node = nodes[(np.cumsum(sizes) - sizes)[piece] + offset]
    smallest = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, node, ids[piece])
    found = np.flatnonzero(ids[piece] > smallest[node])
    start = places[piece[found]] + offset[found]
    return _ranges(ids[piece[found]], start, start + WINDOW_WORDS)


def _ranges(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Word ranges by document, joined where they overlap."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])
    at = np.flatnonzero(fresh)
    last = np.concatenate([at[1:], [len(ids)]]) - 1
    return pa.table({"doc_id": pa.array(ids[at], pa.int64()), "start": pa.array(starts[at], pa.int32()),
                     "end": pa.array(ends[last] if len(ids) else ends, pa.int32())})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges (doc_id, start, end) of docs (doc_id, text) that lie in runs
    of at least 13 words which also stand in a document with a smaller id.

    Words are what ASCII white space parts, compared as they are. Ranges of
    one document may overlap. Null texts and ids are left out; rows that
    repeat a doc_id count as one document. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, 3 * size // _GROUP_BYTES)  # pieces overlap: each word travels about three times
    return (docs.mapInArrow(_pieces(groups), _PIECES).groupBy("group")
            .applyInArrow(_repeated, "doc_id long, start int, end int"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept for every row of docs: its words
    outside repeated_passages, joined by blanks. Null and empty texts have no
    words; rows with a null doc_id are kept whole."""
    marks = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(marks, "doc_id", "left")

    def kept(batches):
        for batch in batches:
            for low, high in row_blocks(batch.column("text")):
                rows = batch.slice(low, high - low)
                counts, removed, texts = [], [], []
                for text, ranges in zip(rows.column("text").to_pylist(), rows.column("ranges").to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    gone = np.zeros(len(words), dtype=bool)
                    for x in ranges or ():
                        gone[x["start"] : x["end"]] = True
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join(words if not removed[-1] else [w for w, out in zip(words, gone.tolist(), strict=True) if not out]).decode())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.string())})

    return joined.mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept string")
