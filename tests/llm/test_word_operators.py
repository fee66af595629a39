"""Operators on word windows and shingles against brute force."""

import itertools
import re

import corpus_pipeline
from contrail.llm import decontamination, near_duplicates, repeats
from tests.llm.frames import DOCS, made_up_docs, texts_by_id

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_are_those_of_all_pairs(spark):
    docs = made_up_docs(spark)
    sets = {}
    for k, text in texts_by_id(docs).items():
        words = SPACED.findall(text.lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    expected = {(k, len(sets[k]), root[k]) for k in sets}
    for block_rows in (2_000, 2):  # families in one task, and in blocks that meet in pairs
        found = near_duplicates.near_duplicate_components(docs, block_rows=block_rows).collect()
        assert len(found) == docs.count() and {tuple(row) for row in found} == expected
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == {k for k in root if root[k] == k}


def test_corpus_keeps_no_texts_four_fifths_alike(spark):
    words = [f"w{k}" for k in range(104)]
    near = [*words[:50], "x", *words[51:80], "y", *words[81:]]  # 90 of 110 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_repeated_passages_are_removed(spark):
    docs = made_up_docs(spark)
    words = {k: SPACED.findall(text) for k, text in texts_by_id(docs).items()}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for row in repeats.without_repeats(docs).collect():
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < row.doc_id for j in range(13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_benchmark_windows_are_found(spark):
    docs = made_up_docs(spark)
    texts = texts_by_id(docs)
    items = [(1, texts[1]), (2, " ".join(texts[7].split()[-20:])), (3, "Ba, CEN"), (4, None), (5, "..."), (6, texts[1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for name, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(name))
    expected = {}
    for k, text in texts.items():
        own, hit, names = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i : i + size])):
                    names |= found
                    hit |= set(range(i, i + size))
        expected[k] = len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own)
    found = decontamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    in_parts = decontamination.benchmark_spans(docs, benchmark, part_bytes=200).collect()
    assert {r.doc_id: r["items"] for r in in_parts} == {k: x[2] for k, x in expected.items()}
    left = decontamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {k for k, x in expected.items() if not x[3]}


def test_short_benchmark_passages_are_cut_out(spark):
    own = [f"own{k}" for k in range(1_000)]
    one, two = ([f"{name}{k}" for k in range(20)] for name in ("one", "two"))
    texts = [" ".join([*own[:500], "(É)", *one, "(ü)", *own[500:]]),
             " ".join([*own[:500], *one[:10], *two, *one[10:], *own[500:]]),  # the second passage parts the first
             " ".join([*own[:50], *one]), "Nothing, at all.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "doc_id AS spans")
    benchmark = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two))], "item_id long, text string")
    left = decontamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text and r.text.split() for r in left.collect()} == {
        0: [*own[:500], "(É)", "(ü)", *own[500:]], 1: own, 3: ["Nothing,", "at", "all."], 4: None}


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
    assert decontamination.contamination(docs, benchmark).count() == 0
    assert decontamination.contamination(made_up_docs(spark), benchmark).where("contaminated").count() == 0
