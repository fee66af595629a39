"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from contrail.llm import spelling
from tests.llm.frames import made_up_docs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, c in enumerate(a) if c != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :] and len(a) == len(b))


def test_words_are_counted_in_whole_texts(spark):
    docs = made_up_docs(spark)
    texts = [r.text or "" for r in docs.collect()]
    expected = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text.replace("C", "c")))
    assert dict(map(tuple, spelling.count_words(docs).collect())) == expected


def test_forms_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", 0.02)  # so that grams of all lengths are in use
    chance = random.Random(5)
    words = {"".join(chance.choices("abé", k=chance.randint(4, 8))) for _ in range(700)}
    counts = {word: chance.choice([1, 2, 4, 5, 9, 40]) for word in words}
    long = {w: n for w, n in counts.items() if len(w) >= 5}
    near = {w: [x for x in long if one_edit(w, x)] for w in long}
    form = {w: min(near[w], key=lambda x: (-long[x], x), default=w) for w in long}
    form = {w: x if long[x] >= 2 * long[w] else None for w, x in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spark.createDataFrame([(w, n, w) for w, n in counts.items()], "word string, n long, form string")
    found = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {
        w: (long[w], len(near[w]), form[w], form[w] and long[form[w]], root(w)) for w in long}
    assert any(near.values()) and any(form.values())
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
