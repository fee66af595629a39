"""Long and broken texts: searched whole, in time that grows with their length,
and with the results of the plain patterns. All texts are made up for the tests."""

import random
import re
import time

import pytest

from contrail.llm import main_text
from contrail.llm.page_blocks import page_blocks
from contrail.llm.personal_data import disguised_identifiers, identifiers
from contrail.llm.tables import hashed_sample

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plainly_found(text):
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in match[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *match.span()


def test_identifiers_equal_the_plain_patterns():
    chance = random.Random(3)
    parts = ["a", "b-c", "_", "%", "+", "@", "@", ".", ".", " ", "1", "25", "256", "4111 1111 1111 1111", "0000", "(", "é", "\n", "-"]
    found = 0
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 25)))
        expected = list(plainly_found(text))
        assert list(identifiers(text)) == expected, text
        found += len(expected)
    assert found > 1_000


@pytest.mark.parametrize("text", [
    "a" * 1_000_000 + " @", "1" * 1_000_000 + " .", "0" * 1_000_000 + ".1.1.1", " " * 1_000_000 + "(at) one two @", "a@b.cd " * 100_000 + "one two",
    "a@" * 500_000, "1.1." * 250_000, "+1(" * 300_000, "one two" + " \n" * 500_000,
])
def test_time_grows_with_the_length(text):
    begin = time.process_time()
    list(disguised_identifiers(text, list(identifiers(text))))
    assert time.process_time() - begin < 10  # seconds; hours where every character starts a new search


@pytest.mark.parametrize("html", ["<i>" * 50_000 + "</b>" * 50_000 + "x", "<div>x" * 50_000, "<p><i>x" * 50_000, "<a href='#'>x" * 50_000])
def test_unclosed_tags(html):
    begin = time.process_time()
    assert "".join("".join(b.text for b in page_blocks(html)).split()) == "x" * html.count("x")
    assert time.process_time() - begin < 10


def test_formulas_stay_in_their_sentence():
    page = "<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be <object>one</object>.</p>"
    assert [b.text for b in page_blocks(page)] == ["Let x be one."]


def test_main_text_of_odd_pages(spark):
    schema = "page_id long, url string, html string, text string, kept boolean"
    article = "<nav><a href='#'>Home</a></nav><article><h1>Title</h1><p>Some words of a page.</p></article>"
    rows = [(1, "u", None, None, None), (2, None, "", "t", True), (None, "u", "<", "t", True), (3, "u", article, "t", True), (3, "u", article, "t", True)]
    pages = spark.createDataFrame(rows, schema)
    found = main_text.extract_main_text(pages, main_text.learn_main_text(pages, training_pages=300))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", ""), (2, None, ""), (None, "u", found.where("page_id IS NULL").first().text)] + 2 * [(3, "u", "Title\n\nSome words of a page.")], key=str)
    empty = spark.createDataFrame([], schema)
    assert main_text.extract_main_text(empty, main_text.learn_main_text(empty, training_pages=5)).count() == 0


def test_sample_holds_each_text_once(spark):
    texts = spark.createDataFrame([(x,) for x in ["a", "b", "a", None, "c"] * 30], "text string")
    assert sorted(hashed_sample(texts, "text", 10)) == ["a", "b", "c"]
    assert hashed_sample(texts, "text", 2) == hashed_sample(texts.repartition(7), "text", 2)
