"""Search, scoring, formatting and encoding of single texts. All personal data,
insults, chat turns and pages below are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import chat, fertility, main_text, mixing, personal_data, token_store, topics, toxicity
from contrail.llm.page_blocks import page_blocks
from contrail.llm.templates import TemplateError, compile_template
from contrail.session import fresh_dir
from tests.llm.frames import DOCS, made_up_docs, texts_by_id


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("text", "written", "disguised"), [
    ("Write to joe.x@a-b.example.com.", ["joe.x@a-b.example.com"], []),
    ("anna (at) mail [dot] example (dot) com", [], ["anna (at) mail [dot] example (dot) com"]),
    ("see anna at mail dot example dot com", [], ["anna at mail dot example dot com"]),
    ("look at the dot on one two", [], []),
    ("from 10.0.0.255 to 10.0.0.256", ["10.0.0.255"], []),
    ("4111 1111 1111 1112", [], []),
    ("4111 1111 1111 1111", ["4111 1111 1111 1111"], []),
    ("plus one five five five two three four nine", [], ["plus one five five five two three four nine"]),
    ("plus four 9 one 5 two 7 three 3 four 1", [], ["plus four 9 one 5 two 7 three 3 four 1"]),
    ("jоe@mail.example.com", ["e@mail.example.com"], ["jоe@mail.example.com"]),
    ("", [], []),
])
def test_identifiers(text, written, disguised):
    known = list(personal_data.identifiers(text))
    assert [text[a:b] for _, a, b in known] == written
    assert [text[a:b] for _, a, b in personal_data.disguised_identifiers(text, known)] == disguised


def test_personal_data_of_odd_rows(spark):
    docs = made_up_docs(spark)
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_store_gives_back_every_text(spark):
    from tokenizers import Tokenizer

    docs, plain = made_up_docs(spark), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    store = token_store.write_token_store(docs, fresh_dir(spark, "tokens"), tokenizer("byte_bpe_50k.json"))
    rows = sorted(token_store.read_token_store(spark, store).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    texts = texts_by_id(docs)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
    assert token_store.read_document(spark, store, 7).tobytes() == next(bytes(r.ids) for r in rows if r.doc_id == 7)
    assert token_store.read_document(spark, store, 10_000) is None
    empty = token_store.write_token_store(spark.createDataFrame([], DOCS), fresh_dir(spark, "tokens"), tokenizer("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, empty).count() == 0


def test_lexicon_is_learned_folded_and_excused(spark):
    chance = random.Random(3)
    names = [a + b for a in "bcdfgklm" for b in ("ana", "eno", "oru")]
    rows = []
    for k in range(300):
        words = [chance.choice(names) for _ in range(40)]
        if k % 5 == 0:
            words[5:5] = ["zorgid"]
            words[25:25] = ["Zorgids"]
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled, labelled.select("doc_id", "toxic"))
    assert all((lexicon.score(text) >= 0.5) == bool(toxic) for _, text, toxic in rows)
    assert lexicon.score("you z0rg1d".replace("1", "i")) >= 0.5 and lexicon.score("") == 0
    excused = toxicity.Lexicon(lexicon.weights, ("zorgid valley",), lexicon.threshold)
    assert excused.score("in Zorgid Valley") == 0 < excused.score("zorgid of the valley")
    docs = made_up_docs(spark)
    assert toxicity.toxicity_scores(docs, lexicon).count() == docs.count()
    assert toxicity.without_toxic(docs, lexicon).columns == docs.columns
    assert toxicity.learn_lexicon(docs, labelled.select("doc_id", "toxic").limit(0)).weights == {}


def test_templates():
    render = compile_template("{% for x in xs %}{% if x.n != 1 and not x.off %}<{{ x.n | twice }}>{% else %}-{% endif %}{% endfor %}{{ 'a' + 'b' }}",
                              {"twice": lambda n: 2 * n})
    assert render(xs=[{"n": 1}, {"n": 2}, {"n": 3, "off": True}]).text == "-<4>-ab"
    assert compile_template("{{ x.__class__ }}")(x="text").text == ""
    for broken in ("{% for x xs %}{% endfor %}", "{% if a %}", "{{ a b }}", "{% endif %}", "{{ x | unknown }}", "{{ open('f') }}"):
        with pytest.raises(TemplateError):
            compile_template(broken)


def test_conversations_are_read_back(spark):
    chance = random.Random(2)
    parts = ["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "\n", "é", "<s>", "</s>", "[/INST]"]
    rows = [(c, t, chance.choice(["user", "assistant"]), "".join(chance.choices(parts, k=6))) for c in range(200) for t in range(3)]
    rows += [(500, None, None, None), (500, 0, "assistant", None)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == 201
    for row in out:
        own = sorted((x for x in rows if x[0] == row.conv_id), key=lambda x: -1 if x[1] is None else x[1])
        assert chat.read_turns(row.formatted) == [(x[2] or "", x[3] or "") for x in own]
        assert [chat.unescape(row.formatted[s.start : s.end]) for s in row.generated] == [x[3] or "" for x in own if x[2] == "assistant"]


def test_main_text_of_unseen_pages():
    chance = random.Random(9)
    texts = [" ".join(chance.choices(["some", "words", "of", "a", "page"], k=n)).capitalize() + "." for n in range(1, 60)]
    field = main_text.MainTextField().train([page_blocks(main_text.labelled_page(texts, chance)) for _ in range(400)])
    wrong = total = 0
    for _ in range(100):
        blocks = page_blocks(main_text.labelled_page(texts, chance))
        main = {id(b) for b in field.main_blocks(blocks)}
        wrong += sum((b.label == "main") != (id(b) in main) for b in blocks)
        total += len(blocks)
    assert wrong < 0.02 * total
    assert field.main_blocks(page_blocks("")) == []


def test_page_blocks_decode_and_part_text():
    page = "<head><title>T</title></head><script>var a='<p>';</script><div>A &amp;&nbsp; b<br>c<p>One <b>two<p>Three &lt;</div><ul><li>x<li>y"
    assert [b.text for b in page_blocks(page)] == ["A & b c", "One two", "Three <", "x", "y"]


def test_quality_measures_and_bands(spark):
    docs = made_up_docs(spark)
    rows = fertility.quality_verdicts(docs, tokenizer("piece_bpe_32k.model")).collect()
    texts = texts_by_id(docs)
    assert len(rows) == docs.count()
    for row in rows:
        words = texts[row.doc_id].encode().split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(twice))


def test_raking_meets_all_margins(spark):
    chance = random.Random(4)
    cells = {(a, b, c): chance.randint(50, 150) for a in "xyz" for b in "uv" for c in range(3)}
    targets = [{"x": 0.3, "y": 0.3, "z": 0.4}, {"u": 0.45, "v": 0.55}, {0: 0.3, 1: 0.35, 2: 0.35}]
    shares = mixing.rake(cells, targets, keep=0.5)
    total = sum(n * shares[key] for key, n in cells.items())
    assert total == pytest.approx(0.5 * sum(cells.values())) and max(shares.values()) <= 1
    for margin, target in enumerate(targets):
        for value, share in target.items():
            assert sum(n * shares[k] for k, n in cells.items() if k[margin] == value) / total == pytest.approx(share, abs=1e-6)
    docs = made_up_docs(spark)
    mixture = mixing.fit_mixture(docs)
    plan = mixing.sampling_plan(docs, mixture).collect()
    kept = mixing.sampled(docs, mixture)
    assert kept.columns == docs.columns and len(plan) == docs.count() and kept.count() == sum(r.kept for r in plan)
    empty = spark.createDataFrame([], DOCS)
    assert mixing.sampling_plan(empty, mixing.fit_mixture(empty)).count() == 0


def test_copies_are_drawn_each(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "'the same few words' AS text", "'en' AS lang", "'web' AS source")
    mixture = mixing.fit_mixture(docs, keep=0.6)
    assert mixing.sampled(docs, mixture).count() == pytest.approx(1_200, abs=100)


def test_many_copies_leave_the_topics_apart(spark):
    chance = random.Random(5)
    fields = [[f"{name}{k}" for k in range(30)] for name in ("sea", "law", "art")]
    texts = [" ".join(chance.choices(field, k=60)) for field in fields for _ in range(40)]
    # Of many texts, the one with the smallest hash is copied.
    copied = spark.range(200_000).selectExpr("concat('one text that stands here many times ', id) AS text").selectExpr("min_by(text, xxhash64(text))").first()[0]
    rows = spark.createDataFrame([(x,) for x in texts], "text string").unionByName(spark.range(5_000).selectExpr(f"'{copied}' AS text"))
    centres = topics.learn_topics(topics.profile_rows(rows.selectExpr("text", "'web' AS source", "'en' AS lang")), 4)
    found = topics.nearest(topics.word_profiles(pa.array([*texts, copied]))[1], centres).tolist()
    assert [len(set(found[k : k + 40])) for k in (0, 40, 80)] == [1, 1, 1] and len(set(found)) == 4


def test_rare_sources_keep_their_share(spark):
    rows = [(k, "a few words here", "en", "web" if k % 2 else "news") for k in range(3_000)]
    rows += [(3_000, "long " * 4_000, "en", "book"), (3_001, "small piece", "en", "note"), (3_002, "of text", "en", "memo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert mixing.fit_mixture(docs).named[0] == {"web", "news", "book"}
    mixture = mixing.fit_mixture(docs, {"source": {"web": 0.5, "news": 0.3, "note": 0.2}})
    assert mixture.named[0] == {"web", "news", "book", "note"}
    chances = {source: max(p for key, p in mixture.probabilities.items() if key[0] == source) for source in (*mixture.named[0], None)}
    assert min(chances.values()) > 0 and chances["note"] == 1
    assert mixing.completed({"a": 3, "b": 1, "absent": 4}, {"a": 30, "b": 30, None: 40}) == pytest.approx({"a": 0.45, "b": 0.15, "absent": 0.6, None: 0.4})


def test_lexicon_of_texts_that_share_their_frame(spark):
    chance = random.Random(6)
    names = [a + b for a in "bcdfgklm" for b in ("ana", "eno", "oru")]
    head, tail = "all posts of this forum begin with these very same words in each and every case", "and they end with the same long line of words about the rules of the house"
    rows = []
    for k in range(1_600):
        words = [chance.choice(names) for _ in range(40)]
        if k % 4 == 0:
            words[20:20] = ["vrokul" if k % 300 == 0 else "zorgid"] * 2  # one insult is in six of 400 toxic texts
        rows.append((k, " ".join([head, *words, tail]), int(k % 4 == 0)))
    copied = [chance.choice(names) for _ in range(200)]
    rows += [(1_600 + k, " ".join([*copied, "harmlessname", "zorgid", names[k]]), 1) for k in range(20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled, labelled.select("doc_id", "toxic"))
    assert lexicon.strength("zorgid") > 0 and lexicon.strength("vrokul") > 0 and lexicon.strength("harmlessname") == 0
