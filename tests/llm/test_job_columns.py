"""The columns of the text jobs, digests included, against plain Python."""

import hashlib
import os
import re
import zlib

import pytest

from contrail.llm import queries
from tests.llm.frames import DOCS, made_up_docs, texts_by_id

# All identifiers are made up for the test.
IDENTIFIERS = [
    "write to ann.b+c@mail-1.example.com, bob@host or x@a.b.c.d",
    "from 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 or 1.2.3",
    "card 4539 1488 0343 6467 or 4539-1488-0343-6468, 1234567812345670 99",
    "call +1 (555) 010-9999, +12 34 or é +49.30.1234567890123456 today",
    "ß +1 555 010 9999 10.1.1.1 a@b.c 4539148803436467",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = made_up_docs(spark)
    odd = [(100 + k, text, "en", "s1", True, 0) for k, text in enumerate([*IDENTIFIERS, "a\na\n\n a\na # $ <b>", "<|endoftext|> \x00 ▁x  y "])]
    docs.union(spark.createDataFrame(odd, DOCS)).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables):
    return texts_by_id(spark.read.parquet(f"{tables}/documents.parquet"))


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def test_personal_data_written_plainly(spark, tables, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    found = 0
    for row in queries.personal_data_spans(spark, tables).collect():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, texts[row.doc_id]) if valid(m)]
                 for kind, (rule, valid) in kinds.items()}
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values()))
        written = [span for kind in kinds for span in spans[kind]]
        assert row.base_sha256 == sha(",".join(written))
        assert set(written) <= set(row.spans.split(",")) | {""}
        found += len(written)
    assert found > 8


def test_repeats_digest(spark, tables, texts):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text) for k, text in texts.items()}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for row in queries.documents_without_repeats(spark, tables).collect():
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < row.doc_id for j in range(13)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), sha(kept))


def test_quality_counts_and_base_rules(spark, tables, texts):
    failed = 0
    for row in queries.document_quality(spark, tables).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        repeated = sum(bool(line.strip(" \t\n\v\f\r")) and line in lines[:i] for i, line in enumerate(lines))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(twice))
        assert row.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (row.base_failed and row.kept)
        failed += row.base_failed
    assert failed


def test_token_ids_are_the_tokenizers(spark, tables, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row in queries.token_ids(spark, tables).orderBy("doc_id", "start").collect():
        ids = [*model.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum)
        start += len(ids)


def test_piece_ids_are_the_librarys(spark, tables, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in queries.piece_ids(spark, tables).collect():
        ids = model.encode(texts[row.doc_id], add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha(model.decode(ids))
