"""The prefix-table encoder against the SentencePiece library itself."""

import os
import random

from contrail.llm.pieces import decode_documents, encode_documents, piece_encoder
from tests.llm.frames import made_up_docs

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_are_the_librarys():
    encoder, chance = piece_encoder(MODEL), random.Random(3)
    pieces = sorted(encoder.plain)
    texts = ["", " ", "\n", "  a", "▁", "a▁b", "<s>", "</s> <unk><0x0A>", "é́ 🇩🇪 中文字", "\t x  y ", "a" * 3_000, "=-" * 500, "\0a\r\n"]
    texts += [" " * k + "a" + " " * (k // 3) + "b" for k in range(60)]
    texts += ["".join(chance.choices(pieces, k=30)).replace("▁", " ") for _ in range(2_000)]
    for text in texts:
        assert encoder.encode(text) == encoder.model.encode(text), text


def test_every_row_is_encoded_and_decoded(spark):
    docs = made_up_docs(spark)
    encoder = piece_encoder(MODEL)
    decoded = decode_documents(encode_documents(docs, MODEL), MODEL)
    assert decoded.columns == ["doc_id", "ids", "text"]
    expected = sorted((r.doc_id, [*encoder.model.encode(r.text or ""), encoder.model.eos_id()], r.text or "") for r in docs.collect())
    assert sorted(map(tuple, decoded.collect())) == expected
    assert encode_documents(docs.limit(0), MODEL).count() == 0
