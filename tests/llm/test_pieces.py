"""The piece codec against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from staywise.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return pieces.PieceCodec(file.read())


#: Texts made up for the test: runs of spaces, escaped spaces, bytes, control names, long words.
ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "  hello   world \n\n\tx  ", "▁a▁▁b", "\n", "\n\n a\n", "\x00z\x00",
    "<s>not a control</s> <0x41>", "数据处理 ゼロ", "Ａ ﬁ ① 😀😀", " " * 45 + "x" + " " * 15, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9,
    "x" * 5000, "tokenization's re-merging isn't 12345.678 €", "word\r\nnext same",
]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_encode_and_decode_like_the_library(codec, library, text):
    ids = library.encode(text)
    assert codec.encode(text) == ids
    assert codec.decode(ids) == library.decode(ids)


def test_random_texts_encode_like_the_library(codec, library):
    rng = random.Random(5)
    parts = ["th", "e", " ", "  ", "\n", "ing", "ción", "ß", "1", ".", "\t", "é", "▁", "漢", "😀", "S", "ha", "-", "'"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 40)))
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text


def test_table_rows_keep_their_ids_and_null_text_has_no_tokens(spark, library):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (2, None, None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    out = pieces.encode_documents(docs, MODEL, with_ids=True).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in out) == [(0, 0), (1, len(library.encode("the cat"))), (1, len(library.encode("the cat"))), (2, 0)]
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0
