"""All stages of the corpus run on made-up documents with missing and repeated ids."""

import os
import random

import pytest

import corpus_pipeline
from staywise.llm import pieces


def prose(seed, size, letters):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(size)) + "."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_the_whole_run_keeps_every_different_text(spark, tmp_path):
    rows = [(i, prose(i, 200, "abcdefgh"), "xx", "a") for i in range(12)] + [(i, prose(i, 150, "stuvwxyz"), "yy", "b") for i in range(12, 20)]
    rows += [(3, prose(100, 90, "abcdefgh"), "xx", "a"), (None, prose(101, 90, "abcdefgh"), "xx", "a"), (None, prose(5, 200, "abcdefgh"), "xx", "a"), (21, None, "xx", "a"), (22, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {t for _, t, _, _ in rows if t}
    codec = pieces.codec_of(open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb").read())
    assert {tuple(r["ids"]) for r in found} == {tuple(codec.encode(t)) for t in texts}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
