"""Toxicity scores on made-up texts with made-up insults."""

import random

import pytest

from staywise.llm import toxicity

INSULTS = ["blarg", "snorf", "quibbit"]


def made_up(seed, insults=0):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 6))) for _ in range(40)]
    for _ in range(insults):
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(made_up(i, 3 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", 0), ("x", None)], "text string, toxic int")


def test_held_out_texts_are_told_apart(spark, labelled):
    rows = [(1000 + i, made_up(f"new {i}", 3 * (i % 2)), 7) for i in range(40)] + [(1, None, 7), (1, "", 7), (None, "a " * 100_000, 7)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, capitals int"), labelled).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    right = sum((r["score"] >= 0.7) == bool(r["doc_id"] % 2) for r in found if (r["doc_id"] or 0) >= 1000)
    assert right >= 38 and all(r["score"] < 0.7 for r in found if (r["doc_id"] or 0) < 1000)


def test_one_label_or_none_gives_a_constant_score(spark, labelled):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    assert toxicity.score_toxicity(docs, labelled.filter("toxic = 1")).first()["score"] == 1.0
    assert toxicity.score_toxicity(docs, labelled.limit(0)).first()["score"] == 0.0


def test_disguised_letters_are_put_back(spark):
    import numpy as np
    import pyarrow as pa

    words = [toxicity.words_of(pa.array([text]))[0].tolist() for text in ("idiot", "1diot id1ot", "IDIOT!", "a 1 b")]
    assert words[1][1] == words[0][0] == words[2][0] and len(words[3]) == 2
    assert toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0)).features(pa.array([None, ""])).shape == (len(toxicity.FEATURES), 2)
