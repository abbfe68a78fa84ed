"""Near copies that resemble their original more than each other."""

import random

from staywise.llm import near_duplicates


def edited(words, seed, changes):
    """``words`` with ``changes`` of them replaced, far enough apart to touch different shingles."""
    out, rng = list(words), random.Random(seed)
    for place in rng.sample(range(5, len(words) - 5, 10), changes):
        out[place] = f"edit{seed}x{place}"
    return " ".join(out)


def test_copies_meet_their_original_although_they_are_unlike_each_other(spark):
    original = [f"word{i}" for i in range(600)]
    rows = [(i, edited(original, i, 5)) for i in range(1, 31)] + [(100, " ".join(original)), (101, " ".join(f"other{i}" for i in range(600)))]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found.pop(101) == 101
    assert set(found.values()) == {1}


def test_crowded_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    test_copies_meet_their_original_although_they_are_unlike_each_other(spark)


def test_short_documents_are_sent_to_few_blocks(spark, monkeypatch):
    # Made-up documents in one band, each a class of its own: with blocks of a fixed small size every one is sent to six of them.
    docs = spark.range(700).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 12), i -> concat('w', id, 'x', i))) as text")
    banded = docs.selectExpr("doc_id as member", "12L as n_words", "0 as band", "1L as key1")
    alone = spark.createDataFrame([], "member bigint, class_id bigint")
    weights = spark.sparkContext.broadcast(near_duplicates.word_weights(docs))
    sent, staged = [], near_duplicates.staged
    monkeypatch.setattr(near_duplicates, "staged", lambda df, name: sent.append((name, staged(df, name))) or sent[-1][1])
    assert near_duplicates._joined_classes(banded, alone, docs, weights, 0.8).isEmpty()
    assert dict(sent)["blocks"].count() == 700
