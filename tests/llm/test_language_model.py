"""Word classes of the language model: normalised probabilities, and what context says about rare words."""

import numpy as np
import pytest

from staywise.llm.language_model import BilinearModel, Vocabulary, score_texts


@pytest.mark.parametrize("distinct", [0, 3, 2000])
def test_probabilities_of_all_words_after_a_context_sum_to_one(distinct):
    rng = np.random.default_rng(distinct)
    counts = rng.zipf(1.3, distinct).clip(2, 10**6)
    words = Vocabulary(np.unique(rng.integers(3, 1 << 62, distinct, np.uint64)), counts, int(counts.sum()) + 50, distinct + 20)
    model = BilinearModel(words)
    model.values += rng.normal(0, 0.3, model.values.shape)
    ranks = np.arange(len(words.counts))
    for before in ([0, 0], [len(words.first)] * 2, [len(words.first) - 1, len(words.first) // 2]):
        logs = model.scorer().log_probability(np.tile(before, (len(ranks), 1)), words.unit[ranks], ranks)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_the_number_of_classes_grows_with_the_words():
    def classes(n):
        return len(Vocabulary(np.arange(3, n + 3, dtype=np.uint64), np.full(n, 5), 5 * n, n).first)

    assert classes(100) < classes(1_000) < classes(100_000)


def test_context_tells_words_of_one_class_apart(spark):
    rng = np.random.default_rng(4)
    texts = [
        " ".join(f"{('red', 'blue')[kind]} {('r', 'b')[kind]}{word}" for kind, word in zip(rng.integers(0, 2, 60), rng.integers(0, 600, 60), strict=True))
        for _ in range(4000)
    ]
    training = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2)
    held = spark.createDataFrame([(i, f"{first} {second}{i}") for i in range(600) for first in ("red", "blue") for second in "rb"], "id int, text string")
    scores = {r["text"]: r["score"] for r in score_texts(held.select("id", "text", held.text.alias("key")), training).withColumnRenamed("key", "text").collect()}
    better = [scores[f"red r{i}"] > scores[f"red b{i}"] for i in range(600)] + [scores[f"blue b{i}"] > scores[f"blue r{i}"] for i in range(600)]
    assert np.mean(better) > 0.95


def test_other_columns_keep_names_that_the_operator_uses_itself(spark):
    docs = spark.createDataFrame([(None, 1, 2, "x"), (None, 1, 2, "x"), (3, None, 5, None)], "known int, row int, word int, text string")
    found = sorted(tuple(r)[:4] for r in score_texts(docs, docs.limit(0)).select("known", "row", "word", "n_tokens").na.fill(0).collect())
    assert found == [(0, 1, 2, 2), (0, 1, 2, 2), (3, 0, 5, 1)]
