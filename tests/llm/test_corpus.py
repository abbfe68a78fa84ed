"""Corpus operators on small made-up rows: nulls, empty texts, repeats and brute-force answers."""

import collections
import math
import random
import re

import numpy as np
import pytest

from staywise.llm import language_id, language_model, mixing, near_duplicates, quality_rules, topk, url_filter, warc

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD = "[^\x20\x09-\x0D]+"


def prose(seed, size, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(size)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(900, 60)
    near = prose(1, 300).split(" ")
    near[150] = "changed"
    rows = [(i, prose(i, 300), "xx", "a") for i in range(1, 9)]
    rows += [(i, prose(i, 120, "stuvwxyz"), "yy", "b") for i in range(20, 26)]
    rows += [(30, prose(1, 300), "xx", "a"), (31, " ".join(near), "xx", None)]
    rows += [(40, f"{prose(41, 80)} {shared} {prose(42, 50)}", "xx", "a"), (50, f"{prose(51, 30)} {shared} {prose(52, 90)}", "xx", "a")]
    rows += [(60, None, None, None), (61, "", "xx", "a"), (62, "12 !", "yy", "b"), (63, "one", None, "c")]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts_match_brute_force(docs):
    out = {r["doc_id"]: r for r in quality_rules.clean_documents(docs).collect()}
    for row in docs.collect():
        words = re.findall(WORD, row["text"] or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        found = out[row["doc_id"]]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert found["kept"] == (len(words) >= 50)


def test_near_copies_and_exact_copies_share_a_class(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found[1] == found[30] == found[31] == 1
    assert all(found[i] == i for i in (2, 3, 8, 20, 40, 50, 60, 61, 63))


def test_every_document_is_mixed_in_and_small_sources_repeat(docs):
    uses = collections.Counter(r["doc_id"] for r in mixing.mix_sources(docs, max_repetition=2.0).collect())
    assert set(uses) == {r["doc_id"] for r in docs.collect()}
    assert max(uses.values()) == 2 and uses[2] == 1


def test_held_out_languages_are_recognised_and_texts_without_letters_are_not(docs):
    models = language_id.learn_languages(docs.filter("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, models).collect()}
    assert {found[i]["lang_pred"] for i in (3, 5, 7)} == {"xx"} and {found[i]["lang_pred"] for i in (21, 23)} == {"yy"}
    assert [found[i]["lang_pred"] for i in (60, 61, 62)] == ["und"] * 3


def test_scores_use_the_counts_of_all_training_texts(docs):
    training = docs.filter("doc_id < 60")
    counts = collections.Counter()
    for row in training.collect():
        counts.update([*re.findall(WORD, row["text"].lower()), None])
    base = sum(counts.values()) + len(counts) + 1
    for row in language_model.score_texts(docs.select("doc_id", "text"), training).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = [*re.findall(WORD, (row["text"] or "").lower()), None]
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(counts[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / base) for w in words))
        assert row["score"] < 0


def test_vector_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 12) / 64]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 12)]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = collections.defaultdict(list)
    for r in topk.nearest_vectors(whole, whole.filter("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    numbers = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:300]}
    for q in range(0, 300, 20):
        scores = sorted((-int(numbers[q] @ v), i) for i, v in numbers.items() if i != q)[:7]
        assert found[q] == [(i, -s) for s, i in scores]


def test_archives_return_what_was_written(spark, tmp_path):
    rows = [(1, "http://a.b/", "same"), (2, None, "same"), (3, "http://c", None), (4, "x", ""), (5, "y", "é" * 9000)]
    path = f"file://{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert [found[i]["refers_to"] for i in range(1, 6)] == [2, None, 4, None, None]
    assert bytes(found[5]["block"]).decode() == "é" * 9000
    assert found[1]["payload_digest"] == found[2]["payload_digest"] == warc.payload_digest(b"same")
    with pytest.raises(ValueError):
        list(warc.unpack(b"no archive at all"))


def test_longest_rule_decides_and_other_urls_get_a_verdict(spark):
    pages = spark.createDataFrame(
        [(1, "https://A.example.NET/en/1"), (2, "http://x.net/a"), (3, "http://q.org/fr/?z"), (4, "no url"), (5, None), (6, "http://x.net")],
        "page_id bigint, url string",
    )
    labelled = spark.createDataFrame([("http://x.com/1", 0), ("http://y.com/spam-9", 1)] * 20, "url string, blocked int")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages, labelled).collect()}
    assert [found[i]["rule"] for i in range(1, 7)] == ["example.net/en/", "net/", "org/fr/", None, None, None]
    assert [found[i]["verdict"] for i in (1, 2, 3)] == ["allow", "block", "allow"] and (found[4]["host"], found[5]["path"]) == ("", "")
