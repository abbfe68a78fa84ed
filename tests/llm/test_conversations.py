"""Repair and prefix trie of small made-up conversations, against brute force."""

import hashlib
import itertools
import re

import pytest

from staywise.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit int"


def brute_force(shape):
    """Cheapest edits by trying every sequence of them."""
    found = []

    def go(done, cost, roles, audit):
        if cost > 3 * len(shape) or not re.fullmatch("s?(ua)*u?", roles):
            return
        if done == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(done, cost + 2, roles + role, audit + "I")
        if done < len(shape):
            turn = shape[done]
            go(done + 1, cost + 3, roles, audit + "D")
            if turn != "-":
                if turn.lower() in "sua":
                    go(done + 1, cost + turn.isupper(), roles + turn.lower(), audit + "K")
                for role in "ua":
                    go(done + 1, cost + 2 + turn.isupper(), roles + role, audit + "R")

    go(0, 0, "", "")
    return min(found)


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_edits_are_the_cheapest_and_first_in_ascii(size):
    for shape in map("".join, itertools.product("suaxSUA-", repeat=size)):
        assert conversation_repair.cheapest_edits(shape) == brute_force(shape), shape


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So.")]
    rows += [(2, 0, "user", "Hm."), (2, 1, "user", "Hm."), (2, 4, "assistant", "no end"), (3, None, None, None), (3, 5, "user", "")]
    rows += [(4, 0, "user", "a" * 200_000 + "."), (4, 0, "other", "Who?"), (None, 1, "user", "Lost.")]
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)


def test_faults_are_counted_and_texts_repaired(turns):
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["cost"], found[1]["audit"]) == (0, "KKK")
    assert (found[2]["gaps"], found[2]["duplicate"], found[2]["truncated"], found[2]["illegal"]) == (2, 1, 1, 1)
    assert (found[2]["cost"], found[2]["audit"]) == (4, "KDK")
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"user:Hm.\nassistant:no end").hexdigest()
    assert (found[3]["blank"], found[3]["audit"], found[3]["repaired_sha256"]) == (2, "DD", hashlib.sha256().hexdigest())
    repaired = [(r["role"], r["text"]) for r in conversation_repair.repaired_turns(turns).filter("conv_id = 4").orderBy("turn").collect()]
    assert {role for role, _ in repaired} == {"user", "assistant"} and max(len(text) for _, text in repaired) == 200_001
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def test_the_trie_equals_brute_force(spark):
    texts = {1: "abc", 2: "abd", 3: "ab", 4: "", 5: "abcabcabcabc", 6: "abc", 7: "x", 12: "abdéé"}
    rows = [(conv, place, "user", letter, 0) for conv, text in texts.items() for place, letter in enumerate(text)]
    table = spark.createDataFrame(rows, SCHEMA)
    nodes = {text[:d]: [c for c, t in texts.items() if t.startswith(text[:d])] for text in texts.values() for d in range(len(text) + 1)}
    want = set()
    for name, members in nodes.items():
        below = [n for n in nodes if n.startswith(name)]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m.startswith(n) for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1:].encode()) for n in below)
        children = sum(len(n) == len(name) + 1 for n in below)
        ends = ",".join(str(c) for c in sorted(members) if texts[c] == name)
        want.add((min(members), len(name), min(nodes[name[:-1]]) if name else None, len(members), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    every = spark.createDataFrame([(c,) for c in texts], "conv_id bigint")
    found = prefix_trie.prefix_trie(table, every).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_sums_over_a_long_chain(spark):
    tree = spark.range(300).selectExpr("id AS node", "IF(id = 0, NULL, id - 1) AS parent", "1L AS one")
    assert {r["node"]: r["one"] for r in prefix_trie.subtree_sums(tree, "one").collect()} == {i: 300 - i for i in range(300)}
