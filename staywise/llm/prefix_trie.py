"""Prefix trie of conversations: which openings they share, and how much text a shared prefix saves.

Every distinct sequence of first turns is a node.  Its name is a digest chained
from turn to turn, so equal openings get equal names wherever they stand, and
the trie is a table of nodes with their parents.

Totals over subtrees come from tree contraction.  In each round leaves are
raked into their parents, and of the nodes with a single child those that stand
out among their neighbours are spliced out of their chains; both hand what they
hold to the node above.  Every round removes a fixed share of the nodes, even
where the trie is one long chain.  The rounds are then undone from the last to
the first, and each spliced node gets the total of its child and its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.sorted_rows import batches_of, grouped_and_sorted, rows_of
from staywise.llm.tables import staged, with_temporary_tables

ROOT = bytes(16)
#: A parent with more than this share of all nodes as children is looked up apart; there are at most as many as its inverse.
CROWDED = 0.001


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node of every conversation at every depth: ``node, parent, conv_id, depth, n_bytes, is_end``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    nothing = [F.lit(None).cast("bigint"), F.lit(None).cast("binary"), F.lit(0).cast("bigint")]
    heads = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().select("conv_id", F.lit(0).alias("is_turn"), *nothing)
    rows = heads.toDF("conv_id", "is_turn", "turn", "digest", "n_bytes").union(
        turns.select(F.col("conv_id").cast("bigint"), F.lit(1), F.col("turn").cast("bigint"), digest, F.octet_length(text).cast("bigint"))
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            for conv_id, own in groupby(rows_of(batches), key=itemgetter(0)):
                next(own)
                at = (ROOT, None, conv_id, 0, 0)
                for _, digest, n_bytes in own:
                    yield *at, False
                    at = (hashlib.sha256(at[0] + digest).digest()[:16], at[0], conv_id, at[3] + 1, n_bytes)
                yield *at, True

        schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_bytes", pa.int64()), ("is_end", pa.bool_())])
        return batches_of(nodes(), schema, 4096)

    ordered = grouped_and_sorted(rows, "conv_id", "is_turn", F.col("turn").asc_nulls_first(), "digest").select("conv_id", "digest", "n_bytes")
    return ordered.mapInArrow(chain, "node binary, parent binary, conv_id bigint, depth bigint, n_bytes bigint, is_end boolean")


def _end_digests(openings: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end: the digest of their ids, ascending and joined by commas.

    Ids are first joined in sorted runs by many tasks, as most conversations may end at one node.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> Iterator[tuple]:
            for (node, _), ids in groupby(((row, i // 4096) for i, row in enumerate(rows_of(batches))), key=lambda x: (x[0][0], x[1])):
                ids = [conv_id for (_, conv_id), _ in ids]
                yield node, ids[0], ",".join(map(str, ids))

        return batches_of(joined(), pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for node, own in groupby(rows_of(batches, 16), key=itemgetter(0)):
                whole, gap = hashlib.sha256(), ""
                for _, _, ids in own:
                    whole.update(f"{gap}{ids}".encode())
                    gap = ","
                yield node, whole.hexdigest()

        return batches_of(found(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    ends = openings.filter("is_end").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(runs, "node binary, first_id bigint, ids string")
    return grouped_and_sorted(pieces, "node", "first_id").mapInArrow(digest, "node binary, ends_sha256 string")


@with_temporary_tables
def subtree_sums(tree: DataFrame, *values: str) -> DataFrame:
    """Sum of each of ``values`` (whole numbers) over the subtree of every node of ``tree``.

    ``tree`` has one row per ``node`` with its ``parent`` (null for a root) and
    the values; several roots are allowed.  Returns ``node`` and the sums.
    """
    waiting = staged(tree.select("node", "parent", *values), "tree_nodes")
    rounds = []
    while not waiting.isEmpty():
        children = waiting.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min("node").alias("child"))
        own, below, above = (F.xxhash64(F.col(name), F.lit(len(rounds))) for name in ("node", "child", "parent"))
        stands_out = (F.col("n") == 1) & (own > below) & (own > above)
        marked = staged(
            waiting.join(children, "node", "left").withColumn("role", F.when(F.col("n").isNull(), "leaf").when(stands_out, "spliced").otherwise("kept")),
            "marked_nodes",
        )
        rounds.append(marked)
        # A spliced node has one child, which moves up to the node above.
        moved = marked.filter("role = 'spliced'").select(F.col("child").alias("node"), F.col("parent").alias("above"))
        linked = marked.join(moved, "node", "left").withColumn("parent", F.coalesce("above", "parent"))
        given = linked.filter("role != 'kept'").groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        waiting = staged(
            linked.filter("role = 'kept'").join(given, "node", "left").select(
                "node", "parent", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
            ),
            "tree_nodes",
        )
    totals = waiting.select("node", *values)
    for marked in reversed(rounds):
        known = staged(totals.union(marked.filter("role = 'leaf'").select("node", *values)), "subtree_totals")
        below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
        spliced = marked.filter("role = 'spliced'").join(below, "child")
        totals = known.union(spliced.select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, missing numbers first; missing roles and
    texts are empty.  A node is told by its depth and by ``conv_id``, the
    smallest of the ``n_convs`` conversations that start with it;
    ``parent_conv_id`` tells its parent.  ``n_leaves`` counts the nodes without
    children in its subtree, and ``saved_tokens`` the bytes that are stored
    once instead of for every conversation there.  ``ends_sha256`` is the
    digest of the ids of conversations that end at the node, which are also
    those of ``conversations`` without any turn at the root.  Ids must not be
    null.  Without conversations there are no nodes.
    """
    known = turns.filter("conv_id is not null")
    ids = known.select("conv_id") if conversations is None else known.select("conv_id").union(conversations.filter("conv_id is not null").select("conv_id"))
    openings = staged(_openings(known, ids), "openings")
    members = staged(
        openings.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes")
        ),
        "members",
    )
    children = members.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(members.join(children, "node", "left").fillna(0, ["n_children"]), "trie_nodes")
    limit = CROWDED * nodes.count()
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(parents.filter(F.col("n_children") > limit).drop("n_children"))
    plain = parents.filter(F.col("n_children") <= limit).drop("n_children")
    links = nodes.select("node", "parent")
    above = links.join(crowded, "parent").union(links.join(crowded, "parent", "left_anti").join(plain, "parent")).select("node", "parent_conv_id")
    held = nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")
    )
    whole = nodes.join(subtree_sums(held, "n_leaves", "saved_tokens"), "node").join(above, "node", "left").join(_end_digests(openings), "node", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
