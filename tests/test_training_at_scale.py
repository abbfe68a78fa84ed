"""Training work is spread over the cluster, and neighbours are compared in blocks."""

import numpy as np

from staywise.operators import models, sampling


def test_forest_rows_keep_their_node(spark):
    assert models.forest().getCacheNodeIds()


def test_blocks_of_equal_bands_give_the_nearest_rows(spark):
    x = np.random.default_rng(5).normal(size=(60, 4))
    rows = [(f"{i:02}", i // 20, 0, 2, 9.0, v.tolist()) for i, v in enumerate(x)]
    placed = spark.createDataFrame(rows, "_id string, _block long, _from long, _to long, _reach double, v array<double>")
    near = sampling._near_pairs(placed, "v", 3).collect()
    assert len(near) == 60 * 3 * 3  # three rows of each of three blocks, not all pairs
    distances = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    for i in range(60):
        assert {r["_id"] for r in sorted((r for r in near if r["_x"] == f"{i:02}"), key=lambda r: r["_d"])[:3]} == {f"{j:02}" for j in np.argsort(distances[i])[:3]}


def test_training_rows_are_spread_over_idle_cores():
    assert [models.training_partitions(n, 12) for n in (0, 900, 84_000, 1_000_000, 30_000_000)] == [1, 1, 9, 12, 120]
