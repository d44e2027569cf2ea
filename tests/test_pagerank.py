"""PageRank on chain graphs and a small fan-in graph, with resumption and convergence."""

from __future__ import annotations

import pytest


def chain(k):
    return [(v, v + 1) for v in range(1, k * k + 1) if v % k != 0]


def ranks(df):
    return {r.node_id: r.rank for r in df.collect()}


def test_generated_chains(spark, monkeypatch):
    from edgepoint.sources import chains

    nodes, edges = chains.chain_graph(spark, 7)
    assert sorted((r.src, r.dst) for r in edges.collect()) == chain(7)
    assert sorted(r.node_id for r in nodes.collect()) == list(range(1, 50))
    with pytest.raises(ValueError):
        chains.chain_graph(spark, 0)
    monkeypatch.setattr(chains, "NODES_PER_ROW", 10)
    nodes, edges = chains.chain_graphs(spark.createDataFrame([(1,), (4,), (7,), (4,)], "k int"))
    assert sorted(tuple(r) for r in edges.collect()) == [(k, a, b) for k in (4, 7) for a, b in chain(k)]
    assert nodes.count() == 1 + 16 + 49


def test_converging_steps_send_bare_numbers(spark):
    from pyspark.sql import functions as F

    from edgepoint.operators.rank_blocks import OWN, RankBlocks
    from edgepoint.session import planned_once

    edges = spark.range(40_000).selectExpr("id % 1000 * 1000003 src", "id * 7919 % 20000 * 1000003 dst")
    with planned_once(spark):
        blocks = RankBlocks(edges, 40_000)
        sent = blocks._exchange(None, 0.85, last_change=0.01).where(F.col("other") != OWN)
        n, size = sent.agg(F.count("*"), F.sum(F.length("values"))).first()
        blocks.blocks.unpersist()
    assert n <= blocks.parts ** 2 and 0 < size <= 4 * 40_000
