"""Shortest distances, components, cycle edges and the spanning forest."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators import graph as ops
from sparkmine.plans import grid as plans

VERTICES = [(i, f"v{i}") for i in range(1, 9)]
EDGES = [(1, 2, 4.0), (1, 3, 1.0), (3, 2, 2.0), (2, 4, 5.0), (3, 4, 8.0), (4, 5, 3.0), (6, 7, 1.0)]


def graph(spark, vertices=VERTICES, edges=EDGES):
    v = spark.createDataFrame(vertices, "id long, name string")
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    return v, e


def test_small_graph(spark, tmp_path):
    v, e = graph(spark)
    dist = {r.id: r.distance for r in ops.shortest_distances(v, e, 1).collect()}
    assert dist == {1: 0.0, 2: 3.0, 3: 1.0, 4: 8.0, 5: 11.0, 6: None, 7: None, 8: None}
    comps = {r.id: r.component for r in ops.connected_components(v, e).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 8}
    chosen = spark.createDataFrame([(1, 3, 1.0), (3, 2, 2.0)], "src long, dst long, weight double")
    cyc = sorted((r.src, r.dst) for r in ops.cycle_edges(v, e, chosen).collect())
    assert cyc == [(1, 2), (1, 3), (3, 2)]
    forest = ops.minimum_spanning_forest(v, e).collect()
    assert sorted((r.src, r.dst) for r in forest) == [(1, 3), (2, 3), (2, 4), (4, 5), (6, 7)]
    assert sum(r.weight for r in forest) == 12.0


def test_bad_inputs(spark):
    v, e = graph(spark)
    with pytest.raises(ValueError):
        ops.shortest_distances(v, e, 99)
    neg = spark.createDataFrame([(1, 2, -1.0)], "src long, dst long, weight double")
    with pytest.raises(ValueError):
        ops.shortest_distances(v, neg, 1)
    with pytest.raises(ops.RoundLimitExceeded):
        ops.shortest_distances(v, e, 1, max_rounds=1, hops_per_round=1)


def test_hops_do_not_sort_the_edges_again(spark):
    v, e = graph(spark)
    start = spark.createDataFrame([(1, 0.0, True)], "node long, distance double, fresh boolean")
    by_source = ops._by_source(e, int(spark.conf.get("spark.sql.shuffle.partitions")))
    result = ops._relax(start, by_source.hint("merge"))
    assert {r.node: r.distance for r in result.collect()} == {1: 0.0, 2: 4.0, 3: 1.0}
    plan = result._jdf.queryExecution().executedPlan().toString()
    by_source.unpersist()
    hop = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in hop and "Sort [node#" in hop
    assert "Sort [src#" not in hop and "hashpartitioning(src#" not in hop


def kruskal(edges):
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    und = sorted((w, min(a, b), max(a, b)) for a, b, w in edges if a != b)
    kept = []
    for w, a, b in und:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b, w))
    return sorted(set(kept))


def test_random_graph_forest_and_components(spark):
    rng = random.Random(5)
    n = 60
    edges = [(rng.randint(1, n), rng.randint(1, n), float(rng.randint(0, 9))) for _ in range(90)]
    v, e = graph(spark, [(i, None) for i in range(1, n + 1)], edges)
    forest = sorted((r.src, r.dst, r.weight) for r in ops.minimum_spanning_forest(v, e).collect())
    assert forest == kruskal(edges)
    comps = {r.id: r.component for r in ops.connected_components(v, e).collect()}
    assert len(forest) == n - len(set(comps.values()))


def test_resume_after_stop(spark, tmp_path):
    v, e = graph(spark)
    state = str(tmp_path / "sd")
    with pytest.raises(ops.RoundLimitExceeded):
        ops.shortest_distances(v, e, 1, max_rounds=2, state_dir=state, hops_per_round=1)
    got = {r.id: r.distance for r in
           ops.shortest_distances(v, e, 1, state_dir=state, hops_per_round=1).collect()}
    assert got[5] == 11.0


@pytest.mark.parametrize("name", ["grid_lines_clean", "grid_shortest_distances",
                                  "grid_components", "grid_cycle_edges"])
def test_against_sql(spark, odd_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, odd_dir), 6) == duckdb_rows(odd_dir, sql, 6)


def test_grid_forest_jobs(spark, sf001):
    nodes = [(r.id, None) for r in plans.nodes(spark, sf001).collect()]
    ids = {i for i, _ in nodes}
    raw = [(r.src, r.dst, r.weight) for r in plans.lines(spark, sf001).collect()
           if r.src in ids and r.dst in ids]
    forest = sorted((r.src, r.dst, r.weight) for r in plans.grid_spanning_forest(spark, sf001).collect())
    want = kruskal(raw)
    assert forest == want
    summary = plans.grid_forest_summary(spark, sf001).collect()
    assert sum(r.nodes for r in summary) == len(ids)
    assert all(r.forest_lines == r.nodes - 1 for r in summary)
    assert sum(r.total_weight for r in summary) == pytest.approx(sum(w for _, _, w in want))


def test_cycle_edges_job(spark, sf001):
    rows = plans.grid_cycle_edges(spark, sf001)
    short = plans.lines(spark, sf001).filter("weight <= 1.0")
    known = plans.nodes(spark, sf001).select("id")
    short_known = short.join(known.withColumnRenamed("id", "src"), "src", "left_semi").join(
        known.withColumnRenamed("id", "dst"), "dst", "left_semi")
    # Every short line between known nodes is returned, with its repeats.
    assert short_known.exceptAll(rows.select(*short_known.columns)).isEmpty()


def test_grid_components_union_find(spark, odd_dir):
    nodes = {r.id for r in plans.nodes(spark, odd_dir).collect()}
    parent = {n: n for n in nodes}
    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in plans.lines(spark, odd_dir).collect():
        if r.src in nodes and r.dst in nodes and r.src != r.dst:
            a, b = find(r.src), find(r.dst)
            parent[max(a, b)] = min(a, b)
    got = {r.node_id: r.component for r in plans.grid_components(spark, odd_dir).collect()}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want


def test_forest_and_components_resume_after_stop(spark, tmp_path):
    edges = [(i, i + 1, float(i * 7 % 5)) for i in range(1, 24)]
    v, e = graph(spark, [(i, None) for i in range(1, 25)], edges)
    state = str(tmp_path / "forest")
    with pytest.raises(ops.RoundLimitExceeded):
        ops.minimum_spanning_forest(v, e, max_rounds=1, state_dir=state)
    forest = ops.minimum_spanning_forest(v, e, state_dir=state).collect()
    assert sorted((r.src, r.dst, r.weight) for r in forest) == kruskal(edges)
    state = str(tmp_path / "labels")
    with pytest.raises(ops.RoundLimitExceeded):
        ops.component_labels(e, max_rounds=1, state_dir=state)
    assert {r.component for r in ops.component_labels(e, state_dir=state).collect()} == {1}


def test_rounds_broadcast_no_vertex_table(spark):
    v = spark.range(50)
    e = v.select(F.col("id").alias("src"), ((F.col("id") * 7 + 1) % 50).alias("dst"), F.rand(1).alias("weight"))
    pairs = ops._undirected_pairs(e)
    plans_made = [ops.known_edges(v, e), ops._small_star(ops._large_star(pairs)), ops.connected_components(v, e)]
    for df in plans_made:
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
