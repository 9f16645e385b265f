"""Critical edges against removing each edge in turn."""

from __future__ import annotations

import random

import pytest

from sparkmine.operators import graph
from sparkmine.operators.critical_edges import critical_edges
from sparkmine.plans import grid
from table_rows import spark_rows


def reachable(links, start):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    seen, todo = {start}, [start]
    while todo:
        for n in near.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def by_removal(nodes, edges):
    links = {}
    for a, b, w in edges:
        if a != b and a in nodes and b in nodes:
            key = (min(a, b), max(a, b))
            links[key] = min(w, links.get(key, w))
    out = []
    for (a, b), w in links.items():
        side = reachable(links.keys() - {(a, b)}, a)
        if b not in side:
            out.append((a, b, w, min(len(side), len(reachable(links, a)) - len(side))))
    return sorted(out, key=repr)


def solve(spark, nodes, edges, **options):
    vertices = spark.createDataFrame([(n,) for n in nodes], "id long")
    table = spark.createDataFrame(edges, "src long, dst long, weight double")
    return critical_edges(vertices, table, graph.minimum_spanning_forest(vertices, table),
                          graph.connected_components(vertices, table), **options)


@pytest.mark.parametrize("seed, n_edges", [(1, 35), (2, 45), (3, 70)])
def test_equals_removing_each_edge(spark, seed, n_edges):
    rng = random.Random(seed)
    nodes = set(range(0, 90, 2))
    edges = [(rng.choice(range(0, 92, 2)), rng.choice(range(0, 92, 2)), float(rng.randint(0, 5))) for _ in range(n_edges)]
    edges += edges[:3] + [(b, a, w + 1) for a, b, w in edges[3:6]] + [(4, 4, 1.0), (4, 1001, 1.0)]
    assert spark_rows(solve(spark, nodes, edges)) == by_removal(nodes, edges)


def test_a_long_path_and_the_round_cap(spark):
    edges = [(i, i + 1, 1.0) for i in range(40)]
    assert sorted(r.cut_off for r in solve(spark, range(41), edges).collect()) == sorted(min(i, 41 - i) for i in range(1, 41))
    with pytest.raises(graph.RoundLimitExceeded):
        solve(spark, range(41), edges, max_rounds=3)


def test_no_edges(spark):
    assert solve(spark, [1, 2], [(1, 1, 1.0)]).collect() == []


def test_grid_lines_are_forest_lines_and_resume(spark, odd_dir):
    first = spark_rows(grid.grid_critical_lines(spark, odd_dir))
    forest = {tuple(r) for r in grid.grid_spanning_forest(spark, odd_dir).collect()}
    assert first and all((a, b, w) in {(s, d, round(x, 6)) for s, d, x in forest} for a, b, w, _ in first)
    edges = [tuple(r) for r in grid.lines(spark, odd_dir).collect()]
    nodes = {r.id for r in grid.nodes(spark, odd_dir).collect()}
    assert first == sorted(((a, b, round(w, 6), n) for a, b, w, n in by_removal(nodes, edges)), key=repr)
    assert spark_rows(grid.grid_critical_lines(spark, odd_dir)) == first
