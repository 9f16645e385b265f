"""Weighted graph analysis with DataFrame joins.

Graphs are ``vertices(id, ...)`` and ``edges(src, dst, weight)``. Every
algorithm here works in rounds over whole frontiers or edge sets; each round
is a few joins and partial aggregations, and its state is saved (or
checkpointed) so lineage stays short and a stopped job can resume. Tables with
a row per vertex are merge-joined: broadcast in every round, they would pass
through the driver again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.rounds import RoundStore


class RoundLimitExceeded(RuntimeError):
    """An iterative job reached its round cap before converging."""


def known_edges(vertices: DataFrame, edges: DataFrame, vid: str = "id") -> DataFrame:
    """Edges whose two ends are both vertices."""
    ids = vertices.select(F.col(vid).alias("_v")).hint("merge")
    return (edges.join(ids.withColumnRenamed("_v", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("_v", "dst"), "dst", "left_semi")
            .select(*edges.columns))


def _by_source(edges: DataFrame, parts: int) -> DataFrame:
    """The edges, cached in ``parts`` partitions by source and in its order, so that no hop moves or sorts them again."""
    return edges.repartition(parts, "src").sortWithinPartitions("src").persist()


def _relax(state: DataFrame, by_source: DataFrame) -> DataFrame:
    """One hop: offer each fresh vertex's distance plus edge weight to its targets.

    ``state`` is ``node, distance, fresh``; the result has the same shape, with
    ``fresh`` marking the vertices whose distance just fell. The state is read
    once (joined to the out-edges of its fresh rows only), so chaining hops
    keeps the plan linear in their number.
    """
    joined = state.join(by_source, (F.col("node") == F.col("src")) & F.col("fresh"), "left")
    rows = F.array(
        F.struct(F.col("node").alias("n"), F.col("distance").alias("d"), F.lit(False).alias("o")),
        F.struct(F.col("dst").alias("n"), (F.col("distance") + F.col("weight")).alias("d"),
                 F.lit(True).alias("o")))
    spread = joined.select(F.inline(rows)).filter(F.col("n").isNotNull())
    best = spread.groupBy("n").agg(F.min(F.when(~F.col("o"), F.col("d"))).alias("old"),
                                   F.min(F.when(F.col("o"), F.col("d"))).alias("offer"))
    better = F.col("offer").isNotNull() & (F.col("old").isNull() | (F.col("offer") < F.col("old")))
    return best.select(F.col("n").alias("node"),
                       F.when(better, F.col("offer")).otherwise(F.col("old")).alias("distance"),
                       better.alias("fresh"))


def shortest_distances(vertices: DataFrame, edges: DataFrame, origin: int, vid: str = "id",
                       max_rounds: int | None = None, state_dir: str | None = None,
                       hops_per_round: int = 8) -> DataFrame:
    """``vertices + distance``: least total weight of a directed path from ``origin``.

    Unreachable vertices get null. A hop relaxes the edges leaving the vertices
    whose distance fell in the previous hop (the frontier) and keeps the best
    offer per target; the search ends when no distance falls. A round runs
    ``hops_per_round`` hops as one job and then saves the state. Negative
    weights and an unknown origin are rejected; reaching ``max_rounds`` (default: enough hops for one per vertex, which
    bounds the search for non-negative weights) raises rather than return a
    partial answer.
    """
    spark = vertices.sparkSession
    if vertices.filter(F.col(vid) == F.lit(origin)).isEmpty():
        raise ValueError(f"origin {origin} is not a vertex")
    usable = known_edges(vertices, edges, vid).select("src", "dst", "weight")
    lowest = usable.agg(F.min("weight")).first()[0]
    if lowest is not None and lowest < 0:
        raise ValueError("negative edge weight")
    cap = max_rounds or max(1, -(-vertices.count() // hops_per_round))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_source = _by_source(usable, parts)
    store = RoundStore(spark, state_dir)
    start = store.last("state")
    if start is None:
        seed = spark.createDataFrame([(origin, 0.0, True)], "node long, distance double, fresh boolean")
        state = store.save(0, state=seed)["state"]
        start = 0
    else:
        state = store.load(start, "state")["state"]
    round_no = start
    while not state.filter(F.col("fresh")).isEmpty():
        if round_no >= cap:
            raise RoundLimitExceeded(f"no convergence after {cap} rounds")
        current = state
        for _ in range(hops_per_round):
            current = _relax(current, by_source)
        round_no += 1
        state = store.save(round_no, state=current)["state"]
    by_source.unpersist()
    dist = state.select(F.col("node").alias(vid), "distance")
    return vertices.join(dist, vid, "left")


def _undirected_pairs(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Distinct ``lo < hi`` pairs; self-loops dropped."""
    return (edges.filter(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(low.hint("merge"), "u").select("v", "m")
    return _undirected_pairs(out, "v", "m")


def _small_star(pairs: DataFrame) -> DataFrame:
    down = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    leaves = down.join(low.hint("merge"), "u").select("v", "m")
    centres = low.select(F.col("u").alias("v"), "m")
    return _undirected_pairs(leaves.unionByName(centres), "v", "m")


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every pair joins a component's lowest id to one of its members.

    That holds when no node is both a low and a high end, and no high end has
    two low ends; one aggregation over both ends checks it.
    """
    ends = (pairs.select(F.col("lo").alias("x"), F.lit(1).alias("as_lo"), F.lit(0).alias("as_hi"))
            .unionByName(pairs.select(F.col("hi").alias("x"), F.lit(0).alias("as_lo"),
                                      F.lit(1).alias("as_hi"))))
    counts = ends.groupBy("x").agg(F.sum("as_lo").alias("n_lo"), F.sum("as_hi").alias("n_hi"))
    bad = counts.filter(((F.col("n_lo") > 0) & (F.col("n_hi") > 0)) | (F.col("n_hi") > 1))
    return bad.isEmpty()


def component_labels(edges: DataFrame, a: str = "src", b: str = "dst",
                     max_rounds: int = 200, state_dir: str | None = None) -> DataFrame:
    """``node, component``: the lowest id linked to each node over undirected edges.

    Only nodes on some edge appear. Alternating large-star and small-star
    steps (Kiveris et al., 2014) turn each component into a star around its
    lowest id in O(log^2 n) rounds. A hub's many edges are reduced by partial
    aggregation, so no node's neighbourhood is gathered in one task.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, state_dir)
    start = store.last("pairs")
    if start is None:
        pairs = store.save(0, pairs=_undirected_pairs(edges, a, b))["pairs"]
        start = 0
    else:
        pairs = store.load(start, "pairs")["pairs"]
    round_no = start
    while not _is_star_forest(pairs):
        if round_no >= max_rounds:
            raise RoundLimitExceeded(f"components did not settle in {max_rounds} rounds")
        round_no += 1
        pairs = store.save(round_no, pairs=_small_star(_large_star(pairs)))["pairs"]
    members = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "id",
                         state_dir: str | None = None) -> DataFrame:
    """``vertices + component``: lowest vertex id in each undirected component.

    Edges with an unknown end are ignored; a vertex without edges is its own
    component.
    """
    labels = component_labels(known_edges(vertices, edges, vid), state_dir=state_dir)
    joined = vertices.join(labels.withColumnRenamed("node", vid).hint("merge"), vid, "left")
    return joined.withColumn("component", F.coalesce("component", F.col(vid)))


def cycle_edges(vertices: DataFrame, edges: DataFrame, chosen: DataFrame, vid: str = "id",
                state_dir: str | None = None) -> DataFrame:
    """Edges (known ends) whose ends the ``chosen`` edges already connect.

    Self-loops and the chosen edges themselves are included.
    """
    usable = known_edges(vertices, edges, vid)
    comps = connected_components(vertices.select(vid), known_edges(vertices, chosen, vid), vid,
                                 state_dir=state_dir)
    c_src = comps.select(F.col(vid).alias("src"), F.col("component").alias("_cs")).hint("merge")
    c_dst = comps.select(F.col(vid).alias("dst"), F.col("component").alias("_cd")).hint("merge")
    return (usable.join(c_src, "src").join(c_dst, "dst")
            .filter(F.col("_cs") == F.col("_cd"))
            .select(*edges.columns))


def minimum_spanning_forest(vertices: DataFrame, edges: DataFrame, vid: str = "id",
                            max_rounds: int = 64, state_dir: str | None = None) -> DataFrame:
    """``src, dst, weight`` (src < dst) of the minimum spanning forest.

    Edges are undirected; self-loops and unknown ends are dropped. Edges are
    ranked by (weight, low id, high id), which makes the forest unique: it is
    what keeping each edge in that order unless its ends are already linked
    gives. Borůvka rounds: every component picks its best outgoing edge, the
    picked edges join the forest, and components linked by them merge.
    The number of components at least halves per round, and each round saves
    only the edges it picked.
    """
    spark = vertices.sparkSession
    store = RoundStore(spark, state_dir)
    usable = known_edges(vertices, edges, vid)
    start = store.last("graph", "labels", "picked")
    if start is None:
        graph = (usable.filter(F.col("src") != F.col("dst"))
                 .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
                         "weight")
                 .groupBy("lo", "hi").agg(F.min("weight").alias("weight")))
        labels = (graph.select(F.col("lo").alias("node")).unionByName(graph.select(F.col("hi").alias("node")))
                  .distinct().withColumn("comp", F.col("node")))
        none = spark.createDataFrame([], "lo long, hi long, weight double")
        state = store.save(0, graph=graph, labels=labels, picked=none)
        start, forest = 0, [state["picked"]]
    else:
        state = store.load(start, "graph", "labels")
        forest = [store.load(n, "picked")["picked"] for n in range(start + 1)]
    graph, labels = state["graph"], state["labels"]
    round_no = start
    while True:
        lo_c = labels.select(F.col("node").alias("lo"), F.col("comp").alias("c_lo")).hint("merge")
        hi_c = labels.select(F.col("node").alias("hi"), F.col("comp").alias("c_hi")).hint("merge")
        crossing = (graph.join(lo_c, "lo").join(hi_c, "hi")
                    .filter(F.col("c_lo") != F.col("c_hi"))).persist()
        if crossing.isEmpty():
            crossing.unpersist()
            break
        if round_no >= max_rounds:
            raise RoundLimitExceeded(f"forest not complete after {max_rounds} rounds")
        rank = F.struct("weight", "lo", "hi")
        offers = (crossing.select(F.col("c_lo").alias("comp"), rank.alias("e"))
                  .unionByName(crossing.select(F.col("c_hi").alias("comp"), rank.alias("e"))))
        best = offers.groupBy("comp").agg(F.min("e").alias("e"))
        chosen = best.select("e.lo", "e.hi", "e.weight").distinct()
        merges = (chosen.join(lo_c, "lo").join(hi_c, "hi")
                  .select(F.col("c_lo").alias("src"), F.col("c_hi").alias("dst")))
        merged = component_labels(merges)
        relabel = merged.select(F.col("node").alias("comp"), F.col("component").alias("_new")).hint("merge")
        new_labels = (labels.join(relabel, "comp", "left")
                      .select("node", F.coalesce("_new", "comp").alias("comp")))
        round_no += 1
        state = store.save(round_no,
                           graph=crossing.select("lo", "hi", "weight"),
                           labels=new_labels, picked=chosen)
        graph, labels = state["graph"], state["labels"]
        forest.append(state["picked"])
        crossing.unpersist()
    lines = reduce(DataFrame.unionByName, forest)
    return lines.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight")
