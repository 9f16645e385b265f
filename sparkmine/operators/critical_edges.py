"""Edges whose loss splits a graph, with the size of what they cut off.

Only edges of a spanning forest can be critical: any other edge closes a cycle.
A forest edge is critical if no other edge joins its two sides.

Every edge outside the forest marks both its ends with the same random bits.
Over one side of a forest edge the marks of all edges inside it cancel out
under XOR, so what is left is zero only if no edge crosses. (128 bits leave a
chance of about one in 10^38 that crossing marks cancel too.)

The sides are summed along an Euler tour, which passes every forest edge once
each way: what lies between the two passes is one side. Sums over the tour come
from pointer jumping. Each round doubles the stretch that an entry covers, so a
path of a million nodes takes about 21 rounds, each one join and no gathering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.graph import RoundLimitExceeded, known_edges
from sparkmine.operators.ranking import dense_number
from sparkmine.operators.rounds import RoundStore

_MARKS = ["mark_a", "mark_b"]


def _crossing_marks(links: DataFrame, forest: DataFrame) -> DataFrame:
    """``node`` and its marks: the XOR over its edges outside the forest."""
    others = links.join(forest.select("lo", "hi"), ["lo", "hi"], "left_anti")
    marks = [F.xxhash64(F.lit(name), "lo", "hi").alias(name) for name in _MARKS]
    ends = others.select(F.explode(F.array("lo", "hi")).alias("node"), *marks)
    return ends.groupBy("node").agg(*[F.bit_xor(m).alias(m) for m in _MARKS])


def _tour(links: DataFrame, forest: DataFrame, components: DataFrame) -> DataFrame:
    """The Euler tour of each tree: ``arc, src, dst, back, next, size`` and marks.

    ``back`` is the arc the other way and ``next`` the one that follows, null at
    the end. Each node's size (1) and marks lie on one of the arcs into it.
    """
    both = forest.select(F.col("lo").alias("src"), F.col("hi").alias("dst")).unionByName(
        forest.select(F.col("hi").alias("src"), F.col("lo").alias("dst")))
    # Arcs are numbered by origin, so a node's arcs are one range and "the next one" is + 1.
    arcs = dense_number(both, [F.col("src"), F.col("dst")], "arc").select("arc", "src", "dst")
    back = arcs.select(F.col("arc").alias("back"), F.col("src").alias("dst"), F.col("dst").alias("src"))
    nodes = (arcs.groupBy("src").agg(F.min("arc").alias("first"), F.max("arc").alias("last"))
             .withColumnRenamed("src", "node").join(_crossing_marks(links, forest), "node", "left")
             .join(components.filter("node = component").select("node", F.lit(True).alias("root")), "node", "left"))
    after_last = F.when(F.col("root").isNull(), F.col("first"))
    enters = F.col("back") == F.col("first")
    return (arcs.join(back, ["src", "dst"]).join(nodes.withColumnRenamed("node", "dst"), "dst")
            .select("arc", "src", "dst", "back",
                    F.when(F.col("back") == F.col("last"), after_last).otherwise(F.col("back") + 1).alias("next"),
                    enters.cast("long").alias("size"),
                    *[F.when(enters & F.col(m).isNotNull(), F.col(m)).otherwise(F.lit(0)).alias(m) for m in _MARKS]))


def _jump(sums: DataFrame) -> DataFrame:
    """Add to each arc the sums of the arc it points to, and point on from there."""
    ahead = sums.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("size").alias("_size"),
                        *[F.col(m).alias(f"_{m}") for m in _MARKS])
    none = F.lit(0)
    return sums.join(ahead, "next", "left").select(
        "arc", F.col("_next").alias("next"), (F.col("size") + F.coalesce("_size", none)).alias("size"),
        *[F.col(m).bitwiseXOR(F.coalesce(f"_{m}", none)).alias(m) for m in _MARKS])


def critical_edges(vertices: DataFrame, edges: DataFrame, forest: DataFrame, components: DataFrame,
                   vid: str = "id", max_rounds: int = 64, state_dir: str | None = None) -> DataFrame:
    """``src, dst, weight, cut_off``: edges without which their ends are no longer connected.

    Edges are undirected and parallel ones are one, of the least weight;
    self-loops and edges with an unknown end are ignored. ``forest`` (``src,
    dst``) is any spanning forest and ``components`` gives each vertex the
    lowest id it is connected with. ``cut_off`` counts the vertices on the
    smaller side. Reaching ``max_rounds`` raises rather than return a part.
    """
    store = RoundStore(vertices.sparkSession, state_dir)
    ends = [F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")]
    links = (known_edges(vertices, edges, vid).filter(F.col("src") != F.col("dst"))
             .groupBy(*ends).agg(F.min("weight").alias("weight")))
    components = components.select(F.col(vid).alias("node"), "component")
    columns = ["arc", "next", "size", *_MARKS]
    round_no = store.last("sums")
    if round_no is None:
        tour = store.save(0, tour=_tour(links, forest.select(*ends), components))["tour"]
        # The first sums are the tour's own values; their round is saved after the tour's.
        round_no, sums = 1, store.save(1, sums=tour.select(*columns))["sums"]
    else:
        tour, sums = store.load(0, "tour")["tour"], store.load(round_no, "sums")["sums"]
    while not sums.filter(F.col("next").isNotNull()).isEmpty():
        if round_no > max_rounds:
            raise RoundLimitExceeded(f"the tours were not summed up after {max_rounds} rounds")
        round_no += 1
        sums = store.save(round_no, sums=_jump(sums))["sums"]
    back = sums.select(F.col("arc").alias("back"), F.col("size").alias("_size"),
                       *[F.col(m).alias(f"_{m}") for m in _MARKS])
    passes = tour.filter("src < dst").select("arc", "back", "src", "dst").join(sums.drop("next"), "arc").join(back, "back")
    closed = (F.col("mark_a") == F.col("_mark_a")) & (F.col("mark_b") == F.col("_mark_b"))
    sizes = components.groupBy("component").agg(F.count("*").alias("nodes"))
    side = F.abs(F.col("size") - F.col("_size"))
    return (passes.filter(closed).select("src", "dst", side.alias("side"))
            .join(links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight"), ["src", "dst"])
            .join(components.withColumnRenamed("node", "src"), "src").join(sizes, "component")
            .select("src", "dst", "weight", F.least("side", F.col("nodes") - F.col("side")).alias("cut_off")))
