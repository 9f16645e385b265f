"""Jobs over the power grid: ``grid_nodes`` and directed ``grid_lines``.

Lines whose ends are not both known nodes are ignored. Iterative jobs save
their state under a folder keyed on the input files, so a rerun after a stop
resumes from the last finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import graph as ops
from sparkmine.operators.critical_edges import critical_edges
from sparkmine.session import input_fingerprint, new_run_dir, stable_dir
from sparkmine.sources.tables import read_table, table_path

HUB_ORIGIN = 10
SHORT_LINE_KM = 1.0


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_nodes").withColumnRenamed("node_id", "id")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_lines")


def _state(spark: SparkSession, data_dir: str, job: str, *params) -> str:
    key = input_fingerprint(spark, table_path(data_dir, "grid_nodes"),
                            table_path(data_dir, "grid_lines"))
    return stable_dir(spark, job, key, *params)


def _as_nodes(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "node_id")


def grid_shortest_distances(spark: SparkSession, data_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """``node_id, name, kind, distance`` from hub node 10 along directed lines."""
    out = ops.shortest_distances(
        nodes(spark, data_dir), lines(spark, data_dir), HUB_ORIGIN,
        state_dir=state_dir or _state(spark, data_dir, "grid_shortest_distances", HUB_ORIGIN))
    return _as_nodes(out).select("node_id", "name", "kind", "distance")


def grid_components(spark: SparkSession, data_dir: str,
                    state_dir: str | None = None) -> DataFrame:
    """``node_id, name, kind, component``: lowest node id in each connected part."""
    out = ops.connected_components(
        nodes(spark, data_dir), lines(spark, data_dir),
        state_dir=state_dir or _state(spark, data_dir, "grid_components"))
    return _as_nodes(out).select("node_id", "name", "kind", "component")


def grid_cycle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose ends the short lines (at most 1 km) already join, as stored."""
    all_lines = lines(spark, data_dir)
    short = all_lines.filter(F.col("weight") <= F.lit(SHORT_LINE_KM))
    return ops.cycle_edges(nodes(spark, data_dir), all_lines, short,
                           state_dir=_state(spark, data_dir, "grid_cycle_edges", SHORT_LINE_KM))


def grid_spanning_forest(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """``src, dst, weight`` of the minimum spanning forest (lines undirected)."""
    return ops.minimum_spanning_forest(
        nodes(spark, data_dir), lines(spark, data_dir),
        state_dir=state_dir or _state(spark, data_dir, "grid_spanning_forest"))


def grid_forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, nodes, forest_lines, total_weight`` per connected part."""
    comps = grid_components(spark, data_dir).select(F.col("node_id").alias("src"), "component")
    forest = grid_spanning_forest(spark, data_dir)
    per_comp = (forest.join(comps.hint("merge"), "src").groupBy("component")
                .agg(F.count(F.lit(1)).alias("forest_lines"), F.sum("weight").alias("total_weight")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    return (sizes.join(per_comp.hint("merge"), "component", "left")
            .select("component", "nodes",
                    F.coalesce("forest_lines", F.lit(0)).cast("bigint").alias("forest_lines"),
                    F.coalesce("total_weight", F.lit(0.0)).alias("total_weight")))


def grid_critical_lines(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """``src, dst, weight, cut_off``: links whose loss would split the network.

    ``cut_off`` counts the nodes in the smaller part, those that a fault there
    leaves without supply. The spanning forest and the connected parts are
    those of the jobs of that name, and their saved rounds are used again.
    """
    parts = grid_components(spark, data_dir).withColumnRenamed("node_id", "id")
    return critical_edges(nodes(spark, data_dir), lines(spark, data_dir), grid_spanning_forest(spark, data_dir), parts,
                          state_dir=state_dir or _state(spark, data_dir, "grid_critical_lines"))


def clean_lines(node_ids: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines merged per direction, invalid lines with their reason)."""
    ids = node_ids.select(F.col("id").alias("_n"), F.lit(True).alias("_k"))
    tagged = (raw.join(ids.withColumnRenamed("_n", "src").withColumnRenamed("_k", "_ks"), "src", "left")
              .join(ids.withColumnRenamed("_n", "dst").withColumnRenamed("_k", "_kd"), "dst", "left"))
    reason = (F.when(F.col("src") == F.col("dst"), F.lit("self-loop"))
              .when(F.col("_ks").isNull(), F.lit("unknown src"))
              .when(F.col("_kd").isNull(), F.lit("unknown dst")))
    tagged = tagged.withColumn("reason", reason)
    valid = (tagged.filter(F.col("reason").isNull())
             .groupBy("src", "dst")
             .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("copies")))
    invalid = tagged.filter(F.col("reason").isNotNull()).select("src", "dst", "weight", "reason")
    return valid, invalid


def grid_lines_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """Write the merged valid lines and the quarantined invalid ones; return the clean table."""
    valid, invalid = clean_lines(nodes(spark, data_dir), lines(spark, data_dir))
    out = output_dir or new_run_dir(spark, "grid_lines_clean")
    invalid.write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid.write.mode("errorifexists").parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


# Result SQL (DuckDB).

GRID_LINES_CLEAN_SQL = """
SELECT src, dst, min(weight) AS weight, count(*)::BIGINT AS copies
FROM grid_lines
WHERE src <> dst AND src IN (SELECT node_id FROM grid_nodes) AND dst IN (SELECT node_id FROM grid_nodes)
GROUP BY src, dst
"""

_KNOWN = """
WITH RECURSIVE known AS (
  SELECT * FROM grid_lines
  WHERE src IN (SELECT node_id FROM grid_nodes) AND dst IN (SELECT node_id FROM grid_nodes)
)
"""

GRID_SHORTEST_DISTANCES_SQL = _KNOWN + """
, best AS (SELECT dst, min(weight) AS w FROM known GROUP BY src, dst)
, step(node, distance) USING KEY (node) AS (
  SELECT 10::BIGINT, 0.0::DOUBLE
  UNION
  SELECT k.dst, min(s.distance + k.weight)
  FROM step s JOIN known k ON k.src = s.node
  LEFT JOIN recurring.step r ON r.node = k.dst
  GROUP BY k.dst
  HAVING min(s.distance + k.weight) < coalesce(min(r.distance), 'infinity'::DOUBLE)
)
SELECT n.node_id, n.name, n.kind, s.distance FROM grid_nodes n LEFT JOIN step s ON s.node = n.node_id
"""


def _labels_sql(chosen: str) -> str:
    # Lowest reachable node id by iterating "take the smallest neighbour label"
    # until no label falls; every node starts as its own label.
    return _KNOWN + f"""
, und AS (
  SELECT src AS a, dst AS b FROM known WHERE src <> dst AND {chosen}
  UNION SELECT dst, src FROM known WHERE src <> dst AND {chosen})
, lab(node, comp) USING KEY (node) AS (
  SELECT node_id, node_id FROM grid_nodes
  UNION
  SELECT u.a, min(l.comp) FROM lab l JOIN und u ON u.b = l.node
  JOIN recurring.lab r ON r.node = u.a
  GROUP BY u.a HAVING min(l.comp) < min(r.comp)
)
"""


GRID_COMPONENTS_SQL = _labels_sql("TRUE") + """
SELECT n.node_id, n.name, n.kind, l.comp AS component
FROM grid_nodes n JOIN lab l ON l.node = n.node_id
"""

GRID_CYCLE_EDGES_SQL = _labels_sql("weight <= 1.0") + """
SELECT k.src, k.dst, k.weight
FROM known k JOIN lab a ON a.node = k.src JOIN lab b ON b.node = k.dst
WHERE a.comp = b.comp
"""
