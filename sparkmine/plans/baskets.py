"""Jobs over the transaction file ``basket_lines``.

Every line is a basket: its first space-separated token is the basket id, the
rest are case-sensitive item codes, each counted once per basket. N, the
basket count, is the number of lines, empty and repeated ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.lines import basket_items, basket_tid
from sparkmine.operators import itemsets as ops
from sparkmine.session import checkpointed, new_run_dir
from sparkmine.sources.tables import ROW_POS, read_table

ONE_PERCENT = "0.01"
EIGHTY_FIVE_PERCENT = "0.85"


def _lines(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines", with_position=with_position)


def _baskets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    lines = _lines(spark, data_dir)
    return ops.parse_baskets(lines), lines.count()


def basket_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tid, items`` for every line: the id token and the distinct sorted items."""
    return ops.parse_baskets(_lines(spark, data_dir))


def basket_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """``items, weight``: identical item sets merged, weight = their line count."""
    baskets, _ = _baskets(spark, data_dir)
    return ops.compress_baskets(baskets)


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item, freq, support``: baskets holding each item and their share."""
    baskets, n = _baskets(spark, data_dir)
    return ops.item_support(baskets, n)


def item_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item, freq, item_rank``: items numbered from 1 by falling frequency."""
    baskets, _ = _baskets(spark, data_dir)
    counts = ops.item_counts(baskets)
    return ops.rank_items(counts).select("item", "freq", "item_rank")


def basket_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tid, ranks``: each line's items as ascending frequency ranks."""
    lines = _lines(spark, data_dir, with_position=True)
    rows = lines.select(ROW_POS, basket_tid(F.col("line")).alias("tid"),
                        basket_items(F.col("line")).alias("items"))
    counts = ops.item_counts(rows)
    ranks = ops.rank_items(counts)
    encoded = ops.encode_rows(rows, ranks)
    return encoded.select("tid", F.col("ranks").cast("array<bigint>").alias("ranks"))


def _one_percent_levels(spark: SparkSession, data_dir: str, max_size: int | None):
    baskets, n = _baskets(spark, data_dir)
    min_count = ops.min_count_for(ONE_PERCENT, n)
    levels, ranks = ops.mine_levels(baskets, min_count, max_size)
    return levels, ranks, n, min_count


def itemset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 candidates whose three pairs are all frequent at 1% support."""
    levels, ranks, _, _ = _one_percent_levels(spark, data_dir, max_size=2)
    if len(levels) < 2:
        return spark.createDataFrame([], "items array<string>")
    candidates = ops.extend_candidates(levels[1].select("ranks"), 3)
    return ops.decode_ranks(candidates, ranks).select("items")


def itemset_support_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of two frequent items (1% support) with its basket count, zeros kept."""
    baskets, n = _baskets(spark, data_dir)
    min_count = ops.min_count_for(ONE_PERCENT, n)
    ranks, encoded = ops.prepare_encoded(baskets, min_count)
    pairs = ops.pair_candidates(ranks.select(F.array("item_rank").alias("ranks")))
    counted = ops.count_candidates(encoded, pairs, 2)
    with_zeros = (pairs.join(counted, "ranks", "left")
                  .select("ranks", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq")))
    return ops.decode_ranks(with_zeros, ranks).select("items", "freq")


def frequent_itemsets_one_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """All itemsets, any size, in at least ceil(1% of N) baskets."""
    baskets, n = _baskets(spark, data_dir)
    return ops.frequent_itemsets(baskets, ops.min_count_for(ONE_PERCENT, n), n)


def bounded_itemsets_one_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of one to three items at 1% support, over merged weighted baskets."""
    baskets, n = _baskets(spark, data_dir)
    merged = ops.compress_baskets(baskets)
    return ops.frequent_itemsets(merged, ops.min_count_for(ONE_PERCENT, n), n,
                                 max_size=3, weight="weight")


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """If-then rules between items at 1% support and 80% confidence.

    Every part of a frequent itemset is frequent too, so all counts that a rule
    needs are in the mined itemsets.
    """
    baskets, n = _baskets(spark, data_dir)
    found = checkpointed(ops.frequent_itemsets(baskets, ops.min_count_for(ONE_PERCENT, n), n))
    rules = (found.filter("size > 1").select("items", "freq", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq"))
    held = found.select(F.col("items").alias("antecedent"), F.col("freq").alias("_if"))
    single = found.filter("size = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_then"))
    return (rules.join(held, "antecedent").filter(F.col("freq") * 5 >= F.col("_if") * 4).join(single, "consequent")
            .withColumn("confidence", F.col("freq") / F.col("_if"))
            .select("antecedent", "consequent", "freq", "confidence",
                    (F.col("confidence") / (F.col("_then") / F.lit(float(n)))).alias("lift")))


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per itemset size of the 1% itemsets."""
    return ops.itemsets_by_size(frequent_itemsets_one_percent(spark, data_dir))


def itemset_text_output(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write the 1% itemsets as ``a,b:support`` lines, one folder per size.

    Returns ``size, line`` read back from what was written.
    """
    out = output_dir or new_run_dir(spark, "itemset_text_output")
    ops.write_itemsets(frequent_itemsets_one_percent(spark, data_dir), out)
    return (spark.read.text(out)
            .select(F.col("size").cast("int").alias("size"), F.col("value").alias("line")))


def fp_growth_itemsets(spark: SparkSession, data_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """All itemsets at 85% support (floor of 0.85 N), baskets merged first.

    The itemsets are also written as text, one folder per size.
    """
    baskets, n = _baskets(spark, data_dir)
    merged = ops.compress_baskets(baskets)
    min_count = ops.min_count_for(EIGHTY_FIVE_PERCENT, n, rounding="floor")
    result = ops.frequent_itemsets(merged, min_count, n, weight="weight")
    ops.write_itemsets(result, output_dir or new_run_dir(spark, "fp_growth_itemsets"))
    return result


def apriori_itemsets(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Itemsets of up to 8 items at 85% support (ceiling), each level written as found."""
    baskets, n = _baskets(spark, data_dir)
    min_count = ops.min_count_for(EIGHTY_FIVE_PERCENT, n)
    out = output_dir or new_run_dir(spark, "apriori_itemsets")

    def write_level(size: int, level: DataFrame) -> None:
        with_support = level.withColumn("support", F.col("freq") / F.lit(float(n)))
        (with_support.select(ops.itemset_line().alias("value"))
         .write.mode("errorifexists").text(f"{out}/size={size}"))

    return ops.frequent_itemsets(baskets, min_count, n, max_size=8, on_level=write_level)


# Result SQL (DuckDB) for the jobs whose result SQL can state directly.
# Each reads the raw tables as views named after them.

_PARSED_BASKETS = """
WITH tokens AS (
  SELECT list_filter(string_split(line, ' '), lambda t: t <> '') AS toks FROM basket_lines
), parsed AS (
  SELECT toks[1] AS tid, list_sort(list_distinct(toks[2:])) AS items FROM tokens
), item_freq AS (
  SELECT item, count(*)::BIGINT AS freq FROM (SELECT unnest(items) AS item FROM parsed) GROUP BY item
), n AS (SELECT count(*) AS n FROM basket_lines)
"""

BASKET_PARSE_SQL = _PARSED_BASKETS + "SELECT tid, items FROM parsed"

BASKET_COMPRESS_SQL = _PARSED_BASKETS + """
SELECT items, count(*)::BIGINT AS weight FROM parsed GROUP BY items
"""

ITEM_SUPPORT_SQL = _PARSED_BASKETS + """
SELECT item, freq, freq / n AS support FROM item_freq, n
"""

ITEM_RANKS_SQL = _PARSED_BASKETS + """
SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS item_rank FROM item_freq
"""

ITEMSET_SUPPORT_COUNTS_SQL = _PARSED_BASKETS + """
, frequent AS (SELECT item FROM item_freq, n WHERE freq >= ceil(n * 0.01))
, pairs AS (SELECT a.item AS x, b.item AS y FROM frequent a JOIN frequent b ON a.item < b.item)
, held AS (
  SELECT x, y, count(*)::BIGINT AS freq FROM parsed JOIN pairs
    ON list_contains(items, x) AND list_contains(items, y) GROUP BY x, y)
SELECT [pairs.x, pairs.y] AS items, coalesce(held.freq, 0)::BIGINT AS freq
FROM pairs LEFT JOIN held USING (x, y)
"""

_ONE_PERCENT_UP_TO_THREE = _PARSED_BASKETS + """
, minc AS (SELECT ceil(n * 0.01) AS c FROM n)
, l1 AS (SELECT [item] AS items, freq FROM item_freq, minc WHERE freq >= c)
, c2 AS (SELECT [a.items[1], b.items[1]] AS items FROM l1 a JOIN l1 b ON a.items[1] < b.items[1])
, l2 AS (
  SELECT c2.items, count(*)::BIGINT AS freq FROM c2 JOIN parsed ON list_has_all(parsed.items, c2.items)
  GROUP BY c2.items HAVING count(*) >= (SELECT c FROM minc))
, c3 AS (
  SELECT [a.items[1], a.items[2], b.items[2]] AS items FROM l2 a JOIN l2 b
    ON a.items[1] = b.items[1] AND a.items[2] < b.items[2]
  WHERE [a.items[2], b.items[2]] IN (SELECT items FROM l2))
, l3 AS (
  SELECT c3.items, count(*)::BIGINT AS freq FROM c3 JOIN parsed ON list_has_all(parsed.items, c3.items)
  GROUP BY c3.items HAVING count(*) >= (SELECT c FROM minc))
"""

ITEMSET_CANDIDATES_SQL = _ONE_PERCENT_UP_TO_THREE + "SELECT items FROM c3"

BOUNDED_ITEMSETS_ONE_PERCENT_SQL = _ONE_PERCENT_UP_TO_THREE + """
SELECT items, len(items)::INTEGER AS size, freq, freq / n AS support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3), n
"""
