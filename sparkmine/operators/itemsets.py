"""Frequent itemset mining over weighted baskets.

Baskets are ``items array<string>`` (distinct, sorted) with an optional weight,
the number of identical baskets merged into the row. The miner works level by
level (Agrawal and Srikant, 1994):

1. count items and keep those reaching the minimum count;
2. number the frequent items by falling count, rewrite each basket as the
   ascending list of its frequent-item numbers, and merge identical baskets;
3. for each size k, build the size-k candidates from the size k-1 itemsets
   that share all but their last item, drop those with an infrequent subset,
   and count them with a containment join keyed on the candidate's rarest
   item (its largest number), so a basket meets only candidates whose rarest
   item it holds.

Each level is checkpointed, which cuts the lineage between levels. Counting
is a join followed by a partial aggregation, so no basket, item or candidate is
ever collected into one task; a hot item splits across tasks through adaptive
skew-join handling.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.lines import basket_items, basket_tid
from sparkmine.operators.ranking import dense_number
from sparkmine.session import checkpointed


def min_count_for(support: float | str, n_baskets: int, rounding: str = "ceil") -> int:
    """Exact minimum count for a support share of ``n_baskets``.

    ``support`` is read as the decimal it is written as, so 0.01 * 700 is 7,
    not 7.000000000000001 rounded up to 8.
    """
    exact = Fraction(str(support)) * n_baskets
    count = math.ceil(exact) if rounding == "ceil" else math.floor(exact)
    return max(count, 1)


def parse_baskets(lines: DataFrame, line: str = "line") -> DataFrame:
    """Transaction lines to ``tid, items``: first token, then the distinct rest."""
    col = F.col(line)
    return lines.select(basket_tid(col).alias("tid"), basket_items(col).alias("items"))


def compress_baskets(baskets: DataFrame, items: str = "items",
                     weight: str | None = None) -> DataFrame:
    """Merge identical item sets into ``items, weight``."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return (baskets.select(F.col(items).alias("items"), w.alias("weight"))
            .groupBy("items").agg(F.sum("weight").alias("weight")))


def keep_items(baskets: DataFrame, kept: list[str], items: str = "items") -> DataFrame:
    """The baskets with the ``kept`` items only, a short list; a basket may end up empty."""
    return baskets.withColumn(items, F.array_intersect(items, F.array(*map(F.lit, kept)).cast("array<string>")))


def item_counts(baskets: DataFrame, items: str = "items",
                weight: str | None = None) -> DataFrame:
    """``item, freq``: the weighted number of baskets holding each item."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return (baskets.select(F.explode(items).alias("item"), w.alias("w"))
            .groupBy("item").agg(F.sum("w").alias("freq")))


def item_support(baskets: DataFrame, n_baskets: int, items: str = "items",
                 weight: str | None = None, min_count: int = 0) -> DataFrame:
    """``item, freq, support`` for items in at least ``min_count`` baskets."""
    counts = item_counts(baskets, items, weight)
    if min_count > 0:
        counts = counts.filter(F.col("freq") >= min_count)
    return counts.withColumn("support", F.col("freq") / F.lit(float(n_baskets)))


def rank_items(counts: DataFrame) -> DataFrame:
    """Add ``item_rank``: 1.. by falling ``freq``, ties by item code point."""
    return dense_number(counts, [F.col("freq").desc(), F.col("item").asc()], "item_rank")


def encode_rows(rows: DataFrame, ranks: DataFrame, items: str = "items",
                out: str = "ranks") -> DataFrame:
    """Replace ``items`` by the ascending ranks of those found in ``ranks``.

    The other columns must identify a row; they are the regrouping key. Items
    missing from ``ranks`` are dropped, and a row without ranked items keeps an
    empty list.
    """
    others = [c for c in rows.columns if c not in (items,)]
    exploded = rows.select(*others, F.explode_outer(items).alias("item"))
    looked_up = exploded.join(ranks.select("item", "item_rank"), "item", "left")
    return (looked_up.groupBy(*others)
            .agg(F.array_sort(F.collect_list("item_rank")).alias(out)))


def decode_ranks(itemsets: DataFrame, ranks: DataFrame, col: str = "ranks") -> DataFrame:
    """Turn rank lists back into item lists sorted by code point."""
    others = [c for c in itemsets.columns if c != col]
    exploded = itemsets.select(F.col(col).alias("_key"), *others,
                               F.explode(col).alias("item_rank"))
    named = exploded.join(ranks.select("item_rank", "item"), "item_rank")
    return (named.groupBy("_key", *others)
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .drop("_key"))


def pair_candidates(level1: DataFrame, block: int = 1024) -> DataFrame:
    """All pairs of two different frequent items, as ascending rank lists.

    The pairs are the result itself, so their number is quadratic in the
    frequent items. They are built by an equi-join over blocks of ``block``
    consecutive ranks: an item in block i meets the items of every block
    j >= i under the key (i, j), so each block pair is its own join group and
    no side is broadcast whole.
    """
    ranks = level1.select(F.element_at("ranks", 1).alias("r"))
    top = ranks.agg(F.max("r")).first()[0] or 0
    last_block = max(0, (int(top) - 1) // block)
    blk = F.floor((F.col("r") - 1) / block).cast("long")
    left = ranks.select(F.col("r").alias("a"), blk.alias("i")).select(
        "a", "i", F.explode(F.sequence("i", F.lit(last_block).cast("long"))).alias("j"))
    right = ranks.select(F.col("r").alias("b"), blk.alias("j")).select(
        "b", "j", F.explode(F.sequence(F.lit(0).cast("long"), "j")).alias("i"))
    return (left.join(right, ["i", "j"])
            .filter(F.col("a") < F.col("b"))
            .select(F.array("a", "b").alias("ranks")))


def extend_candidates(level: DataFrame, size: int) -> DataFrame:
    """Size ``size`` candidates from frequent itemsets of size ``size - 1``.

    Two itemsets sharing their first ``size - 2`` ranks join into one
    candidate; a candidate is kept only if every subset one smaller is
    frequent (the two parents are by construction).
    """
    if size == 2:
        return pair_candidates(level)
    prefix_len = size - 2
    left = level.select(F.slice("ranks", 1, prefix_len).alias("prefix"),
                        F.element_at("ranks", -1).alias("last_a"))
    right = level.select(F.slice("ranks", 1, prefix_len).alias("prefix"),
                         F.element_at("ranks", -1).alias("last_b"))
    joined = (left.join(right, "prefix")
              .filter(F.col("last_a") < F.col("last_b"))
              .select(F.concat("prefix", F.array("last_a", "last_b")).alias("ranks")))
    # Subsets that drop one of the first size-2 positions; the parents cover the rest.
    subsets = joined.select(
        "ranks",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(prefix_len)),
            lambda i: F.concat(F.slice("ranks", 1, i - 1),
                               F.slice("ranks", i + 1, size)))).alias("subset"))
    missing = subsets.join(level.select(F.col("ranks").alias("subset")), "subset", "left_anti")
    return joined.join(missing.select("ranks"), "ranks", "left_anti")


def count_pairs(encoded: DataFrame) -> DataFrame:
    """``ranks, freq`` of every pair of items that some basket holds, from the baskets' own pairs."""
    pairs = F.flatten(F.transform("ranks", lambda a, i: F.transform(
        F.slice("ranks", i + 2, F.size("ranks")), lambda b: F.array(a, b))))
    return (encoded.select(F.explode(pairs).alias("ranks"), "weight")
            .groupBy("ranks").agg(F.sum("weight").alias("freq")))


def count_candidates(encoded: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """``ranks, freq``: weighted count of baskets holding each candidate.

    ``encoded`` holds ``ranks`` (ascending) and ``weight``. Candidates without a
    holding basket are absent.
    """
    if size == 2:
        return count_pairs(encoded).join(candidates.select("ranks"), "ranks", "left_semi")
    # A candidate's other items come before its largest, so only those travel with the key.
    baskets = (encoded.filter(F.size("ranks") >= size)
               .select("ranks", "weight", F.posexplode("ranks").alias("pos", "key"))
               .filter(F.col("pos") >= size - 1)
               .select(F.slice("ranks", F.lit(1), F.col("pos")).alias("basket"), "weight", "key"))
    keyed = candidates.select("ranks", F.element_at("ranks", -1).alias("key"))
    matched = (baskets.join(keyed, "key")
               .filter(F.forall(F.slice("ranks", 1, size - 1),
                                lambda r: F.array_contains("basket", r))))
    return matched.groupBy("ranks").agg(F.sum("weight").alias("freq"))


def prepare_encoded(baskets: DataFrame, min_count: int, items: str = "items",
                    weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Frequent-item dictionary and the rank-encoded, merged baskets."""
    # Saved once, so that the row numbers stay the same if a task is repeated.
    merged = checkpointed(compress_baskets(baskets, items, weight)
                          .withColumn("_id", F.monotonically_increasing_id()))
    counts = item_counts(merged, "items", "weight").filter(F.col("freq") >= min_count)
    ranks = checkpointed(rank_items(counts))
    encoded = (encode_rows(merged, ranks)
               .filter(F.size("ranks") >= 2)
               .groupBy("ranks").agg(F.sum("weight").alias("weight")))
    return ranks, checkpointed(encoded)


def mine_levels(baskets: DataFrame, min_count: int, max_size: int | None = None,
                items: str = "items", weight: str | None = None,
                on_level: Callable[[int, DataFrame], None] | None = None,
                ) -> tuple[list[DataFrame], DataFrame]:
    """Frequent itemsets level by level, as rank lists.

    Returns the list of levels (``ranks, freq``; level 1 first) and the item
    dictionary (``item, freq, item_rank``). ``on_level(size, itemsets)`` is
    called with each decoded level as soon as it is known.
    """
    ranks, encoded = prepare_encoded(baskets, min_count, items, weight)
    level = ranks.select(F.array("item_rank").alias("ranks"), "freq")
    levels = [level]
    if on_level:
        on_level(1, decode_ranks(level, ranks))
    size = 2
    if level.isEmpty():
        return levels, ranks
    while max_size is None or size <= max_size:
        if size == 2:
            counted = count_pairs(encoded)
        else:
            candidates = checkpointed(extend_candidates(level.select("ranks"), size))
            if candidates.isEmpty():
                break
            counted = count_candidates(encoded, candidates, size)
        level = checkpointed(counted.filter(F.col("freq") >= min_count))
        if level.isEmpty():
            break
        levels.append(level)
        if on_level:
            on_level(size, decode_ranks(level, ranks))
        size += 1
    return levels, ranks


def frequent_itemsets(baskets: DataFrame, min_count: int, n_baskets: int,
                      max_size: int | None = None, items: str = "items",
                      weight: str | None = None,
                      on_level: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets, up to ``max_size`` items.

    Returns ``items array<string>, size int, freq bigint, support double``
    with items sorted by code point.
    """
    levels, ranks = mine_levels(baskets, min_count, max_size, items, weight, on_level)
    union = levels[0]
    for level in levels[1:]:
        union = union.unionByName(level)
    decoded = decode_ranks(union, ranks)
    return decoded.select(
        "items",
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"))


def count_itemsets(baskets: DataFrame, itemsets: DataFrame, items: str = "items") -> DataFrame:
    """``itemsets`` that some basket holds, with ``freq``: how many baskets hold all of their ``items``."""
    ranks, encoded = prepare_encoded(baskets, 1, items)
    wanted = checkpointed(encode_rows(itemsets.select("items", F.col("items").alias("_set")), ranks))
    found = wanted.filter(F.size("ranks") == 1).join(
        ranks.select(F.array("item_rank").alias("ranks"), "freq"), "ranks")
    longest = wanted.agg(F.max(F.size("ranks"))).first()[0] or 0
    for size in range(2, longest + 1):
        same = wanted.filter(F.size("ranks") == size)
        found = found.unionByName(same.join(count_candidates(encoded, same, size), "ranks"))
    return itemsets.join(found.select(F.col("_set").alias("items"), F.col("freq").cast("bigint").alias("freq")), "items")


def fpgrowth_itemsets(baskets: DataFrame, min_count: int, n_baskets: int,
                      items: str = "items", num_partitions: int | None = None) -> DataFrame:
    """The same itemsets through MLlib's parallel FP-growth (unweighted only).

    MLlib derives its count as ceil(minSupport * n); passing (c - 0.5) / n makes
    that exactly ``c``. Rows must be baskets, not merged weights.
    """
    from pyspark.ml.fpm import FPGrowth

    miner = FPGrowth(itemsCol=items, minSupport=(min_count - 0.5) / n_baskets,
                     minConfidence=1.0)
    if num_partitions:
        miner = miner.setNumPartitions(num_partitions)
    model = miner.fit(baskets.select(items).filter(F.col(items).isNotNull()))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"))


def itemset_line(items: str = "items", value: str = "support", fmt: str = "%.6f"):
    """``a,b,c:0.123456`` text for one itemset."""
    return F.concat(F.array_join(items, ","), F.lit(":"), F.format_string(fmt, F.col(value)))


def write_itemsets(itemsets: DataFrame, path: str, fmt: str = "%.6f") -> None:
    """Write one ``items:support`` line per itemset, one folder per size."""
    (itemsets.select("size", itemset_line(fmt=fmt).alias("value"))
     .write.mode("errorifexists").partitionBy("size").text(path))


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """One row per size: the count and the sorted ``a,b:freq`` strings.

    A report row holds all itemsets of its size; for large results write them
    with ``write_itemsets`` instead.
    """
    text = F.concat(F.array_join("items", ","), F.lit(":"), F.col("freq").cast("string"))
    return (itemsets.select("size", text.alias("s"))
            .groupBy("size")
            .agg(F.count(F.lit(1)).alias("n_itemsets"),
                 F.array_sort(F.collect_list("s")).alias("itemsets"))
            .select(F.col("size").cast("int"), "n_itemsets", "itemsets"))
