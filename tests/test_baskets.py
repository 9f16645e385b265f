"""Transaction parsing and frequent itemsets."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators import itemsets as ops
from sparkmine.plans import baskets as plans

# Nine small baskets; with a minimum count of 2 they hold 13 frequent itemsets.
SMALL = ["t1 1 2 5", "t2 2 4", "t3 2 3", "t4 1 2 4", "t5 1 3", "t6 2 3", "t7 1 3",
         "t8 1 2 3 5", "t9 1 2 3"]


def brute_force(lines, min_count, max_size=None):
    baskets = []
    for line in lines:
        toks = [t for t in line.split(" ") if t]
        baskets.append(frozenset(toks[1:]))
    items = sorted({i for b in baskets for i in b})
    found = {}
    size = 1
    while max_size is None or size <= max_size:
        level = {}
        for combo in combinations(items, size):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= min_count:
                level[combo] = c
        if not level:
            break
        found.update(level)
        size += 1
    return found


def mined(spark, lines, min_count, max_size=None, weighted=False):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    baskets = ops.parse_baskets(df)
    if weighted:
        baskets = ops.compress_baskets(baskets)
    result = ops.frequent_itemsets(baskets, min_count, len(lines), max_size=max_size,
                                   weight="weight" if weighted else None)
    return {tuple(r["items"]): r["freq"] for r in result.collect()}


def test_small_baskets_match_brute_force(spark):
    got = mined(spark, SMALL, 2)
    assert got == brute_force(SMALL, 2)
    assert len(got) == 13
    assert got[("1", "2", "5")] == 2


def test_odd_lines_repeats_and_weights(spark):
    # Repeated items, double and trailing spaces, id-only and empty lines.
    lines = SMALL + ["t10 1  1 2 ", "t11", "", "t1 1 2 5", "t12 A a 1"]
    want = brute_force(lines, 2)
    assert mined(spark, lines, 2) == want
    assert mined(spark, lines, 2, weighted=True) == want
    assert mined(spark, lines, 2, max_size=2) == {k: v for k, v in want.items() if len(k) <= 2}


def test_parse_edge_cases(spark):
    df = spark.createDataFrame([("  x9 b a b ",), ("",), ("id",)], "line string")
    rows = ops.parse_baskets(df).collect()
    assert [(r.tid, r.items) for r in rows] == [("x9", ["a", "b"]), (None, []), ("id", [])]


def test_min_count_is_exact():
    assert ops.min_count_for("0.01", 700) == 7
    assert ops.min_count_for("0.01", 7052) == 71
    assert ops.min_count_for("0.85", 7052, rounding="floor") == 5994
    assert ops.min_count_for("0.25", 9, rounding="floor") == 2


def test_fpgrowth_agrees_with_level_miner(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/basket_lines.parquet")
    baskets = ops.parse_baskets(lines)
    n = lines.count()
    c = ops.min_count_for("0.01", n)
    ours = spark_rows(ops.frequent_itemsets(baskets, c, n))
    mllib = spark_rows(ops.fpgrowth_itemsets(baskets, c, n))
    assert ours == mllib


def test_subsets_of_frequent_are_frequent(spark, sf001):
    rows = plans.frequent_itemsets_one_percent(spark, sf001).collect()
    freq = {tuple(r["items"]): r["freq"] for r in rows}
    for items, f in freq.items():
        for sub in combinations(items, len(items) - 1):
            if sub:
                assert freq[sub] >= f


@pytest.mark.parametrize("name", [
    "basket_parse", "basket_compress", "item_support", "item_ranks",
    "itemset_support_counts", "itemset_candidates", "bounded_itemsets_one_percent",
])
def test_against_sql(spark, sf001, name):
    sql = getattr(plans, name.upper() + "_SQL")
    got = spark_rows(getattr(plans, name)(spark, sf001))
    assert got == duckdb_rows(sf001, sql)


def test_bounded_equals_unbounded_up_to_three(spark, sf001):
    bounded = spark_rows(plans.bounded_itemsets_one_percent(spark, sf001))
    full = plans.frequent_itemsets_one_percent(spark, sf001).filter(F.col("size") <= 3)
    assert bounded == spark_rows(full)


def test_text_output_round_trip(spark, sf001):
    lines = plans.itemset_text_output(spark, sf001).collect()
    full = plans.frequent_itemsets_one_percent(spark, sf001).collect()
    assert len(lines) == len(full)
    want = {(r["size"], ",".join(r["items"]) + ":" + f"{r['support']:.6f}") for r in full}
    assert {(r["size"], r["line"]) for r in lines} == want


def test_encode_decodes_back(spark, sf001):
    encoded = plans.basket_encode(spark, sf001)
    ranks = plans.item_ranks(spark, sf001)
    assert encoded.count() == spark.read.parquet(f"{sf001}/basket_lines.parquet").count()
    back = {r["item_rank"]: r["item"] for r in ranks.collect()}
    parsed = sorted((r.tid or "", tuple(r.items)) for r in plans.basket_parse(spark, sf001).collect())
    decoded = sorted((r.tid or "", tuple(sorted(back[x] for x in r.ranks)))
                     for r in encoded.collect())
    assert parsed == decoded


def test_high_support_jobs(spark, sf001):
    fp = spark_rows(plans.fp_growth_itemsets(spark, sf001))
    ap = spark_rows(plans.apriori_itemsets(spark, sf001))
    assert fp and ap
    assert all(r[3] >= 0.85 - 1e-9 or r[3] * 7052 >= 5994 for r in fp)


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_pair_candidates_blocks(spark, block):
    level = spark.createDataFrame([([r],) for r in range(1, 12)], "ranks array<bigint>")
    got = sorted(tuple(r.ranks) for r in ops.pair_candidates(level, block=block).collect())
    assert got == [(a, b) for a in range(1, 12) for b in range(a + 1, 12)]
