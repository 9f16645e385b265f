"""Distributed numbering and prefix sums against their one-task equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmine.operators.ranking import dense_number
from sparkmine.operators.series import number_within, prefix_sums


def test_dense_number_matches_row_number(spark):
    rng = random.Random(11)
    rows = [(f"k{i:05d}", rng.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "item string, freq long").repartition(13)
    order = [F.col("freq").desc(), F.col("item").asc()]
    got = {r.item: r.n for r in dense_number(df, order, "n", num_partitions=7).collect()}
    want = {r.item: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
            .collect()}
    assert got == want


def test_number_within_groups(spark):
    rows = [(g, t) for g in range(5) for t in random.Random(g).sample(range(1000), 50 + g)]
    df = spark.createDataFrame(rows, "g long, t long")
    got = {(r.g, r.t): r.p for r in number_within(df, ["g"], [F.col("t")], "p").collect()}
    for g in range(5):
        ts = sorted(t for gg, t in rows if gg == g)
        assert [got[(g, t)] for t in ts] == list(range(len(ts)))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_prefix_sums_blocks(spark, block):
    rng = random.Random(block)
    rows = [(g, i, float(rng.randint(-5, 5))) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g long, i long, v double")
    got = {(r.g, r.i): r.cum_v for r in prefix_sums(df, ["g"], "i", ["v"], block=block).collect()}
    for g in range(3):
        total = 0.0
        for i in range(40):
            total += rows[g * 40 + i][2]
            assert got[(g, i)] == pytest.approx(total)
