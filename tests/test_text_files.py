"""Text-file loaders, checked by writing table rows as text and reading them back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_rows import spark_rows
from sparkmine.operators import itemsets
from sparkmine.sources import text_files as tf
from sparkmine.sources.tables import read_table


def write_lines(df, path):
    df.select(F.col("line").alias("value")).coalesce(1).write.text(path)


def test_baskets_round_trip(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "basket_lines")
    write_lines(lines, str(tmp_path / "b"))
    assert spark_rows(tf.read_baskets(spark, str(tmp_path / "b"))) == \
        spark_rows(itemsets.parse_baskets(lines))


def test_interactions(spark, tmp_path):
    good = tmp_path / "good.txt"
    good.write_text("1 10 3\n1 11 2\n2 12 1\n")
    assert [tuple(r) for r in tf.read_interactions(spark, str(good)).collect()] == [
        (1, 10, 3.0), (1, 11, 2.0), (2, 12, 1.0)]
    bad = tmp_path / "bad.txt"
    for line in ["1 10", "1 10 3.5", "1 10 ", "1 10 3 4", "1 10 99999999999", "a 10 3", ""]:
        bad.write_text(f"1 10 3\n{line}\n")
        with pytest.raises(Exception, match="not three integers"):
            tf.read_interactions(spark, str(bad)).collect()


def test_vectors_and_labels(spark, tmp_path):
    tree = tmp_path / "tree.csv"
    tree.write_text("1.5,2,7\n")
    row = tf.read_labeled_vectors(spark, str(tree), label_offset=1).first()
    assert (row.features, row.label) == ([1.5, 2.0], 6.0)
    clus = tmp_path / "clus.csv"
    clus.write_text("0,a,b,c,5,6,ok\n")
    row = tf.read_labeled_vectors(spark, str(clus), drop=(1, 2, 3)).first()
    assert (row.features, row.label) == ([0.0, 5.0, 6.0], "ok")
    vec = tmp_path / "v.txt"
    vec.write_text("1 2 3\n")
    assert tf.read_vectors(spark, str(vec), dims=2).first().features == [1.0, 2.0]


def test_labeled_text_round_trip(spark, sf001, tmp_path):
    subjects = read_table(spark, sf001, "mail_subjects").select(
        F.col("subject").alias("text"), "label").filter(F.col("text").isNotNull())
    subjects.coalesce(1).write.csv(str(tmp_path / "s"), escape='"', quoteAll=True,
                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = tf.read_labeled_text(spark, str(tmp_path / "s"))
    assert spark_rows(got.drop("id")) == spark_rows(subjects)


def test_observations_round_trip(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "load_readings").drop("station_id")
    rows.coalesce(1).write.csv(str(tmp_path / "o"), header=True, nullValue="N/A",
                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = tf.read_observations(spark, str(tmp_path / "o"))
    want = rows.select(*[F.when(F.col(c) != "N/A", F.col(c)).alias(c)
                         if t == "string" else F.col(c) for c, t in rows.dtypes])
    assert spark_rows(got) == spark_rows(want)


def test_time_series_and_stopwords(spark, tmp_path):
    ts = tmp_path / "ts.csv"
    ts.write_text("date,value\n2014-01-02,1.5\n03/01/2014,2\nbad,3\n")
    got = [tuple(r) for r in tf.read_time_series(spark, str(ts), ["yyyy-MM-dd", "dd/MM/yyyy"]).collect()]
    assert [str(g[0])[:10] if g[0] else None for g in got] == ["2014-01-02", "2014-01-03", None]
    sw = tmp_path / "sw.txt"
    sw.write_text("the\nThe\nthe\nand \n")
    assert sorted(r.word for r in tf.read_stopwords(spark, str(sw)).collect()) == ["The", "and ", "the"]


def test_ids_follow_file_order_over_many_splits(spark, tmp_path):
    folder = tmp_path / "v"
    folder.mkdir()
    (folder / "a.txt").write_text("".join(f"{i} 0\n" for i in range(3000)))
    (folder / "b.txt").write_text("".join(f"{i} 0\n" for i in range(3000, 3500)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = tf.read_vectors(spark, str(folder))
        assert rows.rdd.getNumPartitions() > 5
        assert all(r.id == r.features[0] for r in rows.collect())
        assert rows.count() == 3500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
