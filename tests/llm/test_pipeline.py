"""The corpus pipeline on the small data folder."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns
        left = docs.count()
        assert 0.5 * rows < left < rows
        rows = left


def test_run_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    ids = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id")
    assert packed.count() > 0
    assert packed.join(ids, "doc_id", "left_anti").isEmpty()


def test_rows_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("river stone under green light houses morning walk".split()) + str(rng.randint(0, 99))
                      for _ in range(40)) for _ in range(3)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[1]), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "mine") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, n_replaced string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert left.columns == docs.columns
    assert sorted(str(r.text) for r in left.collect()) == sorted([*texts, "None"])
    replaced = corpus_pipeline.hide_personal_data(spark, docs, "unused")
    assert replaced.columns == docs.columns
    assert {r.n_replaced for r in replaced.collect()} == {"mine"}
