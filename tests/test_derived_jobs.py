"""Rules, load drivers, keywords, daily smoothing, hold-out scores and the cover map."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from table_rows import spark_rows
from sparkmine.operators import itemsets
from sparkmine.plans import articles, baskets, load, mail, terrain
from sparkmine.sources.tables import LOAD_READINGS_SCHEMA


def test_basket_rules_match_direct_counts(spark, sf0001):
    lines = [frozenset(r["items"]) for r in baskets.basket_parse(spark, sf0001).collect()]

    def holding(items):
        return sum(items <= basket for basket in lines)

    want = set()
    for row in baskets.frequent_itemsets_one_percent(spark, sf0001).filter("size > 1").collect():
        for item in row["items"]:
            rest = tuple(i for i in row["items"] if i != item)
            held = holding(set(rest))
            if 5 * row.freq >= 4 * held:
                confidence = row.freq / held
                want.add((rest, item, row.freq, round(confidence, 6), round(confidence * len(lines) / holding({item}), 6)))
    assert set(spark_rows(baskets.basket_rules(spark, sf0001))) == want


def test_high_load_drivers_match_direct_counts(spark, sf0001):
    rows = [(set(r.tokens), r.load) for r in load.load_reading_tokens(spark, sf0001).collect() if r.load is not None]
    overall = sum(x > 14000 for _, x in rows) / len(rows)
    got = load.high_load_drivers(spark, sf0001).orderBy("rank").collect()
    patterns = {tuple(r["items"]): r.freq for r in load.high_load_patterns(spark, sf0001).collect()}
    assert {tuple(r["items"]): r.high_freq for r in got} == patterns
    for r in got:
        freq = sum(set(r["items"]) <= tokens for tokens, _ in rows)
        assert (r.freq, r.high_share) == (freq, pytest.approx(r.high_freq / freq))
        assert r.lift == pytest.approx(r.high_share / overall)
    order = [(-r.high_share, -r.high_freq, r["items"]) for r in got]
    assert order == sorted(order) and [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_rare_conditions_do_not_keep_baskets_apart(spark, tmp_path, monkeypatch):
    # Every reading has a pressure of its own.
    rows = [(1, "20200101", i % 2 * 100, 10, "1", "0", "5", "9", 900.0 + i, None, "1", "0", 15000.0 if i % 2 else 10.0)
            for i in range(200)]
    spark.createDataFrame(rows, LOAD_READINGS_SCHEMA).write.parquet(f"{tmp_path}/load_readings.parquet")
    merge, merged = itemsets.compress_baskets, []

    def counted(*args, **kwargs):
        found = merge(*args, **kwargs)
        merged.append(found.count())
        return found

    monkeypatch.setattr(itemsets, "compress_baskets", counted)
    found = {tuple(r["items"]): (r.high_freq, r.freq) for r in load.high_load_drivers(spark, str(tmp_path)).collect()}
    assert len(found) == 2 ** 8 - 1
    assert (found["time1",], found["dir1",], found["dir1", "time1"]) == ((100, 100), (100, 200), (100, 100))
    assert max(merged) == 2


def test_daily_load_is_smoothed_over_all_days(spark, sf0001):
    loads = defaultdict(list)
    for r in load.readings(spark, sf0001).collect():
        if r.load is not None and len(r.date) == 8:
            loads[r.date].append(r.load)
    x = [sum(v) / len(v) for _, v in sorted(loads.items())]
    n = len(x)

    def extended(j):
        if j < 0:
            return 2 * x[0] - x[-j - 1]
        return x[j] if j < n else 2 * x[-1] - x[2 * n - 1 - j]

    weights = [0.54 - 0.46 * math.cos(2 * math.pi * k / (n - 1)) for k in range(n)]
    half = (n - 1) // 2
    want = [sum(w * extended(i + half - k) for k, w in enumerate(weights)) / sum(weights) for i in range(n)]
    got = load.daily_load_smoothing(spark, sf0001).orderBy("date").collect()
    assert [f"{r.date:%Y%m%d}" for r in got] == sorted(loads)
    assert [r.value for r in got] == pytest.approx(x)
    assert [r.smoothed for r in got] == pytest.approx(want)


def test_keywords_follow_from_the_lemmas(spark, sf0001):
    counts = {r.doc_id: Counter(r.lemmas) for r in articles.article_lemmas(spark, sf0001).collect() if r.lemmas}
    docs = Counter(lemma for c in counts.values() for lemma in c)
    got = defaultdict(list)
    for r in articles.article_keywords(spark, sf0001).orderBy("doc_id", "rank").collect():
        got[r.doc_id].append((r.lemma, r.n, r.weight))
    assert got.keys() == counts.keys()
    for doc, found in got.items():
        weights = {lemma: n * math.log(len(counts) / docs[lemma]) for lemma, n in counts[doc].items()}
        best = sorted(weights.values(), reverse=True)[:10]
        assert [w for _, _, w in found] == pytest.approx(best, abs=2e-6)
        assert all((n, w) == (counts[doc][lemma], pytest.approx(weights[lemma], abs=2e-6)) for lemma, n, w in found)


def test_holdout_scores_count_only_later_mail(spark, sf0001):
    rows = sorted((r.msg_id, r.label) for r in mail.subjects(spark, sf0001).filter("subject IS NOT NULL").collect())
    later = Counter(label for _, label in rows[4 * len(rows) // 5:] if label is not None)
    got = mail.spam_holdout_evaluation(spark, sf0001).collect()
    for name in ("squared", "smoothed"):
        own = [r for r in got if r.scoring == name]
        assert {r.label: r.n for r in own if r.n} == later
        right = sum(r.recall * r.n for r in own)
        assert all(r.accuracy == pytest.approx(right / sum(later.values())) for r in own)


def test_cover_map_reuses_the_saved_tree(spark, sf0001, tmp_path, monkeypatch):
    models = str(tmp_path / "models")
    first = spark_rows(terrain.cover_type_map(spark, sf0001, models))
    monkeypatch.setattr(terrain, "_fitted_tree", lambda *_: pytest.fail("fitted again"))
    assert spark_rows(terrain.cover_type_map(spark, sf0001, models)) == first
    assert first and all(1 <= cover <= 7 and 1 / 7 <= share <= 1 for _, cover, share in first)
    assert len({row[1:] for row in first}) <= 16
