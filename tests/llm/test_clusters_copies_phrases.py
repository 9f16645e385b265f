"""Vector clusters, exact duplicates and phrases against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from sparkmine.llm.exact_duplicates import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates, split_buckets
from sparkmine.llm.phrases import collocations
from sparkmine.llm.vector_clusters import cluster_vectors, embedding_clusters
from table_rows import duckdb_rows, spark_rows


def plain_clusters(rows, k, rounds, dims, scale, seed):
    """Nearest centroid by comparing all distances."""
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None]
    centroids = [v for _, v in sorted(named)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, own in groups.items():
            centroids[j] = tuple(sum(c) // len(own) for c in zip(*own))
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def test_clusters_equal_a_full_comparison(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 0, 0.5, 1]) + rng.randint(0, 3) / 16 for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 3), (302, [1.0, None, 0.0, 0.0]), (303, [math.nan, 0.0, 0.0, 0.0]),
             (304, [math.inf, 0.0, 0.0, 0.0]), (5, [0.25] * 4), (None, [0.5] * 4), rows[7], rows[7], (305, [])]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, cluster int, distance int")
    found, centroids = cluster_vectors(vectors, k=12, rounds=4, dims=4, scale=8.0)
    want, final = plain_clusters(rows, 12, 4, 4, 8.0, 2)
    assert spark_rows(found) == sorted(want, key=repr)
    assert [tuple(c) for c in centroids] == final
    few, _ = cluster_vectors(vectors.limit(2), k=12, dims=4)
    assert few.count() == 2
    none, _ = cluster_vectors(vectors.filter("false"), dims=4)
    assert none.collect() == []


def test_components_too_large_for_exact_distances_fail(spark):
    vectors = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(vectors, dims=2)


def test_embedding_inertia_adds_up(spark, sf0001):
    rows = embedding_clusters(spark, sf0001).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    per_cluster = Counter()
    for r in rows:
        per_cluster[r.cluster] += r.distance
    assert all(per_cluster[r.cluster] == r.cluster_inertia for r in rows)


def test_copies_match_sql(spark, sf0001):
    assert spark_rows(document_copies(spark, sf0001)) == duckdb_rows(sf0001, DOCUMENT_COPIES_SQL)


def test_copies_with_odd_rows(spark, make_docs, odd_texts, tmp_path):
    texts = [*odd_texts, "Two\t\n words", "Two words ", " ", None, "only here", "only here", "one"]
    ids = [*range(len(odd_texts)), 900, 901, 902, 903, None, None, None]
    docs = make_docs(texts, ids)
    groups = {}
    for i, t in zip(ids, texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = []
    for text, members in groups.items():
        keep = min((i for i in members if i is not None), default=None)
        want += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in members]
    # Buckets of three entries, so that the directory doubles several times.
    assert spark_rows(exact_duplicates(docs, f"{tmp_path}/small", capacity=3)) == sorted(want, key=repr)
    assert exact_duplicates(make_docs([]), f"{tmp_path}/none").collect() == []


def test_only_full_buckets_are_split():
    assert split_buckets([1, 1, 1, 1, 9, 0, 3, 3], 4) == [0, 0, 0, 0, 1, 2, 3, 4]
    assert split_buckets([0, 0], 4) == [0, 0]


def plain_phrases(docs, min_count, per_language):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        kept = []
        candidates = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        for p, a in candidates.items():
            score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            if inside[p] < a:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:per_language], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def test_phrases_equal_a_full_count(spark, odd_texts, tmp_path):
    rng = random.Random(8)
    words = ["New", "york", "city", "the", "of", "Ähre", "x\x1cy", "river", "stone", "green", "a", "b"]
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ". "])
                                                     for _ in range(rng.randint(0, 80)))) for _ in range(120)]
    docs += [("en", "in the new york city hall of fame ")] * 40 + [("fr", t) for t in odd_texts] + [("en", None), ("en", "...")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    for min_count, best in [(5, 30), (40, 2000)]:
        found = collocations(table, f"file://{tmp_path}/{min_count}", min_count, best)
        assert spark_rows(found) == sorted(plain_phrases(docs, min_count, best), key=repr)
    assert collocations(table.filter("false"), f"file://{tmp_path}/none").collect() == []
