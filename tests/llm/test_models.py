"""The trained models: language scores, toxicity and quality."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparkmine.llm import toxicity, toxicity_model
from sparkmine.llm.ngram_model import Scorer, discounts, score_texts, train_ngram_model
from sparkmine.llm.quality import measure, quality_rules
from sparkmine.llm.toxicity import score_toxicity
from sparkmine.llm.words import hash_words


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


def plain_triple_model(texts):
    """Log10 probability of a text by the textbook formulas, from plain dictionaries."""
    triples = Counter(t for text in texts for t in zip([0, 0, *tokens(text)], [0, *tokens(text)], tokens(text)))
    pairs = Counter((b, c) for _, b, c in triples)
    words = Counter(c for _, c in pairs)

    def cuts(counts):
        return discounts(np.array([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]))

    def order(counts):
        """Per context: the sum of its counts, and what the discounts take off them."""
        cut, total, off = cuts(counts), defaultdict(int), defaultdict(float)
        for key, n in counts.items():
            total[key[:-1]] += n
            off[key[:-1]] += cut[min(n, 3)]

        def chance(key, lower):
            if key[:-1] not in total:
                return lower
            n = counts[key]
            return (n - cut[min(n, 3)] + off[key[:-1]] * lower) / total[key[:-1]]

        return chance

    third, second, cut = order(triples), order(pairs), cuts(words)
    spare = sum(cut[min(n, 3)] for n in words.values()) + 1e-3

    def score(text):
        logs = 0.0
        for key in zip([0, 0, *tokens(text)], [0, *tokens(text)], tokens(text)):
            n = words[key[2]]
            single = (n - cut[min(n, 3)] + spare / (len(words) + 1)) / (len(pairs) + 1e-3)
            logs += math.log10(third(key, second(key[1:], single)))
        return logs

    return score


def test_language_scores(spark, make_docs, odd_texts, tmp_path):
    docs = make_docs(odd_texts)
    model = train_ngram_model(docs.filter("doc_id % 3 <> 0"), f"file://{tmp_path}/model")
    counts = Counter(w for i, t in enumerate(odd_texts) if i % 3 for w in tokens(t))
    total, size = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (total, size)
    plain = plain_triple_model([t for i, t in enumerate(odd_texts) if i % 3])
    for r in score_texts(docs, model).collect():
        words = tokens(odd_texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words))
        assert math.isclose(r.score, plain(odd_texts[r.doc_id]), rel_tol=1e-9)
    # After any words, the chances of all known words and one unknown add up to 1.
    scorer, known = Scorer(model), list(counts)
    seen = tokens(odd_texts[10])
    for before in [[], seen[:1], seen[:2], seen[3:5], [seen[0], b"never-seen"], [b"never-seen", seen[0]]]:
        texts = [hash_words([*before, w]) for w in [*known, b"not-seen-either"]]
        alone = scorer.score([hash_words(before)])[2][0] if before else 0
        assert abs((10 ** (scorer.score(texts)[2] - alone)).sum() - 1) < 1e-6


def test_language_scores_do_not_depend_on_shards(make_docs, odd_texts, tmp_path, monkeypatch):
    docs = make_docs(odd_texts)

    def scores(name):
        model = train_ngram_model(docs, f"file://{tmp_path}/{name}")
        return len(model.triple_files), [r.score for r in score_texts(docs, model).orderBy("doc_id").collect()]

    one, expected = scores("one")
    monkeypatch.setattr("sparkmine.llm.ngram_model.SHARD_BYTES", 20_000)
    several, found = scores("several")
    assert one < several
    assert np.allclose(found, expected)


def test_language_model_reads_the_texts_three_times(spark, make_docs, odd_texts, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    train_ngram_model(make_docs(odd_texts).withColumn("text", counted("text")), f"file://{tmp_path}/model")
    # For their size, their words and their word numbers; triples come from the numbers.
    assert reads.value == 3 * len(odd_texts)


def test_language_model_files_are_small(make_docs, tmp_path):
    rng = random.Random(7)
    # Made up for the test: nearly every triple and pair of words comes once, which takes the most room.
    docs = make_docs([" ".join(f"w{rng.randrange(3000)}" for _ in range(1000)) for _ in range(200)])
    model = train_ngram_model(docs, f"file://{tmp_path}/model")
    triples, pairs = (sum(n for _, n in files) for files in (model.triple_files, model.ended_files))
    assert triples > pairs > 190_000
    saved = sum(path.stat().st_size for path in (tmp_path / "model").glob("*.bin"))
    assert saved < 6 * triples + 12 * pairs + 50 * model.vocabulary


def test_model_of_no_texts(make_docs, tmp_path):
    model = train_ngram_model(make_docs([]), f"file://{tmp_path}/model")
    assert [r.n_known for r in score_texts(make_docs(["a b", None]), model).collect()] == [0, 0]


def prose(rng, extra=(), words=60):
    plain = ["river", "stone", "walks", "under", "green", "light", "many", "the", "of", "and", "houses", "morning"]
    return " ".join(rng.choice(plain) for _ in range(words - len(extra))) + " " + " ".join(extra)


def test_toxicity_on_unseen_forms(spark, make_docs):
    rng = random.Random(4)
    forms = [f"grumbel{end}" for end in ["", "s", "ing", "ed", "ish", "er", "est", "ful"]]
    texts = [prose(rng, rng.choices(forms[:5], k=3) if i % 2 else ()) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (500, None)], "doc_id long, toxic int")
    new = [prose(rng, rng.choices(forms[5:], k=3) if i % 2 else ()) for i in range(40)]
    docs = make_docs(texts + new + [None, ""])
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert [rows[200 + i].predicted for i in range(40)] == [i % 2 for i in range(40)]
    assert rows[240].predicted == rows[241].predicted == 0
    assert all(0 <= r.score <= 1 for r in rows.values())
    none = score_toxicity(docs, labels, learn_from=F.lit(False)).select("score").distinct().collect()
    assert [r.score for r in none] == [0.0]


def test_quality_statistics():
    text = "a b c d e a b c d e\nx # |\n\nx # |\n \n".encode()
    assert measure(text, hash_words(text.split())) == (16, 4, 1, 10)


def test_quality_rules(spark, make_docs):
    rng = random.Random(6)
    texts = [prose(rng, ["###", "|||"] * 5 if i % 2 else ()) for i in range(200)] + [None, "", "one two", "a b c d e " * 9]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules(make_docs(texts), labels).collect()}
    right = sum((rows[i].quality >= 0.5) == (i % 2 == 0) for i in range(150, 200))
    assert right >= 48
    assert all(rows[i].base_failed and not rows[i].kept for i in range(200, 204))
    unlabelled = quality_rules(make_docs(texts), labels.filter("false"))
    assert unlabelled.filter(F.col("kept") == F.col("base_failed")).count() == 0


def test_toxicity_memory_does_not_follow_the_number_of_new_words():
    lengths, runs = toxicity_model.letter_runs([b"kind", b"vile"])
    runs, first = np.unique(runs, return_index=True)
    tables = toxicity_model.fit(lengths[first].astype(np.int64), runs, np.ones((2, len(runs)), np.int64))
    # Made up for the test: 300,000 different words.
    texts = [b" ".join(b"%x" % (n * 2654435761 % 2**32) for n in range(i, i + 1000)) for i in range(0, 300_000, 1000)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    rows = sum(found.num_rows for found in toxicity._evidence(tables)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 200_000_000
