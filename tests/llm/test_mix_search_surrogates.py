"""Source mixing, exact search and surrogates on small tables built here."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sparkmine.llm.mixing import mix_sources, mixed_documents
from sparkmine.llm.surrogates import replace_personal_data
from sparkmine.llm.top_k import exact_top_k


def water_level(sizes, weights, most):
    """Targets by handing out what capped sources leave over, again and again."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / share for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_comes_near_its_targets(make_docs):
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "c", "d", None], [60, 3, 3, 20, 14], k=3000)
    texts = ["w " * rng.randint(1, 40) for _ in sources] + [None, ""]
    sources += ["a", "empty"]
    docs = make_docs(texts, sources=sources)
    rows = mix_sources(docs).collect()
    sizes = {}
    for text, source in zip(texts, sources, strict=True):
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(s for s in sizes if s is not None) + [None]
    wanted = water_level(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) and r.source_size == sizes[source]
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        assert abs(r.target - wanted[source]) < 1e-6 * max(1, r.target)
        taken[source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 20 for s in sizes)
    assert sorted(rows) == sorted(mix_sources(docs).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(make_docs([])).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(700, 12)) * rng.lognormal(size=(700, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(700, None), (701, [1.0, None]), (702, [float("nan")]), (703, [float("inf")]), (704, [2.0]), (705, []),
             (800, [0.5] * 12), (900, [0.5] * 12), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_top_k(table, F.col("vec_id") % 100 == 0, k=10).collect()
    full = {i: np.floor(1024 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for i, v in rows
            if i is not None and v is not None and i not in (701, 702, 703)}
    want = []
    for q in [i for i in full if i % 100 == 0]:
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = exact_top_k(table.filter("vec_id in (100, 704)"), F.col("vec_id") % 100 == 0)
    assert [r.vec_id for r in few.collect()] == [704]
    assert exact_top_k(table.filter("false"), F.col("vec_id") % 100 == 0).count() == 0


def test_search_with_very_large_numbers(spark):
    table = spark.createDataFrame([(0, [1e30]), (1, [3e5]), (2, [-1e30])], "vec_id long, embedding array<double>")
    got = exact_top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2 ** 63 - 1), (2, -2 ** 63)]


def test_search_with_a_repeated_query(spark):
    rows = [(0, [9.0, 9.0])] * 12 + [(i, [float(i), 1.0]) for i in range(1, 6)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [5, 4, 3]


def test_surrogates(make_docs):
    # People, addresses and keys below are made up for this test.
    texts = ["Mr John Smith (j.smith@acme.test) met Mrs Anna Bell; Mr Smith called +1 (482) 555-6762.",
             "Card 4981364698942286, ip 42.100.237.47, password=dd2c17a84ad219891c and J.Smith@acme.test",
             "42.100.237.47 is known, so is 42.100.237.48", "Nothing here, version 4.0 of 2024.", None, ""]
    docs = make_docs(texts)
    out = replace_personal_data(docs, "key")
    assert out.columns == [*docs.columns, "n_replaced"]
    rows = {r.doc_id: r for r in out.collect()}
    assert [rows[i].n_replaced for i in range(6)] == [5, 4, 2, 0, 0, 0]
    assert [rows[i].text for i in (3, 4, 5)] == texts[3:]
    first = re.fullmatch(r"Mr (\w+) (\w+) \((\w\.\w{5}@mail\w{6}\.example\.org)\) met Mrs (\w+) (\w+); "
                         r"Mr (\w+) called \+1 \(\d{3}\) 555-\d{4}\.", rows[0].text)
    assert first and first[2] == first[6] != "Smith"
    second = re.fullmatch(r"Card 4\d{15}, ip ([\d.]+), password=[0-9a-f]{18} and (\S+)", rows[1].text)
    assert second and second[2].lower() == first[3].lower()
    third = re.fullmatch(r"([\d.]+) is known, so is ([\d.]+)", rows[2].text)
    assert third[1] == second[1] != third[2]
    again = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert again == {i: r.text for i, r in rows.items()}
    assert replace_personal_data(make_docs([]), "key").count() == 0


def test_surrogates_of_masked_foreign_and_short_secrets(make_docs):
    # The secrets are made up for this test.
    masked = "password: ******** and token=--------"
    texts = [masked, "secret: особенности", "password=密码密码密码密码", *[f"password=*******{i}" for i in range(10)]]
    rows = {r.doc_id: r for r in replace_personal_data(make_docs(texts), "key").collect()}
    assert (rows[0].text, rows[0].n_replaced) == (masked, 0)
    assert re.fullmatch("secret: [а-я]{11}", rows[1].text) and rows[1].text != texts[1]
    assert re.fullmatch("password=[a-z]{8}", rows[2].text)
    # All ten values of this form are taken, so the surrogates are longer.
    short = {rows[i].text for i in range(3, 13)}
    assert len(short) == 10 and not short & set(texts)
    assert all(re.fullmatch(r"password=\*{7}\d{2,}", text) for text in short)


def test_surrogates_of_many_names(make_docs):
    # The names are made up for this test.
    surnames = ["".join(p).capitalize() for p in itertools.product("abcdefghijklmnopqr", repeat=3)]
    given = ["".join(p).capitalize() for p in itertools.product("stuvwx", repeat=2)]
    texts = [f"Mr {s}, Mr John {s}" for s in surnames] + [f"Mr {g} Smith" for g in given]
    rows = {r.doc_id: r.text for r in replace_personal_data(make_docs(texts), "key").collect()}
    pairs = [re.fullmatch(r"Mr (\w+), Mr \w+ (\w+)", rows[i]).groups() for i in range(len(surnames))]
    assert all(a == b for a, b in pairs) and len(set(pairs)) == len(surnames) > 4096
    people = [rows[i].split() for i in range(len(surnames), len(texts))]
    assert len({p[2] for p in people}) == 1 and len({p[1] for p in people}) == len(given)


def test_surrogates_of_national_numbers_and_later_mentions(make_docs):
    # People and numbers are made up for this test.
    texts = ["Call (212) 555-0187, 212-555-0188 or 030 1234567.",
             "Mr John Smith came. Smith said that John Smith, not Smithson, wrote to John Smith@acme.test.",
             "Smith is a trade."]
    rows = {r.doc_id: r for r in replace_personal_data(make_docs(texts), "key").collect()}
    assert re.fullmatch(r"Call \(\d{3}\) 555-\d{4}, \d{3}-555-\d{4} or 0\d\d \d{7}\.", rows[0].text)
    assert not any(number in rows[0].text for number in ("0187", "0188", "1234567"))
    assert re.fullmatch(r"Mr (\w+) (\w+) came\. \2 said that \1 \2, not Smithson, "
                        r"wrote to \1 \w{5}@mail\w{6}\.example\.org\.", rows[1].text)
    assert "John" not in rows[1].text and rows[1].n_replaced == 5
    assert (rows[2].text, rows[2].n_replaced) == (texts[2], 0)
