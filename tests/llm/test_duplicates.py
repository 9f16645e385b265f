"""Near-duplicate groups and repeated passages against plain Python versions."""

from __future__ import annotations

import random

import pytest

from sparkmine.llm.near_duplicates import near_duplicate_components
from sparkmine.llm.repeated_passages import remove_repeated_passages


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def brute_components(texts, n, percent):
    sets = [shingle_set(t, n) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label, [len(s) for s in sets]


def test_components_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    copies = []
    for edits in [0, 1, 1, 2, 3, 4, 5, 6, 8] * 8:
        words = list(base)
        for place in rng.sample(range(120), edits):
            words[place] = f"x{rng.randint(0, 10 ** 6)}"
        copies.append(" ".join(words))
    texts = odd_texts + copies
    labels, sizes = brute_components(texts, 3, 85)
    rows = {r.doc_id: r for r in near_duplicate_components(
        make_docs(texts), words_per_shingle=3, min_percent=85, bands=16, rows=4).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == labels
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert all(rows[i].kept == (labels[i] == i) for i in range(len(texts)))


def test_rows_without_id_and_repeated_rows(make_docs):
    text = "the same seven words in every text"
    rows = near_duplicate_components(make_docs([text] * 4, ids=[None, 3, 3, 5])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (0, 3, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_empty_table(make_docs):
    assert near_duplicate_components(make_docs([])).count() == 0
    assert remove_repeated_passages(make_docs([])).count() == 0


def brute_passages(texts):
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        out.append(b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode())
    return out


@pytest.mark.parametrize("shard_bytes", [24_000_000, 5_000])
def test_passages_equal_brute_force(make_docs, odd_texts, monkeypatch, shard_bytes):
    monkeypatch.setattr("sparkmine.llm.repeated_passages.SHARD_BYTES", shard_bytes)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = odd_texts + [f"{passage} start", f"before {passage}", "again and again " * 15, f"Before {passage[:90]} x"]
    rows = {r.doc_id: r for r in remove_repeated_passages(make_docs(texts)).collect()}
    assert [rows[i].kept_text for i in range(len(texts))] == brute_passages(texts)
    assert rows[len(odd_texts) + 1].n_removed == 40


def test_repeated_row_is_no_earlier_occurrence(make_docs):
    text = " ".join(f"q{i}" for i in range(30))
    rows = remove_repeated_passages(make_docs([text, text, text], ids=[4, 4, None])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 30), (4, 0), (4, 0)]


def test_rows_without_own_id_are_parsed_each_on_its_own(make_docs):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    known, shared = words("k", 50), words("s", 30)
    for same_id in (None, 7):
        texts = [known, f"{known} {words('a', 5)}", words("b", 60), f"{shared} {words('c', 25)}", f"{shared} {words('d', 25)}"]
        rows = remove_repeated_passages(make_docs(texts, ids=[1] + [same_id] * 4)).collect()
        assert sorted((r.n_words, r.n_removed) for r in rows) == [(50, 0), (55, 0), (55, 30), (55, 50), (60, 0)]
    rows = remove_repeated_passages(make_docs([known] * 3, ids=[None] * 3)).collect()
    assert sorted((r.n_removed, r.n_factors) for r in rows) == [(0, 0), (50, 1), (50, 1)]
