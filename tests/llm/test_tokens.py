"""Token ids, packed windows and token files against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from sparkmine.llm.packing import pack_documents
from sparkmine.llm.token_store import read_token_checksums, read_token_lengths, write_token_files
from sparkmine.llm.tokens import TextEncoder, tokenizer_path


def expected_ids(name, texts, end_id, special_as_text=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(name, odd_texts):
    rng = random.Random(1)
    signs = [" ", "  ", "\n", "a", "Σ", "é", "é", "́", "'s", "12", "!", "<|endoftext|>", "ß", "日", "\t", "."]
    texts = [t or "" for t in odd_texts] + ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(2000)]
    for as_text in (False, True):
        got = TextEncoder(tokenizer_path(name), 5, as_text).encode(texts)
        assert all(a.tolist() == b.tolist() for a, b in zip(got, expected_ids(name, texts, 5, as_text), strict=True))


def test_packed_pieces_cover_every_id_once(make_docs, odd_texts):
    ids = expected_ids("word_bpe_49k.json", odd_texts, 2)
    rows = pack_documents(make_docs(odd_texts), tokenizer_path("word_bpe_49k.json"), 2).collect()
    at = [0] * len(ids)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.doc_tokens, r.ids_crc32) == (at[r.doc_id], len(ids[r.doc_id]), zlib.crc32(piece.tobytes()))
        at[r.doc_id] += r.length
    assert at == [len(i) for i in ids]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, (0, 0))[0]
        filled[r.sequence_id] = (r.offset + r.length, r.window)
    assert all(used == window <= 4096 and window & (window - 1) == 0 for used, window in filled.values())
    steps = {}
    for r in rows:
        if r.step_group is not None:
            steps.setdefault(r.step_group, set()).add(r.window)
    assert all(len(windows) == 1 for windows in steps.values())


def test_token_files_round_trip(spark, make_docs, odd_texts, tmp_path):
    ids = expected_ids("byte_bpe_50k.json", odd_texts, 0)
    order = list(range(len(ids)))
    random.Random(3).shuffle(order)
    path = os.fspath(tmp_path / "tokens")
    write_token_files(make_docs([odd_texts[i] for i in order], ids=order), path, tokenizer_path("byte_bpe_50k.json"), 0)
    starts = np.cumsum([0] + [len(i) for i in ids]).tolist()
    rows = sorted(read_token_checksums(spark, path).collect())
    assert [tuple(r) for r in rows] == [(i, starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]
    lengths = sorted(read_token_lengths(spark, path).select("doc_id", "start", "n_tokens").collect())
    assert [tuple(r) for r in lengths] == [(i, starts[i], len(x)) for i, x in enumerate(ids)]


def test_empty_tables(spark, make_docs, tmp_path):
    assert pack_documents(make_docs([]), tokenizer_path("word_bpe_49k.json"), 2).count() == 0
    path = os.fspath(tmp_path / "none")
    write_token_files(make_docs([]), path, tokenizer_path("byte_bpe_50k.json"), 0)
    assert read_token_checksums(spark, path).count() == 0
