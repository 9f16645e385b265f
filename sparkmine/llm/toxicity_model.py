"""Two Kneser-Ney letter models over words, one per class, with shared lower orders.

The models spell a word letter by letter (bytes of its UTF-8 form, between two
spaces). The longest runs count the texts that hold them; every shorter run
counts the different letters seen before it, as Kneser-Ney smoothing asks.
Orders up to ``SHARED_ORDER`` are counted over both classes together; longer
ones per class, discounted and interpolated down to the shared counts. An
inflected form of a known insult is thus recognised by its stem, while a
spelling that neither class has seen gets the same probability from both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TOP_ORDER = 5
SHARED_ORDER = 3
DISCOUNT = 0.75
#: Share of a toxic text's words that the toxic model explains, the rest being ordinary.
TOXIC_SHARE = 0.005
#: Largest log-ratio one word can bring, so that no single odd token decides a text.
WORD_LIMIT = 12.0


@dataclass
class OrderTable:
    """One order of both models; rows 0 and 1 are the toxic and the ordinary class."""

    runs: np.ndarray   # sorted letter runs of this length, packed into integers
    share: np.ndarray  # discounted share of the run's last letter after the others
    spare: np.ndarray  # weight that the next order leaves to this one after the run


def _spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, each word between spaces; word number and place of each letter."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    letters = np.frombuffer(b"".join([b" " + w + b" " for w in words]), np.uint8)
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    return letters.astype(np.uint64), word, np.arange(len(letters)) - starts[word]


def _next_runs(runs: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Lengthen the runs ending at each place by one letter to the left."""
    longer = np.zeros_like(letters)
    longer[1:] = runs[:-1] << np.uint64(8)
    return longer | letters


def _spare(seen: np.ndarray, parent: np.ndarray, contexts: int) -> np.ndarray:
    """Weight that the discounts set free after each context."""
    total = np.bincount(parent, weights=seen, minlength=contexts)
    kinds = np.bincount(parent, weights=np.minimum(seen, 1), minlength=contexts)
    return np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)


def letter_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and packed letters of the runs to count, one per place in the words.

    They are all runs of ``TOP_ORDER`` letters and the shorter ones that open a
    word: nothing precedes those, so their texts are counted instead.
    """
    letters, _, place = _spell(words)
    ends, lengths, runs = letters, [], []
    for order in range(2, TOP_ORDER + 1):
        ends = _next_runs(letters if order == 2 else ends, letters)
        use = place >= order - 1 if order == TOP_ORDER else place == order - 1
        runs.append(ends[use])
        lengths.append(np.full(int(use.sum()), order, np.int8))
    return np.concatenate(lengths), np.concatenate(runs)


def fit(lengths: np.ndarray, runs: np.ndarray, texts: np.ndarray) -> list[OrderTable]:
    """Tables by order from distinct ``letter_runs``; ``texts`` (2 x runs) counts each class's texts."""
    texts = texts.astype(np.float64)
    longer, seen = np.empty(0, np.uint64), np.empty((2, 0))
    counted = []
    for order in range(TOP_ORDER, 0, -1):
        here = lengths == order
        # Each different longer run adds one letter seen before its ending.
        found = np.concatenate([longer & np.uint64((1 << 8 * order) - 1), runs[here]])
        counts = np.concatenate([np.minimum(seen, 1), texts[:, here]], axis=1)
        if order <= SHARED_ORDER:
            together = np.concatenate([seen.max(0, initial=0) > 0, texts[:, here].sum(0)])
            counts = np.repeat(together[None].astype(np.float64), 2, axis=0)
        longer, inverse = np.unique(found, return_inverse=True)
        seen = np.array([np.bincount(inverse, weights=row, minlength=len(longer)) for row in counts])
        counted.append((longer, seen))
    tables: list[OrderTable] = []
    for order_runs, seen in reversed(counted):
        contexts = tables[-1].runs if tables else np.zeros(1, np.uint64)
        parent = np.searchsorted(contexts, order_runs >> np.uint64(8))
        share = np.zeros_like(seen)
        spare = np.ones((2, len(contexts)))
        pooled = _spare(seen.sum(0), parent, len(contexts))
        for side in range(2):
            total = np.bincount(parent, weights=seen[side], minlength=len(contexts))
            share[side] = np.maximum(seen[side] - DISCOUNT, 0) / np.maximum(total, 1)[parent]
            # A class that never saw the context leaves as much to shorter ones as both together,
            # so a new ending of a known stem is no evidence for or against either.
            spare[side] = np.where(total > 0, _spare(seen[side], parent, len(contexts)), pooled)
        if tables:
            tables[-1].spare = spare
        tables.append(OrderTable(order_runs, share, np.ones_like(share)))
    return tables


def word_ratios(tables: list[OrderTable], words: list[bytes]) -> np.ndarray:
    """Log-likelihood ratio (toxic over ordinary) of each word."""
    if not words:
        return np.empty(0)
    letters, word, place = _spell(words)
    chance = np.full((2, len(letters)), 1 / 256)
    spare = np.full((2, len(letters)), 0.01)
    ends = letters
    for order, table in enumerate(tables, start=1):
        ends = letters if order == 1 else _next_runs(ends, letters)
        # Equal runs are looked up once: few differ, and sorted look-ups stay in cache.
        runs, inverse = np.unique(ends, return_inverse=True)
        at = np.minimum(np.searchsorted(table.runs, runs), len(table.runs) - 1)
        seen = table.runs[at] == runs
        share = np.where(seen, table.share[:, at], 0.0)[:, inverse]
        leaves = np.where(seen, table.spare[:, at], 1.0)[:, inverse]
        use = place >= order - 1
        chance = np.where(use, chance * spare + share, chance)
        spare = np.ones_like(spare)
        spare[:, 1:] = leaves[:, :-1]
    ratio = np.where(place > 0, np.log(chance[0]) - np.log(chance[1]), 0.0)
    return np.bincount(word, weights=ratio, minlength=len(words))


def word_evidence(ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood gained per word if ``TOXIC_SHARE`` of the text's words are toxic wording."""
    return np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratios, WORD_LIMIT)))
