"""Shares of bounded samples at every table size; the language model against plain sums."""

import math
import random
from collections import Counter

import pytest

from tessera.llm.language import LONGEST, Frequencies, Model
from tessera.llm.storage import hash_limit


@pytest.mark.parametrize("total", [0, 1, 9_999, 10_000, 10_001, 10**6, 10**11, 10**15])
def test_a_sample_is_never_empty(total):
    share = (hash_limit(10_000, total) + 2**63 + 1) / 2**64
    assert share == pytest.approx(min(1.0, 10_000 / max(1, total)), rel=1e-3)


def test_frequencies_and_scores_by_plain_sums():
    rng, languages = random.Random(1), ["aa", "bb", "cc"]
    words = {"".join(rng.choices("abcd", k=rng.randrange(1, 7))): Counter({k: rng.randrange(1, 9) for k in rng.sample(range(3), rng.randrange(1, 4))})
             for _ in range(60)}
    grams: dict[str, Counter] = {}
    for word, seen in words.items():
        padded = f" {word} "
        for i in range(len(padded)):
            for size in range(1, LONGEST + 1):
                if i + size <= len(padded):
                    grams.setdefault(padded[i:i + size], Counter()).update(seen)

    def entries(table):
        return [(text, k, n) for text, seen in table.items() for k, n in seen.items()]

    def log(table, text, k):
        return math.log((table[text][k] + 0.5) / (sum(c[k] for c in table.values()) + 0.5 * len(table)))

    def unseen(word, k):
        padded, total = f" {word} ", 0
        for i in range(len(padded) - 1):
            size = next((s for s in range(LONGEST, 0, -1) if i + s <= len(padded) and padded[i:i + s] in grams), None)
            total += log({g: c for g, c in grams.items() if len(g) == size}, padded[i:i + size], k) if size else 0
        return total / (len(padded) - 1)

    table = Frequencies(entries(words), 3)
    some = rng.choices(list(words), k=20)
    import numpy as np
    got, plain = table.total(np.array([table.rows[w] for w in some])), [sum(log(words, w, k) for w in some) for k in range(3)]
    assert np.allclose(got - got[0], np.array(plain) - plain[0])
    model = Model(languages, entries(words), entries(grams), cached_scores=1)
    for _ in range(30):
        text = ["".join(rng.choices("abcd", k=rng.randrange(1, 7))) for _ in range(rng.randrange(1, 40))]
        scores = [sum(log(words, w, k) if w in words else unseen(w, k) for w in text) for k in range(3)]
        language, belief = model.predict(" ".join(text))
        assert scores[languages.index(language)] == pytest.approx(max(scores))
        assert belief == pytest.approx(1 / sum(math.exp((s - max(scores)) / math.sqrt(len(text))) for s in scores))
