"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from dockflow.llm import search as module
from dockflow.llm.search import prefix_bounds, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, best=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, counts in held for term in counts)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in df.items()}
    for item_id, text in sorted(set(items), key=str):
        found = []
        for doc_id, counts in held:
            m = 10 + 90 * sum(counts.values()) * n // total
            score = sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms(text)) if t in counts)
            if score:
                found.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(found, key=lambda x: (*x[:2], x[2] or 0))[:best], 1):
            yield item_id, rank, doc_id, -score


def test_search_equals_scoring_everything(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"{w}{i}" for i in range(60) for w in ("The", "été", "x", "今")]
    write = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.03)), 239)] + rng.choice(["", ",", "-É", "\n"]) for _ in range(n))
    texts = [(i, write(rng.choice([3, 20, 60, 400]))) for i in range(900)]
    texts += [(2000 + i, texts[7][1]) for i in range(15)] + [texts[9]] * 3 + [(None, texts[9][1]), (None, None), (1, "")]
    items = [(i, write(rng.choice([1, 2, 9, 40]))) for i in range(40)]
    items += [(50, texts[7][1]), (51, None), (52, "?!"), (53, "unheard"), items[0], (3, "the0 the1 x4")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int").repartition(7)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    wanted = Counter(plain_search(texts, items))
    assert Counter(map(tuple, search(docs, asked).collect())) == wanted
    monkeypatch.setattr(module, "BLOCK_TERMS", 100)  # items are answered in several blocks
    assert Counter(map(tuple, search(docs, asked).collect())) == wanted
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    words = [(1, odd[5][1][:200]), (2, "word a b c")]
    assert Counter(map(tuple, search(odd_docs, spark.createDataFrame(words, "item_id long, text string"), 3).collect())) == Counter(
        plain_search(odd, words, 3))
    assert search(no_docs, asked).collect() == [] == search(docs, asked.limit(0)).collect()


def test_bounds_of_pairs_are_tighter():
    alone, joint = np.array([5, 6, 7, 8]), np.array([0, 9, 13, 9])
    assert prefix_bounds(alone, joint).tolist() == [0, 5, 9, 16, 18]


def test_light_terms_are_not_scored():
    class Lists:
        used = []

        def of(self, term):
            self.used.append(term)
            return [(np.arange(9), np.full(9, 5)), (np.arange(9), np.full(9, 6)), (np.array([4]), np.array([50]))][term]

    # Two light terms reach 11 at most alone, 9 by their pair: only the holder of the third is scored.
    rows, scores = module._best_in(Lists(), 9, [0, 1, 2], prefix_bounds(np.array([5, 6, 50]), np.array([0, 9, 56])), 10)
    assert rows.tolist() == [4] and scores.tolist() == [61] and Lists.used == [2, 1, 0]
