"""Ranked search against scores added up in plain Python, over rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from retail_star.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def by_hand(docs, queries, k):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_words = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in counts:
            size = 75 + (25 * c.total() * n_docs) // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((10 ** 9 * c[t]) // (1000 * c[t] + 12 * size)) for t in terms_of(text))
            if score:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


def tables(spark, docs, queries):
    # The extra columns bear names that the search uses itself.
    return (spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, query string"),
            spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int"))


def result(spark, docs, queries, k=20):
    return sorted((tuple(r) for r in search.ranked_search(*tables(spark, docs, queries), k).collect()), key=repr)


def test_scores_ranks_and_odd_rows(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Élan", "the", "a1", "漢字", "B-c", "w%d" % rng.randrange(60)]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "!?"), (None, docs[0][1]), (0, docs[0][1]), (0, docs[0][1]), (703, text(30_000))]
    queries = [(i, text(12)) for i in range(30)] + [(30, None), (31, "!"), (None, "the w1"), (1, "w2"), (1, "w2"), (33, "unheard")]
    assert result(spark, docs, queries) == by_hand(docs, queries, 20)


def test_sets_of_queries(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    docs, queries = [(i, f"w{i % 5} w{i % 7} x") for i in range(40)], [(i, f"w{i}") for i in range(5)]
    assert result(spark, docs, queries, 3) == by_hand(docs, queries, 3)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([], [])])
def test_empty_tables(spark, docs, queries):
    assert result(spark, docs, queries) == []


def test_sums_of_often_repeated_terms_are_exact():
    rng = np.random.default_rng(0)
    weights = rng.integers(20_000, 30_000, 50)
    of = np.sort(np.concatenate([rng.integers(0, 5, 400), np.full(2_000_000, 3)]))
    term = np.where(of == 3, 7, rng.integers(0, 50, len(of)))
    doc, held = np.tile(np.arange(4), 50), np.repeat(np.arange(50), 4)
    impact = weights[held] * rng.integers(900_000, 10 ** 6, len(held))
    tiles = search.query_tiles(of, term, 6, weights)
    counts, impacts = np.zeros((6, 50), object), np.zeros((50, 4), object)
    for key, n in zip(*np.unique(of * 50 + term, return_counts=True)):
        counts[key // 50, key % 50] = int(n)
    impacts[held, doc] = [int(x) for x in impact]
    want = counts.dot(impacts)
    assert want.max() > 2 ** 53
    assert (np.concatenate([search.scores(t, held, doc, impact, 4) for t in tiles]) == want).all()
