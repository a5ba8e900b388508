"""Spelling groups against a comparison of all words, over words made up for these tests."""

import random
import re
from collections import Counter

import pytest

from retail_star.llm.spelling import spelling_groups
from retail_star.llm.word_counts import word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts, times):
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= times * counts[w] else None
    out = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(beside[w]), counts.get(forms[w])))
    return sorted(out)


def groups(spark, counts, times):
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, number int")
    return sorted(tuple(r) for r in spelling_groups(words, times).collect())


def test_all_near_words_are_found(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé漢🙂") for _ in range(rng.randrange(6))) for _ in range(900)}
    counts = {w: rng.choice([1, 2, 2, 9, 40, 300]) for w in words}
    assert groups(spark, counts, 3) == by_hand(counts, 3)


def test_chains_repeated_letters_and_long_words(spark):
    counts = {"aaaaaaaa": 1, "aaaaaaa": 10, "aaaaaab": 100, "aaaaabb": 1000, "aaaabb": 10_000, "b" * 5000: 7, "b" * 4999: 70, "": 3}
    found = groups(spark, counts, 10)
    assert found == by_hand(counts, 10)
    assert {row[2] for row in found if row[0].startswith("a")} == {"aaaabb"}


def test_no_words(spark):
    assert groups(spark, {}, 10) == []


@pytest.mark.parametrize("texts", [[], [None, ""], ["Señores señores SEÑORES", "short señores÷", None, "Éclairs éclairs x" + "Longest" * 3000] * 2])
def test_word_counts(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    assert {r.word: r.n for r in word_counts(docs).collect()} == {w: n for w, n in want.items() if n >= 2}
