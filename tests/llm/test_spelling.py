"""Spelling variants of words that are made up for these tests."""

import collections
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from martforge.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts, least_length, least_count, times):
    known = {w: n for w, n in counts.items() if w is not None and len(w) >= least_length and n >= least_count}
    beside = {w: [v for v in known if near(w, v)] for w in known}
    forms = {}
    for word, words in beside.items():
        best = min(words, key=lambda w: (-known[w], w), default=None)
        if best is not None and known[best] >= times * known[word]:
            forms[word] = best
    rows = set()
    for word, n in known.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(beside[word]), known.get(forms.get(word))))
    return rows


def test_pairs_in_sorted_lists():
    rng = random.Random(4)
    lists = [sorted({"".join(rng.choice("abc") for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(0, 40))}) for _ in range(30)]
    lists.append(["x" * 300, "x" * 301, "y"])
    bounds = np.cumsum([0, *map(len, lists)])
    words = list(itertools.chain(*lists))
    a, b = spelling.one_edit_apart(words, bounds)
    wanted = {(start + i, start + j) for start, own in zip(bounds, lists, strict=False)
              for i, j in itertools.combinations(range(len(own)), 2) if near(own[i], own[j])}
    assert len(a) == len(wanted) and set(zip(a.tolist(), b.tolist(), strict=True)) == wanted


def test_variants_match_brute_force(spark):
    """Few letters, so that words have many near ones, repeated letters and ties; some words are long."""
    rng = random.Random(6)
    counts = collections.Counter()
    for _ in range(500):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(3, 9)))
        counts[word] = rng.choice([1, 2, 2, 3, 25, 300])
    chain = "wordsinchain"
    counts.update({chain: 2000, chain + "x": 150, chain + "xy": 12, chain + "xyz": 1, "b" * 40: 30, "b" * 41: 2, None: 5, "": 4, "𝒳bcde": 20, "𝒴bcde": 2})
    table = spark.createDataFrame(list(counts.items()), "word string, times int").select(
        "word", F.lit(1).alias("n"), F.explode(F.sequence(F.lit(1), "times")).alias("length"))
    for least_length, least_count, times in ((4, 1, 10), (5, 2, 3)):
        found = spelling.spelling_variants(table, least_length, least_count, times).collect()
        assert len(found) == len({row.word for row in found})
        assert {tuple(row) for row in found} == expected(counts, least_length, least_count, times)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_only_plain_capitals_are_folded(spark):
    texts = spark.createDataFrame([("ÀB ÉTÉ-Über12Ab×c", ), (None, ), ("", ), ("12 ...", )], "text string")
    found = [row[0] for row in texts.select(spelling.latin_words(F.col("text"))).collect()]
    assert found == [["Àb", "ÉtÉ", "Über", "ab×c"], None, [], []]
