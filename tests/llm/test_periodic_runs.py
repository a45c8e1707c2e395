"""Runs of words against a search over all periods."""

import random

from pyspark.sql import functions as F

from wayline.llm.periodic_runs import lyndon_lengths, periodic_runs, runs


def _numbered(symbols):
    seen = {}
    return [seen.setdefault(s, len(seen)) for s in symbols]


def _all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_lyndon_lengths_equal_the_next_smaller_suffix():
    draw = random.Random(1)
    for _ in range(400):
        word = [draw.randint(0, draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 14))]
        assert lyndon_lengths(word) == [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(2)
    for _ in range(800):
        words = []
        for _ in range(draw.randint(1, 6)):
            words += [draw.randint(0, draw.choice([1, 3, 5])) for _ in range(draw.randint(1, 5))] * draw.randint(1, 7)
        assert runs(_numbered(words)) == _all_runs(_numbered(words))


def test_texts_are_collapsed(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = [None, "", " \t\n", "one two", "x " + "go on " * 4 + "y", "a\na\ta a a a", "a a a a a", long, long + " end" * 9, "x " + "go on " * 4 + "y",
             "no break " * 6]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.f.n_words, [tuple(x) for x in r.f.runs], r.f.collapsed) for r in
             docs.select("doc_id", periodic_runs("text").alias("f")).orderBy("doc_id").collect()]
    assert found == [(0, [], ""), (0, [], ""), (0, [], ""), (2, [], "one two"), (10, [(1, 8, 2)], "x go on y"), (6, [(0, 6, 1)], "a"), (5, [], "a a a a a"),
                     (30_000, [], long), (30_009, [(30_000, 9, 1)], long + " end"), (10, [(1, 8, 2)], "x go on y"), (6, [(0, 6, 1)], "no break")]
    assert docs.where(F.lit(False)).select(periodic_runs("text")).count() == 0
