"""Toxicity scores from a weighted lexicon matched in disguised text.

Text is folded first: lower case, look-alike letters of other alphabets and digits that stand for letters become plain
letters, and everything else a blank. One Aho-Corasick automaton then finds the lexicon's entries, which
are beginnings of words, and the exception phrases that take an entry's weight back. The summed weight
is divided by the logarithm of the text's length and turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_statistics import let
from wayline.llm.workers import Shared, in_parts

#: Letters of other alphabets, digits and signs that pass for Latin letters.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}


#: Letters by which longer words are told apart.
LONGEST = 32


class _Folding(dict):
    """Code point to folded character, worked out when first seen."""

    def __missing__(self, code: int) -> str:
        lower = chr(code).lower()
        self[code] = folded = LOOKALIKES.get(lower) or (lower if lower.isalpha() else " ")
        return folded


_FOLDING = _Folding()


def folded(text: str) -> str:
    """Folded words with one blank before each and after the last."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by beginning of word, ``exceptions`` that contain one but are harmless, and the logistic curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def evidence(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weight of a text's toxic words, each counted once at its heaviest entry, by the logarithm of its length."""
    if not text or not len(automaton):
        return 0.0
    line = folded(text)
    heaviest: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(line):
        begin = end + 1 - length
        if weight is None:
            harmless.append((begin, end))
        else:
            heaviest[begin] = max(heaviest.get(begin, weight), weight)
    for begin, end in harmless:
        for at in [at for at in heaviest if begin <= at < end]:
            del heaviest[at]
    return sum(heaviest.values()) / math.log2(4 + line.count(" ")) if heaviest else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 documents_per_class: int = 4000, chance: float = 0.05, min_odds: float = 3.0) -> ToxicityModel:
    """Learn a lexicon from documents labelled 1 (toxic) or 0.

    About ``documents_per_class`` whole documents of each class are used, chosen by a hash of ``key``; a
    smaller class is used in full. Null labels are left out, and near copies of a text are counted once, so that what they share makes no entry.
    Beginnings of words (of at most 32 letters) are entries if their log odds of standing in a toxic document are ``min_odds`` higher, and if chance alone would give any beginning
    such counts with a probability below ``chance``; how many documents hold them doesn't matter otherwise. Entries that explain most words not explained yet come first.
    Words that begin with an entry but are as surely harmless become exceptions.
    Without documents of both classes the lexicon is empty and every text scores below 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    share = F.when(F.col("toxic") == 1, min(1.0, documents_per_class / sizes[1])).otherwise(
        min(1.0, documents_per_class / sizes[0]))
    drawn = known.where(F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded by documents_per_class, so it can be broadcast.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key").select(
        "toxic", "text", _least_shingle(F.col("text")).alias("shingle"))
    sample = sample.where("text is not null").dropDuplicates(["toxic", "shingle"]).checkpoint()

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, own in zip(batch.toxic, batch.text):
                words = set(folded(own).split())
                counts[int(toxic)].update({w[:n] for w in words for n in range(1, min(LONGEST, len(w)) + 1)})
        every = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"entry": pd.Series(every, dtype=object), "toxic": pd.Series([counts[1][e] for e in every], dtype="int64"),
                            "clean": pd.Series([counts[0][e] for e in every], dtype="int64")})

    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel({})
    odds = F.log((F.col("toxic") + 0.5) / total[1]) - F.log((F.col("clean") + 0.5) / total[0])
    counted = (sample.mapInPandas(beginnings, "entry string, toxic bigint, clean bigint").groupBy("entry")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("odds", odds).checkpoint())
    share, certain = total[1] / (total[0] + total[1]), math.log(max(1, counted.count()) / chance)
    # A quick test that every sure entry passes keeps rare beginnings off the driver.
    likely = counted.where((F.col("odds") > min_odds) & (F.col("toxic") * -math.log(share) >= certain)).collect()
    best = [r for r in likely if surprise(r.toxic, r.clean, share) >= certain]
    candidates = {r.entry: r.odds for r in best}
    if not candidates:
        return ToxicityModel({})
    search = ToxicityModel(candidates).automaton()

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [folded(t) for t in batch.text]
            begins = [{end - length + 2 for end, (length, _) in search.iter(line)} for line in lines]
            words = [sorted({x[a:x.index(" ", a)] for a in b}) for x, b in zip(lines, begins)]
            yield pd.DataFrame({"toxic": batch.toxic.astype("int32"), "words": pd.Series(words, dtype=object)})

    found = sample.mapInPandas(matches, "toxic int, words array<string>").where("size(words) > 0").collect()
    chosen = _covering([(r.toxic, r.words) for r in found], candidates, lambda toxic, clean: surprise(toxic, clean, share) >= certain)
    in_toxic, in_clean = (Counter(w for r in found if r.toxic == c for w in r.words) for c in (1, 0))
    exceptions = tuple(sorted(w for w, n in in_clean.items() if surprise(n, in_toxic[w], 1 - share) >= math.log(len(in_clean) / chance)
                              and any(w.startswith(e) for e in chosen)))
    model = ToxicityModel({e: candidates[e] for e in chosen}, exceptions)
    return _calibrated(model, sample)


def _least_shingle(text: Column) -> Column:
    """The smallest hash of five words in a row, which near copies of a text mostly share."""
    return let(F.split(text, r"\s+"), lambda words: F.array_min(F.transform(words, lambda w, i: F.xxhash64(
        w, *(F.get(words, i + k) for k in range(1, 5))))))


def surprise(toxic: int, clean: int, share: float) -> float:
    """How unlikely it is that so many of the documents are toxic if ``share`` of all are: minus the logarithm of a bound on the chance."""
    both = toxic + clean
    if toxic <= share * both:
        return 0.0
    return toxic * math.log(toxic / (both * share)) + (clean * math.log(clean / (both * (1 - share))) if clean else 0.0)


def _covering(documents: list[tuple[int, list[str]]], candidates: dict[str, float], sure: Callable[[int, int], bool]) -> list[str]:
    """Entries by how many words of toxic documents they explain that no entry before them does.

    Of entries that explain the same words the longest is taken. What is left for an entry must still be ``sure`` by its toxic and clean documents.
    """
    holders: dict[str, set[tuple[int, int, str]]] = {}
    entries: dict[tuple[int, int, str], list[str]] = {}
    for number, (toxic, words) in enumerate(documents):
        for word in words:
            entries[toxic, number, word] = own = [word[:end] for end in range(1, len(word) + 1) if word[:end] in candidates]
            for entry in own:
                holders.setdefault(entry, set()).add((toxic, number, word))
    weight = {entry: sum(toxic for toxic, _, _ in have) for entry, have in holders.items()}
    chosen = []
    while holders:
        entry = max(holders, key=lambda e: (weight[e] * candidates[e], len(e), e))
        covered = holders.pop(entry)
        if not sure(len({n for toxic, n, _ in covered if toxic}), len({n for toxic, n, _ in covered if not toxic})):
            continue
        chosen.append(entry)
        for held in covered:
            for other in entries[held]:
                if other in holders and held in holders[other]:
                    holders[other].remove(held)
                    weight[other] -= held[0]
    return chosen


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the logistic curve on the sample with both classes weighted alike."""
    automaton = model.automaton()

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic.astype("int32"), "x": [evidence(automaton, t) for t in batch.text]})

    rows = sample.mapInPandas(scores, "toxic int, x double").toPandas()
    x, y = np.column_stack((rows.x, np.ones(len(rows)))), rows.toxic.to_numpy(dtype=float)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (y - p)) - [0.01 * fit[0], 0.01 * fit[1]]
        fit = fit + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(2), slope)
    return ToxicityModel(model.weights, model.exceptions, float(max(fit[0], 0.0)), float(fit[1]))


def toxicity(model: ToxicityModel, text: str | Column, docs: DataFrame) -> Column:
    """Column ``double`` from 0 to 1 for a text column of ``docs``; null, empty and wordless texts get the lowest score."""
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.get()
        automaton = model.automaton()
        for texts in batches:
            found = np.array([evidence(automaton, t) for part in in_parts(texts.tolist()) for t in part], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -30, 30))))

    return score.asNondeterministic()(text)
