"""Learned decision lists that tell good documents from bad ones.

A list holds ordered rules, each a conjunction of thresholds on a text's statistics such as
``symbols_per_word > 0.2``; the first rule that fits rejects a document, and a document that none fits is kept.
Sequential covering learns them from labelled documents: a rule is grown threshold by threshold on one part
of the labels, pruned on the other part, and the documents it covers are set aside for the next rule.
Learning and applying are Spark aggregations and expressions throughout.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_statistics import text_statistics

#: Fewest words of a document that can be kept.
MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated windows.
MAX_REPEATED = 50


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def features(statistics: str = "statistics") -> dict[str, Column]:
    """What rules can test, from a column made by ``text_statistics``."""
    s = F.col(statistics)
    words = F.greatest(s.n_words, F.lit(1)).cast("double")
    return {
        "words": s.n_words.cast("double"),
        "chars_per_word": s.word_chars / words,
        "symbols_per_word": s.n_symbols / words,
        "repeated_line_share": s.n_dup_lines / F.greatest(s.n_lines, F.lit(1)).cast("double"),
        "repeated_word_share": s.n_repeat_words / words,
    }


def base_failed(statistics: str = "statistics") -> Column:
    """Documents that no learned rule has to judge: too short, or mostly repetition."""
    s = F.col(statistics)
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEATED * s.n_words)


def learn_rules(labelled: DataFrame, label: str = "quality", key: str = "doc_id", statistics: str = "statistics",
                precision: float = 0.9, max_conditions: int = 3, bins: int = 64,
                min_covered: int = 10) -> list[Rule]:
    """Rules that reject documents with ``label`` 0, learned from every labelled row.

    A rule is taken only if at least ``min_covered`` documents fit it and at least ``precision`` of them, on the pruning
    third of the labels as well as on all, are bad. Rows with a null label are left out; without bad or without good
    documents there are no rules. Learning ends when no further rule qualifies. ``bins`` candidate thresholds per feature come from approximate quantiles of
    each class, so that a rare class has thresholds too.
    """
    names = list(features(statistics))
    rows = labelled.where(F.col(label).isNotNull() & ~base_failed(statistics)).select(
        (F.col(label) == 0).alias("bad"), (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(3)) == 0).alias("pruning"),
        *(c.alias(n) for n, c in features(statistics).items())).checkpoint()
    steps = [i / bins for i in range(bins + 1)]
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(n, steps, 1000).alias(n) for n in names)).collect()
    if len(quantiles) < 2:
        return []
    cuts = {n: sorted({v for q in quantiles for v in q[n]}) for n in names}
    rules: list[Rule] = []
    while True:
        left = rows.where(~fits_any(rules))
        rule = _grown(left.where(~F.col("pruning")), cuts, max_conditions)
        rule = _pruned(left, rule, precision, min_covered)
        if not rule:
            return rules
        rules.append(rule)


def _grown(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until only bad documents fit."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        counted = _histograms(rows.where(fits(rule)), cuts)
        bad, good = (sum(counted[next(iter(cuts))][c].values()) for c in (True, False))
        if not bad or not good:
            break
        before, best, gain = math.log2(bad / (bad + good)), None, 0.0
        for name, values in cuts.items():
            low = {True: 0, False: 0}
            for place, cut in enumerate(values[:-1]):
                for c in low:
                    low[c] += counted[name][c].get(place, 0)
                middle = (cut + values[place + 1]) / 2
                for above, b, g in ((False, low[True], low[False]), (True, bad - low[True], good - low[False])):
                    if b and b * (math.log2(b / (b + g)) - before) > gain:
                        best, gain = Condition(name, above, middle), b * (math.log2(b / (b + g)) - before)
        if best is None:
            break
        rule += (best,)
    return rule


def _histograms(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, dict[bool, dict[int, int]]]:
    """Documents of each class per feature and interval between cuts; one aggregation for all features."""
    def place(name: str) -> Column:
        values = F.array(*map(F.lit, cuts[name]))
        return F.size(F.filter(values, lambda v: v < F.col(name)))

    spread = rows.select("bad", F.explode(F.array(*(
        F.struct(F.lit(n).alias("feature"), place(n).alias("place")) for n in cuts))).alias("x"))
    counted: dict = defaultdict(lambda: {True: {}, False: {}})
    for name, at, bad, count in spread.groupBy("x.feature", "x.place", "bad").count().collect():
        counted[name][bad][at] = count
    return counted


def _pruned(rows: DataFrame, rule: Rule, precision: float, min_covered: int) -> Rule:
    """The beginning of the rule that does best on the pruning part, or nothing if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = rows.groupBy("bad", "pruning").agg(*(F.count_if(fits(r)).alias(f"r{n}") for n, r in enumerate(starts))).collect()
    best, value = (), 0.0
    for n, start in enumerate(starts):
        count = {(r.bad, r.pruning): r[f"r{n}"] for r in sums}
        bad, good = count.get((True, True), 0), count.get((False, True), 0)
        every_bad, every_good = bad + count.get((True, False), 0), good + count.get((False, False), 0)
        if every_bad + every_good < min_covered or every_bad < precision * (every_bad + every_good) or bad < precision * (bad + good):
            continue
        if (worth := (bad - good + 1) / (bad + good + 1) * every_bad) > value:
            best, value = start, worth
    return best


def fits(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def fits_any(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a | b, map(fits, rules), F.lit(False))


def judged(docs: DataFrame, rules: list[Rule], statistics: str = "statistics") -> DataFrame:
    """``docs`` with ``base_failed``, ``kept`` and ``rule``, the text of the first rule that rejected a document.

    Columns of these names are replaced. ``rule`` is null for kept documents and for those that failed the base.
    """
    own = {f"_{statistics}_{n}": c for n, c in features(statistics).items()}
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = fits(tuple(Condition(f"_{statistics}_{c.feature}", c.above, c.threshold) for c in rule))
        verdict = F.when(test, " and ".join(map(str, rule))).otherwise(verdict)
    failed = F.col("base_failed")
    return (docs.withColumns(own | {"base_failed": base_failed(statistics)})
            .withColumn("rule", F.when(~failed, verdict))
            .withColumn("kept", ~failed & F.col("rule").isNull()).drop(*own))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    return docs.withColumn(name, text_statistics(text))
