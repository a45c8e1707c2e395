"""Language identification by segmentation-marginalised unigrams.

Each language has one probability per piece of a fixed public vocabulary. A
word's likelihood is the sum over all ways to cut it into pieces, computed with
the forward algorithm; a text's likelihood is the product over its words. The
probabilities are learned by expectation maximisation over the same lattices.

Words are maximal runs of letters, in lower case. Digits, marks and punctuation say nothing
about the language and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.lattice import Arcs, PieceMatcher
from wayline.llm.workers import Shared, in_parts

#: The language given to a text without letters.
UNDETERMINED = "und"
WORD_START = "▁"
_WORD = re.compile(r"[^\W\d_]+")
#: Words whose scores one Python worker keeps between texts.
_KEPT_WORDS = 600_000


def read_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model that can occur in lower-case words."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = (i for i in range(model.get_piece_size())
               if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)))
    pieces = (model.id_to_piece(i) for i in numbers)
    return [p for p in pieces if p == p.lower() and (p == WORD_START or _WORD.fullmatch(p.removeprefix(WORD_START)))]


class LanguageModel:
    """Piece log-probabilities per language, and the scoring of words and texts."""

    def __init__(self, pieces: list[str], languages: list[str], log_probs: np.ndarray):
        self.pieces, self.languages, self.log_probs = pieces, languages, log_probs
        self.matcher: PieceMatcher | None = None
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def __getstate__(self):
        return {"pieces": self.pieces, "languages": self.languages, "log_probs": self.log_probs}

    def __setstate__(self, state):
        self.__init__(**state)

    @classmethod
    def fit(cls, pieces: list[str], counts: dict[str, dict[str, int]], rounds: int = 5,
            smoothing: float = 0.02) -> LanguageModel:
        """Learn from word counts per language.

        Every round shares each word among its segmentations in proportion to their probability.
        ``smoothing`` is the share of a language's probabilities taken from all languages together, so no
        piece is impossible anywhere.
        """
        matcher, size = PieceMatcher(pieces, len(pieces)), len(pieces) + 1
        languages = sorted(counts)
        lattices = [matcher.arcs([WORD_START + w for w in counts[x]]) for x in languages]
        weights = [np.fromiter(counts[x].values(), dtype=float, count=len(counts[x])) for x in languages]
        expected = np.array([np.bincount(a.piece, minlength=size) for a in lattices], dtype=float)
        for turn in range(rounds + 1):
            if turn:
                expected = np.array([expected_counts(a, w, p) for a, w, p in zip(lattices, weights, log_probs)])
            shared = expected.sum(axis=0) + 1e-2
            own = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-300)
            log_probs = np.log((1 - smoothing) * own + smoothing * shared / shared.sum())
        return cls(pieces, languages, log_probs)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, summed over all segmentations."""
        if self.matcher is None:
            self.matcher = PieceMatcher(self.pieces, len(self.pieces))
        arcs = self.matcher.arcs([WORD_START + w for w in words])
        return np.array([sweep(arcs, arcs.forward(), arcs.first, arcs.start, p)[arcs.last] for p in self.log_probs]).T

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Log-likelihood of each text in each language; zeros without a letter."""
        found = [_WORD.findall(t.lower()) if t else [] for t in texts]
        fresh = list({w for words in found for w in words if w not in self.known})
        if len(self.known) + len(fresh) > _KEPT_WORDS:
            self.known, self.scores = {}, self.scores[:0]
            fresh = list({w for words in found for w in words})
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            # The pattern also lets numerals such as "½" through, which are no evidence.
            lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in fresh])
            self.scores = np.concatenate((self.scores, self.word_scores(fresh) * lettered[:, None]))
        get = self.known.__getitem__
        return np.array([self.scores[list(map(get, words))].sum(axis=0) if words else np.zeros(len(self.languages))
                         for words in found]).reshape(-1, len(self.languages))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability with all languages equally likely at first."""
        logs = self.text_scores(texts)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = logs.any(axis=1)
        return [self.languages[b] if x else UNDETERMINED for b, x in zip(best, lettered)], np.where(lettered, share, 0.0)


def sweep(arcs: Arcs, levels, origin: np.ndarray, source: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all paths from the origins to each place."""
    total = np.full(arcs.places, -np.inf)
    total[origin] = 0.0
    for chosen, heads, places in levels:
        total[places] = np.logaddexp.reduceat(total[source[chosen]] + log_probs[arcs.piece[chosen]], heads)
    return total


def expected_counts(arcs: Arcs, weights: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of the weighted strings."""
    before = sweep(arcs, arcs.forward(), arcs.first, arcs.start, log_probs)
    after = sweep(arcs, arcs.backward(), arcs.last, arcs.end, log_probs)
    string = np.searchsorted(arcs.first, arcs.start, side="right") - 1
    share = np.exp(before[arcs.start] + log_probs[arcs.piece] + after[arcs.end] - before[arcs.last][string])
    return np.bincount(arcs.piece, share * weights[string], minlength=len(log_probs))


def fit_language_model(docs: DataFrame, pieces: list[str], text: str = "text", language: str = "lang",
                       documents_per_language: int = 600, key: str = "doc_id") -> LanguageModel:
    """Learn a model from labelled documents.

    About ``documents_per_language`` whole documents of each language are used, chosen by a
    hash of ``key``; a language with fewer is used in full. Only the word counts of that sample reach the
    driver. Rows without a text or a language are left out; if nothing with letters is left, the model knows no language. Repeated rows count each time.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col(language) == name, min(1.0, documents_per_language / size)).otherwise(share)
    chosen_by = F.coalesce(F.col(key).cast("string"), F.col(text))  # rows without a key are chosen by their text
    drawn = labelled.where(F.pmod(F.xxhash64(chosen_by), F.lit(1_000_000)) < share * 1_000_000)
    words = (drawn.select(F.col(language).alias("language"),
                          F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("language", "word").count())
    counts: dict[str, dict[str, int]] = {}
    for name, word, count in words.toPandas().itertuples(index=False):
        for part in _WORD.findall(word):
            own = counts.setdefault(name, {})
            own[part] = own.get(part, 0) + count
    return LanguageModel.fit(pieces, counts) if counts else LanguageModel(pieces, [], np.empty((0, len(pieces) + 1)))


def language_of(model: LanguageModel, text: str | Column, docs: DataFrame) -> Column:
    """Column ``struct<language string, score double>`` of a text column of ``docs``.

    A null, empty or letterless text is ``und`` with score 0. Equal likelihoods go to the language that
    comes first in the alphabet. Texts of any length are read whole. If the model knows no language, every text is ``und``.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = [], []
            for part in in_parts(texts.tolist()):
                names, shares = shared.get().predict(part)
                languages += names
                scores.extend(shares)
            yield pd.DataFrame({"language": pd.Series(languages, dtype=object), "score": pd.Series(scores, dtype=float)})

    return predict.asNondeterministic()(text)
