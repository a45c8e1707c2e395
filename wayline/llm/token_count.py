"""Counting a unigram tokenizer's tokens without producing them.

Among all ways to cut a text into vocabulary pieces, the tokenizer takes the one with the highest summed score.
Only that score and the number of pieces are carried from place to place, never the pieces themselves.
Between equal scores the longest last piece wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.lattice import SEPARATOR, PieceMatcher
from wayline.llm.workers import Shared, in_parts

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Segments whose counts one Python worker keeps between texts.
_KEPT_SEGMENTS = 600_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores; spaces are written as ``▁``.

    With ``byte_fallback`` a character outside the vocabulary counts as its UTF-8 bytes, otherwise a run
    of such characters counts as one unknown token.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_fallback: bool = True


def read_vocabulary(model_file: str) -> UnigramVocabulary:
    """The ordinary pieces of a SentencePiece model with the scores it stores for them."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    return UnigramVocabulary(tuple(map(model.id_to_piece, plain)), tuple(map(model.get_score, plain)),
                             any(map(model.is_byte, range(size))))


class TokenCounter:
    """Counts tokens text by text; segments that repeat are counted once."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        self.matcher: PieceMatcher | None = None

    def __getstate__(self):
        return self.vocabulary

    def __setstate__(self, vocabulary):
        self.__init__(vocabulary)

    def _prepare(self):
        v = self.vocabulary
        self.matcher = PieceMatcher(v.pieces, len(v.pieces))
        self.scores = np.array([*v.scores, min(v.scores) - UNKNOWN_PENALTY])
        # No piece has white space after another character, so a text can be cut before each run of it. Scores that
        # are whole numbers add up exactly, so the cuts change no comparison.
        inner = {b for p in v.pieces for a, b in zip(p, p[1:]) if a != b}
        cuts = [c for c in (SPACE, "\n", "\t", "\r") if c not in inner]
        if not cuts or any(s != int(s) for s in v.scores):
            self.segments = re.compile(r"(?s).+")
        else:
            self.segments = re.compile("(?:" + "|".join(f"{c}+" for c in cuts) + f")[^{''.join(cuts)}]*|[^{''.join(cuts)}]+")

    def count(self, texts: list[str | None]) -> list[int]:
        if self.matcher is None:
            self._prepare()
        found = [self.segments.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        fresh = list({s for segments in found for s in segments if s not in self.known})
        if len(self.known) + len(fresh) > _KEPT_SEGMENTS:
            self.known = {}
            fresh = list({s for segments in found for s in segments})
        if fresh:
            self.known.update(zip(fresh, self.segment_counts(fresh).tolist()))
        return [sum(map(self.known.__getitem__, segments)) for segments in found]

    def segment_counts(self, segments: list[str]) -> np.ndarray:
        """Tokens on the best path through each segment."""
        arcs = self.matcher.arcs([s.replace(SEPARATOR, "￾") for s in segments])
        unknown = self.matcher.unknown
        value = self.scores[arcs.piece]
        bytes_of = 1 + (arcs.codes > 0x7F).astype(int) + (arcs.codes > 0x7FF) + (arcs.codes > 0xFFFF)
        bytes_of[arcs.codes == 0xFFFE] = 1  # stands for the separator, which is one byte
        best = np.full(arcs.places, -np.inf)
        best[arcs.first] = 0.0
        pieces = np.zeros(arcs.places, dtype=np.int64)
        after_unknown = np.zeros(arcs.places, dtype=bool)
        for chosen, heads, places in arcs.forward():
            total = best[arcs.start[chosen]] + value[chosen]
            top = np.maximum.reduceat(total, heads)
            sizes = np.diff(np.append(heads, len(chosen)))
            # Arcs at one place are ordered by start: the first with the top score is the longest piece.
            at = np.where(total == np.repeat(top, sizes), np.arange(len(chosen)), len(chosen))
            arc = chosen[np.minimum.reduceat(at, heads)]
            start, strange = arcs.start[arc], arcs.piece[arc] == unknown
            if self.vocabulary.byte_fallback:
                more = np.where(strange, bytes_of[start], 1)
            else:
                more = np.where(strange & after_unknown[start], 0, 1)
            best[places], pieces[places], after_unknown[places] = top, pieces[start] + more, strange
        return pieces[arcs.last]


def token_count(vocabulary: UnigramVocabulary, text: str | Column, docs: DataFrame) -> Column:
    """Column ``bigint`` with the number of tokens of a text column of ``docs``; null and empty texts have 0."""
    shared = Shared(docs.sparkSession, TokenCounter(vocabulary))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([n for part in in_parts(texts.tolist()) for n in shared.get().count(part)], dtype="int64")

    return count.asNondeterministic()(text)
