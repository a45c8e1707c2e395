"""All ways to cut strings into vocabulary pieces, as flat arrays of arcs.

The strings are laid end to end with one separator between them, so the place
before a character has the same index as the character, and every string owns
``len + 1`` consecutive places. An arc runs from the place where a piece starts
to the place where it ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np

#: Separates strings; no text that reaches a lattice contains it.
SEPARATOR = "\x00"
#: An arc's piece and length are packed into one integer.
_LENGTH_BITS = 10


class PieceMatcher:
    """Finds every occurrence of every piece with one Aho-Corasick automaton.

    ``pieces`` are distinct, non-empty and shorter than 1,024 characters. A character that is
    no piece of its own gets an arc with piece ``unknown``, so that every string has a path.
    """

    def __init__(self, pieces: Iterable[str], unknown: int):
        self.automaton = ahocorasick.Automaton()
        self.unknown = unknown
        singles = []
        for number, piece in enumerate(pieces):
            if piece:
                self.automaton.add_word(piece, number << _LENGTH_BITS | len(piece))
                if len(piece) == 1:
                    singles.append(ord(piece))
        self.automaton.make_automaton()
        self.singles = np.array(sorted(singles), dtype=np.uint32)

    def arcs(self, strings: list[str]) -> Arcs:
        joined = SEPARATOR.join(strings) + SEPARATOR
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        first = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), dtype=np.int64).reshape(-1, 2)
        end, piece, length = found[:, 0] + 1, found[:, 1] >> _LENGTH_BITS, found[:, 1] & ((1 << _LENGTH_BITS) - 1)
        alone = np.flatnonzero(~np.isin(codes, self.singles) & (codes != 0))
        end = np.concatenate((end, alone + 1))
        piece = np.concatenate((piece, np.full(len(alone), self.unknown)))
        length = np.concatenate((length, np.ones(len(alone), dtype=np.int64)))
        return Arcs(len(codes), first, lengths, end - length, end, piece, codes)


@dataclass
class Arcs:
    places: int
    first: np.ndarray  # each string's first place
    lengths: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    codes: np.ndarray  # code point at each place

    @property
    def last(self) -> np.ndarray:
        return self.first + self.lengths

    def forward(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Arcs by how far into its string they end: ``(arcs, where a place begins, the places)``.

        Within a place the arcs are ordered by start, the longest piece first.
        """
        depth = np.arange(self.places) - np.repeat(self.first, self.lengths + 1)
        return self._levels(depth[self.end], self.end, self.end - self.start)

    def backward(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same from the ends of the strings, grouping arcs by their start."""
        depth = np.repeat(self.last, self.lengths + 1) - np.arange(self.places)
        return self._levels(depth[self.start], self.start, self.end - self.start)

    def _levels(self, depth, place, length):
        if not len(depth):
            return
        # Places of one depth stay in order, and at one place the longest arc comes first.
        order = np.argsort((depth * self.places + place << _LENGTH_BITS) - length)
        depth, place = depth[order], place[order]
        edges = np.flatnonzero(np.diff(depth)) + 1
        for begin, stop in zip(np.concatenate(([0], edges)), np.concatenate((edges, [len(depth)]))):
            here = place[begin:stop]
            heads = np.concatenate(([0], np.flatnonzero(np.diff(here)) + 1))
            yield order[begin:stop], heads, here[heads]
