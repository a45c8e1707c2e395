"""Runs of words: stretches in which a phrase follows itself again and again.

Every run begins a Lyndon word, its root, that is the longest Lyndon word at its place under the usual order of words
or under the reverse one. The first phase of Baier's suffix sorter groups suffixes by exactly this longest Lyndon word,
so its group lengths are the Lyndon array. Where the same length stands at a root and at the places that follow it,
common extensions to both sides give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least this many words and holds its phrase at least this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place; the end counts as smaller than every symbol.

    Groups of places are taken from the highest to the lowest. A group is done when it is taken, and its phrase then extends
    the nearest place before each member that is still waiting, which moves to a group just above its own.
    """
    size = len(symbols)
    first: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(place)
    members = [first[symbol] for symbol in sorted(first)]
    group, lengths = [0] * size, [1] * size
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members))) + [-1]
    left, right = list(range(-1, size)), list(range(1, size + 2))  # waiting places; one more at either end
    times = [0] * (size + 1)
    top = len(members) - 1
    while top >= 0:
        done = [place for place in members[top] if group[place] == top]
        for place in done:
            before, after = left[place], right[place]
            left[after] = before
            right[before] = after
            times[before] += times[place] + 1
            times[place] = 0
        if done:
            phrase = lengths[done[0]]
            repeats: dict[int, list[int]] = {}
            for place in done:
                before = left[place]
                if before >= 0 and times[before]:
                    repeats.setdefault(times[before], []).append(before)
                    times[before] = 0
            for often in sorted(repeats, reverse=True):
                moved: dict[int, int] = {}
                for place in repeats[often]:
                    old = group[place]
                    new = moved.get(old)
                    if new is None:
                        moved[old] = new = len(members)
                        members.append([])
                        below.append(old)
                        above.append(above[old])
                        below[above[old]] = new
                        above[old] = new
                    group[place] = new
                    members[new].append(place)
                    lengths[place] += often * phrase
        members[top] = []
        top = below[top]
    return lengths


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays, in steps that double."""
    end, at, step = min(len(a), len(b)), 0, 64
    while at < end:
        differ = a[at:min(end, at + step)] != b[at:min(end, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return end


def _repetitive(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that hold every run: in a run each window of three words equals another one of the text."""
    if len(words) < LEAST_WORDS:
        return
    pairs = np.unique(words[:-1] * len(words) + words[1:], return_inverse=True)[1]
    _, number, count = np.unique(pairs[:-1] * len(words) + words[2:], return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], count[number] > 1, [False])).astype(np.int8)))
    for begin, end in edges.reshape(-1, 2).tolist():
        if end + 2 - begin >= LEAST_WORDS:
            yield begin, end + 2


def runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word numbers below its length, sorted.

    A run is a stretch with the smallest period ``period`` that no neighbouring word extends. Counted are those of at
    least six words in which the period fits at least four times.
    """
    words = np.asarray(words, dtype=np.int64)
    found = set()
    for begin, end in _repetitive(words):
        part = words[begin:end]
        for symbols in (part, -part):
            lengths = np.array(lyndon_lengths(symbols.tolist()))
            roots = np.flatnonzero(np.arange(len(part)) + 2 * lengths < len(part))
            second, third = roots + lengths[roots], roots + 2 * lengths[roots]
            same = (lengths[second] == lengths[roots]) & (lengths[third] == lengths[roots])
            roots = roots[same & (part[second] == part[roots]) & (part[third] == part[roots]) & (part[third - 1] == part[second - 1])]
            reached: dict[int, int] = {}
            for root, period in zip((roots + begin).tolist(), lengths[roots].tolist()):
                if root + 2 * period <= reached.get(period, 0):
                    continue
                stop = root + period + _common(words[root:], words[root + period:])
                start = root - _common(words[:root][::-1], words[:root + period][::-1])
                if stop - start >= 2 * period:
                    reached[period] = stop
                    if stop - start >= max(LEAST_WORDS, LEAST_TIMES * period):
                        found.add((start, stop - start, period))
    return sorted(found)


def collapsed(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the words joined by blanks with each run cut to its first period."""
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    numbers: dict[bytes, int] = {}
    found = runs([numbers.setdefault(word, len(numbers)) for word in words])
    if found:
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in found:
            depth[start + period] += 1
            depth[start + length] -= 1
        kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    else:
        kept = words
    return len(words), found, b" ".join(kept).decode("utf-8", "surrogatepass")


def periodic_runs(text: str | Column) -> Column:
    """Struct ``(n_words bigint, runs array<struct<start, length, period>>, collapsed string)`` for a text column.

    Words are separated by blanks and the controls 9 to 13 and numbered from 0. ``runs`` are those of ``runs()``, and ``collapsed`` holds the
    words outside repetitions, joined by one blank. Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Whole texts are searched, in time that grows with their length; repeated rows are treated alike.
    """

    @F.arrow_udf(f"struct<n_words: bigint, runs: array<{_RUN}>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = [collapsed(text.as_py()) for text in texts]
        every = [run for _, own, _ in rows for run in own]
        ends = np.cumsum([0, *(len(own) for _, own, _ in rows)]).astype(np.int32)
        each = pa.StructArray.from_arrays([pa.array([run[i] for run in every], pa.int64()) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _, _ in rows], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), each),
             pa.array([kept for _, _, kept in rows], pa.string())], ["n_words", "runs", "collapsed"])

    return search.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
