"""Byte-level BPE encoding and decoding over a table of ranks.

A text is split by a pattern, and each match is encoded by itself: start with single bytes, and as long as two
neighbours together are a token, join the pair with the lowest rank, the leftmost between equals.

A segment tree over the byte positions holds the smallest ``(rank, position)`` of every range, so the pair to join is at
the root, and each join changes three leaves and their ancestors. Many short matches are encoded side by side
in NumPy, one tree per row; long ones get a tree of their own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.workers import Shared, in_parts

#: Splits text for the GPT-2 family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer matches are encoded one by one.
_SIDE_BY_SIDE = 64
#: Matches whose tokens one Python worker keeps between texts.
_KEPT_MATCHES = 300_000
#: Characters of text taken at once.
_CHARS_AT_ONCE = 1_000_000
_NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts to token ids and back. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.splitter = self.token = None

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state):
        self.__init__(*state)

    def _prepare(self):
        self.splitter = regex.compile(self.pattern)
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.base = max(self.ranks.values()) + 1
        pairs = {self.ranks[t[:k]] * self.base + self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.splitter is None:
            self._prepare()
        found = [self.splitter.findall(t) if t else [] for t in texts]
        if len(self.known) > _KEPT_MATCHES:
            self.known = {}
        fresh = list({m for matches in found for m in matches if m not in self.known})
        if fresh:
            self.known.update(zip(fresh, self.encode_matches([m.encode() for m in fresh])))
        return [b"".join(map(self.known.__getitem__, matches)) for matches in found]

    def decode(self, ids: bytes) -> bytes:
        if self.token is None:
            self.token = {rank: token for token, rank in self.ranks.items()}
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode_matches(self, matches: list[bytes]) -> list[bytes]:
        """The ids of each match; a match that is a token as a whole is that token."""
        out: list[bytes] = [b""] * len(matches)
        rows: dict[int, list[int]] = {}
        for i, match in enumerate(matches):
            rank = self.ranks.get(match)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(match) > _SIDE_BY_SIDE:
                out[i] = np.array(self._join_long(match), dtype="<u4").tobytes()
            else:
                rows.setdefault(1 << (len(match) - 1).bit_length(), []).append(i)
        for width, chosen in rows.items():
            for part in range(0, len(chosen), 20_000):
                some = chosen[part:part + 20_000]
                for i, ids in zip(some, self._join_rows([matches[i] for i in some], width)):
                    out[i] = ids
        return out

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of neighbouring pairs, or -1; a missing neighbour is -1."""
        key = np.where((left >= 0) & (right >= 0), left * self.base + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.joined[at], -1)

    def _join_rows(self, matches: list[bytes], width: int) -> Iterator[bytes]:
        """Join pairs in many matches of at most ``width`` bytes, a power of two, at once."""
        count, bits = len(matches), width.bit_length() - 1
        sizes = np.fromiter(map(len, matches), dtype=np.int64, count=count)
        inside = np.arange(width) < sizes[:, None]
        # One more column than positions stands for "no neighbour".
        ids = np.full((count, width + 1), -1, dtype=np.int64)
        ids[:, :width][inside] = self.of_byte[np.frombuffer(b"".join(matches), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.concatenate(([width], np.arange(width))), (count, 1))
        rank = self._rank_of(ids[:, :-1], ids[:, 1:])
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = np.where(rank >= 0, rank << bits | np.arange(width), _NONE)
        for level in range(bits - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low:2 * high:2], tree[:, 2 * low + 1:2 * high:2])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            top = tree[row, 1]
            at = top & (width - 1)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = top >> bits, -1
            after[row, at], before[row, right] = right, at
            whose = np.concatenate((row, row, row))
            leaf = np.concatenate((gone, at, np.where(left < width, left, gone)))
            new = self._rank_of(np.concatenate((ids[row, at], ids[row, left])), np.concatenate((ids[row, right], ids[row, at])))
            new = np.where(new >= 0, new << bits | np.concatenate((at, left)), _NONE)
            tree[whose, leaf + width] = np.concatenate((np.full(len(row), _NONE), new))
            node = leaf + width >> 1
            for _ in range(bits):
                tree[whose, node] = np.minimum(tree[whose, 2 * node], tree[whose, 2 * node + 1])
                node >>= 1
            row = row[tree[row, 1] != _NONE]
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))

    def _join_long(self, match: bytes) -> list[int]:
        """Join pairs in one match of any length."""
        size = len(match)
        width = 1 << (size - 1).bit_length()
        ids = self.of_byte[np.frombuffer(match, dtype=np.uint8)].tolist()
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        none = (_NONE, 0)
        pairs, base = self.pairs, self.base

        def pair(i: int) -> tuple[int, int]:
            j = after[i]
            rank = pairs.get(ids[i] * base + ids[j]) if j < size else None
            return none if rank is None else (rank, i)

        tree = [none] * width + [pair(i) for i in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, value: tuple[int, int]) -> None:
            node = i + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] is not none:
            rank, at = tree[1]
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            put(gone, none)
            put(at, pair(at))
            if before[at] >= 0:
                put(before[at], pair(before[at]))
        return [i for i in ids if i >= 0]


def encoded(bpe: ByteBpe, text: str | Column, docs: DataFrame) -> Column:
    """Column ``binary``: the ids of a text column of ``docs`` as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. No special tokens are recognised or added.
    """
    shared = Shared(docs.sparkSession, bpe)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ids for part in in_parts(texts.tolist(), _CHARS_AT_ONCE)
                             for ids in shared.get().encode(part)], dtype=object)

    return encode.asNondeterministic()(text)


def decoded(bpe: ByteBpe, ids: str | Column, docs: DataFrame) -> Column:
    """Column ``binary``: the bytes that the ids of ``encoded`` stand for; null stays null."""
    shared = Shared(docs.sparkSession, bpe)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([None if x is None else shared.get().decode(x) for x in column], dtype=object)

    return decode.asNondeterministic()(ids)


def round_trip(bpe: ByteBpe, text: str | Column, docs: DataFrame) -> Column:
    """Column ``struct<ids binary, decoded binary>``: what ``encoded`` gives, and the bytes decoded from it.

    Both are made by one Python worker, which takes half the memory of one after the other.
    """
    shared = Shared(docs.sparkSession, bpe)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [i for part in in_parts(texts.tolist(), _CHARS_AT_ONCE) for i in shared.get().encode(part)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(list(map(shared.get().decode, ids)), dtype=object)})

    return both.asNondeterministic()(text)
