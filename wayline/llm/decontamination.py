"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity with a long document that contains it. Items are therefore
partitioned by size, and for each size documents are cut into overlapping windows hardly longer than the item, one of
which holds the item whole. Item and window then share so many shingles that at least one of ``HASHES`` minimum hashes is
equal, but for one case in ten thousand at worst. That holds for items with enough distinct shingles for their length;
repetitive ones are looked up by the shingles themselves, without such a risk. Every candidate is verified by the exact share of the item's shingles that the
document contains. Items with fewer words than a shingle are looked up whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.workers import Shared, in_parts
from wayline.session import run_folder

HASHES = 32
#: Items searched for together; more are searched for in several jobs.
ITEMS_AT_ONCE = 20_000
CHARS_OF_ITEMS_AT_ONCE = 50_000_000
#: Characters of text taken at once.
_CHARS_AT_ONCE = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Scripts written without blanks: Thai, Lao, Burmese, Khmer, kana, Bopomofo and Chinese characters.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
#: By code point: 0 between words, 1 in a word, 2 a word by itself.
_KIND = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], dtype=np.uint8)
for _first, _last in _UNSPACED:
    _KIND[_first:_last + 1] *= 2
_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _FACTOR
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text.

    A word is a run of letters, marks and digits of any script, in lower case; in scripts written without blanks
    every character is one. Its hash is made of the sum of a number per character, times a power that depends on its place.
    """
    lower = [t.lower() if t else "" for t in texts]
    data = np.frombuffer(" ".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = _KIND[data]
    begins = kind == 2
    begins[:1] |= kind[:1] == 1
    begins[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
    ends = np.cumsum(np.fromiter(map(len, lower), dtype=np.int64, count=len(lower)) + 1)
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), ends), prepend=0)
    inside = kind > 0
    first = np.flatnonzero(begins[inside])
    if not len(first):
        return np.zeros(0, dtype=np.uint64), counts
    characters = _mixed((data[inside].astype(np.uint64) + np.uint64(1)) * _FACTOR)
    lengths = np.diff(first, append=len(characters))
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _FACTOR))
    place = np.arange(len(characters)) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(characters * powers[place], first)), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's begin."""
    joined = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        joined = joined * _FACTOR + words[k:k + len(joined)]
    ends = np.repeat(np.cumsum(counts), counts)[:len(joined)]
    whole = np.arange(len(joined)) + size <= ends
    return _mixed(joined[whole]), np.concatenate(([0], np.cumsum(np.maximum(counts - size + 1, 0))))


class _Lookup:
    """Items by the hash of a shingle."""

    def __init__(self, entries: list[tuple[np.uint64, int]]):
        entries.sort()
        self.hashes = np.array([h for h, _ in entries], dtype=np.uint64)
        self.items = [i for _, i in entries]

    def found(self, joined: np.ndarray, begin: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text's number and an item whose shingle is among the text's."""
        if not len(self.hashes):
            return set()
        low = np.searchsorted(self.hashes, joined)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == joined)
        high, text = np.searchsorted(self.hashes, joined[hit], "right"), np.searchsorted(begin, hit, "right") - 1
        return {(t, i) for t, a, b in set(zip(text.tolist(), low[hit].tolist(), high.tolist())) for i in self.items[a:b]}


class ItemSearch:
    """Minimum hashes of all items by size, and the search for them in texts."""

    def __init__(self, keys: list[int], texts: list[str], words: int, threshold: float):
        self.keys, self.texts, self.words, self.threshold = keys, texts, words, threshold
        self.sizes: dict | None = None

    def __getstate__(self):
        return self.keys, self.texts, self.words, self.threshold

    def __setstate__(self, state):
        self.__init__(*state)

    def _prepare(self):
        words, counts = word_hashes(self.texts)
        joined, begin = shingles(words, counts, self.words)
        self.items = [np.unique(joined[a:b]) for a, b in zip(begin, begin[1:])]
        self.short = {}
        for size in sorted(set(counts[(counts > 0) & (counts < self.words)].tolist())):
            runs, at = shingles(words, counts, size)
            self.short[size] = _Lookup([(runs[at[i]], i) for i in np.flatnonzero(counts == size).tolist()])
        lengths = np.diff(begin)
        self.sizes, chosen_by_size, repetitive = {}, {}, []
        for i, n in enumerate(lengths.tolist()):
            bits = max(1, (n - 1).bit_length())
            distinct = self.items[i]
            if len(distinct) >= 1 << bits - 1:
                chosen_by_size.setdefault(bits, []).append(i)
            else:
                # A text that contains the item lacks at most so many of its shingles, so it has one of these.
                lacking = int(len(distinct) * (1 - self.threshold) + 1e-9)
                repetitive += [(h, i) for h in distinct[:lacking + 1]]
        self.repetitive = _Lookup(repetitive)
        for bits, chosen in chosen_by_size.items():
            lowest = np.array([[(self.items[i] * m).min() for i in chosen] for m in _MULTIPLIERS])
            order = np.argsort(lowest, axis=1)
            mask = np.uint64((1 << min(22, 11 + len(chosen).bit_length())) - 1)
            present = np.zeros((HASHES, int(mask) + 1), dtype=bool)
            present[np.arange(HASHES)[:, None], (lowest >> np.uint64(20)) & mask] = True
            self.sizes[bits] = (np.array(chosen)[order], np.take_along_axis(lowest, order, axis=1), mask, present)

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items it contains, as ``{"item": key, "containment": share}``, by key."""
        if self.sizes is None:
            self._prepare()
        words, counts = word_hashes(texts)
        out: list[list[dict]] = [[] for _ in texts]
        for size, lookup in self.short.items():
            for text, item in lookup.found(*shingles(words, counts, size)):
                out[text].append({"item": self.keys[item], "containment": 1.0})
        joined, begin = shingles(words, counts, self.words)
        of_text: dict[int, list[int]] = {}
        for text, item in self._candidates(joined, begin):
            of_text.setdefault(text, []).append(item)
        for text, items in of_text.items():
            own = np.unique(joined[begin[text]:begin[text + 1]])
            for item in items:
                wanted = self.items[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                share = float((own[at] == wanted).mean())
                if share >= self.threshold:
                    out[text].append({"item": self.keys[item], "containment": share})
        for hits in out:
            hits.sort(key=lambda hit: (hit["item"], hit["containment"]))
        return out

    def _candidates(self, joined: np.ndarray, begin: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text's number and an item that may be in it."""
        candidates = self.repetitive.found(joined, begin)
        if not len(joined) or not self.sizes:
            return candidates
        for turn, least in self._minima(joined, begin):
            for bits, (text, ahead) in self._windows.items():
                items, lowest, mask, present = self.sizes[bits]
                wide = np.minimum(np.minimum(least[bits], least[bits][ahead[0]]), least[bits][ahead[1]])
                for at in np.flatnonzero(present[turn][(wide >> np.uint64(20)) & mask]).tolist():
                    low, high = np.searchsorted(lowest[turn], wide[at]), np.searchsorted(lowest[turn], wide[at], "right")
                    candidates.update((int(text[at]), i) for i in items[turn][low:high].tolist())
        return candidates

    def _minima(self, joined: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
        """For each hash function the minimum in every half window, for each size of items.

        The smallest half windows stand in columns, so that one pass over rows gives all their minima; larger ones are
        made from pairs of smaller ones. ``_windows`` gets each half window's text and the two that follow it there.
        """
        counts = np.diff(begin)
        smallest, largest = min(self.sizes), max(self.sizes)
        blocks, pairs, self._windows = -(-counts // (1 << smallest - 1)), {}, {}
        text = np.repeat(np.arange(len(counts)), blocks)
        starts = begin[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks) << smallest - 1)
        columns = joined[np.minimum(starts + np.arange(1 << smallest - 1)[:, None], begin[text + 1] - 1)]
        for bits in range(smallest, largest + 1):
            last = np.repeat(np.cumsum(blocks), blocks) - 1
            place = np.arange(len(last))
            if bits in self.sizes:
                text = np.repeat(np.arange(len(counts)), blocks)
                self._windows[bits] = text, (np.minimum(place + 1, last), np.minimum(place + 2, last))
            first = np.repeat(np.cumsum(blocks) - blocks, blocks)
            even = place[(place - first) % 2 == 0]
            pairs[bits] = even, np.minimum(even + 1, last[even])
            blocks = -(-blocks // 2)
        for turn, multiplier in enumerate(_MULTIPLIERS):
            least = {smallest: (columns * multiplier).min(axis=0)}
            for bits in range(smallest, largest):
                left, right = pairs[bits]
                least[bits + 1] = np.minimum(least[bits][left], least[bits][right])
            yield turn, least


def with_contained_items(docs: DataFrame, items: DataFrame, name: str = "hits", text: str = "text", item_text: str = "text",
                         item_key: str = "item_id", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with a column ``array<struct<item bigint, containment double>>``: the items that each text contains.

    An item is contained if at least ``threshold`` of its distinct shingles of ``words`` words occur in the text. Items
    with a null key, a null text or no words are never found; an item with fewer words than a shingle wherever its words
    follow each other. Null and wordless texts contain nothing.

    Items are taken to the workers in blocks of about ``ITEMS_AT_ONCE``. With several blocks each is searched for by a
    job of its own, which writes what it finds before the next block is read. So neither the driver nor a worker holds
    more than one block.
    """
    usable = items.select(F.col(item_key).cast("bigint").alias("key"), F.col(item_text).alias("text")).dropna()
    count, chars = usable.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEMS_AT_ONCE), -(-chars // CHARS_OF_ITEMS_AT_ONCE))

    def search(block: int) -> Column:
        some = usable.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).distinct().collect()
        return _search_column(docs, ItemSearch([r.key for r in some], [r.text for r in some], words, threshold), text)

    if blocks == 1:
        return docs.withColumn(name, search(0))
    digest, folder = F.sha2(F.col(text).cast("binary"), 256), run_folder(docs.sparkSession, "contained_items")
    for block in range(blocks):
        found = docs.select(digest.alias("_digest"), search(block).alias("_hits")).where(F.size("_hits") > 0)
        found.dropDuplicates(["_digest"]).write.mode("append").parquet(folder)
    hits = docs.sparkSession.read.schema("_digest string, _hits array<struct<item: bigint, containment: double>>").parquet(folder)
    hits = hits.groupBy("_digest").agg(F.array_sort(F.flatten(F.collect_list("_hits"))).alias("_hits"))
    joined = docs.withColumn("_digest", digest).join(hits, "_digest", "left")
    return joined.withColumn(name, F.coalesce("_hits", F.array())).drop("_digest", "_hits")


def _search_column(docs: DataFrame, search: ItemSearch, text: str) -> Column:
    shared = Shared(docs.sparkSession, search)

    @F.pandas_udf("array<struct<item: bigint, containment: double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([hits for part in in_parts(texts.tolist(), _CHARS_AT_ONCE)
                             for hits in shared.get().search(part)], dtype=object)

    return find.asNondeterministic()(text)
