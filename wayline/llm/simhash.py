"""Near-duplicate documents by SimHash fingerprints in a Gray-order index.

A fingerprint has a bit set if most of a text's shingle hashes have it. Texts whose fingerprints differ
in few bits are linked, and linked texts form groups.

Two codes at most three bits apart agree in one of four 16-bit blocks, so every distinct code goes to four families,
one for each block and its value. Each family is searched by itself with ``GrayIndex``. A family too
large for one task is dealt out again by four blocks of its other bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.llm.gray_index import GrayIndex

SEED = 42
#: A larger family is dealt out again.
MAX_FAMILY = 2_000_000
#: Codes indexed together at least, unless a task has fewer.
_ROWS_AT_ONCE = 200_000
#: Hashes whose bits are unpacked at once.
_HASHES_AT_ONCE = 65_536


def simhash(text: bytes | None, words: int = 3) -> int:
    """Unsigned fingerprint of UTF-8 text over shingles of ``words`` words, repeats included.

    Letters A-Z count as lower case. A text with fewer words has one shingle, a text without words fingerprint 0.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    if len(found) <= words:
        shingles: Iterator = iter([found])
    else:
        shingles = zip(*(found[i:] for i in range(words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[begin:begin + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: str | Column, words: int = 3) -> Column:
    """Column ``bigint`` with the fingerprint's 64 bits; null texts have 0."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, words) for t in texts), dtype=np.uint64, count=len(texts)).view(np.int64))

    column = F.col(text) if isinstance(text, str) else text
    return of_texts.asNondeterministic()(column.cast("binary"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3,
                    distance: int = 3, max_family: int = MAX_FAMILY) -> DataFrame:
    """``(key, fingerprint bigint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most ``distance`` (0 to 3) differing
    bits, the row's own included. Null, empty and wordless texts have fingerprint 0 and link like others.
    Repeated rows stay repeated. A null key is never a ``component_id``, unless its group has no other.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")
    prints = docs.select(F.col(key).alias("key"), fingerprint(text, words).alias("code")).checkpoint()
    codes = prints.groupBy("code").agg(F.min("key").alias("least"))
    groups = connected_components(linked(codes.select("code"), distance, max_family))
    placed = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    by_code = placed.join(named, "component").select("code", "component_id")
    return prints.join(by_code, "code").select(F.col("key").alias(key), F.col("code").alias("fingerprint"), "component_id")


def linked(codes: DataFrame, distance: int = 3, max_family: int = MAX_FAMILY) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the distinct ``codes(code)`` linked within ``distance`` bits.

    There are at most four edges for a code and level, not one for each pair.
    """
    rows = _dealt(codes.select("code", F.col("code").alias("turned"), F.lit(0).alias("path")), 64)
    free, parts = 48, []
    while True:
        heavy = rows.groupBy("family").count().where(F.col("count") > max_family).select("family").checkpoint()
        if free <= 27 or heavy.isEmpty():
            parts.append(rows)
            break
        parts.append(rows.join(heavy, "family", "left_anti"))
        rows = _dealt(rows.join(heavy, "family", "left_semi"), free)
        free -= free // 4
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    families = every.select("family", "turned", "code").repartition("family").sortWithinPartitions("family")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family, turned, code in whole_families(batches):
            group = GrayIndex(family, turned.view(np.uint64)).groups(distance)
            least = np.full(len(code), np.iinfo(np.int64).max)
            np.minimum.at(least, group, code)
            tied = least[group] != code
            yield pa.RecordBatch.from_arrays([pa.array(code[tied]), pa.array(least[group][tied])], names=["a", "b"])

    return families.mapInArrow(search, "a bigint, b bigint")


def _dealt(rows: DataFrame, free: int) -> DataFrame:
    """Each row four times, with a different quarter of its lower ``free`` bits turned to their top.

    ``family`` holds which quarters were chosen and the bits that all its codes share.
    """
    width, mask = free // 4, (1 << free) - 1
    low = F.col("turned").bitwiseAND(F.lit(mask if free < 64 else -1))
    versions = []
    for quarter in range(4):
        turn = quarter * width
        turned = F.shiftleft(low, turn).bitwiseOR(F.shiftrightunsigned(low, free - turn)) if turn else low
        high = F.shiftleft(F.shiftrightunsigned("turned", free), free) if free < 64 else F.lit(0).cast("bigint")
        versions.append(F.struct(
            turned.bitwiseAND(F.lit(mask if free < 64 else -1)).bitwiseOR(high).alias("turned"),
            (F.col("path") * 5 + quarter + 1).alias("path")))
    spread = rows.select("code", F.explode(F.array(*versions)).alias("v")).select("code", "v.turned", "v.path")
    fixed = 64 - free + width
    return spread.withColumn("family", F.shiftleft(F.col("path").cast("bigint"), 37).bitwiseOR(
        F.shiftrightunsigned("turned", 64 - fixed)))


def whole_families(batches: Iterator[pa.RecordBatch], at_once: int = _ROWS_AT_ONCE) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted batches, cut only where the first column changes, ``at_once`` rows or more together."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if sum(len(h[0]) for h in held) < at_once:
            continue
        columns = [np.concatenate(c) for c in zip(*held)]
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut:
            yield tuple(c[:cut] for c in columns)
        held = [[c[cut:] for c in columns]]
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))
