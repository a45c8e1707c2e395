"""Shards of near-equal size by fixed virtual slots.

Every record belongs to one of a fixed number of slots by a hash of its key, for good. A small versioned map says which shard
holds each slot. To rebalance, the bytes of each slot are added up and a new version of the map moves as few slots
as it takes; records are never dealt anew one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """``shards[slot]`` is the shard that holds a slot."""

    shards: tuple[int, ...]
    count: int
    version: int = 1

    @classmethod
    def first(cls, count: int, slots: int = SLOTS) -> SlotMap:
        return cls(tuple(slot % count for slot in range(slots)), count)

    def rebalanced(self, sizes: dict[int, int], count: int | None = None) -> SlotMap:
        """The next version, for ``count`` shards and the given bytes per slot.

        Slots of shards that no longer exist are placed first, largest to the emptiest shard. Then the fullest
        shard gives the emptiest the slot, or swaps the pair of slots, that evens the two out best, until nothing helps.
        """
        count = count or self.count
        held: list[dict[int, int]] = [{} for _ in range(count)]
        homeless = []
        for slot, shard in enumerate(self.shards):
            if shard < count:
                held[shard][slot] = sizes.get(slot, 0)
            else:
                homeless.append(slot)
        total = [sum(h.values()) for h in held]

        def move(slot: int, size: int, source: int | None, target: int) -> None:
            if source is not None:
                del held[source][slot]
                total[source] -= size
            held[target][slot] = size
            total[target] += size

        for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
            move(slot, sizes.get(slot, 0), None, total.index(min(total)))
        for _ in range(4 * len(self.shards)):
            full, low = total.index(max(total)), total.index(min(total))
            gap = total[full] - total[low]
            given = min(((abs(gap - 2 * size), slot) for slot, size in held[full].items() if 0 < size < gap), default=None)
            if given is not None and given[0] <= gap // 2:
                move(given[1], held[full][given[1]], full, low)
                continue
            swap = _best_swap(held[full], held[low], gap)
            if swap is None and given is None:
                break
            if swap is None or given is not None and given[0] <= swap[0]:
                move(given[1], held[full][given[1]], full, low)
            else:
                _, a, b = swap
                size_a, size_b = held[full][a], held[low][b]
                move(a, size_a, full, low)
                move(b, size_b, low, full)
        shards = {slot: shard for shard, h in enumerate(held) for slot in h}
        return replace(self, shards=tuple(shards[s] for s in range(len(self.shards))), count=count, version=self.version + 1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to the map table in ``folder``; versions there are never changed."""
        rows = [(self.version, self.count, slot, shard) for slot, shard in enumerate(self.shards)]
        spark.createDataFrame(rows, "version int, shard_count int, slot int, shard int").coalesce(1).write.mode(
            "append").parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
        """A saved version, the latest if none is named."""
        table = spark.read.parquet(folder)
        version = version or table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).orderBy("slot").collect()
        if not rows:
            raise ValueError(f"no version {version} of the slot map in {folder}")
        return cls(tuple(r.shard for r in rows), rows[0].shard_count, version)


def _best_swap(full: dict[int, int], low: dict[int, int], gap: int) -> tuple[int, int, int] | None:
    """Slots to exchange so that the gap shrinks most: ``(gap left, slot given, slot taken)``."""
    taken = sorted((size, slot) for slot, size in low.items())
    best, place = None, 0
    for size, slot in sorted((size, slot) for slot, size in full.items()):
        while place < len(taken) - 1 and size - taken[place][0] > gap // 2:
            place += 1
        for near in taken[max(0, place - 1):place + 1]:
            left = abs(gap - 2 * (size - near[0]))
            if 0 < size - near[0] < gap and (best is None or left < best[0]):
                best = left, slot, near[1]
    return best


def slot_of(key: str, text: str, slots: int = SLOTS) -> Column:
    """The slot of a record: by its key, or by its text if the key is null."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(text), F.lit(""))), F.lit(slots)).cast("int")


def text_size(text: str) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def slot_sizes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> dict[int, int]:
    """Bytes per slot; there are never more rows than slots."""
    return {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}


def placed(records: DataFrame, slot_map: SlotMap, slot: str = "virtual_slot", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``records`` with ``shard`` and ``position``, which counts a shard's records from 0 without gaps.

    A shard's slots follow each other by number, and records within a slot by ``order``. So only the counts per slot
    are summed up for a whole shard, never its records.
    """
    spark = records.sparkSession
    counts = {r[0]: r[1] for r in records.groupBy(slot).count().collect()}
    before, rows = [0] * slot_map.count, []
    for number, shard in enumerate(slot_map.shards):
        rows.append((number, shard, before[shard]))
        before[shard] += counts.get(number, 0)
    # One row per slot, so always small enough to broadcast.
    homes = F.broadcast(spark.createDataFrame(rows, f"{slot} int, shard int, _before bigint"))
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (records.drop("shard", "position", "_before").withColumn("_within", within).join(homes, slot)
            .withColumn("position", F.col("_before") + F.col("_within") - 1).drop("_before", "_within"))


def write_shards(records: DataFrame, folder: str, text: str = "text") -> None:
    """Write the placed records' texts as JSON lines, one folder for each shard, in order of position."""
    (records.repartition("shard", F.floor(F.col("position") / 1_000_000)).sortWithinPartitions("shard", "position")
     .select("shard", text).write.partitionBy("shard").json(folder))
