"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its hash is the axis, with its sign, that lies nearest. Several hashes
make a bucket. A vector also goes to the buckets of the next nearest axes, so two tables of hashes
suffice to bring nearly all near duplicates together somewhere. Every bucket compares its own vectors by their exact cosine.

Equal vectors are taken as one, however many there are. Of a bucket only sums leave: each vector's number of links
and one vector of its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.llm.gray_index import join_groups
from wayline.llm.simhash import whole_families

#: Vectors compared with each other in one piece; a larger bucket is dealt out in parts, and each two parts meet in one task.
MAX_BUCKET = 20_000
#: Vectors per bucket, on average, above which another hash is added.
_CROWDED = 4_000
#: Cosines held at once.
_CELLS = 4_000_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``tables`` sets of ``hashes`` hashes each; a vector has ``probes`` buckets per table."""

    tables: int = 3
    hashes: int = 2
    seed: int = 42

    @property
    def probes(self) -> int:
        """With these many the buckets of two vectors of 64 dimensions at cosine 0.95 miss each other in 1 of 50 tables, at 0.98 in 1 of 1000."""
        return 2 ** (self.hashes + 1)

    @classmethod
    def suited_to(cls, rows: int, dimension: int) -> CrossPolytopeHash:
        """Enough hashes that buckets stay small, so that comparisons grow little faster than rows."""
        width, hashes = 2 * _padded(dimension), 2
        while hashes < 6 and rows * 2 ** (hashes + 1) > _CROWDED * width ** hashes and width ** (hashes + 1) < 2**48:
            hashes += 1
        return cls(hashes=hashes)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """``(rows, tables, probes)`` bucket numbers, different for each table and dimension."""
        rows, dimension = units.shape
        size = _padded(dimension)
        padded = np.zeros((rows, size))
        padded[:, :dimension] = units
        out = np.empty((rows, self.tables, self.probes), dtype=np.int64)
        choices = min(2 * size, self.probes)
        for table in range(self.tables):
            codes, losses = np.zeros((rows, 1), dtype=np.int64), np.zeros((rows, 1))
            for number in range(self.hashes):
                random = np.random.default_rng((self.seed, table, number))
                turned = padded
                for _ in range(3):
                    turned = hadamard(turned * random.choice([-1.0, 1.0], size))
                axes = np.concatenate((turned, -turned), axis=1)
                nearest = np.argpartition(-axes, choices - 1, axis=1)[:, :choices] if choices < 2 * size else np.tile(np.arange(2 * size), (rows, 1))
                height = np.take_along_axis(axes, nearest, axis=1)
                loss = (height.max(axis=1, keepdims=True) - height) ** 2
                codes = (codes[:, :, None] * (2 * size) + nearest[:, None, :]).reshape(rows, -1)
                losses = (losses[:, :, None] + loss[:, None, :]).reshape(rows, -1)
                best = np.argsort(losses, axis=1, kind="stable")[:, :self.probes]
                codes, losses = np.take_along_axis(codes, best, axis=1), np.take_along_axis(losses, best, axis=1)
            codes = codes[:, np.arange(self.probes) % codes.shape[1]]
            out[:, table] = (table + self.tables * (dimension % 4096)) * 2**48 + codes
        return out


def _padded(dimension: int) -> int:
    return 1 << max(0, dimension - 1).bit_length()


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of each row; their length is a power of two."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, size)
        step *= 2
    return rows / np.sqrt(size)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, scaled first so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null, some entry that is not zero, none null, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = 0.95,
                           hashing: CrossPolytopeHash | None = None, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """``(key, n_links bigint, component_id, kept)`` for every row of ``rows``.

    Vectors of the same length are linked if their cosine, in double precision, is at least ``cosine``. ``n_links`` counts the other rows linked directly, equal vectors
    included; ``component_id`` is the smallest key reachable over links, the row's own included, and ``kept`` whether it is the row's own. A vector that is not ``usable`` has no links.
    Repeated rows stay repeated and link with each other. A null key is a ``component_id`` only in a group without other keys, and then nothing of it is ``kept``.
    """
    given = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    distinct = (given.where(usable("vector")).groupBy("vector").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = _links(distinct, hashing or CrossPolytopeHash.suited_to(size[0], size[1] or 1), cosine, max_bucket).checkpoint()
    groups = connected_components(found.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = distinct.join(links, "node", "left").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    named = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    by_vector = placed.join(named, "group").select("vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "key")
    return given.join(by_vector, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))


def _links(distinct: DataFrame, hashing: CrossPolytopeHash, cosine: float, max_bucket: int) -> DataFrame:
    """``(node, links, head)``: links counted in one bucket, and one node of the group that they form there."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, copies, vectors = batch.columns
            for rows, units in _by_length(vectors):
                buckets = hashing.buckets(units).reshape(len(rows), -1)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * buckets.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(rows)), copies.take(pa.array(rows)), vectors.take(pa.array(rows)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))], ["node", "copies", "vector", "buckets"])

    vector_type = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("node", "copies", "vector").mapInArrow(
        hashed, f"node bigint, copies bigint, vector {vector_type}, buckets array<bigint>").checkpoint()
    spread = placed.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "node", "copies", "vector")
    crowded = (placed.select(F.explode(F.array_distinct("buckets")).alias("bucket")).groupBy("bucket").count()
               .where(F.col("count") > max_bucket).select("bucket", F.ceil(F.col("count") / max_bucket).alias("parts")).checkpoint())
    cells = spread.select(F.xxhash64("bucket").alias("cell"), "bucket", F.lit(0).cast("bigint").alias("part"), F.lit(False).alias("across"), "node", "copies", "vector")
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("node"), F.col("parts"))
        meetings = (spread.join(crowded, "bucket").withColumn("part", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))))
        dealt = meetings.select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "bucket", "part",
                                (F.col("part") != F.col("other")).alias("across"), "node", "copies", "vector")
        cells = cells.join(crowded, "bucket", "left_anti").select(*dealt.columns).unionByName(dealt)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, bucket, part, across, node, copies, vectors in whole_families(batches, MAX_BUCKET):
            edges = np.flatnonzero(np.diff(cell, prepend=~cell[:1], append=~cell[-1:]))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if end - begin < 2:
                    continue
                some = slice(begin, end)
                units = _units(np.stack(vectors[some]).astype(np.float64))
                a, b = _pairs(units, bucket[some], np.where(across[some], part[some], -1), hashing, cosine)
                if not len(a):
                    continue
                own = copies[some]
                links = np.bincount(a, own[b], end - begin) + np.bincount(b, own[a], end - begin)
                head = join_groups(np.arange(end - begin), a, b)
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(node[some][linked]), pa.array(links[linked].astype(np.int64)),
                                                  pa.array(node[some][head][linked])], ["node", "links", "head"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "node bigint, links bigint, head bigint")


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of each length in a column."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield rows, _units(values.reshape(-1, length))


def _pairs(units: np.ndarray, bucket: np.ndarray, part: np.ndarray, hashing: CrossPolytopeHash, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of one bucket that share no smaller bucket, where they are counted; of two parts, only pairs across."""
    size, none = len(units), np.iinfo(np.int64).max
    step = max(1, _CELLS // size)
    first, second = [], []
    buckets: np.ndarray | None = None
    for begin in range(0, size, step):
        a, b = np.nonzero(units[begin:begin + step] @ units[begin:].T >= cosine)
        later = b > a
        a, b = a[later] + begin, b[later] + begin
        keep = (bucket[a] == bucket[b]) & ((part[a] != part[b]) | (part[a] < 0))
        a, b = a[keep], b[keep]
        if len(a) and buckets is None:
            buckets = hashing.buckets(units)
        for at in range(0, len(a), 50_000):
            x, y = a[at:at + 50_000], b[at:at + 50_000]
            shared = (buckets[x][:, :, :, None] == buckets[y][:, :, None, :]).any(axis=3)
            least = np.where(shared, buckets[x], none).min(axis=(1, 2))
            first.append(x[least == bucket[x]])
            second.append(y[least == bucket[x]])
    return np.concatenate(first or [np.empty(0, np.int64)]), np.concatenate(second or [np.empty(0, np.int64)])
