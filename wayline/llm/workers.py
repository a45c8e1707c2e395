"""Feeding Python workers: objects they share, and texts in parts of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession

#: Characters of text taken at once, which bounds a worker's memory.
CHARS_AT_ONCE = 4_000_000


class Shared:
    """An object sent to every executor once.

    A worker unpacks it once and keeps it for later tasks, with whatever the object remembers. It is
    packed with its classes, so executors need no copy of this package.
    """

    def __init__(self, spark: SparkSession, value):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self):
        if not hasattr(self.packed, "unpacked"):
            self.packed.unpacked = pickle.loads(self.packed.value)
        return self.packed.unpacked


def in_parts(texts: list, limit: int = CHARS_AT_ONCE) -> Iterator[list]:
    """Consecutive texts (or bytes) of about ``limit`` length together; a longer one comes alone."""
    part, size = [], 0
    for text in texts:
        length = len(text) if text else 0
        if part and size + length > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += length
    if part:
        yield part
