"""Tables written between jobs, in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from trailspark.llm.text import text_slices
from trailspark.storage import fresh_dir


# Spark deletes the files of a query's shuffles when the query ends, not only when its plan is forgotten.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a stored table: computed once, and still there if an executor is lost.

    The files shuffled for it are deleted at once, so the disks hold those of one step only.
    """
    conf = df.sparkSession.conf
    path, before = fresh_dir(df.sparkSession, purpose), conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(schema: StructType, **types: str) -> StructType:
    """``schema`` with further fields of the named types."""
    return StructType([*schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in types.items())])


# Bits of a key filter: 32 MB, whatever the number of keys.
FILTER_BITS = 1 << 28


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that all keys of a one-column table of 64-bit integers pass, and few others.

    The more keys there are, the more others pass, so it can only spare work.  It is empty without keys.
    """
    bit = F.pmod(keys.columns[0], F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    passing = np.zeros(FILTER_BITS // 8 if len(parts) else 0, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        passing[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return passing


# Keys that a task holds before it hands them on.
HELD_KEYS = 1_000_000


def _packed(keys: np.ndarray) -> pa.RecordBatch:
    """``keys`` by the 12 bits that choose their ``part`` of the filter, each as 32 further bits; repeated ones twice."""
    keys = np.sort((keys >> np.uint64(16) & np.uint64(0xFFF)) << np.uint64(32) | (keys >> np.uint64(12) & np.uint64(0xFFFF0000)) | (keys & np.uint64(0xFFFF)))
    keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]) + 2)
    part = (keys >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = pa.py_buffer((4 * np.append(first, len(keys))).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(keys.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(part[first]), packed], ["part", "keys"])


def repeated_key_filter(docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """A filter like that of ``key_filter``, which passes all keys found more than once in the texts of ``docs``.

    ``keys_of`` gives the keys (unsigned 64-bit hashes) of some texts.  They are told apart by 44 bits and
    move between tasks as packed numbers, which take less than half the bytes of a row for each.
    """

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in text_slices(batches, "text"):
            held.append(keys_of(batch["text"]))
            if sum(map(len, held)) >= HELD_KEYS:
                yield _packed(np.concatenate(held))
                held = []
        if held:
            yield _packed(np.concatenate(held))

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["part"].to_pylist(), batch["keys"].to_pylist(), strict=True))
        for part, packed in groupby(rows, itemgetter(0)):
            keys = np.sort(np.frombuffer(b"".join(keys for _, keys in packed), np.uint32))
            bits = np.zeros(1 << 16, bool)
            bits[keys[1:][keys[1:] == keys[:-1]] & 0xFFFF] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    packed = docs.select("text").mapInArrow(found, "part int, keys binary").repartition("part").sortWithinPartitions("part")
    parts = packed.mapInArrow(repeated, "part int, bits binary").toArrow()
    passing = np.zeros((1 << 12, 1 << 13), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        passing[part] = np.frombuffer(bits, np.uint8)
    return passing.reshape(-1)


def passes(passing: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (unsigned) pass the filter."""
    if not len(passing):
        return np.zeros(len(keys), bool)
    bit = keys & np.uint64(FILTER_BITS - 1)
    return (passing[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
