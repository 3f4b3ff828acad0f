"""Drop lines that many documents repeat, in a way that can be taken back.

An index holds which documents contain which line, exact reference counts per
line, and a cuckoo filter per shard of lines for those found in enough
documents.  Adding or deleting documents updates counts and filters only for
their own lines, and the result is that of an index built anew.  Most lines of
a corpus are unique: the filters turn them away, so only lines that may repeat
reach the exact join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.shared import with_fields, written
from trailspark.llm.text import mix, text_slices

BLANKS = b" \t\n\x0b\x0c\r"
SLOTS = 4
# Filters of up to this size go to every task; larger ones go to the lines of their own shard.
FILTER_BYTES = 64 << 20
LINES_PER_SHARD = 1 << 21
LINES_PER_GROUP = 1 << 22


class CuckooFilter:
    """Approximate set of 64-bit keys that allows deletion; false positives are about 1 in 8,000."""

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots
        self.mask = np.uint64(len(slots) - 1)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8)))), SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = mix(keys) & self.mask
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, place: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return place ^ (mix(marks.astype(np.uint64)) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """False if the filter is too full for all keys; it must then be built anew, larger."""
        for mark, first, second in zip(*self._places(keys), strict=True):
            place = first if (self.slots[first] == 0).any() else second
            for turn in range(500):
                free = np.flatnonzero(self.slots[place] == 0)
                if len(free):
                    self.slots[place, free[0]] = mark
                    break
                slot = turn % SLOTS
                mark, self.slots[place, slot] = self.slots[place, slot], mark
                place = self._other(place, np.array(mark))
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for mark, *places in zip(*self._places(keys), strict=True):
            for place in places:
                held = np.flatnonzero(self.slots[place] == mark)
                if len(held):
                    self.slots[place, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """``references`` (hi, lo, doc_id), ``counts`` (hi, lo, n_docs, keeper) and ``filters`` (shard, slots).

    hi and lo are the halves of a line key's 128-bit hash; keeper is the largest doc_id with the line.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The line without blanks at its ends and with A-Z lower-cased, or None if it is short."""
    key = line.strip(BLANKS)
    return key.lower() if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars) else None


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">i8").astype(np.int64).reshape(-1, 2)


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row per document row and distinct line of at least ``min_chars`` characters."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys: list[bytes] = []
            counts = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                own = {key for line in (text or b"").split(b"\n") if (key := _key(line, min_chars)) is not None}
                keys.extend(own)
                counts.append(len(own))
            hashes = _hashes(keys)
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(batch)), counts)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), ids], ["hi", "lo", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, f"hi bigint, lo bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("hi", "lo").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


def _update_filters(filters: DataFrame | None, counts: DataFrame, changed: DataFrame, shards: int) -> DataFrame:
    """Filters after ``changed`` lines (hi, added) joined or left the repeated ones, of which ``counts`` has all.

    ``slots`` is null where an earlier filter has no room for the lines that joined.
    """
    schema = "shard bigint, slots binary"
    shard = F.pmod("hi", F.lit(shards)).alias("shard")
    changed = changed.select(shard, "hi", "added")
    held = counts.groupBy(shard).agg(F.count("*").alias("n"))
    old = filters if filters is not None else counts.sparkSession.createDataFrame([], schema)
    sizes = held.join(old, "shard", "left")

    def run(own: pa.Table, changes: pa.Table) -> pa.Table:
        if not len(own):
            return pa.table({"shard": pa.array([], pa.int64()), "slots": pa.array([], pa.binary())})
        row = own.slice(0, 1).to_pylist()[0]
        hashes = changes["hi"].to_numpy().view(np.uint64)
        added = changes["added"].to_numpy()
        if row["slots"] is None:
            room = 2 * row["n"]
            while not (kept := CuckooFilter.sized(room)).add(hashes[added]):
                room *= 2
        else:
            kept = CuckooFilter(np.frombuffer(row["slots"], np.uint16).reshape(-1, SLOTS).copy())
            kept.remove(hashes[~added])
            if not kept.add(hashes[added]):
                kept = None
        slots = None if kept is None else kept.slots.tobytes()
        return pa.table({"shard": pa.array([row["shard"]], pa.int64()), "slots": pa.array([slots], pa.binary())})

    return sizes.groupBy("shard").cogroup(changed.groupBy("shard")).applyInArrow(run, schema)


def _filters(filters: DataFrame | None, counts: DataFrame, changed: DataFrame, shards: int) -> DataFrame:
    """Stored filters after a change; those without room are built anew, larger, from the exact counts."""
    updated = written(_update_filters(filters, counts, changed, shards), "line-filters")
    full = updated.where("slots IS NULL").select("shard")
    if filters is None or full.isEmpty():
        return updated
    keys = counts.join(full, F.pmod("hi", F.lit(shards)) == F.col("shard"), "left_semi")
    anew = _update_filters(None, keys, keys.withColumn("added", F.lit(True)), shards)
    return updated.where("slots IS NOT NULL").union(written(anew, "line-filters"))


def build(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, shards: int | None = None) -> LineIndex:
    """Index of all lines of ``docs`` (doc_id, text); by default there are enough shards for about 2 million repeated lines each."""
    references = written(line_references(docs, min_chars), "line-references")
    counts = written(_count(references), "line-counts")
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = shards or max(64, repeated.count() // LINES_PER_SHARD)
    filters = _filters(None, repeated, repeated.withColumn("added", F.lit(True)), shards)
    return LineIndex(references, counts, filters, min_docs, min_chars, shards)


def _changed(index: LineIndex, references: DataFrame, counts: DataFrame) -> LineIndex:
    repeated = F.col("n_docs") >= index.min_docs
    before, after = index.counts.where(repeated).select("hi", "lo"), counts.where(repeated)
    joined = after.select("hi", "lo").join(before, ["hi", "lo"], "left_anti").withColumn("added", F.lit(True))
    left = before.join(after, ["hi", "lo"], "left_anti").withColumn("added", F.lit(False))
    filters = _filters(index.filters, after, joined.union(left), index.shards)
    return LineIndex(references, counts, filters, index.min_docs, index.min_chars, index.shards)


def insert(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents."""
    new = written(line_references(docs, index.min_chars), "line-references")
    both = index.counts.unionByName(_count(new)).groupBy("hi", "lo").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
    return _changed(index, index.references.union(new), written(both, "line-counts"))


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids`` (doc_id), as if they had never been added."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    references = written(index.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("hi", "lo", "doc_id"), "line-references")
    touched = written(gone.select("hi", "lo").distinct(), "line-changes")
    recounted = _count(references.join(touched, ["hi", "lo"], "left_semi"))
    counts = index.counts.join(touched, ["hi", "lo"], "left_anti").unionByName(recounted)
    return _changed(index, references, written(counts, "line-counts"))


def _filtered_by_shard(index: LineIndex) -> DataFrame:
    """References that pass their shard's filter, each shard's lines in groups of bounded size with a copy of the filter."""
    shard = F.pmod("hi", F.lit(index.shards)).alias("shard")
    groups = index.counts.groupBy(shard).agg(F.ceil(F.sum("n_docs") / LINES_PER_GROUP).alias("groups"))
    groups = written(groups, "line-groups")
    copies = index.filters.join(groups, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), "slots")
    own = index.references.select("*", shard).join(F.broadcast(groups), "shard")  # a row per shard
    own = own.withColumn("part", F.pmod(F.xxhash64("doc_id", "lo"), F.col("groups")))
    names = index.references.columns

    def run(references: pa.Table, filters: pa.Table) -> pa.Table:
        references = references.select(names)
        if not len(references) or not len(filters):
            return references.slice(0, 0)
        held = CuckooFilter(np.frombuffer(filters["slots"][0].as_py(), np.uint16).reshape(-1, SLOTS))
        return references.filter(pa.array(held.contains(references["hi"].to_numpy().view(np.uint64))))

    return own.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(run, index.references.schema)


def _may_repeat(index: LineIndex) -> DataFrame:
    """References that their shard's filter lets through."""
    size = index.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
    if size > FILTER_BYTES:
        return _filtered_by_shard(index)
    shards = index.shards
    filters = index.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["slots"]) for r in index.filters.collect()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {s: CuckooFilter(np.frombuffer(slots, np.uint16).reshape(-1, SLOTS)) for s, slots in filters.value.items()}
        for batch in batches:
            hi = batch["hi"].to_numpy()
            shard = hi % shards
            order = np.argsort(shard, kind="stable")
            found = np.zeros(len(hi), bool)
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(rows) and shard[rows[0]] in held:
                    found[rows] = held[shard[rows[0]]].contains(hi[rows].view(np.uint64))
            yield batch.filter(pa.array(found))

    return index.references.mapInArrow(run, index.references.schema)


def clean(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, except in the largest doc_id that holds them.

    Lines are parted by line ends; those with fewer than ``min_chars`` characters, or found in
    fewer than ``min_docs`` documents, stay.  Adds ``n_lines`` (before) and ``n_dropped``.  A null
    text counts as one empty line and comes back empty.  Rows that repeat a doc_id count as
    documents of their own and lose the same lines.  Other columns stay; input columns called
    n_lines, n_dropped or _lines are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "_lines")
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs).select("hi", "lo", "keeper")
    dropped = _may_repeat(index).join(repeated, ["hi", "lo"]).where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("hi").alias("_lines"))
    min_chars = index.min_chars

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, before, gone = [], [], []
            for text, hashes in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["_lines"].to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                before.append(len(lines))
                if hashes:
                    hashes, keys = set(hashes), [_key(line, min_chars) for line in lines]
                    drop = {k for k in keys if k is not None and _hashes([k])[0, 0] in hashes}
                    lines = [line for line, key in zip(lines, keys, strict=True) if key not in drop]
                gone.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            del columns["_lines"]
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(gone, pa.int64())})

    joined = docs.join(dropped, "doc_id", "left").select(*docs.columns, "_lines")
    return joined.mapInArrow(run, with_fields(docs.schema, n_lines="bigint", n_dropped="bigint"))
