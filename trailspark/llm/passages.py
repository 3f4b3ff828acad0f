"""Remove passages that occurred before, byte by byte, as a suffix array would find them.

Two positions of the corpus repeat each other if the strings that begin there
agree for long enough.  As in prefix doubling, positions are ranked by short
strings first, those whose rank is unique drop out, and the survivors are ranked
by longer strings until these reach the threshold.

Ranking every byte of a corpus would move many times its size.  So the first
round takes only anchors: of all the short strings in a window of threshold
length, the one with the smallest hash.  Equal windows have equal anchors, and
neighbouring windows mostly share theirs.  The second round ranks anchors by all
the text of the windows they stand for.  Where an anchor repeats in different
surroundings, the third ranks it with the text to its left and to its right: a
window reaches far to one side or the other.  The last round ranks single
windows, only on sides that repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.llm.shared import passes, repeated_key_filter, with_fields, written
from trailspark.llm.text import SpanHasher, text_slices, utf8

SEED_BYTES = 32
_PLACE = np.uint64(24)


def _anchors(seeds: np.ndarray, windows: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the first ``windows`` positions: each anchor's place, and the first and last window it stands for.

    The anchor of a window is the smallest of its ``width`` seeds, the first of them among equals.
    """
    best = (seeds >> _PLACE << _PLACE) | (np.arange(len(seeds), dtype=np.uint64) & np.uint64((1 << 24) - 1))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    place = best[:windows] & np.uint64((1 << 24) - 1)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], windows) - 1
    near = (first.astype(np.int64) & ~((1 << 24) - 1)) + place[first].astype(np.int64)
    return np.where(near < first, near + (1 << 24), near), first, last


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor of each text: text number, first window's start in the text, windows, seed rank, surroundings' rank, and sides.

    The sides are: how many windows, the first ones, reach at least half of their free length to the
    left of the seed; the rank of the text that all of these share; and that of the text all others share.
    """
    hasher = SpanHasher(data)
    seeds = hasher.windows(SEED_BYTES)
    found = []
    for i in np.flatnonzero(np.diff(bounds) >= length):
        begin, end = int(bounds[i]), int(bounds[i + 1])
        place, first, last = _anchors(seeds[begin : end - SEED_BYTES + 1], end - begin - length + 1, length - SEED_BYTES + 1)
        found.append((np.full(len(first), i), first, last - first + 1, begin + place))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(8))
    text, first, windows, place = (np.concatenate(x) for x in zip(*found, strict=True))
    begin = bounds[text] + first
    around = hasher.spans(begin, begin + windows + length - 1) + (place - begin).astype(np.uint64)
    reach = (length - SEED_BYTES + 1) // 2
    split = np.clip(place - begin - reach + 1, 0, windows)
    left = hasher.spans(np.where(split > 0, place - reach, place), place + SEED_BYTES)
    right = hasher.spans(place, place + np.where(split < windows, length - reach + 1, SEED_BYTES))
    sides = ((x >> np.uint64(33)).astype(np.int64) for x in (left, right))
    return text, first, windows, seeds[place].view(np.int64), around.view(np.int64), split, *sides


def _join(spans: np.ndarray) -> np.ndarray:
    """Sorted spans (start, end) with those that touch or overlap made one."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], axis=1)


def _first(doc: str, start: str) -> Column:
    return F.min(F.struct(F.col(doc).alias("doc"), F.col(start).alias("start")))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end; in bytes) covered by ``length``-byte strings that also start earlier.

    Earlier means in a smaller doc_id, or before in the same document.  Spans may overlap.
    """
    anchor = "doc_id bigint, start int, windows int, seed bigint, around bigint, split int, left int, right int"

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs = _runs(*utf8(batch["text"]), length)
            chosen = passes(passing.value, runs[3].view(np.uint64))
            text, first, windows, seed, around, *sides = (column[chosen] for column in runs)
            small = zip(("start", "windows", "split", "left", "right"), (first, windows, *sides), strict=True)
            small = {name: pa.array(values, pa.int32()) for name, values in small}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"].take(pa.array(text)), "start": small.pop("start"), "windows": small.pop("windows"), "seed": pa.array(seed), "around": pa.array(around)} | small
            )

    def single_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, bounds = utf8(batch["text"])
            ranks = SpanHasher(data).windows(length)
            for i, runs in enumerate(batch["runs"].to_pylist()):
                at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array([i] * len(at))), "start": pa.array(at, pa.int32()), "rank": pa.array(ranks[bounds[i] + at].view(np.int64))})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Round 1: anchors whose short string is unique cannot begin or lie in a repeat.  Those that pass by chance drop out later.
    passing = docs.sparkSession.sparkContext.broadcast(repeated_key_filter(texts, lambda column: _runs(*utf8(column), length)[3].view(np.uint64)))
    left = written(texts.mapInArrow(anchors, anchor), "anchors")
    # Round 2: where all the text around an anchor occurred before, its windows all repeat.
    shared = [F.first(c).alias(c) for c in ("windows", "split", "left", "right")]
    ranked = written(left.groupBy("seed", "around").agg(_first("doc_id", "start").alias("first"), F.count("*").alias("n"), *shared), "anchor-ranks")
    again = left.join(ranked.where("n > 1").select("seed", "around", "first"), ["seed", "around"]).where("doc_id <> first.doc or start <> first.start")
    whole = written(again.select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")), "whole-runs")
    # Round 3: elsewhere an anchor with several surroundings may share the text on one side.
    to_left = F.struct(F.lit(True).alias("to_left"), F.col("left").alias("text"), F.lit(0).alias("skip"), F.col("split").alias("windows"))
    to_right = F.struct(F.lit(False).alias("to_left"), F.col("right").alias("text"), F.col("split").alias("skip"), (F.col("windows") - F.col("split")).alias("windows"))
    sides = ranked.select("seed", "first", F.explode(F.array(to_left, to_right)).alias("side")).select("seed", "first", "side.*").where("windows > 0")
    side = ["seed", "to_left", "text"]
    several = sides.groupBy(*side).agg(F.count("*").alias("k")).where("k > 1").select(*side)
    # Round 4: single windows on those sides.
    open_runs = sides.join(several, side, "left_semi").groupBy(F.col("first.doc").alias("doc_id")).agg(
        F.collect_list(F.struct((F.col("first.start") + F.col("skip")).alias("start"), "windows")).alias("runs")
    )
    windows = written(texts.join(open_runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(single_windows, "doc_id bigint, start int, rank bigint"), "windows")
    ranks = windows.groupBy("rank").agg(_first("doc_id", "start").alias("first"), F.count("*").alias("n")).where("n > 1")
    part = windows.join(ranks, "rank").where("doc_id <> first.doc or start <> first.start").select("doc_id", "start", (F.col("start") + length).alias("end"))
    part = written(part, "repeated-windows")
    return whole.union(part).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (integer doc_id, text) with every byte removed that a repeated ``length``-byte string covers.

    Adds ``kept``, the remaining bytes (binary, as a cut may part a character), ``n_bytes`` before,
    ``n_removed`` and ``n_spans``, the stretches removed.  A null or empty text has no bytes.  Of
    rows that repeat a doc_id, positions are not told apart: each loses what any of them repeats
    from earlier positions.  An empty table gives no rows; input columns of those names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_spans")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, sizes, removed, stretches = [], [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()), batch["_spans"], strict=True):
                text = text.as_py() or b""
                sizes.append(len(text))
                pairs = np.zeros((0, 2), np.int64)
                if spans.is_valid:
                    pairs = np.stack([spans.values.field(c).to_numpy().astype(np.int64) for c in (0, 1)], axis=1)
                pairs = _join(np.minimum(pairs, len(text)))
                edges = [0, *pairs.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                stretches.append(len(pairs))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            del columns["_spans"]
            counts = {"n_bytes": sizes, "n_removed": removed, "n_spans": stretches}
            yield pa.RecordBatch.from_pydict(columns | {"kept": pa.array(kept, pa.binary())} | {k: pa.array(v, pa.int64()) for k, v in counts.items()})

    found = repeated_spans(docs, length).withColumnRenamed("spans", "_spans")
    joined = docs.join(found, "doc_id", "left").select(*docs.columns, "_spans")
    return joined.mapInArrow(run, with_fields(docs.schema, kept="binary", n_bytes="bigint", n_removed="bigint", n_spans="bigint"))
