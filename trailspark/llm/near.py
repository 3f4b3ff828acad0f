"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each shingle flips one bit of a sketch, so two sketches differ in at most as
many bits as the sets differ in shingles.  For sets of similar size that number
is bounded if they are similar.  A sketch is cut into more parts than the bound:
similar sets then agree on at least one whole part.  Documents are joined on
their parts within bands of set size.  Short sketches rule out most of the joined
pairs, and the sets of the others are compared exactly.

The sketch to be cut has so many bits that no two shingles share one.  It is
never stored: a part's key is the exclusive or of numbers that stand for its
flipped bits.

Groups of copies are not expanded into all their pairs.  Equal sets count as
one.  Where a part is shared by many sets, they are first compared with a few
pivots only, and then just across the groups that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.operators.components import connected_components
from trailspark.llm.shared import passes, repeated_key_filter, written
from trailspark.llm.text import mix, text_slices, utf8, word_hashes

PIVOTS = 2
SKETCH_BITS = 512
WIDE_BITS = 2048
BROADCAST_IDS = 4_000_000
# Short sketches take 72 bytes each.
BROADCAST_SKETCHES = 1_500_000
OTHER = {"part": "part", "doc_id": "b", "n": "m", "group": "other"}


def few(rows: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """Stored ``rows``, sent to every task unless they are more than ``most``: what is joined with them then stays in place."""
    return F.broadcast(rows) if rows.count() <= most else rows


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and the texts' bounds.

    A shingle is ``size`` words in a row; a text of fewer words has all of them as one shingle.
    """
    hashes, bounds = word_hashes(*utf8(texts))
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), counts)
    first = bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    shingles = np.repeat(np.minimum(n, size), counts).astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    last = bounds[owner + 1]
    for i in range(size):
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + np.where(first + i < last, padded[first + i], np.uint64(0)))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _bands(longest: int, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each band, and by how many shingles similar sets of at most that size can differ."""
    part, whole = similarity
    tops = [1]
    while tops[-1] < longest * whole // part + 1:
        tops.append(max(tops[-1] + 1, tops[-1] * whole // part))
    sizes = np.array(tops, np.int64)
    return sizes, (whole - part) * 2 * sizes // (whole + part)


def _spare(tops: np.ndarray, differing: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """How many sketch parts more than needed each band has: as many as hardly any of its sets leaves blank."""
    part, whole = similarity
    smallest = (np.concatenate([[0], tops[:-1]]) + 1) * part / whole
    spare = np.full(len(tops), 2)
    for _ in range(20):
        pieces = differing + 1 + spare
        blank = pieces * np.exp(-smallest / pieces)
        spare = np.clip(np.ceil(blank + 3 * np.sqrt(blank)).astype(np.int64), spare, differing + 2)
    return spare


def _parts(shingles: np.ndarray, bounds: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts, for the band of each set and the next ones in which a similar larger set may lie, and their owners.

    Blank parts are common and would join sets that share nothing.  There are more parts than
    needed, so similar sets also agree on one that isn't blank unless both have more blank ones
    than that; only such sets hand out their blank parts.
    """
    part, whole = similarity
    n = np.diff(bounds)
    tops, differing = _bands(int(n.max(initial=1)), similarity)
    extra = _spare(tops, differing, similarity)
    own = np.searchsorted(tops, n)
    last = np.searchsorted(tops, n * whole // part)
    keys, owners = [], []
    bits = mix(shingles)
    high = shingles >> np.uint64(32)
    for step in range(int((last - own)[n > 0].max(initial=-1)) + 1):
        chosen = np.flatnonzero((n > 0) & (own + step <= last))
        band = own[chosen] + step
        spare = extra[band]
        pieces = differing[band] + 1 + spare
        # Shingles are sorted, so those of one part stand together.
        row = np.repeat(np.arange(len(chosen)), n[chosen])
        at = np.repeat(bounds[chosen] - (np.cumsum(n[chosen]) - n[chosen]), n[chosen]) + np.arange(len(row))
        begins = np.cumsum(pieces) - pieces
        cell = begins[row] + ((high[at] * pieces[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        words = np.zeros(int(pieces.sum()), np.uint64)
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(starts):
            words[cell[starts]] = np.bitwise_xor.reduceat(bits[at], starts)
        owner = np.repeat(np.arange(len(chosen)), pieces)
        number = np.arange(len(owner)) - begins[owner]
        used = (words != 0) | (np.bincount(owner[words == 0], minlength=len(chosen)) > spare)[owner]
        owner, number, words = owner[used], number[used], words[used]
        keys.append(mix(mix(words) + (band[owner] * (1 << 32) + number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        owners.append(chosen[owner])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _folded(shingles: np.ndarray, bounds: np.ndarray, bits: int) -> pa.Array:
    """A sketch of ``bits`` bits for each set, however large, as 64-bit words."""
    n = len(bounds) - 1
    bit = ((shingles >> np.uint64(8)) & np.uint64(bits - 1)).astype(np.int64)
    sketches = np.zeros(n * bits // 8, np.uint8)
    np.bitwise_xor.at(sketches, np.repeat(np.arange(n), np.diff(bounds)) * (bits // 8) + (bit >> 3), (1 << (bit & 7)).astype(np.uint8))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (bits // 64), pa.int32()), pa.array(sketches.view(np.int64)))


def _per_text(docs: DataFrame, schema: str, rows) -> DataFrame:
    """``rows(ids, texts)`` of each slice of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_pydict(rows(batch["doc_id"], batch["text"]))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def similar_documents(docs: DataFrame, shingle_words: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Groups of documents (integer doc_id, text) linked by similar sets of word shingles.

    Two documents link if the shingles they share, times the second number of ``similarity``, are
    at least its first number times all shingles of both.  Returns per row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are parted by white space, A-Z lower-cased.  A null text, or one without words, has no
    shingles and links with nothing.  Rows that repeat a doc_id with one text get equal results.
    An empty table gives no rows; further columns are ignored.
    """
    part, whole = similarity

    def sizes(ids: pa.Array, texts: pa.Array) -> dict:
        shingles, bounds = shingle_sets(texts, shingle_words)
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
        sums = np.diff(sums[bounds])
        return {"doc_id": ids, "n": pa.array(np.diff(bounds)), "same": pa.array(sums.view(np.int64))}

    def part_keys(texts: pa.Array) -> np.ndarray:
        return _parts(*shingle_sets(texts, shingle_words), similarity)[0] >> np.uint64(16)

    def sets(ids: pa.Array, texts: pa.Array) -> dict:
        shingles, bounds = shingle_sets(texts, shingle_words)
        whole_sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
        return {"doc_id": ids, "sketch": _folded(shingles, bounds, SKETCH_BITS), "wide": _folded(shingles, bounds, WIDE_BITS), "shingles": whole_sets}

    heads = written(_per_text(docs, "doc_id bigint, n bigint, same bigint", sizes), "set-sizes")
    equal = heads.where("n > 0").groupBy("n", "same").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    known = written(heads.join(equal, ["n", "same"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "equal-sets")

    # Equal sets have equal parts, so one of each is enough.
    one = few(known.where("doc_id = first").select("doc_id"))
    different = docs.select("doc_id", "text").join(one, "doc_id", "left_semi")
    # A part that one document alone has joins nothing; most are of that kind.
    passing = docs.sparkSession.sparkContext.broadcast(repeated_key_filter(different, part_keys))

    def repeated_parts(ids: pa.Array, texts: pa.Array) -> dict:
        keys, owners = _parts(*shingle_sets(texts, shingle_words), similarity)
        # 48 bits tell parts apart well enough: the few that fall together are compared in vain.
        keys = keys >> np.uint64(16)
        chosen = passes(passing.value, keys)
        return {"part": pa.array(keys[chosen].view(np.int64)), "doc_id": ids.take(pa.array(owners[chosen]))}

    shared = _per_text(different, "part bigint, doc_id bigint", repeated_parts)
    shared = written(shared.join(known.where("doc_id = first"), "doc_id").select("part", "doc_id", "n"), "shared-parts")
    several = shared.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = written(shared.join(several, "part", "left_semi"), "shared-parts")
    joined = few(shared.select("doc_id").distinct())
    compared = written(_per_text(docs.select("doc_id", "text").join(joined, "doc_id", "left_semi"), "doc_id bigint, sketch array<bigint>, wide array<bigint>, shingles array<bigint>", sets), "sets")

    def with_both(pairs: DataFrame, column: str, sets: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.size("shingles").alias(f"n_{end}"), F.col(column).alias(f"of_{end}")), end)
        return pairs

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs of similar sets; for long texts a wider sketch spares most of the comparisons."""
        flips = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
        near = with_both(pairs, "wide", compared).where(flips * (whole + part) <= (F.col("n_a") + F.col("n_b")) * (whole - part))
        near = written(near.select("a", "b"), "near-sets")
        # Whole sets are large, so only those that are still to be compared are moved.
        wanted = few(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        common = F.size(F.array_intersect("of_a", "of_b"))
        return with_both(near, "shingles", compared.join(wanted, "doc_id", "left_semi")).where(common * whole >= (F.col("n_a") + F.col("n_b") - common) * part).select("a", "b")

    sketches = few(compared.select("doc_id", *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_BITS // 64))), BROADCAST_SKETCHES)
    flips = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"t{i}"))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    may_match = (F.least("n", "m") * whole >= F.greatest("n", "m") * part) & (flips * (whole + part) <= (F.col("n") + F.col("m")) * (whole - part))
    found = groups = None
    for turn in range(PIVOTS + 1):
        members = shared.withColumn("group", F.col("doc_id"))
        if groups is not None:
            members = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select("part", "doc_id", "n", F.coalesce("component", "doc_id").alias("group"))
        # Dealt out by part before the sketches join them, which would make each row many times as long.
        members = members.repartition("part")
        apart = members.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("part")
        members = members.join(apart, "part", "left_semi").join(sketches, "doc_id")
        others = members.toDF(*(OTHER.get(c, c.replace("s", "t")) for c in members.columns))
        if turn < PIVOTS:
            pivot = F.min_by(F.struct(*(c for c in others.columns if c != "part")), F.xxhash64("b", F.lit(turn)))
            others = others.groupBy("part").agg(pivot.alias("pivot")).select("part", "pivot.*")
        ordered = F.lit(True) if turn < PIVOTS else F.col("doc_id") < F.col("b")
        pairs = members.join(others, "part").where(ordered & (F.col("group") != F.col("other")) & may_match)
        pairs = pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
        new = written(links(pairs), "similar-sets")
        found = new if found is None else found.union(new)
        groups = connected_components(found)
    ids = known.join(groups, F.col("first") == F.col("node"), "left")
    return ids.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
