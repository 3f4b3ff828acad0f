"""Hard negatives: vectors of another label that score close below a positive.

Scores are exact inner products of integer vectors.  Blocks of candidates and
anchors are multiplied as matrices of floating-point numbers, as long as every sum
that can occur is a whole number without rounding.

Larger components take the method of Four Russians.  For each eight dimensions of
an anchor, the sums of all 256 subsets of its components are laid down in a table.
A candidate's components are stored as bit planes: one bit of eight components is a
byte, and that byte is the place of their sum in the table.  A score is the planes'
sums, shifted and added.

Anchors go to the candidates in batches of bounded size.  Each task keeps only the
best few candidates of every anchor, and these are ranked across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.shared import written

ANCHORS_AT_ONCE = 65_536
ROWS_A_TASK = 8_192
_ANCHOR_BLOCK = 512
_CANDIDATE_BLOCK = 2_048
_TABLES_AT_ONCE = 64
_SUBSETS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` integers; shorter vectors end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(column), -(-width // 8) * 8), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), place] = values
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Packed bits of the components in two's complement: planes from the sign down, rows, groups of eight dimensions."""
    bits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(vectors >> b & 1, axis=1, bitorder="little") for b in reversed(range(bits))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sums of every subset of each anchor's components: groups, 256 subsets, anchors."""
    return np.einsum("sd,agd->gsa", _SUBSETS, anchors.reshape(len(anchors), -1, 8))


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors: candidates, anchors."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for i, plane in enumerate(planes):
        part = sums[0][plane[:, 0]]
        for group in range(1, len(sums)):
            part += sums[group][plane[:, group]]
        total = -part if i == 0 else (total << 1) + part
    return total


def products(candidates: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of all candidates with all anchors, both rows of integers: candidates, anchors."""
    # The products of two vectors add up to at most the product of their lengths, whatever their signs.
    lengths = [np.sqrt(np.square(rows, dtype=np.float64).sum(axis=1).max(initial=1)) for rows in (candidates, anchors)]
    bound = 1.001 * max(lengths[0] * lengths[1], *lengths)
    if bound < 2**53:
        kind = np.float32 if bound < 2**24 else np.float64
        return candidates.astype(kind) @ anchors.astype(kind).T
    planes = bit_planes(candidates)
    return np.hstack([scores(planes, subset_sums(anchors[at : at + _TABLES_AT_ONCE])) for at in range(0, len(anchors), _TABLES_AT_ONCE)])


def _rounded_down(limits: np.ndarray, kind: np.dtype) -> np.ndarray:
    """``limits`` as numbers of type ``kind``, none of them larger than before."""
    if kind == np.int64:
        return limits
    near = limits.astype(kind)
    return np.where(np.abs(near) < (2**24 if kind == np.float32 else 2**53), near, np.nextafter(near, kind.type(-np.inf)))


class _Best:
    """The best ``k`` candidates of each slot: highest score first, then smallest id."""

    def __init__(self, low: np.ndarray, k: int) -> None:
        self.low, self.k = low.copy(), k
        self.n = np.zeros(len(low), np.int64)
        self.score, self.id = np.zeros((len(low), k), np.int64), np.zeros((len(low), k), np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        changed = np.unique(slot)
        row, place = np.nonzero(np.arange(self.k) < self.n[changed, None])
        row = changed[row]
        slot, score, ids = np.concatenate([row, slot]), np.concatenate([self.score[row, place], score]), np.concatenate([self.id[row, place], ids])
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.k
        slot, place = slot[kept], place[kept]
        self.score[slot, place], self.id[slot, place] = score[kept], ids[kept]
        np.maximum.at(self.n, slot, place + 1)
        full = changed[self.n[changed] == self.k]
        self.low[full] = np.maximum(self.low[full], self.score[full, self.k - 1])

    def rows(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.n), 1 << 16):
            row, place = np.nonzero(np.arange(self.k) < self.n[start : start + (1 << 16), None])
            row += start
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(self.id[row, place]), pa.array(self.score[row, place])], ["slot", "id", "score"])


def _search(candidates: DataFrame, anchors: pa.Table, slots: pa.Table, same_label: bool, k: int) -> DataFrame:
    """For each slot (anchor, low, high), the best ``k`` candidates that score from ``low`` to ``high``: ``slot``, ``id``, ``score``.

    ``anchor`` is a row of ``anchors``; slots are ordered by it.  Candidates have the anchor's label, or another one.
    """
    width = pc.max(pc.list_value_length(anchors["vector"])).as_py() or 0
    sent = candidates.sparkSession.sparkContext.broadcast(
        (
            _matrix(anchors["vector"].combine_chunks(), width),
            anchors["id"].to_numpy(),
            anchors["label"].to_numpy(),
            *(slots[c].to_numpy() for c in ("anchor", "low", "high")),
        )
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids, labels, anchor, low, high = sent.value
        best = _Best(low, k)
        first_slot = np.searchsorted(anchor, np.arange(len(ids) + 1))
        turns = np.diff(first_slot)
        for batch in batches:
            # Components beyond the anchors' dimensions meet only zeros.
            rows = _matrix(pc.list_slice(batch["vector"], 0, max(1, width)), width)
            for start in range(0, len(rows), _CANDIDATE_BLOCK):
                block = slice(start, start + _CANDIDATE_BLOCK)
                own, label = batch["id"].to_numpy()[block], batch["label"].to_numpy()[block]
                for at in range(0, len(ids), _ANCHOR_BLOCK):
                    chosen = np.arange(at, min(at + _ANCHOR_BLOCK, len(ids)))
                    chosen = chosen[turns[chosen] > 0]
                    if not len(chosen):
                        continue
                    found = products(rows[block], vectors[chosen])
                    # What reaches none of an anchor's slots is ruled out before anything else is looked at.
                    least = np.minimum.reduceat(best.low[first_slot[chosen[0]] : first_slot[chosen[-1] + 1]], first_slot[chosen] - first_slot[chosen[0]])
                    row, column = np.divmod(np.flatnonzero(found >= _rounded_down(least, found.dtype)), len(chosen))
                    score, to = found[row, column].astype(np.int64), chosen[column]
                    alike = label[row] == labels[to]
                    fits = alike & (own[row] != ids[to]) if same_label else ~alike
                    row, score, to = row[fits], score[fits], to[fits]
                    each = turns[to]
                    slot = np.repeat(first_slot[to] - (np.cumsum(each) - each), each) + np.arange(each.sum())
                    row, score = np.repeat(row, each), np.repeat(score, each)
                    fits = (score >= best.low[slot]) & (score <= high[slot])
                    best.add(slot[fits], score[fits], own[row[fits]])
        yield from best.rows()

    found = candidates.mapInArrow(run, "slot bigint, id bigint, score bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchor_ids: str = "vec_id % 50 = 0",
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within ``band`` percent of it.

    ``vectors`` has vec_id, embedding and label; ``anchor_ids`` is the condition that makes a row an
    anchor.  Components are multiplied by ``scale`` and rounded down, and scores are integer inner
    products.  Higher scores come first, then smaller ids.  Positives have the anchor's label,
    negatives another one.  Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Of rows that repeat an id, one counts, chosen by its values.  Shorter vectors end in zeros.  An
    empty table gives no rows; further columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = usable.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    rows = written(one, "vectors")
    n, anchors = rows.agg(F.count("*"), F.count_if(F.expr(anchor_ids))).first()
    rows = written(rows.repartition(-(-n // ROWS_A_TASK) or 1, "vec_id"), "vectors")
    candidates = rows.select(F.col("vec_id").alias("id"), "label", "vector")
    turns = -(-anchors // ANCHORS_AT_ONCE) or 1
    found = None
    for turn in range(turns):
        batch = rows.where(anchor_ids).where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).select(F.col("vec_id").alias("id"), "label", "vector")
        some = _mined(candidates, batch.toArrow(), positives, negatives, band)
        found = some if found is None else found.unionAll(some)
    return found


def _mined(candidates: DataFrame, anchors: pa.Table, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    spark = candidates.sparkSession
    n = len(anchors)
    limits = np.iinfo(np.int64)
    slots = pa.table({"anchor": np.arange(n), "low": np.full(n, limits.min), "high": np.full(n, limits.max)})
    best = _search(candidates, anchors, slots, True, positives).orderBy("slot", "rank").toArrow()
    score = best["score"].to_numpy()
    slots = pa.table({"anchor": best["slot"].to_numpy(), "low": -(-score * band[0] // 100), "high": score * band[1] // 100})
    pairs = pa.table(
        {
            "slot": pa.array(np.arange(len(best)), pa.int64()),
            "anchor_id": anchors["id"].take(best["slot"]).cast(pa.int64()),
            "positive_id": best["id"].cast(pa.int64()),
            "positive_score": best["score"].cast(pa.int64()),
        }
    )
    found = written(_search(candidates, anchors, slots, False, negatives), "negatives")
    return found.join(spark.createDataFrame(pairs), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
