"""Near-duplicate embeddings by small-world graphs.

Vectors are dealt to shards, and each shard links its own in a hierarchical
navigable small-world graph.  Every vector is searched for in every shard.  The
beam of a batch of searches widens until an audit of some of them against the
whole shard finds that enough links are seen.  A search that ends with a beam full
of similar vectors looks at the whole shard, so large groups lose no link.
Links are verified in double precision, counted, and joined to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.operators.components import connected_components
from trailspark.llm.shared import written

DEGREE = 16
BEAM = 32
WIDEST = 256
BATCH = 512
AUDITED = 32
RECALL = 0.99
# Values of one shard's vectors: 64 MB in double precision.
SHARD_VALUES = 8 << 20


class SmallWorld:
    """Graph over unit vectors; layer k holds the first ``len / 16**k`` of them."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.noise = np.random.default_rng(0).standard_normal((AUDITED, vectors.shape[1])).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(-(-sizes[-1] // 16))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            links = np.full((size, DEGREE), -1, np.int64)
            # Searches enter at nodes of the layer above, so these come first, linked as they are there.
            above = len(self.layers[-1]) if self.layers else 0
            if above:
                links[:above] = self.layers[-1]
            for start in range(above, size, BATCH):
                self._insert(links, start, min(size, start + BATCH))
            self.layers.append(links)

    def _insert(self, links: np.ndarray, start: int, stop: int) -> None:
        """Link nodes ``start`` to ``stop`` of a layer with those before them and with each other."""
        new = self.vectors[start:stop]
        among = new @ new.T
        np.fill_diagonal(among, -9)
        count = min(BEAM, len(new))
        ids = np.argsort(-among, axis=1)[:, :count]
        scores = np.take_along_axis(among, ids, axis=1)
        ids = np.where(scores > -9, ids + start, -1)
        if start:
            more, more_scores = self._beam(links[:start], new, self._entries(new), BEAM)
            ids, scores = np.hstack([ids, more]), np.hstack([scores, more_scores])
        links[start:stop] = self._spread(ids, scores)
        # Let the chosen ones link back, each with its best few newcomers.
        source, target = np.repeat(np.arange(start, stop), DEGREE), links[start:stop].ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target, score = source[order], target[order], score[order]
        ends, first, row = np.unique(target, return_index=True, return_inverse=True)
        rank = np.arange(len(target)) - first[row]
        kept = rank < DEGREE
        ids = np.full((len(ends), 2 * DEGREE), -1, np.int64)
        ids[:, :DEGREE] = links[ends]
        ids[row[kept], DEGREE + rank[kept]] = source[kept]
        for part in np.array_split(np.arange(len(ends)), -(-len(ends) // 1024) or 1):
            scores = np.einsum("ijk,ik->ij", self.vectors[ids[part]], self.vectors[ends[part]])
            links[ends[part]] = self._spread(ids[part], np.where(ids[part] >= 0, scores, -9))

    def _spread(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """For each row the best ids that are nearer to it than to one chosen before, then the best others."""
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -9
        near = self.vectors[ids]
        between = near @ near.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = (np.where(chosen, between[:, k], -9).max(axis=1) < scores[:, k]) & (scores[:, k] > -9)
        rank = np.argsort(np.where(scores > -9, ~chosen, 2), axis=1, kind="stable")[:, :DEGREE]
        best = np.where(np.take_along_axis(scores, rank, axis=1) > -9, np.take_along_axis(ids, rank, axis=1), -1)
        return np.pad(best, ((0, 0), (0, DEGREE - best.shape[1])), constant_values=-1)

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the next layer: the nearest nodes of the layers above."""
        entries = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            entries = self._beam(links, queries, entries, 8)[0][:, :4]
        return entries

    def _beam(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a walk from ``entries`` meets, nearest first; -1 where there are fewer."""
        ids = np.full((len(queries), width), -1, np.int64)
        ids[:, : entries.shape[1]] = entries[:, :width]
        scores = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.vectors[ids], queries), -9).astype(np.float32)
        done = ids < 0
        while True:
            active = np.flatnonzero(~done.all(axis=1))
            if not len(active):
                return ids, scores
            own, own_scores, own_done = ids[active], scores[active], done[active]
            turn = np.argsort(own_done, axis=1, kind="stable")[:, :4]
            fresh = ~np.take_along_axis(own_done, turn, axis=1)
            np.put_along_axis(own_done, turn, True, axis=1)
            found = np.where(fresh[:, :, None], links[np.take_along_axis(own, turn, axis=1)], -1).reshape(len(active), -1)
            found_scores = np.where(found >= 0, np.einsum("ijk,ik->ij", self.vectors[found], queries[active]), -9).astype(np.float32)
            own, own_scores = np.hstack([own, found]), np.hstack([own_scores, found_scores])
            own_done = np.hstack([own_done, found < 0])
            order = np.lexsort((~own_done, own, -own_scores), axis=1)
            own, own_scores, own_done = (np.take_along_axis(x, order, axis=1) for x in (own, own_scores, own_done))
            again = np.zeros(own.shape, bool)
            again[:, 1:] = own[:, 1:] == own[:, :-1]
            own_scores[again], own_done[again] = -9, True
            order = np.argsort(-own_scores, axis=1, kind="stable")[:, :width]
            ids[active], scores[active], done[active] = (np.take_along_axis(x, order, axis=1) for x in (own, own_scores, own_done))

    def _planted(self, least: float) -> np.ndarray:
        """Made-up searches that each have a link: some nodes, turned until their product is a little above ``least``."""
        nodes = self.vectors[:: -(-len(self.vectors) // AUDITED)]
        aside = self.noise[: len(nodes)]
        aside = aside - np.einsum("ij,ij->i", aside, nodes)[:, None] * nodes
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-6)
        product = (1 + 3 * least) / 4
        return (product * nodes + np.sqrt(1 - product**2) * aside).astype(np.float32)

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) with a product of at least ``least``.

        The audit takes some of the queries, which may have no links, and planted ones, which have.
        """
        count = len(queries)
        queries = np.concatenate([queries, self._planted(least)])
        audit = np.arange(len(queries)) % max(1, count // AUDITED) == 0
        audit[count:] = True
        audited = (queries[audit] @ self.vectors.T >= least).sum()
        width, entries = BEAM, self._entries(queries)
        while width <= min(WIDEST, len(self.vectors)):
            ids, scores = self._beam(self.layers[-1], queries, entries, width)
            full = np.flatnonzero(scores[:, -1] >= least)
            row, at = np.nonzero((scores >= least) & (scores[:, -1:] < least))
            # More than a beam of similar vectors: those queries look at the whole shard.
            of_full, node = np.nonzero(queries[full] @ self.vectors.T >= least)
            query, node = np.concatenate([row, full[of_full]]), np.concatenate([ids[row, at], node])
            if audit[query].sum() >= RECALL * audited:
                return query[query < count], node[query < count]
            width *= 2
        return np.nonzero(queries[:count] @ self.vectors.T >= least)


def _forest(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that join something not yet joined by those before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in pairs:
        one, two = root(a), root(b)
        if one != two:
            parent[one] = two
            kept.append((a, b))
    return kept


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, shards: int | None = None) -> DataFrame:
    """Per row of ``vectors`` (integer vec_id, embedding): ``n_links``, ``component_id`` and ``kept``.

    Two rows link if the cosine of their embeddings is at least ``cosine``; the component is the
    smallest vec_id reachable by links.  Equal embeddings are searched for once and counted as
    often as they occur.  Embeddings that are null, zero, or hold null or non-finite values link
    with nothing.  All others must have one length.  A task holds one shard's vectors;
    by default there are enough shards for 64 MB each, and at least 8.  An empty table gives no rows; further columns are ignored.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce(size > 0, F.lit(False)) & ~F.isnan(size) & (size < float("inf"))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    rows = rows.select("vec_id", "embedding", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("embedding")), 256)).alias("same"))
    alike = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    alike = written(alike, "distinct-vectors")
    shards = shards or max(8, -(-(alike.agg(F.sum(F.size("embedding"))).first()[0] or 0) // SHARD_VALUES))
    member = alike.select(F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("role"), "first", "copies", "embedding")
    query = alike.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"), "first", "copies", "embedding")
    dealt = member.union(query).repartition(shards, "shard").sortWithinPartitions("shard", "role", F.xxhash64("first"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph = None, [], None

        def unit(x: np.ndarray) -> np.ndarray:
            return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]

        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                keys = part["shard"].to_numpy() * 2 + part["role"].to_numpy()
                for key in np.unique(keys):
                    own = part.filter(pa.array(keys == key))
                    ids, copies = own["first"].to_numpy(), own["copies"].to_numpy()
                    values = own["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(own), -1)
                    if key // 2 != shard:
                        shard, held, graph = key // 2, [], None
                    if key % 2 == 0:
                        held.append((ids, copies, unit(values)))
                        continue
                    if not held:
                        continue
                    if graph is None:
                        of_ids, of_copies, exact = (np.concatenate(x) for x in zip(*held, strict=True))
                        graph = SmallWorld(exact.astype(np.float32))
                    values = unit(values)
                    one, two = graph.within(values.astype(np.float32), cosine - 1e-5)
                    linked = (np.einsum("ij,ij->i", values[one], exact[two]) >= cosine) & (ids[one] != of_ids[two])
                    one, two = one[linked], two[linked]
                    counts = np.bincount(one, weights=of_copies[two], minlength=len(ids)).astype(np.int64)
                    edges = np.array(_forest(zip(ids[one].tolist(), of_ids[two].tolist(), strict=True)), np.int64).reshape(-1, 2)
                    linked = counts > 0
                    a, b = np.concatenate([ids[linked], edges[:, 0]]), np.concatenate([ids[linked], edges[:, 1]])
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n": np.concatenate([counts[linked], np.zeros(len(edges), np.int64)])})

    found = written(dealt.mapInArrow(search, "a bigint, b bigint, n bigint"), "similar-vectors")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b"))
    ids = alike.select("same", "first", "copies").join(counts, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
    ids = ids.select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    result = rows.select("vec_id", "same").join(ids, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
