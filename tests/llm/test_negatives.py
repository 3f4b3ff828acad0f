"""Hard negatives compared with all pairs."""

import math
import time

import numpy as np
import pytest

from trailspark.llm import negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def all_pairs(rows, every=50):
    def usable(r):
        return None not in (r["vec_id"], r["label"], r["embedding"]) and all(x is not None and math.isfinite(x) for x in r["embedding"])

    kept = {r["vec_id"]: (r["label"], [math.floor(256 * float(x)) for x in r["embedding"]]) for r in rows if usable(r)}
    found = []
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, (other, w) in kept.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fitting[:3], 1)]
    return sorted(found)


def mined(vectors, **how):
    return sorted(tuple(r[c] for c in COLUMNS) for r in negatives.mine(vectors, **how).collect())


def test_planes_and_tables_give_inner_products():
    rng = np.random.default_rng(3)
    a, c = rng.integers(-300, 300, (5, 24)), rng.integers(-1000, 1000, (70, 24))
    assert (negatives.scores(negatives.bit_planes(c), negatives.subset_sums(a)) == c @ a.T).all()
    zeros = np.zeros((2, 8), np.int64)
    assert (negatives.scores(negatives.bit_planes(zeros), negatives.subset_sums(zeros)) == 0).all()


@pytest.mark.parametrize("largest", [200, 2**16, 2**29])
def test_products_are_exact_at_any_size(largest):
    rng = np.random.default_rng(4)
    a, c = rng.integers(-largest, largest, (70, 24)), rng.integers(-largest, largest, (90, 24))
    found = negatives.products(c, a)
    assert found.dtype == (np.float32 if largest == 200 else np.float64 if largest == 2**16 else np.int64)
    assert (found.astype(np.int64) == c @ a.T).all()


def test_best_rows_are_kept_in_place():
    # The time of an addition may depend on the rows it brings, not on all slots held.
    rng = np.random.default_rng(5)
    best = negatives._Best(np.full(40_000, -100), 3)
    slot, score = rng.integers(0, 40_000, 300_000), rng.integers(-100, 100, 300_000)
    began = time.process_time()
    for at in range(0, len(slot), 300):
        part = slice(at, at + 300)
        best.add(slot[part], score[part], np.arange(len(slot))[part])
    assert time.process_time() - began < 3
    expected = sorted(zip(slot.tolist(), (-score).tolist(), range(len(slot)), strict=True))
    expected = [e for i, e in enumerate(expected) if i < 3 or expected[i - 3][0] != e[0]]
    found = [r for batch in best.rows() for r in zip(*(batch[c].to_pylist() for c in ("slot", "score", "id")), strict=True)]
    assert found == [(s, -n, i) for s, n, i in expected]


@pytest.mark.parametrize("at_once", [65_536, 3])
def test_given_vectors(spark, odd_root, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(negatives, "ROWS_A_TASK", 150)
    vectors = spark.read.parquet(f"{odd_root}/embeddings.parquet").where("vec_id is not null").dropDuplicates(["vec_id"])
    expected = all_pairs([r.asDict() for r in vectors.collect()])
    assert expected
    assert mined(vectors) == expected


def test_ties_copies_and_unusable_rows(make):
    # Made up for the test: equal vectors, few rows of a label, vectors of other lengths, missing and endless components.
    rows = [(i, [1.0, 0.5, float(i % 3) / 4], i % 2) for i in range(120)]
    rows += [(200, [1.4, 0.1], 7), (201, [1.4, 0.1, 0.0], 7), (202, [0.9, 0.1, 0.0], 3), (250, None, 1), (251, [float("nan")] * 3, 0), (252, [1.0, None, 1.0], 0)]
    rows += [(None, [1.0, 1.0, 1.0], 0), (253, [float("inf"), 1.0, 1.0], 1), (300, [-1.0, -1.0, -1.0], 1), (350, [], 0), (254, [1.0, 1.0, 1.0], None)]
    vectors = make(rows, "vec_id long, embedding array<float>, label int")
    expected = all_pairs([r.asDict() for r in vectors.collect()])
    assert {a for a, *_ in expected} >= {0, 50, 200}
    assert mined(vectors) == expected
    assert mined(vectors.unionAll(vectors)) == expected
    assert mined(vectors.limit(0)) == []
