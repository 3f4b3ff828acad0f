"""Only keys that several texts share are moved as rows."""

import numpy as np

from trailspark.llm import passages, quality, shared
from trailspark.llm.text import mix


def test_filter_passes_repeated_keys_and_hardly_any_other(make):
    # Made up for the test: each text names the numbers whose hashes are its keys.
    docs = make([("1 2 3",), ("3 4 4",), (" ".join(map(str, range(100, 5000))),), (None,), ("200 200 200 4999",)], "text string")

    def keys_of(column):
        return mix(np.array([int(n) for text in column.to_pylist() for n in (text or "").split()], np.uint64))

    passing = shared.repeated_key_filter(docs, keys_of)
    assert shared.passes(passing, mix(np.array([3, 4, 200, 4999], np.uint64))).all()
    assert shared.passes(passing, mix(np.arange(201, 4999, dtype=np.uint64))).sum() < 5
    assert not shared.passes(shared.repeated_key_filter(docs.limit(0), keys_of), np.arange(9, dtype=np.uint64)).any()


def test_unique_passages_are_not_moved(make, monkeypatch):
    # Made up for the test: one passage in two of the texts, and much text that stands nowhere else.
    shared_text = "".join(f"<{i * i}>" for i in range(60))
    docs = make([(i, " ".join(f"{k * k}-{i}" for k in range(800)) + (shared_text if i < 2 else "")) for i in range(8)], "doc_id long, text string")
    stored, plans = {}, {}

    def written(table, purpose):
        plans[purpose] = table._jdf.queryExecution().executedPlan().toString()
        stored[purpose] = shared.written(table, purpose)
        return stored[purpose]

    monkeypatch.setattr(passages, "written", written)
    removed = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(docs).collect()}
    assert removed == {i: len(shared_text) if i == 1 else 0 for i in range(8)}
    assert stored["anchors"].where("doc_id > 1").count() == 0
    assert "Exchange" not in plans["anchors"]


def test_pairs_of_one_text_are_not_moved(make, monkeypatch):
    # Made up for the test: two texts share three words, everything else stands in one text only.
    docs = make([(" ".join([f"{i}x{k}" for k in range(300)] + ["alpha beta gamma"]),) for i in range(2)], "text string")
    spelling = docs.sparkSession.sparkContext.broadcast(np.zeros(quality.SYMBOLS**quality.ORDER, np.float16))
    moved = []
    # Grouping is what moves the rows.
    group = type(docs).groupBy
    monkeypatch.setattr(type(docs), "groupBy", lambda table, *columns: moved.append(table) or group(table, *columns))
    counts = quality.count_words(docs, spelling)
    # The shared pairs are: alpha beta, beta gamma, and gamma with the end of the text.
    assert counts.where("next is not null").count() == 3
    assert moved[0].where("next is not null").count() < 10
