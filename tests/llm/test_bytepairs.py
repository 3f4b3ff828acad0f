"""Encoding compared with the tiktoken library, and exact round trips."""

import base64
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from trailspark.llm import bytepairs

# Made up for the test: mixed white space, scripts without spaces, runs of one character, strings of special tokens.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 10 o'clock.\n\n  Two  spaces\t\tand tabs \n",
    "a     b　c  d  e",
    "a   b \x1c c",
    "你好，世界。 สวัสดี \U0001f600\U0001f600",
    "<|endoftext|> is text",
    "=" * 3000 + " " * 1001 + "x" + "a" * 50_000,
    "the" * 200 + "GATTACA" * 500,
    "unhesitatingly " * 3 + "Unhesitatingly",
    " trailing space ",
    "tail \n ",
]


@pytest.fixture(scope="module")
def encoding(ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    return tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})


def check(docs, ranks, encoding):
    rows = bytepairs.decode(bytepairs.encode(docs, ranks), ranks).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row["text"] or ""
        ids = encoding.encode_ordinary(text)
        assert row["token_ids"] == struct.pack(f"<{len(ids)}I", *ids), text[:50]
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == text.encode()


def test_odd_texts(make, ranks, encoding):
    check(make(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1), ranks, encoding)


def test_documents(spark, odd_root, ranks, encoding):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    check(docs.select("doc_id", "text"), ranks, encoding)


def test_other_columns_repeated_rows_and_no_rows(make, ranks):
    docs = make([(None, "a b", "x"), (None, "a b", "x")], "doc_id long, text string, token_ids string")
    assert [r["n_tokens"] for r in bytepairs.encode(docs, ranks).collect()] == [2, 2]
    assert bytepairs.decode(bytepairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_words_are_forgotten_in_time(monkeypatch, ranks, encoding):
    import pyarrow as pa

    monkeypatch.setattr(bytepairs, "REMEMBERED", 3)
    pairs = bytepairs.BytePairs(ranks)
    for text in ("one two three four", "five six one", "two zwei"):
        ids, _ = pairs.encode(pa.array([text]))
        assert ids.tolist() == encoding.encode_ordinary(text)


def test_unknown_ids_stand_for_nothing(make, ranks):
    row = make([(struct.pack("<2I", 64, 4_000_000),)], "token_ids binary")
    assert bytepairs.decode(row, ranks).select(F.col("decoded").cast("string")).first()[0] == "a"
