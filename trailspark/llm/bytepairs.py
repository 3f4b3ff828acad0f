"""Byte-level BPE: texts to token ids and back, by joins with the vocabulary.

A word begins as one row per byte.  A recursive query joins neighbouring rows
with the table of merges and contracts the pair of lowest rank, the leftmost
among equals, until no pair of the word is left in that table.  Decoding joins
ids with their bytes and aggregates these in order.  Spark deals the texts out;
each Python worker runs the queries in a DuckDB of its own.

Words repeat, so each worker contracts a word once and remembers its ids under a
64-bit hash of the word.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.text import SpanHasher, text_slices, utf8

# How these vocabularies split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_000_000
WORDS_AT_ONCE = 10_000
SLICE_BYTES = 1 << 20
LONG_WORD = 200

# ``letters``: word, place, token.  ``after`` is the place of the next token and ``following`` that token.
# Every step gives all rows of the words that it changes.
CONTRACT_SQL = """
WITH RECURSIVE parts(step, word, place, after, token, following) AS (
    SELECT 0, word, place::UTINYINT, (place + 1)::UTINYINT, token, lead(token) OVER (PARTITION BY word ORDER BY place) FROM letters
    UNION ALL
    (WITH best AS (
        SELECT word, min((made::BIGINT << 16) + (place::BIGINT << 8) + after) AS pair
        FROM parts JOIN merges ON token = one AND following = other GROUP BY word),
    chosen AS (SELECT word, (pair >> 16)::INTEGER AS made, ((pair >> 8) & 255)::UTINYINT AS spot, (pair & 255)::UTINYINT AS gone FROM best),
    joined AS (SELECT chosen.*, after AS next_place, following AS next_token FROM chosen JOIN parts ON parts.word = chosen.word AND place = gone)
    SELECT step + 1, parts.word, place,
           if(place = spot, next_place, after),
           if(place = spot, made, token),
           CASE WHEN place = spot THEN next_token WHEN after = spot THEN made ELSE following END
    FROM parts JOIN joined ON parts.word = joined.word WHERE place <> gone)
)
SELECT word, list(token ORDER BY place) AS ids
FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

# The same for long words, such as rows of dashes.  Where a merge can't lead to one of lower rank (``calm``), its next
# occurrence follows at once, so all of them are contracted in one step; of overlapping ones every second.
CONTRACT_LONG_SQL = """
WITH RECURSIVE parts(step, word, place, token, made, calm) AS (
    SELECT 0, word, place, token, made, calm
    FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS following FROM letters)
    LEFT JOIN merges ON token = one AND following = other
    UNION ALL
    (WITH best AS (SELECT word, min((made::BIGINT << 32) + place) AS pair FROM parts WHERE made IS NOT NULL GROUP BY word),
    due AS (
        SELECT parts.*, row_number() OVER (PARTITION BY word ORDER BY place) AS i,
               coalesce(made = pair >> 32 AND (calm OR place = pair & 4294967295), false) AS due
        FROM parts JOIN best USING (word)),
    chosen AS (
        SELECT *, due AND (i - coalesce(max(if(due, NULL, i)) OVER (PARTITION BY word ORDER BY place), 0)) % 2 = 1 AS chosen FROM due),
    contracted AS (
        SELECT step, word, place, if(chosen, made, token) AS token, lag(chosen, 1, false) OVER (PARTITION BY word ORDER BY place) AS gone
        FROM chosen),
    rest AS (
        SELECT step, word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place) AS following FROM contracted WHERE NOT gone)
    SELECT step + 1, word, place, token, merges.made, merges.calm FROM rest LEFT JOIN merges ON token = one AND following = other)
)
SELECT word, list(token ORDER BY place) AS ids
FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

CALM_MERGES_SQL = """
CREATE TABLE merges AS
SELECT one, other, made, made NOT IN (SELECT one FROM pairs WHERE made < one UNION ALL SELECT other FROM pairs WHERE made < other) AS calm
FROM pairs
"""

DECODE_SQL = "SELECT text, list(bytes ORDER BY place) AS parts FROM ids JOIN vocabulary USING (token) GROUP BY text"


def _cut_after() -> np.ndarray:
    """Bytes that can't begin white space of any script: before them, a space always begins a word."""
    safe = np.ones(256, bool)
    safe[:33] = False
    safe[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    return safe


_CUT_AFTER = _cut_after()


class BytePairs:
    """A vocabulary in DuckDB, and the words that it has encoded so far."""

    def __init__(self, ranks_file: str) -> None:
        import duckdb

        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((t[:i], t[i:], rank) for t, rank in self.ranks.items() for i in range(1, len(t)))
        pairs = np.array([(self.ranks[a], self.ranks[b], rank) for a, b, rank in halves if a in self.ranks and b in self.ranks], np.int32).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.db.register("pairs", pa.table({"one": pairs[:, 0], "other": pairs[:, 1], "made": pairs[:, 2]}))
        self.db.execute(CALM_MERGES_SQL)
        self.db.register("tokens", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": pa.array(self.ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS FROM tokens")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.hashes, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of known strings, and which of them are known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.codes[at], self.hashes[at] == hashes

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add strings not known yet."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.codes = np.insert(self.codes, at, len(self.bounds) - 1 + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def _joined(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings ``codes`` one after the other, and how many there are up to each of ``ends``."""
        sizes = self.bounds[codes + 1] - self.bounds[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.arange(upto[-1]) + np.repeat(self.bounds[codes] - upto[:-1], sizes)], upto[ends]

    def contract(self, words: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        found = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            token = self.letters[np.frombuffer(b"".join(some), np.uint8)]
            self.db.register("letters", pa.table({"word": np.repeat(np.arange(len(some), dtype=np.int32), sizes), "place": place, "token": token}))
            found += self.db.sql(query).to_arrow_table()["ids"].chunks
        ids = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in found]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([np.zeros(0, np.int64), *(pc.list_value_length(chunk) for chunk in found)])

    def learn(self, chunks: list[bytes], hashes: np.ndarray) -> None:
        """Remember the ids of ``chunks`` of text, each of them one or more words."""
        words = [self.split(chunk.decode()) for chunk in chunks]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        words = [word.encode() for found in words for word in found]
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
        own = SpanHasher(np.frombuffer(b"".join(words), np.uint8)).spans(upto[:-1], upto[1:])
        distinct, first = np.unique(own, return_index=True)
        new = np.flatnonzero(~self._find(distinct)[1])
        whole = np.array([self.ranks.get(words[i], -1) for i in first[new]], np.int64)
        long = upto[first[new] + 1] - upto[first[new]] > LONG_WORD
        self._remember(distinct[new[whole >= 0]], whole[whole >= 0], np.ones((whole >= 0).sum(), np.int64))
        for query, chosen in ((CONTRACT_SQL, new[(whole < 0) & ~long]), (CONTRACT_LONG_SQL, new[(whole < 0) & long])):
            self._remember(distinct[chosen], *self.contract([words[i] for i in first[chosen]], query))
        several = ~self._find(hashes)[1]
        ids, upto = self._joined(self._find(own)[0], np.concatenate([[0], ends]))
        sizes = np.diff(upto)
        self._remember(hashes[several], ids[np.repeat(several, sizes)], sizes[several])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins and ends; a null text has none."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = np.zeros(len(data) + 1, bool)
        starts[:-2] = (data[:-1] == 32) & _CUT_AFTER[data[1:]]
        starts[np.maximum(bounds - 1, 0)] = False
        starts[bounds] = True
        cuts = np.flatnonzero(starts)
        distinct, first, inverse = np.unique(SpanHasher(data).spans(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        new = ~self._find(distinct)[1]
        if new.any():
            self.learn([data[cuts[i] : cuts[i + 1]].tobytes() for i in first[new]], distinct[new])
        return self._joined(self._find(distinct)[0][inverse], np.searchsorted(cuts, bounds))

    def decode(self, column: pa.Array) -> pa.Array:
        """Bytes of each text from its ids (little-endian unsigned 32-bit)."""
        data, bounds = utf8(column)
        ids = np.ascontiguousarray(data).view("<u4").astype(np.int32)
        text = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(bounds) // 4)
        self.db.register("ids", pa.table({"text": text, "place": np.arange(len(ids)), "token": ids}))
        found = self.db.sql(DECODE_SQL).to_arrow_table().combine_chunks()
        row = np.full(len(column), -1)
        row[found["text"].to_numpy()] = np.arange(len(found))
        decoded = pc.binary_join(found["parts"].combine_chunks(), b"") if len(found) else pa.array([], pa.binary())
        return pc.fill_null(decoded.take(pa.array(row, mask=row < 0)), b"")


@lru_cache(maxsize=1)
def byte_pairs(ranks_file: str) -> BytePairs:
    """The vocabulary of a Python worker, which later tasks find with the words it knows."""
    return BytePairs(ranks_file)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) of every text.

    ``ranks_file``: a byte-level BPE vocabulary as ranks, readable where tasks run.  Strings of
    special tokens are ordinary text.  A null or empty text has no tokens.  Repeated rows and null
    ids are encoded like any other row, an empty table gives no rows, and further columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, bounds = pairs.encode(batch["text"])
            offsets = pa.py_buffer((4 * bounds).astype(np.int64))
            column = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.diff(bounds)), column.cast(pa.binary())], ["key", "n_tokens", "token_ids"])

    key_type = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, f"key {key_type}, n_tokens bigint, token_ids binary").withColumnRenamed("key", id_col)


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the ids of each row stand for; unknown ids stand for none, null is empty."""
    schema = encoded.drop(bytes_col).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file)
        for batch in text_slices(batches, ids_col, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pairs.decode(batch[ids_col])], [*batch.schema.names, bytes_col])

    return encoded.drop(bytes_col).mapInArrow(run, schema.add(bytes_col, "binary"))
