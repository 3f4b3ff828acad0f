"""Pack tokenized examples into training sequences under several limits at once.

Each example is text, optionally after a prompt whose tokens bear no loss.  A
sequence has room for a number of tokens, of segments (pieces of examples) and
of loss-bearing tokens.  Vector bin packing with the dot-product heuristic
fills it: of the pieces that fit, the one whose demands point most in the
direction of the room left goes in next.  Where no whole piece fits, one is
cut, so sequences end up full unless the segment or loss limit closes them.

The work needs no shuffle: every task packs the rows of its own partition from
a pool of bounded size, and at most its last few sequences stay short.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.text import text_slices

# How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space beside other white space, of any script.
_SPACE_RUN = r" [\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}] "
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
POOL = 256
REMEMBERED = 200_000


class ByteBpe:
    """Token ids of whole columns of texts.

    Most words of a corpus repeat, so a column is cut before single spaces and
    each distinct piece is encoded once; a worker remembers the pieces it has
    met.  A text with a space next to other white space is encoded whole, as
    its runs of white space may form one token.
    """

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.token_bytes = np.zeros(len(ranks) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.token_bytes[-1] = len(END_OF_TEXT)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words after a space; in one call, cut again where each word's bytes end."""
        joined = [w for w in words if w and not w[0].isspace()]
        apart = [w for w in words if not w or w[0].isspace()]
        ids = np.array(self._ids("".join([" " + w for w in joined])), np.uint32)
        ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in joined), np.int64, len(joined)))
        counts = np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, side="right"), prepend=0)
        more = [self._ids(" " + w) for w in apart]
        self.known.update(zip(joined + apart, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.flat = np.concatenate([self.flat, ids, *(np.array(x, np.uint32) for x in more)])
        self.sizes = np.concatenate([self.sizes, counts, np.array([len(x) for x in more], np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins and ends; a null text has none."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _SPACE_RUN)
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(counts) - counts
        coded = pc.list_flatten(pieces).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.forget()
        self._learn([w for w in words if w not in self.known])
        heads = pc.list_element(pieces, 0).to_pylist()
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            heads[i] = texts[i].as_py()
        head_ids = [np.array(self._ids(head), np.uint32) for head in heads]
        codes = np.fromiter((self.known[w] for w in words), np.int64, len(words))[coded.indices.to_numpy(zero_copy_only=False)]
        codes[firsts] = np.arange(len(self.sizes), len(self.sizes) + len(heads))
        sizes = np.concatenate([self.sizes, [len(x) for x in head_ids]]).astype(np.int64)
        flat = np.concatenate([self.flat, *head_ids])
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
        return flat[at], np.concatenate([[0], ends[firsts + counts - 1]])


@lru_cache(maxsize=1)
def byte_bpe(ranks_file: str) -> ByteBpe:
    """The encoder of a Python worker, which later tasks find with the words it knows."""
    return ByteBpe(ranks_file)


class _Packer:
    """Fills sequences from a pool of pieces: (example, start, length, loss-bearing tokens)."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int) -> None:
        self.limits = np.array(limits, np.int64)
        self.next = first_sequence
        self.examples: list[tuple] = []
        self.rows: list[tuple] = []
        self.pool: list[tuple] = []

    def add(self, key, ids: np.ndarray, prompt: int) -> None:
        tokens, _, loss = self.limits
        example, start, n = (key, ids, prompt), 0, len(ids)
        while start < n:
            length = int(min(n - start, tokens, max(0, prompt - start) + loss))
            if length == tokens:
                self._put([(example, start, length)])
            else:
                self.pool.append((example, start, length))
            start += length
        if len(self.pool) >= 2 * POOL:
            self._pack(keep=POOL)

    @staticmethod
    def _loss(piece: tuple, length: int | None = None) -> int:
        (_, _, prompt), start, n = piece
        return max(0, start + (n if length is None else length) - max(start, prompt))

    def _put(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            (key, ids, _), start, length = piece
            self.rows.append((key, start, length, ids[start : start + length].tobytes(), len(ids), self._loss(piece), self.next, offset))
            offset += length
        self.next += 1

    def _pack(self, keep: int = 0) -> None:
        pool = self.pool
        needs = np.array([(p[2], 1, self._loss(p)) for p in pool], np.int64).reshape(-1, 3)
        free, left = np.ones(len(pool), bool), len(pool)
        while left > keep:
            room, chosen = self.limits.copy(), []
            while left and room[0] and room[1]:
                score = np.where(free & (needs <= room).all(axis=1), needs @ (room / self.limits**2), -1.0)
                best = int(score.argmax())
                if score[best] >= 0:
                    chosen.append(pool[best])
                    room -= needs[best]
                    free[best] = False
                    left -= 1
                    continue
                best = int(np.where(free, needs[:, 0], -1).argmax())
                example, start, length = pool[best]
                cut = int(min(room[0], length - 1, max(0, example[2] - start) + room[2]))
                if cut <= 0:
                    break
                head = (example, start, cut)
                chosen.append(head)
                room -= (cut, 1, self._loss(head))
                pool[best] = (example, start + cut, length - cut)
                needs[best] = (length - cut, 1, self._loss(pool[best]))
            self._put(chosen)
        self.pool = [p for p, f in zip(pool, free, strict=True) if f]

    def take(self, last: bool = False) -> list[tuple]:
        if last:
            self._pack()
        rows, self.rows = self.rows, []
        return rows


def pack(
    examples: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    max_tokens: int = 1024,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """One row per packed piece.

    ``ranks_file``: a byte-level BPE vocabulary as ranks, readable where tasks run.
    Each example is its prompt's ids, its text's ids and an end id of 0; every id lies in
    exactly one piece.  Columns: ``id_col``, ``start`` and ``length`` of the piece within the
    example, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``loss_tokens``,
    ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text gives only the end id.  Repeated rows and null ids are packed like any
    other row, an empty table gives no rows, and further input columns are ignored.
    """
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    key_type = examples.schema[id_col].dataType.simpleString()
    names = ["key", "start", "length", "token_ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, bpe = _Packer(limits, TaskContext.get().partitionId() << 40), byte_bpe(ranks_file)

        def out(rows: list[tuple], key_kind: pa.DataType) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k or key_kind) for c, k in zip(columns, kinds, strict=True)], names)

        key_kind = None
        for batch in text_slices(batches, "text", 2 << 20):
            key_kind = batch["key"].type
            ids, bounds = bpe.encode(batch["text"])
            prompts, prompt_bounds = bpe.encode(batch["prompt"])
            for i, key in enumerate(batch["key"].to_pylist()):
                prompt = prompts[prompt_bounds[i] : prompt_bounds[i + 1]]
                packer.add(key, np.concatenate([prompt, ids[bounds[i] : bounds[i + 1]], [END_ID]]).astype("<u4"), len(prompt))
            if rows := packer.take():
                yield out(rows, key_kind)
        if rows := packer.take(last=True):
            yield out(rows, key_kind)

    chosen = examples.select(
        F.col(id_col).alias("key"), F.col(text_col).alias("text"), (F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("prompt")
    )
    schema = f"key {key_type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, loss_tokens bigint, sequence_id bigint, offset bigint"
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", id_col)
