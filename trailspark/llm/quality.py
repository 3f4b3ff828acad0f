"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated Kneser-Ney model of words and pairs of words.  Below
them stands a small model of spelling, which gives every word a probability,
also one never seen: a modified Kneser-Ney model of four-symbol grams over 64
symbols (letters by case, white space, digits, punctuation and classes of other
UTF-8 bytes).

All words and pairs of all trusted documents are counted, so the tables of
counts grow with the corpus and stay distributed.  As usual in n-gram models, pairs
that only one text holds are left out again, and their share goes to the words alone.

A text's log probability is the sum, over its words and pairs, of how often each
occurs times a value that depends on it alone.  A bounded number of values, those
of the words and pairs in most texts, is sent to every task.  For the others each
text asks a join with the model, and the products are summed.

Trusted documents are scored as if they had not been counted: their own words and
pairs are taken off the counts.  Each language's threshold is chosen on these
scores and those of documents labelled as bad or toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.shared import key_filter, passes, repeated_key_filter, written
from trailspark.llm.text import SpanHasher, mix, text_slices, utf8

SYMBOLS = 64
ORDER = 4
DISCOUNT = 0.75
# Shares of clean documents that a threshold may keep.
QUANTILES = (0.97, 0.98, 0.985, 0.99, 0.995)
COUNTED_BYTES = 2 << 20
# Bytes of small tables that are sent to every task; larger ones are joined by a shuffle.
SENT_BYTES = 64 << 20
# Words and pairs whose values every task gets, 29 bytes each.
COMMON_KEYS = 1_500_000


def _symbol_table() -> np.ndarray:
    """Symbol of every byte: a-z, A-Z, then space, line end, digit, full stop, comma, other ASCII, and six classes above ASCII."""
    table = np.full(256, 57, np.uint8)
    table[97:123] = np.arange(26)
    table[65:91] = np.arange(26, 52)
    table[[32, 9]] = 52
    table[[10, 13]] = 53
    table[48:58] = 54
    table[46], table[44] = 55, 56
    table[128:] = 58 + np.arange(128) % 6
    return table


_SYMBOL = _symbol_table()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_TEXT_END = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and where each text's words begin and end.

    Words stand between white space; characters from U+3000 on, whose scripts mostly have no spaces,
    are words of their own.  Each text begins with an empty word, which stands for its end as well.
    """
    space = _SPACE[data]
    cuts = np.zeros(len(data) + 1, bool)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    wide = data[characters] >= 0xE3
    cuts[characters[wide]] = True
    cuts[characters[1:][wide[:-1]]] = True
    cuts[:-1] |= space
    cuts[1:] |= space
    cuts[bounds] = True
    places = np.flatnonzero(cuts)
    first = np.flatnonzero(~space[places[:-1]])
    starts, ends = places[first], places[first + 1]
    at = np.searchsorted(starts, bounds)
    texts = np.arange(len(bounds) - 1)
    return np.insert(starts, at[:-1], bounds[:-1]), np.insert(ends, at[:-1], bounds[:-1]), at + np.append(texts, len(texts))


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams that end at each byte of the words and at the space after them, those bytes' symbols, and the words' bounds."""
    sizes = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    position = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    symbols = _SYMBOL[data[np.minimum(position + np.repeat(starts, sizes), len(data) - 1)]].astype(np.int32)
    symbols[bounds[1:] - 1] = 52
    grams = symbols.copy()
    for back in range(1, ORDER):
        before = np.full(len(symbols), 53, np.int32)
        before[back:] = symbols[:-back] if back < len(symbols) else symbols[:0]
        before[position < back] = 53
        grams |= before << (6 * back)
    return grams, symbols, bounds


def count_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each gram of symbols occurs in the words of all texts: ``gram`` and ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the grams seen are held: a table of all possible ones takes 134 MB in every worker.
        grams, total = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in text_slices(batches, text_col):
            data, bounds = utf8(batch[text_col])
            if not len(data):
                continue
            starts, ends, _ = _words(data, bounds)
            seen, n = np.unique(_spelling(data, starts, ends)[0], return_counts=True)
            grams, place = np.unique(np.concatenate([grams, seen]), return_inverse=True)
            total = np.bincount(place, np.concatenate([total, n])).astype(np.int64)
        for at in range(0, len(grams), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(grams[part], pa.int64()), pa.array(total[part], pa.int64())], ["gram", "n"])

    return docs.select(text_col).mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(gram: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of every possible gram, from the counts of those seen."""
    counts = np.zeros(SYMBOLS**ORDER, np.float32)
    counts[gram] = n
    levels = [counts]
    for _ in range(ORDER - 1):
        levels.append((levels[-1].reshape(SYMBOLS, -1) > 0).sum(axis=0).astype(np.float32))
    p = np.full(1, 1 / SYMBOLS, np.float32)
    for c in reversed(levels):
        n1, n2, n3, n4 = (max(1.0, float((c == k).sum())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.9]).astype(np.float32)
        higher = np.empty_like(c)
        # All contexts that begin with one symbol share the probabilities of the level below.
        for start in range(0, len(c), max(SYMBOLS, len(p))):
            part = slice(start, start + max(SYMBOLS, len(p)))
            seen = c[part].reshape(-1, SYMBOLS)
            discount = discounts[np.minimum(seen, 3).astype(np.int8)] * (seen > 0)
            total = seen.sum(axis=1, keepdims=True)
            rest = np.where(total > 0, discount.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1).astype(np.float32)
            lower = p.reshape(-1, SYMBOLS) if len(p) > 1 else p
            higher[part] = ((seen - discount) / np.maximum(total, 1) + rest * lower).reshape(-1)
        p = higher
    return np.log(p, out=p)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of the word after each, and the texts they belong to."""
    word = SpanHasher(data).spans(starts, ends) ^ _TEXT_END
    following = np.roll(word, -1)
    following[at[1:] - 1] = _TEXT_END
    return word, following, np.repeat(np.arange(len(at) - 1), np.diff(at))


class _Slice:
    """The words of a slice of texts: hashes, those of the next word, log probabilities of the spelling, and sizes in bytes."""

    def __init__(self, column: pa.Array, spelling: np.ndarray) -> None:
        data, bounds = utf8(column)
        starts, ends, at = _words(data, bounds)
        self.word, self.next, self.text = _hashed(data, starts, ends, at)
        grams, symbols, edges = _spelling(data, starts, ends)
        # A symbol's probability is shared by the bytes it stands for.
        each = spelling[grams] - np.log(np.bincount(_SYMBOL, minlength=SYMBOLS).clip(1))[symbols]
        self.spelled = np.add.reduceat(each, edges[:-1])
        self.size = np.diff(edges)


def _pair(word: np.ndarray, following: np.ndarray) -> np.ndarray:
    return word ^ (following << np.uint64(1) | following >> np.uint64(63))


def _per_text(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each distinct key of each text, and how often it occurs there."""
    _, first, n = np.unique(mix(keys + text.astype(np.uint64) * _TEXT_END), return_index=True, return_counts=True)
    return first, n


def _pairs_of_texts(column: pa.Array) -> np.ndarray:
    """The pairs of words of all texts, each once for a text."""
    data, bounds = utf8(column.filter(pc.greater(pc.binary_length(column), 0)))
    if not len(data):
        return np.zeros(0, np.uint64)
    word, following, text = _hashed(data, *_words(data, bounds))
    pairs = _pair(word, following)
    return pairs[_per_text(text, pairs)[0]]


def count_words(docs: DataFrame, spelling: Broadcast) -> DataFrame:
    """How often each word occurs in all texts (``next`` is null) and each pair of words: ``word``, ``next``, ``n``, ``texts`` that hold it.

    ``spelled`` is the log probability of a word's spelling.  Pairs that only one text holds are left out,
    nearly all of them before they are moved.
    """
    passing = docs.sparkSession.sparkContext.broadcast(repeated_key_filter(docs, _pairs_of_texts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            batch = batch.filter(pc.greater(pc.binary_length(batch["text"]), 0))
            if not len(batch):
                continue
            s = _Slice(batch["text"], spelling.value)
            for keys, paired in ((s.word, False), (_pair(s.word, s.next), True)):
                at = np.flatnonzero(passes(passing.value, keys)) if paired else np.arange(len(keys))
                keys = keys[at]
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                texts = np.unique(keys[_per_text(s.text[at], keys)[0]], return_counts=True)[1]
                first = at[first]
                following = pa.array(s.next[first].view(np.int64)) if paired else pa.nulls(len(n), pa.int64())
                spelled = pa.nulls(len(n), pa.float64()) if paired else pa.array(s.spelled[first])
                columns = [pa.array(s.word[first].view(np.int64)), following, pa.array(n), pa.array(texts), spelled]
                yield pa.RecordBatch.from_arrays(columns, ["word", "next", "n", "texts", "spelled"])

    found = docs.select("text").mapInArrow(run, "word bigint, next bigint, n bigint, texts bigint, spelled double")
    counted = found.groupBy("word", "next").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"), F.min("spelled").alias("spelled"))
    return counted.where("next is null or texts > 1")


def word_model(counts: DataFrame) -> tuple[DataFrame, float]:
    """What is known of each word and pair, and what every word adds to a text's log probability.

    A known ``key`` adds ``log(1 + (kinds - DISCOUNT) * weight) + rest``.  The first part is the gain
    of a pair over its second word alone, or of a word over its spelling; ``rest`` is the share that
    a word's known pairs leave to other words after it.  ``seen`` is how often the key was counted,
    ``texts`` how many hold it, and ``spare`` whether it would still be known with one text less.
    """
    pairs = counts.where("next is not null")
    after = pairs.groupBy("word").agg(F.count("*").alias("followers"), F.sum("n").alias("followed"))
    words = counts.where("next is null").join(after, "word", "left").na.fill(0, ["followers", "followed"])
    words = written(words.withColumn("left_over", F.col("n") - F.col("followed") + DISCOUNT * F.col("followers")).drop("next"), "words")
    kinds, total = words.agg(F.count("*"), F.sum("texts")).first()
    unseen = DISCOUNT * kinds / total
    weight = 1 / (DISCOUNT * kinds * F.exp("spelled"))
    gain = F.log1p((F.col("texts") - DISCOUNT) * weight)
    rest = F.log(F.col("left_over") / F.col("n"))
    alone = words.select(F.col("word").alias("next"), (F.col("spelled") + gain + float(np.log(unseen))).alias("alone"))
    joined = pairs.select("word", "next", "n", "texts").join(words.select("word", "left_over"), "word").join(alone, "next")
    turned = F.shiftleft("next", 1).bitwiseOR(F.shiftrightunsigned("next", 63))
    model = words.select(F.col("word").alias("key"), F.col("texts").alias("kinds"), weight.alias("weight"), rest.alias("rest"), F.col("n").alias("seen"), "texts", (F.col("texts") > 1).alias("spare"))
    of_pairs = joined.select(F.col("word").bitwiseXOR(turned), "n", 1 / (F.col("left_over") * F.exp("alone")), F.lit(0.0), "n", "texts", F.col("texts") > 2)
    return written(model.unionAll(of_pairs), "model"), float(np.log(unseen))


def _common(model: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, DataFrame]:
    """Values of the keys in most texts, a filter of fixed size that the other keys pass, and these keys."""
    # Sizes double, so there are few of them.
    size = F.floor(F.log2("texts")).cast("int")
    sizes = sorted(((r["size"], r["n"]) for r in model.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()), reverse=True)
    least, total = 64, 0
    for at, n in sizes:
        if total + n > COMMON_KEYS:
            break
        least, total = at, total + n
    common = model.where(size >= least).select("key", *(F.col(c).cast("float") for c in ("kinds", "rest", "seen")), "weight", "spare").toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = {"key": keys[order]} | {c: common[c].to_numpy()[order] for c in ("kinds", "rest", "seen", "weight", "spare")}
    others = model.where(size < least)
    return values, key_filter(others.select("key")), others


def perplexities(docs: DataFrame, spelling: Broadcast, model: DataFrame, unseen: float) -> DataFrame:
    """``text_key`` and ``perplexity`` per byte of the texts of ``docs`` (text_key, text, trusted) that are not empty."""
    values, passing, others = _common(model)
    sent = docs.sparkSession.sparkContext.broadcast((values, passing))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, passing = sent.value
        for batch in text_slices(batches, "text"):
            batch = batch.filter(pc.greater(pc.binary_length(batch["text"]), 0))
            if not len(batch):
                continue
            s = _Slice(batch["text"], spelling.value)
            base = np.bincount(s.text, s.spelled + unseen)
            size = np.bincount(s.text, s.size).astype(np.int64)
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for keys in (s.word, _pair(s.word, s.next)):
                first, n = _per_text(s.text, keys)
                key, text = keys[first], s.text[first]
                at = np.minimum(np.searchsorted(common["key"], key), len(common["key"]) - 1)
                found = common["key"][at] == key if len(common["key"]) else np.zeros(len(key), bool)
                if len(passing):
                    asked = ~found & passes(passing, key)
                    yield _rows(batch, text[asked], key[asked], n[asked], None, None)
                at, n, text = at[found], n[found], text[found]
                own = np.where(trusted[text], n, 0)
                seen = common["seen"][at]
                kinds = np.maximum(0, common["kinds"][at] * (1 - own / seen) - DISCOUNT)
                base += np.bincount(text, np.where((own == 0) | common["spare"][at], n * (np.log1p(kinds * common["weight"][at]) + common["rest"][at]), 0), len(batch))
            yield _rows(batch, np.arange(len(batch)), None, None, base, size)

    asked = docs.select("text_key", "text", "trusted").mapInArrow(run, "text_key bigint, trusted boolean, key bigint, n int, base double, size bigint")
    own = F.when(F.col("trusted"), F.col("n")).otherwise(0)
    kinds = F.col("kinds") * (1 - own / F.col("seen"))
    known = F.when((own == 0) | F.col("spare"), F.col("n") * (F.log1p(F.greatest(F.lit(0.0), kinds - DISCOUNT) * F.col("weight")) + F.col("rest")))
    total = F.sum(F.coalesce("base", known, F.lit(0.0)))
    # A row that asks for no key of the model goes by its text's, so these rows spread over all tasks.
    spread = asked.withColumn("key", F.coalesce("key", "text_key"))
    return spread.join(others.drop("texts"), "key", "left").groupBy("text_key").agg(F.exp(-total / F.sum("size")).alias("perplexity"))


def _rows(batch: pa.RecordBatch, text: np.ndarray, key, n, base, size) -> pa.RecordBatch:
    def column(values, kind: pa.DataType) -> pa.Array:
        return pa.nulls(len(text), kind) if values is None else pa.array(values, kind)

    keys = None if key is None else key.view(np.int64)
    columns = [batch["text_key"].take(pa.array(text)), batch["trusted"].take(pa.array(text))]
    columns += [column(keys, pa.int64()), column(n, pa.int32()), column(base, pa.float64()), column(size, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["text_key", "trusted", "key", "n", "base", "size"])


def _small(table: DataFrame) -> DataFrame:
    """``table`` of two narrow columns, sent to every task unless that takes too many bytes."""
    return F.broadcast(table) if 24 * table.count() <= SENT_BYTES else table


def thresholds(labelled: DataFrame) -> DataFrame:
    """``scope`` (a language, or null for all together) and its ``threshold``, from labelled texts (lang, perplexity, trusted).

    Of some high quantiles of the trusted texts' perplexities it is the one that has the largest
    share of the other texts above it, less the share of trusted ones it gives up.
    """
    scopes = F.array_distinct(F.array(F.lit(None).cast("string"), "lang"))
    labelled = labelled.where("perplexity is not null").select(F.explode(scopes).alias("scope"), "perplexity", "trusted")
    found = labelled.where("trusted").groupBy("scope").agg(F.percentile_approx("perplexity", list(QUANTILES), 10_000).alias("at"))
    others = labelled.where("not trusted").select(F.col("scope").alias("_scope"), "perplexity")
    choices = found.select("scope", F.posexplode("at").alias("i", "threshold"))
    choices = choices.join(others, F.col("scope").eqNullSafe(F.col("_scope")), "left").groupBy("scope", "i", "threshold")
    rejected = F.coalesce(F.avg((F.col("perplexity") > F.col("threshold")).cast("double")), F.lit(0.0))
    choices = choices.agg((rejected + F.element_at(F.array(*map(F.lit, QUANTILES)), F.col("i") + 1)).alias("gain"))
    return choices.groupBy("scope").agg(F.max_by("threshold", F.struct("gain", "i")).alias("threshold"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity``, the ``threshold`` of its language, and ``kept``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.  Documents labelled
    as good and not toxic are trusted; the other labelled ones are to be rejected.  A language
    without trusted documents, or a null one, takes the threshold of all of them.  Null and empty
    texts have no perplexity and are kept, and so is everything if no document is trusted.  Repeated
    rows are judged alike.  Input columns named perplexity, threshold or kept are replaced.
    """
    docs = docs.drop("perplexity", "threshold", "kept")
    good = F.coalesce(F.expr("quality = 1 and coalesce(toxic, 0) = 0"), F.lit(False))
    marks = _small(labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(good).alias("trusted")))
    key = F.xxhash64("text").alias("text_key")
    marked = docs.select("doc_id", "text", key).join(marks, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    counts = count_grams(marked.where("trusted")).toArrow()
    if not len(counts):
        return docs.withColumns({"perplexity": F.lit(None).cast("double"), "threshold": F.lit(None).cast("double"), "kept": F.lit(True)})
    spelling = docs.sparkSession.sparkContext.broadcast(kneser_ney(counts["gram"].to_numpy(), counts["n"].to_numpy()).astype(np.float16))
    model, unseen = word_model(written(count_words(marked.where("trusted"), spelling), "counts"))
    scores = _small(written(perplexities(marked, spelling, model, unseen), "perplexities"))
    limits = written(thresholds(docs.select("doc_id", "lang", key).join(marks, "doc_id").join(scores, "text_key")), "thresholds")
    common = limits.where("scope is null").first()
    own = F.broadcast(limits.where("scope is not null"))
    return (
        docs.withColumn("text_key", F.xxhash64("text"))
        .join(scores, "text_key", "left")
        .join(own, F.col("lang") == F.col("scope"), "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(common and common["threshold"]).cast("double")))
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
        .drop("text_key", "scope")
    )
