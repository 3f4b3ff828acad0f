"""Find benchmark passages in training documents with a positional inverted index.

The index stores where each test term stands in the training documents.  A test
passage is cut into windows of consecutive words.  For each window the postings
of its rarest term, moved by that term's offset, are the places where the window
could begin; the remaining words are compared only there.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.llm.shared import written

WINDOW = 10
BROADCAST_TERMS = 1_000_000
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, *_LOWER), F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Postings (``term``, ``doc_id``, ``at``) of every word of ``docs`` (doc_id, text) that occurs in ``items`` (text)."""
    terms = items.select(F.explode(words(F.col("text"))).alias("term")).distinct()
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    tokens = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("at", "term"))
    return written(tokens.join(terms, "term", "left_semi").select("term", "doc_id", "at"), "postings")


def rarest_terms(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` (words) that can occur, with ``term``, their rarest one in the index, and its ``offset``."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    terms = windows.select(F.xxhash64("words").alias("window"), F.posexplode("words").alias("offset", "term"))
    rarest = terms.join(frequency, "term", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest")
    )
    return windows.withColumn("window", F.xxhash64("words")).join(rarest.where("rarest.n > 0"), "window").select(*windows.columns, "window", "rarest.term", "rarest.offset")


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with what they share with ``items`` (item_id, text).

    An item's windows are its runs of ``window`` words; an item of fewer words is one window, one
    without words none.  Adds ``n_words``; ``hits``, the positions (from 0) of words inside any
    occurrence of a window; and ``items``, the item_ids of windows that occur, sorted as strings.

    Null and empty texts have no words.  Items with equal texts are all named; null item_ids are
    left out.  Rows that repeat a doc_id with one text get equal results.  An empty table on either
    side gives no hits.  Input columns called n_words, hits, items or _starts are replaced.
    """
    docs = docs.drop("n_words", "hits", "items", "_starts")
    passages = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    windows = (
        passages.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
    )
    index = build_index(docs, items)
    seeds = rarest_terms(index, windows).select("term", "offset", "window", F.size("words").alias("length"), "items")
    places = (
        index.join(seeds, "term")
        .where("at >= offset")
        .select("doc_id", F.struct((F.col("at") - F.col("offset")).alias("start"), "length", "window", "items").alias("place"))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("_starts"))
    )
    found = docs.join(places, "doc_id", "left").select(*docs.columns, words(F.col("text")).alias("_words"), "_starts")

    def occurring(text_words: Column) -> Column:
        return F.filter("_starts", lambda p: F.xxhash64(F.slice(text_words, p["start"] + 1, p["length"])) == p["window"])

    # As a lambda's variable, the words are taken from the text once, not once for each place.
    same = F.transform(F.array("_words"), occurring)[0]
    found = found.select(*docs.columns, F.size("_words").cast("bigint").alias("n_words"), F.coalesce(F.when(F.col("_starts").isNotNull(), same), F.array()).alias("_found"))
    positions = F.flatten(F.transform("_found", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    return found.select(
        *docs.columns,
        "n_words",
        F.array_sort(F.array_distinct(positions)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("_found", lambda p: p["items"])))).alias("items"),
    )


def proximity_matches(docs: DataFrame, items: DataFrame, terms: int = 4, span: int = 20) -> DataFrame:
    """Documents in which an item's rarest ``terms`` words stand close together in any order: ``doc_id``, ``item_id``, ``start``.

    Close means within one stretch of ``2 * span`` words that begins at a multiple of ``span``, so
    words at most ``span`` apart are always found.  Items with fewer different words, or with a
    word that no document has, match nothing.
    """
    index = build_index(docs, items)
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    rare = (
        items.select("item_id", F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
        .join(frequency, "term", "left")
        .groupBy("item_id")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))), 1, terms).alias("rare"))
        .where((F.size("rare") == terms) & (F.col("rare")[0]["n"] > 0))
        .select("item_id", F.explode("rare.term").alias("term"))
    )
    stretch = F.floor(F.col("at") / span)
    return (
        index.join(rare, "term")
        .select("doc_id", "item_id", "term", "at", F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
        .groupBy("doc_id", "item_id", "stretch", "term")
        .agg(F.min("at").alias("at"))
        .groupBy("doc_id", "item_id", "stretch")
        .agg(F.count("*").alias("n"), F.min("at").alias("start"))
        .where(F.col("n") == terms)
        .groupBy("doc_id", "item_id")
        .agg(F.min("start").alias("start"))
    )
