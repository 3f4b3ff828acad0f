"""Each operator applied to the corpus tables below a root folder, with the parameters used in production.

Where an operator returns texts, spans or ids of tokens, the queries return digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm import bytepairs, contamination, html, lines, middle, near, packing, passages, quality, urls, vectors, warc
from trailspark.storage import fresh_dir

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    """The ranks of the 50k byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of at most 1,024 tokens, a row per piece."""
    pieces = packing.pack(table(spark, root, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold runs of ten words of a benchmark item, and how much of them."""
    found = contamination.phrase_matches(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    pages, folder = table(spark, root, "pages"), fresh_dir(spark, "warc")
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", "html"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that five or more of them share."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return lines.clean(docs, lines.build(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the bytes of 100-byte strings that occurred before."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return vectors.similar_vectors(table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to fetch each page's URL."""
    return urls.judge(table(spark, root, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near.similar_documents(table(spark, root, "documents"), shingle_words=4, similarity=(85, 100))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html.extract(table(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted ones, and whether it is good enough to keep."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    return quality.judge(docs, table(spark, root, "labels")).drop("text")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded by the 50k byte-level BPE vocabulary and decoded again."""
    encoded = bytepairs.encode(table(spark, root, "documents"), vocabulary())
    return bytepairs.decode(encoded, vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged for filling in the middle, and restored again."""
    docs = middle.rearrange(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "n",
        "form",
        F.char_length("prefix").cast("bigint").alias("prefix_chars"),
        F.char_length("middle").cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
