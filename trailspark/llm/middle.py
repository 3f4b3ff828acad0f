"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places between its lines into prefix, middle and
suffix, and written with the middle last, behind markers.  One match of the
pattern "any number of lines" keeps the end of every line, which gives their
number and both cuts at once.

The cuts and the form are drawn from a hash of the document's id, so a document
is rearranged alike in every run and on every cluster.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of lines, and the places in code points where the middle begins and ends."""
    rows = []
    for t, a, b in zip(text.to_pylist(), one.to_pylist(), other.to_pylist(), strict=True):
        ends = [0, *_LINES.fullmatch(t).ends(1)]
        first, second = sorted((a % len(ends), b % len(ends)))
        rows.append({"n": len(ends) - 1, "first": ends[first], "second": ends[second]})
    return pa.array(rows, pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())]))


def rearrange(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with their text rearranged for ``percent`` of them.

    Adds ``n`` (lines), ``form``, ``prefix``, ``middle``, ``suffix`` and ``output``:

    * psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of those rearranged
    * plain: the text as it is, without parts; also if it is empty or holds one of the markers

    A null text is empty, and a null id draws like an empty one.  Repeated rows get equal results,
    an empty table gives no rows.  Input columns of these names are replaced, others are kept.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    kept = docs.select(*(c for c in docs.columns if c not in ("n", "form", "prefix", "middle", "suffix", "output", "_cuts")))
    cut = kept.withColumn("_cuts", _cuts(text, draws[0], draws[1]))
    first, second = F.col("_cuts.first"), F.col("_cuts.second")
    plain = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE)) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = cut.withColumns({"n": F.col("_cuts.n"), "form": form})
    spans = {"prefix": (F.lit(0), first), "middle": (first, second), "suffix": (second, F.char_length(text))}
    cut = cut.withColumns(
        {name: F.when(F.col("form") != "plain", F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))) for name, (a, b) in spans.items()}
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(text)
    )
    return cut.withColumn("output", output).drop("_cuts")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``output`` of."""

    def between(start: str, end: str | None) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
