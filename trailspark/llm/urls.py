"""Allow or block web addresses by rules and by character language models.

Two variable-order Markov models learn which characters follow which in the
addresses accepted and in those rejected so far.  Witten-Bell smoothing blends
each context with the next shorter one.  An address is blocked if its
log-likelihood ratio per character lies below a threshold, calibrated on
labelled addresses that the models have not seen.

Everything is DataFrame operations: grams are counted once over all addresses,
probabilities come from joins of the count tables order by order, and one join
brings them back to the addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 5
FOLDS = 5
BINS = 50.0
MAX_LOSS = 0.02
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

Rule = tuple[str, str, str]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty if it is null or has no ``://``."""
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = F.regexp_extract(url, part, 1), F.regexp_extract(url, part, 2)
    return F.translate(F.coalesce(host, F.lit("")), *_LOWER), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r)):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        fitting = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def gram_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each gram's last character after the others.

    ``grams``: distinct ``gram`` of ``ORDER`` characters with the counts ``good`` and ``bad``.
    """
    levels = [grams]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    shorter = None
    for size, level in enumerate(reversed(levels), start=1):
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        seen = level.select(
            "gram",
            *(F.col(c) for c in ("good", "bad")),
            *(F.sum(c).over(context).alias(f"{c}_all") for c in ("good", "bad")),
            *(F.sum((F.col(c) > 0).cast("long")).over(context).alias(f"{c}_kinds") for c in ("good", "bad")),
        )
        if shorter is None:
            seen = seen.withColumns({f"{c}_less": F.lit(1.0 / 128) for c in ("good", "bad")})
        else:
            seen = seen.withColumn("_less", F.substring("gram", 2, size - 1)).join(shorter, "_less")
        smoothed = {
            c: F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_less")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(
                F.col(f"{c}_less")
            )
            for c in ("good", "bad")
        }
        shorter = seen.select(F.col("gram").alias("_less"), *(p.alias(f"{c}_less") for c, p in smoothed.items()))
    return shorter.select(F.col("_less").alias("gram"), F.log(F.col("good_less") / F.col("bad_less")).alias("ratio"))


def score(addresses: DataFrame) -> DataFrame:
    """``address`` with ``score``, the mean log-likelihood ratio per character.

    ``addresses``: distinct non-null ``address`` with the numbers ``good`` and ``bad`` of accepted and
    rejected examples it stands for in training.
    """
    padded = F.concat(F.lit("\u0002" * (ORDER - 1)), "address", F.lit("\u0003"))
    grams = addresses.select(
        "address", "good", "bad", F.explode(F.transform(F.sequence(F.lit(1), F.length("address") + 1), lambda i: padded.substr(i, F.lit(ORDER)))).alias("gram")
    )
    ratios = gram_ratios(grams.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    return grams.select("address", "gram").join(ratios, "gram").groupBy("address").agg(F.avg("ratio").alias("score"))


def calibrated_threshold(scored: DataFrame) -> float | None:
    """The highest score below which at most ``MAX_LOSS`` of the ``good`` rows of ``scored`` lie; null without both kinds.

    Scores are counted in bins, so the summary has a bounded number of rows.
    """
    score = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * BINS)))
    bins = scored.groupBy(score.alias("bin")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).orderBy("bin").collect()
    good, below = sum(r["good"] for r in bins), 0
    if not good or not sum(r["bad"] for r in bins):
        return None
    for r in bins:
        below += r["good"]
        if below > MAX_LOSS * good:
            return r["bin"] / BINS
    return None


def judge(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every row: that of the longest fitting rule, else that of the language models.

    The rules' own verdicts are the labelled examples; one in five distinct addresses among them
    is held out of training to calibrate the threshold.  Returns ``id_col``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``score`` (null where a rule decided).  If the rules accept or reject
    nothing, the models cannot tell and allow.  A null or malformed URL has an empty host and path
    and is allowed.  Repeated rows get equal verdicts; further columns are ignored.
    """
    parsed = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url"))
    host, path = address_parts(F.col("url"))
    parsed = parsed.select("_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    held_out = F.pmod(F.xxhash64("address"), F.lit(FOLDS)) == 0
    labelled = parsed.where("address <> ''").groupBy("address").agg(F.first("_fit.verdict").alias("verdict"))
    addresses = labelled.select("address", "verdict", *((F.coalesce(F.col("verdict") == v, F.lit(False)) & ~held_out).cast("long").alias(c) for c, v in (("good", "allow"), ("bad", "block"))))
    scored = score(addresses)
    tests = addresses.where(held_out & F.col("verdict").isNotNull()).select(
        "address", (F.col("verdict") == "allow").cast("long").alias("good"), (F.col("verdict") == "block").cast("long").alias("bad")
    )
    threshold = calibrated_threshold(scored.join(tests, "address"))
    by_model = F.when(F.col("score") < F.lit(threshold).cast("double"), "block").otherwise("allow")
    return parsed.join(scored, "address", "left").select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", by_model).alias("verdict"),
        F.when(F.col("_fit").isNull(), F.col("score")).alias("score"),
    )
