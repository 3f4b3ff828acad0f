"""Documents rearranged for filling in the middle, compared with a plain version."""

import hashlib
import re

from pyspark.sql import functions as F

from trailspark.llm import middle

# Made up for the test: no lines, no last line end, empty lines, markers within the text, long texts.
TEXTS = [None, "", "\n", "one", "one\n", "\n\na\n\nb", "a <S> b\nc", "x<\nS>\n", "été\n\U0001f600\r\nfin", "line\n" * 30_000, "z" * 500_000 + "\nend"]


def plain_version(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", p, m, f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", p, m, f"<P>{p}<S>{s}<M>{m}"


def check(docs, **shares):
    out = middle.rearrange(docs, percent=shares.get("percent", 100), suffix_first_percent=shares.get("suffix_first", 50))
    rows = out.withColumn("back", middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n"], r["form"], r["prefix"], r["middle"], r["output"]) == plain_version(r["doc_id"], r["text"], **shares)
        assert r["back"] == (r["text"] or "")
    return {r["form"] for r in rows}


def test_odd_texts(make):
    rows = [(i, t) for i in (*range(1, 30), None) for t in (TEXTS[:-2] if i != 3 else TEXTS)]
    docs = make(rows, "doc_id long, text string")
    assert check(docs) == {"plain", "psm", "spm"}
    assert check(docs.limit(100), percent=40, suffix_first=0) == {"plain", "psm"}


def test_documents(spark, odd_root):
    check(spark.read.parquet(f"{odd_root}/documents.parquet"))


def test_clashing_columns_and_no_rows(make):
    docs = make([(5, "a\nb\nc", "x", "y")], "doc_id long, text string, form string, middle string")
    assert check(docs) <= {"psm", "spm"}
    assert middle.rearrange(docs.limit(0)).count() == 0
