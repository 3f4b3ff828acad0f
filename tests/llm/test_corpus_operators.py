"""Corpus operators against plain versions of what they compute, on small tables with odd rows.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from trailspark.llm import contamination, html, lines, near, packing, passages, quality, urls, vectors, warc
from trailspark.storage import fresh_dir

DOCS = "doc_id bigint, text string, lang string, n_words string"


def _texts(seed=3, n=60):
    rng = random.Random(seed)
    vocabulary = ["w" + "".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    sentence = lambda k: " ".join(rng.choices(vocabulary, k=k))
    shared = [sentence(25), sentence(12)]
    texts = []
    for i in range(n):
        parts = [sentence(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            parts.insert(rng.randint(0, len(parts)), shared[i % 8 // 4])
        texts.append("\n".join(parts))
    for i in range(0, n, 5):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], None, "", " \n\t ", "One", "x" * 250, "A a  A a", "long " * 30_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(make, texts):
    return make([(i, t, None, "x") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def nothing(make):
    return make([], DOCS)


def test_packing_places_every_id_once_and_leaves_no_gap(docs, texts, ranks, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, ranks).collect():
        by_doc[r["doc_id"]].append((r["start"], np.frombuffer(bytes(r["token_ids"]), "<u4").tolist()))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = [x for _, piece in sorted(by_doc[i]) for x in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024 and len(pieces) <= 256
    assert packing.pack(nothing, ranks).count() == 0


def test_ids_are_right_for_runs_of_mixed_white_space(ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(6)
    spaces = [" ", "\u00a0", "\n", "\t", "\x0b", "\x85", "\u2003", "\u3000"]
    texts = ["a \u00a0 \u00a0 b", "a\n ", *("a".join("".join(rng.choices(spaces, [4, *[1] * 7], k=rng.randint(1, 5))) for _ in range(4)) for _ in range(300))]
    ids, bounds = packing.ByteBpe(ranks).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_all_three_limits(make, ranks):
    rows = [(i, "answer " * (i % 90 + 1), " question" * (i % 50)) for i in range(300)]
    packed = packing.pack(make(rows, "doc_id bigint, text string, prompt string"), ranks, prompt_col="prompt", max_tokens=128, max_segments=3, max_loss_tokens=70)
    sums = packed.groupBy("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "offset": "count"}).collect()
    assert all(r["sum(length)"] <= 128 and r["sum(loss_tokens)"] <= 70 and r["count(offset)"] <= 3 for r in sums)
    assert packed.agg({"loss_tokens": "sum"}).first()[0] == packed.select("doc_id", "doc_tokens").distinct().agg({"doc_tokens": "sum"}).first()[0] - sum(i % 50 for i, *_ in rows)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrase_matches_are_those_of_a_plain_search(make, docs, texts, nothing):
    items = [(1, " ".join(_words(texts[0])[:30])), (2, "one"), (3, None), (4, ""), (5, "absent words only"), (6, texts[8].upper()), (6, "A a. A a"), (None, "one")]
    bench = make(items, "item_id bigint, text string")
    found = {r["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in contamination.phrase_matches(docs, bench).collect()}
    for i, text in texts.items():
        words, hits, named = _words(text), set(), set()
        for item, passage in items:
            passage = _words(passage)
            for start in range(max(1, len(passage) - 9) if passage else 0):
                window = passage[start : start + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        named.update([str(item)] if item is not None else [])
        assert found[i] == (len(words), sorted(hits), sorted(named))
    assert contamination.phrase_matches(nothing, bench).count() == 0
    assert contamination.phrase_matches(docs, bench.limit(0)).where("size(hits) > 0").count() == 0


def test_proximity_finds_words_in_any_order(make):
    docs = make([(1, "some red then green and also blue stones"), (2, "red " + "far " * 90 + "green blue")], "doc_id bigint, text string")
    items = make([(7, "blue green red")], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in contamination.proximity_matches(docs, items, terms=3).collect()] == [(1, 7)]


def test_archives_give_back_every_page(spark, make):
    rows = [(i, f"http://Site{i % 3}.example.org/p{i % 40}", f"<p>é{i % 50}</p>\r\n\r\nWARC/1.1\r\n") for i in range(120)] + [(500, None, None), (501, "no host", ""), (502, "http://a.b/\r\nX: y", "z")]
    folder = fresh_dir(spark, "warc-test")
    warc.write_archives(make(rows, "id bigint, url string, html string"), folder)
    payloads = {str(i): (h or "").encode() for i, _, h in rows}
    first = {}
    for i, _, h in rows:
        first.setdefault(h or "", str(i))
    read = warc.read_archives(spark, folder).collect()
    assert sorted(r["id"] for r in read) == sorted(payloads)
    for r in read:
        target = first[payloads[r["id"]].decode()]
        assert r["payload_bytes"] == len(payloads[r["id"]])
        assert (r["record_type"], r["refers_to"]) == (("response", None) if target == r["id"] else ("revisit", target))
        assert r["payload"] is None or bytes(r["payload"]) == payloads[r["id"]]
    assert sorted(r["id"] for r in warc.lookup(spark, folder, ["http://site1.example.org/p1"]).collect()) == ["1"]


def _without_repeated_lines(texts, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    drop = lambda i, line: len(holders[key(line)]) >= min_docs and i != max(holders[key(line)])
    return {i: "\n".join(line for line in (text or "").split("\n") if not drop(i, line)) for i, text in texts.items()}


def test_repeated_lines_go_and_deletions_take_that_back(make, docs, texts, nothing):
    clean = lambda index, table: {r["doc_id"]: r["text"] for r in lines.clean(table, index).collect()}
    index = lines.build(docs, shards=3)
    assert clean(index, docs) == _without_repeated_lines(texts) != {i: t or "" for i, t in texts.items()}
    gone = {i for i in texts if i % 3 == 0}
    left = {i: t for i, t in texts.items() if i not in gone}
    smaller = lines.delete(index, docs.where("doc_id % 3 = 0"))
    assert clean(smaller, docs.where("doc_id % 3 <> 0")) == _without_repeated_lines(left)
    assert clean(lines.insert(smaller, docs.where("doc_id % 3 = 0")), docs) == _without_repeated_lines(texts)
    assert lines.clean(nothing, lines.build(nothing)).count() == 0


def test_large_line_filters_go_to_their_own_lines(docs, texts, monkeypatch):
    monkeypatch.setattr(lines, "FILTER_BYTES", 0)
    monkeypatch.setattr(lines, "LINES_PER_GROUP", 7)
    index = lines.build(docs, shards=3)
    assert {r["doc_id"]: r["text"] for r in lines.clean(docs, index).collect()} == _without_repeated_lines(texts)
    assert lines._may_repeat(index).count() < index.references.count()


def test_full_line_filters_grow(make):
    """Made-up lines: an index of one repeated line takes in 400 more."""
    few = make([(i, "a line that five documents hold, number one") for i in range(5)], "doc_id bigint, text string")
    text = "\n".join(f"another line that five documents hold, number {k}" for k in range(400))
    more = make([(i, text) for i in range(5, 10)], "doc_id bigint, text string")
    grown = lines.insert(lines.build(few, shards=2), more)
    assert grown.filters.where("slots IS NULL").count() == 0
    kept = {r["doc_id"]: r["n_lines"] - r["n_dropped"] for r in lines.clean(few.union(more), grown).collect()}
    assert kept == {i: 1 if i == 4 else 400 if i == 9 else 0 for i in range(10)}


def test_repeated_passages_go_byte_by_byte(docs, texts, nothing):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = (bytes(b for b, c in zip(data, covered) if not c), len(re.findall(b"\1+", bytes(covered))))
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in passages.remove_repeats(docs).collect()}
    assert found == expected
    assert passages.remove_repeats(nothing).count() == 0


def _component(links, nodes):
    parent = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


@pytest.mark.parametrize(("size", "share"), [(4, 85), (5, 80)])
def test_similar_documents_are_those_of_all_pairs(docs, texts, nothing, size, share):
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split("[ \t\n\x0b\x0c\r]+", (text or "").lower()) if w]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    groups = _component(links, sets)
    assert len(set(groups.values())) < len(sets)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.similar_documents(docs, size, (share, 100)).collect()}
    assert found == {i: (len(s), groups[i]) for i, s in sets.items()}
    if size == 4:
        assert near.similar_documents(nothing).count() == 0


def test_similar_vectors_miss_few_links(make):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 16))
    rows = np.vstack([np.repeat(centres, 4, 0) + rng.normal(size=(600, 16)) * 0.12, centres[0] + rng.normal(size=(150, 16)) * 0.1]).astype(np.float32)
    rows[7] = rows[11]
    values = [*rows.tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    found = {r["vec_id"]: r for r in vectors.similar_vectors(make(list(enumerate(values)), "vec_id bigint, embedding array<float>"), shards=3).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    counts = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.99 * linked.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(rows), len(values)))
    assert found[11]["component_id"] <= 7


def test_beams_widen_for_planted_links():
    """A graph without most of its edges: searches that have no links of their own don't end the audit."""
    rng = np.random.default_rng(8)
    nodes = rng.normal(size=(3000, 24)).astype(np.float32)
    nodes /= np.linalg.norm(nodes, axis=1, keepdims=True)
    graph = vectors.SmallWorld(nodes)
    planted = graph._planted(0.95)
    assert ((planted @ nodes.T).max(axis=1) >= 0.95).all()
    graph.layers[-1][:, 1:] = -1
    searches = np.concatenate([rng.normal(size=(500, 24)).astype(np.float32) * 0.1, nodes[5:6] * 0.99])
    assert (500, 5) in set(zip(*(x.tolist() for x in graph.within(searches, 0.95)), strict=True))


def test_graphs_of_many_layers():
    """More nodes than two layers hold: the upper ones are larger than the first batch of the lowest."""
    rng = np.random.default_rng(3)
    nodes = rng.normal(size=(9000, 8)).astype(np.float32)
    nodes /= np.linalg.norm(nodes, axis=1, keepdims=True)
    graph = vectors.SmallWorld(nodes)
    assert len(graph.layers[-2]) > vectors.BATCH
    searches = nodes[::45]
    linked = set(zip(*np.nonzero(searches @ nodes.T >= 0.95), strict=True))
    found = set(zip(*graph.within(searches, 0.95), strict=True))
    assert found <= linked and len(found) >= 0.99 * len(linked)


def test_url_rules_and_models(make):
    good = [f"http://news{i}.example.org/story/{i}" for i in range(60)]
    bad = [f"http://x{i}.example.com/de/casino-pills-{i}" for i in range(60)]
    odd = [None, "no scheme", "HTTP://WWW.Example.ORG/es/a?b#c", "http://q.net/casino-pills-7", "http://q.net/story/3", "http://org"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    found = [r for r in urls.judge(make(list(enumerate(good + bad + odd)), "page_id bigint, url string"), rules).orderBy("page_id").collect()]
    assert {r["verdict"] for r in found[:60]} == {"allow"} and {r["verdict"] for r in found[60:120]} == {"block"}
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found[120:123]] == [("", "", None, "allow"), ("", "", None, "allow"), ("www.example.org", "/es/a", "example.org/es/", "block")]
    assert found[123]["score"] < found[124]["score"] and (found[125]["host"], found[125]["path"], found[125]["rule"]) == ("org", "", None)


def test_main_text_leaves_out_what_stands_beside_the_article(make):
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Site</header><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div>{0}<h1>A &amp; B</h1><p>First  long <b>para</b>graph&nbsp;of the article.</p><div class=ad>Buy</div>
    <p>Ok.</p><p>Another paragraph, &eacute;.</p>{1}<section id="comments"><p>Nice post, I think so too.</p></section><footer>(c)</footer></body></html>"""
    text = "A & B\nFirst long paragraph of the article.\nOk.\nAnother paragraph, é."
    rows = [(1, "u", page.format("<article>", "</article>")), (2, "u", page.format("<div>", "</div>")), (3, None, None), (4, "u", ""), (5, "u", "<div class='ad"), (6, "u", "plain")]
    found = {r["page_id"]: r["text"] for r in html.extract(make(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {1: text, 2: text, 3: "", 4: "", 5: "<div class='ad", 6: "plain"}


def test_main_text_is_whole_whatever_the_markup_says():
    long = "A sentence of the story that goes on for quite a while. " * 8
    long = long.strip()
    teaser = html.main_text(f'<div><p>{long}</p><p>{long}</p></div><article class="card"><p>Teaser</p></article>')
    assert teaser.startswith(f"{long}\n{long}")
    parted = f'<nav>Home</nav><h1>Title</h1><p>Intro.</p><div class="ad">Buy</div><p>{long}</p><div class="share">Share</div><p>The end.</p><footer>c</footer>'
    assert html.main_text(parted) == f"Title\nIntro.\n{long}\nThe end."
    side = '<div class="sidebar">Links</div>'
    assert html.main_text(f'<div class="content with-sidebar"><article><p>{long}</p></article>{side}</div>') == long
    assert html.main_text(f'<div class="content with-sidebar"><p>{long}</p>{side}</div>') == long
    assert html.main_text(f'<p>{long}</p><div id="comments"><p>{long}</p><p>{long}</p></div>') == long


def test_quality_keeps_clean_text_and_rejects_noise(make, nothing):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["ka", "ro", "mi", "ten", "sul"], k=rng.randint(1, 3)))
    clean = [" ".join(word() for _ in range(80)) for _ in range(120)]
    noise = ["".join(rng.choices("#$%&XQZ;!", k=300)) for _ in range(20)]
    docs = make([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate([*clean, *noise, None, ""])], DOCS)
    labels = make([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int")
    kept = [r["kept"] for r in quality.judge(docs, labels).orderBy("doc_id").collect()]
    assert sum(kept[:120]) >= 118 and not any(kept[120:140]) and all(kept[140:])
    assert quality.judge(docs, labels.limit(0)).where("not kept").count() == 0
    assert quality.judge(nothing, labels).count() == 0


def test_quality_knows_words_and_their_order_in_any_script(make):
    rng = random.Random(4)
    words = ["".join(w) for w in itertools.product("ажм", repeat=4)]
    known, unknown = words[::2], words[1::2]
    chain = lambda start: " ".join(known[(start + i) % len(known)] for i in range(40))
    texts = [*(chain(i) for i in range(40)), chain(3), " ".join(rng.choices(known, k=40)), " ".join(rng.choices(unknown, k=40))]
    docs = make([(i, t, "ru", "x") for i, t in enumerate(texts)], DOCS)
    labels = make([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int")
    found = [r["perplexity"] for r in quality.judge(docs, labels).orderBy("doc_id").collect()]
    assert found[40] * 1.1 < found[41] and found[41] * 1.1 < found[42]


def test_threshold_gives_up_clean_texts_only_to_reject_more_others(make):
    clean = [(lang, float(i), True) for lang in ("en", "de") for i in range(1, 1001)]
    others = [("en", 975.0, False)] * 50
    found = quality.thresholds(make(clean + others, "lang string, perplexity double, trusted boolean"))
    limits = {r["scope"]: r["threshold"] for r in found.collect()}
    assert limits["en"] == 970 and limits["de"] == 995


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    gram, n = np.unique(rng.integers(0, 64**4, 5000) % 99_991, return_counts=True)
    assert np.allclose(np.exp(quality.kneser_ney(gram, n).reshape(-1, 64)).sum(axis=1), 1, atol=1e-3)


@pytest.mark.parametrize("size", [4, 30, 300, 1000, 3000])
def test_unrelated_sets_share_no_sketch_part(size):
    rng = np.random.default_rng(size)
    sets = [np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)) for _ in range(60)]
    keys, owners = near._parts(np.concatenate(sets), np.arange(61) * size, (80, 100))
    shared = np.unique(np.unique(np.stack([keys, owners.astype(np.uint64)], 1), axis=0)[:, 0], return_counts=True)[1]
    assert shared.max() <= 3
