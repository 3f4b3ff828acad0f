"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped to one line per block element.  Lines of menus, forms,
adverts and other parts that their element or class names as such are left out,
unless such a part holds most of the page's text.  The text lengths of each few
consecutive lines are summed; the article surges where the sums first rise from
nothing to a good part of the page's highest and ends at the last dive from there
to nothing.  All lines in between are kept, however short.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.text import text_slices

WINDOW = 3
SURGE = 0.25

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements whose content is code or data, not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that never hold an article's text.
ASIDE = frozenset("nav footer aside form menu dialog select button svg template noscript object canvas audio video head".split())
# Elements that run on within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that name a part beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary contentinfo footer masthead topbar toolbar comment comments respond "
    "reply replies discussion disqus share sharing social related recommended newsletter subscribe subscription signup login popup modal overlay "
    "widget pagination pager search skip".split()
)
# Those of them that also interrupt an article; the others stand before or after it.
WITHIN = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner notice notices alert share sharing social related "
    "recommended newsletter subscribe subscription signup widget".split()
)
# Those whose text is by others than the page's author, however long it is.
FOREIGN = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent gdpr comment comments respond reply replies discussion disqus".split()
)
# Elements that separate what stands before them from what follows.
APART = frozenset("nav footer header menu".split())
# Elements beside the article by their tag that may still wrap a whole page.
WRAPPERS = frozenset("form head".split())


def _class_words(attributes: str) -> set[str]:
    return {w for found in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main") and "omment" not in attributes:
        return False
    return not BESIDE.isdisjoint(_class_words(attributes)) or bool(_HIDDEN.search(attributes))


def page_lines(html: str) -> tuple[list[str], list[bool], list[tuple[int, int, bool, bool]]]:
    """The page's lines, which of them lie in an article element, and the parts beside the article.

    A part is its first line, the line after its last, whether it separates what stands around it,
    and whether its text is by others.
    Elements that never hold an article give a part without lines.
    """
    lines: list[str] = []
    inside: list[bool] = []
    beside: list[tuple[int, int, bool, bool]] = []
    parts: list[str] = []
    # Open elements that may lie beside the article: name, elements of that name open in it, first line, and the two marks of a part.
    doubtful: list[list] = []
    skipped, depth, article, at = "", 0, 0, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(text)
            inside.append(article > 0)

    while found := _MARKUP.search(html, at):
        if not skipped:
            parts.append(html[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        name, closing = found[2].lower(), bool(found[1])
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else name not in VOID
                if not depth:
                    skipped = ""
            continue
        if name not in VOID:
            for i, part in enumerate(doubtful):
                if part[0] == name:
                    part[1] += -1 if closing else 1
                    if not part[1]:
                        end_line()
                        beside.extend((start, len(lines), apart, foreign) for _, _, start, apart, foreign in doubtful[i:])
                        del doubtful[i:]
                        break
        if name not in VOID and not closing and _beside(name, found[3], article > 0):
            end_line()
            named = _class_words(found[3])
            apart = not article and (name in APART or not (BESIDE - WITHIN).isdisjoint(named))
            if name in ASIDE - WRAPPERS:
                beside.append((len(lines), len(lines), apart, False))
                skipped, depth = name, 1
                continue
            doubtful.append([name, 1, len(lines), apart, not FOREIGN.isdisjoint(named)])
        if name in ("br", "img", "wbr"):
            parts.append(" " if name == "br" else "")
        elif name not in INLINE:
            end_line()
            if name in ("article", "main"):
                article = max(0, article + (-1 if closing else 1))
    if not skipped:
        parts.append(html[at:])
    end_line()
    beside.extend((start, len(lines), apart, foreign) for _, _, start, apart, foreign in doubtful)
    return lines, inside, beside


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line ends; empty if there is no text.

    Lines outside article elements are left out if those elements hold the longer text.  A part
    beside the article counts as the page's own if it holds most of the text of article elements or,
    unless its text is by others, most of the page's; long lines weigh more there, as menus have many short ones.
    """
    lines, inside, beside = page_lines(html or "")
    lengths = np.array([len(line) for line in lines], np.int64)
    marked = np.array(inside, bool)
    of_page, of_articles = (np.concatenate([[0], np.cumsum(w)]) for w in (lengths**2, lengths**2 * marked))
    gaps = np.zeros(len(lines) + 1, np.int64)
    for start, end, apart, foreign in beside:
        wraps = [of_articles] if foreign else [of_articles, of_page]
        if not any(2 * (w[end] - w[start]) > w[-1] for w in wraps):
            lengths[start:end] = 0
            gaps[start] += WINDOW * apart
    if lengths[marked].sum() >= lengths[~marked].sum():
        lengths[~marked] = 0
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return ""
    # Lines left out take no place, but those that separate make a gap of blank ones.
    places = np.cumsum(gaps[:-1])[filled] + np.arange(len(filled))
    spread = np.zeros(places[-1] + 1 + WINDOW, np.int64)
    spread[places] = lengths[filled]
    total = np.concatenate([[0], np.cumsum(spread)])
    sums = total[WINDOW:] - total[:-WINDOW]
    stretches = np.split(np.arange(len(filled)), np.flatnonzero(np.diff(places) > WINDOW) + 1)
    high = [stretch for stretch in stretches if sums[places[stretch]].max() >= SURGE * sums.max()]
    return "\n".join(lines[i] for i in filled[high[0][0] : high[-1][-1] + 1])


def extract(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html.

    A null, empty or textless page gives an empty text.  Repeated rows are read alike; an input
    column called ``name`` is replaced, other columns stay.
    """
    pages = pages.drop(name) if name != html_col else pages

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html_col):
            texts = pa.array([main_text(html) for html in batch[html_col].to_pylist()], pa.string())
            rest = [i for i, column in enumerate(batch.schema.names) if column != html_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), texts], [*(batch.schema.names[i] for i in rest), name])

    schema = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c != html_col), F.lit("").alias(name)).schema
    return pages.mapInArrow(run, schema)
