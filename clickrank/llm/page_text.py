"""The main text of web pages, chosen by tag paths.

The texts of a page are grouped by their tag path, the block elements from the root down.  Each
path is measured by its text and its punctuation per block: prose is long and punctuated, menus
and notices are not.  A path's measure is smoothed with those beside it under the same parent,
so that a short heading counts with its paragraphs.  The content node is the smallest element
around all blocks of the best paths.  All its blocks are kept, short lists and tables too.  Only
where the article is spread over several parts of that element, what stands before its first and
after its last part isn't kept, but for headings.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
_HEADING = re.compile("h[1-6]$")
_PUNCTUATION = re.compile(r"[.,;:!?]")

#: Elements that are no blocks of their own.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Elements without main text, and words in class, id or role that say so.
LEFT_OUT = set("aside button footer form head header iframe menu nav noscript option script select style svg template textarea title".split())
LEFT_OUT_NAMES = set("ad ads advert advertisement banner breadcrumb comment comments cookie footer header menu nav navbar navigation newsletter notice promo related share sidebar social sponsored subscribe".split())

#: Elements that no name leaves out, and words that make a name one of a state or layout: ``no-sidebar``, ``comments-open``.
ROOTS = {"html", "body", "main"}
MODIFIERS = set("closed disabled enabled fixed has hidden hide is no not off on open show sticky visible with without".split())

#: Share of the best path's measure that a path needs.
SHARE = 0.15


def _named_out(element: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element has no main text."""
    if element in ROOTS:
        return False
    for name in " ".join(_NAMES.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if words & LEFT_OUT_NAMES and not words & MODIFIERS and (element != "article" or "comment" in words):
            return True
    return False


def _blocks(page: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """Tag path, elements and text of every block outside the elements that are left out.

    An element is known by where its tag ends in the page.
    """
    path: list[str] = []
    elements: list[int] = []
    hidden, parts, position = 0, [], 0  # hidden: length of the path at the element that is left out

    while match := _TOKEN.match(page, position):
        position = match.end()
        name = (match[2] or "").lower()
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                if not hidden:
                    parts.append(match[0])
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield tuple(path), tuple(elements), text
        parts = []
        if match[1]:
            if name in path:
                del path[len(path) - 1 - path[::-1].index(name) :]
                del elements[len(path) :]
        elif name not in VOID:
            if path and path[-1] == name and name in ("p", "li", "option", "tr", "td", "dd", "dt"):
                path.pop()
            elif path and path[-1] == "p":
                path.pop()
            elements[len(path) :] = [position]
            path.append(name)
            if not hidden and (name in LEFT_OUT or _named_out(name, match[3])):
                hidden = len(path)
            if name in ("script", "style", "textarea", "title"):
                end = re.compile(f"</{name}", re.I).search(page, position)
                position = end.start() if end else len(page)
        if len(path) < hidden:
            hidden = 0
    text = " ".join(html.unescape("".join(parts)).split())
    if text:
        yield tuple(path), tuple(elements), text


def main_text(page: str) -> str:
    blocks = list(_blocks(page))
    measures: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        sums = measures[path]
        sums[0] += len(text)
        sums[1] += len(_PUNCTUATION.findall(text))
        sums[2] += 1
    fused = {path: (chars / n * (1 + marks / n)) ** 0.5 for path, (chars, marks, n) in measures.items()}
    beside: dict[tuple[str, ...], float] = defaultdict(float)
    for path, value in fused.items():
        beside[path[:-1]] = max(beside[path[:-1]], value)
    least = SHARE * max(fused.values(), default=0.0)
    best = [i for i, (path, _, _) in enumerate(blocks) if (fused[path] + beside[path[:-1]]) / 2 >= least]
    node = commonprefix([blocks[i][1][:-1] for i in best])
    depth = len(node)
    inside = [i for i, (_, elements, _) in enumerate(blocks) if elements[:depth] == node]
    if best and all(len(blocks[i][1]) > depth + 1 for i in best) and not {"article", "main"} & set(blocks[best[0]][0][:depth]):
        first, last = blocks[best[0]][1][depth], blocks[best[-1]][1][depth]  # parts are known by where they begin
        inside = [i for i in inside if first <= (blocks[i][1][depth:] or (0,))[0] <= last or _HEADING.match(blocks[i][0][-1])]
    return "\n".join(blocks[i][2] for i in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            texts = [main_text(page or "") for page in part.column("html").to_pylist()]
            yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` of every page, its blocks joined by line breaks.

    A null or empty page gives an empty text, and so does one without main text.  Repeated pages
    are read each for itself; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")
