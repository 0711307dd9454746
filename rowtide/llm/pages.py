"""Main text of web pages: the contiguous region with the highest score.

A page is a sequence of text blocks. Words score by how often words in such a
block belong to the article, tags by how often such tags do; both weights are
counted over pages whose article is marked up. Words of the article score
positive, tags and the words around it negative. One scan over the blocks finds
the region with the highest total.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root

# Elements whose content is never text of the page. The first kind hides all that follows if it is never closed.
RAW = {"script", "style", "noscript", "template", "iframe", "title", "textarea"}
HIDDEN = {*RAW, "object", "svg", "math", "canvas", "head", "select", "button"}
# Elements that hold other things than the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
# Words in an element's class, id or role that say the same.
ASIDE_NAMES = set(
    """ad ads advert advertisement sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs header
    footer banner cookie cookies consent notice newsletter subscribe comment comments share social related search
    contentinfo complementary form""".split()
)
# Words that may stand beside them in a compound name, as in "site-footer".
PLACES = set("site page main top bottom left right global primary secondary box slot wrapper wrap container block widget bar list section area unit links".split())
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}
MOST_CLASSES = 2000
STRONGEST = 3.0

# A comment, another declaration, or a tag with its attributes. A quote counts only after an equals sign. What
# never ends goes on to the page's end, and no part is read twice (the quantifiers with a second + give nothing back).
_markup = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+|))*+)(?:>|\Z)""",
    re.S,
)
_closing = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in HIDDEN}
_names = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass
class Block:
    kind: str  # the element that holds the text
    text: str
    aside: bool  # within a menu, advert or the like
    in_article: bool  # within an element that marks the article
    tags: tuple[str, ...]  # tags since the block before


def names_aside(name: str) -> bool:
    """Whether a class, id or role names something beside the article: "ad", "cookie-banner", but not "form-of-government"."""
    parts = {part.lower() for part in _parts.findall(name)}
    return not ASIDE_NAMES.isdisjoint(parts) and parts <= ASIDE_NAMES | PLACES


def is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return any(names_aside(name) for found in _names.findall(attributes) for name in "".join(found).split())


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, with character references decoded and white space as single spaces."""
    opened: list[tuple[str, int]] = [("", 0)]  # elements around this place, and how many up to each are beside the article
    within = Counter()  # the same elements by name
    void = 0  # so many of those beside the article don't count, as the article began within them
    kind, held, tags, at = "body", [], [], 0
    unclosed: set[str] = set()  # hidden elements that are not closed any more

    def ended() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield Block(kind, text, opened[-1][1] > void, any(within[t] for t in ARTICLE), tuple(tags))
            tags.clear()

    while found := _markup.search(page, at):
        held.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in HIDDEN:
            if closing or tag in unclosed or (attributes.endswith("/") and tag in ("svg", "math")):
                continue
            if end := _closing[tag].search(page, at):
                at = end.end()
            elif tag in RAW:
                at = len(page)
            else:
                unclosed.add(tag)
            continue
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                held.append(" ")
            if not closing:
                tags.append(tag)
            continue
        yield from ended()
        tags.append(tag)
        ends = tag if closing and within[tag] else ""
        if not closing and tag in ("p", "li") and opened[-1][0] == tag:  # these end where the next one begins
            ends = tag
        while ends:
            last = opened.pop()[0]
            within[last] -= 1
            if last == ends:
                break
        void = min(void, opened[-1][1])
        if closing:
            kind = opened[-1][0] or "body"
        else:
            if tag in ARTICLE:  # an advert or menu that was never closed ends here
                void = opened[-1][1]
            if tag not in ("hr", "meta", "link", "input", "col", "source", "track", "area", "base", "embed", "param"):
                opened.append((tag, opened[-1][1] + is_aside(tag, attributes)))
                within[tag] += 1
            kind = tag
    held.append(page[at:])
    yield from ended()


def word_class(block: Block) -> str:
    return f"word {'aside ' if block.aside else ''}{block.kind}"


def learn_weights(pages: DataFrame, most_classes: int = MOST_CLASSES) -> dict[str, float]:
    """Weights of words by block and of tags, from all pages that mark their article.

    A weight is the logarithm of how much likelier a word or tag is within the article than outside.
    The ``most_classes`` commonest have their own; the others share one of each kind, counted from all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                found = list(blocks(page or ""))
                if any(b.in_article for b in found):
                    for b in found:
                        counts = inside if b.in_article and not b.aside else outside
                        counts[word_class(b)] += b.text.count(" ") + 1
                        counts.update(b.tags)
        names = list(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()), pa.array([outside[n] for n in names], pa.int64())],
            ["name", "inside", "outside"],
        )

    counts = pages.select("html").mapInArrow(run, "name string, inside bigint, outside bigint").groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    checkpoint_root(pages.sparkSession)
    counts = counts.checkpoint()
    common = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(most_classes).collect()
    if len(common) == most_classes:
        last = common[-1]["inside"] + common[-1]["outside"]
        total = F.col("inside") + F.col("outside")
        rare = counts.where((total < last) | (total == last) & (F.col("name") > common[-1]["name"]))
        shared = F.when(F.col("name").startswith("word aside "), "word aside *").when(F.col("name").startswith("word "), "word *").otherwise("*")
        common += rare.groupBy(shared.alias("name")).agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    weights = {}
    for r in common:
        odds = max(-STRONGEST, min(STRONGEST, math.log((r["inside"] + 1) / (r["outside"] + 1))))
        weights[r["name"]] = odds if r["name"].startswith("word ") else min(odds, 0.0)
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one per line; empty if there are none."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    found, rare_tag = list(blocks(page or "")), weights.get("*", 0.0)
    for k, block in enumerate(found):
        if total <= 0:
            total, start = 0.0, k
        rare = weights.get("word aside *", -1.0) if block.aside else weights.get("word *", 1.0)
        words = weights.get(word_class(block), rare)
        count = 1 if block.aside else block.text.count(" ") + 1  # a long advert does not end the article
        total += words * count + 0.1 * sum(weights.get(t, rare_tag) for t in block.tags)
        if total > best:
            best, best_range = total, (start, k + 1)
    return "\n".join(b.text for b in found[slice(*best_range)] if not b.aside)


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the main text) of every row of ``pages``.

    ``weights`` default to those learnt from ``pages`` itself. A null or empty
    page, or one without a block that scores, has an empty text.
    """
    weights = learn_weights(pages) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
