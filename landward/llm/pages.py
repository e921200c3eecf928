"""Extract the main text of web pages as the best-scoring stretch of their words and tags."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landward.llm.textmap import map_texts

#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template svg math head title iframe object canvas".split())
#: Elements that frame the main text.
FRAME = frozenset("nav header footer aside form button select textarea dialog menu".split())
#: A whole class, id or role that marks an element as something beside the main text.
BESIDE = re.compile(
    r"(?:(?:site|page|main|top|global|post|user|reader|cookie)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|nav|navbar|navigation|menu|breadcrumbs?|"
    r"header|masthead|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
    r"comments?|commentlist|respond|disqus|complementary|contentinfo|search)"
    r"(?:[-_](?:area|author|banner|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|meta|"
    r"notice|posts?|section|text|thread|widget|wrapper|[0-9]+))*")
#: Marks of lists whose entries may be articles of their own.
LISTS = re.compile(r"comment|respond|disqus|related")
#: Words by which a mark counts as standing outside the main text before any page is seen.
PRIOR = 1000
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: The other elements of HTML. Names that are not among all these share slots (see `slot`).
BLOCKS = frozenset("html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption colgroup thead tbody tfoot tr td th "
                   "article main section blockquote pre figure figcaption picture video audio address details summary "
                   "hgroup fieldset legend label option optgroup center".split())
#: Slots for all other names, and as many for marks, so that what is learned has a fixed size.
SLOTS = 1 << 16
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|"
                     r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.S)
_NAMED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


@dataclass
class Token:
    """A tag or a stretch of text of a page; `shown` is false inside frames and hidden elements."""

    tag: str  # the element's name, with a slash if it ends there; empty for text
    text: str
    shown: bool
    marks: frozenset[str] = frozenset()  # what the elements around it are marked as beside the main text
    main: str = ""  # the element around it that names the main text, article before main


#: Name, visibility and marks where no unwanted element is open.
OPEN = ("", True, frozenset())


def tokens(html: str) -> list[Token]:
    """The tags and texts of a page in order. Scripts and styles are skipped whole."""
    found, at, size = [], 0, len(html)
    beside = []  # (name, shown, marks) of the elements open from the outermost unwanted one on
    named = {"article": 0, "main": 0}  # open elements that name the main text

    def add(tag: str, text: str) -> None:
        _, shown, marks = beside[-1] if beside else OPEN
        found.append(Token(tag, text, shown, marks, "article" if named["article"] else "main" if named["main"] else ""))

    while at < size:
        match = _MARKUP.search(html, at)
        start = match.start() if match else size
        if start > at:
            add("", html[at:start])
        if not match:
            break
        at = max(match.end(), start + 1)
        if match[2] is None:
            continue
        name, closes = match[2].lower(), match[1] == "/"
        if name in ("script", "style") and not closes:
            end = re.compile(rf"(?i)</{name}[^>]*>?").search(html, at)
            at = end.end() if end else size
            continue
        if closes:
            place = next((n for n in range(len(beside) - 1, -1, -1) if beside[n][0] == name), None) if beside else None
            if place is not None:
                del beside[place:]
            elif name in named or name == "body":
                beside.clear()
                if name in named:
                    named[name] = max(0, named[name] - 1)
        elif name not in VOID:
            _, shown, around = beside[-1] if beside else OPEN
            own = marks_of(name, match[3]) if match[3] else frozenset()
            if name in named and not own and not any(map(LISTS.search, around)):
                beside.clear()  # an element before it was left open
                named[name] += 1
            elif beside or own or name in HIDDEN or name in FRAME:
                beside.append((name, shown and name not in HIDDEN and name not in FRAME, around | own))
        add("/" * closes + name, "")
    return found


def marks_of(name: str, attributes: str) -> frozenset[str]:
    """The classes, ids and roles that mark an element as something beside the main text."""
    if name in ("html", "body"):
        return frozenset()
    words = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    return frozenset(word for word in words if BESIDE.fullmatch(word))


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; the longest of equals."""
    if len(scores) == 0:
        return 0, 0
    sums = np.concatenate([[0], np.cumsum(scores)])
    low = np.minimum.accumulate(sums)
    end = len(sums) - 1 - int(np.argmax((sums - low)[::-1]))
    start = int(np.argmax(sums[:end + 1] == low[end]))
    return start, end


def slot(name: str) -> str:
    """Under which name a tag or mark is counted: an element of HTML under its own, any other with those of its slot."""
    if name in BLOCKS or name in INLINE or name in FRAME or name in HIDDEN or name in VOID:
        return name
    return f"{'.' * name.startswith('.')}{zlib.crc32(name.encode(errors='replace')) % SLOTS}"


@dataclass(frozen=True)
class TagWeights:
    """What a tag costs: little if labelled pages have it inside their main text, much if not.

    Marks, with a dot before them, cost in the same way for each word inside the marked element.
    """

    cost: dict[str, float]
    unseen: float = 1.0

    def worth(self, token: Token) -> float:
        """What each word of a text scores: 1, less inside marked elements, and 0 where it isn't part of the text."""
        if not token.shown:
            return 0.0
        return max(0.0, 1 - 2 * max((self.cost.get(slot(f".{mark}"), 1.0) for mark in token.marks), default=0.0))

    def score(self, token: Token) -> float:
        """A box that isn't part of the text scores nothing, so the text may go on after it, however long it is."""
        worth = self.worth(token)
        if token.tag:
            return -self.cost.get(slot(token.tag.lstrip("/")), self.unseen) if worth else 0.0
        return worth * len(token.text.split())


def count_tags(html: str) -> Counter:
    """How often each tag stands inside and outside the main element of a page that names one.

    Words inside marked elements count for the mark, which has a dot before it.
    """
    counts, page = Counter(), tokens(html)
    main = min((token.main for token in page if token.main), default=None)
    if main is None:
        return counts
    for token in page:
        name = token.tag.lstrip("/")
        if name:
            counts[slot(name), token.main == main and name not in ("article", "main")] += 1
        elif token.marks and token.shown:
            for mark in token.marks:
                counts[slot(f".{mark}"), token.main == main] += len(token.text.split())
    return counts


def fit_tag_weights(pages: DataFrame, html: str = "html") -> TagWeights:
    """Learn tag costs from pages that label their main text with <article> or <main>.

    All such pages count. A tag costs up to one word, by the share of its uses outside the
    main text.
    """
    kind = T.StructType([T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("inside", T.BooleanType()),
        T.StructField("uses", T.LongType())])))])

    def compute(texts: pa.Array) -> list:
        total = Counter()
        for text in texts.to_pylist():
            total.update(count_tags(text or ""))
        rows = [{"name": name, "inside": inside, "uses": uses} for (name, inside), uses in total.items()]
        return [[rows] + [[]] * (len(texts) - 1)]

    counted = (map_texts(pages, compute, kind, keep=[], text=html).select(F.inline("tags"))
               .groupBy("name").agg(
                   F.sum(F.when(F.col("inside"), F.col("uses")).otherwise(0)).alias("inside"), F.sum("uses").alias("uses"))
               .collect())  # a row for each element and slot at most
    prior = {row.name: PRIOR * row.name.startswith(".") for row in counted}
    return TagWeights({row.name: (row.uses - row.inside + prior[row.name]) / (row.uses + prior[row.name])
                       for row in counted if row.uses})


def main_text(html: str, weights: TagWeights) -> str:
    """The main text of one page: blocks joined by spaces, white space made single.

    Words score one each, less in elements marked as beside the main text, and tags their negative
    cost. Frames, hidden elements and marked ones that aren't part of the text score nothing. Of the best stretch, the text that scores is returned. Where
    only marked elements hold text, the marks don't count.
    """
    page = tokens(html)
    start, end = best_stretch(np.array([weights.score(token) for token in page]))
    if not any(token.shown and weights.worth(token) > 0 and token.text.strip() for token in page[start:end]):
        page = [replace(token, marks=frozenset()) for token in page]
        start, end = best_stretch(np.array([weights.score(token) for token in page]))
    parts = []
    for token in page[start:end]:
        if token.tag:
            parts.append("" if token.tag.lstrip("/") in INLINE else " ")
        elif weights.worth(token) > 0:
            parts.append(unescape(token.text))
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, weights: TagWeights, keep: list[str] | None = None,
                      html: str = "html") -> DataFrame:
    """pages with a column text: the main text of each whole page, empty if it has none.

    Null and empty pages have none. An input column named text is replaced.
    """
    def compute(texts: pa.Array) -> list:
        return [[main_text(text or "", weights) for text in texts.to_pylist()]]
    return map_texts(pages, compute, T.StructType([T.StructField("text", T.StringType())]), keep, text=html)
