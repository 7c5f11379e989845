"""Main text of web pages by line-block distribution.

A page without its markup is a list of lines, one per block element. Menus,
sidebars and footers leave empty lines; adverts and notices leave nothing. Text
lengths summed over a sliding window of lines surge where the article begins and
dive to zero where it ends; the lines from the first surge to the last dive are the
article.

An element is left out by its name or by words in its class, unless it holds nearly
all of the page's text: then it is the page's frame, whatever it is called.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches

#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Words in an element's class, id or role that mark what isn't the article.
LEFT_OUT_NAMES = re.compile(
    r"(?<!\bwith-)(?<!\bno-)(?<!\bhas-)(?:^|(?<=[\s_-]))(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|cookies?|consent|notices?"
    r"|comments?|disqus|respond|related|share|sharing|social|newsletter|subscribe|popup|modal|footer|contentinfo|complementary|search)(?:$|[\s_-])",
    re.I,
)
#: Those of them that stand around an article rather than in it.
AROUND = frozenset("nav footer menu header".split())
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:side-?bar|menu|nav\w*|breadcrumbs?|comments?|disqus|respond|footer|contentinfo|complementary)(?:$|[\s_-])", re.I
)
#: Those that no article is in, however much they hold.
APART_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|related)(?:$|[\s_-])", re.I)
#: How many times the rest of the page's text a frame holds at least.
FRAME = 4
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html legend"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | LEFT_OUT
#: Elements without an end tag.
SINGLE = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _frames(shown: int, held: list[tuple[int, int, int]]) -> set[int]:
    """Of elements left out (characters, start, end), the starts of those that hold nearly all text.

    These are the largest one, if the text ``shown`` is little beside it, and those
    within it that hold most of it.
    """
    size, start, end = max(held, key=lambda h: (h[0], -h[1]), default=(0, 0, 0))
    if size < FRAME * max(shown, 1):
        return set()
    return {a for n, a, b in held if 2 * n > size and start <= a and b <= end}


def _lines(html: str, window: int, frames: set[int] = frozenset()) -> list[tuple[str, bool, bool]]:
    """The lines of a page with whether an article element holds them and whether they are links alone.

    What stands around an article becomes ``window`` empty lines, and so do as many
    lines of links in a row. ``frames`` are starts of elements not to leave out.
    """
    lines: list[tuple[str, bool, bool]] = []
    gap = [("", False, False)] * window
    words: list[str] = []
    linked = plain = 0
    open_tags: list[str] = []
    hidden: list[int] = []
    place = article = link = shown = left_out = 0
    # Elements that might be a frame: their depth, start and the text left out before them.
    doubtful: list[tuple[int, int, int]] = []
    held: list[tuple[int, int, int]] = []
    apart: list[int] = []

    def end_line() -> None:
        nonlocal linked, plain
        text = " ".join("".join(words).split())
        if text:
            lines.append((text, article > 0, bool(linked and not plain and not article)))
        words.clear()
        linked = plain = 0

    def close(name: str) -> None:
        nonlocal article, link
        if name not in open_tags:
            return
        while True:
            last = open_tags.pop()
            if hidden and hidden[-1] == len(open_tags):
                hidden.pop()
            if doubtful and doubtful[-1][0] == len(open_tags):
                _, start, before = doubtful.pop()
                held.append((left_out - before, start, place))
            if apart and apart[-1] == len(open_tags):
                apart.pop()
            article -= last in ("article", "main")
            link -= last == "a"
            if last == name:
                return

    def text_until(end: int) -> None:
        nonlocal linked, plain, shown, left_out
        if end > place and hidden:
            left_out += len(html[place:end].strip()) if doubtful and not apart else 0
        elif end > place:
            text = unescape(html[place:end])
            words.append(text)
            shown += len(text.strip())
            if not text.isspace():
                own = link == 0 or "h1" in open_tags
                linked, plain = linked + (not own), plain + own

    for found in _MARKUP.finditer(html):
        text_until(found.start())
        place = found.end()
        ending, name, rest = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        if name in BLOCKS and not hidden:
            end_line()
        elif name == "br" and not hidden:
            words.append(" ")
        if ending:
            close(name)
        elif name not in SINGLE and not rest.endswith("/"):
            if name in ("p", "li", "td", "tr", "dd", "dt") and open_tags and open_tags[-1] == name:
                close(name)  # these end where the next one begins
            names = " ".join(x for m in _NAMES.findall(rest) for x in m if x)
            header = name == "header" and not article
            named = name not in ("html", "body", "article", "main") and LEFT_OUT_NAMES.search(names)
            leave = (name in LEFT_OUT or header or named) and found.start() not in frames
            if leave and (name == "form" or name not in LEFT_OUT and not header) and not APART_NAMES.search(names):
                doubtful.append((len(open_tags), found.start(), left_out))
            elif leave and not apart:
                apart.append(len(open_tags))
            if leave and not hidden:
                hidden.append(len(open_tags))
                around = name in AROUND or AROUND_NAMES.search(names) or name == "aside" and not LEFT_OUT_NAMES.search(names)
                if around and not article:
                    lines.extend(gap)
            open_tags.append(name)
            article += name in ("article", "main")
            link += name == "a"
    text_until(len(html))
    end_line()
    held += [(left_out - before, start, len(html)) for _, start, before in doubtful]
    if not frames and (frames := _frames(shown, held)):
        return _lines(html, window, frames)
    runs = [(links, list(run)) for links, run in groupby(lines, key=lambda line: line[2])]
    return [line for links, run in runs for line in (gap if links and len(run) >= window else run)]


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The article of a page, a line per block; empty if the page has no text.

    Lines of article elements are taken alone where they hold most of the text. An
    article begins with the stretch of lines in which the text of ``window`` lines
    first reaches ``surge`` characters and ends where that sum last dives to zero; a
    page that never surges gives its longest stretch of lines.
    """
    lines = _lines(html or "", window)
    sizes = [0 if links else len(text) for text, _, links in lines]
    if 2 * sum(size for size, line in zip(sizes, lines) if line[1]) > sum(sizes):
        lines = [line for line in lines if line[1]]
    lengths = np.array([0 if links else len(text) for text, _, links in lines] + [0] * window, int)
    sums = np.convolve(lengths, np.ones(window, int))[window - 1 :] if lines else lengths
    stretches, begin = [], None
    for i in range(len(lines) + 1):
        if begin is None and lengths[i]:
            begin = i
        elif begin is not None and sums[i] == 0:
            stretches.append((begin, i))
            begin = None
    dense = [(a, b) for a, b in stretches if sums[a:b].max() >= surge]
    if not dense:
        dense = sorted(stretches, key=lambda s: lengths[s[0] : s[1]].sum())[-1:]
    return "\n".join(text for text, *_ in lines[dense[0][0] : dense[-1][1]] if text) if dense else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: rows (page_id, url, text, n_chars).

    A null or empty page, or one without article, has an empty text. Repeated rows
    come out alike; other columns are ignored.
    """

    def extract(batch: dict) -> dict:
        texts = [main_text(html.as_py()) for html in batch["html"]]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    columns = [F.col("page_id").cast("long").alias("page_id"), "url", "html"]
    return map_batches(pages.select(*columns), extract, "page_id long, url string, text string, n_chars long")
