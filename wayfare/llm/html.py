"""Extract the main text of web pages by two passes over their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
more no not of on one or our she so than that the their them there they this to up was we were what when which
who will with would you
aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer es für hat
ich im in ist mit nach nicht noch nur oder sein sich sie sind so über um und von vor war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais nous on ou par pas plus
pour qui que sa se ses son sont sur un une vous
al como con del el ella ellos era es esta este fue ha hay las lo los más me mi muy no nos para pero por porque
según sin sobre su sus también te tiene todo un una y ya yo
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul
""".split())
HIDDEN_TAGS = frozenset("head script style noscript template svg iframe object canvas select button textarea".split())
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
MAIN_TAGS = frozenset("article main".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark an element as page furniture, unless its content says otherwise.
FURNITURE_WORDS = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
header masthead menu nav navbar navigation newsletter notice popup promo related reply replies search share
sharing sidebar social sponsor sponsored subscribe widget
""".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# Of these, the ones that hide an element within running text.
ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
# Scripts that say with one character what takes several letters in others.
DENSE_SCRIPTS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

GOOD, BAD, UNSURE = "good", "bad", "unsure"


@dataclass
class Mark:
    """An element whose class, id or role has a furniture word."""

    comments: bool
    holds_main: bool = False  # has an article or main element inside


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    region: int  # number of the innermost article or main element, 0 outside any
    furniture: bool
    marks: tuple[Mark, ...] = ()  # of the marked elements around it, outermost first


class _Blocks(HTMLParser):
    """Collects text blocks with what the page's markup says about them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # tag, hidden, furniture, region, marks
        self.open: list[tuple[str, bool, bool, int, tuple[Mark, ...]]] = []
        self.names: Counter[str] = Counter()  # of the open elements
        self.text: list[str] = []
        self.linked = self.links = self.regions = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, _, furniture, region, marks = self.open[-1] if self.open else ("", False, False, 0, ())
            self.blocks.append(Block(text, self.linked, region, furniture, marks))
        self.text, self.linked = [], 0

    def close_element(self, tag: str) -> None:
        """Close the innermost element of that name and all inside it; an end tag without a start is ignored."""
        while self.names[tag]:
            name = self.open.pop()[0]
            self.names[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for left_open in ("p", "head"):  # their end tags may be left out
                self.close_element(left_open)
        elif tag == "br":
            self.text.append("\n")
        if tag == "a":
            self.links += 1
        if tag in VOID_TAGS:
            return
        _, hidden, furniture, region, marks = self.open[-1] if self.open else ("", False, False, 0, ())
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        found = names and FURNITURE_WORDS.intersection(
            re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
        comments = bool(found) and not COMMENT_WORDS.isdisjoint(found)
        # Comments can be articles too: inside the article they are about, or in a list of comments.
        is_main = tag in MAIN_TAGS and not self.names["article"] and not (
            comments and any(mark.comments for mark in marks))
        if tag in MAIN_TAGS:
            self.regions += 1
            region = self.regions
        if is_main:
            for mark in marks:
                mark.holds_main = True
        elif tag == "p" or tag not in BLOCK_TAGS | HIDDEN_TAGS:
            hidden |= bool(found) and not ADVERT_WORDS.isdisjoint(found)
        elif tag not in ("html", "body"):
            furniture |= tag in FURNITURE_TAGS
            if found:
                marks += (Mark(comments),)
        self.open.append((tag, hidden or tag in HIDDEN_TAGS, furniture, region, marks))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a":
            self.links = max(0, self.links - 1)
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def stop_word_share(text: str) -> float:
    words = re.findall(r"\w+", text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def text_length(text: str) -> int:
    """Characters, where those of dense scripts count three times."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE_SCRIPTS.findall(text))


def judge_marks(blocks: list[Block], *, long_text: int = 200, stop_density: float = 0.2,
                link_density: float = 0.5) -> list[Block]:
    """Decide which blocks inside marked elements are furniture.

    A mark does not count on an element that holds an article or main element,
    or whose text is for the most part long running text, as in a page's
    wrapper. Long running text is never furniture because of a mark.
    """
    running = [bool(block.marks) and text_length(block.text) >= long_text and block.linked <= link_density * len(block.text)
               and stop_word_share(block.text) >= stop_density for block in blocks]
    balance: dict[int, int] = {}
    for block, runs in zip(blocks, running):
        for mark in block.marks:
            balance[id(mark)] = balance.get(id(mark), 0) + (len(block.text) if runs else -len(block.text))
    return [replace(block, furniture=block.furniture or not runs and any(
        not mark.holds_main and balance[id(mark)] <= 0 for mark in block.marks)) if block.marks else block
        for block, runs in zip(blocks, running)]


def first_label(block: Block, stop_density: float = 0.2, *, long_text: int = 200, short_text: int = 70,
                link_density: float = 0.5) -> str:
    """Judge a block by itself: furniture and link lists are bad, long running text is good."""
    if block.furniture:
        return BAD
    if block.linked > link_density * len(block.text):
        return UNSURE if block.region else BAD
    length = text_length(block.text)
    if length < short_text or not stop_density and length < long_text:
        return UNSURE
    return GOOD if stop_word_share(block.text) >= stop_density else UNSURE


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the main text.

    Blocks that the first pass leaves unsure take the label of the nearest
    decided block in the same article or main element; a tie goes to the
    better label. Where such an element has no decided block, its text is
    good. A page without any decided block is kept whole. Where no block is good
    by its stop words, the page is in a language whose stop words aren't known,
    and long text counts as good without them.
    """
    labels = [first_label(block) for block in blocks]
    if GOOD not in labels:
        labels = [first_label(block, stop_density=0) for block in blocks]
    nearest: list[tuple[float, str]] = [(float("inf"), UNSURE)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for at in order:
            region = blocks[at].region
            if labels[at] != UNSURE and not (region and blocks[at].furniture):
                last[region] = at
            elif region in last:
                distance, label = abs(at - last[region]), labels[last[region]]
                nearest[at] = min(nearest[at], (distance, label), key=lambda x: (x[0], x[1] != GOOD))
    keep = []
    for block, label, (_, inherited) in zip(blocks, labels, nearest):
        if label == UNSURE:
            label = GOOD if inherited == UNSURE else inherited
        if label == GOOD:
            keep.append(block)
    return keep


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, two line breaks between them."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return "\n\n".join(block.text for block in main_blocks(judge_marks(parser.blocks)))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; null or empty pages have an empty text.

    Returns one row per input row, repeated rows included.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(text) for text in texts])

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html")) \
        .mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
