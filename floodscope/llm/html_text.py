"""Main text of web pages: flat text blocks, told apart by a small decision tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot"
    " th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video select button textarea".split()
)
# Elements whose end tag may be left out, with the start tags that end them then.
ROW_GROUPS = frozenset("tbody tfoot thead".split())
IMPLIED_ENDS = {
    "p": BLOCK_TAGS - {"option"},
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th", "tr"} | ROW_GROUPS,
    "th": {"td", "th", "tr"} | ROW_GROUPS,
    "tr": {"tr"} | ROW_GROUPS,
    "caption": {"tr"} | ROW_GROUPS,
    "option": {"optgroup", "option"},
    "optgroup": {"optgroup"},
} | dict.fromkeys(ROW_GROUPS, ROW_GROUPS)
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
ARTICLE_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "header"))
# Words in a class, id or role that name something beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " gdpr header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply"
    " replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# The same for the article itself.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
NAME_WORD = re.compile(r"[a-z]+")
MOSTLY_TEXT = 33  # percent of words in links
TREE_DEPTH, LEAF_BLOCKS = 7, 5

# Names led by these tell what an element has or lacks, not what it is.
STATE_WORDS = frozenset("has with no without".split())

# Labelled pages that the tree learns from, one a line, as words of each block,
# its link density in percent after a slash where it has links, and * where it is
# main text.  Runs of blocks follow their level (see Block) and a colon.
LABELLED_PAGES = """
-2: 1/100 1/100 1/100 1/100 -2: 12 1: 9* 60* 44* 1* 75* 3* 30* -2: 10
-2: 2/100 1/100 3/100 -2: 16 1: 7* 25* -2: 9 4/100
-2: 1/100 1/100 1/100 -2: 9 1: 3* -2: 8
-2: 1/100 2/100 1/100 -2: 16 1: 2* 2* -2: 12
-2: 1/100 1/100 -2: 14 1: 4* 6* 1* -2: 16
-2: 1/100 1/100 1/100 -2: 7 1: 1* 12* -2: 11
-2: 1/100 1/100 2/100 10 1: 11* 14* -2: 15
-2: 2/100 1/100 2/100 14 1: 9* 21* 8* -2: 7
-2: 1/100 3/100 6 1: 13* 18* 11* -2: 20 3/100
-2: 2/100 1/100 18 1: 5* 13* 30* -2: 12
-2: 1/100 2/100 1: 8* 120/4* 2* 80/5* 5* 4* 6* 3* 90* 22* -2: 3 45 2/100 60 2/100 38 2/100 -2: 6
-2: 2/100 2/100 28 1/100 1: 10* 70/8* 55* 40/10* -2: 2 9/100 8/100 11/100 -2: 5/40 3/100
-2: 3/100 2/100 1: 12* 5/20 65* 48* 130/3* 18/30* 52* 2 2/100 1/100 1/100 -2: 4 110 1/100 85 1/100 -2: 12/30
-2: 1/100 1/100 1: 6* 250* 300/2* 180* -2: 2 150 90 210 -2: 8
-2: 1/100 1/100 1: 5* 40* 35* -2: 3 120 1/100 75 1/100 140 1/100 -2: 9
-2: 2/100 1: 7* 33* 4/100* 61* 9/90* 27* 80* -2: 4/100 4/100 5/100
-2: 2/100 2/100 1: 4/75 9* 88* 62* 3* 47/6* 3/100 5/100 4/100 6/100 -2: 7
-2: 4 9* 85* 60* 44/5* 2* 71* -4: 2/100 2/100 8
-4: 1/100 1/100 2/100 -2: 6* 48* 95/3* 130* 36* -4: 7 3/100
-4: 2/100 3/100 1/100 -4: 22 1/100 -2: 8* 52* 64* 5* 77* 41* -4: 3 8/100 7/100 -4: 9
-4: 1/100 2/100 -1: 5* 58* 3* 40* 1* 66* 12* -4: 30 1/100 -4: 6
-4: 1/100 1/100 1/100 -1: 9* 24* 90* 6* -4: 11
0: 3 -4: 2/100 2/100 -2: 7* 72* 38* 110/4* 55* -4: 12 2/100
0: 5 2/100 -2: 8* 150* 60* 90* -4: 5
-2: 1/100 1/100 1: 6* 210* 90* -2: 2 -1: 45 30 70 2/100 -1: 60 25 -2: 8
-2: 2/100 1: 9* 70* 65* -1: 12 50 -1: 33 -2: 5/50
0: 2/100 1/100 1/100 2/100 13 7* 66* 48* 90* 35* 6 2/100 3/100
0: 1/100 1/100 1/100 1/100 10 9* 120* 41* 13* 42* 27* 95* 14* 70* 11
0: 2/100 1/100 2/100 15 6* 45* 30* 58* 9
0: 3/100 2/100 3/100 24 1/100 8* 55* 80/5* 44* 32* 6/100 8/100 7/100 5/100 9
0: 18 1/100 2/100 2/100 1/100 10* 38* 76* 52/8* 29* 7/100 9/100 8/100 4 3/100 2/100
0: 30 2/100 2/100 1/100 2/100 5* 47* 63* 39* 4* 85* 50* 2 10/100 9/100 12/100 6/50
0: 35 1/100 1/100 3/100 7* 61* 43* 70* 21* 3/100 2/100 2/100 14/20
0: 6* 75* 52* 110* 33*
0: 9* 40* 58* 26*
0: 120* 85/4* 60* 45*
0: 300*
0: 45*
0: 4* 28* 19* 37* 22*
0: 1/100 2/100 2/100 6* 44* 5* 14* 3* 9* 4* 15* 52* 36*
0: 2/100 2/100 1/100 8* 50/6* 4* 12* 11* 16* 10* 60* 25* 7/100 6/100 8/100
0: 2/100 3/100 1/100 9* 65* 31* 12* 48* 15* 56* 8 2/100 2/100 1/100
0: 1/100 1/100 2/100 12 1/100 7* 90* 17* 70* 22* 110* 10 2/100
0: 2/100 2/100 6/100 8/100 7/100 9/100 5/100 10/100 3/100 2/100
0: 1/100 1/100 3 12/100 14/90 9/100 11/100 4 8/100 7/100 6
0: 2/100 2/100 4 3/100 15/60 3/100 18/50 3/100 16/60 5
0: 1/100 2/100 2/100 8* 28/20* 57/15* 74/12* 35/25* 60/10* 3 2/100 3/100 45/80 7
0: 2/100 50/90 40/85 7* 66* 82* 39* 48/75 30/90 8
0: 2/100 1/100 9* 71* 20* 49* 28* 8/100 9/100 6/100 11
0: 3/100 1/100 5* 130* 24* 68* 31* 5/100 6/100 7/100 4
0: 6/100 7/100 20 3/100 4/100 11* 54* 46* 92* 37* 12/100 10/100 22 1/100 6
0: 3/100 1: 10/100 8/100 0: 8* 150* 90* 75* 1: 3/100 14/40 3/100 12/40
0: 2/100 2/100 14 1: 8* 95* 60* 44* 0: 17 1/100 24 9
0: 2/100 30 1: 6* 140* 3* 80* 12* 0: 40 3/100 35 8
"""


@dataclass
class Block:
    """``linked`` is the link density in percent.

    ``level`` falls by two with each element around the block that is named as
    something beside the article, from 0, and is odd inside an element that is
    named as an article: 1, or less within one that is beside it.
    """

    text: str
    words: int
    linked: float
    level: int


class BlockReader(HTMLParser):
    """Cuts a page into flat text blocks at block elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.links = 0
        self.pieces: list[str] = []
        self.linked: list[str] = []
        self.level = 0

    def close_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            linked = len("".join(self.linked).split())
            self.blocks.append(Block(" ".join(words), len(words), 100 * min(linked / len(words), 1), self.level))
        self.pieces, self.linked = [], []
        self.level = self.open[-1][1]

    def imply_ends(self, tag: str) -> None:
        """Close the elements that end where ``tag`` starts, even without an end tag."""
        while (last := self.open[-1][0]) and (tag not in HEAD_TAGS if last == "head" else tag in IMPLIED_ENDS.get(last, ())):
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.close_block()
        self.imply_ends(tag)
        if tag == "br":
            self.pieces.append("\n")
        if tag in VOID_TAGS:
            return
        _, level, silent = self.open[-1]
        side, article = tag in SIDE_TAGS, tag in ARTICLE_TAGS
        if tag in BLOCK_TAGS and tag not in ("html", "body"):
            for name in " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split():
                told = NAME_WORD.findall(name)
                if told and told[0] not in STATE_WORDS:
                    side |= not SIDE_WORDS.isdisjoint(told)
                    article |= SIDE_WORDS.isdisjoint(told) and not ARTICLE_WORDS.isdisjoint(told)
        if side and not article and not (tag == "header" and level & 1):
            level = level // 2 * 2 - 2
        elif article and not side:
            level |= 1
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        self.open.append((tag, level, silent or hidden or tag in SILENT_TAGS))
        self.links += tag == "a"
        if tag in BLOCK_TAGS:
            self.level = level

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.close_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.links -= sum(name == "a" for name, _, _ in self.open[depth:])
                del self.open[depth:]
                break
        if tag in BLOCK_TAGS:
            self.level = self.open[-1][1]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.imply_ends("")
            self.level = self.open[-1][1]
        if not self.open[-1][2]:
            self.pieces.append(data)
            if self.links:
                self.linked.append(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.close_block()
    return reader.blocks


def block_features(blocks: np.ndarray) -> np.ndarray:
    """What the tree tests, from the level, words and link density of a page's blocks.

    Whether the innermost telling element is an article (1), beside it (-1) or
    there is none (0); how many words the page has at higher levels outside of
    links; and words and link density of the block before, the block and the one
    after.
    """
    level, words, linked = blocks.T
    named = np.where(level % 2 == 1, 1, np.sign(level))
    _, step = np.unique(level, return_inverse=True)
    total = np.bincount(step, np.where(linked <= MOSTLY_TEXT, words, 0))
    above = (total[::-1].cumsum()[::-1] - total)[step]
    around = np.vstack([np.zeros((1, 2)), blocks[:, 1:], np.zeros((1, 2))])
    return np.column_stack([named, above, around[:-2], around[1:-1], around[2:]])


@dataclass
class Split:
    """A node of the decision tree: its share of main text or, where it splits, a test."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Split | None = None
    high: Split | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share >= 0.5)
        below = rows[:, self.feature] <= self.limit
        result = np.empty(len(rows), dtype=bool)
        result[below], result[~below] = self.low.predict(rows[below]), self.high.predict(rows[~below])
        return result


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = TREE_DEPTH) -> Split:
    """Split where the two sides are purest (Gini index), down to pure or small leaves or ``depth``."""
    node = Split(labels.mean())
    if depth == 0 or node.share in (0, 1):
        return node
    best = len(labels) * node.share * (1 - node.share)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            if min(below.sum(), (~below).sum()) < LEAF_BLOCKS:
                continue
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if impurity < best - 1e-9:
                best, node.feature, node.limit = impurity, feature, limit
    if node.feature >= 0:
        below = rows[:, node.feature] <= node.limit
        node.low, node.high = grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1)
    return node


def labelled_blocks(pages: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of some labelled pages.

    Each page counts twice, as it is and as it would be without telling elements.
    """
    rows, labels = [], []
    for page in pages.strip().splitlines():
        level, blocks = 0, []
        for item in page.split():
            if item.endswith(":"):
                level = int(item[:-1])
                continue
            words, _, linked = item.rstrip("*").partition("/")
            blocks.append((level, int(words), int(linked or 0)))
            labels.append(item.endswith("*"))
        rows.append(block_features(np.array(blocks, dtype=float)))
        rows.append(block_features(np.array(blocks, dtype=float) * (0, 1, 1)))
        labels += labels[-len(blocks) :]
    return np.vstack(rows), np.array(labels, dtype=float)


def content_tree(pages: str = LABELLED_PAGES) -> Split:
    """The decision tree learnt from labelled pages.

    Its first test is whether a block's innermost telling element is an article,
    as blocks there can be short; words and links decide on either side.
    """
    rows, labels = labelled_blocks(pages)
    named = rows[:, 0] > 0
    return Split(labels.mean(), 0, 0.5, grow_tree(rows[~named], labels[~named]), grow_tree(rows[named], labels[named]))


def main_text(html: str | None, tree: Split) -> str:
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    keep = tree.predict(block_features(np.array([(block.level, block.words, block.linked) for block in blocks], dtype=float)))
    return "\n\n".join(block.text for block, kept in zip(blocks, keep, strict=True) if kept)


def extract_text(pages: DataFrame, tree: Split | None = None) -> DataFrame:
    """The article of each page as text: ``page_id``, ``url``, ``text``, ``n_chars``.

    A page is cut into blocks at its block elements; the tree keeps those that
    belong to the article, by their own and their neighbours' words and link
    density and by the element around them.  Kept blocks are joined in page
    order by an empty line, with single spaces inside.

    A null or empty page, or one without an article, gives an empty text.
    Broken markup is read as far as it goes.  Repeated rows are all kept; other
    columns are ignored.
    """
    tree = tree or content_tree()

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, tree) for html in batch["html"].to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )

    columns = F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    return map_batches(pages.select(*columns), extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_text(table(spark, data_dir, "pages"))
