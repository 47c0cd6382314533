"""Main text of web pages: a linear-chain conditional random field over blocks of the page.

A page is cut into its leaf blocks, the stretches of text between block elements.  Each block has
features of where it stands (tags, classes and ids of the elements around it) and of its text.  The
model weighs them together with what the block before was, and Viterbi decoding picks the most
likely labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Container
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.labelled_pages import labelled_pages
from eventroute.llm.texts import per_text, read_texts

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg math iframe object select textarea button".split())
# A head whose end tag is left out ends where anything else begins.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# An element of the first kind ends where the next of these begins, or with its parent.
CLOSED_BY = {
    "p": frozenset("p div ul ol table section article aside nav header footer main form h1 h2 h3 h4 h5 h6 pre blockquote hr".split()),
    "li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
    "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
}
LABEL = "data-main"

STEPS = 300
STEP_SIZE = 0.5
SHRINKAGE = 0.0002

_CUT_TAG = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")
# A start tag cut off after a quoted value with < or > in it, or within inline data.
_CUT_QUOTES = re.compile(r"""<[a-zA-Z](?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?:"(?:data:[^"]*+|[^"<]*+)|'(?:data:[^']*+|[^'<]*+))?\Z""")
_NAMES = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    text: str
    features: tuple[str, ...]
    main: bool


class _Blocks(HTMLParser):
    """Collects leaf blocks; unclosed and stray tags do no harm.

    Of the features of where a block stands only those in ``known`` are kept, if it is given, so
    that they stay few however deep a page nests.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        # Open elements: tag, features of it and all around it, hidden, marked as main text.
        self.open: list[tuple[str, tuple[str, ...], bool, bool]] = []
        # Where in that list the elements of each tag are, and the block elements of any tag.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.block_places: list[int] = []
        self.words: list[str] = []
        self.linked = 0
        self.around: tuple[tuple[str, ...], bool] = ((), False)

    def parse_starttag(self, i: int) -> int:
        return len(self.rawdata) if _CUT_QUOTES.match(self.rawdata, i) else super().parse_starttag(i)

    def finish_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            about, main = self.around
            self.blocks.append(Block(text, (*about, *text_features(text, self.linked)), main))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in IN_HEAD and self._in_head()):
            self.handle_endtag("head")
        if tag in INLINE:
            self.words.append(" " if tag in ("br", "img") else "")
        else:
            self.finish_block()
            if self.open and tag in CLOSED_BY.get(self._block_tag(), ()):
                self.handle_endtag(self._block_tag())
        if tag in EMPTY:
            return
        _, features, hidden, main = self.open[-1] if self.open else ("", (), False, False)
        values = dict(attrs)
        if tag not in INLINE:
            names = _NAMES.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
            added = dict.fromkeys((f"in {tag}", *(f"named {name}" for name in names)))
            added = [f for f in added if f not in features and (self.known is None or f in self.known)]
            features = (*features, *added) if added else features
            self.block_places.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append((tag, features, hidden or tag in HIDDEN, main or LABEL in values))

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def _block_tag(self) -> str:
        return self.open[self.block_places[-1]][0] if self.block_places else ""

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        # The end of an inline element does not reach beyond the block that it stands in.
        outermost = self.block_places[-1] if tag in INLINE and self.block_places else 0
        if not self.places[tag] or self.places[tag][-1] < outermost:
            return
        at = self.places[tag][-1]
        for closed, *_ in self.open[at:]:
            self.places[closed].pop()
            if closed not in INLINE:
                self.block_places.pop()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self._in_head() and not data.isspace():
            self.handle_endtag("head")
        tag, features, hidden, main = self.open[-1] if self.open else ("", (), False, False)
        if hidden:
            return
        if not data.isspace():
            self.around = (features, main)
        if any(name == "a" for name, *_ in self.open[-3:]):
            self.linked += len(data)
        self.words.append(data)


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """Features of a block's text: its length, links, ending and signs."""
    size = len(text)
    return (
        "always",
        f"length {min(size.bit_length(), 9)}",
        f"linked {min(4 * linked // size, 4)}",
        "ends a sentence" if text[-1] in ".!?:;\"'”»" else "ends open",
        "copyright" if "©" in text else "no copyright",
    )


def page_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The page's visible leaf blocks in order.  A tag cut off by the end of the page is ignored.

    With ``known``, features of where a block stands are left out if they are not in it.
    """
    parser = _Blocks(known)
    last = html.rfind("<")
    parser.feed(html[:last] if last >= 0 and _CUT_TAG.match(html, last) else html)
    parser.close()
    parser.finish_block()
    return parser.blocks


@dataclass(frozen=True)
class PageModel:
    """Weights for a block being main text: of its features, and of the labels of neighbours."""

    features: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling, by Viterbi decoding."""
        if not blocks:
            return []
        (from_00, from_01), (from_10, from_11) = self.moves
        weight = self.features.get
        other, main, came = 0.0, sum(weight(f, 0.0) for f in blocks[0].features), []
        for block in blocks[1:]:
            here = sum(weight(f, 0.0) for f in block.features)
            came.append((main + from_10 > other + from_00, main + from_11 > other + from_01))
            other, main = max(other + from_00, main + from_10), max(other + from_01, main + from_11) + here
        labels = [main > other]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return labels[::-1]


def train_page_model(pages: list[str]) -> PageModel:
    """Fit the model to labelled pages by gradient steps on the likelihood of their labellings."""
    chains = [blocks for blocks in map(page_blocks, pages) if blocks]
    names = sorted({f for blocks in chains for block in blocks for f in block.features})
    place = {name: k for k, name in enumerate(names)}
    longest = max(map(len, chains))
    seen = np.zeros((len(chains), longest, len(names)))
    truth = np.zeros((len(chains), longest), dtype=int)
    real = np.zeros((len(chains), longest), dtype=bool)
    for i, blocks in enumerate(chains):
        for t, block in enumerate(blocks):
            seen[i, t, [place[f] for f in block.features]] = 1
            truth[i, t], real[i, t] = block.main, True
    flat = seen.reshape(-1, len(names))
    both = real[:, 1:]
    moved = np.array([[np.sum((truth[:, :-1] == a) & (truth[:, 1:] == b) & both) for b in (0, 1)] for a in (0, 1)])
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    memory = np.zeros(len(names) + 4)
    for _ in range(STEPS):
        scores = np.stack([np.zeros(real.shape), (flat @ weights).reshape(real.shape)], axis=2) * real[..., None]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
            back = longest - 1 - t
            step = np.logaddexp.reduce(moves + (scores[:, back + 1] + backward[:, back + 1])[:, None, :], axis=2)
            backward[:, back] = np.where(real[:, back + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        pairs = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pairs, 0)) * both[..., None, None]).sum(axis=(0, 1))
        slope = np.concatenate([(truth - main).ravel() @ flat, (moved - expected).ravel()]) / len(chains)
        slope -= SHRINKAGE * np.concatenate([weights, moves.ravel()])
        memory += slope**2
        change = STEP_SIZE * slope / np.sqrt(memory + 1e-9)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return PageModel(dict(zip(names, weights.tolist(), strict=True)), tuple(map(tuple, moves.tolist())))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on the library's own labelled pages."""
    return train_page_model(labelled_pages())


def main_text(html: str, model: PageModel) -> str:
    """The page's main blocks, one a line, white space inside a block as single spaces."""
    blocks = page_blocks(html, model.features)
    return "\n".join(block.text for block, main in zip(blocks, model.label(blocks), strict=True) if main)


def page_text(html: Column, model: PageModel) -> Column:
    """Main text of each page; empty if it has none or the page is null."""

    def make() -> Callable[[str], str]:
        return lambda page: main_text(page, model)

    return per_text(make, "string", pa.string())(html)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    pages = read_texts(spark, base, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", page_text(F.col("html"), default_model()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
