"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks: stretches of text within one block element. The
field weighs each block's ancestors and text together with the label of the block
before, is trained on labelled pages, and finds the likeliest labels by Viterbi.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.sample_layouts import labelled_page

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr "
    # Formulas stand within the text around them.
    "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("audio canvas head iframe noscript object option script select style svg template textarea title video".split())
#: Elements that may stand in a head; any other one, or text, ends it.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements that an opening tag of the same group ends, if no container stands between.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
#: A class name without a number at its end.
_NAME = re.compile(r"([^\s\d]\S*?)[-_\d]*(?=\s|$)")


class BlockParser(HTMLParser):
    """Collects ``(text, link characters, ancestors)`` of each leaf block with any text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[tuple[str, str], ...]]] = []
        #: Tag, class names, and whether the element hides what it holds.
        self.open: list[tuple[str, str, bool]] = []
        self.text: list[str] = []
        self.linked = self.in_link = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, tuple((tag, names) for tag, names, _ in self.open)))
        self.text.clear()
        self.linked = self.in_link = 0

    def end_head(self) -> None:
        """Close a head whose end tag was left out, if nothing within it is open."""
        while self.open and self.open[-1][0] == "head":
            self.open.pop()
            self.hidden -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "body" and any(t == "head" for t, *_ in self.open):
            self.open.clear()
            self.hidden = 0
        if self.hidden:
            if tag not in VOID:
                self.open.append((tag, "", tag in HIDDEN))
                self.hidden += tag in HIDDEN
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag == "body":
            self.open.clear()
        if tag in VOID:
            return
        ends = CLOSES.get(tag, {"p"})
        while self.open and self.open[-1][0] in ends:
            self.open.pop()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hides = tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        self.open.append((tag, names.lower(), hides))
        self.hidden += hides

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in INLINE or not any(t == tag for t, *_ in self.open):
            return
        self.end_block()
        while self.open:
            if self.open.pop()[0] == tag:
                break
        self.hidden = sum(hides for *_, hides in self.open)

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[tuple[str, int, tuple[tuple[str, str], ...]]]:
    """The text blocks of a page in order."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def features(block: tuple[str, int, tuple[tuple[str, str], ...]]) -> list[str]:
    """Names of what holds for a block: tags and class names above it, and traits of its text."""
    text, linked, above = block
    found = {f"tag {tag}" for tag, _ in above} | {f"name {n}" for _, names in above for n in _NAME.findall(names.replace("_", "-"))}
    found |= {"always", f"own {above[-1][0] if above else ''}", f"words {min(text.count(' ') + 1, 64).bit_length()}"}
    found.add(f"links {min(3, 4 * linked // max(len(text), 1))}")
    found.add(f"end {text[-1] in '.!?:;”»'}")
    if "©" in text or "copyright" in text.lower():
        found.add("copyright")
    return sorted(found)


class MainTextField:
    """Weights of the field: one column for main text against other text, and four for neighbours."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights.tolist(), steps

    def decode(self, blocks: list) -> list[bool]:
        """Likeliest labels of a page's blocks (Viterbi)."""
        back, best = [], (0.0, 0.0)
        (aa, ab), (ba, bb) = self.steps.tolist()
        for i, block in enumerate(blocks):
            own = sum(self.weights[self.names[f]] for f in features(block) if f in self.names)
            if i:
                back.append((best[1] + ba > best[0] + aa, best[1] + bb > best[0] + ab))
                best = max(best[0] + aa, best[1] + ba), max(best[0] + ab, best[1] + bb) + own
            else:
                best = 0.0, own
        label, out = best[1] > best[0], []
        for choice in [*reversed(back), None] if blocks else []:
            out.append(bool(label))
            label = choice[label] if choice else label
        return out[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return "\n".join(b[0] for b, main in zip(blocks, self.decode(blocks), strict=True) if main)


def train_field(pages: list[tuple[str, list[bool]]], rounds: int = 150, ridge: float = 1e-3) -> MainTextField:
    """Fit the field by gradient ascent on the likelihood of labelled pages.

    ``pages`` has the HTML and one label per leaf block. All pages are run through the
    forward and backward sums together, side by side.
    """
    chains = [[features(b) for b in leaf_blocks(html)] for html, _ in pages]
    for chain, (_, labels) in zip(chains, pages, strict=True):
        if len(chain) != len(labels):
            raise ValueError(f"a page has {len(chain)} text blocks and {len(labels)} labels")
    names = {f: i for i, f in enumerate(sorted({f for c in chains for fs in c for f in fs}))}
    count, longest = len(chains), max(map(len, chains))
    x, y, there = np.zeros((count, longest, len(names))), np.zeros((count, longest), int), np.zeros((count, longest))
    for i, (chain, (_, labels)) in enumerate(zip(chains, pages, strict=True)):
        there[i, : len(chain)], y[i, : len(chain)] = 1, labels
        for t, found in enumerate(chain):
            x[i, t, [names[f] for f in found]] = 1
    flat = x.reshape(-1, len(names))
    pairs = there[:, 1:]
    true_steps = np.array([[(pairs * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    sum_w, sum_steps = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        own = np.exp(np.clip((flat @ w).reshape(count, longest), -30, 30))
        emit = np.stack([np.ones_like(own), own], axis=2)
        emit[there == 0] = 1
        move = np.exp(steps)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t in range(longest):
            now = emit[:, t] * (ahead[:, t - 1] @ move if t else 1)
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            now = (emit[:, t + 1] * behind[:, t + 1]) @ move.T
            behind[:, t] = np.where(there[:, t + 1, None] == 1, now / now.sum(axis=1, keepdims=True), 1)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        joint = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slope = flat.T @ ((y - chance[:, :, 1]) * there).ravel() / count - ridge * w
        step_slope = (true_steps - (joint * pairs[:, :, None, None]).sum(axis=(0, 1))) / count - ridge * steps
        sum_w, sum_steps = sum_w + slope**2, sum_steps + step_slope**2
        w, steps = w + 0.5 * slope / np.sqrt(sum_w), steps + 0.5 * step_slope / np.sqrt(sum_steps)
    return MainTextField(names, w, steps)


def default_field(pages: int = 500, seed: int = 7) -> MainTextField:
    """A field trained on ``pages`` pages of common layouts."""
    rng = random.Random(seed)
    return train_field([labelled_page(rng) for _ in range(pages)])


def main_texts(pages: DataFrame, field: MainTextField, id_column: str, html_column: str) -> DataFrame:
    """``(id, text)`` of every row: its main blocks, joined by line feeds.

    Character references are decoded and white space within a block becomes one space.
    Null pages and pages without main text give an empty text; broken markup is read as far
    as it goes; repeated rows each get a row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field)
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(h.as_py()) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string")
