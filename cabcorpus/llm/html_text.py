"""Main text of web pages: a linear-chain conditional random field over the
leaf blocks of a page.

A page is read into its leaf blocks: runs of text between the tags that start
a new block.  Each block is described by the tags, classes and ids around it
and by its text (length, links, punctuation).  The model decides for the whole
sequence of blocks at once which of them are main text, so a short paragraph
between two long ones is kept and a long notice in a footer is not.

The model is fitted on labelled pages.  :func:`labelled_pages` composes them in
many common layouts; callers with their own labelled pages can pass those.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.sources.files import read_table

# Elements whose content is never text of the page.
SKIPPED = "script|style|title|textarea|noscript|template|svg|select|iframe|object|button"
# Elements that do not start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an element of the same kind that was left open.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[/!?a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    around: frozenset[str]  # tags, and words of classes, ids and roles
    link_share: float
    labelled: bool  # stands in an element marked data-main


def leaf_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, with character references
    decoded and white space turned into single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
    parts: list[str] = []
    linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text)), stack[-1][2]))
        parts.clear()
        linked = 0

    def add_text(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if in_link:
            linked += len(piece.strip())

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            add_text(html[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        closing, tag, attributes = found[2], found[3].lower(), found[4]
        if tag == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        close_block()
        open_tags = [name for name, _, _ in stack]
        if (closing or tag in SELF_ENDING) and tag in open_tags[1:]:
            place = len(stack) - 1 - open_tags[::-1].index(tag)
            # A new list item does not end the item that holds its list.
            if closing or not any(name in ("ul", "ol", "dl", "table") for name in open_tags[place + 1:]):
                del stack[place:]
        if not closing and tag not in VOID:
            words = {"tag " + tag}
            for names in _NAMES.findall(attributes) if attributes else ():
                words.update(w.lower() for w in _NAME_WORD.findall("".join(names)))
            stack.append((tag, stack[-1][1] | words, stack[-1][2] or "data-main" in attributes))
    add_text(html[at:])
    close_block()
    return blocks


TEXT_FEATURES = ["always", "length", "short", "long", "links", "mostly links", "sentence", "sentences", "sign",
                 "first", "paragraph"]


def text_features(block: Block, position: int) -> list[float]:
    text, n = block.text, len(block.text)
    return [1.0, np.log1p(n) / 5, n < 25, n > 120, block.link_share, block.link_share > 0.5, text[-1] in ".!?:…\"'",
            min(3, text.count(". ")) / 3, text[0] in "©®" or "©" in text[:20], position == 0, "tag p" in block.around]


@dataclass
class BlockModel:
    """Weights of the two labels: 0 other, 1 main text."""

    words: dict[str, int]
    emission: np.ndarray  # a row for each text feature, then for each known word around a block
    transition: np.ndarray

    def emissions(self, blocks: list[Block]) -> np.ndarray:
        known, width = self.words, len(TEXT_FEATURES)
        sums: dict[frozenset[str], np.ndarray] = {}
        for around in {b.around for b in blocks}:
            sums[around] = self.emission[[width + known[w] for w in around if w in known]].sum(axis=0)
        own = np.array([text_features(b, i) for i, b in enumerate(blocks)]) @ self.emission[:width]
        return own + np.array([sums[b.around] for b in blocks])

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        back, (best0, best1) = [], (0.0, 0.0)
        for i, (e0, e1) in enumerate(self.emissions(blocks).tolist()):
            if i:
                from0, from1 = (best0 + stay0, best0 + to1), (best1 + to0, best1 + stay1)
                back.append((from1[0] > from0[0], from1[1] > from0[1]))
                best0, best1 = max(from0[0], from1[0]), max(from0[1], from1[1])
            best0, best1 = best0 + e0, best1 + e1
        labels = [best1 > best0]
        for came_from in reversed(back):
            labels.append(came_from[labels[-1]])
        return labels[::-1]


def fit_block_model(pages: Iterable[str], steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> BlockModel:
    """Fit to labelled pages, in which ``data-main`` marks the elements that
    hold main text, by gradient steps on the exact sequence likelihood."""
    sequences = [s for s in map(leaf_blocks, pages) if s]
    words = {w: i for i, w in enumerate(sorted({w for s in sequences for b in s for w in b.around}))}
    n, longest, width = len(sequences), max(map(len, sequences)), len(TEXT_FEATURES) + len(words)
    x, y, there = np.zeros((n, longest, width)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for s, blocks in enumerate(sequences):
        for i, block in enumerate(blocks):
            x[s, i, :len(TEXT_FEATURES)] = text_features(block, i)
            x[s, i, [len(TEXT_FEATURES) + words[w] for w in block.around]] = 1
            y[s, i], there[s, i] = block.labelled, True
    truth = np.eye(2)[y] * there[:, :, None]
    pairs = np.einsum("sia,sib->ab", truth[:, :-1], truth[:, 1:])
    emission, transition = np.zeros((width, 2)), np.zeros((2, 2))
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        e = x @ emission
        forward, backward = np.zeros_like(e), np.zeros_like(e)
        forward[:, 0] = e[:, 0]
        for i in range(1, longest):
            forward[:, i] = np.where(there[:, i, None], np.logaddexp.reduce(forward[:, i - 1, :, None] + transition, axis=1)
                                     + e[:, i], forward[:, i - 1])
        for i in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(transition + (e[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
            backward[:, i] = np.where(there[:, i + 1, None], onward, 0.0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        label_share = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
        pair_share = np.exp(forward[:, :-1, :, None] + transition + (e + backward)[:, 1:, None, :]
                            - total[:, None, None, None]) * there[:, 1:, None, None]
        for k, (weights, gradient) in enumerate((
                (emission, np.einsum("sif,sia->fa", x, label_share - truth) / n + penalty * emission),
                (transition, (pair_share.sum(axis=(0, 1)) - pairs) / n + penalty * transition))):
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * gradient, 0.99 * square[k] + 0.01 * gradient ** 2
            weights -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return BlockModel(words, emission, transition)


# Names that pages give to their parts.
MAIN_NAMES = "content article post entry story main body text".split()
OTHER_PARTS = {
    "header": "header masthead top banner logo branding", "nav": "nav menu navigation navbar breadcrumb breadcrumbs toc",
    "aside": "sidebar aside related widget recommended trending popular more", "footer": "footer bottom copyright legal",
    "div ad": "ad ads advert advertisement sponsor sponsored promo banner",
    "div notice": "cookie cookies consent notice alert gdpr popup modal", "form": "form search subscribe newsletter signup login",
    "section comments": "comment comments discussion replies responses respond disqus", "div share": "share social tags meta byline",
}


def labelled_pages(n: int = 400, seed: int = 7) -> list[str]:
    """Invented pages in common layouts, with ``data-main`` on the main text.

    The words are noise: the model looks at lengths, signs, links and the names
    around a block, never at which words a text uses.
    """
    random = Random(seed)

    def sentence(low: int, high: int) -> str:
        return " ".join("x" * random.randint(2, 9) for _ in range(random.randint(low, high))).capitalize()

    def prose(most: int) -> str:
        return " ".join(sentence(4, 22) + "." for _ in range(random.randint(1, most)))

    def links(most: int) -> str:
        return "<ul>" + "".join(f"<li><a href='#'>{sentence(1, 5)}</a></li>" for _ in range(random.randint(2, most))) + "</ul>"

    def other(kind: str) -> str:
        tag = kind.split()[0]
        name = random.choice(OTHER_PARTS[kind].split())
        named = "" if tag != "div" and random.random() < 0.4 else f" {random.choice(['class', 'id'])}='{name}'"
        tag = "div" if named and random.random() < 0.4 else tag
        inside = {"nav": lambda: links(8), "aside": lambda: f"<h3>{sentence(1, 3)}</h3>" + random.choice([links(5), f"<p>{prose(2)}</p>"]),
                  "section comments": lambda: "".join(f"<div><p>{prose(3)}</p></div>" for _ in range(random.randint(1, 5))),
                  "footer": lambda: random.choice(["&copy; ", ""]) + random.choice([prose(2), links(4)]),
                  "form": lambda: f"<label>{sentence(1, 4)}</label><input><p>{prose(1)}</p>"}
        return f"<{tag}{named}>{inside.get(kind, lambda: random.choice([prose(2), sentence(1, 6), f'<p>{prose(2)}</p>']))()}</{tag}>"

    def article(plain: bool) -> str:
        parts = [f"<h1 data-main>{sentence(3, 12)}</h1>"] if random.random() < (0.3 if plain else 0.8) else []
        for _ in range(random.randint(1, 3 if plain else 10)):
            parts.append(random.choice([
                f"<p data-main>{prose(6)}</p>", f"<p data-main>{prose(6)}</p>", f"<p data-main>{sentence(1, 4)}.</p>",
                f"<p data-main>{prose(3)}</p>", f"<h2 data-main>{sentence(1, 6)}</h2>", f"<blockquote data-main>{prose(2)}</blockquote>",
                f"<ul data-main><li>{sentence(2, 9)}</li><li>{sentence(2, 9)}</li></ul>", f"<div data-main>{prose(3)}</div>"]))
            if random.random() < (0.2 if plain else 0.08):
                parts.append(other(random.choice(["div ad", "div share", "form", "aside"])))
        if random.random() < 0.25:
            parts.append(other("section comments"))
        if plain and random.random() < 0.4:
            return "".join(parts)
        tag = random.choice(["article", "article", "main", "div", "section"])
        named = random.random() < (0.3 if plain or tag not in ("div", "section") else 1)
        name = f" class='{random.choice(MAIN_NAMES)}'" if named else ""
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    pages = []
    for _ in range(n):
        plain = random.random() < 0.4  # little more than the text itself
        share = 0.1 if plain else 0.5
        before = [other(k) for k in ("div notice", "header", "nav", "div ad", "form") if random.random() < share]
        after = [other(k) for k in ("form", "section comments", "aside", "div ad", "footer", "div notice") if random.random() < 2 * share / (2 - plain)]
        main = article(plain) if random.random() < 0.97 else ""
        pages.append("<html><body>" + "".join([*before, main, *after]) + "</body></html>")
    return pages


def main_text(html: str, model: BlockModel) -> str:
    """The main text of a page: its blocks joined by line breaks."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, model.main_blocks(blocks)) if main)


def extract_main_text(pages: DataFrame, model: BlockModel, html_col: str = "html") -> DataFrame:
    """Replace the page source by ``text``, its main text, and ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text.
    All other columns stay, but for those called ``text`` or ``n_chars``, which the
    new ones replace.
    """
    pages = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c == html_col or c not in ("text", "n_chars")])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(html_col)
            texts = [main_text(h or "", model) for h in batch.column(at).to_pylist()]
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*(batch.schema.names[i] for i in kept), "text", "n_chars"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != html_col]
    return pages.mapInArrow(extract, ", ".join([*kept, "text string", "n_chars bigint"]))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_model(labelled_pages()))
