"""Main text of web pages, found by a recurrent network over the page's blocks.

A page is cut into blocks of text.  Each block becomes a vector of its hashed tag
path, its hashed words and a few counts; a bidirectional LSTM reads the blocks in
page order and labels each as main text or not, so a block is judged in the
context of the whole page.  The network learns from a sample of the pages whose
markup names its parts, partly with those names replaced or taken away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clubspark.llm.networks import Adam, Weights, gradients, label, new_weights
from clubspark.session import python_workers_can_import

#: Pages the network learns from, at most: those with the smallest hashes of their content.
TRAINING_PAGES = 400
PATH_SIZE, WORD_SIZE, HIDDEN = 512, 32, 16
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
#: Comments, elements whose content is not shown (none if the tag closes itself), other tags, declarations.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(script|style|noscript|noframes|template|textarea|title|svg)(?=[\s/>])(?!{_ATTRIBUTES}/>).*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements that stand within a line of text.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph or list item of the same kind.
_SIBLINGS = {k: {k} for k in ("p", "li", "option", "tr")} | {k: {"dt", "dd"} for k in ("dt", "dd")} | {k: {"td", "th"} for k in ("td", "th")}
_ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
              "nav ol p pre section table ul".split())
#: Words in tags, classes and ids by which authors name the main text and everything else.
_MAIN = set("article main content post entry story".split())
_OTHER = set("nav navigation navbar menu header masthead footer aside sidebar ad ads advert advertisement promo sponsor sponsored "
             "banner cookie cookies consent notice alert popup modal overlay form button select label fieldset login signup subscribe "
             "newsletter search share social related recommended breadcrumb breadcrumbs pagination pager comment comments reply "
             "replies respond discussion widget toolbar copyright legal disclaimer dialog iframe".split())


class Block(NamedTuple):
    """A run of text between block-level tags, the words of its open tags, and how much of it is links."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: float


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id and role."""
    named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return (tag, *re.findall(r"[a-z]+|[A-Z][a-z]*", named))


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space collapsed."""
    found: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked = 0
    last = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            path = tuple(e for e in stack if e[0] not in _INLINE)
            found.append(Block(path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > last:
            parts.append(html[last:m.start()])
            if any(e[0] == "a" for e in stack):
                linked += m.start() - last
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                del stack[at:]
            continue
        ends = _SIBLINGS.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                del stack[k:]
                break
            if stack[k][0] not in _INLINE:
                break
        # The end tag of a head may be missing; it is never open around text.
        if tag not in _VOID and tag != "head" and not m[4].endswith("/"):
            stack.append(_element(tag, m[4]))
    parts.append(html[last:])
    close()
    return found


@lru_cache(maxsize=50_000)
def _slots(path: tuple[tuple[str, ...], ...]) -> tuple[int, ...]:
    """Places in the path vector: each name, and the innermost tag once more."""
    names = {name.lower() for element in path for name in element} | ({f"in {path[-1][0]}"} if path else set())
    return tuple(sorted({xxh3_64_intdigest(n.encode()) % PATH_SIZE for n in names}))


def features(page: list[Block]) -> np.ndarray:
    """One vector for each block."""
    x = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 5), np.float32)
    slots = [_slots(b.path) for b in page]
    x[np.repeat(np.arange(len(page)), [len(s) for s in slots]), [k for s in slots for k in s]] = 1
    words = [b.text.lower().encode("utf-8", "replace").split(b" ") for b in page]
    counts = np.array([len(w) for w in words])
    places = np.fromiter((xxh3_64_intdigest(w) % WORD_SIZE for own in words for w in own), np.int64, counts.sum())
    places += np.repeat(np.arange(len(page)) * WORD_SIZE, counts)
    bag = np.bincount(places, minlength=len(page) * WORD_SIZE).reshape(len(page), WORD_SIZE)
    x[:, PATH_SIZE:-5] = bag / counts[:, None]
    x[:, -5] = np.log1p([len(b.text) for b in page]) / 8
    x[:, -4] = [b.linked for b in page]
    x[:, -3] = [b.text.endswith((".", "!", "?")) for b in page]
    x[:, -2] = ["," in b.text for b in page]
    x[:, -1] = np.log1p(counts) / 6
    return x


def named_label(block: Block) -> bool | None:
    """What the markup says about the block, or None: any name of another part wins over those of the main text."""
    names = {name.lower() for element in block.path for name in element}
    return False if names & _OTHER else True if names & _MAIN else None


def _renamed(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page as another author might have marked it up: other names for its parts, meaningless ones, or none."""
    unknown = f"part{rng.integers(10_000)}"
    main = [("main",), ("article",), ("div", "content"), ("div", "post"), ("section", "entry"), ("div",), ("div", unknown)][rng.integers(7)]
    others = sorted(_OTHER)
    swaps: dict[tuple[str, ...], tuple[str, ...]] = {}
    for element in dict.fromkeys(e for block in page for e in block.path):
        names, other = {n.lower() for n in element}, others[rng.integers(len(others))]
        if names & _OTHER:
            choices = [(other,), ("div", other), ("section", other), ("div",), ("div", f"part{rng.integers(10_000)}")]
            swaps[element] = choices[rng.integers(len(choices))]
        elif names & _MAIN:
            swaps[element] = main
    return [block._replace(path=tuple(swaps.get(e, e) for e in block.path)) for block in page]


def _with_comments(page: list[Block], labels: list[bool | None], rng: np.random.Generator) -> tuple[list[Block], list[bool | None]]:
    """The page with some of its own sentences repeated as reader comments or notices after or before the text."""
    texts = [b for b, main in zip(page, labels) if main]
    if not texts:
        return page, labels
    other = sorted(_OTHER)[rng.integers(len(_OTHER))]
    inside = texts[-1].path[:-1] if rng.random() < 0.5 else texts[-1].path[:1]
    picked = [texts[k] for k in rng.integers(len(texts), size=rng.integers(1, 4))]
    extra = [b._replace(path=(*inside, ("div", other), ("p",))) for b in picked]
    at = (max if rng.random() < 0.7 else min)(k for k, main in enumerate(labels) if main)
    at += at > 0
    return [*page[:at], *extra, *page[at:]], [*labels[:at], *[False] * len(extra), *labels[at:]]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pages side by side, as (blocks, pages, inputs), and which places hold a block."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def train(pages: list[str], epochs: int = 10, batch: int = 32, seed: int = 1) -> Weights:
    """Weights learned from the pages whose markup names the main text."""
    rng = np.random.default_rng(seed)
    examples = []
    for html in pages:
        page = blocks(html)[:300]
        labels = [named_label(b) for b in page]
        if True not in labels:
            continue
        examples.append((features(page), labels))
        for _ in range(3):
            more, own = _with_comments(page, labels, rng) if rng.random() < 0.7 else (page, labels)
            examples.append((features(_renamed(more, rng)), own))
    weights = new_weights(PATH_SIZE + WORD_SIZE + 5, HIDDEN, seed)
    steps = Adam(weights, 0.01)
    for epoch in range(epochs):
        steps.rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = sorted(rng.permutation(len(examples)), key=lambda k: len(examples[k][1]) // 8)
        groups = [order[at:at + batch] for at in range(0, len(order), batch)]
        for g in rng.permutation(len(groups)):
            chosen = [examples[k] for k in groups[g]]
            x, mask = padded([f for f, _ in chosen])
            wanted, known = np.zeros_like(mask), np.zeros_like(mask)
            for k, (_, own) in enumerate(chosen):
                wanted[:len(own), k] = [label is True for label in own]
                known[:len(own), k] = [label is not None for label in own]
            steps.update(weights, gradients(weights, x, mask, wanted, known))
    return weights


def main_texts(weights: Weights, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line ends."""
    cut = [blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(cut)) if cut[k]), key=lambda k: len(cut[k]))
    while order:
        # Few long pages or many short ones at once: about 20,000 blocks in memory.
        size = max(1, min(256, 20_000 // len(cut[order[-1]])))
        group, order = order[-size:], order[:-size]
        chances = label(weights, *padded([features(cut[k]) for k in group]))
        for place, k in enumerate(group):
            texts[k] = "\n".join(b.text for b, p in zip(cut[k], chances[:, place]) if p >= 0.5)
    return texts


def extract_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every page; null html and pages without main text give an empty text."""
    spark = pages.sparkSession
    python_workers_can_import(spark)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = pages.where("length(html) BETWEEN 200 AND 100000").select("html", F.xxhash64("html").alias("place"))
    # The places first, then their pages: every task sends its best candidates to the driver.
    places = [r["place"] for r in marked.select("place").distinct().orderBy("place").limit(training_pages).collect()]
    chosen = marked.where(F.col("place").isin(places)).groupBy("place").agg(F.first("html").alias("html"))
    sample = [r["html"] for r in chosen.orderBy("place").collect()]
    sent = spark.sparkContext.broadcast(train(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = main_texts(sent.value, part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
