"""Main text of web pages, found by a recurrent block labeller.

A page is cut into blocks of text. A bidirectional LSTM reads them in order, each as a
vector of its hashed tag path and one of its hashed words, so every block is judged in
the context of the whole page. The blocks taken for the article make up the text.

The labeller learns from a bounded sample of the pages themselves: where a page marks its
article by an element, blocks inside are text and the others aren't. Half of the examples
lay the same blocks out anew, with the class names and elements that other sites use for
articles and for what surrounds them, so that pages without such marks are understood too.
If no page has a mark, all examples are of this kind, with long blocks as articles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.labeller import Labeller
from tallyspark.llm.markup import Block, page_blocks, whole_path
from tallyspark.llm.words import slices, split_words

#: Pages to learn from, about so many; blocks taken of each, and characters of a block.
SAMPLE, CROP, CROP_CHARS = 600, 48, 1000
#: Size of the hashed vectors of a path and of a block's words.
SLOTS = 256
STEPS, BATCH = 300, 24
#: Blocks turned into vectors at a time, and cells of sequences side by side.
_TOGETHER, _CELLS = 1 << 13, 1 << 16

ARTICLE = {"article", "main"}
#: Elements, and words of class names, that mark anything but the article.
AROUND = set("""nav footer aside form header .ad .ads .advert .advertisement .banner .breadcrumb .breadcrumbs .comment
    .comments .consent .cookie .footer .header .menu .nav .navigation .newsletter .notice .promo .related .share .sidebar
    .social .sponsored .widget""".split())
#: Other layouts: where articles stand, elements that carry a class name, and class names of
#: what stands before, after and inside an article without being part of it.
ARTICLE_PATHS = ["article", "main", "main article", "div .content", "div .main .content", "div .article .body",
                 "div .post .content", "div .entry .content", "div .post", "div .story", "section .article", "div .text",
                 "div .page div .content", "div .wrapper div .article", "table tr td .content", "div .container main div .body", ""]
HOLDERS = ["div", "div", "div", "section", "aside", "ul li", "ol li", "div ul li", "div div", "table tr td"]
BEFORE = ["nav ul li", "nav", "header", "header nav ul li", "aside", "form .search", ".menu", ".header", ".nav", ".navigation", ".topbar",
          ".breadcrumbs", ".cookie .notice", ".consent", ".notice", ".banner", ".ad", ".ads", ".advert", ".promo", ".sidebar", ".login"]
AFTER = ["footer", "footer ul li", "aside", "form", "article .comment", ".comments", ".comments .comment", ".comment .list", ".thread",
         ".replies", ".related", ".sidebar", ".widget", ".newsletter", ".share", ".social", ".ad", ".ads", ".advert", ".sponsored", ".author .bio",
         ".copyright", ".tags", ".pagination", ".cookie .notice", ".footer"]
INSIDE = ["aside", "footer", "nav ul li", "form .newsletter", ".ad", ".ads", ".advert", ".sponsored", ".share", ".related", ".comments",
          ".comments .comment", ".promo", ".toc"]


def vectors(paths: list[str], texts: list[str]) -> np.ndarray:
    """Hashed words of each path, then of each text, each side a vector of length 1."""
    out = np.zeros((len(paths), 2 * SLOTS), np.float32)
    for side, column in enumerate((paths, texts)):
        words = split_words(pa.array(column, pa.string()), lower=True)
        size = np.diff(words.first)
        slot = np.repeat(np.arange(len(size)), size) * SLOTS + (words.hashes % np.uint64(SLOTS)).astype(np.int64)
        count = np.bincount(slot, minlength=len(size) * SLOTS).reshape(-1, SLOTS)
        out[:, side * SLOTS:][:, :SLOTS] = count / np.maximum(np.sqrt((count * count).sum(1)), 1)[:, None]
    return out


def marked(blocks: list[Block]) -> list[int] | None:
    """Which blocks lie in the element that marks the article; None if the page has none."""
    def inside(path: list[str]) -> int:
        # The nearest mark counts; the headline often stands in a header of the article.
        names = set(path)
        if not names & ARTICLE:
            return 0
        last = max(i for i, name in enumerate(path) if name in ARTICLE)
        return int(not (set(path[last:]) & (AROUND - {"header"})))

    labels = [inside(block.path.split()) for block in blocks]
    return labels if any(labels) else None


def _laid_out_anew(draw: np.random.Generator, article: list[str], around: list[str], others: list[str]) -> tuple[list[str], list[str], list[int]]:
    """An article's blocks in another layout: paths, texts and labels."""
    pick = lambda some: some[draw.integers(len(some))]
    rows = []

    def add(path: str, text: str, label: int, element: str = "") -> None:
        linked = not label and path.endswith("li") and draw.random() < 0.8
        rows.append((whole_path(["body", *path.split(), *element.split()], text, linked), text, label))

    def surround(paths: list[str], most: int, within: str = "") -> None:
        for _ in range(draw.integers(0, most + 1)):
            path = pick(paths)
            path = f"{pick(HOLDERS)} {path}" if path[0] == "." else path
            path += pick(["", "", " ul li", " div"])
            # Comments and teasers read like articles, menus are short.
            long = not path.endswith("li") and draw.random() < 0.5
            for _ in range(draw.integers(1, 7 if path.endswith("li") else 4)):
                text = pick(others if long else around)
                add(f"{within} {path}", " ".join(text.split()[:draw.integers(1, 4)]) if path.endswith("li") else text, 0,
                    "p" if long and draw.random() < 0.5 else "")

    surround(BEFORE, 4)
    place = pick(ARTICLE_PATHS)
    for i, text in enumerate(article):
        if i and draw.random() < 0.04:
            surround(INSIDE, 1, place)
        element = "h1" if i == 0 and draw.random() < 0.7 else pick(["p"] * 12 + ["h2", "h3", "blockquote", "ul li", "pre", "figcaption", ""])
        add(f"{place} header" if element == "h1" and draw.random() < 0.2 else place, text, 1, element)
    if draw.random() < 0.3:
        surround(INSIDE, 2, place)
    surround(AFTER, 5)
    return tuple(map(list, zip(*rows, strict=True)))


def _examples(pages: list[tuple[list[str], list[str], list[int], bool]], seed: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches for training: sequences side by side with their mask and labels.

    A page has its blocks' paths, texts and labels, and whether it marks its article.
    """
    draw = np.random.default_rng(seed)
    texts = [[[t for t, x in zip(texts, labels, strict=True) if x == side] for _, texts, labels, _ in pages] for side in (0, 1)]
    around, others = ([t for some in side for t in some] or ["."] for side in texts)
    articles, known = [some for some in texts[1] if some] or [["."]], [page[:3] for page in pages if page[3]]
    for _ in range(STEPS):
        chosen = []
        for i in range(BATCH):
            if i % 2 or not known:
                article = articles[draw.integers(len(articles))]
                paths, words, labels = _laid_out_anew(draw, article[:draw.integers(1, len(article) + 1)], around, others)
            else:
                paths, words, labels = known[draw.integers(len(known))]
            at = draw.integers(0, max(len(paths) - CROP, 0) + 1)
            chosen.append([x[at:at + CROP] for x in (paths, words, labels)])
        size = np.array([len(x[2]) for x in chosen])
        row, step = np.repeat(np.arange(BATCH), size), np.concatenate([np.arange(n) for n in size])
        paths, words, own = ([x for some in chosen for x in some[i]] for i in range(3))
        items, labels = np.zeros((size.max(), BATCH, 2 * SLOTS), np.float32), np.zeros((size.max(), BATCH))
        items[step, row], labels[step, row] = vectors(paths, words), own
        yield items, (np.arange(size.max())[:, None] < size)[:, :, None].astype(np.float32), labels


def learn_articles(pages: DataFrame, sample: int = SAMPLE) -> Labeller | None:
    """Learn from about ``sample`` pages; None if they hold no text."""
    def cut(batches):
        for batch in slices(batches, "html"):
            rows = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                labels = marked(blocks)
                own = labels or [int(" long" in b.path) for b in blocks]
                rows.append(([b.path for b in blocks][:4 * CROP], [b.text[:CROP_CHARS] for b in blocks][:4 * CROP], own[:4 * CROP], labels is not None))
            types = (pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=["paths", "texts", "labels", "known"])

    whole = pages.where("html IS NOT NULL")
    share = min(1.0, sample / max(whole.count(), 1))
    chosen = whole.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * sample)
    found = chosen.select("html").mapInArrow(
        cut, "paths array<string>, texts array<string>, labels array<int>, known boolean").where("size(paths) > 0").collect()
    if not found:
        return None
    # The order of rows from different tasks may vary; training must not.
    examples = sorted((list(r["paths"]), list(r["texts"]), list(r["labels"]), r["known"]) for r in found)
    labeller = Labeller(2 * SLOTS)
    labeller.train(_examples(examples))
    return labeller


def _kept(labeller: Labeller, pages: list[list[Block]]) -> list[np.ndarray]:
    """Which blocks of each page belong to its article."""
    sizes = np.array([len(blocks) for blocks in pages], np.int64)
    flat = [block for blocks in pages for block in blocks]
    if not flat:
        return [np.zeros(0, bool)] * len(pages)
    given = np.concatenate([labeller.inputs(vectors(*map(list, zip(*flat[at:at + _TOGETHER], strict=True))))
                            for at in range(0, len(flat), _TOGETHER)])
    starts, out, done = np.cumsum(sizes) - sizes, [np.zeros(0, bool)] * len(pages), 0
    order = np.flatnonzero(sizes)[np.argsort(-sizes[sizes > 0], kind="stable")]
    while done < len(order):
        longest = sizes[order[done]]
        some = order[done:done + max(1, _CELLS // int(longest))]
        some = some[2 * sizes[some] >= min(longest, 64)]
        done += len(some)
        held = np.arange(longest)[:, None] < sizes[some]
        rows = np.where(held, starts[some] + np.arange(longest)[:, None], 0)
        chance = labeller.chances(given[rows] * held[:, :, None], held[:, :, None].astype(np.float32))
        for i, page in enumerate(some.tolist()):
            out[page] = chance[:sizes[page], i] >= 0.5
    return out


def with_article(pages: DataFrame, labeller: Labeller | None) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the blocks of the article joined by an empty line.

    A page that is NULL or empty, or has no article, gives an empty text. Each row is judged by its own page alone.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches):
        for batch in slices(batches, "html"):
            cut = [page_blocks(html or "") if shared.value else [] for html in batch.column("html").to_pylist()]
            kept = _kept(shared.value, cut)
            texts = ["\n\n".join(block.text for block, keep in zip(blocks, keeps.tolist(), strict=True) if keep)
                     for blocks, keeps in zip(cut, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    some = pages.select("page_id", "url", "html")
    return some.mapInArrow(extract, some.withColumnRenamed("html", "text").schema)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in code points."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return with_article(pages, learn_articles(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
