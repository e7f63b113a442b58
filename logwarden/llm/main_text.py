"""Main text of web pages by site style trees.

The pages of a host are laid over each other: elements with the same path of tags and classes form
one node of the host's style tree. A node whose content and presentation hardly differ from page to
page is part of the site's frame, not of an article, and neither is a text that most pages repeat in
the same node. Both are cut from every page, inside article elements too, where it takes more
repetition. Beside articles, a node must also keep bringing new words: menus and adverts that differ
from page to page draw on a small stock of them, which shows once a site has enough pages. On smaller
sites a page's own words help: what it declares as frame, by tags like ``nav`` or by telling class names,
is left out. It stays only if the page's article lies in it, or, on a page without an article element,
most of the text.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import corpus_table, join_small
from logwarden.llm.url_parts import url_host
from logwarden.session import ensure_checkpoint_dir

#: Hosts with fewer pages have too little to compare.
MIN_PAGES = 8
#: Nodes of at most this importance, from 0 to 1, are cut.
MAX_FRAME_IMPORTANCE = 0.3
#: From this many pages on, a node beside articles is cut if its words are of at most this importance.
MIN_WORD_PAGES = 100
MAX_WORD_IMPORTANCE = 0.85
#: How much an inner node's importance rests on its children rather than on its own presentation.
CHILD_WEIGHT = 0.9
#: How far standing in an article element raises a node's importance towards 1.
ARTICLE_LIFT = 0.2

# Elements whose content isn't running text.
DROPPED = set("script style noscript template svg math iframe object canvas audio video "
              "button select option input textarea head title".split())
# Elements that declare a part of the frame.
FRAME_TAGS = set("nav footer aside form label fieldset dialog menu".split())
# Words in class names, ids and roles that mark menus, notices, adverts, reader comments and the like.
DROPPED_WORDS = set("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav "
                    "navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr "
                    "notice notification alert popup modal overlay newsletter subscribe subscription signup login share "
                    "sharing social related recommended recommendations comment comments disqus respond replies widget "
                    "toolbar pagination pager tags copyright disclaimer complementary contentinfo search".split())
# Words that say nothing about a part's role. A name counts only if all its other words are listed above.
PLAIN_WORDS = set("area bar block body bottom box btn button container content entry global group holder inner item "
                  "items left links list main outer page panel post posts primary right secondary section site slot "
                  "text top unit wrap wrapper".split())
# Elements that are part of a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = re.compile("h[1-6]$")
# An opening tag of these ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    path: str
    dropped: bool
    article: bool = False      # in an article element
    declared: tuple = ()       # numbers of the elements around it that the page declares as frame
    outside: tuple = ()        # those of them around its article element


@dataclass
class Block:
    path: str
    article: bool
    heading: bool
    declared: tuple
    outside: tuple
    text: list = field(default_factory=list)

    def key(self) -> str:
        """The block's text in its node of the style tree."""
        return f"{self.path}#{xxhash.xxh3_64_intdigest(self.text):x}"


def _declares_frame(tag: str, names: dict[str, str], in_article: bool) -> bool:
    if tag in FRAME_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or HEADINGS.match(tag):
        return False
    for kind, value in names.items():
        if kind == "id" and in_article and tag != "div":  # made from a title
            continue
        for name in value.split():
            words = {w.lower() for w in _WORDS.findall(name)}
            if words & DROPPED_WORDS and words <= DROPPED_WORDS | PLAIN_WORDS:
                return True
    return False


def _open(tag: str, attributes: str, parent: Element, number: int) -> Element:
    names = {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(attributes)} if "=" in attributes else {}
    words = {w.lower() for k, v in names.items() if k != "id" for w in _WORDS.findall(v)}
    article = parent.article or (tag in ("article", "main") or names.get("role") == "main"
                                 or names.get("itemprop") == "articleBody")
    dropped = parent.dropped or tag in DROPPED or bool(attributes and _HIDDEN.search(attributes))
    declared = parent.declared + ((number,) if _declares_frame(tag, names, parent.article) else ())
    label = tag + "".join("." + w for w in sorted(words))
    outside = parent.outside if parent.article else declared
    return Element(tag, f"{parent.path}/{label}", dropped, article, declared, outside)


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order with the style path they stand in, without what the page declares as frame."""
    stack, blocks, current, at = [Element("", "", False)], [], None, 0

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if top.dropped or not text:
            return
        if current is None:
            current = Block(top.path, top.article, bool(HEADINGS.match(top.tag)), top.declared, top.outside)
            blocks.append(current)
        current.text.append(text)

    for token in _TOKEN.finditer(page):
        add(html.unescape(page[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "img"):
                add(" ")
            continue
        current = None
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID:
            continue
        while stack[-1].tag in CLOSES.get(tag, ()):
            stack.pop()
        element = _open(tag, token[4] or "", stack[-1], token.start())
        if not (token[4] or "").rstrip().endswith("/") or tag not in ("svg", "path"):
            stack.append(element)
    add(html.unescape(page[at:]))
    for block in blocks:
        block.text = " ".join("".join(block.text).split())
    blocks = [b for b in blocks if b.text]
    kept = _kept_parts(blocks)
    return [b for b in blocks if kept.issuperset(b.declared)]


def _kept_parts(blocks: list[Block]) -> set[int]:
    """Numbers of elements that are declared as frame but hold what the page is about.

    With article elements, these are the ones around the outermost articles: a form around the whole
    page, but not the comments below, even if each of them is an article element.
    """
    around = [b.outside for b in blocks if b.article]
    if around:
        depth = min(map(len, around))
        return {number for outside in around if len(outside) == depth for number in outside}
    sizes: dict[int, int] = {}
    for block in blocks:
        for number in block.declared:
            sizes[number] = sizes.get(number, 0) + len(block.text)
    half = sum(len(b.text) for b in blocks) / 2
    return {number for number, size in sizes.items() if size > half}


def _in_frame(block: Block, frame: frozenset[str]) -> bool:
    path = block.path
    while path:
        if path in frame:
            return True
        path = path.rpartition("/")[0]
    return block.key() in frame


def main_text(page: str, frame: frozenset[str] = frozenset()) -> str:
    """The page's main text in page order, a line per block, or all blocks if the frame covers them all.

    ``frame`` holds the style paths of branches to cut, and keys of single texts. A heading in an
    article stays if the text after it does.
    """
    blocks = page_blocks(page)
    if not frame:
        return "\n".join(b.text for b in blocks)
    kept, follows = [], False
    for block in reversed(blocks):
        stays = not _in_frame(block, frame) or block.heading and block.article and follows
        follows = stays and block.article
        if stays:
            kept.append(block.text)
    return "\n".join(kept[::-1] or [b.text for b in blocks])


def _style_nodes(frames):
    """(host, path, kind, key, article) once per page: for every path, for its texts and, beside articles, its words."""
    for frame in frames:
        rows = set()
        for place, (host, page) in enumerate(zip(frame["host"], frame["html"])):
            blocks = page_blocks(page or "")
            has_article = any(b.article for b in blocks)
            for block in blocks:
                rows.add((place, host, block.path, "path", None, block.article))
                rows.add((place, host, block.path, "text", block.key(), block.article))
                if has_article and not block.article:
                    rows.update((place, host, block.path, "word", word, False) for word in block.text.split())
        yield pd.DataFrame([r[1:] for r in rows], columns=["host", "path", "kind", "key", "article"])


def _frame_paths(nodes: pd.DataFrame) -> list[str]:
    """Branches of one host's tree whose importance is low, topmost paths only.

    ``nodes`` has, per path, the number of pages, of different texts, the summed entropy of these texts
    over the pages, the same of its words, and whether it is in an article. A leaf matters as far as its texts are bound to
    single pages, and not at all if it is beside articles and hardly brings new words. An inner node matters by its children and by how much the pages differ in which of
    them they have.
    """
    importance, pages, children = {}, {}, {}
    columns = ["path", "pages", "texts", "entropy", "words", "word_entropy", "article"]
    for path, n, texts, entropy, words, word_entropy, article in nodes[columns].itertuples(index=False):
        pages[path] = n
        own = 1 - entropy / texts / math.log(n) if n > 1 else 1.0
        if words and n >= MIN_WORD_PAGES and 1 - word_entropy / words / math.log(n) <= MAX_WORD_IMPORTANCE:
            own = 0.0
        importance[path] = own + ARTICLE_LIFT * (1 - own) * article
        while path:
            parent = path.rpartition("/")[0]
            children.setdefault(parent, set()).add(path)
            path = parent
    for path in sorted(children, key=lambda p: -p.count("/")):
        below = [importance[c] for c in children[path]]
        shares = [pages[c] for c in children[path]]
        total = sum(shares)
        spread = -sum(s / total * math.log(s / total) for s in shares) / math.log(total) if total > 1 else 1.0
        mixed = CHILD_WEIGHT * max(below) + (1 - CHILD_WEIGHT) * spread
        importance[path] = max(mixed, importance.get(path, 0))
        pages[path] = max(pages.get(path, 0), max(shares))
    low = {p for p in importance if p and importance[p] <= MAX_FRAME_IMPORTANCE and pages[p] >= MIN_PAGES}
    return sorted(p for p in low if p.rpartition("/")[0] not in low)


def _host_frame(nodes: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": nodes["host"][:1], "frame": [_frame_paths(nodes)]})


def site_frames(pages: DataFrame) -> DataFrame:
    """``(host, frame)``: the style paths and single texts to cut, for hosts of ``pages(host, html)`` that have any.

    Pages are reduced to counts per path and text before a host comes together in one task, so that
    a task's share grows with the variety of a site's templates, not with its number of pages.
    """
    nodes = pages.mapInPandas(_style_nodes, "host string, path string, kind string, key string, article boolean")
    texts = nodes.groupBy("host", "path", "kind", "key", "article").agg(F.count("*").alias("n")).checkpoint()
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    one, entropy = F.lit(1), F.log("n")
    paths = texts.groupBy("host", "path").agg(
        of("path", F.col("n")).alias("pages"), of("text", one).alias("texts"), of("text", entropy).alias("entropy"),
        of("word", one).alias("words"), of("word", entropy).alias("word_entropy"), F.max("article").alias("article"))
    branches = paths.groupBy("host").applyInPandas(_host_frame, "host string, frame array<string>")
    own = 1 - F.log("n") / F.log("pages")
    repeated = (texts.where((F.col("n") >= MIN_PAGES) & (F.col("kind") == "text"))
                .join(paths.select("host", "path", "pages"), ["host", "path"])
                .where(own + F.when(F.col("article"), ARTICLE_LIFT * (1 - own)).otherwise(0.0) <= MAX_FRAME_IMPORTANCE))
    return (branches.select("host", F.explode("frame").alias("part")).unionByName(repeated.select("host", F.col("key").alias("part")))
            .groupBy("host").agg(F.collect_list("part").alias("frame")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html, ...)``.

    Null and empty pages give an empty text. Pages without a host are cleaned on their own. Repeated
    rows are returned as often as they come; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    pages = pages.withColumn("host", url_host(F.col("url")))
    frames = site_frames(pages.where("host <> ''").select("host", "html"))

    def extract(batches):
        for batch in batches:
            texts = [main_text(page or "", frozenset(frame or ())) for page, frame in
                     zip(batch.column("html").to_pylist(), batch.column("frame").to_pylist())]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return (join_small(pages, frames, "host", "left").select("page_id", "url", "html", "frame")
            .mapInArrow(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, data_dir, "pages"))
