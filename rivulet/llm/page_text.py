"""Main text of web pages, without what a site repeats on its pages.

Elements are hashed from the leaves up and the hashes are counted per host.
What recurs on many pages of a host is its template and is deleted. Menus,
adverts and other furniture are hashed by their shape, because their wording
changes from page to page; other containers are hashed with their text. Names of
elements and classes identify furniture on hosts with few pages.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: A subtree is template from so many pages on, and from this share of its host's pages.
MIN_PAGES, MIN_SHARE = 5, 0.1
#: Hosts whose template lists may be sent to every executor; more are joined by shuffling.
BROADCAST_HOSTS = 50_000

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
                    re.S | re.I)
#: Quotes count in pairs within bounds, so that stray ones cost no search through the rest of the page.
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]{0,5000}+"|'[^']{0,5000}+'){0,400}+|[^>]*)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
SPACES = frozenset(["br", "td", "th", "option", "img"])
#: Elements that can be template when they hold the same text again.
CONTAINERS = frozenset("center details div dl fieldset figure menu ol section table ul".split())
FURNITURE = frozenset("aside button dialog footer form head input label menu nav select textarea title".split())
#: Words that mark furniture when a class, id or role of a container consists of them, alone or with plain words.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related
    replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
PLAIN_NAMES = frozenset("""area bar block bottom box button buttons col column container form global group inner item items left list main
    outer page panel post posts right row section site slot top unit wrap wrapper""".split())
HEADER_NAMES = frozenset(["header", "masthead"])
#: Elements that names can mark; headings, paragraphs and parts of sentences are never judged by their names.
NAMED = CONTAINERS | frozenset("article aside footer header main nav".split())


def _marked(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the names is made of ``marks`` and plain words only: ``site-footer`` is, ``has-sidebar`` is not."""
    for name in names.split():
        words = set(re.split(r"[\W_]+", name)) - {""}
        if words & marks and words <= marks | PLAIN_NAMES | FURNITURE_NAMES:
            return True
    return False


class Page:
    """Text blocks of a page and the hashed subtrees that span them."""

    def __init__(self, source: str, by_name: bool = True):
        self.by_name = by_name
        self.blocks: list[tuple[str, int]] = []  # text, depth in main content: 2 article, 1 main, 0 outside
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, first block, end block, furniture
        self._text: list[str] = []
        # Behind the last closing bracket no tag can end.
        end = source.rfind(">") + 1
        self._read(HIDDEN.sub("", source[:end] + source[end:].replace("<", "&lt;")))
        if by_name and not self.blocks:  # the names were misleading if they leave nothing
            self.__init__(source, by_name=False)

    def _end_block(self, level: int) -> None:
        if self._text:
            text = "".join(self._text)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((text, level))
            self._text.clear()

    def _read(self, source: str) -> None:
        # An open element: tag, names, first block, hashed parts, level of its content, level outside it, furniture.
        stack: list[tuple] = [("", "", 0, [], 0, 0, False)]
        opened: dict[str, int] = {}

        def close() -> None:
            tag, names, first, parts, level, outside, furniture = stack.pop()
            opened[tag] -= 1
            if tag in BLOCKS or furniture:
                self._end_block(level)
            digest = xxhash.xxh64_intdigest(f"{tag} {names}|{'|'.join(parts)}".encode("utf-8", "surrogatepass"))
            own_furniture = furniture and not stack[-1][6]
            if own_furniture or (tag in CONTAINERS and not furniture and len(self.blocks) > first):
                self.subtrees.append((digest - (digest >> 63 << 64), first, len(self.blocks), own_furniture))
            inner = str(digest)
            if not (furniture and stack[-1][3] and stack[-1][3][-1] == inner):  # equal neighbours count once in a shape
                stack[-1][3].append(inner)

        at = 0
        for match in TAG.finditer(source):
            if match.start() > at:
                self._add(source[at:match.start()], stack[-1])
            at = match.end()
            end, tag, attributes = match.groups()
            tag = tag.lower()
            level, furniture = stack[-1][4], stack[-1][6]
            if end:
                if opened.get(tag):
                    while stack[-1][0] != tag:
                        close()
                    close()
                elif tag in BLOCKS:
                    self._end_block(level)
                continue
            if tag in SPACES:
                self._text.append(" ")
            if tag in VOID:
                if tag == "hr":
                    self._end_block(level)
                continue
            if tag == "body":
                while opened.get("head"):
                    close()
                level, furniture = stack[-1][4], stack[-1][6]
            names = " ".join("".join(n) for n in NAMES.findall(attributes)).lower() if attributes else ""
            named = self.by_name and tag in NAMED and names
            if not furniture:
                furniture = tag in FURNITURE or bool(named and _marked(names, FURNITURE_NAMES)) or (
                    level == 0 and (tag == "header" or bool(named and _marked(names, HEADER_NAMES))))
            if tag in BLOCKS or furniture != stack[-1][6]:
                self._end_block(level)
            inside = level if furniture else max(level, 2 if tag == "article" else 1 if tag == "main" or "main" in names.split() and "role" in attributes else 0)
            stack.append((tag, names, len(self.blocks), [], inside, level, furniture))
            opened[tag] = opened.get(tag, 0) + 1
        if at < len(source):
            self._add(source[at:], stack[-1])
        while len(stack) > 1:
            close()
        self._end_block(0)

    def _add(self, text: str, element: tuple) -> None:
        if element[6]:
            return
        self._text.append(text)
        element[3].append(text.strip())

    def main_text(self, template: set[int]) -> str:
        """Blocks joined by an empty line, without template subtrees and what lies outside the article."""
        dropped = [False] * len(self.blocks)
        for digest, first, end, _ in self.subtrees:
            if digest in template:
                dropped[first:end] = [True] * (end - first)
        kept = [block for block, drop in zip(self.blocks, dropped, strict=True) if not drop]
        most = max((level for _, level in kept), default=0)
        return "\n\n".join(text for text, level in kept if level == most)


def _subtree_hashes(batches):
    """Distinct subtree hashes of each page with its host; hash 0 counts the page itself."""
    for batch in batches:
        hosts, digests = [], []
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for host, source in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                found = {0, *(s[0] for s in Page(source).subtrees)}
                hosts += [host] * len(found)
                digests += found
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(digests, pa.int64())], ["host", "subtree"])


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Columns ``host`` and ``template``: hashes of the subtrees that recur on many of the host's pages.

    At most ``1 / min_share`` times the subtrees of a mean page qualify, so a
    host's list stays short however many pages it has.
    """
    counts = store(pages.where("host is not null and html is not null").select("host", "html")
                   .mapInArrow(_subtree_hashes, "host string, subtree long")
                   .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")), "subtrees")
    totals = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))
    return (counts.where((F.col("subtree") != 0) & (F.col("n") >= min_pages)).join(totals, "host")
            .where(F.col("n") >= min_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def _main_text(sources: pa.Array, templates: pa.Array) -> pa.Array:
    out = []
    for at in range(0, len(sources), 256):
        for source, template in zip(sources.slice(at, 256).to_pylist(), templates.slice(at, 256).to_pylist(), strict=True):
            out.append(Page(source).main_text(set(template or ())) if source else "")
    return pa.array(out, pa.string())


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    Text blocks keep their page order and are joined by an empty line; white
    space inside a block becomes one space and character references are decoded.
    If a page has an article (or main) element, only its text counts. Null and
    empty pages give an empty text; pages without a host have no template.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    templates = store(site_templates(pages, min_pages, min_share), "site-templates")
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    return (pages.join(templates, "host", "left").select("page_id", "url", F.arrow_udf(_main_text, "string")("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
