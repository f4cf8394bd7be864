"""Main text of web pages, with page templates deduced from the pages of the same host.

The markup of a page is read as containers, each named by its path. Over all pages of a host, each
container has an occurrence vector: how often it occurs on each page. Containers that share a vector
form an equivalence class. Classes found on enough pages, nested by their paths and put in their
usual order, are the host's template; on a page, parts out of this order do not count as template.
What lies between template parts are slots.
Text that belongs to the template, because most pages have it in the same place, is left out, also
inside an article and whatever its container is called. So are slots under menus, headers, footers,
sidebars, forms and the like. Where only a class or id says that a part of an article is a notice, an
advert or comments, the template must confirm it: a section that one article has is its own. If the
template has an article, its remaining slots are the text; if not, all remaining slots are. On hosts
with too few pages for a template the names alone decide.

Vectors are never gathered: each page contributes a hash of its number and its count, and equal sums
of hashes stand for equal vectors. A host with any number of pages thus costs one small row per
container and task.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage

MIN_PAGES = 3  # pages of a host from which repeated text counts as template text
TOKENS_AT_ONCE = 10_000  # that a task gathers before it hands them on
TEMPLATE_SHARE = 0.5  # a template part occurs on at least this share of a host's pages

_SPACE = re.compile(r"\s+")
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*')?+|["'])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NOT_LETTERS = re.compile(r"[^a-z]+")

#: Elements that run on inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content; of these only a line break and a rule end a line of text.
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements closed by the next of their kind.
_SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
#: Elements that hold no main text.
_CHROME_TAGS = frozenset(
    "head nav footer aside form menu dialog button select svg template object canvas audio video".split()
) | _RAW
#: Words in class, id or role that mark page furniture.
_CHROME_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner sponsor sponsored promo menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar complementary header masthead footer contentinfo cookie cookies consent "
    "notice alert popup modal newsletter subscribe share sharing social related comment comments disqus "
    "replies search login signup".split()
)
#: Words that may stand beside those, as in "comments-area"; any other makes a name of its own kind.
_PLAIN_WORDS = frozenset("area bar block box button buttons container form item items link links list section widget wrapper".split())
_MAIN_TAGS = frozenset(("article", "main"))


@dataclass(frozen=True)
class Block:
    """A block of text and the path of containers around it."""

    path: str
    text: str


def _names(attributes: str) -> list[str]:
    """Class names, ids and roles in plain letters, their words joined by hyphens."""
    found = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)).lower().split()
    return sorted({name for n in found if (name := _NOT_LETTERS.sub("-", n).strip("-"))})


def _is_furniture(name: str) -> bool:
    words = set(name.split("-"))
    return not _CHROME_NAMES.isdisjoint(words) and words <= _CHROME_NAMES | _PLAIN_WORDS


def read_blocks(page: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page in order, and the path of every container in order.

    Inline elements and pictures stay within their line. An inline element that is named as furniture
    is left out up to its end tag, or to the end of the block where that is missing.
    """
    blocks, containers, stack, line, hidden = [], [], [], [], []

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            blocks.append(Block(stack[-1][1] if stack else "", text))
        line.clear()
        hidden.clear()

    at, lowered = 0, None
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if not hidden:
            line.append(page[at:start])
        if start == len(page):
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            continue
        tag = _TAG.match(page, start)
        if not tag:
            if page[start + 1 : start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = len(page) if end < 0 else end + 1
            else:
                line.append("<")  # a lone sign is text
                at = start + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name in _RAW and not tag[1]:
            lowered = lowered or page.lower()
            end = lowered.find(f"</{name}", at) if len(lowered) == len(page) else page.find(f"</{name}", at)
            at = len(page) if end < 0 else end
            continue
        if name in _RAW or name in _VOID and name not in ("br", "hr"):
            continue
        if name in _INLINE:
            if hidden and tag[1] and hidden[-1] == name:
                hidden.pop()
            elif not tag[1] and (hidden and hidden[-1] == name or any(map(_is_furniture, _names(tag[3])))):
                hidden.append(name)
            continue
        end_block()
        if name in _VOID:
            continue
        if tag[1]:
            if any(name == open_name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _SELF_CLOSING and stack and stack[-1][0] == name:
            stack.pop()
        part = ".".join([name, *_names(tag[3])])
        path = f"{stack[-1][1]}/{part}" if stack else part
        stack.append((name, path))
        containers.append(path)
    end_block()
    return blocks, containers


def _parts(path: str) -> Iterator[list[str]]:
    return (part.split(".") for part in path.split("/"))


def _is_main(path: str) -> bool:
    return any(tag in _MAIN_TAGS or any(_MAIN_TAGS & set(n.split("-")) for n in names) for tag, *names in _parts(path))


def _is_chrome(path: str, wrappers: int = 0, template: frozenset[str] = frozenset()) -> bool:
    """Whether a container around the text is page furniture; an article's own header is not.

    The names of the first ``wrappers`` containers do not count. Inside an article, names only count
    for parts of the ``template``, where there is one.
    """
    inside, end = False, -1
    for i, (tag, *names) in enumerate(_parts(path)):
        end = path.find("/", end + 1)
        if tag in _CHROME_TAGS or tag == "header" and not (inside or tag in _MAIN_TAGS):
            return True
        if i >= wrappers and tag not in ("html", "body", "header") and any(map(_is_furniture, names)):
            if not (inside and template) or (path if end < 0 else path[:end]) in template:
                return True
        inside |= tag in _MAIN_TAGS
    return False


def _chrome_paths(blocks: list[Block], containers: list[str], template: frozenset[str]) -> set[str]:
    """Paths of the blocks that are page furniture.

    A container around all articles of the page, or around all text if there are none, is no
    furniture whatever its name: names such as "with-sidebar" tell how the page is laid out.
    """
    paths = {b.path for b in blocks}
    around = [p.split("/") for p in set(containers) if _is_main(p) and not _is_chrome(p, len(p))]
    around = around or [p.split("/")[:-1] for p in paths if not _is_chrome(p, len(p))]
    wrapper = commonprefix(around)
    n = len(wrapper)
    return {p for p in paths if _is_chrome(p, n if p.split("/")[:n] == wrapper else 0, template)}


def _text_token(block: Block) -> str:
    return f"#{xxhash.xxh64_hexdigest(f'{block.path}#{block.text}')}"


def template_tokens(page: str) -> list[str]:
    """What the template is deduced from: containers and texts."""
    blocks, containers = read_blocks(page)
    return containers + [_text_token(b) for b in blocks]


def _parts_in_order(found: list[str], template: list[str]) -> set[str]:
    """The template parts among ``found`` that come in the template's order."""
    place, reached, parts = {part: i for i, part in enumerate(template)}, -1, set()
    for token in found:
        if place.get(token, -1) > reached:
            reached = place[token]
            parts.add(token)
    return parts


def main_text(page: str, template: list[str]) -> str:
    """The text in the template's main slots, one line per block.

    Where over half of an article is text that most pages of the host share, the pages are copies of
    one another, not built around the same furniture, and the article stays whole.
    """
    blocks, containers = read_blocks(page)
    chrome = _chrome_paths(blocks, containers, frozenset(template))
    blocks = [b for b in blocks if b.path not in chrome]
    repeated = _parts_in_order([_text_token(b) for b in blocks], template)
    slots = [b for b in blocks if _text_token(b) not in repeated]
    main = [b for b in blocks if _is_main(b.path)]
    if not main or template and not any(_is_main(part) for part in template if part[0] != "#"):
        main = slots
    elif repeated:
        left = [b for b in slots if _is_main(b.path)]
        if 2 * sum(len(b.text) for b in left) >= sum(len(b.text) for b in main):
            main = left
    return "\n".join(b.text for b in main)


def host_of(url: str = "url") -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame, min_pages: int = MIN_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``(host, template)`` for every host with at least ``min_pages`` pages.

    A template has few parts, because each occurs on at least ``share`` of the host's pages.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, found = ["host", "page_key", "token", "n", "place"], []
        for rows in batches:
            for host, page_key, page in zip(rows["host"], rows["page_key"], rows["html"]):
                tokens = template_tokens(page)
                place = {}
                for i, token in enumerate(tokens):
                    place.setdefault(token, i)
                found += [(host, page_key, token, n, place[token]) for token, n in Counter(tokens).items()]
                if len(found) >= TOKENS_AT_ONCE:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
        if found:
            yield pd.DataFrame(found, columns=columns)

    counted = pages.select("host", "page_key", "html").mapInPandas(
        per_batch, "host string, page_key long, token string, n long, place long"
    )
    mark = F.xxhash64("page_key", "n")
    tokens = counted.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(mark).alias("mixed"),
        F.sum(F.shiftrightunsigned(mark, 32)).alias("summed"), F.avg("place").alias("place"),
    ).filter(F.col("pages") >= share * min_pages)  # most texts are on one page and go no further
    host_pages = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).filter(
        F.col("host_pages") >= min_pages
    )
    vector = Window.partitionBy("host", "pages", "mixed", "summed")
    return (
        tokens.join(host_pages, "host").filter(F.col("pages") >= share * F.col("host_pages"))
        .withColumn("class_size", F.count(F.lit(1)).over(vector))
        # A text is template text when it shares its vector with markup or other text.
        .filter((F.col("class_size") > 1) | ~F.startswith("token", F.lit("#")))
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias("template"))
    )


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    A null page is empty and gives an empty text. Pages without a host share the host ``""``. On
    hosts with too few pages for a template, the marks of the page itself decide.
    """
    named = pages.select(
        F.col("page_id").cast("long"), "url", host_of().alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.xxhash64("page_id", "url").alias("page_key"),
    )
    found = cut_lineage(templates(named, min_pages), "templates")

    @F.pandas_udf("string")
    def text_of(page: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, [] if t is None else list(t)) for p, t in zip(page, template)], dtype=object)

    return (
        named.join(found, "host", "left")
        .select("page_id", "url", text_of("html", "template").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
