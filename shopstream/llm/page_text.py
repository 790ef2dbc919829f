"""The main text of web pages, without what a site repeats on every page.

Elements are hashed with all they hold and counted per host. What recurs on many pages of a host is its template
and goes, as do elements that say themselves that they are menus, notices, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import kept_table
from shopstream.llm.texts import map_texts

#: A subtree is part of a site's template from so many pages of the host, and from this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.05
#: Blocks such as "12 views" or "3 March 2026", which may differ between copies of a page.
_COUNTER = re.compile(r"\W*\d[\d\W]*(?:[^\W\d]+[\d\W]*){0,2}")

#: Elements whose content is never part of an article.
ASIDES = frozenset("head title nav aside footer form menu dialog button select option textarea label noscript template "
                   "iframe object embed svg canvas audio video script style".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements of an author's prose, which stay in an article even if many pages quote them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dt dd figcaption article main body html".split())
#: Elements that end when another of their kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in an element's class, id or role that tell it is no part of the article; no-sidebar or has-comments do not.
_NO_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|toolbar|"
    r"cookies?|consent|gdpr|notices?|alert|popup|modal|dialog|newsletter|subscribe|subscription|social|share|sharing|related|recommended|"
    r"comments?|commentlist|respond|disqus\w*|replies|reviews?|footer|contentinfo|complementary|search|login|signup)(?:$|[\s_-])", re.I)
#: Words that tell the same of an article element, which may else be named after its topics or what surrounds it.
_CARD = re.compile(r"(?:^|\s)(?:ads?|advert\w*|adsense|sponsored|promo|comment|reply)(?:[_-](?:\d+|body|box|card|content|item|unit))?(?:$|\s)", re.I)
_SITE_HEAD = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.I)
#: Words that may stand beside those of _NO_ARTICLE in a name: share-buttons is no part of an article, share-price may be.
_FURNITURE = frozenset("area article articles banner bar block body bottom box button buttons card container content entry form group icon icons "
                       "inner item items left link links list main message newest outer page panel post posts recent right section "
                       "site slot stories story thread title top unit user widget wrap wrapper".split())


def _all_furniture(names: str) -> bool:
    """Whether one of the names consists of words for what surrounds an article and of nothing else."""
    for name in names.lower().split():
        parts = [p for p in re.split(r"[_-]+", name) if p and not p.isdigit()]
        if any(map(_NO_ARTICLE.fullmatch, parts)) and all(p in _FURNITURE or _NO_ARTICLE.fullmatch(p) for p in parts):
            return True
    return False


def _named_aside(tag: str, attributes: str, article: bool) -> bool:
    """Whether an element's class, role and id tell that it is no part of the article; `article` if it is or lies in one.

    The ids of headings, paragraphs and inline elements are targets of links and tell nothing.
    """
    if tag in ("html", "body", "main"):
        return False
    names = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(attributes)]
    classes = " ".join(value for kind, value in names if kind != "id")
    if tag == "article" or article and tag in PROSE:
        return bool(_CARD.search(classes))
    both = classes if tag in PROSE or tag in INLINE else " ".join(value for _, value in names)
    if article:
        return _all_furniture(both)
    return bool(_NO_ARTICLE.search(both) or _SITE_HEAD.search(both))


class Block(NamedTuple):
    text: str
    #: Digests of the elements around it that may belong to a template, outermost first.
    around: tuple[int, ...]


class _Element:
    __slots__ = ("tag", "aside", "article", "parts", "digest", "up", "before")

    def __init__(self, tag: str, aside: bool, article: bool, up: _Element | None, before: list[str] | None = None):
        self.tag, self.aside, self.article, self.up = tag, aside, article, up
        #: The text that an inline element interrupts.
        self.before = before or []
        self.parts: list[str] = []
        self.digest = 0


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that may be its article, in page order: those of its article or main element if it has one."""
    top = here = _Element("", False, False, None)
    found: list[tuple[str, _Element]] = []
    run: list[str] = []

    def end_block() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                here.parts.append(text)
                if not here.aside:
                    found.append((text, here))

    def close() -> None:
        nonlocal here
        end_block()
        here.digest = xxhash.xxh3_64_intdigest("\0".join([here.tag, *here.parts]).encode("utf-8", "replace")) >> 1
        here.up.parts.append(str(here.digest))
        run.extend(here.before)
        here = here.up

    at = 0
    while True:
        tag = _TAG.search(page, at)
        if tag is None:
            break
        run.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in INLINE and not (name == "span" or name == "a"):
            if name == "br":
                run.append(" ")
            continue
        attributes = tag[3] or tag[6] or ""
        if name in INLINE and not (tag[1] or tag[4]):
            aside = here.aside or bool(attributes) and _named_aside(name, attributes, here.article)
            if here.tag in INLINE or aside and not here.aside:
                here = _Element(name, aside, here.article, here, run.copy())
                run.clear()
            continue
        if tag[1] or tag[4]:
            step = here
            while step.up and step.tag != name:
                step = step.up
            while step.up and here is not step:
                close()
            if step.up:
                close()
            elif name not in INLINE:
                end_block()
            continue
        end_block()
        if name in VOID:
            continue
        if here.tag == "p":
            close()
        while here.tag in SIBLINGS.get(name, ()):
            close()
        article = here.article or name in ("article", "main")
        aside = here.aside or name in ASIDES or bool(attributes) and _named_aside(name, attributes, article) or name == "header" and not article
        here = _Element(name, aside, article, here)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
    run.append(page[at:])
    while here.up:
        close()
    end_block()

    marked = any(e.article for _, e in found)
    out = []
    for text, element in found:
        if marked and not element.article:
            continue
        around, step = [], element
        while step is not top:
            if not (step.article and step.tag in PROSE) and step.tag not in ("body", "html"):
                around.append(step.digest)
            step = step.up
        out.append(Block(text, tuple(around[::-1])))
    return out


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template, common): digests of the subtrees that many pages of the host have, and those that most have.

    pages is (host, html); pages of a host with the same text, counters and dates aside, are copies and count once. There
    are at most (subtrees of a page / TEMPLATE_SHARE) digests, however many pages the host has.
    """
    def digests(part: pa.Array) -> list[pa.Array]:
        found = [page_blocks(p) for p in part.to_pylist()]
        own = ["\n".join(b.text for b in blocks if not _COUNTER.fullmatch(b.text[:100])) for blocks in found]
        texts = [xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1 for text in own]
        return [pa.array(texts, pa.int64()), pa.array([[0, *{d for b in blocks for d in b.around}] for blocks in found], pa.list_(pa.int64()))]

    different = map_texts(pages, digests, "text_id bigint, digests array<bigint>", "html", ["host"]).dropDuplicates(["host", "text_id"])
    counts = different.select("host", F.explode("digests").alias("digest")).groupBy("host", "digest").count()
    all_pages = counts.where("digest = 0").select("host", F.col("count").alias("pages"))
    often = (F.col("count") >= TEMPLATE_PAGES) & (F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    most = F.when(2 * F.col("count") > F.col("pages"), F.col("digest"))
    return (counts.where("digest <> 0").join(all_pages, "host").where(often).groupBy("host")
            .agg(F.collect_list("digest").alias("template"), F.collect_list(most).alias("common")))


def main_text(blocks: list[Block], template: frozenset[int], common: frozenset[int] = frozenset()) -> str:
    """The blocks outside the template, one to a line; if none is, those that most pages don't have in common."""
    own = [b.text for b in blocks if template.isdisjoint(b.around)]
    return "\n".join(own or [b.text for b in blocks if common.isdisjoint(b.around)])


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """pages with the column `text`, the main text, in place of the page's markup; null and empty pages have an empty text.

    Pages whose url is null or names no host count as pages of one host. A column named text gives way; repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages[f"`{url}`"].cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    templates = kept_table(site_templates(pages.select(host.alias("host"), pages[f"`{page}`"].alias("html"))), "site-templates")
    columns = [c for c in pages.columns if c.lower() not in ("text", page.lower())]
    rows = pages.select(host.alias("host"), F.struct(*(pages[f"`{c}`"] for c in columns)).alias("row"), pages[f"`{page}`"].cast("string").alias("html"))
    rows = rows.join(templates, "host", "left")
    listed = [F.array_join(F.coalesce(c, F.array().cast("array<bigint>")), " ") for c in ("template", "common")]
    join = F.concat_ws("\n", *listed, F.coalesce("html", F.lit("")))

    def extract(part: pa.Array) -> list[pa.Array]:
        out = []
        for both in part.to_pylist():
            template, common, markup = both.split("\n", 2)
            out.append(main_text(page_blocks(markup), *(frozenset(map(int, x.split())) for x in (template, common))))
        return [pa.array(out, pa.string())]

    found = map_texts(rows.select("row", join.alias("html")), extract, "text string", "html", ["row"])
    return found.select(*(F.col(f"row.`{c}`").alias(c) for c in columns), "text")
