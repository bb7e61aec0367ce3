"""Main text of web pages, found by merging the pages of each site.

The branches of all pages of a host are laid over each other.  A branch whose
text comes back on many pages, as menus, notices and adverts do, tells little
apart: the entropy of its texts over the pages is high and its importance low.
Branches of low importance are removed from each page.  Hosts with few pages
lean on how the same branch behaves across all hosts.  Copies of a page count
as one, so that an article isn't taken for a menu because it is held twice.

A name such as "menu" or "advert" is evidence against a branch, which has to be
more important than others to stay.  Unless the name could be a topic too, such
a branch is judged by its layout as well: adverts may say something new on each
page, but they look alike, while articles differ in their blocks too.  Only
forms, page footers and reader comments are removed by name alone, as their
texts differ from page to page.  No name counts on an article or on what holds
one.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.html_blocks import blocks
from tickframe.llm.storage import stored
from tickframe.operators.joins import sized_broadcast

# Importance below which a branch is removed.
LEAST_IMPORTANCE = 0.4
# Pages' worth of evidence that the merged tree of all hosts counts for.
_PRIOR_PAGES = 20
# The same for a branch that is named like a menu, advert or notice, and the
# pages' worth of evidence that such a name is for no importance at all.
_LEAST_IF_NAMED = 0.7
_NAME_PAGES = 20


def _named(tags: str, words: str) -> re.Pattern[str]:
    """Matches the name of a branch by its tag, or by a word in its id, role or classes."""
    return re.compile(rf"^(?:{tags})\b|[.#@](?:[\w-]*[-_])?(?:{words})(?:[-_][\w-]*)?(?=[.#@]|$)")


_NEVER_TEXT = _named("footer|form|dialog", "comments?|respond|disqus|newsletter|subscribe|footer|contentinfo")
_MENU_WORDS = ("ads?|adverts?|advertisement|sponsored|banner|menu|nav|navbar|navigation|sidebar|breadcrumbs?|cookies?|"
               "consent|popup|modal|promo")
# Words that name topics of articles as well.
_UNSURE_WORDS = "notice|share|sharing|social|related|complementary|search"
_MENU = _named("nav|aside|menu", f"{_MENU_WORDS}|{_UNSURE_WORDS}")
_SURE_MENU = _named("nav|aside|menu", _MENU_WORDS)
_HEADER = re.compile(r"header\b|\w+[.#](?:site-|page-)?header\b")
# Each reader comment is often an article of its own.
_ARTICLE = re.compile(r"^(?:article|main)\b(?!.*[.#]comment(?:-body)?(?:[.#@]|$))|@main\b")
# Elements whose own text stays however often it comes back.
_SPARED = re.compile(r"^(?:html|body)\b|" + _ARTICLE.pattern)
# Marks a branch that is named like a menu.
_MARK = "~"


def _parts(html: str) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Branch and text of the blocks that names alone don't rule out, and the layout of branches named like menus.

    The branch is empty for text that always stays.  The layout lists the
    blocks of the outermost element that has such a name, each with the rough
    length of its text.
    """
    page = list(blocks(html))
    branches = dict.fromkeys((names for names, _ in page), "")
    holders = set()
    regions = {}
    for names in branches:
        last = max((k for k, name in enumerate(names, 1) if _SPARED.search(name)), default=0)
        holders.update(names[:k] for k in range(1, last + 1))
    for names in branches:
        judged = [name for k, name in enumerate(names, 1) if names[:k] not in holders]
        if any(map(_NEVER_TEXT.search, judged)):
            branches[names] = None
        elif judged:
            outside = not any(map(_ARTICLE.search, names))
            menu = any(_MENU.search(name) or outside and _HEADER.match(name) for name in judged)
            branches[names] = _MARK * menu + "/".join(names)
            inner = next((len(judged) - k for k, name in enumerate(judged, 1) if _SURE_MENU.search(name)), None)
            if inner is not None:
                regions[names] = names[:len(names) - inner]
        elif names and not _SPARED.search(names[-1]):
            branches[names] = "/".join(names)
    blocks_of = defaultdict(list)
    for names, text in page:
        if names in regions:
            region = regions[names]
            # A class of length spans a factor of four.
            blocks_of[region].append("/".join(names[len(region):]) + f":{len(text).bit_length() // 2}")
    layouts = {branches[names]: " ".join(blocks_of[region]) for names, region in regions.items()}
    return [(branches[names], text) for names, text in page if branches[names] is not None], layouts


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; an empty text where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` of every page.

    ``text`` holds the blocks of the main text in page order, parted by empty
    lines, with character references decoded and white space folded; it is empty for null
    or empty pages and those without an article.  Pages whose URL is null or
    has no host form one site.  Repeated rows are extracted each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    removed = sized_broadcast(_unimportant(rows))
    kind = rows.schema["id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, dropped in zip(batch.column(2), batch.column(3)):
                low = set(dropped.as_py() or ())
                texts.append("\n\n".join(
                    text for branch, text in _parts(html.as_py() or "")[0] if branch not in low))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    found = rows.join(removed, "host", "left").select("id", "url", "html", "branches").mapInArrow(
        extract, f"id {kind}, url string, text string, n_chars long")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")


def _unimportant(rows: DataFrame) -> DataFrame:
    """``host, branches``: the branches of each host whose importance is low.

    A branch is judged by the texts that hang directly on it, so that a menu
    doesn't take along an article beside it.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, pages, branches, found, is_layout = [], [], [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, layouts = _parts(html.as_py() or "")
                # The row without a branch counts the page itself.
                seen = {("", "")} | {part for part in held if part[0]}
                features = [(*part, False) for part in seen] + [(*part, True) for part in layouts.items()]
                hosts += [host] * len(features)
                pages += [_content(held)] * len(features)
                branches += [branch for branch, _, _ in features]
                found += [text for _, text, _ in features]
                is_layout += [layout for _, _, layout in features]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(branches, pa.string()),
                 pa.array(found, pa.string()), pa.array(is_layout, pa.bool_())],
                ["host", "page", "branch", "text", "layout"])

    held = rows.select("host", "html").mapInArrow(
        texts, "host string, page long, branch string, text string, layout boolean")
    held = held.select("host", "page", "branch", "layout", F.xxhash64("text").alias("text")).distinct()
    held = stored(held, "site-texts")
    sites = held.where("branch = ''").groupBy("host").agg(F.count("*").alias("of"))
    total = held.where("branch = ''").select("page").distinct().count()

    def importance(pages: Column, of: Column) -> Column:
        """Mean over texts or layouts: 1 for one on a single page, 0 for one on all pages."""
        return F.sum(pages * F.when(of > 1, 1 - F.log(pages) / F.log(of)).otherwise(1.0)) / F.sum(pages)

    texts_held = held.where("branch != ''")
    # Texts and layouts count alike where a branch is judged by both.
    local = (texts_held.groupBy("host", "branch", "layout", "text").agg(F.count("*").alias("pages"))
             .join(sites, "host").groupBy("host", "branch", "layout", "of")
             .agg(importance(F.col("pages"), F.col("of")).alias("own"))
             .groupBy("host", "branch", "of").agg(F.avg("own").alias("own")))
    overall = (texts_held.select("page", "branch", "layout", "text").distinct()
               .groupBy("branch", "layout", "text").agg(F.count("*").alias("pages"))
               .groupBy("branch", "layout").agg(importance(F.col("pages"), F.lit(total)).alias("any"))
               .groupBy("branch").agg(F.avg("any").alias("any")))
    named = F.col("branch").startswith(_MARK)
    evidence = F.col("of") + _PRIOR_PAGES + F.when(named, _NAME_PAGES).otherwise(0)
    blended = (F.col("of") * F.col("own") + _PRIOR_PAGES * F.col("any")) / evidence
    return (local.join(overall, "branch")
            .where(blended < F.when(named, _LEAST_IF_NAMED).otherwise(LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_list("branch").alias("branches")))


def _content(held: list[tuple[str, str]]) -> int:
    """A number that pages share if they differ in menus, adverts and notices at most."""
    own = [text for branch, text in held if not branch.startswith(_MARK)] or [text for _, text in held]
    digest = hashlib.blake2b("\n".join(own).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(digest.digest(), "big", signed=True)
