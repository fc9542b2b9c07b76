"""Extract the main text of web pages by removing site templates and boilerplate.

Each DOM subtree is hashed, Spark counts the hashes per host, and recurring subtrees are removed.
This does not require semantic markup. Markup hints such as ``<nav>``, ``<article>`` or a
``comments`` class are also used, since hosts with few pages have no detectable templates.
"""

from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.barriers import evaluate_once
from tastemill.llm.columns import (
    LookupTable,
    apply_corpus_defaults,
    unpack_row,
    sanitize_text,
    with_generator_column,
)
from tastemill.llm.outline import PROSE_TAGS, TextBlock, Outline
from tastemill.llm.urls import extract_host
from tastemill.operators.joins import fits_broadcast, splittable
from tastemill.session import materialize

_SUBTREES_TYPE = pa.struct({"content": pa.int64(), "digests": pa.list_(pa.int64())})
# XOR mask applied to a digest to flag its subtree as frequent.
_FREQUENT_BITS = 0x5555555555555555


@dataclass(frozen=True)
class TemplateSettings:
    """Per-host thresholds for template detection.

    A subtree is recurring if it appears on at least ``min_pages`` pages, site-wide if on at least
    a ``site_share`` fraction of them, and frequent if on at least ``many_pages``, regardless of
    the host's size.
    """

    min_pages: int = 3
    site_share: float = 0.6
    many_pages: int = 100


def find_site_templates(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return recurring subtrees: ``digest`` (host-specific), ``pages``, ``site_wide``, ``frequent``.

    Pages with identical text apart from markup-declared boilerplate count once, so a duplicated
    article is not mistaken for a template. Pages without a host are ignored.
    """
    apply_corpus_defaults(pages.sparkSession)
    site_pages = pages.select(
        _host_hash(url).alias("site"), sanitize_text(html).alias("html")
    )
    hashed = site_pages.dropna().select(
        "site", evaluate_once(_hash_page(col("html"))).alias("page")
    )
    # Append the host key to each page's digests so the same aggregation also counts pages per host.
    digests = explode(array_append("page.digests", col("site"))).alias("digest")
    counts = materialize(
        hashed.select("site", "page.content", digests)
        .groupBy("site", "digest")
        .agg(count_distinct("content").alias("pages"))
        .where(col("pages") >= settings.min_pages)
    )
    is_host = col("digest") == col("site")
    host_counts = LookupTable(
        counts.where(is_host).select(col("site").alias("key"), "pages")
    )
    site_wide = col("pages") >= settings.site_share * col("host.pages")
    recurring = host_counts.attach(counts.where(~is_host), col("site"), "host")
    frequent = (col("pages") >= settings.many_pages).alias("frequent")
    return recurring.select("digest", "pages", site_wide.alias("site_wide"), frequent)


def extract_main_text(
    pages: DataFrame, templates: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add ``text`` (the main text) and ``template_chars`` (the length of removed template text).

    Text comes from the page's declared article or main element, falling back to the whole page,
    with templates and boilerplate removed. Entities are decoded, whitespace is collapsed within
    each block, and blocks are joined with newlines. Recurring subtrees outside the content root are
    always removed. Inside it, passages may be legitimately shared, so the rules are narrower.
    Site-wide subtrees are removed, unless the article is declared and they are plain paragraphs,
    lists or most of its text. Frequent subtrees are removed if they are non-prose or site-wide,
    unless they make up most of the article, which indicates a near-duplicate.

    Null or empty HTML gives empty text, and a page without a host has no templates. Pages are
    parsed in full at any nesting depth. Duplicate rows get identical text, empty input gives empty
    output, and existing output columns are overwritten. Pages are shuffled only if ``templates``
    is too large to broadcast.
    """
    apply_corpus_defaults(pages.sparkSession)
    df = pages.select(struct("*").alias("row"), _host_hash(url).alias("site"))
    page_html = make_valid_utf8(coalesce(col("row")[html].cast("string"), lit("")))
    # Digests use 63 bits, so the bitwise complement can flag a subtree as site-wide.
    flag = when(col("site_wide"), bitwise_not("digest")).otherwise(col("digest"))
    frequent_flag = when(col("frequent"), col("digest").bitwiseXOR(_FREQUENT_BITS))
    flag_array = array_compact(array(flag, frequent_flag))
    flags = templates.select("digest", explode(flag_array).alias("mark"))
    if fits_broadcast(flags.count(), 1):
        broadcast_flags, row_flags_col = np.sort(
            flags.select("mark").toArrow()["mark"]
        ), array().cast("array<long>")
    else:
        broadcast_flags, row_flags_col = np.empty(0, np.int64), col("marks")
        df = _join_template_flags(df, page_html, flags)

    @arrow_udf("text string, template_chars long")
    def extract(sites: pa.Array, htmls: pa.Array, row_flags: pa.Array) -> pa.Array:
        return _extract_batch(broadcast_flags, sites, htmls, row_flags)

    extracted = with_generator_column(
        df, "main", evaluate_once(extract("site", page_html, row_flags_col))
    )
    return unpack_row(
        extracted,
        pages,
        text=col("main.text"),
        template_chars=col("main.template_chars"),
    )


def _host_hash(url: str) -> Column:
    host = extract_host(sanitize_text(url))
    return when(host != "", xxhash64(host))


def _hash_page(page_html: Column) -> Column:
    """Hash the page's non-boilerplate text (``content``) and subtrees with text (``digests``)."""
    return arrow_udf(_hash_subtrees, "content long, digests array<long>")(
        "site", page_html
    )


def _join_template_flags(
    df: DataFrame, page_html: Column, flags: DataFrame
) -> DataFrame:
    """Join template flags on subtree digest and collect them per page into a ``marks`` column."""
    keyed = df.withColumn("page", struct("site", xxhash64(page_html).alias("html")))
    digests = keyed.select(
        "page", explode(_hash_page(page_html)["digests"]).alias("digest")
    )
    matched = digests.join(splittable(flags), "digest")
    page_flags = matched.groupBy("page").agg(collect_set("mark").alias("marks"))
    return keyed.join(splittable(page_flags), "page", "left")


def _hash_subtrees(sites: pa.Array, pages: pa.Array) -> pa.Array:
    results = []
    for site, page in zip(sites.to_pylist(), pages.to_pylist()):
        outline = Outline(page, site or 0)
        boilerplate = _flag_boilerplate(outline)
        content = "\n".join(
            block.text for block in outline.blocks if not boilerplate[block.owner]
        )
        digests = {element.digest for element in outline.elements[1:] if element.size}
        results.append((xxhash.xxh64_intdigest(content) >> 1, list(digests)))
    return pa.array(results, _SUBTREES_TYPE)


def _extract_batch(
    broadcast_flags: np.ndarray, sites: pa.Array, pages: pa.Array, row_flags: pa.Array
) -> pa.Array:
    results = []
    for site, page, flags in zip(
        sites.to_pylist(), pages.to_pylist(), row_flags.to_pylist()
    ):
        outline = Outline(page, site or 0)
        digests = np.array([element.digest for element in outline.elements], np.int64)
        keys = np.concatenate([digests, ~digests, digests ^ _FREQUENT_BITS])
        matched = keys[
            np.searchsorted(broadcast_flags, keys)
            < np.searchsorted(broadcast_flags, keys, "right")
        ]
        results.append(_extract_page_text(outline, {*matched.tolist(), *(flags or [])}))
    return pa.array(
        results, pa.struct({"text": pa.string(), "template_chars": pa.int64()})
    )


def _extract_page_text(
    outline: Outline, template_flags: Container[int]
) -> tuple[str, int]:
    elements = outline.elements
    blocks = outline.blocks
    boilerplate = _flag_boilerplate(outline)
    site_wide = [~element.digest in template_flags for element in elements]
    content_root, is_declared = _find_content_root(
        outline, boilerplate, _propagate_to_descendants(outline, site_wide)
    )

    def is_template(i: int) -> bool:
        element = elements[i]
        if i <= content_root < element.end:
            return False
        if content_root < i < elements[content_root].end:
            is_content = (
                element.role == "prose"
                or 2 * element.size > elements[content_root].size
            )
            return site_wide[i] and not (is_declared and is_content)
        return site_wide[i] or element.digest in template_flags

    def is_main(block: TextBlock) -> bool:
        if is_declared:
            return in_article[block.owner]
        return not block.linked or elements[block.owner].tag in ("p", "h1")

    in_template = _propagate_to_descendants(
        outline, [is_template(i) for i in range(len(elements))]
    )
    for i in _find_inline_boilerplate(
        outline, template_flags, content_root, list(map(or_, in_template, boilerplate))
    ):
        in_template[i] = True
    in_template = _propagate_to_descendants(outline, in_template)
    in_article = _propagate_to_descendants(
        outline, [el.role == elements[content_root].role for el in elements]
    )
    remaining = [block for block in blocks if not in_template[block.owner]]
    lines = [
        block.text
        for block in remaining
        if not boilerplate[block.owner] and is_main(block)
    ]
    return "\n".join(lines), sum(
        len(block.text) for block in blocks if in_template[block.owner]
    )


def _find_inline_boilerplate(
    outline: Outline,
    template_flags: Container[int],
    content_root: int,
    removed: list[bool],
) -> list[int]:
    """Return the indices of frequent subtrees within the article that are site boilerplate.

    Paragraphs and lists must also be site-wide, since many articles may quote the same passage.
    """
    elements = outline.elements
    descendants = range(content_root + 1, elements[content_root].end)
    frequent = {
        i for i in descendants if elements[i].digest ^ _FREQUENT_BITS in template_flags
    }
    if not frequent:
        return []
    in_frequent = _propagate_to_descendants(
        outline, [i in frequent for i in range(len(elements))]
    )
    char_counts: Counter[bool] = Counter()
    for block in outline.blocks:
        if (
            content_root <= block.owner < elements[content_root].end
            and not removed[block.owner]
        ):
            char_counts[in_frequent[block.owner]] += len(block.text)
    if char_counts[True] > char_counts[False]:
        return []
    return [
        i
        for i in frequent
        if elements[i].tag not in PROSE_TAGS or ~elements[i].digest in template_flags
    ]


def _find_content_root(
    outline: Outline, boilerplate: list[bool], site_wide: list[bool]
) -> tuple[int, bool]:
    """Return the index of the element containing the article and whether the markup declares it."""
    elements = outline.elements
    candidates = [
        i for i, element in enumerate(elements) if element.size and not boilerplate[i]
    ]
    for role in ("article", "main"):
        if declared := [i for i in candidates if elements[i].role == role]:
            return (
                max(declared, key=lambda i: (not site_wide[i], elements[i].size)),
                True,
            )
    prose_chars: Counter[int] = Counter({0: 0})
    for block in outline.blocks:
        if not (block.linked or boilerplate[block.owner] or site_wide[block.owner]):
            owner = elements[block.owner]
            prose_chars[
                owner.parent if owner.tag in PROSE_TAGS else block.owner
            ] += len(block.text)
    return prose_chars.most_common(1)[0][0], False


def _flag_boilerplate(outline: Outline) -> list[bool]:
    """Flag the elements that the markup identifies as boilerplate.

    A header inside an article holds its headline, and a nested article is treated as a comment.
    Boilerplate elements are kept if they appear to wrap the article, such as a form around the
    whole page or an unclosed tag.
    """
    elements = outline.elements
    is_main = [el.role in ("article", "main") for el in elements]
    in_main = _propagate_to_descendants(outline, is_main)
    has_main = _propagate_to_ancestors(outline, is_main)
    in_article = _propagate_to_descendants(
        outline, [el.tag == "article" for el in elements]
    )
    has_headline = _propagate_to_ancestors(outline, [el.tag == "h1" for el in elements])

    def is_boilerplate(i: int) -> bool:
        element = elements[i]
        if element.role == "header":
            return not in_main[i] and not has_main[i]
        if element.tag == "article" and in_article[element.parent]:
            return not has_headline[i]
        wrapper_score = has_main[i] + (2 * element.size > elements[0].size)
        threshold = (
            1 if element.role == "named furniture" or element.tag == "form" else 2
        )
        return element.role.endswith("furniture") and not (
            has_headline[i] and wrapper_score >= threshold
        )

    return _propagate_to_descendants(
        outline, [is_boilerplate(i) for i in range(len(elements))]
    )


def _propagate_to_descendants(outline: Outline, flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    flags = list(flags)
    for i, element in enumerate(outline.elements):
        flags[i] = flags[i] or flags[element.parent]
    return flags


def _propagate_to_ancestors(outline: Outline, flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its descendants is flagged."""
    flags = list(flags)
    for i in reversed(range(len(flags))):
        flags[outline.elements[i].parent] |= flags[i]
    return flags
