"""Extract the main text of web pages by removing each site's template.

Content repeated across many pages of a host is its template (Gibson, Punera and Tomkins, 2005).
Every element subtree is hashed, the hashes are counted per host, and frequent subtrees are removed.
This misses adverts and comments, which vary between pages, and small hosts have too few pages for
template detection. The remaining blocks are therefore filtered using the page's semantic markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from fathomark.llm.batches import map_texts, sizes_to_offsets, slice_by_size
from fathomark.llm.html_blocks import Page, BlockContext, Subtree, parse_page
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

_SUBTREE_FIELDS = {
    "hash": pa.int64(),
    "first": pa.int32(),
    "end": pa.int32(),
    "is_box": pa.bool_(),
}
_PARSED_PAGE_TYPE = pa.struct(
    {
        "texts": pa.list_(pa.string()),
        "places": pa.list_(pa.int32()),
        "story": pa.int64(),
        "subtrees": pa.list_(pa.struct(_SUBTREE_FIELDS)),
    }
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_BLOCKS_PER_SLICE = 5000


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as template.

    A subtree must appear on at least `pages` of its host's pages and at least the fraction `share`.
    Sites rotate their teasers and notices, so a container (such as a `div` or `nav`) holding under
    half of a page's content also qualifies if it reaches `box_pages` and `box_share`.
    """

    pages: int = 3
    share: float = 0.3
    box_pages: int = 5
    box_share: float = 0.01


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return (page_id, url, text, n_template_blocks) for every (page_id, url, html) row.

    Pages with identical main content count once, so duplicates never turn an article into template.
    Within a marked-up article only containers can be template; its own paragraphs are always kept.

    `text` holds the remaining blocks in page order, separated by blank lines, with character
    references decoded and whitespace collapsed. It is empty if `html` is null or has no content.
    A page whose `url` is null or has no host belongs to no site and is filtered by markup only.
    """
    page_col = map_texts(
        pages.sparkSession,
        lambda: _parse_pages,
        from_arrow_type(_PARSED_PAGE_TYPE),
        "html",
    )
    parsed_df = pages.select(
        "page_id", "url", extract_host("url").alias("host"), page_col.alias("page")
    )
    parsed_df = materialize(
        parsed_df.select("page_id", "url", "host", "page.*"), codec="zstd"
    )
    templates_df = materialize(_find_templates(parsed_df, thresholds))
    # Each host's list is small: at most its mean subtrees per distinct page / the share threshold.
    host_templates_df = templates_df.groupBy("host").agg(
        collect_list("hash").alias("template")
    )
    joined_df = spread_join(
        parsed_df, host_templates_df, ["host"], "left", lookup_rows=templates_df.count()
    )
    matched_hashes = array_intersect("subtrees.hash", "template")
    strip_udf = arrow_udf(
        _strip_templates, "text string, n_template_blocks bigint"
    ).asNondeterministic()
    result = strip_udf("texts", "places", "subtrees", matched_hashes).alias("result")
    return joined_df.select("page_id", "url", result).select(
        "page_id", "url", "result.*"
    )


def extract_host(url_col: str) -> Column:
    """Return the URL's lower-cased host without user info or port, or null if it has none."""
    return nullif(
        lower(regexp_extract(col(url_col).cast("string"), _HOST_PATTERN, 1)), lit("")
    )


def _find_templates(parsed_df: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return (host, hash) of frequent subtrees. All counts are partially aggregated pre-shuffle."""
    min_pages = min(thresholds.pages, thresholds.box_pages)
    n_pages = col("n")
    n_host_pages = col("n_stories")
    pages = parsed_df.where("host IS NOT NULL")
    totals_df = pages.groupBy("host").agg(count_distinct("story").alias("n_stories"))
    subtrees_df = pages.select("host", "story", inline("subtrees"))
    counts_df = subtrees_df.groupBy("host", "hash", "is_box").agg(
        count_distinct("story").alias("n")
    )
    totals_df = materialize(totals_df.where(n_host_pages >= min_pages))
    counts_df = spread_join(counts_df.where(n_pages >= min_pages), totals_df, ["host"])
    is_frequent = (n_pages >= thresholds.pages) & (
        n_pages >= thresholds.share * n_host_pages
    )
    meets_box_threshold = (n_pages >= thresholds.box_pages) & (
        n_pages >= thresholds.box_share * n_host_pages
    )
    return counts_df.where(is_frequent | (col("is_box") & meets_box_threshold)).select(
        "host", "hash"
    )


def select_content_blocks(contexts: list[int], blocks: Iterable[int]) -> list[int]:
    """Select the article blocks, falling back to the main section, then to all non-link blocks.

    Boilerplate is always excluded. Header blocks are kept only if they are headings inside an
    article or the main section.
    """
    blocks_by_context: dict[int, list[int]] = {}
    for block in blocks:
        blocks_by_context.setdefault(contexts[block], []).append(block)
    candidates = [
        ctx
        for ctx in map(BlockContext, blocks_by_context)
        if BlockContext.FURNITURE not in ctx
    ]
    body_or_heading = [
        ctx
        for ctx in candidates
        if BlockContext.HEADER not in ctx or BlockContext.HEADING in ctx
    ]
    selected = (
        [ctx for ctx in body_or_heading if BlockContext.ARTICLE in ctx]
        or [ctx for ctx in body_or_heading if BlockContext.MAIN in ctx]
        or [
            ctx
            for ctx in candidates
            if not ctx & (BlockContext.HEADER | BlockContext.MOSTLY_LINKS)
        ]
    )
    return sorted(block for ctx in selected for block in blocks_by_context[ctx])


def _parse_pages(pages: pa.Array) -> pa.Array:
    rows = []
    for html in pages.to_pylist():
        page = parse_page(html)
        content = select_content_blocks(page.places, range(len(page.texts)))
        content_hash = (
            xxh64_intdigest("\n".join(page.texts[block] for block in content).encode())
            >> 1
        )
        rows.append(
            (
                page.texts,
                page.places,
                content_hash,
                list(_iter_removable_subtrees(page, content)),
            )
        )
    return pa.array(rows, _PARSED_PAGE_TYPE)


def _iter_removable_subtrees(page: Page, content: list[int]) -> Iterator[Subtree]:
    """Yield containers with under half the content, and subtrees with no marked-up article text."""
    sizes = np.zeros(len(page.texts), np.int64)
    sizes[content] = [len(page.texts[block]) for block in content]
    offsets = sizes_to_offsets(sizes).tolist()
    has_content_markup = bool(content) and page.places[content[0]] & (
        BlockContext.ARTICLE | BlockContext.MAIN
    )
    for subtree in page.subtrees:
        size = offsets[subtree.end] - offsets[subtree.first]
        is_small_container = subtree.is_box and 2 * size < offsets[-1]
        if is_small_container or size == 0 or not has_content_markup:
            yield subtree._replace(is_box=is_small_container)


def _strip_templates(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for row_slice in slice_by_size(
            pc.list_value_length(columns[0]).to_numpy(), _BLOCKS_PER_SLICE
        ):
            pages = zip(*(column[row_slice].to_pylist() for column in columns))
            yield pa.array([_strip_page(*page) for page in pages])


def _strip_page(
    texts: list[str],
    contexts: list[int],
    subtrees: list[dict],
    matched_hashes: list[int] | None,
) -> dict:
    template_hashes = set(matched_hashes or ())
    is_template = np.zeros(len(texts), bool)
    for subtree in subtrees:
        if subtree["hash"] in template_hashes:
            is_template[subtree["first"] : subtree["end"]] = True
    content = select_content_blocks(contexts, np.flatnonzero(~is_template).tolist())
    text = "\n\n".join(texts[block] for block in content)
    return {"text": text, "n_template_blocks": int(is_template.sum())}
